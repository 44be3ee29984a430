"""Reports on master entities and their coins.

The coins table can be heavily skewed toward one symbol, such as NEWS. Entity-level reports therefore aggregate
coins before joining, and coin-level reports use the salted lookup.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from quoteloom.entities.resolution import (
    ENTITY_KEY,
    link_confidence,
    with_canonical_symbol,
    with_primary_coin,
)
from quoteloom.functions.numbers import exceeds_share
from quoteloom.functions.text import canonical_symbol
from quoteloom.functions.times import timestamp_literal, descending_time_key
from quoteloom.operators.joins import lookup
from quoteloom.operators.ordered import OrderedGroups, row_number
from quoteloom.tables import COIN_KEY, PRIMARY_SOURCE


def rank_records_by_entity(
    entities: DataFrame, coins: DataFrame, symbol: str | None = None
) -> DataFrame:
    """Join coins to their entities and rank them by recency within each entity, optionally filtered by ``symbol``."""
    keyed_coins = with_canonical_symbol(coins)
    if symbol is not None:
        keyed_coins = keyed_coins.filter(
            col("canonical_symbol") == canonical_symbol(lit(symbol))
        )
    ranked = OrderedGroups(
        keyed_coins,
        ENTITY_KEY,
        [descending_time_key("last_updated"), *COIN_KEY, "coin_id"],
    ).scan(keyed_coins, recency_rank=row_number())
    entity_lookup = entities.select("canonical_symbol", "entity_id", "canonical_name")
    return lookup(
        ranked, entity_lookup, ENTITY_KEY, spread_by="coin_id", like=keyed_coins
    ).select(
        "coin_id",
        "entity_id",
        "canonical_symbol",
        "canonical_name",
        *COIN_KEY,
        "current_price",
        "market_cap",
        "last_updated",
        "recency_rank",
    )


def find_multi_source_entities(entities: DataFrame, coins: DataFrame) -> DataFrame:
    """Return the entities reported by at least two sources."""
    coverage = (
        with_canonical_symbol(coins)
        .groupBy(*ENTITY_KEY, "source")
        .count()
        .groupBy(*ENTITY_KEY)
        .agg(
            count("*").alias("source_count"),
            sort_array(collect_list("source")).alias("sources"),
            F.sum("count").alias("records"),
        )
    )
    return entities.join(coverage.filter(col("source_count") > 1), ENTITY_KEY).select(
        "entity_id", "canonical_symbol", "source_count", "sources", "records"
    )


def get_primary_source_records(entities: DataFrame, coins: DataFrame) -> DataFrame:
    """Return linked coins from the primary source. ``is_founder`` flags each entity's primary coin."""
    primary_source_coins = with_canonical_symbol(coins.filter(_is_primary()))
    counts = primary_source_coins.groupBy(*ENTITY_KEY).agg(
        count("*").alias("primary_count")
    )
    entity_lookup = entities.select(
        "canonical_symbol", "canonical_name", "primary_coin_id"
    ).join(counts, ENTITY_KEY)
    return lookup(
        primary_source_coins, entity_lookup, ENTITY_KEY, spread_by="coin_id"
    ).select(
        "coin_id",
        "canonical_symbol",
        "canonical_name",
        "external_id",
        "current_price",
        link_confidence().alias("confidence"),
        col("coin_id").eqNullSafe(col("primary_coin_id")).alias("is_founder"),
        "primary_count",
    )


def audit_links(entities: DataFrame, coins: DataFrame) -> DataFrame:
    """Return a single row with counts of entities, mappings and referential integrity violations."""
    keyed_coins = with_canonical_symbol(coins)
    by_symbol = keyed_coins.groupBy(*ENTITY_KEY).agg(
        count("*").alias("coins"), count_if(_is_primary()).alias("primary_coins")
    )
    entities_with_primary = with_primary_coin(
        entities, keyed_coins.select("coin_id", "canonical_symbol")
    )
    has_entity = col("entity_id").isNotNull()

    def sum_if(column: str, condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col(column))), lit(0))

    return entities_with_primary.join(by_symbol, ENTITY_KEY, "full").agg(
        count_if(has_entity).alias("entities"),
        sum_if("coins", has_entity).alias("mappings"),
        sum_if("primary_coins", has_entity).alias("primary_mappings"),
        sum_if("coins", ~has_entity).alias("unlinked_coins"),
        count_if(isnull("coins")).alias("empty_entities"),
        count_if(has_entity & isnull("primary")).alias("missing_primaries"),
        count_if(col("primary.canonical_symbol") != col("canonical_symbol")).alias(
            "moved_primaries"
        ),
    )


def find_symbol_collisions(coins: DataFrame) -> DataFrame:
    """Find symbols shared by multiple coins within one source. These coins all resolve to the same entity."""
    market_cap_desc = struct(isnull("market_cap"), -col("market_cap"), "external_id")
    by_name = (
        with_canonical_symbol(coins)
        .groupBy("source", "canonical_symbol", "name")
        .agg(
            count("*").alias("coins"),
            F.min(market_cap_desc).alias("largest"),
            F.sum("market_cap").alias("cap"),
        )
    )
    by_symbol = by_name.groupBy("source", "canonical_symbol").agg(
        F.sum("coins").alias("coins"),
        count("name").alias("distinct_names"),
        F.min("largest")["external_id"].alias("largest_external_id"),
        F.sum("cap").alias("total_market_cap"),
    )
    return by_symbol.filter(col("coins") > 1)


def compute_quality_metrics(
    entities: DataFrame,
    coins: DataFrame,
    stale_before: datetime,
    conflict_threshold: float = 0.05,
) -> DataFrame:
    """Compute coverage, missing prices, freshness and price conflicts per entity, including those without coins."""
    positive_price = when(col("current_price") > 0, col("current_price"))
    min_price = F.min(positive_price)
    max_price = F.max(positive_price)
    metrics = {
        "records": count("*"),
        "source_count": count_distinct("source"),
        "unpriced": count_if(positive_price.isNull()),
        "stale": count_if(col("last_updated") < timestamp_literal(stale_before)),
        "newest_update": F.max("last_updated"),
        "has_primary": bool_or(_is_primary()),
        "price_conflict": exceeds_share(
            max_price - min_price, min_price, conflict_threshold
        ),
    }
    by_symbol = (
        with_canonical_symbol(coins)
        .groupBy(*ENTITY_KEY)
        .agg(*(expr.alias(name) for name, expr in metrics.items()))
    )
    return (
        entities.select(*ENTITY_KEY)
        .join(by_symbol, ENTITY_KEY, "left")
        .fillna(0)
        .fillna(False)
    )


def _is_primary() -> Column:
    return col("source") == PRIMARY_SOURCE
