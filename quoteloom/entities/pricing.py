"""Compare and reconcile prices across each entity's coins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    min_by,
    shiftright,
    struct,
    when,
)

from quoteloom.coins.prices import filter_priced
from quoteloom.entities.resolution import ENTITY_KEY, with_canonical_symbol
from quoteloom.functions.numbers import exceeds_share, mean, ratio, relative_change
from quoteloom.operators.joins import lookup
from quoteloom.operators.ordered import OrderedGroups, row_number
from quoteloom.storage.scratch import materialize
from quoteloom.tables import AMOUNT_COLUMNS, Table

PRICE_REVIEW = Table(
    "price_review",
    {
        "coin_id": "bigint",
        "canonical_symbol": "string",
        "source": "string",
        "external_id": "string",
        "current_price": AMOUNT_COLUMNS["current_price"],
        "median_price": AMOUNT_COLUMNS["current_price"],
    },
)


def compute_price_spreads(entities: DataFrame, coins: DataFrame) -> DataFrame:
    """Return the min price, max price and relative spread for each entity priced by at least two sources."""
    by_source = (
        with_canonical_symbol(filter_priced(coins))
        .groupBy(*ENTITY_KEY, "source")
        .agg(F.min("current_price").alias("low"), F.max("current_price").alias("high"))
    )
    by_entity = by_source.groupBy(*ENTITY_KEY).agg(
        count("*").alias("source_count"),
        F.min("low").alias("min_price"),
        F.max("high").alias("max_price"),
        min_by("source", struct("low", "source")).alias("min_source"),
        min_by("source", struct(-col("high"), "source")).alias("max_source"),
        relative_change(F.max("high"), F.min("low")).alias("spread"),
    )
    return by_entity.filter(col("source_count") > 1).join(
        entities.select(*ENTITY_KEY), ENTITY_KEY
    )


def flag_outliers(
    entities: DataFrame, coins: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Return priced, linked coins with their entity's exact ``median_price`` and an ``is_outlier`` flag.

    Uses the lower median, computed by rank because Spark's exact percentile collects all
    values of a group in a single task.
    """
    quotes = with_canonical_symbol(filter_priced(coins))
    median_ranks = (
        quotes.groupBy(*ENTITY_KEY)
        .agg(shiftright(count("*") + 1, 1).alias("rank"))
        .join(entities.select(*ENTITY_KEY), ENTITY_KEY)
    )
    ranked = OrderedGroups(quotes, ENTITY_KEY, ["current_price", "coin_id"]).scan(
        quotes, rank=row_number()
    )
    medians = ranked.join(median_ranks, [*ENTITY_KEY, "rank"]).select(
        *ENTITY_KEY, col("current_price").alias("median_price")
    )
    median = col("median_price")
    return lookup(
        quotes, materialize(medians), ENTITY_KEY, spread_by="coin_id"
    ).withColumn(
        "is_outlier",
        exceeds_share(F.abs(col("current_price") - median), median, threshold),
    )


def compute_consensus_prices(flagged_quotes: DataFrame) -> DataFrame:
    """Compute each entity's volume-weighted mean price excluding outliers, or the simple mean if it has no volume."""
    price = when(~col("is_outlier"), col("current_price"))
    weight = when(~col("is_outlier") & (col("volume_24h") > 0), col("volume_24h"))
    weighted_mean = ratio(
        F.sum(price.cast("double") * weight.cast("double")), F.sum(weight)
    )
    return flagged_quotes.groupBy(*ENTITY_KEY).agg(
        count("*").alias("priced_records"),
        F.max("median_price").alias("median_price"),
        count_if("is_outlier").alias("outliers"),
        coalesce(weighted_mean, mean(price)).alias("consensus_price"),
    )
