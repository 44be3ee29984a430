"""Select each entity's primary source based on the predicted match confidence of its coins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, struct

from quoteloom.entities.resolution import (
    ENTITY_KEY,
    link_confidence,
    with_canonical_symbol,
)
from quoteloom.operators.joins import lookup
from quoteloom.tables import COIN_KEY, MAPPINGS, PRIMARY_SOURCE

_SCORE_TYPE = MAPPINGS.columns["confidence"]


def with_confidence(coins: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return each coin's predicted ``confidence`` and an ``is_scored`` flag. Unscored coins default to 1."""
    scores = predictions.select(
        "coin_id", F.round("confidence", 3).cast(_SCORE_TYPE).alias("score")
    )
    return with_canonical_symbol(coins.join(scores, "coin_id", "left")).select(
        *COIN_KEY,
        *ENTITY_KEY,
        coalesce("score", link_confidence()).alias("confidence"),
        col("score").isNotNull().alias("is_scored"),
    )


def select_primary_sources(entities: DataFrame, scored_coins: DataFrame) -> DataFrame:
    """Return mean confidence per entity and source, marking the highest as primary. Ties prefer ``PRIMARY_SOURCE``."""
    # Round half up in integer thousandths to avoid double rounding.
    mean = expr(
        "(CAST(sum(confidence) * 2000 AS bigint) + count(*)) div (2 * count(*)) * 0.001"
    ).cast(_SCORE_TYPE)
    source_stats = scored_coins.groupBy(*ENTITY_KEY, "source").agg(
        count("*").alias("records"),
        count_if("is_scored").alias("scored_records"),
        mean.alias("confidence"),
    )
    sort_key = struct(-col("confidence"), col("source") != PRIMARY_SOURCE, "source")
    best_sources = source_stats.groupBy(*ENTITY_KEY).agg(
        F.min(sort_key)["source"].alias("winner")
    )
    entity_lookup = best_sources.join(
        entities.select(*ENTITY_KEY, "entity_id", "primary_source"), ENTITY_KEY
    )
    return lookup(
        source_stats, entity_lookup, ENTITY_KEY, spread_by="source", like=scored_coins
    ).select(
        "entity_id",
        "source",
        "canonical_symbol",
        "records",
        "scored_records",
        "confidence",
        (col("source") == col("winner")).alias("is_primary"),
        (col("source") == col("primary_source")).alias("was_primary"),
    )


def build_scored_mappings(
    scored_coins: DataFrame, source_selection: DataFrame
) -> DataFrame:
    """Build a mapping for each coin that has an entity, with its confidence and primary source flag."""
    primary_flags = source_selection.select(*ENTITY_KEY, "source", "is_primary")
    return lookup(
        scored_coins, primary_flags, [*ENTITY_KEY, "source"], spread_by="external_id"
    )


def update_primary_sources(
    entities: DataFrame, source_selection: DataFrame
) -> DataFrame:
    """Set each entity's ``primary_source`` to the selected source. Entities without coins are unchanged."""
    primary_sources = source_selection.filter("is_primary").select(
        "entity_id", "source"
    )
    selected_source = coalesce("source", "primary_source")
    return entities.join(primary_sources, "entity_id", "left").withColumn(
        "primary_source", selected_source
    )
