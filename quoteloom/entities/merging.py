"""Merge each group of near-duplicate entities into its oldest entity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, when

from quoteloom.entities.duplicates import find_near_duplicate_entities
from quoteloom.entities.resolution import (
    ENTITY_KEY,
    with_mapping_columns,
    with_canonical_symbol,
)
from quoteloom.operators.graph import connected_components
from quoteloom.operators.joins import lookup
from quoteloom.operators.latest import first_per_key
from quoteloom.storage.scratch import materialize
from quoteloom.tables import Table

# Maps each retired entity's symbol to the surviving entity.
ALIASES = Table(
    "entity_aliases",
    {"alias": "string", "survivor_id": "bigint", "survivor_symbol": "string"},
)


def resolve_symbol_aliases(records: DataFrame, aliases: DataFrame) -> DataFrame:
    """Replace each retired ``symbol`` with its survivor's symbol so the retired entity is not recreated."""
    survivors = aliases.select(
        col("alias").alias("canonical_symbol"), "survivor_symbol"
    )
    salt_key = struct("external_id", "last_updated")
    joined = lookup(
        with_canonical_symbol(records),
        survivors,
        ENTITY_KEY,
        "left",
        spread_by=salt_key,
    )
    return joined.withColumn("symbol", coalesce("survivor_symbol", "symbol")).select(
        *records.columns
    )


def plan_merges(
    entities: DataFrame, coins: DataFrame, max_name_distance: int
) -> DataFrame:
    """Return each entity with its group's survivor and its coin counts before and after the merge.

    Groups are connected components of near duplicates. The earliest created entity survives, with ties broken by ID.
    """
    edges = (
        find_near_duplicate_entities(entities, max_name_distance)
        .select("symbol_a", "symbol_b")
        .toDF("src", "dst")
    )
    coin_counts = (
        with_canonical_symbol(coins)
        .groupBy(*ENTITY_KEY)
        .agg(count("*").alias("coins_before"))
    )
    members = materialize(
        entities.select("entity_id", "canonical_symbol", "created_at")
        .join(
            connected_components(edges).toDF("canonical_symbol", "component"),
            ENTITY_KEY,
            "left",
        )
        .join(coin_counts, ENTITY_KEY, "left")
        .withColumn("component", coalesce("component", "canonical_symbol"))
        .fillna({"coins_before": 0})
    )
    groups = first_per_key(
        members,
        ["component"],
        ["created_at", "entity_id"],
        [
            col("entity_id").alias("survivor_id"),
            col("canonical_symbol").alias("survivor_symbol"),
        ],
        count("*").alias("group_size"),
        F.sum("coins_before").alias("group_coins"),
    )
    return lookup(members, groups, ["component"], spread_by="entity_id").select(
        "entity_id",
        "canonical_symbol",
        "survivor_id",
        "survivor_symbol",
        "group_size",
        "coins_before",
        when(col("entity_id") == col("survivor_id"), col("group_coins"))
        .otherwise(0)
        .alias("coins_after"),
    )


def drop_retired_entities(entities: DataFrame, merge_plan: DataFrame) -> DataFrame:
    return entities.join(_filter_retired(merge_plan), "entity_id", "left_anti")


def build_merged_mappings(coins: DataFrame, merge_plan: DataFrame) -> DataFrame:
    """Map each coin that has an entity to the surviving entity."""
    linked_coins = lookup(
        with_canonical_symbol(coins), merge_plan, ENTITY_KEY, spread_by="coin_id"
    )
    return with_mapping_columns(
        linked_coins.withColumn("symbol", col("survivor_symbol"))
    )


def build_merged_aliases(aliases: DataFrame, merge_plan: DataFrame) -> DataFrame:
    """Add aliases for newly retired symbols, and redirect existing aliases whose target is being retired."""
    new_aliases = _filter_retired(merge_plan).select(
        col("canonical_symbol").alias("alias"), "survivor_id", "survivor_symbol"
    )
    redirects = new_aliases.toDF("survivor_symbol", "next_id", "next_symbol")
    updated_aliases = aliases.join(redirects, "survivor_symbol", "left").select(
        "alias",
        coalesce("next_id", "survivor_id"),
        coalesce("next_symbol", "survivor_symbol"),
    )
    return new_aliases.union(updated_aliases)


def _filter_retired(merge_plan: DataFrame) -> DataFrame:
    return merge_plan.filter(col("entity_id") != col("survivor_id"))
