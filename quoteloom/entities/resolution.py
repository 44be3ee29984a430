"""Create master entities and link coins to them.

Coins are matched to entities on canonical symbol only. The first record with a new symbol creates the
entity, which is immutable afterwards.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from quoteloom.coins.timeline import TIMELINE_ORDER, build_timeline
from quoteloom.functions.text import canonical_symbol, surrogate_id, null_if_empty
from quoteloom.operators.joins import lookup
from quoteloom.operators.latest import first_per_key, last_per_key
from quoteloom.tables import COIN_KEY, MAPPINGS, PRIMARY_SOURCE

ENTITY_TYPE = "cryptocurrency"
ENTITY_KEY = ["canonical_symbol"]


def with_canonical_symbol(df: DataFrame) -> DataFrame:
    return df.withColumn("canonical_symbol", canonical_symbol())


def link_confidence() -> Column:
    """Return a confidence of 1 for an exact symbol match. ``entities.confidence`` estimates its real reliability."""
    return lit(1).cast(MAPPINGS.columns["confidence"])


def create_entities(
    records: DataFrame,
    order: Sequence[Column | str],
    entities: DataFrame,
    known_symbols: DataFrame,
) -> DataFrame:
    """Create an entity from the first record of each canonical symbol that is not yet in ``entities``.

    ``records`` must have the coin key, ``coin_id``, ``symbol``, ``name`` and ``created_at``. The result has the
    entity table's columns plus ``primary_external_id`` and ``records``, the record count for the symbol.
    """
    first_records = first_per_key(
        with_canonical_symbol(records),
        ENTITY_KEY,
        order,
        [*COIN_KEY, "coin_id", "name", "created_at"],
        count("*").alias("records"),
    )
    known_names = known_symbols.select(
        col("symbol").alias("canonical_symbol"), col("name").alias("known_name")
    )
    return (
        first_records.join(entities, ENTITY_KEY, "left_anti")
        .join(known_names, ENTITY_KEY, "left")
        .select(
            surrogate_id("canonical_symbol").alias("entity_id"),
            "canonical_symbol",
            coalesce("known_name", null_if_empty("name"), "canonical_symbol").alias(
                "canonical_name"
            ),
            lit(ENTITY_TYPE).alias("entity_type"),
            col("source").alias("primary_source"),
            col("coin_id").alias("primary_coin_id"),
            col("external_id").alias("primary_external_id"),
            "created_at",
            col("created_at").alias("updated_at"),
            "records",
        )
    )


def create_entities_from_ingested(
    ingested: DataFrame,
    order: Sequence[Column | str],
    coins: DataFrame,
    entities: DataFrame,
    known_symbols: DataFrame,
) -> DataFrame:
    """Apply ``create_entities`` to records that have an ``ingested_at`` but no coin id.

    Only each new entity's primary coin is looked up in ``coins``. If it is not stored yet, it gets the
    surrogate id that the upsert will assign.
    """
    records = ingested.withColumns(
        {"coin_id": surrogate_id(*COIN_KEY), "created_at": col("ingested_at")}
    )
    stored_ids = coins.select(*COIN_KEY, "coin_id").toDF(
        "primary_source", "primary_external_id", "stored_id"
    )
    return (
        create_entities(records, order, entities, known_symbols)
        .join(stored_ids, ["primary_source", "primary_external_id"], "left")
        .withColumn("primary_coin_id", coalesce("stored_id", "primary_coin_id"))
        .drop("stored_id")
    )


def with_primary_coin(entities: DataFrame, coins: DataFrame) -> DataFrame:
    """Add a ``primary`` struct with the entity's primary coin row, or null if that coin no longer exists."""
    coin_structs = coins.select(
        col("coin_id").alias("primary_coin_id"), struct(*coins.columns).alias("primary")
    )
    return lookup(
        entities, coin_structs, ["primary_coin_id"], "left", spread_by="entity_id"
    )


def with_mapping_columns(coins: DataFrame) -> DataFrame:
    """Add the columns that link each coin to its entity."""
    return with_canonical_symbol(coins).withColumns(
        {
            "is_primary": (col("source") == PRIMARY_SOURCE).cast("int"),
            "confidence": link_confidence(),
        }
    )


def relink_coins(coins: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each coin's mapping after the updates, with an ``action`` of 'created', 'moved' or 'kept'."""
    stored_symbol = F.max(when(~col("is_update"), col("symbol")))
    latest_coins = last_per_key(
        build_timeline(coins, updates),
        COIN_KEY,
        TIMELINE_ORDER,
        ["symbol"],
        canonical_symbol(stored_symbol).alias("previous_symbol"),
    )
    previous = col("previous_symbol")
    action = (
        when(previous.isNull(), "created")
        .when(previous != col("canonical_symbol"), "moved")
        .otherwise("kept")
    )
    return (
        with_mapping_columns(latest_coins).withColumn("action", action).drop("symbol")
    )
