"""Upserts into the coins table. The last ingested update wins, even if its event time is earlier."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, when

from quoteloom.coins.timeline import UPDATE_ORDER, build_timeline
from quoteloom.functions.text import surrogate_id
from quoteloom.functions.times import timestamp_literal
from quoteloom.operators.joins import lookup
from quoteloom.operators.latest import first_per_key, last_per_key
from quoteloom.tables import COIN_KEY, COIN_UPDATES, COIN_VALUE_COLUMNS, SUCCESS

# The update log after compaction, where one row can represent multiple updates.
COMPACTED_UPDATES = COIN_UPDATES.with_columns(
    first_ingested_at="timestamp", folded_updates="bigint"
)


def apply_updates(
    coins: DataFrame, updates: DataFrame, order: Sequence[Column | str] = UPDATE_ORDER
) -> DataFrame:
    """Upsert the updates in ``order`` and return the coins table with the ``run_id`` of each coin's last update.

    Requires a single shuffle. The operation is idempotent, and updates do not need to be deduplicated first.
    """
    stored_id = F.min(when(~col("is_update"), col("update_id")))
    return last_per_key(
        build_timeline(coins, updates),
        COIN_KEY,
        ["is_update", *order],
        [*COIN_VALUE_COLUMNS, col("ingested_at").alias("updated_at"), "run_id"],
        coalesce(F.min("created_at"), F.min("ingested_at")).alias("created_at"),
        coalesce(stored_id, surrogate_id(*COIN_KEY)).alias("coin_id"),
    )


def filter_by_successful_runs(
    df: DataFrame, runs: DataFrame, id_column: str, completed_by: datetime | None = None
) -> DataFrame:
    """Keep rows from successful runs, optionally only those completed by ``completed_by``. Runs are all-or-nothing."""
    successful_runs = runs.filter(col("status") == SUCCESS)
    if completed_by:
        successful_runs = successful_runs.filter(
            col("completed_at") <= timestamp_literal(completed_by)
        )
    return lookup(
        df,
        successful_runs.select("run_id"),
        ["run_id"],
        "left_semi",
        spread_by=id_column,
    )


def rebuild_coins(valid_records: DataFrame) -> DataFrame:
    """Rebuild the coins table from valid records alone, with each coin's record count in ``versions``."""
    return last_per_key(
        valid_records,
        COIN_KEY,
        ["ingested_at", "feed", "raw_id"],
        COIN_VALUE_COLUMNS,
        surrogate_id(*COIN_KEY).alias("coin_id"),
        F.min("ingested_at").alias("created_at"),
        F.max("ingested_at").alias("updated_at"),
        count("*").alias("versions"),
    )


def count_upsert_outcomes(coins: DataFrame, updates: DataFrame) -> DataFrame:
    """Count inserted coins, updated coins and updates superseded within the same run, per source and run."""
    distinct_updates = updates.select(*COIN_KEY, "run_id", "update_id").distinct()
    run_counts = distinct_updates.groupBy("source", "run_id").agg(
        count("*").alias("updates"),
        count_distinct("external_id").alias("distinct_coins"),
    )
    insert_counts = (
        first_per_key(updates, COIN_KEY, UPDATE_ORDER, ["run_id"])
        .join(coins, list(COIN_KEY), "left_anti")
        .groupBy("source", "run_id")
        .agg(count("*").alias("inserted"))
    )
    num_inserted = coalesce("inserted", lit(0))
    return run_counts.join(insert_counts, ["source", "run_id"], "left").select(
        "source",
        "run_id",
        "distinct_coins",
        num_inserted.alias("inserted"),
        (col("distinct_coins") - num_inserted).alias("updated"),
        (col("updates") - col("distinct_coins")).alias("superseded"),
    )


def compact_log(log: DataFrame, cutoff: datetime) -> DataFrame:
    """Deduplicate the log, then keep each coin's last update ingested before ``cutoff`` and all later updates.

    ``log`` has the ``COMPACTED_UPDATES`` schema, with null compaction columns in rows that were never compacted.
    This allows repeated compaction without losing update counts.
    """
    distinct_updates = log.distinct()
    is_before_cutoff = col("ingested_at") < timestamp_literal(cutoff)
    first_ingested = coalesce("first_ingested_at", "ingested_at")
    num_updates = coalesce("folded_updates", lit(1))
    compacted = last_per_key(
        distinct_updates.filter(is_before_cutoff),
        COIN_KEY,
        UPDATE_ORDER,
        ["update_id", "run_id", *COIN_VALUE_COLUMNS, "ingested_at"],
        F.min(first_ingested).alias("first_ingested_at"),
        F.sum(num_updates).alias("folded_updates"),
    )
    recent = distinct_updates.filter(~is_before_cutoff).withColumns(
        {"first_ingested_at": first_ingested, "folded_updates": num_updates}
    )
    return recent.unionByName(compacted)
