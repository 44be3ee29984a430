"""Table maintenance. These operations rewrite whole tables, so they run between ingestions, not as part of them."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    isnull,
    lit,
    when,
)

from quoteloom.drift.reports import DRIFT_ENTRIES
from quoteloom.functions.times import timestamp_literal
from quoteloom.operators.concurrency import run_concurrently
from quoteloom.operators.joins import lookup
from quoteloom.plans.ledger import ATTEMPTS, POLL_RUNS
from quoteloom.runs.statistics import failed
from quoteloom.sources.deliveries import RAW_ARCHIVE
from quoteloom.storage.scratch import materialize
from quoteloom.storage.warehouse import Transaction
from quoteloom.tables import (
    CHECKPOINTS,
    COIN_UPDATES,
    COINS,
    ENTITIES,
    FAILED,
    MAPPINGS,
    QUARANTINE,
    STARTED,
    Table,
)

ABANDONED_RUN_MESSAGE = "The run never finished and was closed"

# Tables that gain a directory with every batch, and their sort columns: the source first, then the lookup columns.
COMPACTION_LAYOUTS = (
    (COINS, ("source", "external_id")),
    (MAPPINGS, ("source", "external_id")),
    (ENTITIES, ("primary_source", "canonical_symbol")),
    (CHECKPOINTS, ("source", "feed")),
    (POLL_RUNS, ("source", "started_at", "run_id")),
    (ATTEMPTS, ("source", "started_at", "run_id")),
    (RAW_ARCHIVE, ("source", "ingested_at", "raw_id")),
    (COIN_UPDATES, ("source", "ingested_at", "update_id")),
    (QUARANTINE, ("source", "run_id", "raw_id")),
    (DRIFT_ENTRIES, ("source", "detected_at", "drift_id")),
)


def compact(transaction: Transaction) -> DataFrame:
    """Rewrite each table in ``COMPACTION_LAYOUTS`` as one directory of sorted files, keeping all rows and columns."""

    def compact_table(table: Table, sort_columns: tuple[str, ...]) -> DataFrame:
        table = transaction.as_stored(table)
        compacted = transaction.replace(
            table, transaction.read(table).orderBy(*sort_columns)
        )
        return compacted.groupBy(
            lit(table.name).alias("table_name"), col(sort_columns[0]).alias("source")
        ).agg(
            count("*").alias("rows"),
            count_distinct("_metadata.file_path").alias("files"),
        )

    steps = [
        partial(compact_table, table, columns)
        for table, columns in COMPACTION_LAYOUTS
        if transaction.has(table)
    ]
    return reduce(DataFrame.union, run_concurrently(transaction.spark, steps))


def roll_back(transaction: Transaction, deadline: datetime) -> DataFrame:
    """Apply the plan from ``plan_rollback`` to the ledger, the raw archive and the update log, and return it."""
    tables = (
        transaction.read(table) for table in (POLL_RUNS, RAW_ARCHIVE, COIN_UPDATES)
    )
    rollback_plan = materialize(plan_rollback(*tables, deadline))
    runs_to_purge = rollback_plan.filter(col("action") != "kept").select("run_id")

    def purge_rows(table: Table, id_column: str) -> None:
        table = transaction.as_stored(table)
        transaction.replace(
            table,
            lookup(
                transaction.read(table),
                runs_to_purge,
                ["run_id"],
                "left_anti",
                spread_by=id_column,
            ),
        )

    def fail_abandoned_runs(table: Table) -> None:
        table = transaction.as_stored(table)
        values = {"status": FAILED, "error_message": ABANDONED_RUN_MESSAGE}
        changes = {
            name: when(_is_abandoned(deadline), value).otherwise(col(name))
            for name, value in values.items()
        }
        transaction.replace(table, transaction.read(table).withColumns(changes))

    steps = [
        partial(purge_rows, RAW_ARCHIVE, "raw_id"),
        partial(purge_rows, COIN_UPDATES, "update_id"),
    ]
    steps += [
        partial(fail_abandoned_runs, table)
        for table in (POLL_RUNS, ATTEMPTS)
        if transaction.has(table)
    ]
    run_concurrently(transaction.spark, steps)
    return rollback_plan


def plan_rollback(
    runs: DataFrame, archive: DataFrame, updates: DataFrame, deadline: datetime
) -> DataFrame:
    """Return each run id's rollback ``action``, its resulting status, and its counts of kept and removed rows.

    A failed run is 'rolled_back'. A run that started before the deadline and never finished is 'abandoned'. A run
    missing from the ledger is 'orphaned' if all its rows were ingested before the deadline. All others are 'kept'.
    """

    def aggregate_by_run(df: DataFrame, count_expr: Column, name: str) -> DataFrame:
        return df.groupBy("run_id").agg(
            count_expr.alias(name), F.max("ingested_at").alias(f"last_of_{name}")
        )

    run_totals = (
        runs.select("run_id", "status", "started_at")
        .join(aggregate_by_run(archive, count("*"), "raw"), "run_id", "full")
        .join(
            aggregate_by_run(updates, count_distinct("update_id"), "updates"),
            "run_id",
            "full",
        )
    )
    is_orphaned = isnull("status") & (
        greatest("last_of_raw", "last_of_updates") < timestamp_literal(deadline)
    )
    action = (
        when(failed(), "rolled_back")
        .when(_is_abandoned(deadline), "abandoned")
        .when(is_orphaned, "orphaned")
    )
    counts = [
        coalesce(when(condition, col(name)), lit(0)).alias(f"{name}_{suffix}")
        for name in ("raw", "updates")
        for suffix, condition in (
            ("kept", action.isNull()),
            ("removed", action.isNotNull()),
        )
    ]
    status = when(_is_abandoned(deadline), FAILED).otherwise(col("status"))
    return run_totals.select(
        "run_id",
        action.otherwise("kept").alias("action"),
        status.alias("status"),
        *counts,
    )


def _is_abandoned(deadline: datetime) -> Column:
    return (col("status") == STARTED) & (
        col("started_at") < timestamp_literal(deadline)
    )
