"""Ingestion jobs.

Each job ingests the polls that have landed in ``data_dir`` into the warehouse at ``output_dir``. A new
warehouse is bootstrapped from the checkpoints, coins and entities in ``data_dir``. Reruns with the same
``output_dir`` are incremental and process only newly landed polls.
"""

from collections.abc import Callable
from contextlib import suppress
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quoteloom import defaults
from quoteloom.functions.times import timestamp_literal
from quoteloom.plans import maintenance
from quoteloom.plans.faults import COMMIT, InjectedFault, WorkerStopped
from quoteloom.plans.in_place import ingest_files
from quoteloom.plans.ingestion import (
    Ingestion,
    SourceError,
    single_batch_supplier,
    open_warehouse,
)
from quoteloom.plans.ledger import POLL_RUNS, get_feed_progress
from quoteloom.sources.connectors import (
    CSV_CONNECTOR,
    MARKET_CONNECTOR,
    NEWS_CONNECTOR,
    Connector,
)
from quoteloom.sources.deliveries import RAW_ARCHIVE
from quoteloom.sources.dropped_files import read_dropped_files
from quoteloom.sources.stored import bootstrap_tables, has_table, read_table
from quoteloom.storage.warehouse import Warehouse
from quoteloom.tables import CHECKPOINTS, COIN_UPDATES, COINS, MARKET, POLL_KEY, Table


def ingest_market(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Ingest the landed market pages and return that source's coins."""
    return _ingest_source(spark, data_dir, MARKET_CONNECTOR, output_dir)


def ingest_csv(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Ingest the rows that were appended to the CSV files and return that source's coins."""
    return _ingest_source(spark, data_dir, CSV_CONNECTOR, output_dir)


def ingest_news(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Ingest previously unseen news items and return all articles, which are stored in the coins table."""
    return _ingest_source(spark, data_dir, NEWS_CONNECTOR, output_dir)


def ingest_all_sources(
    spark: SparkSession,
    data_dir: str,
    *,
    files_dir: str | None = None,
    overlap_sources: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest market, CSV and news polls and return the run records.

    A source that fails in any step does not stop the others. It is recorded as a failed run with a null feed. If
    ``files_dir`` is set, polls are read from plain files there; see ``sources.dropped_files``. With
    ``overlap_sources``, sources run concurrently but commit in order, which is faster and produces the same tables.
    """
    reader = (
        partial(read_dropped_files, spark, files_dir)
        if files_dir
        else partial(read_table, spark, data_dir)
    )
    warehouse = open_warehouse(spark, data_dir, output_dir)
    Ingestion(overlap_sources=overlap_sources).run(
        warehouse, single_batch_supplier(reader)
    )
    return warehouse.read(POLL_RUNS).select(
        "source",
        *POLL_KEY,
        "run_id",
        "status",
        col("records_processed").cast("long"),
        col("records_failed").cast("long"),
        "error_message",
    )


def resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    *,
    stop_at: datetime = defaults.PERIOD_END,
    output_dir: str | None = None,
) -> DataFrame:
    """Simulate crash recovery and return the feed checkpoints, which must match those of an uninterrupted ingestion.

    The polls before ``stop_at`` are ingested first. The next batch is written, but a simulated worker
    crash prevents its commit. The ingestion is then restarted.
    """
    reader = partial(read_table, spark, data_dir)
    warehouse = open_warehouse(spark, data_dir, output_dir)
    ingestion = Ingestion(overlap_sources=True)
    is_before_stop = col("polled_at") < timestamp_literal(stop_at)
    _ingest_or_raise(
        warehouse, ingestion, lambda table: reader(table).filter(is_before_stop)
    )
    with suppress(WorkerStopped):
        _ingest_or_raise(
            warehouse,
            replace(
                ingestion, faults=[InjectedFault(MARKET, COMMIT, stops_worker=True)]
            ),
            reader,
        )
    _ingest_or_raise(warehouse, ingestion, reader)
    snapshot = warehouse.snapshot()
    return get_feed_progress(snapshot.read(CHECKPOINTS), snapshot.read(RAW_ARCHIVE))


def ingest_csv_in_place(
    spark: SparkSession,
    data_dir: str,
    *,
    files_dir: str | None = None,
    polled_at: datetime | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest and return the rows appended to plain CSV files since the last run.

    Files of any name and size are read from ``files_dir``, which defaults to the ``csv`` directory in ``data_dir``.
    Their rows use ``polled_at`` as the ingestion time, which defaults to now.
    """
    warehouse = open_warehouse(spark, data_dir, output_dir)
    return ingest_files(
        warehouse,
        files_dir or f"{data_dir.rstrip('/')}/csv",
        polled_at or datetime.now(UTC),
    )


def roll_back_broken_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    deadline: datetime = defaults.RUN_DEADLINE,
    output_dir: str | None = None,
) -> DataFrame:
    """Delete the rows of failed, abandoned and orphaned runs from the raw archive and the update log.

    A run that started before ``deadline`` and has not finished is considered abandoned and is marked as failed.
    Returns the action taken for each run.
    """
    with Warehouse(spark, output_dir).transaction() as transaction:
        bootstrap_tables(transaction, data_dir, POLL_RUNS, RAW_ARCHIVE, COIN_UPDATES)
        return maintenance.roll_back(transaction, deadline)


def compact_tables(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Compact each table's small per-batch directories into one and return row and file counts by table and source.

    Files are clustered by source, and log tables also by time, so that later scans can skip most of them. Run this
    between ingestions, for example daily, with the warehouse as both ``data_dir`` and ``output_dir``.
    """
    with Warehouse(spark, output_dir).transaction() as transaction:
        existing_tables = [
            table
            for table, _ in maintenance.COMPACTION_LAYOUTS
            if has_table(spark, data_dir, table)
        ]
        bootstrap_tables(transaction, data_dir, COINS, *existing_tables)
        return maintenance.compact(transaction)


def _ingest_source(
    spark: SparkSession, data_dir: str, connector: Connector, output_dir: str | None
) -> DataFrame:
    warehouse = open_warehouse(spark, data_dir, output_dir)
    _ingest_or_raise(
        warehouse, Ingestion([connector]), partial(read_table, spark, data_dir)
    )
    return (
        warehouse.read(COINS).filter(col("source") == connector.source).drop("coin_id")
    )


def _ingest_or_raise(
    warehouse: Warehouse, ingestion: Ingestion, reader: Callable[[Table], DataFrame]
) -> None:
    """Run the ingestion and raise ``SourceError`` for any failures, but only after they have been recorded."""
    if errors := ingestion.run(warehouse, single_batch_supplier(reader)):
        raise SourceError(errors)
