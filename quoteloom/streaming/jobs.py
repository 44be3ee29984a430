"""Streaming job entry points.

Each job reads a table's files in ``data_dir`` as a stream, processes all available data and returns its
output table. Rerunning with the same ``output_dir`` resumes from the checkpoint. To keep a stream running,
call its ``start_`` function with a trigger interval.
"""

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quoteloom import defaults
from quoteloom.plans import ledger
from quoteloom.plans.faults import InjectedFault, WorkerStopped
from quoteloom.plans.ingestion import open_warehouse
from quoteloom.sources.stored import bootstrap_tables, stream_table
from quoteloom.storage.warehouse import Warehouse
from quoteloom.streaming import alerts, polls, updates
from quoteloom.tables import CHECKPOINTS, COIN_UPDATES, COINS, RAW_RECORDS, SERVICE_LOGS


def scheduled_ingest_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    keep_running: bool = False,
    interval: timedelta = defaults.POLL_INTERVAL,
    landing_dir: str | None = None,
    faults: Sequence[InjectedFault] = (),
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest new polls from all sources, reading from ``landing_dir`` if given, and return the coins table.

    With ``keep_running``, check for new polls every ``interval`` instead of stopping once caught up. Source
    failures are recorded and retried in the next cycle.
    """
    warehouse = open_warehouse(spark, data_dir, output_dir)
    landing_reader = partial(stream_table, spark, landing_dir or data_dir)
    ingestion = replace(polls.ALL_SOURCES, faults=faults)
    if keep_running:
        polls.run_scheduler(landing_reader, warehouse, interval, ingestion)
    else:
        polls.run_cycle(landing_reader, warehouse, ingestion)
    return warehouse.read(COINS).drop("coin_id")


def survive_source_failures(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str | None = None,
    faults: Sequence[InjectedFault] = (),
    output_dir: str | None = None,
) -> DataFrame:
    """Run one scheduler cycle, injecting any ``faults``, and return the status of each source and feed."""
    warehouse = Warehouse(spark, output_dir)
    with suppress(WorkerStopped):
        scheduled_ingest_stream(
            spark,
            data_dir,
            landing_dir=landing_dir,
            faults=faults,
            output_dir=warehouse.root,
        )
    snapshot = warehouse.snapshot()
    feeds = snapshot.read(CHECKPOINTS).select(*CHECKPOINTS.key, "status", "last_cursor")
    feed_status = ledger.with_last_attempt(feeds, snapshot.read(ledger.ATTEMPTS))
    progress = ledger.with_archived_row_count(
        feed_status, snapshot.read(ledger.POLL_RUNS), ledger.archived_row_count()
    )
    return progress.select(
        *CHECKPOINTS.key, "attempt_status", "status", "last_cursor", "raw_rows"
    )


def stream_upsert_coins(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str | None = None,
    files_per_trigger: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert streamed coin updates, from ``landing_dir`` if given, handling late and duplicate records."""
    warehouse = Warehouse(spark, output_dir)
    with warehouse.transaction() as transaction:
        bootstrap_tables(transaction, data_dir, COINS)
    stream = stream_table(
        spark, landing_dir or data_dir, COIN_UPDATES, files_per_trigger
    )
    updates.start_coin_upserts(stream, warehouse).awaitTermination()
    return warehouse.read(updates.STREAMED_COINS).drop("coin_id", "created_by_stream")


def stream_dedup_updates(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_trigger: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Deduplicate the update stream, dropping records that are redelivered or polled again."""
    warehouse = Warehouse(spark, output_dir)
    stream = stream_table(spark, data_dir, COIN_UPDATES, files_per_trigger)
    updates.start_deduplication(stream, warehouse).awaitTermination()
    return warehouse.read(updates.DISTINCT_RECORDS)


def stream_ingest_volume(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_trigger: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Count total, unpriced and delayed updates in the stream per source and day."""
    warehouse = Warehouse(spark, output_dir)
    stream = stream_table(spark, data_dir, COIN_UPDATES, files_per_trigger)
    updates.start_volume_tracking(stream, warehouse).awaitTermination()
    return warehouse.read(updates.INGEST_VOLUME)


def stream_new_field_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_trigger: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Alert on each unexpected field in the raw market stream, with the run in which it first appeared."""
    warehouse = Warehouse(spark, output_dir)
    stream = stream_table(spark, data_dir, RAW_RECORDS, files_per_trigger)
    alerts.start_new_field_alerts(stream, warehouse).awaitTermination()
    return warehouse.read(alerts.NEW_FIELD_ALERTS)


def stream_error_rate_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_trigger: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Alert on each one-hour sliding window whose server error rate exceeds the threshold."""
    warehouse = Warehouse(spark, output_dir)
    stream = stream_table(spark, data_dir, SERVICE_LOGS, files_per_trigger)
    alerts.start_error_rate_alerts(stream, warehouse).awaitTermination()
    return alerts.get_active_alerts(warehouse.snapshot(), alerts.ERROR_RATE_ALERTS)


def stream_price_divergence(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_trigger: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Alert on each entity and day whose closing price spread across sources exceeds the threshold."""
    warehouse = Warehouse(spark, output_dir)
    stream = stream_table(spark, data_dir, COIN_UPDATES, files_per_trigger)
    alerts.start_divergence_alerts(stream, warehouse).awaitTermination()
    return alerts.get_active_alerts(warehouse.snapshot(), alerts.DIVERGENCE_ALERTS)
