"""Scheduler that runs ingestion as streaming queries over the landing directories.

Each source has its own query and checkpoint. Every cycle starts the query and runs it until all available data is
processed. A failed batch terminates only that query, and the next cycle retries the same files.
"""

from collections.abc import Callable
from datetime import timedelta
from functools import partial
from threading import Event
from time import monotonic

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from quoteloom import defaults
from quoteloom.plans.ingestion import BatchHandler, Ingestion
from quoteloom.storage.warehouse import Warehouse
from quoteloom.streaming.sink import start_foreach_batch
from quoteloom.tables import Table

# Reads a landing table as a streaming DataFrame.
LandingReader = Callable[[Table], DataFrame]

ALL_SOURCES = Ingestion(overlap_sources=True)


def run_cycle(
    landing: LandingReader, warehouse: Warehouse, ingestion: Ingestion = ALL_SOURCES
) -> dict[str, Exception]:
    """Ingest files that arrived since the last cycle and return the error for each failed source."""
    return ingestion.run(warehouse, partial(_supply_new_files, landing, warehouse))


def run_scheduler(
    landing: LandingReader,
    warehouse: Warehouse,
    interval: timedelta = defaults.POLL_INTERVAL,
    ingestion: Ingestion = ALL_SOURCES,
    stop: Event | None = None,
) -> None:
    """Start a cycle every ``interval`` until ``stop`` is set, continuing after source failures."""
    stop = stop or Event()
    while not stop.is_set():
        next_cycle_at = monotonic() + interval.total_seconds()
        run_cycle(landing, warehouse, ingestion)
        stop.wait(next_cycle_at - monotonic())


def _supply_new_files(
    landing: LandingReader, warehouse: Warehouse, table: Table, ingest: BatchHandler
) -> None:
    """Stream new files to ``ingest``. Replaying a batch after a restart is safe because its polls have run records."""
    errors = []

    def handle_batch(batch_df: DataFrame, _batch_id: int) -> None:
        try:
            _ingest_cached(batch_df, ingest)
        except Exception as error:
            errors.append(error)
            raise

    try:
        start_foreach_batch(
            landing(table), warehouse, table.name, handle_batch, interval=None
        ).awaitTermination()
    except StreamingQueryException:
        if errors:
            raise errors[0] from None
        raise


def _ingest_cached(batch_df: DataFrame, ingest: BatchHandler) -> None:
    try:
        ingest(batch_df.persist())
    finally:
        batch_df.unpersist()
