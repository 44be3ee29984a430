"""Ingest CSV files directly from their source directory."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from quoteloom.functions.times import timestamp_literal
from quoteloom.plans.ingestion import Ingestion, SourceError, single_batch_supplier
from quoteloom.plans.ledger import ATTEMPTS
from quoteloom.runs.statistics import is_successful
from quoteloom.sources.connectors import CSV_FILE_CONNECTOR
from quoteloom.sources.deliveries import RAW_ARCHIVE
from quoteloom.sources.growing_files import poll_files
from quoteloom.storage.warehouse import Warehouse
from quoteloom.tables import CHECKPOINTS, COIN_UPDATES, COIN_VALUE_COLUMNS, CSV


def ingest_files(
    warehouse: Warehouse,
    input_dir: str,
    polled_at: datetime,
    get_feed: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Poll every file under ``input_dir`` once and ingest new records; see ``sources.growing_files``.

    Returns each new record with its row index in the file, the run number and, if valid, its coin columns.
    """
    batch_supplier = single_batch_supplier(
        lambda _: poll_files(
            input_dir, warehouse.read(CHECKPOINTS), polled_at, get_feed
        )
    )
    if errors := Ingestion([CSV_FILE_CONNECTOR]).run(warehouse, batch_supplier):
        raise SourceError(errors)

    snapshot = warehouse.snapshot()
    is_csv = col("source") == CSV
    is_current_run = is_csv & (col("ingested_at") == timestamp_literal(polled_at))
    raw_df = snapshot.read(RAW_ARCHIVE).filter(is_current_run).drop("external_id")
    valid_df = (
        snapshot.read(COIN_UPDATES)
        .filter(is_current_run)
        .withColumnRenamed("update_id", "raw_id")
    )
    return raw_df.join(valid_df, ["run_id", "raw_id"], "left").select(
        "feed",
        col("ordinal").alias("row_index"),
        snapshot.read(ATTEMPTS)
        .filter(is_csv & is_successful())
        .agg(count("*"))
        .scalar()
        .cast("int")
        .alias("run_number"),
        col("external_id").isNotNull().alias("is_valid"),
        "external_id",
        *COIN_VALUE_COLUMNS,
    )
