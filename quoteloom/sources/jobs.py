"""Jobs that read landed polls."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quoteloom.operators.concurrency import run_concurrently
from quoteloom.sources import csv_files, market, news
from quoteloom.sources.connectors import CONNECTORS
from quoteloom.sources.deliveries import (
    RAW_ARCHIVE,
    summarize_cursor_changes,
    build_deliveries,
)
from quoteloom.sources.stored import read_table
from quoteloom.storage.scratch import materialize
from quoteloom.storage.warehouse import Warehouse
from quoteloom.tables import CHECKPOINTS, CSV_FILES, MARKET_PAGES, NEWS_POLLS


def scan_market_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split landed market pages into records, stopping at each poll's first missing or invalid page."""
    return market.scan_records(read_table(spark, data_dir, MARKET_PAGES))


def market_poll_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each market poll as complete, partial, empty or failed, and count its retries."""
    return market.summarize_polls(read_table(spark, data_dir, MARKET_PAGES))


def market_retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the retry recovery rate of failed page requests by failure cause."""
    return market.summarize_retries(read_table(spark, data_dir, MARKET_PAGES))


def scan_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed CSV snapshots into records of string values, mapped to columns by header name."""
    return csv_files.scan_records(read_table(spark, data_dir, CSV_FILES))


def csv_rows_after_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the CSV records appended since each file was last read."""
    return csv_files.new_records(
        read_table(spark, data_dir, CSV_FILES), read_table(spark, data_dir, CHECKPOINTS)
    )


def scan_news_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split landed news documents into one row per item."""
    return news.scan_items(read_table(spark, data_dir, NEWS_POLLS))


def news_items_until_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the new items in each news poll, stopping at the last seen item."""
    return news.get_new_items(
        read_table(spark, data_dir, NEWS_POLLS),
        read_table(spark, data_dir, CHECKPOINTS),
    )


def next_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run an ingestion and report each feed's poll count, new record count and next cursor."""
    return summarize_cursor_changes(
        _fetch_all(spark, data_dir), read_table(spark, data_dir, CHECKPOINTS)
    )


def archive_raw_records(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Append all fetched records to the raw archive without validation, so that they can be replayed later.

    Polls that are already archived are skipped.
    """
    records = build_deliveries(_fetch_all(spark, data_dir)).filter(
        col("ordinal").isNotNull()
    )
    with Warehouse(spark, output_dir).transaction() as transaction:
        if transaction.has(RAW_ARCHIVE):
            poll_times = (
                read_table(spark, data_dir, connector.landing).select("polled_at")
                for connector in CONNECTORS
            )
            min_polled_at = (
                reduce(DataFrame.union, poll_times).agg(F.min("polled_at")).scalar()
            )
            recently_archived = transaction.read(RAW_ARCHIVE).filter(
                col("ingested_at") >= min_polled_at
            )
            records = records.join(
                materialize(recently_archived.select("run_id").distinct()),
                "run_id",
                "left_anti",
            )
        transaction.append(RAW_ARCHIVE, records)
    return transaction.read(RAW_ARCHIVE).select(
        "source", "feed", "ingested_at", "ordinal", "external_id", "raw_json"
    )


def _fetch_all(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoints = read_table(spark, data_dir, CHECKPOINTS)
    fetch_tasks = [
        partial(
            connector.fetch, read_table(spark, data_dir, connector.landing), checkpoints
        )
        for connector in CONNECTORS
    ]
    return reduce(DataFrame.unionByName, run_concurrently(spark, fetch_tasks))
