"""Connectors that define the landing table, reader and validation format of each polled source."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from quoteloom.sources import csv_files, growing_files, market, news
from quoteloom.tables import CSV_FILES, MARKET_PAGES, NEWS_POLLS, POLL_KEY, Table
from quoteloom.validation.formats import (
    CSV_FORMAT,
    MARKET_FORMAT,
    NEWS_FORMAT,
    RecordFormat,
)


@dataclass(frozen=True)
class Connector:
    """The landing table, reader and record format of a polled source.

    ``read`` takes rows of the ``landing`` table and the stored checkpoints, and returns at least one row per poll.
    Each row contains ``feed``, ``polled_at``, the new ``records`` as an array of JSON strings, the first record's
    offset within the poll (``first_ordinal``), the feed's ``next_cursor``, and an ``error_message`` if the poll
    failed.
    """

    landing: Table
    read: Callable[[DataFrame, DataFrame], DataFrame]
    format: RecordFormat
    cursor_counts_rows: bool = False

    @property
    def source(self) -> str:
        return self.format.source

    def fetch(self, landed: DataFrame, checkpoints: DataFrame) -> DataFrame:
        return self.read(landed, checkpoints).select(
            lit(self.source).alias("source"),
            *POLL_KEY,
            "records",
            "first_ordinal",
            "next_cursor",
            "error_message"
        )


MARKET_CONNECTOR = Connector(MARKET_PAGES, market.read_new, MARKET_FORMAT)
CSV_CONNECTOR = Connector(
    CSV_FILES, csv_files.read_new, CSV_FORMAT, cursor_counts_rows=True
)
NEWS_CONNECTOR = Connector(NEWS_POLLS, news.read_new, NEWS_FORMAT)
# Same source as CSV_CONNECTOR, but read directly from the files instead of from landed snapshots.
CSV_FILE_CONNECTOR = Connector(
    growing_files.CSV_LINES, growing_files.read_new, CSV_FORMAT, cursor_counts_rows=True
)

# Listed in ingestion order.
CONNECTORS = (MARKET_CONNECTOR, CSV_CONNECTOR, NEWS_CONNECTOR)
