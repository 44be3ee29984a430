"""Reader for polls saved as plain files instead of landing tables.

    <root>/market_pages/<feed>/20250331T080003Z/page-1.json
    <root>/csv_files/<feed>/20250331T080003Z.csv
    <root>/news_polls/<feed>/20250331T080003Z.json

Pollers save only successful responses, so every file is treated as a first attempt with HTTP status 200.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract,
    try_to_timestamp,
)

from quoteloom.storage.files import SharedFileSystem
from quoteloom.storage.warehouse import empty_table
from quoteloom.tables import Table

_PATH_PATTERN = r"/([^/]+)/(\d{8}T\d{6}Z)(?:/page-(\d{1,9}))?\.(?:json|csv)\z"


def read_dropped_files(spark: SparkSession, root: str, landing: Table) -> DataFrame:
    """Read a source's files as rows of its ``landing`` table, ignoring files that do not match the path pattern."""
    directory = f"{root.rstrip('/')}/{landing.name}"
    if not SharedFileSystem(spark, directory).exists(directory):
        return empty_table(spark, landing)
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(directory)
    )
    feed, poll_time, page = (
        regexp_extract("path", _PATH_PATTERN, group) for group in (1, 2, 3)
    )
    text = make_valid_utf8(col("content").cast("string"))
    columns = {
        "feed": feed,
        "polled_at": try_to_timestamp(poll_time, lit("yyyyMMdd'T'HHmmssX")),
        "page": coalesce(page.try_cast("int"), lit(1)),
        "attempt": lit(1),
        "http_status": lit(200),
        "body": text,
        "content": text,
    }
    return files.select(
        *(columns[name].alias(name) for name in landing.columns)
    ).dropna(subset="polled_at")
