"""Jobs that validate the raw archive."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quoteloom.sources.stored import has_table, read_raw_records, read_table
from quoteloom.storage.warehouse import Warehouse
from quoteloom.tables import MANUAL_ENTRIES, RAW_RECORDS, UNIFIED_COIN_SCHEMA
from quoteloom.validation import records
from quoteloom.validation.articles import extract_article_details
from quoteloom.validation.formats import (
    CSV_FORMAT,
    MARKET_FORMAT,
    NEWS_FORMAT,
    OTC_DESK_FORMAT,
    POLLED_FORMATS,
    RecordFormat,
)
from quoteloom.validation.routing import (
    UNIFIED_RECORDS,
    quarantine_records,
    route_records,
)
from quoteloom.validation.timestamps import (
    parse_timestamps_lenient,
    parse_timestamps_strict,
)


def normalize_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the valid market records to the unified coin schema."""
    return _normalize(spark, data_dir, MARKET_FORMAT)


def normalize_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the valid CSV records to the unified coin schema, converting strings to decimals and timestamps."""
    return _normalize(spark, data_dir, CSV_FORMAT)


def normalize_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the valid news items to the unified coin schema, with the symbol NEWS and amounts of 0."""
    return _normalize(spark, data_dir, NEWS_FORMAT)


def normalize_added_source(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Normalize valid OTC desk records and quarantine the rest. This source is defined only by its record format."""
    with Warehouse(spark, output_dir).transaction() as transaction:
        unified_df = route_records(
            transaction, read_raw_records(spark, data_dir), [OTC_DESK_FORMAT]
        )
    return unified_df.select("raw_id", *UNIFIED_COIN_SCHEMA)


def unify_sources(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write valid records from the three polled sources to one typed table and quarantine the rest."""
    with Warehouse(spark, output_dir).transaction() as transaction:
        unified_df = route_records(
            transaction, read_raw_records(spark, data_dir), POLLED_FORMATS
        )
    return unified_df.select(*UNIFIED_RECORDS.columns)


def quarantine_rejects(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write invalid records to the quarantine table, listing every field that failed validation."""
    with Warehouse(spark, output_dir).transaction() as transaction:
        return quarantine_records(
            transaction, read_raw_records(spark, data_dir), POLLED_FORMATS
        )


def reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's accepted and rejected records and report the field that fails most often."""
    return records.count_rejects(
        records.validate_records(read_raw_records(spark, data_dir), POLLED_FORMATS)
    )


def news_article_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the URL, title, excerpt, authors and image from the valid news items."""
    return extract_article_details(read_raw_records(spark, data_dir))


def parse_timestamps_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's timestamp string to UTC, using only the formats that validation accepts."""
    timestamps_df = parse_timestamps_strict(
        read_raw_records(spark, data_dir), POLLED_FORMATS
    )
    return timestamps_df.select("raw_id", "source", "time_text", "parsed_at")


def parse_free_form_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the timestamp strings of market and CSV records leniently, accepting free-form input.

    Records are read from the raw archive and, if it exists, the manual entries table.
    """
    archives = (
        [RAW_RECORDS, MANUAL_ENTRIES]
        if has_table(spark, data_dir, MANUAL_ENTRIES)
        else [RAW_RECORDS]
    )
    raw_dfs = (
        read_table(spark, data_dir, table).withColumn("archive", lit(table.name))
        for table in archives
    )
    timestamps_df = parse_timestamps_lenient(
        reduce(DataFrame.unionByName, raw_dfs), [MARKET_FORMAT, CSV_FORMAT]
    )
    return timestamps_df.select(
        "archive", "raw_id", "source", "time_text", "parsed_at", "method"
    )


def _normalize(
    spark: SparkSession, data_dir: str, record_format: RecordFormat
) -> DataFrame:
    validated_df = records.validate_records(
        read_raw_records(spark, data_dir), [record_format]
    )
    return records.select_valid_coins(validated_df, "raw_id")
