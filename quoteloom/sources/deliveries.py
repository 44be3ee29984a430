"""Normalize connector output to the common schema used to archive and ingest all sources."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    md5,
    posexplode_outer,
    struct,
    when,
)

from quoteloom.functions.documents import integer_digits, get_string_field
from quoteloom.functions.text import surrogate_id
from quoteloom.functions.times import iso_text
from quoteloom.operators.parsing import with_parsed_json
from quoteloom.tables import POLL_KEY, RAW_RECORDS

# Raw archive schema written during ingestion. Adds each record's feed and its position within the poll.
RAW_ARCHIVE = RAW_RECORDS.with_columns(feed="string", ordinal="bigint")

UNKNOWN_ID = "unknown"


def build_deliveries(fetched: DataFrame) -> DataFrame:
    """Return one row per fetched record with the raw archive columns, the parsed ``document`` and poll metadata.

    A page or file with no new records yields one row with a null ``ordinal``, so that failed and empty polls still
    get a run record.
    """
    poll_columns = ["source", *POLL_KEY, "run_id", "error_message", "next_cursor"]
    records = fetched.withColumn("run_id", _run_id()).select(
        *poll_columns,
        "first_ordinal",
        posexplode_outer("records").alias("position", "raw_json"),
    )
    ordinal = col("first_ordinal").cast("long") + col("position")
    external_id = coalesce(
        get_string_field("document", "id"),
        integer_digits("document", "id"),
        lit(UNKNOWN_ID),
    )
    return with_parsed_json(records, "raw_json").select(
        *poll_columns,
        ordinal.alias("ordinal"),
        # IDs increase within a poll so that replaying the archive preserves record order.
        (surrogate_id("run_id") + ordinal).alias("raw_id"),
        external_id.alias("external_id"),
        "raw_json",
        "document",
        col("polled_at").alias("ingested_at"),
    )


def summarize_cursor_changes(fetched: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Return each polled feed's totals, stored cursor and next cursor. Only polls with records advance the cursor."""
    polls = fetched.groupBy("source", *POLL_KEY, "next_cursor").agg(
        coalesce(F.sum(array_size("records")), lit(0)).alias("records"),
        count("error_message").alias("errors"),
    )
    last_cursor_update = F.max(
        when(col("records") > 0, struct("polled_at", "next_cursor"))
    )
    feeds = polls.groupBy("source", "feed").agg(
        count("*").alias("polls"),
        count_if(col("errors") > 0).alias("failed_polls"),
        F.sum("records").alias("new_records"),
        last_cursor_update["next_cursor"].alias("moved_to"),
    )
    stored_cursors = checkpoints.select(
        "source", "feed", col("last_cursor").alias("stored_cursor")
    )
    return (
        feeds.join(stored_cursors, ["source", "feed"], "left")
        .withColumn("next_cursor", coalesce("moved_to", "stored_cursor"))
        .drop("moved_to")
    )


def _run_id() -> Column:
    """Build a poll's run ID. It is stable across restarts and orders runs with the same start time by poll time."""
    return concat_ws("/", iso_text("polled_at"), md5(concat_ws("\n", "source", "feed")))
