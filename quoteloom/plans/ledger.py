"""Ingestion metadata: attempts, one run record per poll and one checkpoint per feed."""

from dataclasses import dataclass, field
from datetime import datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    isnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from quoteloom.functions.times import timestamp_literal
from quoteloom.operators.joins import lookup
from quoteloom.operators.latest import last_per_key
from quoteloom.runs.statistics import failed, is_successful
from quoteloom.storage.scratch import materialize_counting, materialize_with_metrics
from quoteloom.tables import CHECKPOINTS, FAILED, POLL_KEY, RUNS, SUCCESS, Table
from quoteloom.validation.records import ACCEPTED, REJECTED

# The ledger schema written by the ingestion. Adds each run's poll key and next cursor.
POLL_RUNS = RUNS.with_columns(
    feed="string", polled_at="timestamp", next_cursor="string"
)

# One row per attempt to ingest a source. Started and failed attempts also appear in the ledger, where a successful
# attempt is represented by its per-poll runs instead.
ATTEMPTS = Table("etl_attempts", RUNS.columns)

# The checkpoint schema written by the ingestion. Adds the timestamps of the polls that set the status and the cursor.
FEED_CHECKPOINTS = CHECKPOINTS.with_columns(
    status_polled_at="timestamp", cursor_polled_at="timestamp"
)

_STATUS = ("status_polled_at", "status", "error_message")
_PROGRESS = (
    "cursor_polled_at",
    "last_successful_run",
    "last_cursor",
    "records_processed",
)


@dataclass(frozen=True)
class Attempt:
    """A single attempt to ingest a source's pending polls."""

    source: str
    started_at: datetime
    run_id: str = field(default_factory=lambda: uuid4().hex)

    def record(
        self,
        spark: SparkSession,
        status: str,
        completed_at: datetime | None,
        error: str | None = None,
    ) -> DataFrame:
        """Build the ledger row for this attempt. It has no poll key, so all polls remain pending."""
        string_values = {
            "run_id": self.run_id,
            "source": self.source,
            "status": status,
            "error_message": error,
        }
        values = {"records_processed": 0, "records_failed": 0, **string_values}
        df = spark.range(1, numPartitions=1).select(
            *(lit(value).alias(name) for name, value in values.items())
        )
        return self.timed(df, completed_at)

    def timed(self, runs: DataFrame, completed_at: datetime | None) -> DataFrame:
        """Add the attempt's timestamps and duration to every run, since all of its polls are processed together."""
        return runs.withColumns(
            {
                "started_at": timestamp_literal(self.started_at),
                "completed_at": (
                    timestamp_literal(completed_at) if completed_at else lit(None)
                ),
                "duration_seconds": lit(
                    completed_at and (completed_at - self.started_at).total_seconds()
                ),
            }
        )


def get_pending_polls(
    landing_df: DataFrame, runs: DataFrame, source: str
) -> DataFrame | None:
    """Return the landing rows of polls with no committed run, including late arrivals, or None if there are none.

    Pending polls are identified by key alone, so previously ingested payloads are not shuffled and the scans skip
    payloads and runs that are too old to be relevant. No join is needed when all polls are newer than the source's
    runs, which is the usual case for a streaming trigger.
    """
    polled_micros = unix_micros("polled_at")
    [first_landed] = landing_df.agg(F.min(polled_micros)).first()
    if first_landed is None:
        return None
    committed = _filter_polled_since(runs.filter(col("source") == source), first_landed)
    [last_committed] = committed.agg(F.max(polled_micros)).first()
    if last_committed is None:
        return _filter_polled_since(landing_df, first_landed)
    polls = (
        landing_df.select(*POLL_KEY)
        .distinct()
        .join(committed.select(*POLL_KEY, "run_id"), list(POLL_KEY), "left")
    )
    is_pending = isnull("run_id")
    bounds = F.min(when(is_pending, polled_micros)), F.max(
        when(~is_pending, polled_micros)
    )
    polls, first_pending, last_ingested = materialize_with_metrics(polls, *bounds)
    if first_pending is None:
        return None
    recent_df = _filter_polled_since(landing_df, first_pending)
    if last_ingested is None or last_ingested < first_pending:
        return recent_df
    return recent_df.join(polls.filter(is_pending), list(POLL_KEY), "left_semi")


def _filter_polled_since(df: DataFrame, epoch_micros: int) -> DataFrame:
    return df.filter(col("polled_at") >= timestamp_micros(lit(epoch_micros)))


def build_poll_runs(deliveries: DataFrame) -> DataFrame:
    """Aggregate staged deliveries into one run per poll, marked as failed if any of its rows has an error."""
    poll_columns = ["source", *POLL_KEY, "run_id", "next_cursor"]
    # Pre-aggregate the counts: they need no sort, whereas max() on a string column would sort all the records.
    counts = deliveries.groupBy(*poll_columns, "error_message").agg(
        *(
            count_if(col("part") == partition).alias(partition)
            for partition in (ACCEPTED, REJECTED)
        )
    )
    error = F.max("error_message")
    return counts.groupBy(*poll_columns).agg(
        when(error.isNull(), SUCCESS).otherwise(FAILED).alias("status"),
        F.sum(ACCEPTED).cast("int").alias("records_processed"),
        F.sum(REJECTED).cast("int").alias("records_failed"),
        error.alias("error_message"),
    )


def advance_checkpoints(
    checkpoints: DataFrame, runs: DataFrame, now: datetime, cursor_counts_rows: bool
) -> DataFrame:
    """Return updated checkpoints for the feeds affected by ``runs``.

    A successful run with no records changes nothing. A failed run updates the status but keeps the cursor, so the next
    poll resumes from the last success. A late-arriving poll does not overwrite state set by a newer one, except that
    a row-offset cursor always advances past the consumed rows.
    """
    polls = runs.filter(
        failed() | (col("records_processed") + col("records_failed") > 0)
    ).withColumns(
        dict.fromkeys(
            ["status_polled_at", "cursor_polled_at", "last_successful_run"],
            col("polled_at"),
        )
        | {"last_cursor": col("next_cursor")}
    )
    status = struct(*_STATUS)
    progress = struct(*_PROGRESS)
    new_state = polls.groupBy(*CHECKPOINTS.key).agg(
        F.max(status).alias("new_status"),
        F.max(when(is_successful(), progress)).alias("new_progress"),
    )
    old_state = checkpoints.select(
        *CHECKPOINTS.key, status.alias("old_status"), progress.alias("old_progress")
    )
    latest = greatest("new_progress", "old_progress")
    if cursor_counts_rows:
        latest = latest.withField(
            "last_cursor", coalesce("new_progress", "old_progress")["last_cursor"]
        )
    return (
        new_state.join(old_state, list(CHECKPOINTS.key), "left")
        .withColumns(
            {"outcome": greatest("new_status", "old_status"), "progress": latest}
        )
        .select(
            *CHECKPOINTS.key,
            "outcome.*",
            "progress.*",
            timestamp_literal(now).alias("updated_at"),
        )
    )


def mark_checkpoints_failed(
    checkpoints: DataFrame, error: str, now: datetime
) -> DataFrame:
    """Mark checkpoints as failed after a source-level error. Cursors are kept, and any next poll clears the failure."""
    changes = {
        "status": lit(FAILED),
        "error_message": lit(error),
        "updated_at": timestamp_literal(now),
    }
    return checkpoints.withColumns(changes | {"status_polled_at": lit(None)})


def get_feed_progress(checkpoints: DataFrame, archive: DataFrame) -> DataFrame:
    """Return each feed's checkpoint with its row count in the raw archive."""
    return with_archived_row_count(checkpoints, archive).select(
        *CHECKPOINTS.key,
        "status",
        "last_cursor",
        "last_successful_run",
        col("records_processed").cast("long"),
        "raw_rows",
    )


def archived_row_count() -> Column:
    """Return the number of rows a poll's run added to the raw archive. They are committed atomically with the run."""
    return col("records_processed").cast("long") + col("records_failed")


def with_archived_row_count(
    feeds: DataFrame, entries: DataFrame, rows_per_entry: Column | int = 1
) -> DataFrame:
    """Add each feed's ``raw_rows`` count. Each row of ``entries`` represents ``rows_per_entry`` archived rows."""
    row_counts = entries.groupBy(*CHECKPOINTS.key).agg(
        F.sum(lit(rows_per_entry)).alias("raw_rows")
    )
    return feeds.join(row_counts, list(CHECKPOINTS.key), "left").fillna({"raw_rows": 0})


def with_last_attempt(feeds: DataFrame, attempts: DataFrame) -> DataFrame:
    """Add the ``attempt_status`` of each source's latest attempt, dropping feeds whose source has no attempts."""
    latest_attempts = last_per_key(
        attempts, ["source"], ["started_at"], [col("status").alias("attempt_status")]
    )
    feeds, feed_count = materialize_counting(feeds)
    return lookup(feeds, latest_attempts, ["source"], spread_by="feed", rows=feed_count)
