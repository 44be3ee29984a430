"""Ledger audits: outage detection and reconciliation against the update log."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, count_if, lit, when

from quoteloom.functions.times import timestamp_literal, whole_seconds_between
from quoteloom.operators.latest import first_per_key
from quoteloom.operators.ordered import OrderedGroups, last_before, sum_before
from quoteloom.runs.statistics import RUN_ORDER, when_successful, is_successful


def find_outages(runs: DataFrame) -> DataFrame:
    """Return one row per streak of unsuccessful runs of a source, with its recovery time.

    Uses gaps-and-islands grouping: an outage's runs and the run that ends it have the same number of prior successes.
    """
    runs_with_history = OrderedGroups(runs, ["source"], RUN_ORDER).scan(
        runs,
        successes_before=sum_before(is_successful()),
        previous_succeeded=last_before(is_successful()),
    )
    outages = first_per_key(
        runs_with_history.filter(~is_successful() | ~col("previous_succeeded")),
        ["source", "successes_before"],
        RUN_ORDER,
        [col("run_id").alias("first_run_id"), col("started_at").alias("began_at")],
        count_if(~is_successful()).alias("runs"),
        F.max(when_successful("started_at")).alias("recovered_at"),
    )
    return outages.select(
        "first_run_id",
        "source",
        "began_at",
        "runs",
        "recovered_at",
        whole_seconds_between("began_at", "recovered_at").alias("recovery_seconds"),
    )


def reconcile_record_counts(
    runs: DataFrame, updates: DataFrame, log_start: datetime
) -> DataFrame:
    """Compare each run's record count with its distinct updates in the log, which begins at ``log_start``."""
    update_counts = updates.groupBy("run_id").agg(
        count_distinct("update_id").alias("logged")
    )
    logged_count = coalesce("logged", lit(0))
    verdict = (
        when(col("status").isNull(), "unlisted")
        .when(~is_successful() & (logged_count > 0), "uncommitted")
        .when(
            is_successful() & (coalesce("records_processed", lit(0)) != logged_count),
            "mismatch",
        )
        .otherwise("ok")
    )
    return (
        runs.join(update_counts, "run_id", "full")
        .filter(
            (logged_count > 0) | (col("started_at") >= timestamp_literal(log_start))
        )
        .select(
            "run_id",
            "status",
            "records_processed",
            logged_count.alias("logged_updates"),
            verdict.alias("verdict"),
        )
    )
