"""Jobs that analyze the ledger of ingestion runs."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quoteloom import defaults
from quoteloom.runs import audit, comparison, models, statistics
from quoteloom.sources.stored import read_table
from quoteloom.tables import CHECKPOINTS, COIN_UPDATES, RUNS


def run_statistics(
    spark: SparkSession, data_dir: str, *, source: str | None = None
) -> DataFrame:
    """Summarize run counts, record counts, latest outcomes and mean duration for every source, or only ``source``."""
    runs = read_table(spark, data_dir, RUNS)
    return statistics.summarize_runs(
        runs if source is None else runs.filter(col("source") == source)
    )


def source_health(
    spark: SparkSession, data_dir: str, *, as_of: datetime = defaults.REPORT_TIME
) -> DataFrame:
    """Report each source's latest run, data staleness and feed checkpoint state."""
    return statistics.compute_source_health(
        read_table(spark, data_dir, RUNS),
        read_table(spark, data_dir, CHECKPOINTS),
        as_of,
    )


def staleness_history(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = defaults.PERIOD_START,
    end: datetime = defaults.REPORT_TIME,
    step: timedelta = timedelta(hours=1),
    overdue_after: timedelta = defaults.POLL_INTERVAL,
) -> DataFrame:
    """Compute the time since each source's last successful run at every ``step`` (hourly by default)."""
    return statistics.staleness_over_time(
        read_table(spark, data_dir, RUNS), start, end, step, overdue_after
    )


def run_error_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failed runs by error message pattern so that rare errors stand out."""
    return statistics.count_error_patterns(read_table(spark, data_dir, RUNS))


def compare_runs(
    spark: SparkSession, data_dir: str, *, run_ids: tuple[str, str] | None = None
) -> DataFrame:
    """Report differences and anomalies between all consecutive runs of a source, or between two given runs."""
    runs = read_table(spark, data_dir, RUNS)
    return (
        comparison.compare_consecutive_runs(runs)
        if run_ids is None
        else comparison.compare_two_runs(runs, *run_ids)
    )


def compare_to_last_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run with the last successful run that processed records, skipping failed and empty runs."""
    return comparison.compare_to_last_nonempty_success(
        read_table(spark, data_dir, RUNS)
    )


def run_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each source's outages (streaks of unsuccessful runs) and their time to recovery."""
    return audit.find_outages(read_table(spark, data_dir, RUNS))


def reconcile_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    log_start: datetime = defaults.UPDATE_LOG_START,
) -> DataFrame:
    """Reconcile the ledger with the update log to find missing rows, rows left by failed runs and unlisted runs."""
    return audit.reconcile_record_counts(
        read_table(spark, data_dir, RUNS),
        read_table(spark, data_dir, COIN_UPDATES),
        log_start,
    )


def run_duration_model(
    spark: SparkSession,
    data_dir: str,
    *,
    train_before: datetime = defaults.PERIOD_START,
) -> DataFrame:
    """Model each source's run duration by run size and flag runs that took more than twice the predicted time."""
    return models.predict_durations(read_table(spark, data_dir, RUNS), train_before)


def run_failure_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    train_before: datetime = defaults.PERIOD_START,
) -> DataFrame:
    """Estimate each run's probability of failure from the history of its source."""
    return models.predict_failure_risk(read_table(spark, data_dir, RUNS), train_before)
