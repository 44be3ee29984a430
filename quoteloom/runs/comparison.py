"""Compare runs with earlier runs of the same source. A null record count is treated as 0."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    format_string,
    lit,
    max_by,
    min_by,
    nullif,
    struct,
    when,
)

from quoteloom.functions.numbers import (
    exact,
    exceeds_share,
    percent_change,
    format_percent,
)
from quoteloom.operators.ordered import OrderedGroups, last_before, row_number
from quoteloom.runs.statistics import RUN_ORDER, is_successful
from quoteloom.tables import FAILED, SUCCESS

# Anomaly thresholds and message templates.
MAX_RECORD_CHANGE = 0.5
MAX_SLOWDOWN = 1.0
MIN_PLAUSIBLE_SECONDS = 0.1
RECORD_CHANGE_MESSAGE = "Large record count change: %+d (+%s)"
SLOWDOWN_MESSAGE = "Duration doubled: +%s slower"
TOO_FAST_MESSAGE = "Suspiciously fast run (<0.1s)"
DEGRADED_MESSAGE = "Run status degraded from success to failure"
EMPTY_SUCCESS_MESSAGE = "Success status but 0 records processed"


def compare_consecutive_runs(runs: DataFrame) -> DataFrame:
    """Compare each run with the previous run of the same source."""
    runs_with_stats = runs.withColumn("later", _run_stats())
    pairs = OrderedGroups(runs, ["source"], RUN_ORDER).scan(
        runs_with_stats, earlier=last_before(col("later"))
    )
    return _compare_run_pairs(pairs.filter(col("earlier").isNotNull()))


def compare_two_runs(runs: DataFrame, run_id: str, other_run_id: str) -> DataFrame:
    """Compare two runs, using the older one as the baseline. Raises ``ValueError`` if they cannot be compared."""
    selected_runs = runs.filter(col("run_id").isin(run_id, other_run_id))
    sources = dict(selected_runs.select("run_id", "source").take(2))
    if unknown_ids := sorted({run_id, other_run_id} - sources.keys()):
        raise ValueError(f"unknown run id: {', '.join(unknown_ids)}")
    if run_id == other_run_id:
        raise ValueError("name two different runs")
    if sources[run_id] != sources[other_run_id]:
        raise ValueError(
            f"the runs belong to different sources: {sources[run_id]} and {sources[other_run_id]}"
        )
    sort_key = struct(*RUN_ORDER)
    return _compare_run_pairs(
        selected_runs.groupBy("source").agg(
            min_by(_run_stats(), sort_key).alias("earlier"),
            max_by(_run_stats(), sort_key).alias("later"),
        )
    )


def compare_to_last_nonempty_success(runs: DataFrame) -> DataFrame:
    """Compare each run with the most recent earlier run that succeeded and processed at least one record."""
    groups = OrderedGroups(runs, ["source"], RUN_ORDER)
    numbered = groups.scan(runs, number=row_number()).withColumn(
        "run", _run_stats().withField("number", col("number"))
    )
    run, baseline = col("run"), col("baseline")
    pairs = groups.scan(
        numbered,
        baseline=last_before(when(is_successful() & (run["records"] > 0), run)),
    )

    has_durations = (run["seconds"] > 0) & (baseline["seconds"] > 0)
    is_anomaly = _exceeds_max_record_change(baseline, run) | (
        has_durations & _exceeds_max_slowdown(baseline, run)
    )
    return pairs.filter(baseline.isNotNull()).select(
        "run_id",
        "source",
        baseline["run_id"].alias("baseline_run_id"),
        (run["number"] - baseline["number"] - 1).alias("runs_between"),
        percent_change(run["records"], baseline["records"]).alias(
            "records_change_percent"
        ),
        when(has_durations, percent_change(run["seconds"], baseline["seconds"])).alias(
            "duration_change_percent"
        ),
        coalesce(is_anomaly, lit(False)).alias("is_anomaly"),
    )


def _run_stats() -> Column:
    """Build a struct of the run fields to compare. A duration of 0 means it was not measured and becomes null."""
    return struct(
        "run_id",
        "status",
        coalesce("records_processed", lit(0)).cast("long").alias("records"),
        nullif("duration_seconds", lit(0)).alias("seconds"),
    )


def _exceeds_max_record_change(earlier: Column, later: Column) -> Column:
    change = F.abs(later["records"] - earlier["records"])
    return (earlier["records"] > 0) & exceeds_share(
        change, earlier["records"], MAX_RECORD_CHANGE
    )


def _exceeds_max_slowdown(earlier: Column, later: Column) -> Column:
    change = later["seconds"] - earlier["seconds"]
    return (earlier["seconds"] > 0) & exceeds_share(
        change, earlier["seconds"], MAX_SLOWDOWN
    )


def _compare_run_pairs(pairs: DataFrame) -> DataFrame:
    earlier, later = col("earlier"), col("later")
    records_diff = later["records"] - earlier["records"]
    seconds_diff = later["seconds"] - earlier["seconds"]
    anomalies = array(
        when(
            _exceeds_max_record_change(earlier, later),
            format_string(
                RECORD_CHANGE_MESSAGE,
                records_diff,
                format_percent(F.abs(records_diff), earlier["records"]),
            ),
        ),
        when(
            _exceeds_max_slowdown(earlier, later),
            format_string(
                SLOWDOWN_MESSAGE, format_percent(seconds_diff, earlier["seconds"])
            ),
        ),
        when(later["seconds"] < exact(MIN_PLAUSIBLE_SECONDS), TOO_FAST_MESSAGE),
        when(
            (earlier["status"] == SUCCESS) & (later["status"] == FAILED),
            DEGRADED_MESSAGE,
        ),
        when(
            (later["status"] == SUCCESS) & (later["records"] == 0),
            EMPTY_SUCCESS_MESSAGE,
        ),
    )
    duration_change = when(
        earlier["seconds"] > 0, percent_change(later["seconds"], earlier["seconds"])
    )
    return pairs.select(
        later["run_id"].alias("run2_id"),
        earlier["run_id"].alias("run1_id"),
        "source",
        records_diff.alias("records_diff"),
        seconds_diff.alias("duration_diff_seconds"),
        duration_change.alias("duration_change_percent"),
        (earlier["status"] != later["status"]).alias("status_changed"),
        array_compact(anomalies).alias("anomalies"),
    )
