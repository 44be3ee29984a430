"""Per-source run statistics: run counts, health, staleness and error patterns."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    isnull,
    lit,
    lower,
    nullif,
    pmod,
    regexp_replace,
    sequence,
    substring_index,
    timestamp_micros,
    trim,
    unix_micros,
    when,
)

from quoteloom.functions.numbers import mean, ratio
from quoteloom.functions.times import (
    epoch_micros,
    timestamp_literal,
    to_micros,
    whole_seconds_between,
)
from quoteloom.operators.joins import lookup
from quoteloom.operators.latest import last_per_key
from quoteloom.tables import FAILED, SUCCESS

# Sort key for runs within a source.
RUN_ORDER = ("started_at", "run_id")


def is_successful() -> Column:
    return col("status") == SUCCESS


def failed() -> Column:
    """Return whether the run failed. An unfinished run is neither failed nor successful."""
    return col("status") == FAILED


def when_successful(column: str) -> Column:
    return when(is_successful(), col(column))


def summarize_runs(runs: DataFrame) -> DataFrame:
    """Aggregate run totals per source. Any run that did not succeed counts as failed, including unfinished runs."""
    return runs.groupBy("source").agg(
        F.count("*").alias("total_runs"),
        count_if(is_successful()).alias("successful_runs"),
        count_if(~is_successful()).alias("failed_runs"),
        coalesce(F.sum(when_successful("records_processed")), lit(0)).alias(
            "total_records_processed"
        ),
        F.max(when_successful("completed_at")).alias("last_successful_run"),
        F.max(when(failed(), col("completed_at"))).alias("last_failed_run"),
        nullif(mean(when_successful("duration_seconds")), lit(0.0)).alias(
            "average_duration_seconds"
        ),
    )


def compute_source_health(
    runs: DataFrame, checkpoints: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each source's latest run, the age of its latest success at ``as_of``, and a summary of its checkpoints."""
    run_summary = last_per_key(
        runs,
        ["source"],
        RUN_ORDER,
        [
            col("status").alias("last_status"),
            col("started_at").alias("last_started_at"),
        ],
        F.max(when_successful("completed_at")).alias("last_success_at"),
    )
    counts = {
        "feeds": F.count("*"),
        "failed_feeds": count_if(failed()),
        "checkpoint_records": F.sum("records_processed"),
    }
    checkpoint_summary = last_per_key(
        checkpoints,
        ["source"],
        ["updated_at", "feed"],
        ["last_cursor"],
        *(count.alias(name) for name, count in counts.items()),
    )
    return run_summary.join(checkpoint_summary, "source", "full").select(
        "source",
        "last_status",
        "last_started_at",
        "last_success_at",
        whole_seconds_between("last_success_at", timestamp_literal(as_of)).alias(
            "staleness_seconds"
        ),
        *(coalesce(name, lit(0)).alias(name) for name in counts),
        "last_cursor",
    )


def staleness_over_time(
    runs: DataFrame,
    start: datetime,
    end: datetime,
    step: timedelta,
    overdue_after: timedelta,
) -> DataFrame:
    """Compute the time since each source's latest successful run at every ``step`` from ``start`` to ``end``.

    Successful runs are pre-aggregated to the latest one per measurement interval, so each source's window partition
    holds at most two rows per step, regardless of the number of runs.
    """
    start_us = epoch_micros(start)
    end_us = epoch_micros(end)
    step_us = to_micros(step)
    if start_us > end_us or step_us <= 0:
        raise ValueError("start must not lie after end, and step must be positive")
    completed_us = unix_micros("completed_at")
    next_measurement = greatest(
        completed_us + pmod(start_us - completed_us, lit(step_us)), lit(start_us)
    )
    successes = (
        runs.filter(is_successful() & (col("completed_at") <= timestamp_literal(end)))
        .groupBy("source", next_measurement.alias("moment"))
        .agg(F.max("completed_at").alias("success_at"))
    )
    time_grid = sequence(lit(start_us), lit(end_us), lit(step_us))
    source_grid = (
        runs.select("source").distinct().withColumn("moment", explode(time_grid))
    )

    measurements = (
        successes.unionByName(source_grid, allowMissingColumns=True)
        .withColumn(
            "last_success_at",
            F.max("success_at").over(Window.partitionBy("source").orderBy("moment")),
        )
        .filter(isnull("success_at"))
        .select(
            "source", timestamp_micros("moment").alias("measured_at"), "last_success_at"
        )
    )
    staleness = whole_seconds_between("last_success_at", "measured_at")
    return measurements.withColumns(
        {
            "staleness_seconds": staleness,
            "overdue": coalesce(staleness > overdue_after.total_seconds(), lit(True)),
        }
    )


def count_error_patterns(runs: DataFrame) -> DataFrame:
    """Count failed runs by source and first line of the error message, normalizing case, numbers and whitespace."""
    failures = runs.filter(failed())
    first_line = lower(substring_index(coalesce("error_message", lit("")), "\n", 1))
    pattern = trim(
        regexp_replace(regexp_replace(first_line, "[0-9]+", "#"), r"[ \t\r]+", " ")
    )
    patterns = failures.groupBy("source", pattern.alias("pattern")).agg(
        F.count("*").alias("runs"),
        F.min("started_at").alias("first_seen"),
        F.max("started_at").alias("last_seen"),
    )
    totals = failures.groupBy("source").agg(F.count("*").alias("failures"))
    return lookup(
        patterns, totals, ["source"], spread_by="pattern", like=failures
    ).select(
        "source",
        "pattern",
        "runs",
        ratio(col("runs"), col("failures")).alias("share"),
        "first_seen",
        "last_seen",
    )
