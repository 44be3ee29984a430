"""Operational metric definitions and aggregations.

A *sample* row has ``metric``, ``source``, ``status`` (null if the metric has no such label) and its exact
value as ``total`` / ``count``. Values are rounded only on output.
"""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    lit,
    struct,
    unix_seconds,
    when,
)

from quoteloom.functions.numbers import ratio
from quoteloom.functions.times import timestamp_literal
from quoteloom.runs.statistics import failed, is_successful

# Metric names exposed to Prometheus.
RUNS_TOTAL = "etl_runs_total"
RECORDS_PROCESSED = "etl_records_processed_total"
MEAN_DURATION = "etl_duration_seconds_avg"
LAST_RUN = "etl_last_run_timestamp"
RECENT_FAILURES = "etl_failures_24h"
COINS_TOTAL = "crypto_coins_total"
MARKET_CAP = "crypto_total_market_cap"
DRIFT_EVENTS = "schema_drift_events_total"
MEAN_DRIFT_CONFIDENCE = "schema_drift_confidence_avg"
RECENT_DRIFT_EVENTS = "schema_drift_events_24h"

RECENT_WINDOW = timedelta(hours=24)


def compute_run_metrics(runs: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the five run metrics in a single pass over the run history."""
    by_status = runs.groupBy("source", "status").agg(
        F.count("*").alias("runs"),
        coalesce(F.sum("records_processed"), lit(0)).alias("records"),
        F.sum("duration_seconds").alias("seconds"),
        F.count("duration_seconds").alias("timed_runs"),
        F.max("started_at").alias("last_start"),
        _count_recent("started_at", as_of).alias("recent_runs"),
    )
    samples = _build_samples(
        by_status,
        {
            RUNS_TOTAL: _sample_value(col("runs"), status=col("status")),
            RECORDS_PROCESSED: _sample_value(when(is_successful(), col("records"))),
            MEAN_DURATION: _sample_value(
                when(is_successful(), col("seconds")), col("timed_runs")
            ),
            LAST_RUN: _sample_value(unix_seconds("last_start")),
            RECENT_FAILURES: _sample_value(when(failed(), col("recent_runs"))),
        },
    )
    # LAST_RUN has one sample per run status, so keep the latest. The other samples are already unique.
    return samples.groupBy("metric", "source", "status", "count").agg(
        F.max("total").alias("total")
    )


def totals_by_source(coins: DataFrame) -> DataFrame:
    return coins.groupBy("source").agg(
        F.count("*").alias("coins"),
        F.sum("market_cap").alias("total_market_cap"),
        F.max("last_updated").alias("last_update"),
    )


def compute_coin_metrics(coins: DataFrame) -> DataFrame:
    values = {
        COINS_TOTAL: _sample_value(col("coins")),
        MARKET_CAP: _sample_value(col("total_market_cap")),
    }
    return _build_samples(totals_by_source(coins), values)


def compute_drift_metrics(drift_log: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the three schema drift metrics. Mean confidence is 0 for a source with no scores."""
    by_source = drift_log.groupBy("source").agg(
        F.count("*").alias("events"),
        coalesce(F.sum("confidence_score"), lit(0)).alias("confidence"),
        greatest(F.count("confidence_score"), lit(1)).alias("scored_events"),
        _count_recent("detected_at", as_of).alias("recent_events"),
    )
    return _build_samples(
        by_source,
        {
            DRIFT_EVENTS: _sample_value(col("events")),
            MEAN_DRIFT_CONFIDENCE: _sample_value(
                col("confidence"), col("scored_events")
            ),
            RECENT_DRIFT_EVENTS: _sample_value(col("recent_events")),
        },
    )


def flatten_samples(samples: DataFrame) -> DataFrame:
    """Return samples with a single ``value`` column, using '' for a missing status label."""
    return samples.select(
        "metric",
        "source",
        coalesce("status", lit("")).alias("status"),
        ratio(col("total"), col("count")).alias("value"),
    )


def _count_recent(timestamp_col: str, as_of: datetime) -> Column:
    """Return an aggregate that counts rows at or after ``as_of - RECENT_WINDOW``, or null if there are none."""
    return F.sum(
        when(col(timestamp_col) >= timestamp_literal(as_of - RECENT_WINDOW), 1)
    )


def _sample_value(
    total: Column, count: Column | int = 1, status: Column | None = None
) -> Column:
    return struct(
        lit(status).cast("string").alias("status"),
        total.cast("decimal(38,3)").alias("total"),
        lit(count).cast("long").alias("count"),
    )


def _build_samples(aggregated: DataFrame, values: Mapping[str, Column]) -> DataFrame:
    """Unpivot aggregates into one sample per row and metric, dropping samples with a null total."""
    sample_structs = (
        value.withField("metric", lit(metric)) for metric, value in values.items()
    )
    return aggregated.select("source", inline(array(*sample_structs))).filter(
        col("total").isNotNull()
    )
