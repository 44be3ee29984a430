"""Jobs that produce monitoring metrics and reports."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quoteloom import defaults
from quoteloom.monitoring import exposition, metrics, rate_limits, service_logs
from quoteloom.sources.stored import has_table, read_table
from quoteloom.storage.warehouse import Warehouse
from quoteloom.tables import BACKFILL_LOGS, COINS, DRIFT_LOG, RUNS, SERVICE_LOGS, Table

METRIC_LINES = Table("metric_lines", {"line_no": "bigint", "line": "string"})
METRICS_DOCUMENT = "metrics_document"


def run_metrics(
    spark: SparkSession, data_dir: str, *, as_of: datetime = defaults.REPORT_TIME
) -> DataFrame:
    """Compute per-source run counts by status, records processed, mean duration, last start and recent failures."""
    return metrics.flatten_samples(
        metrics.compute_run_metrics(read_table(spark, data_dir, RUNS), as_of)
    )


def source_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the coin count, total market cap and latest update time for each source."""
    return metrics.totals_by_source(read_table(spark, data_dir, COINS))


def drift_metrics(
    spark: SparkSession, data_dir: str, *, as_of: datetime = defaults.REPORT_TIME
) -> DataFrame:
    """Compute the total and recent schema drift event counts and the mean confidence for each source."""
    return metrics.flatten_samples(
        metrics.compute_drift_metrics(read_table(spark, data_dir, DRIFT_LOG), as_of)
    ).drop("status")


def metrics_exposition(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = defaults.REPORT_TIME,
    output_dir: str | None = None
) -> DataFrame:
    """Write all metrics as one text document for Prometheus to scrape, and return its lines."""
    samples = (
        metrics.compute_run_metrics(read_table(spark, data_dir, RUNS), as_of)
        .unionByName(metrics.compute_coin_metrics(read_table(spark, data_dir, COINS)))
        .unionByName(
            metrics.compute_drift_metrics(read_table(spark, data_dir, DRIFT_LOG), as_of)
        )
    )
    with Warehouse(spark, output_dir).transaction() as transaction:
        lines = transaction.replace(METRIC_LINES, exposition.render(samples))
        transaction.replace_document(
            METRICS_DOCUMENT, lines, order="line_no", text="line"
        )
    return lines


def request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count completed requests by endpoint and status, with their mean and maximum latency."""
    return service_logs.count_requests(read_table(spark, data_dir, SERVICE_LOGS))


def request_latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each endpoint's requests in cumulative latency buckets."""
    return service_logs.latency_histogram(read_table(spark, data_dir, SERVICE_LOGS))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 95th and 99th percentile of each endpoint's latency."""
    return service_logs.latency_percentiles(read_table(spark, data_dir, SERVICE_LOGS))


def rate_limit_breaches(
    spark: SparkSession,
    data_dir: str,
    *,
    limits: Mapping[str, int] = rate_limits.CALL_LIMITS
) -> DataFrame:
    """Find the minutes in which the pollers exceeded a source's rate limit."""
    return rate_limits.find_minutes_over_limit(
        read_table(spark, data_dir, SERVICE_LOGS), limits
    )


def token_bucket_headroom(
    spark: SparkSession,
    data_dir: str,
    *,
    limits: Mapping[str, int] = rate_limits.CALL_LIMITS
) -> DataFrame:
    """Report how close each source's token bucket came to exhaustion each day.

    Backfill jobs share the same buckets, so their calls are included if ``data_dir`` contains the backfill log.
    """
    log_tables = (
        [SERVICE_LOGS, BACKFILL_LOGS]
        if has_table(spark, data_dir, BACKFILL_LOGS)
        else [SERVICE_LOGS]
    )
    return rate_limits.compute_daily_headroom(
        rate_limits.union_logs(
            [read_table(spark, data_dir, table) for table in log_tables]
        ),
        limits,
    )
