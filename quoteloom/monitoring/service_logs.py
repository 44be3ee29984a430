"""Request metrics from the service's structured log. Duplicate log lines are counted once."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
)

from quoteloom.functions.numbers import mean

# Upper bounds of the latency histogram buckets in seconds, formatted as they appear in the output.
LATENCY_BOUNDS = (
    "0.005",
    "0.01",
    "0.025",
    "0.05",
    "0.1",
    "0.25",
    "0.5",
    "1",
    "2.5",
    "5",
    "10",
)

PERCENTILES = (50, 95, 99)
# The rank error of an approximate percentile is at most the row count divided by this value.
_PERCENTILE_ACCURACY = 10_000


def get_completed_requests(logs: DataFrame) -> DataFrame:
    """Filter the logs to completed requests and add an ``endpoint`` column."""
    completed = logs.filter(col("event") == "request_completed")
    return completed.withColumn("endpoint", coalesce("path", lit("unknown")))


def count_requests(logs: DataFrame) -> DataFrame:
    """Count requests by endpoint and status, with their mean and maximum latency."""
    status = coalesce("status_code", lit(0)).alias("status")
    return (
        get_completed_requests(logs)
        .select("log_id", "endpoint", status, "latency_ms")
        .distinct()
        .groupBy("endpoint", "status")
        .agg(
            count("*").alias("requests"),
            mean("latency_ms").alias("mean_latency_ms"),
            F.max("latency_ms").alias("max_latency_ms"),
        )
    )


def latency_histogram(
    logs: DataFrame, bounds: Sequence[str] = LATENCY_BOUNDS
) -> DataFrame:
    """Build a cumulative latency histogram per endpoint, where ``le`` is the inclusive upper bound in seconds."""
    counts = [
        count_if(col("latency_ms") <= lit(Decimal(bound) * 1000)) for bound in bounds
    ]
    buckets = map_from_arrays(lit([*bounds, "+Inf"]), array(*counts, count("*")))
    by_endpoint = (
        _get_request_latencies(logs).groupBy("endpoint").agg(buckets.alias("buckets"))
    )
    return by_endpoint.select("endpoint", explode("buckets").alias("le", "requests"))


def latency_percentiles(logs: DataFrame) -> DataFrame:
    """Estimate latency percentiles per endpoint using a mergeable sketch. Every estimate is an observed latency."""
    estimates = percentile_approx(
        "latency_ms", [pct / 100 for pct in PERCENTILES], _PERCENTILE_ACCURACY
    )
    return (
        _get_request_latencies(logs)
        .groupBy("endpoint")
        .agg(
            count("*").alias("requests"),
            *(
                estimates[index].alias(f"p{pct}_ms")
                for index, pct in enumerate(PERCENTILES)
            ),
        )
    )


def _get_request_latencies(logs: DataFrame) -> DataFrame:
    timed_requests = get_completed_requests(logs).filter(col("latency_ms").isNotNull())
    return timed_requests.select("log_id", "endpoint", "latency_ms").distinct()
