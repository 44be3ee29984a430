"""Audit poller calls against each source's rate limit. Duplicate log lines are counted once."""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    map_from_arrays,
    struct,
    unix_micros,
)

from quoteloom.functions.numbers import ratio
from quoteloom.functions.times import floor_time, to_micros, utc_day
from quoteloom.operators.ordered import OrderedGroups, max_before, row_number
from quoteloom.tables import MARKET, NEWS

# Rate limit for each source, in calls per minute.
CALL_LIMITS = {MARKET: 30, NEWS: 20}

_MINUTE = timedelta(minutes=1)


def union_logs(logs: Sequence[DataFrame]) -> DataFrame:
    """Union logs, qualifying each ``log_id`` with its log's index because ids are only unique within one log."""
    tagged_logs = (
        log.withColumn("log_id", struct(lit(i).alias("log"), "log_id"))
        for i, log in enumerate(logs)
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_logs)


def find_minutes_over_limit(
    logs: DataFrame, limits: Mapping[str, int] = CALL_LIMITS
) -> DataFrame:
    """Return the one-minute tumbling windows in which calls to a source exceeded its rate limit."""
    per_minute = (
        _get_rate_limited_calls(logs, limits)
        .distinct()
        .groupBy(
            "source",
            floor_time("logged_at", _MINUTE).alias("minute_start"),
            "call_limit",
        )
        .agg(count("*").alias("calls"), count_distinct("run_id").alias("runs"))
        .withColumn("excess", col("calls") - col("call_limit"))
    )
    breaches = per_minute.filter(col("excess") > 0)
    return breaches.select(
        "source", "minute_start", "calls", "call_limit", "excess", "runs"
    )


def compute_bucket_levels(
    logs: DataFrame, limits: Mapping[str, int] = CALL_LIMITS
) -> DataFrame:
    """Compute ``tokens_left`` in the source's token bucket after each call. The value is negative when overdrawn.

    The bucket holds one minute's quota and refills at a constant rate. Its deficit is the tokens consumed minus the
    tokens refilled since it was last full. This is derived from a running maximum, avoiding a sequential simulation.
    """
    calls = _get_rate_limited_calls(logs, limits)
    groups = OrderedGroups(calls, ["source"], ["logged_at", "log_id"])
    limit = col("call_limit").cast("decimal(10,0)")
    units_per_token = lit(to_micros(_MINUTE)).cast("decimal(10,0)")

    # Tokens refilled since the Unix epoch minus tokens consumed, scaled so that both are integers.
    balance = unix_micros("logged_at") * limit - col("number") * units_per_token
    numbered_calls = groups.scan(calls.distinct(), number=row_number())
    deficit = greatest("best_balance", balance) - balance + units_per_token
    return groups.scan(numbered_calls, best_balance=max_before(balance)).select(
        *calls.columns,
        ratio(limit * units_per_token - deficit, units_per_token).alias("tokens_left")
    )


def compute_daily_headroom(
    logs: DataFrame, limits: Mapping[str, int] = CALL_LIMITS
) -> DataFrame:
    """Compute the minimum bucket level and count the calls that should have been throttled, per source and UTC day."""
    min_tokens = F.min("tokens_left")
    return (
        compute_bucket_levels(logs, limits)
        .groupBy("source", utc_day("logged_at").alias("day"), "call_limit")
        .agg(
            count("*").alias("calls"),
            min_tokens.alias("fewest_tokens"),
            count_if(col("tokens_left") < 0).alias("calls_without_token"),
            (greatest(-min_tokens, lit(0)) * 60 / col("call_limit")).alias(
                "longest_wait_seconds"
            ),
        )
    )


def _get_rate_limited_calls(logs: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    limit = map_from_arrays(lit(list(limits)), lit(list(limits.values())))[
        col("source")
    ]
    calls = logs.filter(
        (col("event") == "source_call") & col("source").isin(list(limits))
    )
    return calls.select(
        "log_id", "source", "run_id", "logged_at", limit.alias("call_limit")
    )
