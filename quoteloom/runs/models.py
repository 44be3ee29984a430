"""Run duration and run failure models, trained on earlier runs and applied to later ones."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from quoteloom.functions.numbers import mean, ratio
from quoteloom.functions.times import timestamp_literal
from quoteloom.operators.joins import lookup
from quoteloom.operators.logistic import (
    BinnedFeature,
    fit_logistic_regression,
    binary_feature,
)
from quoteloom.operators.ordered import OrderedGroups, last_before, sum_before
from quoteloom.runs.statistics import RUN_ORDER, failed, is_successful
from quoteloom.storage.scratch import materialize

_FAILURE_RATE_EDGES = (0.05, 0.1, 0.2, 0.5, 0.8)
# The previous run's outcome is the strongest predictor, so the other features are regularized more heavily.
_LAST_RUN_PENALTY = 0.1
_HISTORY_PENALTY = 5.0


def predict_durations(
    runs: DataFrame, train_before: datetime, slow_factor: float = 2.0
) -> DataFrame:
    """Fit a least-squares regression of duration on record count per source, then score later runs and flag slow ones."""
    timed_runs = runs.filter(is_successful()).dropna(
        subset=["records_processed", "duration_seconds"]
    )
    is_training = col("started_at") < timestamp_literal(train_before)
    records = col("records_processed").cast("decimal(10,0)")
    seconds = col("duration_seconds")

    # Decimal sums are exact, so unlike ``regr_slope`` the fit does not depend on row order.
    scaled_covariance = count("*") * F.sum(records * seconds) - F.sum(records) * F.sum(
        seconds
    )
    scaled_variance = count("*") * F.sum(records * records) - F.sum(records) * F.sum(
        records
    )
    slope = coalesce(ratio(scaled_covariance, scaled_variance), lit(0.0))
    coefficients = (
        timed_runs.filter(is_training)
        .groupBy("source")
        .agg(
            (mean(seconds) - slope * mean(records)).alias("intercept"),
            slope.alias("seconds_per_record"),
        )
    )
    expected_seconds = col("intercept") + col("seconds_per_record") * records
    return lookup(
        timed_runs.filter(~is_training), coefficients, ["source"], spread_by="run_id"
    ).select(
        "run_id",
        "source",
        "duration_seconds",
        "intercept",
        "seconds_per_record",
        expected_seconds.alias("expected_seconds"),
        ((expected_seconds > 0) & (seconds > expected_seconds * slow_factor)).alias(
            "is_slow"
        ),
    )


def predict_failure_risk(runs: DataFrame, train_before: datetime) -> DataFrame:
    """Predict the failure probability of each run after the training period from its source's prior runs."""
    finished_runs = runs.filter(is_successful() | failed()).select(
        "source", *RUN_ORDER, failed().alias("failed")
    )
    groups = OrderedGroups(finished_runs, ["source"], RUN_ORDER)
    lagged_runs = groups.scan(
        finished_runs,
        last_failed=last_before(col("failed")),
        earlier_runs=sum_before(lit(1)),
        earlier_failures=sum_before(col("failed")),
    )
    history = materialize(
        groups.scan(lagged_runs, second_last_failed=last_before(col("last_failed")))
    )

    last_failed = coalesce("last_failed", lit(False))
    last_two_failed = last_failed & coalesce("second_last_failed", lit(False))
    smoothed_rate = (col("earlier_failures") + 0.5) / (col("earlier_runs") + 5)
    features = [
        binary_feature(last_failed, _LAST_RUN_PENALTY),
        binary_feature(last_two_failed, _HISTORY_PENALTY),
        BinnedFeature(smoothed_rate, _FAILURE_RATE_EDGES, _HISTORY_PENALTY),
    ]
    is_training = col("started_at") < timestamp_literal(train_before)
    risk = fit_logistic_regression(history.filter(is_training), "failed", features)
    return history.filter(~is_training).select(
        "run_id", "source", "started_at", "failed", risk.alias("risk")
    )
