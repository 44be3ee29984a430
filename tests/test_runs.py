"""Tests for run comparison, the failure risk model and run report options."""

from datetime import timedelta
from decimal import Decimal
from fractions import Fraction
from itertools import pairwise
from statistics import mean

import pytest

from quoteloom import tables
from quoteloom.runs import comparison, jobs, models, statistics
from tests.support.model import group_by, round_half_even
from tests.support.tables import (
    assert_same_rows,
    at,
    create_dataframe,
    select_columns,
    read_rows,
    collect_rows,
)


def group_runs_by_source(runs: list[dict]) -> list[list[dict]]:
    return list(
        group_by(
            sorted(runs, key=lambda run: (run["started_at"], run["run_id"])), "source"
        ).values()
    )


def expected_run_comparison(run1: dict, run2: dict) -> dict:
    base_count = run1["records_processed"] or 0
    diff = (run2["records_processed"] or 0) - base_count
    duration1 = run1["duration_seconds"]
    duration2 = run2["duration_seconds"]
    duration_diff = duration2 - duration1 if duration1 and duration2 else None
    slowdown_pct = (
        Fraction(duration_diff) * 100 / Fraction(duration1)
        if duration_diff is not None and duration1 > 0
        else None
    )
    anomalies = []
    if base_count > 0 and 2 * abs(diff) > base_count:
        anomalies.append(
            f"Large record count change: {diff:+d} (+{round_half_even(Fraction(100 * abs(diff), base_count), 1)}%)"
        )
    if slowdown_pct and slowdown_pct > 100:
        anomalies.append(
            f"Duration doubled: +{round_half_even(slowdown_pct, 1)}% slower"
        )
    if duration2 and duration2 < Decimal("0.1"):
        anomalies.append("Suspiciously fast run (<0.1s)")
    if (run1["status"], run2["status"]) == ("success", "failed"):
        anomalies.append("Run status degraded from success to failure")
    if run2["status"] == "success" and not run2["records_processed"]:
        anomalies.append("Success status but 0 records processed")
    return {
        "run2_id": run2["run_id"],
        "run1_id": run1["run_id"],
        "source": run1["source"],
        "records_diff": diff,
        "duration_diff_seconds": duration_diff,
        "duration_change_percent": (
            None if slowdown_pct is None else float(slowdown_pct)
        ),
        "status_changed": run1["status"] != run2["status"],
        "anomalies": anomalies,
    }


@pytest.fixture
def few_runs(spark):
    rows = [
        (
            "old",
            "market",
            "success",
            100,
            "1.00",
            at("2025-12-09T09:00"),
            at("2025-12-09T09:10"),
        ),
        (
            "new",
            "market",
            "success",
            10,
            "0.05",
            at("2025-12-09T10:00"),
            at("2025-12-09T10:00"),
        ),
        ("other", "csv", "started", None, None, at("2025-12-09T11:00"), None),
    ]
    columns = (
        "run_id",
        "source",
        "status",
        "records_processed",
        "duration_seconds",
        "started_at",
        "completed_at",
    )
    return create_dataframe(
        spark, tables.RUNS, [dict(zip(columns, row)) for row in rows]
    )


def test_compare_runs(spark, data_dir):
    expected = [
        expected_run_comparison(*pair)
        for runs in group_runs_by_source(read_rows(data_dir, tables.RUNS))
        for pair in pairwise(runs)
    ]
    assert_same_rows(jobs.compare_runs(spark, data_dir), expected)


def test_compare_two_runs_uses_older_run_as_baseline(few_runs):
    [row] = collect_rows(comparison.compare_two_runs(few_runs, "new", "old"))
    assert select_columns(
        row, "run1_id", "records_diff", "duration_change_percent", "anomalies"
    ) == {
        "run1_id": "old",
        "records_diff": -90,
        "duration_change_percent": -95,
        "anomalies": [
            "Large record count change: -90 (+90.0%)",
            "Suspiciously fast run (<0.1s)",
        ],
    }


@pytest.mark.parametrize(
    ("other", "message"),
    [
        ("gone", "unknown run id: gone"),
        ("other", "different sources"),
        ("old", "two different"),
    ],
)
def test_compare_two_runs_rejects_invalid_pairs(few_runs, other, message):
    with pytest.raises(ValueError, match=message):
        comparison.compare_two_runs(few_runs, "old", other)


def test_run_statistics_filters_by_source(spark, sample_dir):
    all_stats = jobs.run_statistics(spark, sample_dir)
    assert_same_rows(
        jobs.run_statistics(spark, sample_dir, source="csv"),
        all_stats.filter("source = 'csv'"),
    )


def test_staleness_when_period_is_not_multiple_of_step(few_runs):
    step = timedelta(minutes=25)
    history = statistics.staleness_over_time(
        few_runs, at("2025-12-09T09:00"), at("2025-12-09T10:05"), step, step
    )
    rows = (
        history.filter("source = 'market'")
        .orderBy("measured_at")
        .select("staleness_seconds", "overdue")
        .collect()
    )
    assert rows == [(None, True), (900, False), (2400, True)]


@pytest.mark.parametrize("folder", ["sample_dir", "large_dir"])
def test_failure_risk_is_competitive_with_last_outcome_baseline(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    finished = [
        run
        for run in read_rows(data_dir, tables.RUNS)
        if run["status"] in ("success", "failed")
    ]
    runs = [
        run
        | {
            "failed": run["status"] == "failed",
            "after_failure": previous_run["status"] == "failed",
        }
        for history in group_runs_by_source(finished)
        for previous_run, run in pairwise([{"status": "none"}, *history])
    ]
    training = group_by(
        [run for run in runs if run["started_at"] < at("2025-03-01")], "after_failure"
    )
    failure_rates = {
        state: mean(run["failed"] for run in rows)
        for (state,), rows in training.items()
    }
    held_out = [run for run in runs if run["started_at"] >= at("2025-03-01")]

    scored = collect_rows(jobs.run_failure_risk(spark, data_dir))
    columns = ("run_id", "source", "started_at", "failed")
    assert_same_rows(
        [select_columns(run, *columns) for run in scored],
        [select_columns(run, *columns) for run in held_out],
    )
    baseline_brier_score = mean(
        (failure_rates[run["after_failure"]] - run["failed"]) ** 2 for run in held_out
    )
    assert (
        mean((run["risk"] - run["failed"]) ** 2 for run in scored)
        <= 1.05 * baseline_brier_score
    )


def test_failure_risk_does_not_leak_current_or_future_outcomes(spark, sample_dir):
    runs = [
        run for run in read_rows(sample_dir, tables.RUNS) if run["status"] != "started"
    ]
    cutoff = min(
        run["started_at"] for run in runs if run["started_at"] >= at("2025-03-15")
    )
    opposite = {"success": "failed", "failed": "success"}
    flipped = [
        (
            run | {"status": opposite[run["status"]]}
            if run["started_at"] >= cutoff
            else run
        )
        for run in runs
    ]

    def predict_risks(rows: list[dict]) -> dict:
        scored = collect_rows(
            models.predict_failure_risk(
                create_dataframe(spark, tables.RUNS, rows), at("2025-03-01")
            )
        )
        return {
            run["run_id"]: run["risk"] for run in scored if run["started_at"] <= cutoff
        }

    assert predict_risks(runs) == predict_risks(flipped[::-1])
