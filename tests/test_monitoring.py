"""Tests for the metrics exposition, latency percentiles and token bucket audit."""

import math
from datetime import timedelta
from fractions import Fraction
from pathlib import Path

import pytest

from quoteloom import tables
from quoteloom.monitoring import jobs
from quoteloom.sources.stored import has_table
from quoteloom.storage.warehouse import Warehouse
from tests.support.model import group_by, round_half_even
from tests.support.tables import assert_same_rows, at, read_rows, collect_rows


def expected_metrics_lines(data_dir: str) -> list[str]:
    runs, coins, drift = (
        read_rows(data_dir, table)
        for table in (tables.RUNS, tables.COINS, tables.DRIFT_LOG)
    )
    successes = [run for run in runs if run["status"] == "success"]
    yesterday = at("2025-03-30")

    def get_values(rows: list[dict], column: str) -> list[Fraction]:
        return [Fraction(row[column]) for row in rows if row[column] is not None]

    def mean(column: str, digits: int):
        return lambda rows: round_half_even(
            Fraction(sum(get_values(rows, column)), len(get_values(rows, column)) or 1),
            digits,
        )

    def format_samples(
        metric: str, rows: list[dict], aggregate=len, labels=("source",)
    ) -> list[str]:
        lines = []
        for key, group_rows in sorted(group_by(rows, *labels).items()):
            label_text = ",".join(
                f'{label}="{text}"' for label, text in zip(labels, key)
            )
            lines.append(f"{metric}{{{label_text}}} {aggregate(group_rows)}")
        return lines

    def total(column: str):
        return lambda rows: round(sum(get_values(rows, column)))

    def drop_nulls(rows: list[dict], column: str) -> list[dict]:
        return [row for row in rows if row[column] is not None]

    recent_failures = [
        run
        for run in runs
        if run["status"] == "failed" and run["started_at"] >= yesterday
    ]
    return [
        "# HELP etl_runs_total Total number of ETL runs by source and status",
        "# TYPE etl_runs_total counter",
        *format_samples("etl_runs_total", runs, labels=("source", "status")),
        *format_samples(
            "etl_records_processed_total", successes, total("records_processed")
        ),
        *format_samples(
            "etl_duration_seconds_avg",
            drop_nulls(successes, "duration_seconds"),
            mean("duration_seconds", 2),
        ),
        *format_samples(
            "etl_last_run_timestamp",
            runs,
            lambda rows: int(max(row["started_at"] for row in rows).timestamp()),
        ),
        *format_samples("etl_failures_24h", recent_failures),
        "",
        "# HELP crypto_coins_total Total number of cryptocurrency records by source",
        "# TYPE crypto_coins_total gauge",
        *format_samples("crypto_coins_total", coins),
        *format_samples(
            "crypto_total_market_cap",
            drop_nulls(coins, "market_cap"),
            total("market_cap"),
        ),
        "",
        "# HELP schema_drift_events_total Total schema drift events detected",
        "# TYPE schema_drift_events_total counter",
        *format_samples("schema_drift_events_total", drift),
        *format_samples(
            "schema_drift_confidence_avg", drift, mean("confidence_score", 3)
        ),
        *format_samples(
            "schema_drift_events_24h",
            [entry for entry in drift if entry["detected_at"] >= yesterday],
        ),
    ]


def test_metrics_exposition(spark, data_dir, tmp_path):
    expected = expected_metrics_lines(data_dir)
    lines = jobs.metrics_exposition(spark, data_dir, output_dir=str(tmp_path)).collect()
    assert sorted(lines) == list(enumerate(expected, start=1))
    folder = (
        Warehouse(spark, str(tmp_path))
        .snapshot()
        .document_folder(jobs.METRICS_DOCUMENT)
    )
    [document] = Path(folder.removeprefix("file:")).glob("*.txt")
    assert document.read_text(encoding="utf-8") == "\n".join(expected) + "\n"


def test_metrics_exposition_emits_headers_for_empty_input(spark, empty_dir):
    lines = jobs.metrics_exposition(spark, empty_dir).collect()
    assert sorted(lines) == list(enumerate(expected_metrics_lines(empty_dir), start=1))


def test_24h_metrics_are_relative_to_as_of(spark, sample_dir):
    for job, metric in (
        (jobs.run_metrics, "etl_failures_24h"),
        (jobs.drift_metrics, "schema_drift_events_24h"),
    ):
        assert metric in {
            row["metric"]
            for row in collect_rows(job(spark, sample_dir, as_of=at("2025-03-01")))
        }
        assert metric not in {
            row["metric"]
            for row in collect_rows(job(spark, sample_dir, as_of=at("2026-01-01")))
        }


def test_approx_latency_percentiles(spark, data_dir):
    log_rows = {
        row["log_id"]: row for row in read_rows(data_dir, tables.SERVICE_LOGS)
    }.values()
    timed_requests = [
        row | {"endpoint": "unknown" if row["path"] is None else row["path"]}
        for row in log_rows
        if row["event"] == "request_completed" and row["latency_ms"] is not None
    ]
    by_endpoint = group_by(timed_requests, "endpoint")
    expected = {
        endpoint: sorted(row["latency_ms"] for row in rows)
        for (endpoint,), rows in by_endpoint.items()
    }
    estimates = collect_rows(jobs.approx_latency_percentiles(spark, data_dir))
    assert sorted(row["endpoint"] for row in estimates) == sorted(expected)
    for row in estimates:
        latencies = expected[row["endpoint"]]
        assert row["requests"] == len(latencies)
        for percentile in (50, 95, 99):
            min_rank, max_rank = (
                len(latencies) * Fraction(2 * percentile + sign, 200)
                for sign in (-1, 1)
            )
            assert (
                row[f"p{percentile}_ms"]
                in latencies[max(math.floor(min_rank) - 1, 0) : math.ceil(max_rank)]
            )


@pytest.mark.parametrize(
    "limits", [{"market": 30, "rss_feed": 20}, {"market": 7, "rss_feed": 1}]
)
def test_token_bucket_headroom_matches_sequential_simulation(spark, data_dir, limits):
    log_tables = [
        table
        for table in (tables.SERVICE_LOGS, tables.BACKFILL_LOGS)
        if has_table(spark, data_dir, table)
    ]
    log_rows = {
        (table.name, row["log_id"]): row
        for table in log_tables
        for row in read_rows(data_dir, table)
    }.values()
    calls = [
        row
        for row in log_rows
        if row["event"] == "source_call" and row["source"] in limits
    ]
    for (source,), rows in group_by(
        sorted(calls, key=lambda row: (row["logged_at"], row["log_id"])), "source"
    ).items():
        limit = limits[source]
        tokens = Fraction(limit)
        refilled_at = rows[0]["logged_at"]
        for call in rows:
            minutes = Fraction(
                (call["logged_at"] - refilled_at) // timedelta(microseconds=1),
                60_000_000,
            )
            tokens = min(limit, tokens + minutes * limit) - 1
            refilled_at = call["logged_at"]
            call.update(tokens=tokens, day=call["logged_at"].date())

    expected = []
    for (source, day), rows in group_by(calls, "source", "day").items():
        min_tokens = min(row["tokens"] for row in rows)
        expected.append(
            {
                "source": source,
                "day": day,
                "call_limit": limits[source],
                "calls": len(rows),
            }
            | {
                "fewest_tokens": float(min_tokens),
                "calls_without_token": sum(row["tokens"] < 0 for row in rows),
            }
            | {"longest_wait_seconds": float(max(-min_tokens, 0) * 60 / limits[source])}
        )
    assert expected
    assert_same_rows(
        jobs.token_bucket_headroom(spark, data_dir, limits=limits), expected
    )
