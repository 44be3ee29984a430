"""Example-based tests for run, log and drift reports, covering ties, nulls and thresholds."""

import pytest

from quoteloom import tables
from quoteloom.catalog import get_all_jobs
from quoteloom.streaming.jobs import stream_error_rate_alerts
from tests.support.examples import assert_table_equals, write_text_table
from tests.support.tables import at

RUNS = """
    run_id source status  records_processed duration_seconds started_at     completed_at error_message
    a      market success 10                3                2025-02-01     2025-02-01   -
    b      market success 20                5                2025-02-28T23  2025-02-28T23 -
    c      market failed  -                 0                01             01           'HTTP  500 '
    d      market started -                 -                01             -            -
    e      market success 30                10               01T00:00:09.9  01T02        -
    f      market success 30                20.01            02             -            -
    g      market success 0                 2                03             -            -
    h      csv    failed  0                 1                29T23:59:59    30           'http 404'
    i      csv    failed  0                 1                30             30           'HTTP 503'
    j      csv    failed  0                 1                30             30           -
"""
CHECKPOINTS = """
    source feed status  last_cursor records_processed updated_at
    csv    x    failed  5           -                 02
    csv    y    -       7           4                 02
    other  z    success -           1                 01
"""
LOGS = """
    log_id logged_at     event             path status_code latency_ms source run_id
    1      01            request_completed /a   200         5          -      -
    1      01            request_completed /a   200         5          -      -
    2      01            request_completed /a   200         10000.01   -      -
    3      01            request_completed /a   200         -          -      -
    4      01            request_completed -    -           -          -      -
    5      01            request_completed /a   500         100.01     -      -
    6      01            source_call       -    -           -          market r
    7      01T00:00:59.9 source_call       -    -           -          market -
    8      01T00:01      source_call       -    -           -          market r
    8      01T00:01      source_call       -    -           -          market r
    9      01T00:01      source_throttled  -    -           -          market r
"""
DRIFT = """
    drift_id source confidence_score detected_at
    4        market 0.799            30
    3        market 0.1              30
    2        market 0.8              31
    1        market 0.301            29T23:59:59
    5        csv    -                01
"""
PAGES = """
    feed polled_at page attempt http_status
    f    31        1    1       429
    f    31        1    1       429
    f    31        1    2       500
    f    31        1    3       200
    f    31        2    1       429
    f    31        2    2       429
    f    31        3    1       -
    f    31        4    1       200
"""
OPTIONS = {
    "staleness_history": {"end": at("2025-03-01T02:00")},
    "rate_limit_breaches": {"limits": {"market": 1}},
    "recent_runs": {"limit": 2},
}
EXPECTED_RESULTS = {
    "run_outages": """
        first_run_id source began_at    runs recovered_at  recovery_seconds
        c            market 01          2    01T00:00:09.9 9
        h            csv    29T23:59:59 3    -             -
    """,
    "source_health": """
        source last_status last_success_at staleness_seconds feeds failed_feeds checkpoint_records last_cursor
        market success     01T02           2584800           0     0            0                  -
        csv    failed      -               -                 2     1            4                  7
        other  -           -               -                 1     0            1                  -
    """,
    "staleness_history": """
        source measured_at staleness_seconds overdue
        market 01          3600              no
        market 01T01       7200              yes
        market 01T02       0                 no
        csv    01          -                 yes
        csv    01T01       -                 yes
        csv    01T02       -                 yes
    """,
    "compare_to_last_success": """
        run_id baseline_run_id runs_between records_change_percent duration_change_percent is_anomaly
        b      a               0            100                    200/3                   yes
        c      b               0            -100                   -                       yes
        d      b               1            -100                   -                       yes
        e      b               2            50                     100                     no
        f      e               0            0                      100.1                   yes
        g      f               0            -100                   -180100/2001            yes
    """,
    "run_duration_model": """
        run_id intercept seconds_per_record expected_seconds is_slow
        e      1         0.2                7                no
        f      1         0.2                7                yes
        g      1         0.2                1                no
    """,
    "run_error_patterns": """
        source pattern  runs share first_seen  last_seen
        market 'http #' 1    1     01          01
        csv    'http #' 2    2/3   29T23:59:59 30
        csv    ''       1    1/3   30          30
    """,
    "recent_runs": """
        run_id source_rank overall_rank
        i      1           1
        j      2           2
        g      1           -
        f      2           -
    """,
    "run_metrics": """
        metric                      source status  value
        etl_runs_total              market success 5
        etl_runs_total              market failed  1
        etl_runs_total              market started 1
        etl_runs_total              csv    failed  3
        etl_records_processed_total market ''      90
        etl_duration_seconds_avg    market ''      8.002
        etl_last_run_timestamp      market ''      1740960000
        etl_last_run_timestamp      csv    ''      1743292800
        etl_failures_24h            csv    ''      2
    """,
    "request_counts": """
        endpoint status requests mean_latency_ms max_latency_ms
        /a       200    3        5002.505        10000.01
        /a       500    1        100.01          100.01
        unknown  0      1        -               -
    """,
    "request_latency_histogram": """
        endpoint le    requests
        /a       0.005 1
        /a       0.01  1
        /a       0.025 1
        /a       0.05  1
        /a       0.1   1
        /a       0.25  2
        /a       0.5   2
        /a       1     2
        /a       2.5   2
        /a       5     2
        /a       10    2
        /a       +Inf  3
    """,
    "rate_limit_breaches": """
        source minute_start calls call_limit excess runs
        market 01           2     1          1      1
    """,
    "drift_low_confidence": """
        drift_id position
        3        1
        4        2
        1        3
    """,
    "drift_metrics": """
        metric                      source value
        schema_drift_events_total   market 4
        schema_drift_events_total   csv    1
        schema_drift_confidence_avg market 0.5
        schema_drift_confidence_avg csv    0
        schema_drift_events_24h     market 3
    """,
    "market_retry_outcomes": """
        cause   pages retried_pages retries recovered_pages recovery_rate
        429     2     2             3       1               0.5
        timeout 1     0             0       0               -
    """,
}


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_job_returns_expected_rows(spark, tmp_path, name):
    write_text_table(tmp_path, tables.RUNS, RUNS)
    write_text_table(tmp_path, tables.CHECKPOINTS, CHECKPOINTS)
    write_text_table(tmp_path, tables.SERVICE_LOGS, LOGS)
    write_text_table(tmp_path, tables.DRIFT_LOG, DRIFT)
    write_text_table(tmp_path, tables.MARKET_PAGES, PAGES)
    assert_table_equals(
        get_all_jobs()[name](spark, str(tmp_path), **OPTIONS.get(name, {})),
        EXPECTED_RESULTS[name],
    )


def test_alert_requires_ten_requests_and_error_rate_above_five_percent(spark, tmp_path):
    statuses_by_day = {
        "01": [500] + [200] * 19,
        "02": [599, 600, "-"] + [499] * 7,
        "03": [500] * 9,
    }
    requests = [
        (day, status)
        for day, statuses in statuses_by_day.items()
        for status in statuses
    ]
    lines = [
        f"{log_id} {day} request_completed {status}"
        for log_id, (day, status) in enumerate(requests)
    ]
    write_text_table(
        tmp_path,
        tables.SERVICE_LOGS,
        "\n".join(["log_id logged_at event status_code", *lines, lines[-1]]),
    )
    expected_alerts = """
        window_start window_end requests errors error_rate
        01T23:15     02T00:15   10       1      0.1
        01T23:30     02T00:30   10       1      0.1
        01T23:45     02T00:45   10       1      0.1
        02           02T01      10       1      0.1
    """
    assert_table_equals(stream_error_rate_alerts(spark, str(tmp_path)), expected_alerts)
