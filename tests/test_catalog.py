"""Tests for the CLI and for invariants shared by all jobs."""

import inspect
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from quoteloom import cli
from quoteloom.catalog import get_all_jobs, load_sql_definitions
from quoteloom.listings.pages import CoinRequest
from quoteloom.plans.faults import InjectedFault
from tests.support.tables import at

ROWS_WITHOUT_INPUT = {
    "coin_page_counts": 3,
    "entity_counts": 1,
    "metrics_exposition": 8,
}


@pytest.mark.parametrize("name", get_all_jobs())
def test_job_accepts_empty_tables(spark, empty_dir, name, capsys):
    result_df = get_all_jobs()[name](spark, empty_dir)
    result_df.explain()
    plan = capsys.readouterr().out
    assert not any(
        operator in plan
        for operator in (
            "CartesianProduct",
            "BroadcastNestedLoopJoin",
            "BatchEvalPython",
        )
    )
    assert len(result_df.collect()) == ROWS_WITHOUT_INPUT.get(name, 0)


def test_every_job_has_docstring_and_every_sql_file_has_job():
    assert all(inspect.getdoc(job) for job in get_all_jobs().values())
    assert load_sql_definitions().keys() <= get_all_jobs().keys()


@pytest.mark.parametrize(
    ("job", "flags", "option", "value"),
    [
        ("source_health", ["--as-of", "2025-03-01T00:00Z"], "as_of", at("2025-03-01")),
        ("staleness_history", ["--step", "15m"], "step", timedelta(minutes=15)),
        ("scheduled_ingest_stream", ["--keep-running"], "keep_running", True),
        (
            "survive_source_failures",
            ["--faults", '{"source":"csv","step":"read"}'],
            "faults",
            [InjectedFault("csv", "read")],
        ),
        ("compare_runs", ["--run-ids", "a", "b"], "run_ids", ["a", "b"]),
        ("rate_limit_breaches", ["--limits", '{"csv": 5}'], "limits", {"csv": 5}),
        (
            "list_coins",
            ["--requests", '{"page": 3}', "{}"],
            "requests",
            [CoinRequest(page=3), CoinRequest()],
        ),
    ],
)
def test_cli_parses_flags_into_typed_options(job, flags, option, value):
    assert vars(cli.build_parser().parse_args([job, "data", *flags]))[option] == value


def test_cli_runs_job(spark, small_dir, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(
        [
            "run_statistics",
            small_dir,
            "--source",
            "csv",
            "--save",
            str(tmp_path / "result"),
        ]
    )
    assert pq.read_table(tmp_path / "result")["source"].to_pylist() == ["csv"]
    cli.main(["source_totals", small_dir])
    assert "total_market_cap" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="unknown run id: a, b"):
        cli.main(["compare_runs", small_dir, "--run-ids", "a", "b"])
