"""Streaming tests covering multiple triggers, out-of-order rows, restarts and replayed micro-batches."""

import threading
from collections import Counter
from datetime import timedelta
from functools import partial
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from quoteloom import tables
from quoteloom.catalog import load_sql_definitions
from quoteloom.plans.faults import COMMIT, READ, InjectedFault, WorkerStopped
from quoteloom.plans.ingestion import Ingestion, open_warehouse
from quoteloom.plans.ledger import ATTEMPTS, POLL_RUNS
from quoteloom.sources.connectors import CONNECTORS, CSV_CONNECTOR
from quoteloom.sources.deliveries import RAW_ARCHIVE
from quoteloom.sources.stored import stream_table
from quoteloom.storage.warehouse import Transaction, Warehouse
from quoteloom.streaming import jobs, updates
from quoteloom.streaming.polls import run_scheduler
from tests.support import model
from tests.support.tables import (
    assert_same_rows,
    at,
    append_file,
    read_rows,
    run_sql,
    write_table,
)


def run_until_crash(job, monkeypatch, after_commit: bool) -> None:
    """Crash the job at its next micro-batch's warehouse commit, before Spark checkpoints the batch as complete."""
    original_commit = Transaction.commit
    caller_thread = threading.current_thread()

    def crashing_commit(transaction: Transaction) -> None:
        in_batch = threading.current_thread() is not caller_thread
        if after_commit or not in_batch:
            original_commit(transaction)
        if in_batch:
            raise OSError("worker lost")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="worker lost"
    ):
        patch.setattr(Transaction, "commit", crashing_commit)
        job()


def test_new_field_alerts(spark, data_dir, tmp_path, monkeypatch):
    rows = model.archive(data_dir)
    occurrences = [
        row | {"field": name}
        for row in sorted(rows, key=lambda row: (row["ingested_at"], row["raw_id"]))
        if row["source"] == "market"
        for name in set(model.get_field_names(row["record"])) - model.EXPECTED_FIELDS
    ]
    expected = [
        {
            "field": name,
            "first_seen": field_rows[0]["ingested_at"],
            "first_run_id": field_rows[0]["run_id"],
        }
        | {"last_seen": field_rows[-1]["ingested_at"], "records": len(field_rows)}
        for (name,), field_rows in model.group_by(occurrences, "field").items()
    ]
    run = partial(
        jobs.stream_new_field_alerts,
        spark,
        str(tmp_path),
        output_dir=str(tmp_path / "out"),
    )
    append_file(tmp_path, tables.RAW_RECORDS, rows[1::2])
    run_until_crash(run, monkeypatch, after_commit=True)
    append_file(tmp_path, tables.RAW_RECORDS, rows[::2])
    assert_same_rows(run(), expected)


def test_later_quote_clears_divergence_alert(spark, tmp_path):
    def make_quote(update_id: int, source: str, price: int) -> dict:
        timestamps = dict.fromkeys(
            ["last_updated", "ingested_at"],
            at("2025-03-11") + timedelta(hours=update_id),
        )
        return {
            "update_id": update_id,
            "source": source,
            "symbol": "QUVX",
            "current_price": price,
            **timestamps,
        }

    run = partial(
        jobs.stream_price_divergence,
        spark,
        str(tmp_path),
        output_dir=str(tmp_path / "out"),
    )
    append_file(
        tmp_path,
        tables.COIN_UPDATES,
        [make_quote(1, "market", 100), make_quote(2, "csv", 120)],
    )
    assert [row["spread"] for row in run().collect()] == [0.2]
    append_file(tmp_path, tables.COIN_UPDATES, [make_quote(3, "csv", 105)])
    assert run().isEmpty()


def test_scheduled_ingestion_persists_cursors_across_triggers(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def land_polls(start: str, end: str) -> None:
        for table in (connector.landing for connector in CONNECTORS):
            rows = read_rows(awkward_dir, table)
            append_file(
                tmp_path,
                table,
                [row for row in rows if at(start) <= row["polled_at"] < at(end)],
            )

    root = str(tmp_path / "out")
    run = partial(
        jobs.scheduled_ingest_stream,
        spark,
        awkward_dir,
        landing_dir=str(tmp_path),
        output_dir=root,
    )
    land_polls("2025-03-31", "2025-03-31T15:00")
    with monkeypatch.context() as patch, pytest.raises(WorkerStopped):
        # Crash the worker after the market source commits, before Spark checkpoints the batch as complete.
        patch.setattr(
            type(spark.range(0)), "unpersist", Mock(side_effect=WorkerStopped)
        )
        run()
    land_polls("2025-03-31T15:00", "2025-04-03")
    assert_same_rows(run(), model.coins_after_ingestion(awkward_dir))

    polls = model.all_polls(awkward_dir)
    runs = Warehouse(spark, root).read(POLL_RUNS)
    unfinished = runs.filter("feed IS NULL").select("source", "status").collect()
    assert sorted(unfinished) == [("csv", "started"), ("rss_feed", "started")]
    assert runs.count() - len(unfinished) == len(polls)
    assert Warehouse(spark, root).read(RAW_ARCHIVE).count() == sum(
        len(poll.batch) for poll in polls
    )


def test_corrupt_landing_file_fails_only_its_source_and_is_retried(
    spark, small_dir, tmp_path
):
    for connector in CONNECTORS:
        append_file(
            tmp_path, connector.landing, read_rows(small_dir, connector.landing)
        )
    [landing_file] = (tmp_path / "csv_files.parquet").iterdir()
    original_bytes = landing_file.read_bytes()
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    run = partial(
        jobs.survive_source_failures,
        spark,
        small_dir,
        landing_dir=str(tmp_path),
        output_dir=warehouse.root,
    )

    landing_file.write_text("deliberately not Parquet")
    source_totals = run().groupBy("source", "attempt_status").sum("raw_rows").collect()
    assert {
        source: (status, row_count > 0) for source, status, row_count in source_totals
    } == {
        "market": ("success", True),
        "csv": ("failed", False),
        "rss_feed": ("success", True),
    }
    landing_file.write_bytes(original_bytes)
    assert run().select("attempt_status").distinct().collect() == [("success",)]
    assert_same_rows(
        warehouse.read(tables.COINS).drop("coin_id"),
        model.coins_after_ingestion(small_dir),
    )
    assert warehouse.read(RAW_ARCHIVE).count() == sum(
        len(poll.batch) for poll in model.all_polls(small_dir)
    )


def test_cycle_reports_archived_row_counts_without_recounting(
    spark, tmp_path, monkeypatch
):
    # Synthetic polls covering valid and invalid items, duplicates, failures and null keys.
    item = '{"id":"n","url":"","title":"Up","date_published":"2025-03-31"}'
    base_poll = {
        "feed": "wire",
        "polled_at": at("2025-03-31T08:00"),
        "http_status": 200,
        "body": f'{{"items":[{item},7]}}',
    }
    overrides = [
        {"feed": None},
        {"polled_at": None},
        {"feed": "down", "http_status": 500},
        {"feed": "blank", "body": None},
    ]
    append_file(
        tmp_path,
        tables.NEWS_POLLS,
        [base_poll, base_poll, *(base_poll | override for override in overrides)],
    )
    append_file(
        tmp_path,
        tables.MARKET_PAGES,
        [base_poll | {"page": 1, "attempt": 1, "body": "[{},{},{}]"}],
    )
    append_file(
        tmp_path,
        tables.CSV_FILES,
        [base_poll | {"content": "id,symbol\nquorvex,quvx\n"}],
    )
    write_table(
        tmp_path,
        tables.CHECKPOINTS,
        [{"source": "csv", "feed": "wire"}, {"source": "rss_feed", "feed": None}],
    )

    input_dir = str(tmp_path)
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    with monkeypatch.context() as patch:
        patch.setattr(type(spark.range(0)), "count", count_mock := Mock(return_value=0))
        report = jobs.survive_source_failures(
            spark,
            input_dir,
            faults=[InjectedFault("csv", COMMIT)],
            output_dir=warehouse.root,
        )
    count_mock.assert_not_called()
    archive = warehouse.read(RAW_ARCHIVE)
    assert set(report.inputFiles()).isdisjoint(archive.inputFiles())

    reported = {(row.source, row.feed): row.raw_rows for row in report.collect()}
    archived = Counter(
        map(tuple, archive.dropna(subset="feed").select("source", "feed").collect())
    )
    assert archived == {("market", "wire"): 3, ("rss_feed", "wire"): 2}
    empty_feeds = [
        ("csv", "wire"),
        ("rss_feed", None),
        ("rss_feed", "down"),
        ("rss_feed", "blank"),
    ]
    assert reported == dict.fromkeys(empty_feeds, 0) | archived


def test_scheduler_continues_after_failed_cycle(spark, small_dir):
    warehouse = open_warehouse(spark, small_dir, None)
    stop = Mock(**{"is_set.side_effect": [False, False, True]})
    failing_ingestion = Ingestion([CSV_CONNECTOR], faults=[InjectedFault("csv", READ)])
    run_scheduler(
        partial(stream_table, spark, small_dir),
        warehouse,
        ingestion=failing_ingestion,
        stop=stop,
    )
    assert warehouse.read(ATTEMPTS).select("status").collect() == [("failed",)] * 2
    assert all(3000 < call.args[0] < 3600 for call in stop.wait.call_args_list)


def test_stream_upsert_does_not_rewrite_unaffected_coins(spark, small_dir, tmp_path):
    existing_coins = read_rows(small_dir, tables.COINS)
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    write_table(tmp_path, tables.COINS, existing_coins)
    for row in read_rows(small_dir, tables.COIN_UPDATES)[:20]:
        append_file(tmp_path, tables.COIN_UPDATES, [row])
    coins = jobs.stream_upsert_coins(
        spark, str(tmp_path), files_per_trigger=1, output_dir=warehouse.root
    )
    assert coins.count() >= len(existing_coins) > 20
    assert (
        spark.read.parquet(f"{warehouse.root}/coins/*").count()
        == warehouse.latest_version() - 1
        == 20
    )


def test_stream_with_trigger_interval_processes_new_files(spark, small_dir, tmp_path):
    rows = read_rows(small_dir, tables.COIN_UPDATES)
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    append_file(tmp_path, tables.COIN_UPDATES, rows[:100])
    stream = stream_table(spark, str(tmp_path), tables.COIN_UPDATES)
    query = updates.start_deduplication(
        stream, warehouse, interval=timedelta(milliseconds=200)
    )
    try:
        query.processAllAvailable()
        append_file(tmp_path, tables.COIN_UPDATES, rows)
        query.processAllAvailable()
        assert query.isActive
        assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    finally:
        query.stop()
    expected = run_sql(small_dir, load_sql_definitions()["stream_dedup_updates"])
    assert_same_rows(warehouse.read(updates.DISTINCT_RECORDS), expected)
