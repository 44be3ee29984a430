"""Tests for jobs that rewrite tables: run rollback, compaction, entity merging and primary source selection."""

from decimal import ROUND_HALF_UP, Decimal

from quoteloom import tables
from quoteloom.entities import election, merging
from quoteloom.entities import jobs as entity_jobs
from quoteloom.plans import jobs
from quoteloom.plans.maintenance import ABANDONED_RUN_MESSAGE, COMPACTION_LAYOUTS
from quoteloom.storage.warehouse import Warehouse
from quoteloom.streaming.jobs import stream_upsert_coins
from quoteloom.streaming.updates import STREAMED_COINS
from tests.support.model import group_by
from tests.support.tables import (
    assert_same_rows,
    at,
    create_dataframe,
    read_rows,
    collect_rows,
    write_table,
)

BEFORE = at("2025-03-30T22:59:59")
DEADLINE = at("2025-03-30T23:00")


def test_rollback_deletes_rows_of_broken_runs_and_is_idempotent(spark, tmp_path):
    runs = {
        "ok": ("success", BEFORE),
        "failed": ("failed", DEADLINE),
        "dead": ("started", BEFORE),
        "running": ("started", DEADLINE),
        "odd": ("FAILED", BEFORE),
    }
    raw = [
        ("ok", BEFORE),
        ("failed", BEFORE),
        ("failed", BEFORE),
        ("lost", BEFORE),
        ("fresh", BEFORE),
        ("OK", BEFORE),
    ]
    updates = [
        (1, "ok", BEFORE),
        (1, "ok", BEFORE),
        (2, "dead", BEFORE),
        (3, "fresh", DEADLINE),
    ]
    write_table(
        tmp_path,
        tables.RUNS,
        [{"run_id": r, "status": s, "started_at": t} for r, (s, t) in runs.items()],
    )
    write_table(
        tmp_path,
        tables.RAW_RECORDS,
        [{"run_id": run, "ingested_at": time} for run, time in raw],
    )
    write_table(
        tmp_path,
        tables.COIN_UPDATES,
        [{"update_id": n, "run_id": r, "ingested_at": t} for n, r, t in updates],
    )

    warehouse = Warehouse(spark, str(tmp_path / "out"))
    assert sorted(
        jobs.roll_back_broken_runs(
            spark, str(tmp_path), output_dir=warehouse.root
        ).collect()
    ) == [
        ("OK", "orphaned", None, 0, 1, 0, 0),
        ("dead", "abandoned", "failed", 0, 0, 0, 1),
        ("failed", "rolled_back", "failed", 0, 2, 0, 0),
        ("fresh", "kept", None, 1, 0, 1, 0),
        ("lost", "orphaned", None, 0, 1, 0, 0),
        ("odd", "kept", "FAILED", 0, 0, 0, 0),
        ("ok", "kept", "success", 1, 0, 1, 0),
        ("running", "kept", "started", 0, 0, 0, 0),
    ]
    assert sorted(
        warehouse.read(tables.COIN_UPDATES).select("update_id").collect()
    ) == [(1,), (1,), (3,)]
    abandoned = (
        warehouse.read(tables.RUNS)
        .dropna(subset="error_message")
        .select("run_id", "status", "error_message")
    )
    assert abandoned.collect() == [("dead", "failed", ABANDONED_RUN_MESSAGE)]
    rerun_report = jobs.roll_back_broken_runs(
        spark, warehouse.root, output_dir=warehouse.root
    )
    assert tuple(
        rerun_report.groupBy().sum("raw_kept", "raw_removed", "updates_removed").first()
    ) == (2, 0, 0)


def test_compaction_preserves_rows_and_added_columns_in_one_directory_per_table(
    spark, small_dir, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    jobs.ingest_csv(spark, small_dir, output_dir=warehouse.root)
    stream_upsert_coins(spark, small_dir, output_dir=warehouse.root)
    snapshot_before = warehouse.snapshot()
    report = jobs.compact_tables(spark, warehouse.root, output_dir=warehouse.root)
    row_counts = dict(report.groupBy("table_name").sum("rows").collect())
    for table in (STREAMED_COINS, *(table for table, _ in COMPACTION_LAYOUTS)):
        expected = collect_rows(snapshot_before.read(table))
        assert_same_rows(warehouse.read(table), expected)
        assert row_counts.get(table.name, 0) == len(expected)
        assert (
            len(
                {path.rpartition("/")[0] for path in warehouse.read(table).inputFiles()}
            )
            == 1
        )


def test_transitive_near_duplicates_merge_into_oldest_entity_and_stay_merged(
    spark, tmp_path
):
    entities = [
        (1, "AAA", "Alpha", "2025-01-02"),
        (3, "AAB", "Alphas", "2025-01-01"),
        (2, "ABB", "Alphases", "2025-01-01"),
        (4, "AAC", "Unrelated", "2024-01-01"),
    ]
    columns = ("entity_id", "canonical_symbol", "canonical_name")
    write_table(
        tmp_path,
        tables.ENTITIES,
        [dict(zip(columns, row), created_at=at(row[3])) for row in entities],
    )
    symbols = ["aaa", " AAA", "AAB", "AAC", "NONE"]
    coins = [
        {"coin_id": n, "source": "csv", "external_id": f"c{n}", "symbol": symbol}
        for n, symbol in enumerate(symbols)
    ]
    write_table(tmp_path, tables.COINS, coins)

    warehouse = Warehouse(spark, str(tmp_path / "out"))
    assert sorted(
        entity_jobs.merge_duplicate_entities(
            spark, str(tmp_path), output_dir=warehouse.root
        ).collect()
    ) == [
        (1, "AAA", 2, "ABB", 3, 2, 0),
        (2, "ABB", 2, "ABB", 3, 0, 3),
        (3, "AAB", 2, "ABB", 3, 1, 0),
        (4, "AAC", 4, "AAC", 1, 1, 1),
    ]
    assert warehouse.latest_version() == 1

    content = "id,symbol,name,timestamp\nc9,aab,Alphas,2025-03-01"
    write_table(
        tmp_path,
        tables.CSV_FILES,
        [{"feed": "prices", "polled_at": BEFORE, "content": content}],
    )
    jobs.ingest_csv(spark, str(tmp_path), output_dir=warehouse.root)
    mappings = warehouse.read(tables.MAPPINGS).select("external_id", "canonical_symbol")
    assert dict(mappings.collect()) == {
        "c0": "ABB",
        "c1": "ABB",
        "c2": "ABB",
        "c3": "AAC",
        "c9": "ABB",
    }
    rerun_report = entity_jobs.merge_duplicate_entities(
        spark, warehouse.root, output_dir=warehouse.root
    )
    assert sorted(rerun_report.collect()) == [
        (2, "ABB", 2, "ABB", 1, 4, 4),
        (4, "AAC", 4, "AAC", 1, 1, 1),
    ]
    assert sorted(warehouse.read(merging.ALIASES).collect()) == [
        ("AAA", 2, "ABB"),
        ("AAB", 2, "ABB"),
    ]


def test_primary_source_selection_rounds_half_up_and_breaks_ties_by_market_then_name(
    spark,
):
    coins = [
        ("A", "csv", 0.001),
        ("A", "csv", 0.002),
        ("A", "market", 0.0015),
        ("B", "otc", None),
        ("B", "csv", 1.0),
    ]
    coins += [("B", "market", 0.9994), ("NONE", "csv", 0.5)]
    rows = [
        {"coin_id": n, "symbol": symbol, "source": source}
        for n, (symbol, source, _) in enumerate(coins)
    ]
    score_rows = [(n, score) for n, (*_, score) in enumerate(coins) if score]
    entities = [
        {"entity_id": n, "canonical_symbol": symbol, "primary_source": "csv"}
        for n, symbol in enumerate("ABC")
    ]
    scores = spark.createDataFrame(score_rows, ["coin_id", "confidence"])
    scored = election.with_confidence(
        create_dataframe(spark, tables.COINS, rows), scores
    )
    assert sorted(
        election.select_primary_sources(
            create_dataframe(spark, tables.ENTITIES, entities), scored
        ).collect()
    ) == [
        (0, "csv", "A", 2, 2, Decimal("0.002"), False, True),
        (0, "market", "A", 1, 1, Decimal("0.002"), True, False),
        (1, "csv", "B", 1, 1, 1, True, True),
        (1, "market", "B", 1, 1, Decimal("0.999"), False, False),
        (1, "otc", "B", 1, 0, 1, False, False),
    ]


def test_primary_source_selection_writes_model_scores_and_selected_sources(
    spark, sample_dir, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    candidates = collect_rows(
        entity_jobs.elect_primary_sources(spark, sample_dir, output_dir=warehouse.root)
    )
    assert all(
        sum(row["is_primary"] for row in rows) == 1
        for rows in group_by(candidates, "entity_id").values()
    )
    primary_sources = {
        row["canonical_symbol"]: row["source"]
        for row in candidates
        if row["is_primary"]
    }
    model_scores = dict(
        entity_jobs.match_confidence_model(spark, sample_dir)
        .select("coin_id", "confidence")
        .collect()
    )

    expected = [
        row
        | {
            "primary_source": primary_sources.get(
                row["canonical_symbol"], row["primary_source"]
            )
        }
        for row in read_rows(sample_dir, tables.ENTITIES)
    ]
    assert_same_rows(warehouse.read(tables.ENTITIES), expected)
    mappings = [
        (
            coin["source"],
            coin["external_id"],
            symbol,
            int(primary_sources[symbol] == coin["source"]),
            score,
        )
        for coin in read_rows(sample_dir, tables.COINS)
        if (symbol := coin["symbol"].upper().strip()) in primary_sources
        for score in [
            Decimal(str(model_scores.get(coin["coin_id"], 1))).quantize(
                Decimal("0.001"), ROUND_HALF_UP
            )
        ]
    ]
    assert_same_rows(
        warehouse.read(tables.MAPPINGS),
        [dict(zip(tables.MAPPINGS.columns, row)) for row in mappings],
    )
