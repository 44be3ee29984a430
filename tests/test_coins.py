"""Tests for properties of the coin jobs that their SQL definitions do not cover."""

from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, pmod, sqrt, timestamp_seconds, when

from quoteloom import tables
from quoteloom.coins import history, jobs, sketches, upsert
from quoteloom.sources.stored import read_table
from quoteloom.storage.warehouse import Warehouse
from tests.support import model
from tests.support.tables import (
    assert_same_rows,
    at,
    get_executed_operators,
    create_dataframe,
    read_rows,
    collect_rows,
)


def test_apply_updates_is_idempotent(spark, awkward_dir):
    updates_df = read_table(spark, awkward_dir, tables.COIN_UPDATES)
    upserted_df = upsert.apply_updates(
        read_table(spark, awkward_dir, tables.COINS), updates_df
    )
    assert_same_rows(
        upsert.apply_updates(upserted_df, updates_df.repartition(5)), upserted_df
    )


def test_snapshot_before_first_commit_matches_stored_coins(spark, awkward_dir):
    snapshot_df = jobs.committed_coins(spark, awkward_dir, as_of=at("2020-01-01"))
    assert_same_rows(
        snapshot_df.drop("run_id"),
        read_table(spark, awkward_dir, tables.COINS).select(
            *tables.UNIFIED_COIN_SCHEMA
        ),
    )


def test_incremental_compaction_matches_full_compaction(spark, awkward_dir, tmp_path):
    jobs.compact_update_log(
        spark, awkward_dir, before=at("2025-03-01"), output_dir=str(tmp_path)
    )
    incremental_df = jobs.compact_update_log(
        spark, str(tmp_path), output_dir=str(tmp_path)
    )
    assert_same_rows(incremental_df, jobs.compact_update_log(spark, awkward_dir))


@pytest.mark.parametrize(("copies", "shuffles"), [(2, 1), (600, 2)])
def test_identity_history_shuffles_once_unless_duplicates_cause_skew(
    spark, monkeypatch, copies, shuffles
):
    def at_minute(minute: int | None):
        return None if minute is None else at("2025-03-01") + timedelta(minutes=minute)

    def make_update(
        minute: int,
        external_id: str | None,
        symbol: str | None,
        name: str | None = None,
    ) -> dict:
        return {
            "update_id": minute,
            "ingested_at": at_minute(minute),
            "external_id": external_id,
            "symbol": symbol,
            "name": name,
        }

    def write_and_capture_plan(writer: DataFrameWriter, path: str) -> None:
        original_write(writer, path)
        if "place" in writer._df.columns:
            operators.extend(
                operator.split()[0] for operator in get_executed_operators(writer._df)
            )

    hot_key_rows = [
        make_update(minute, "hot", "B" if 100 <= minute < 250 else "A")
        for minute in range(300)
    ]
    null_key_rows = [
        make_update(300, None, None),
        make_update(301, None, None),
        make_update(302, None, None, "Named"),
    ]
    same_id_rows = [
        make_update(303, "twin", "T"),
        make_update(304, "twin", "T") | {"update_id": 303},
    ]
    updates_df = create_dataframe(
        spark,
        tables.COIN_UPDATES,
        hot_key_rows
        + hot_key_rows[::3]
        + null_key_rows * 2
        + same_id_rows
        + [hot_key_rows[100]] * copies,
    )
    coins_df = create_dataframe(
        spark,
        tables.COINS,
        [
            {
                "coin_id": 1,
                "external_id": "hot",
                "symbol": "A",
                "updated_at": at_minute(999),
            }
        ],
    )

    original_write = DataFrameWriter.parquet
    operators = []
    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_capture_plan)
    versions_df = (
        history.build_identity_history(coins_df, updates_df)
        .drop("source")
        .sort("external_id", "version")
    )
    assert [tuple(row.values()) for row in collect_rows(versions_df)] == [
        (None, 1, None, None, at_minute(300), at_minute(302), 2),
        (None, 2, None, "Named", at_minute(302), None, 1),
        ("hot", 1, "A", None, at_minute(999), at_minute(100), 101),
        ("hot", 2, "B", None, at_minute(100), at_minute(250), 150),
        ("hot", 3, "A", None, at_minute(250), None, 50),
        ("twin", 1, "T", None, at_minute(303), None, 2),
    ]
    assert history.build_identity_history(
        coins_df.limit(0), updates_df.limit(0)
    ).isEmpty()
    assert (operators.count("Exchange"), operators.count("Window")) == (shuffles, 1)


def test_replay_raw_archive(spark, data_dir, tmp_path):
    successful_run_ids = {
        run["run_id"]
        for run in read_rows(data_dir, tables.RUNS)
        if run["status"] == "success"
    }
    rows = [
        row
        for row in model.archive(data_dir, *model.POLLED_SOURCES)
        if row["run_id"] in successful_run_ids
    ]
    coins = {}
    for row in sorted(rows, key=lambda row: (row["ingested_at"], row["raw_id"])):
        if coin := row["coin"]:
            key = (coin["source"], coin["external_id"])
            stored_coin = coins.setdefault(
                key, {"created_at": row["ingested_at"], "versions": 0}
            )
            stored_coin.update(
                coin,
                updated_at=row["ingested_at"],
                versions=stored_coin["versions"] + 1,
            )
    assert_same_rows(
        jobs.replay_raw_archive(spark, data_dir, output_dir=str(tmp_path)),
        list(coins.values()),
    )
    quarantined = collect_rows(Warehouse(spark, str(tmp_path)).read(tables.QUARANTINE))
    assert sorted(row["raw_id"] for row in quarantined) == sorted(
        row["raw_id"] for row in rows if row["bad_fields"]
    )


def test_approx_distinct_coins(spark, data_dir):
    updates = read_rows(data_dir, tables.COIN_UPDATES)
    period_rows = [
        row | {"period": period}
        for row in updates
        for period in (str(row["ingested_at"].date()), "all")
    ]
    expected = model.group_by(period_rows, "source", "period")
    estimates = {
        (row["source"], row["period"]): row
        for row in collect_rows(jobs.approx_distinct_coins(spark, data_dir))
    }
    assert estimates.keys() == expected.keys()
    for key, rows in expected.items():
        assert estimates[key]["delivered_rows"] == len(rows)
        assert estimates[key]["distinct_coins"] == len(
            {row["external_id"] for row in rows}
        )


def test_high_cardinality_estimate_is_within_tolerance_and_ignores_duplicates(spark):
    updates_df = spark.range(300_000).select(
        lit("market").alias("source"),
        col("id").cast("string").alias("external_id"),
        timestamp_seconds("id").alias("ingested_at"),
    )
    estimates_df = sketches.distinct_coins(updates_df).drop("delivered_rows")
    assert estimates_df.filter("period = 'all'").first()[
        "distinct_coins"
    ] == pytest.approx(300_000, rel=0.03)
    assert_same_rows(
        sketches.distinct_coins(updates_df.union(updates_df).repartition(3)).drop(
            "delivered_rows"
        ),
        estimates_df,
    )


def assert_hot_coins(actual_rows: list[dict], exact_counts: Counter) -> None:
    total = exact_counts.total()
    estimates = {
        (row["source"], row["external_id"]): row["estimated_rows"]
        for row in actual_rows
    }
    assert {row["total_rows"] for row in actual_rows} == {total}
    assert {
        coin for coin, count in exact_counts.items() if count >= 0.003 * total
    } <= estimates.keys()
    for coin, estimate in estimates.items():
        assert exact_counts[coin] >= 0.002 * total
        assert abs(estimate - exact_counts[coin]) <= 0.001 * total


def test_approx_hot_coins(spark, data_dir):
    exact_counts = Counter(
        (row["source"], row["external_id"])
        for row in read_rows(data_dir, tables.COIN_UPDATES)
    )
    assert_hot_coins(collect_rows(jobs.approx_hot_coins(spark, data_dir)), exact_counts)


def test_finds_hot_coins_when_cardinality_exceeds_sketch_capacity(spark):
    hash_bucket = pmod(F.hash("id"), lit(10_000))
    external_id = (
        when(hash_bucket < 3000, -floor(sqrt(hash_bucket)))
        .otherwise(col("id"))
        .cast("string")
    )
    updates_df = spark.range(400_000).select(
        lit("1:x").alias("source"), external_id.alias("external_id")
    )
    exact_counts = Counter(
        (row["source"], row["external_id"]) for row in collect_rows(updates_df)
    )
    assert_hot_coins(collect_rows(sketches.find_hot_coins(updates_df)), exact_counts)
