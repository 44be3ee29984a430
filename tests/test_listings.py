"""Tests for listing filters, pagination and limits."""

from decimal import Decimal

import pytest

from quoteloom import tables
from quoteloom.listings import jobs
from quoteloom.listings.pages import CoinRequest, RunRequest
from tests.support.tables import read_rows, collect_rows


def test_pagination_returns_each_matching_coin_once(spark, awkward_dir):
    expected_ids = [
        coin["coin_id"]
        for coin in read_rows(awkward_dir, tables.COINS)
        if coin["current_price"] is not None
        and Decimal("0.5") <= coin["current_price"] <= Decimal("1.05")
    ]
    total_pages = -(-len(expected_ids) // 30)
    requests = [
        CoinRequest(min_price=0.5, max_price=1.05, page=page, page_size=30)
        for page in range(1, total_pages + 2)
    ]
    rows = collect_rows(jobs.list_coins(spark, awkward_dir, requests=requests))
    assert sorted(row["coin_id"] for row in rows) == sorted(expected_ids)
    assert {(row["total_items"], row["total_pages"]) for row in rows} == {
        (len(expected_ids), total_pages)
    }
    assert {row["request"] for row in rows} == set(range(1, total_pages + 1))


def test_filters_are_pushed_down_to_parquet_scan(spark, sample_dir, capsys):
    jobs.list_coins(
        spark, sample_dir, requests=[CoinRequest(symbol="quvx", min_price=1)]
    ).explain("formatted")
    pushed_filters = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("PushedFilters")
    ]
    assert pushed_filters
    assert all(
        "EqualTo(symbol,QUVX)" in line and "GreaterThanOrEqual(current_price" in line
        for line in pushed_filters
    )


@pytest.mark.parametrize("paging", [{"page": 0}, {"page_size": 0}, {"page_size": 101}])
def test_rejects_invalid_pagination(spark, sample_dir, paging):
    with pytest.raises(ValueError):
        jobs.list_coins(spark, sample_dir, requests=[CoinRequest(**paging)])
    with pytest.raises(ValueError):
        jobs.list_runs(spark, sample_dir, requests=[RunRequest(**paging)])


def test_recent_runs_applies_and_validates_limit(spark, sample_dir):
    rows = collect_rows(jobs.recent_runs(spark, sample_dir, limit=1))
    sources = {run["source"] for run in read_rows(sample_dir, tables.RUNS)}
    assert sorted(row["source"] for row in rows) == sorted(sources)
    assert [row["overall_rank"] for row in rows if row["overall_rank"]] == [1]
    with pytest.raises(ValueError):
        jobs.recent_runs(spark, sample_dir, limit=101)
