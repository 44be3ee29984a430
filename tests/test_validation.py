"""Tests for validation and normalization. All inline payloads are synthetic."""

import json
from collections import Counter
from datetime import datetime, time
from decimal import Decimal

import pytest
from dateutil import parser

from quoteloom import tables
from quoteloom.drift.layouts import DEFAULT_POLICY
from quoteloom.drift.repair import repair_records
from quoteloom.storage.warehouse import Warehouse
from quoteloom.validation import jobs, records
from quoteloom.validation.formats import MARKET_FORMAT, POLLED_FORMATS, RecordFormat
from quoteloom.validation.free_times import TIMEZONE_OFFSET_HOURS
from quoteloom.validation.routing import UNIFIED_RECORDS
from quoteloom.validation.rules import Amount, Constant, Text, Time
from quoteloom.validation.timestamps import parse_timestamps_lenient
from tests.support import model
from tests.support.tables import (
    assert_same_rows,
    at,
    create_dataframe,
    select_columns,
    read_rows,
    collect_rows,
)


def create_raw_df(spark, source: str, payloads: list[dict]):
    rows = [
        {
            "raw_id": raw_id,
            "source": source,
            "raw_json": json.dumps(payload),
            "ingested_at": at("2025-03-05T01:00"),
        }
        for raw_id, payload in enumerate(payloads)
    ]
    return create_dataframe(spark, tables.RAW_RECORDS, rows)


def expected_quarantine_rows(rows: list[dict]) -> list[dict]:
    return [
        select_columns(row, *tables.QUARANTINE.columns)
        for row in rows
        if row["bad_fields"]
    ]


@pytest.mark.parametrize(
    ("job", "source"),
    [
        (jobs.normalize_market, "market"),
        (jobs.normalize_csv, "csv"),
        (jobs.normalize_news, "rss_feed"),
        (jobs.normalize_added_source, "otc_desk"),
    ],
)
def test_normalize(spark, data_dir, job, source):
    expected = [
        select_columns(row, "raw_id") | row["coin"]
        for row in model.archive(data_dir, source)
        if row["coin"]
    ]
    assert_same_rows(job(spark, data_dir), expected)


def test_unify_sources_routes_each_record_to_unified_or_quarantine_table(
    spark, data_dir, tmp_path
):
    rows = model.archive(data_dir, *model.POLLED_SOURCES)
    expected = [
        select_columns(row, "raw_id", "run_id", "ingested_at") | row["coin"]
        for row in rows
        if row["coin"]
    ]
    assert_same_rows(
        jobs.unify_sources(spark, data_dir, output_dir=str(tmp_path)), expected
    )
    warehouse = Warehouse(spark, str(tmp_path))
    assert_same_rows(warehouse.read(UNIFIED_RECORDS), expected)
    assert_same_rows(warehouse.read(tables.QUARANTINE), expected_quarantine_rows(rows))


def test_quarantine_is_shared_across_sources_and_idempotent(
    spark, awkward_dir, tmp_path
):
    for job in (jobs.normalize_added_source, jobs.quarantine_rejects) * 2:
        job(spark, awkward_dir, output_dir=str(tmp_path))
    expected = expected_quarantine_rows(
        model.archive(awkward_dir, *model.POLLED_SOURCES, "otc_desk")
    )
    assert_same_rows(Warehouse(spark, str(tmp_path)).read(tables.QUARANTINE), expected)


def test_quarantine_rejects(spark, data_dir):
    assert_same_rows(
        jobs.quarantine_rejects(spark, data_dir),
        expected_quarantine_rows(model.archive(data_dir, *model.POLLED_SOURCES)),
    )


def test_reject_counts(spark, data_dir):
    expected = []
    archive = model.archive(data_dir, *model.POLLED_SOURCES)
    for (source, run_id), rows in model.group_by(archive, "source", "run_id").items():
        failures = Counter(name for row in rows for name in row["bad_fields"])
        rejected = len(expected_quarantine_rows(rows))
        expected.append(
            {
                "source": source,
                "run_id": run_id,
                "records": len(rows),
                "accepted": len(rows) - rejected,
            }
            | {"rejected": rejected, "reject_ratio": rejected / len(rows)}
            | {"top_bad_field": max(sorted(failures), key=failures.get, default=None)}
        )
    assert_same_rows(jobs.reject_counts(spark, data_dir), expected)


def test_news_article_detail(spark, data_dir):
    expected = [
        {
            "raw_id": row["raw_id"],
            "external_id": item["id"],
            "type": "news_article",
            "image": item.get("image"),
        }
        | select_columns(item, "url", "title", "date_published")
        | {"content_text": (item.get("content_text") or "")[:500] or None}
        | {"authors": [author["name"] for author in item.get("authors") or []]}
        for row in model.archive(data_dir, "rss_feed")
        if row["coin"] and (item := row["record"])
    ]
    assert_same_rows(jobs.news_article_detail(spark, data_dir), expected)


def test_parse_timestamps_utc(spark, data_dir):
    expected = []
    for row in model.archive(data_dir, *model.POLLED_SOURCES):
        text = model.get_string_field(row["record"], model.TIME_FIELDS[row["source"]])
        parsed = {"time_text": text, "parsed_at": model.parse_time(text, row["source"])}
        expected.append(select_columns(row, "raw_id", "source") | parsed)
    assert_same_rows(jobs.parse_timestamps_utc(spark, data_dir), expected)


def test_lenient_parsing_preserves_strict_results(spark, data_dir):
    rows = collect_rows(
        jobs.parse_free_form_timestamps(spark, data_dir).filter(
            "archive = 'raw_coin_data'"
        )
    )
    assert len(rows) == len(model.archive(data_dir, "market", "csv"))
    for row in rows:
        strict_result = model.parse_time(row["time_text"], row["source"])
        assert row["method"] == (
            "strict" if strict_result else "lenient" if row["parsed_at"] else "unparsed"
        )
        assert strict_result in (None, row["parsed_at"])


def test_parse_timestamps_lenient(spark):
    expected = {
        "March 9th, 2025 3pm": at("2025-03-09T15:00"),
        "Sun, 09 Mar 2025 10:00:00 +0530": at("2025-03-09T04:30"),
        "9 Mar 2025 10:00 EST": at("2025-03-09T15:00"),
        "20250309T101500Z": at("2025-03-09T10:15"),
        "2025-3-9 1:02:03.5": at("2025-03-09T01:02:03.5"),
        "25.03.2025": at("2025-03-25"),
        "10:30": at("2025-03-05T10:30"),
        "Jan 2": at("2025-01-02"),
        "10:00 CET": at("2025-03-05T09:00"),
        "12 a.m. on the 1st of Sept. 99": at("1999-09-01"),
        " FEB  2024\t": at("2024-02-05"),
        "04/05/2025 at 12:30 PM -03": at("2025-04-05T15:30"),
        "10:00 QXT": None,
        "13:00 pm": None,
        "May 1 25:11": None,
        "1 Smarch 2025": None,
        "10:30 11:30": None,
        "Monday": None,
        "2025-02-30": None,
        "pending": None,
        "9" * 400: None,
        "": None,
    }
    raw = create_raw_df(spark, "market", [{"last_updated": text} for text in expected])
    assert {
        row["time_text"]: row["parsed_at"]
        for row in collect_rows(parse_timestamps_lenient(raw, [MARKET_FORMAT]))
    } == expected


def test_manual_entry_timestamps_match_dateutil(spark, large_dir):
    def resolve_tz_offset(tz_name: str | None, explicit_offset: int | None) -> int:
        return (
            TIMEZONE_OFFSET_HOURS[(tz_name or "z").lower()] * 3600
            if explicit_offset is None
            else explicit_offset
        )

    ingested_at_by_id = {
        row["raw_id"]: row["ingested_at"]
        for row in read_rows(large_dir, tables.MANUAL_ENTRIES)
    }
    rows = collect_rows(
        jobs.parse_free_form_timestamps(spark, large_dir).filter(
            "archive = 'raw_hand_entries'"
        )
    )
    assert len(rows) == len(ingested_at_by_id)
    for row in rows:
        try:
            day = datetime.combine(ingested_at_by_id[row["raw_id"]], time())
            expected = parser.parse(
                " ".join((row["time_text"] or "").upper().split()),
                default=day,
                tzinfos=resolve_tz_offset,
            )
        except (ValueError, KeyError, OverflowError):
            expected = None
        assert row["parsed_at"] == expected, row["time_text"]


def test_quoted_and_unquoted_numbers_preserve_precision_with_and_without_repair(spark):
    cases = [
        ("market_cap", "1.2345678901234567891e19", Decimal("12345678901234567891")),
        ("current_price", "9.9999999999999999999e11", Decimal("999999999999.99999999")),
        ("current_price", "1e-400", 0),
        (
            "market_cap",
            "12345678901234567891.00499999999999999999999",
            Decimal("12345678901234567891"),
        ),
    ]
    json_template = '{"id":"a: 1e5 \\"2","symbol":"a","name":"","last_updated":"2025-03-01","%s":%s}'
    rows = [
        {
            "raw_id": raw_id,
            "source": "market",
            "raw_json": json_template % (field_name, literal),
        }
        for raw_id, (column, digits, _) in enumerate(cases)
        for field_name in (column, column.upper())
        for literal in (digits, f'"{digits}"')
    ]
    no_drift_df = create_dataframe(
        spark, tables.RAW_RECORDS, [row for row in rows if row["raw_json"].islower()]
    )
    repaired_df = repair_records(
        create_dataframe(spark, tables.RAW_RECORDS, rows), MARKET_FORMAT, DEFAULT_POLICY
    )
    coins = collect_rows(
        records.select_valid_coins(
            records.validate_records(no_drift_df, [MARKET_FORMAT]), "raw_id"
        )
    ) + collect_rows(repaired_df)
    assert len(coins) == len(rows)
    for coin in coins:
        column, _, expected = cases[coin["raw_id"]]
        assert (coin["external_id"], coin[column]) == ('a: 1e5 "2', expected)


def test_amounts_round_half_away_from_zero_and_zero_input_becomes_null(spark):
    base_payload = {
        "id": "a",
        "symbol": "btc",
        "name": "",
        "last_updated": "2025-12-09T10:00:00+05:30",
    }
    prices = ["0.000000005", "-0.000000015", "0.000000004", 0, " +4.5e1 "]
    raw = create_raw_df(
        spark, "market", [base_payload | {"current_price": price} for price in prices]
    )
    coins = collect_rows(
        records.select_valid_coins(
            records.validate_records(raw, POLLED_FORMATS), "raw_id"
        ).orderBy("raw_id")
    )
    assert [coin["current_price"] for coin in coins] == [
        Decimal("1e-8"),
        Decimal("-2e-8"),
        0,
        None,
        45,
    ]
    assert {(coin["symbol"], coin["last_updated"]) for coin in coins} == {
        ("BTC", at("2025-12-09T04:30"))
    }


def test_new_source_requires_only_a_record_format(spark):
    auction_format = RecordFormat(
        source="auction",
        external_id=Text("lot"),
        symbol=Constant("LOT"),
        market_cap=Amount("total", within=("bids", "usd")),
        last_updated=Time("closed at"),
    )
    valid_payload = {
        "lot": "7",
        "bids": {"usd": {"total": 12.345}},
        "closed at": "2025-03-01",
    }
    raw = create_raw_df(
        spark,
        "auction",
        [valid_payload, valid_payload | {"lot": 7, "bids": {"usd": {"total": "many"}}}],
    )
    validated = records.validate_records(raw, [*POLLED_FORMATS, auction_format])
    accepted, rejected = collect_rows(
        validated.orderBy("raw_id").select("coin.*", "bad_fields")
    )
    assert accepted["bad_fields"] == []
    assert (accepted["symbol"], accepted["name"], accepted["market_cap"]) == (
        "LOT",
        None,
        Decimal("12.35"),
    )
    assert rejected["bad_fields"] == ["bids", "lot"]
