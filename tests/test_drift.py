"""Tests for schema drift detection, logging and repair."""

import json
from decimal import Decimal
from fractions import Fraction

import pytest

from quoteloom import tables
from quoteloom.drift import jobs
from quoteloom.drift.layouts import DriftPolicy, assess
from quoteloom.drift.profile import profile_field_types
from quoteloom.storage.warehouse import Warehouse
from tests.support import model
from tests.support.tables import (
    assert_same_rows,
    at,
    create_dataframe,
    select_columns,
    collect_rows,
)


def load_market_rows_with_drift(data_dir: str) -> list[dict]:
    return [
        row | {"drift": model.Drift.of(row["record"])}
        for row in model.archive(data_dir, "market")
    ]


def summarize_occurrences(rows: list[dict]) -> dict:
    timestamps = [row["ingested_at"] for row in rows]
    return {
        "records": len(rows),
        "first_seen": min(timestamps),
        "last_seen": max(timestamps),
    }


def test_drift_fields(spark, data_dir):
    expected = [
        select_columns(row, "raw_id", "run_id")
        | {"missing_fields": row["drift"].missing, "extra_fields": row["drift"].extra}
        | {"matched_fields": 8 - len(row["drift"].missing)}
        for row in load_market_rows_with_drift(data_dir)
    ]
    assert_same_rows(jobs.drift_fields(spark, data_dir), expected)


def test_drift_renames(spark, data_dir):
    renames = [
        row
        | {
            "missing_field": field,
            "matched_to": matched_field,
            "similarity": float(score),
        }
        for row in load_market_rows_with_drift(data_dir)
        for field, (matched_field, score) in row["drift"].renames.items()
    ]
    group_keys = ("missing_field", "matched_to", "similarity")
    expected = [
        select_columns(rows[0], *group_keys) | summarize_occurrences(rows)
        for rows in model.group_by(renames, *group_keys).values()
    ]
    assert_same_rows(jobs.drift_renames(spark, data_dir), expected)


def test_drift_report(spark, data_dir):
    expected = []
    for (source, field_set), rows in model.group_by(
        model.archive(data_dir), "source", "field_set"
    ).items():
        drift = model.Drift.of(rows[0]["record"])
        assessment = {
            "confidence": drift.confidence,
            "drift_detected": bool(drift.warnings),
            "warnings": drift.warnings,
        }
        if source != "market":
            assessment = {
                "confidence": 0,
                "drift_detected": False,
                "warnings": [f"Schema {source}_schema not registered"],
            }
        expected.append(
            {"source": source, "field_set": field_set, "records": len(rows)}
            | assessment
        )
    assert_same_rows(jobs.drift_report(spark, data_dir), expected)


def test_drift_batch_aggregates_by_run(spark, data_dir):
    expected = []
    for (run_id,), rows in model.group_by(
        load_market_rows_with_drift(data_dir), "run_id"
    ).items():
        drifts = [row["drift"] for row in rows]
        drift_count = sum(bool(drift.warnings) for drift in drifts)
        expected.append(
            {
                "run_id": run_id,
                "records": len(rows),
                "drift_count": drift_count,
                "drift_ratio": drift_count / len(rows),
            }
            | {
                "drift_detected": drift_count > 0,
                "warnings": sorted(
                    {warning for drift in drifts for warning in drift.warnings}
                ),
            }
            | {
                "average_confidence": model.round_half_even(
                    Fraction(sum(drift.confidence for drift in drifts)) / len(rows), 3
                )
            }
        )
    assert_same_rows(jobs.drift_batch(spark, data_dir), expected)


def test_log_schema_drift_logs_each_field_set_once_per_run(spark, data_dir, tmp_path):
    expected = [
        {
            "run_id": run_id,
            "field_set": field_set,
            "schema_name": "market_schema",
            "confidence_score": drift.confidence,
        }
        | {
            "missing_fields": drift.missing,
            "extra_fields": drift.extra,
            "warnings": drift.warnings,
        }
        | {
            "renames": [
                f"{field}>{matched_field}"
                for field, (matched_field, _) in drift.renames.items()
            ]
        }
        | {
            "records": len(rows),
            "detected_at": summarize_occurrences(rows)["first_seen"],
        }
        for (run_id, field_set), rows in model.group_by(
            load_market_rows_with_drift(data_dir), "run_id", "field_set"
        ).items()
        if (drift := rows[0]["drift"]).warnings
    ]
    for _ in range(2):
        assert_same_rows(
            jobs.log_schema_drift(spark, data_dir, output_dir=str(tmp_path)), expected
        )

    log_entries = collect_rows(Warehouse(spark, str(tmp_path)).read(tables.DRIFT_LOG))
    fuzzy_matches = [json.loads(entry["fuzzy_matches"]) for entry in log_entries]
    assert {"matched_to": "currentPrice", "confidence": 0.96} in [
        matches.get("current_price") for matches in fuzzy_matches
    ]


def test_field_type_profile(spark, data_dir):
    type_names = {
        str: "string",
        int: "number",
        Decimal: "number",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    object_rows = [
        row for row in model.archive(data_dir) if isinstance(row["record"], dict)
    ]
    counts_by_source = {
        source: len(rows)
        for (source,), rows in model.group_by(object_rows, "source").items()
    }
    field_rows = [
        row | {"field": name, "json_type": type_names.get(type(value), "null")}
        for row in object_rows
        for name, value in row["record"].items()
    ]
    group_keys = ("source", "field", "json_type")
    expected = [
        select_columns(rows[0], *group_keys)
        | summarize_occurrences(rows)
        | {"share": len(rows) / counts_by_source[rows[0]["source"]]}
        for rows in model.group_by(field_rows, *group_keys).values()
    ]
    assert_same_rows(jobs.field_type_profile(spark, data_dir), expected)


def test_profile_deduplicates_json_keys_and_counts_empty_objects(spark):
    payloads = ['{"a":1,"a":2}', "{}", "[]"]
    rows = [
        {"source": "s", "raw_json": payload, "ingested_at": at("2025-03-01")}
        for payload in payloads
    ]
    [profile] = collect_rows(
        profile_field_types(create_dataframe(spark, tables.RAW_RECORDS, rows))
    )
    assert select_columns(profile, "field", "records", "share") == {
        "field": "a",
        "records": 1,
        "share": 0.5,
    }


def test_repair_renamed_fields(spark, data_dir):
    expected = []
    for row in load_market_rows_with_drift(data_dir):
        confident_renames = {
            field: matched_field
            for field, (matched_field, score) in row["drift"].renames.items()
            if score >= Fraction(9, 10)
        }
        if confident_renames:
            repaired_fields = {
                field: row["record"][matched_field]
                for field, matched_field in confident_renames.items()
            }
            coin, _ = model.validate("market", row["record"] | repaired_fields)
            if coin:
                repair_metadata = {
                    "repaired_fields": sorted(confident_renames),
                    "was_valid": bool(row["coin"]),
                }
                expected.append(select_columns(row, "raw_id") | coin | repair_metadata)
    assert {row["was_valid"] for row in expected} == {True, False}
    assert_same_rows(jobs.repair_renamed_fields(spark, data_dir), expected)


def test_assess_uses_per_source_schema(spark):
    cases = {
        "exact": ("id name price volume", "id name price volume", "1", False),
        "missing": ("id name price volume market_cap", "id name", "0.4", True),
        "half missing": ("a b c d", "a b", "0.5", False),
        "one missing": ("id name price", "id name", "0.667", False),
        "extra": (
            "id name price",
            "id name price unexpected_1 unexpected_2",
            "1",
            True,
        ),
        "renamed": ("current_price market_cap", "currentPrice market_cap", "1", True),
        "replaced": ("id name price", "extra1 extra2 id", "0.333", True),
    }
    policy = DriftPolicy({source: case[0].split() for source, case in cases.items()})
    rows = [(source, case[1].split()) for source, case in cases.items()]
    layouts_df = spark.createDataFrame(rows, "source string, fields array<string>")
    assessments = {
        row["source"]: (row["confidence"], row["drift_detected"])
        for row in collect_rows(assess(layouts_df, policy))
    }
    assert assessments == {
        source: (Decimal(case[2]), case[3]) for source, case in cases.items()
    }


def test_drift_thresholds_are_configurable(spark):
    layout_df = spark.createDataFrame(
        [("s", ["id", "volume"])], "source string, fields array<string>"
    )
    lenient_options = {
        "expected_fields": {"s": ["id", "total_volume"]},
        "max_extra_share": 0.5,
    }
    assert assess(layout_df, DriftPolicy(**lenient_options)).first()["warnings"] == []
    assert assess(
        layout_df,
        DriftPolicy(**lenient_options, max_missing_share=0.4, min_similarity=0.6),
    ).first()["warnings"] == [
        "High missing field ratio: 50.0% (1/2 fields missing)",
        "Possible field rename: 'total_volume' → 'volume' (confidence: 66.7%)",
    ]


def test_drift_policy_rejects_empty_schema():
    with pytest.raises(ValueError):
        DriftPolicy({"market": []})
