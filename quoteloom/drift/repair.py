"""Revert field renames before validation to recover records and values that would otherwise be lost."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    isnull,
    map_concat,
    map_from_arrays,
    size,
    to_variant_object,
    transform,
    when,
)

from quoteloom.drift.layouts import (
    DriftPolicy,
    evaluate_per_layout,
    with_field_differences,
    with_fields,
    with_renames,
)
from quoteloom.functions.documents import entries
from quoteloom.functions.json_text import has_inexact_number
from quoteloom.operators.parsing import (
    with_pushdown_barrier,
    with_parsed_json,
    with_lossless_json,
)
from quoteloom.validation.formats import RecordFormat
from quoteloom.validation.records import is_valid, validate_documents


def repair_records(
    raw: DataFrame,
    record_format: RecordFormat,
    policy: DriftPolicy,
    min_similarity: float = 0.9,
) -> DataFrame:
    """Revert high-confidence field renames and return the valid repaired records in the unified coin schema.

    ``repaired_fields`` lists the restored fields, and ``was_valid`` indicates whether the record passed
    validation before the repair.
    """
    records = with_field_differences(
        with_fields(raw.filter(col("source") == record_format.source)), policy
    )
    candidates = records.filter(
        (size("missing_fields") > 0) & (size("extra_fields") > 0)
    )

    def detect_renames(layouts: DataFrame) -> DataFrame:
        return with_renames(
            with_field_differences(layouts, policy), min_similarity
        ).filter(size("renames") > 0)

    def restore_fields(field_map: Column) -> Column:
        restored_values = transform(
            "renames", lambda rename: field_map[rename["matched_to"]]
        )
        return to_variant_object(
            map_concat(
                field_map, map_from_arrays("renames.missing_field", restored_values)
            )
        )

    renamed = evaluate_per_layout(
        candidates.select("raw_id", "source", "fields", "raw_json"),
        detect_renames,
        "raw_id",
    )
    parsed = with_lossless_json(with_parsed_json(renamed, "raw_json"), "raw_json")
    unrepaired = validate_documents(parsed, [record_format]).select(
        "raw_id",
        "source",
        "renames",
        entries("document").alias("entries"),
        when(has_inexact_number(col("raw_json")), entries("exact_document")).alias(
            "exact_entries"
        ),
        is_valid().alias("was_valid"),
    )
    repaired = with_pushdown_barrier(
        unrepaired, "document", restore_fields(col("entries"))
    )
    exact_document = when(isnull("exact_entries"), col("document")).otherwise(
        restore_fields(col("exact_entries"))
    )
    repaired = with_pushdown_barrier(repaired, "exact_document", exact_document)
    return (
        validate_documents(repaired, [record_format])
        .filter(is_valid())
        .select(
            "raw_id",
            "source",
            "coin.*",
            col("renames.missing_field").alias("repaired_fields"),
            "was_valid",
        )
    )
