"""Schema drift reports over all records. Inputs have ``source``, ``run_id``, ``ingested_at`` and ``fields`` columns."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    concat_ws,
    count,
    inline,
    map_from_arrays,
    max_by,
    posexplode_outer,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from quoteloom.drift.layouts import (
    DriftPolicy,
    assess,
    evaluate_per_layout,
    schema_name,
    with_field_differences,
    with_renames,
)
from quoteloom.functions.numbers import divide_half_even, exact, ratio
from quoteloom.functions.text import surrogate_id
from quoteloom.functions.times import descending_time_key
from quoteloom.operators.ordered import OrderedGroups, row_number
from quoteloom.tables import DRIFT_LOG

# Extended drift log schema: one row per run and drifted layout.
DRIFT_ENTRIES = DRIFT_LOG.with_columns(
    field_set="string", renames="array<string>", records="bigint"
)


def compute_field_differences(records: DataFrame, policy: DriftPolicy) -> DataFrame:
    """Add each record's missing fields, extra fields and count of matched expected fields."""
    differences = with_field_differences(records.filter(policy.is_registered()), policy)
    return differences.withColumn(
        "matched_fields", size("fields") - size("extra_fields")
    )


def summarize_renames(records: DataFrame, policy: DriftPolicy) -> DataFrame:
    """Return each probable field rename with its record count and first and last seen timestamps."""
    layouts = _count_layouts(records.filter(policy.is_registered()), "source")
    layouts_with_renames = with_renames(
        with_field_differences(layouts, policy), policy.min_similarity
    )
    return (
        layouts_with_renames.select(
            "records", "first_seen", "last_seen", inline("renames")
        )
        .groupBy("missing_field", "matched_to")
        .agg(F.max("similarity").alias("similarity"), *_merge_count_aggregates())
    )


def build_layout_report(records: DataFrame, policy: DriftPolicy) -> DataFrame:
    """Return the drift assessment for each source and layout."""
    return assess(_count_field_sets(records, "source"), policy).select(
        "source", "field_set", "records", "confidence", "drift_detected", "warnings"
    )


def summarize_run_drift(records: DataFrame, policy: DriftPolicy) -> DataFrame:
    """Return the drifted record count, mean confidence and distinct warnings for each run."""
    counts = _count_layouts(records.filter(policy.is_registered()), "source", "run_id")
    layouts = evaluate_per_layout(
        counts, partial(assess, policy=policy), spread_by="run_id"
    )
    # Exploding repeats a layout once per warning, so weight only its first row to avoid double counting.
    exploded = layouts.select(
        "*", posexplode_outer("warnings").alias("index", "warning")
    )
    weight = when(col("index") > 0, 0).otherwise(col("records"))
    record_count = F.sum(weight)
    drift_count = F.sum(weight * col("drift_detected").cast("int"))
    mean_confidence = divide_half_even(
        F.sum(weight * col("confidence")), record_count, 3
    )
    return exploded.groupBy("run_id").agg(
        record_count.alias("records"),
        drift_count.alias("drift_count"),
        ratio(drift_count, record_count).alias("drift_ratio"),
        (drift_count > 0).alias("drift_detected"),
        mean_confidence.cast("decimal(5,3)").alias("average_confidence"),
        sort_array(collect_set("warning")).alias("warnings"),
    )


def build_log_entries(records: DataFrame, policy: DriftPolicy) -> DataFrame:
    """Build ``DRIFT_ENTRIES`` rows. IDs are deterministic per run and layout, so existing entries can be matched."""
    counts = _count_field_sets(
        records.filter(policy.is_registered()), "source", "run_id"
    )
    layouts = evaluate_per_layout(
        counts, partial(assess, policy=policy), spread_by="run_id"
    )

    def to_match_struct(rename: Column) -> Column:
        return struct(
            rename["matched_to"].alias("matched_to"),
            rename["similarity"].alias("confidence"),
        )

    def format_rename(rename: Column) -> Column:
        return concat_ws(">", rename["missing_field"], rename["matched_to"])

    fuzzy_matches = map_from_arrays(
        "renames.missing_field", transform("renames", to_match_struct)
    )
    return layouts.filter("drift_detected").select(
        surrogate_id("source", "run_id", "field_set").alias("drift_id"),
        "source",
        "run_id",
        schema_name().alias("schema_name"),
        col("confidence").alias("confidence_score"),
        "missing_fields",
        "extra_fields",
        to_json(fuzzy_matches).alias("fuzzy_matches"),
        "warnings",
        col("first_seen").alias("detected_at"),
        "field_set",
        transform("renames", format_rename).alias("renames"),
        "records",
    )


def find_low_confidence_events(drift_log: DataFrame, threshold: float) -> DataFrame:
    """Return drift log entries with confidence below ``threshold``, ranked newest first in ``position``."""
    low_confidence = drift_log.filter(col("confidence_score") < exact(threshold))
    ranked = OrderedGroups(
        low_confidence, [], [descending_time_key("detected_at"), "drift_id"]
    ).scan(low_confidence, position=row_number())
    return ranked.select(
        "drift_id",
        "position",
        *(name for name in drift_log.columns if name != "drift_id")
    )


def _count_layouts(records: DataFrame, *group_cols: str) -> DataFrame:
    return records.groupBy(*group_cols, "fields").agg(
        count("*").alias("records"),
        F.min("ingested_at").alias("first_seen"),
        F.max("ingested_at").alias("last_seen"),
    )


def _count_field_sets(records: DataFrame, *group_cols: str) -> DataFrame:
    """Count records per comma-separated field list. Distinct layouts can collide if field names contain commas."""
    return (
        _count_layouts(records, *group_cols)
        .groupBy(*group_cols, array_join("fields", ",").alias("field_set"))
        .agg(
            max_by("fields", struct("records", "fields")).alias("fields"),
            *_merge_count_aggregates()
        )
    )


def _merge_count_aggregates() -> list[Column]:
    return [
        F.sum("records").alias("records"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
