"""Jobs that detect, log and repair schema drift in the raw archive."""

from pyspark.sql import DataFrame, SparkSession

from quoteloom.drift import reports
from quoteloom.drift.layouts import DEFAULT_POLICY, DriftPolicy, with_fields
from quoteloom.drift.profile import profile_field_types
from quoteloom.drift.repair import repair_records
from quoteloom.sources.stored import read_raw_records, read_table
from quoteloom.storage.warehouse import Warehouse
from quoteloom.tables import DRIFT_LOG
from quoteloom.validation.formats import MARKET_FORMAT


def log_schema_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    policy: DriftPolicy = DEFAULT_POLICY,
    output_dir: str | None = None
) -> DataFrame:
    """Append one drift log entry per run and drifted layout, skipping entries that already exist."""
    entries = reports.build_log_entries(
        _read_records_with_fields(spark, data_dir), policy
    )
    with Warehouse(spark, output_dir).transaction() as transaction:
        logged = transaction.read(reports.DRIFT_ENTRIES)
        transaction.append(
            reports.DRIFT_ENTRIES,
            entries.join(logged, ["source", "run_id", "field_set"], "left_anti"),
        )
    return transaction.read(reports.DRIFT_ENTRIES).select(
        "run_id",
        "field_set",
        "schema_name",
        "confidence_score",
        "missing_fields",
        "extra_fields",
        "renames",
        "warnings",
        "records",
        "detected_at",
    )


def drift_fields(
    spark: SparkSession, data_dir: str, *, policy: DriftPolicy = DEFAULT_POLICY
) -> DataFrame:
    """List the missing and unexpected fields of each record from a registered source."""
    return reports.compute_field_differences(
        _read_records_with_fields(spark, data_dir), policy
    ).select("raw_id", "run_id", "missing_fields", "extra_fields", "matched_fields")


def drift_renames(
    spark: SparkSession, data_dir: str, *, policy: DriftPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Detect likely renames by fuzzy matching missing fields to unexpected fields."""
    return reports.summarize_renames(_read_records_with_fields(spark, data_dir), policy)


def drift_report(
    spark: SparkSession, data_dir: str, *, policy: DriftPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Report the confidence score, drift status and warnings for every record layout from any source."""
    return reports.build_layout_report(
        _read_records_with_fields(spark, data_dir), policy
    )


def drift_batch(
    spark: SparkSession, data_dir: str, *, policy: DriftPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Summarize schema drift across all records in each run of a registered source."""
    return reports.summarize_run_drift(
        _read_records_with_fields(spark, data_dir), policy
    )


def drift_low_confidence(
    spark: SparkSession, data_dir: str, *, below: float = 0.8
) -> DataFrame:
    """Rank logged drift events with confidence less than ``below``, newest first."""
    return reports.find_low_confidence_events(
        read_table(spark, data_dir, DRIFT_LOG), below
    )


def field_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source's fields and JSON types as a basis for registering its schema."""
    return profile_field_types(read_raw_records(spark, data_dir))


def repair_renamed_fields(
    spark: SparkSession,
    data_dir: str,
    *,
    policy: DriftPolicy = DEFAULT_POLICY,
    min_similarity: float = 0.9
) -> DataFrame:
    """Revert high-confidence field renames and revalidate the affected market records."""
    return repair_records(
        read_raw_records(spark, data_dir), MARKET_FORMAT, policy, min_similarity
    )


def _read_records_with_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_fields(read_raw_records(spark, data_dir))
