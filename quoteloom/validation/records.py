"""Single-pass validation of raw records from any mix of sources, without a shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    col,
    count,
    count_if,
    isnull,
    lit,
    min_by,
    posexplode_outer,
    size,
    sort_array,
    struct,
    upper,
    when,
)

from quoteloom.functions.documents import is_object
from quoteloom.functions.numbers import (
    is_zero_numeral,
    extract_nonzero_numeral,
    ratio,
    to_decimal,
)
from quoteloom.functions.times import parse_iso
from quoteloom.operators.parsing import (
    with_pushdown_barrier,
    with_parsed_json,
    with_lossless_json,
)
from quoteloom.tables import AMOUNT_COLUMNS, COIN_VALUE_COLUMNS, UNIFIED_COIN_SCHEMA
from quoteloom.validation.formats import RecordFormat
from quoteloom.validation.rules import Amount, Constant

ACCEPTED = "accepted"
REJECTED = "rejected"

# Sentinel in ``bad_fields`` for a payload that is not a well-formed JSON object.
WHOLE_PAYLOAD = "$"

_MAPPED_COLUMNS = ("external_id", *COIN_VALUE_COLUMNS)


def has_format(formats: Sequence[RecordFormat]) -> Column:
    return col("source").isin([fmt.source for fmt in formats])


def parse_records(raw_df: DataFrame, formats: Sequence[RecordFormat]) -> DataFrame:
    """Filter raw records to the sources in ``formats`` and parse ``raw_json`` into ``document``."""
    return with_parsed_json(raw_df.filter(has_format(formats)), "raw_json")


def validate_records(raw_df: DataFrame, formats: Sequence[RecordFormat]) -> DataFrame:
    """Parse and validate raw records from the sources in ``formats``; see ``validate_documents``."""
    return validate_documents(parse_records(raw_df, formats), formats)


def validate_documents(
    parsed_df: DataFrame, formats: Sequence[RecordFormat]
) -> DataFrame:
    """Add a ``coin`` struct in the unified schema and a ``bad_fields`` array, which is empty for valid records.

    Invalid input never raises. Each step is a separate projection so that it is evaluated only once.
    """
    text_columns = {
        f"_text_{name}": dispatch_by_source(
            formats, lambda fmt: _read_field_text(fmt, name)
        )
        for name in _MAPPED_COLUMNS
    }
    numeral_columns = {
        f"_numeral_{name}": extract_nonzero_numeral(col(f"_text_{name}"))
        for name in AMOUNT_COLUMNS
    }
    value_columns = {f"_value_{name}": _convert_field(name) for name in _MAPPED_COLUMNS}
    lossless_df = (
        parsed_df
        if "exact_document" in parsed_df.columns
        else with_lossless_json(parsed_df, "raw_json")
    )
    converted_df = (
        lossless_df.withColumns(text_columns)
        .withColumns(numeral_columns)
        .withColumns(value_columns)
    )

    bad_fields = when(
        is_object("document"), dispatch_by_source(formats, _find_bad_fields)
    ).otherwise(lit([WHOLE_PAYLOAD]))
    validated_df = with_pushdown_barrier(converted_df, "bad_fields", bad_fields)
    return validated_df.withColumn(
        "coin", dispatch_by_source(formats, _build_coin_struct)
    ).drop(*text_columns, *numeral_columns, *value_columns)


def dispatch_by_source(
    formats: Sequence[RecordFormat], build_expr: Callable[[RecordFormat], Column]
) -> Column:
    """Return an expression that selects the result of ``build_expr`` for the format matching each row's source."""
    first_format, *remaining_formats = formats
    if not remaining_formats:
        return build_expr(first_format)
    return when(
        col("source") == first_format.source, build_expr(first_format)
    ).otherwise(dispatch_by_source(remaining_formats, build_expr))


def is_valid() -> Column:
    return size("bad_fields") == 0


def verdict() -> Column:
    return when(is_valid(), ACCEPTED).otherwise(REJECTED)


def select_valid_coins(validated_df: DataFrame, *leading_columns: str) -> DataFrame:
    """Return the valid records with ``leading_columns`` followed by the unified coin schema columns."""
    return validated_df.filter(is_valid()).select(*leading_columns, "source", "coin.*")


def flatten_coin(validated_df: DataFrame) -> DataFrame:
    """Flatten the ``coin`` struct into top-level columns. Rejected records keep their ingested ``external_id``."""
    external_id = when(is_valid(), col("coin.external_id")).otherwise(
        col("external_id")
    )
    value_columns = {name: col("coin")[name] for name in COIN_VALUE_COLUMNS}
    return validated_df.withColumns({"external_id": external_id, **value_columns}).drop(
        "coin", "document", "exact_document"
    )


def count_rejects(validated_df: DataFrame) -> DataFrame:
    """Count accepted and rejected records per source and run, and report the field that fails most often."""
    exploded_df = validated_df.select(
        "source", "run_id", posexplode_outer("bad_fields").alias("index", "field")
    )
    # A rejected record has one row per bad field, so count only index 0 to avoid double counting.
    field_counts_df = exploded_df.groupBy("source", "run_id", "field").agg(
        count("field").alias("failures"),
        count_if(col("index").isNull()).alias("accepted"),
        count_if(col("index") == 0).alias("rejected"),
    )
    accepted_count = F.sum("accepted")
    rejected_count = F.sum("rejected")
    return field_counts_df.groupBy("source", "run_id").agg(
        (accepted_count + rejected_count).alias("records"),
        accepted_count.alias("accepted"),
        rejected_count.alias("rejected"),
        ratio(rejected_count, accepted_count + rejected_count).alias("reject_ratio"),
        min_by("field", struct(-col("failures"), "field")).alias("top_bad_field"),
    )


def _read_field_text(record_format: RecordFormat, column: str) -> Column:
    field = getattr(record_format, column)
    if isinstance(field, Constant):
        return lit(None).cast("string")
    return field.read(
        col("exact_document" if isinstance(field, Amount) else "document")
    )


def _convert_field(column: str) -> Column:
    if column in AMOUNT_COLUMNS:
        return to_decimal(col(f"_numeral_{column}"), AMOUNT_COLUMNS[column])
    text = col(f"_text_{column}")
    if column == "last_updated":
        return parse_iso(text)
    return upper(text) if column == "symbol" else text


def _build_coin_struct(record_format: RecordFormat) -> Column:
    def get_value(column: str) -> Column:
        field = getattr(record_format, column)
        if isinstance(field, Constant):
            return lit(field.value).cast(UNIFIED_COIN_SCHEMA[column])
        return col(f"_value_{column}")

    return struct(*(get_value(column).alias(column) for column in _MAPPED_COLUMNS))


def _find_bad_fields(record_format: RecordFormat) -> Column:
    """Return the sorted names of the top-level fields that fail validation."""
    failure_conditions = [
        (check.name, check.is_broken(col("document"))) for check in record_format.checks
    ]
    for column in _MAPPED_COLUMNS:
        field = getattr(record_format, column)
        if isinstance(field, Constant):
            continue
        is_null = isnull(f"_value_{column}")
        if isinstance(field, Amount):
            top_level_name = (*field.within, field.name)[0]
            failure_conditions.append(
                (top_level_name, is_null & ~is_zero_numeral(col(f"_text_{column}")))
            )
        else:
            failure_conditions.append((field.name, is_null))
    field_names = array(
        *(
            when(is_invalid, name).otherwise("")
            for name, is_invalid in failure_conditions
        )
    )
    return sort_array(array_distinct(array_remove(field_names, "")))
