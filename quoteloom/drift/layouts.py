"""Compare a record's layout (its set of top-level field names) with the source's registered schema."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_min,
    col,
    concat,
    create_map,
    format_string,
    least,
    length,
    lit,
    lower,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from quoteloom.functions.documents import field_names
from quoteloom.functions.numbers import divide_half_even, exceeds_share, format_percent
from quoteloom.functions.similarity import count_matching_characters
from quoteloom.operators.joins import lookup
from quoteloom.operators.parsing import with_pushdown_barrier, with_parsed_json
from quoteloom.storage.scratch import materialize_counting
from quoteloom.tables import MARKET

# Expected fields of a market record.
MARKET_FIELDS = (
    "id",
    "symbol",
    "name",
    "current_price",
    "market_cap",
    "total_volume",
    "price_change_percentage_24h",
    "last_updated",
)


@dataclass(frozen=True)
class DriftPolicy:
    """Expected fields per registered source and thresholds for drift detection.

    A layout has drifted if the ratio of missing or extra fields to expected fields exceeds its threshold, or if
    a missing field matches an extra field with a similarity of at least ``min_similarity``.
    """

    expected_fields: Mapping[str, Sequence[str]] = field(
        default_factory=lambda: {MARKET: MARKET_FIELDS}
    )
    max_missing_share: float = 0.5
    max_extra_share: float = 0.3
    min_similarity: float = 0.7

    def __post_init__(self) -> None:
        if not self.expected_fields or not all(self.expected_fields.values()):
            raise ValueError(
                "register at least one source, and at least one field for each"
            )

    def is_registered(self) -> Column:
        return col("source").isin(list(self.expected_fields))

    def expected(self) -> Column:
        """Return the sorted expected fields for the row's source, or null if the source is not registered."""
        pairs = (
            (lit(source), lit(sorted(set(names))))
            for source, names in self.expected_fields.items()
        )
        return try_element_at(
            create_map(*(part for pair in pairs for part in pair)), col("source")
        )


DEFAULT_POLICY = DriftPolicy()


def schema_name() -> Column:
    return concat("source", lit("_schema"))


def with_fields(raw: DataFrame) -> DataFrame:
    """Add the parsed ``document`` and its sorted top-level ``fields``. Non-object payloads have no fields."""
    return with_pushdown_barrier(
        with_parsed_json(raw, "raw_json"), "fields", field_names("document")
    )


def evaluate_per_layout(
    df: DataFrame, evaluate: Callable[[DataFrame], DataFrame], spread_by: str
) -> DataFrame:
    """Apply ``evaluate`` to the distinct (source, fields) layouts and inner join the results back to ``df``.

    A real rename repeats in every record of every run, and fuzzy name matching costs far more than this join.
    """
    df, row_count = materialize_counting(df)
    evaluated_layouts = evaluate(df.select("source", "fields").distinct())
    return lookup(
        df, evaluated_layouts, ["source", "fields"], spread_by=spread_by, rows=row_count
    )


def with_field_differences(df: DataFrame, policy: DriftPolicy) -> DataFrame:
    """Add sorted ``missing_fields`` and ``extra_fields``. Requires the ``source`` and ``fields`` columns."""
    expected = policy.expected()
    return df.withColumns(
        {
            "missing_fields": array_except(expected, "fields"),
            "extra_fields": array_except("fields", expected),
        }
    )


def with_renames(df: DataFrame, min_similarity: float) -> DataFrame:
    """Add ``renames``, matching each missing field to the most similar extra field that meets ``min_similarity``.

    Each element has ``missing_field``, ``matched_to`` and ``similarity`` (``matched`` / ``length``).
    Matching is case-insensitive, and ties are broken by the lexicographically smallest name.
    """

    def find_best_match(missing_field: Column) -> Column:
        missing_lower = lower(missing_field)

        def passes_length_filter(extra_field: Column) -> Column:
            missing_length = length(missing_lower)
            extra_length = length(lower(extra_field))
            return (
                least(missing_length, extra_length)
                * 2
                / (missing_length + extra_length)
                >= min_similarity
            )

        def score_candidate(extra_field: Column) -> Column:
            extra_lower = lower(extra_field)
            return struct(
                extra_field.alias("matched_to"),
                (count_matching_characters(missing_lower, extra_lower) * 2).alias(
                    "matched"
                ),
                (length(missing_lower) + length(extra_lower)).alias("length"),
            )

        def with_sort_key(candidate: Column) -> Column:
            similarity = candidate["matched"] / candidate["length"]
            rename = candidate.withField("missing_field", missing_field).withField(
                "similarity", similarity
            )
            return struct(-similarity, rename.alias("rename"))

        candidates = transform(
            F.filter("extra_fields", passes_length_filter), score_candidate
        )
        return array_min(transform(candidates, with_sort_key))["rename"]

    renames = F.filter(
        transform("missing_fields", find_best_match),
        lambda x: x["similarity"] >= min_similarity,
    )
    return with_pushdown_barrier(df, "renames", renames)


def assess(layouts: DataFrame, policy: DriftPolicy) -> DataFrame:
    """Add the field differences, ``renames``, ``confidence``, ``warnings`` and ``drift_detected``.

    Confidence is the fraction of expected fields that are present or renamed. Pass distinct layouts rather than
    records, because fuzzy name matching is by far the most expensive step.
    """
    num_expected = size(policy.expected())
    num_missing = size("missing_fields")
    num_extra = size("extra_fields")

    # Warning message templates for the drift log.
    missing_template = "High missing field ratio: %s (%d/%d fields missing)"
    extra_template = "High new field ratio: %s (%d unexpected fields)"
    rename_template = "Possible field rename: '%s' → '%s' (confidence: %s)"
    unregistered_template = "Schema %s not registered"

    def format_rename_warning(rename: Column) -> Column:
        similarity = format_percent(rename["matched"], rename["length"])
        return format_string(
            rename_template, rename["missing_field"], rename["matched_to"], similarity
        )

    ratio_warnings = array(
        when(
            exceeds_share(num_missing, num_expected, policy.max_missing_share),
            format_string(
                missing_template,
                format_percent(num_missing, num_expected),
                num_missing,
                num_expected,
            ),
        ),
        when(
            exceeds_share(num_extra, num_expected, policy.max_extra_share),
            format_string(
                extra_template, format_percent(num_extra, num_expected), num_extra
            ),
        ),
    )
    is_registered = policy.is_registered()
    warnings = when(
        is_registered,
        concat(
            array_compact(ratio_warnings), transform("renames", format_rename_warning)
        ),
    ).otherwise(array(format_string(unregistered_template, schema_name())))
    confidence = when(
        is_registered,
        divide_half_even(num_expected - num_missing + size("renames"), num_expected, 3),
    )

    matched_layouts = with_renames(
        with_field_differences(layouts, policy), policy.min_similarity
    )
    return with_pushdown_barrier(matched_layouts, "warnings", warnings).withColumns(
        {
            "confidence": confidence.otherwise(0).cast("decimal(5,3)"),
            "drift_detected": is_registered & (size("warnings") > 0),
        }
    )
