"""Helpers for adding expensive columns, especially parsed JSON, so that each is evaluated once per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    lit,
    octet_length,
    posexplode_outer,
    substring_index,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from quoteloom.functions.json_text import has_inexact_number, with_quoted_numbers


def with_pushdown_barrier(df: DataFrame, col_name: str, value: Column) -> DataFrame:
    """Add a column behind a predicate pushdown barrier so that downstream filters do not recompute it.

    Catalyst pushes a filter through a projection by inlining the projected expression at every reference.
    It cannot push the filter through a generator, and a single-element generator has negligible overhead.
    """
    return df.withColumn(col_name, explode(array(value)))


def explode_with_position(df: DataFrame, array_col: str, element_col: str) -> DataFrame:
    """Explode a computed array into ``element_col`` and a 0-based ``position``, dropping the array column.

    With a non-outer explode, Catalyst would infer an empty-array filter that evaluates the array two more times.
    """
    exploded_df = df.select(
        "*", posexplode_outer(array_col).alias("position", element_col)
    )
    return exploded_df.filter(col("position").isNotNull()).drop(array_col)


def with_parsed_json(df: DataFrame, text: Column | str) -> DataFrame:
    """Add a ``document`` column with the text parsed as strict JSON, or null if it is malformed.

    Extracting a document from its wrapper array (see ``with_wrapped_json``) rebuilds it. Flat objects skip the
    wrapper: their only closing brace is the last character, so they cannot have trailing content.
    """
    text = col(text) if isinstance(text, str) else text
    ends_at_first_brace = (
        octet_length(substring_index(text, "}", 1)) == octet_length(text) - 1
    )
    is_flat = text.startswith("{") & ends_at_first_brace & ~text.contains("[")
    wrapped_df, is_complete = _parse_wrapped_json(df, when(~is_flat, text))
    unwrapped = try_variant_get("_framed", "$[0]", "variant")
    document = when(is_complete, unwrapped).when(is_flat, try_parse_json(text))
    return with_pushdown_barrier(wrapped_df, "document", document).drop("_framed")


def with_wrapped_json(df: DataFrame, text: Column) -> DataFrame:
    """Add a ``framed`` column: an array with the text parsed as strict JSON at index 0, or null if it is malformed."""
    wrapped_df, is_complete = _parse_wrapped_json(df, text)
    return with_pushdown_barrier(
        wrapped_df, "framed", when(is_complete, col("_framed"))
    ).drop("_framed")


def _parse_wrapped_json(df: DataFrame, text: Column) -> tuple[DataFrame, Column]:
    """Return ``df`` with the parsed array ``_framed``, and a check that its first element covers the entire text.

    Spark's parser stops after the first value and would accept '{"a": 1} junk'. To reject trailing content, the
    text is wrapped in an array and followed by a sentinel (a hash of the text) that must be parsed back unchanged.

    Duplicate object keys are valid JSON, and the last value wins. Spark only supports this through a session
    config, which this function enables as a side effect.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    sentinel = xxhash64(text)
    wrapped = try_parse_json(
        concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    )
    return (
        df.withColumn("_framed", wrapped),
        try_variant_get("_framed", "$[1]", "bigint") == sentinel,
    )


def with_lossless_json(parsed_df: DataFrame, text_col: str) -> DataFrame:
    """Add an ``exact_document`` column whose numbers can be read as strings without losing precision.

    Reuses ``document`` unless the parser may have read one of its numbers as a double.
    """
    reparsed = when(
        has_inexact_number(col(text_col)),
        try_parse_json(with_quoted_numbers(col(text_col))),
    )
    return parsed_df.withColumn("exact_document", coalesce(reparsed, "document"))
