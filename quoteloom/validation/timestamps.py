"""Strict and lenient timestamp parsing for raw records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from quoteloom.functions.documents import get_string_field
from quoteloom.functions.times import parse_iso, utc_day
from quoteloom.operators.parsing import with_pushdown_barrier
from quoteloom.validation.formats import RecordFormat
from quoteloom.validation.free_times import with_free_form_timestamp
from quoteloom.validation.records import dispatch_by_source, parse_records


def parse_timestamps_strict(
    raw_df: DataFrame, formats: Sequence[RecordFormat]
) -> DataFrame:
    """Add ``time_text`` and ``parsed_at``, which is null unless the string is in a format that validation accepts."""
    document = col("document")
    time_text_df = parse_records(raw_df, formats).withColumns(
        {
            "time_text": dispatch_by_source(
                formats, lambda fmt: get_string_field(document, fmt.last_updated.name)
            ),
            "iso_text": dispatch_by_source(
                formats, lambda fmt: fmt.last_updated.read(document)
            ),
        }
    )
    return with_pushdown_barrier(
        time_text_df, "parsed_at", parse_iso(col("iso_text"))
    ).drop("document", "iso_text")


def parse_timestamps_lenient(
    raw_df: DataFrame, formats: Sequence[RecordFormat]
) -> DataFrame:
    """Also read times written for people, such as 'March 9th, 2025 3pm' or '10:30'.

    What a text leaves out is taken from the UTC day on which the record arrived, never from the clock.
    ``method`` is 'strict', 'lenient' or 'unparsed'.
    """
    strict_timestamp = col("parsed_at")
    unparsed_text = when(strict_timestamp.isNull(), col("time_text"))
    method = when(strict_timestamp.isNotNull(), "strict").when(
        col("lenient").isNotNull(), "lenient"
    )
    return (
        with_free_form_timestamp(
            parse_timestamps_strict(raw_df, formats),
            "lenient",
            unparsed_text,
            utc_day("ingested_at"),
        )
        .withColumns(
            {
                "method": method.otherwise("unparsed"),
                "parsed_at": coalesce(strict_timestamp, "lenient"),
            }
        )
        .drop("lenient")
    )
