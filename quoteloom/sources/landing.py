"""Shared helpers for reading landed pages, snapshots and feed documents.

Readers first summarize each document without shuffling it, then resolve retries, duplicates and cursors on the narrow
summary rows. Only then are the payloads shuffled, once, and split into records. New records are repartitioned in
blocks, so that a single large document can be validated and written by many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    greatest,
    inline,
    lit,
    sequence,
    struct,
    transform,
    when,
)

from quoteloom.functions.json_text import is_well_formed
from quoteloom.operators.parsing import (
    with_pushdown_barrier,
    explode_with_position,
    with_wrapped_json,
)

HTTP_OK = 200
MAX_RECORDS_PER_BLOCK = 256


def with_parsed_response(landed: DataFrame) -> DataFrame:
    """Add ``json`` (the body of a successful, well-formed HTTP response) and ``transport_error``.

    Element 0 of ``framed`` is the parsed body. Parsing is the faster validity check, but it also rejects valid JSON
    that exceeds the parser's limits, so rejected bodies fall back to ``is_well_formed``.
    """
    status = col("http_status")
    body = when(status == HTTP_OK, col("body"))
    well_formed = col("framed").isNotNull() | is_well_formed(body)
    error = (
        when(status.isNull(), "The request timed out")
        .when(
            status != HTTP_OK,
            concat(lit("The server answered "), status.cast("string")),
        )
        .when(col("json").isNull(), "The body is not well-formed JSON")
    )
    responses = with_pushdown_barrier(
        with_wrapped_json(landed, body), "json", when(well_formed, body)
    )
    return responses.withColumn("transport_error", error)


def with_payload(
    summaries: DataFrame,
    landed: DataFrame,
    join_keys: Sequence[str],
    payload_column: str,
) -> DataFrame:
    """Join the landed ``payload_column`` to the summaries on ``join_keys``, deduplicating before the shuffle."""
    return (
        landed.select(*join_keys, payload_column)
        .dropDuplicates(list(join_keys))
        .join(summaries, list(join_keys))
    )


def split_into_blocks(
    documents: DataFrame, keys: Sequence[str], records: Column
) -> DataFrame:
    """Split an array into rows of at most ``MAX_RECORDS_PER_BLOCK`` ``records`` and repartition by block.

    ``block_start`` is each block's offset in the array. A document with no records still yields one row.
    """
    with_records = with_pushdown_barrier(documents, "_all_records", records)
    offsets = sequence(
        lit(0),
        greatest(array_size("_all_records") - 1, lit(0)),
        lit(MAX_RECORDS_PER_BLOCK),
    )

    def build_block(offset: Column) -> Column:
        return struct(
            offset.alias("block_start"),
            F.slice("_all_records", offset + 1, MAX_RECORDS_PER_BLOCK).alias("records"),
        )

    return (
        with_records.select("*", inline(transform(offsets, build_block)))
        .drop("_all_records")
        .repartition(*keys, "block_start")
    )


def explode_blocks(blocks: DataFrame, output_column: str) -> DataFrame:
    """Explode blocks into one row per record, with its ``position`` in the original array."""
    return explode_with_position(blocks, "records", output_column).withColumn(
        "position", col("block_start") + col("position")
    )
