"""Incremental CSV snapshot reader. Each poll lands a full file snapshot, and a row cursor identifies new records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_repeat,
    array_size,
    coalesce,
    col,
    concat,
    get,
    greatest,
    lit,
    map_from_arrays,
    size,
    substr,
    to_json,
    transform,
    when,
)

from quoteloom.functions.delimited import (
    count_records,
    parse_header,
    split_cells,
    split_records,
)
from quoteloom.operators.ordered import OrderedGroups, max_before
from quoteloom.operators.parsing import with_pushdown_barrier
from quoteloom.sources.landing import explode_blocks, split_into_blocks, with_payload
from quoteloom.storage.scratch import materialize_counting
from quoteloom.tables import CSV, POLL_KEY

# Standard header of a price file.
STANDARD_COLUMNS = (
    "id",
    "symbol",
    "name",
    "price",
    "market_cap",
    "volume_24h",
    "price_change_24h",
    "timestamp",
)

_ROW_CURSOR_PATTERN = r"\A[0-9]{1,18}\z"


def scan_records(landed: DataFrame) -> DataFrame:
    """Return all snapshot records with the standard columns as strings and a ``shape`` of short, long or exact."""
    blocks = _split_into_line_blocks(
        landed.dropDuplicates(list(POLL_KEY)), col("content"), skipped=lit(0)
    )
    return _parse_blocks(blocks).select(
        *POLL_KEY,
        col("position").cast("long").alias("row_index"),
        *(_get_cell(name).alias(name) for name in STANDARD_COLUMNS),
        _classify_record_shape().alias("shape"),
    )


def get_stored_cursors(checkpoints: DataFrame) -> DataFrame:
    """Return the ``record_count`` already read from each ``feed``, ignoring cursors that are not valid row numbers."""
    valid_checkpoints = checkpoints.filter(
        (col("source") == CSV) & col("last_cursor").rlike(_ROW_CURSOR_PATTERN)
    )
    return valid_checkpoints.select(
        "feed", col("last_cursor").try_cast("long").alias("record_count")
    )


def advance_cursors(landed: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Return one row per snapshot with the cursor before and after it.

    The cursor never decreases, so it is the running maximum of the record counts. The stored cursor is included
    as a snapshot with a null timestamp, which sorts first.
    """
    record_count = greatest(count_records("content") - 1, lit(0)).cast("long")
    snapshots = landed.select(*POLL_KEY, record_count.alias("record_count")).distinct()
    history, row_count = materialize_counting(
        snapshots.unionByName(get_stored_cursors(checkpoints), allowMissingColumns=True)
    )
    scanned = OrderedGroups(history, ["feed"], ["polled_at"], rows=row_count).scan(
        history, longest_before=max_before(col("record_count"))
    )
    cursor_before = coalesce("longest_before", lit(0))
    return scanned.filter(col("polled_at").isNotNull()).select(
        *POLL_KEY,
        cursor_before.alias("cursor_before"),
        greatest(cursor_before, "record_count").alias("cursor_after"),
    )


def new_records(landed: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Return the records after each file's row cursor, attributed to the snapshot in which they first appeared."""
    return _parse_blocks(_get_new_blocks(landed, checkpoints)).select(
        "feed",
        (col("cursor_before") + col("position")).alias("row_index"),
        "polled_at",
        "cursor_before",
        "cursor_after",
        _get_cell("id").alias("id"),
        _get_cell("price").alias("price"),
        _classify_record_shape().alias("shape"),
    )


def read_new(landed: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Return new snapshot records in the connector schema. A missing file is an empty poll, not a failed one."""
    return to_connector_output(_get_new_blocks(landed, checkpoints))


def to_connector_output(blocks: DataFrame) -> DataFrame:
    """Add the connector output columns to line blocks, which must have ``header`` and ``cursor_after`` columns."""
    return blocks.withColumns(
        {
            "error_message": lit(None).cast("string"),
            "next_cursor": col("cursor_after").cast("string"),
            "first_ordinal": col("block_start"),
            "records": transform(transform("records", split_cells), _record_to_json),
        }
    )


def _get_new_blocks(landed: DataFrame, checkpoints: DataFrame) -> DataFrame:
    snapshots = with_payload(
        advance_cursors(landed, checkpoints), landed, POLL_KEY, "content"
    )
    has_new_records = col("cursor_after") > col("cursor_before")
    return _split_into_line_blocks(
        snapshots, when(has_new_records, col("content")), col("cursor_before")
    )


def _split_into_line_blocks(
    snapshots: DataFrame, content: Column, skipped: Column
) -> DataFrame:
    """Parse the ``header``, skip the first ``skipped`` records and split the remaining lines into blocks."""
    with_lines = with_pushdown_barrier(snapshots, "lines", split_records(content))
    data_lines = F.slice("lines", (skipped + 2).try_cast("int"), array_size("lines"))
    return split_into_blocks(
        with_pushdown_barrier(with_lines, "header", parse_header(get("lines", 0))),
        POLL_KEY,
        data_lines,
    )


def _parse_blocks(blocks: DataFrame) -> DataFrame:
    return with_pushdown_barrier(
        explode_blocks(blocks, "line"), "record", split_cells(col("line"))
    )


def _get_cell(column_name: str) -> Column:
    """Return the cell for ``column_name``, or null if the header lacks that column or the record is too short."""
    return get("record", (array_position("header", column_name) - 1).cast("int"))


def _classify_record_shape() -> Column:
    size_diff = size("record") - size("header")
    return when(size_diff < 0, "short").when(size_diff > 0, "long").otherwise("exact")


def _record_to_json(record: Column) -> Column:
    """Serialize a record as JSON keyed by header name. Missing cells are null; extra cells are listed under "null"."""
    header_size = size("header")
    record_size = size(record)
    padded = concat(
        record, array_repeat(lit(None).cast("string"), header_size - record_size)
    )
    record_json = to_json(map_from_arrays("header", F.slice(padded, 1, header_size)))
    extras_json = to_json(F.slice(record, header_size + 1, record_size))
    json_with_extras = concat(
        lit('{"null":'), extras_json, lit(","), substr(record_json, lit(2))
    )
    return when(record_size > header_size, json_with_extras).otherwise(record_json)
