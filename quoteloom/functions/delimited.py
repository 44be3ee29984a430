"""Parse CSV text stored in a column.

``from_csv`` needs a fixed schema and one record per row. Each landed snapshot has its own header, and
validation must distinguish blank cells from missing ones, so records and cells are extracted with regexes.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    concat,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    replace,
    size,
    split,
    transform,
    when,
)

# All repetitions are possessive to avoid a stack overflow on long cells or files.
_QUOTED = r'"(?:[^"]++|"")*+"'
_CELL = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"(?!\r?\n|\z){_CELL}(?:,{_CELL})*+"


def split_records(content: Column | str) -> Column:
    """Split a file into records, including the header. Quoted cells may span lines; empty lines are skipped."""
    return regexp_extract_all(content, lit(_RECORD), 0)


def count_records(content: Column | str) -> Column:
    return regexp_count(content, lit(_RECORD))


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted cell."""
    return line.rlike(rf'\A(?:(?:{_QUOTED}|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z')


def split_cells(record: Column) -> Column:
    """Split a record into unquoted cells without trimming whitespace."""
    raw_cells = regexp_extract_all(concat(record, lit(",")), lit(f"({_CELL}),"), 1)
    return when(record.contains('"'), transform(raw_cells, _unquote)).otherwise(
        split(record, ",", -1)
    )


def parse_header(record: Column) -> Column:
    """Parse a header into column names. Duplicates are suffixed with their column index so that no cell is lost."""

    def append_name(names: Column, name: Column) -> Column:
        suffixed_name = concat(name, lit("\x00"), size(names).cast("string"))
        return array_append(
            names, when(array_contains(names, name), suffixed_name).otherwise(name)
        )

    return aggregate(split_cells(record), array().cast("array<string>"), append_name)


def _unquote(cell: Column) -> Column:
    unquoted = replace(cell.substr(lit(2), length(cell) - 2), lit('""'), lit('"'))
    return when(cell.like('"%"'), unquoted).otherwise(cell)
