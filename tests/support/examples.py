"""Inline text tables for tests with hand-calculated expected results.

The first line is the header. Cells are whitespace-delimited and may be quoted; a dash means null. Abbreviated
timestamps such as ``11T08:30`` refer to March 2025, and array elements are comma-separated.
"""

import shlex
from decimal import Decimal
from fractions import Fraction
from pathlib import Path

from pyspark.sql import DataFrame

from quoteloom.tables import Table
from tests.support.tables import assert_same_rows, at, write_table


def write_text_table(folder: Path, table: Table, text: str) -> None:
    """Write a text table to Parquet, filling omitted columns with null."""
    write_table(folder, table, _parse_rows(text, table.columns))


def assert_table_equals(actual_df: DataFrame, expected_text: str) -> None:
    """Assert that the DataFrame has exactly the expected rows, comparing only the columns in the header."""
    expected = _parse_rows(expected_text, dict(actual_df.dtypes))
    assert_same_rows(actual_df.select(*expected[0]), expected)


def _parse_rows(text: str, column_types) -> list[dict]:
    header, *rows = map(shlex.split, text.strip().splitlines())
    return [
        {
            name: _parse_cell(cell, column_types[name])
            for name, cell in zip(header, row, strict=True)
        }
        for row in rows
    ]


def _parse_cell(cell: str, data_type: str):
    def parse_timestamp(text: str):
        return at(text if "-" in text else f"2025-03-{text}")

    parsers = {
        "string": str,
        "int": int,
        "bigint": int,
        "decimal": Decimal,
        "double": lambda text: float(Fraction(text)),
        "boolean": {"yes": True, "no": False}.__getitem__,
        "timestamp": parse_timestamp,
        "date": lambda text: parse_timestamp(text).date(),
        "array<string>": lambda text: text.split(","),
    }
    return None if cell == "-" else parsers[data_type.partition("(")[0]](cell)
