"""Helpers for writing, reading and comparing small test tables."""

import math
import re
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from quoteloom import tables
from quoteloom.tables import Table

INPUT_TABLES = (
    tables.MARKET_PAGES,
    tables.CSV_FILES,
    tables.NEWS_POLLS,
    tables.CHECKPOINTS,
    tables.RAW_RECORDS,
    tables.COIN_UPDATES,
    tables.COINS,
    tables.ENTITIES,
    tables.KNOWN_SYMBOLS,
    tables.RUNS,
    tables.DRIFT_LOG,
    tables.SERVICE_LOGS,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def at(text: str) -> datetime:
    """Parse a timezone-naive ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def to_arrow(table: Table, rows: list[dict]) -> pa.Table:
    """Convert rows to an Arrow table, filling omitted columns with null. Decimals may be strings or numbers."""
    columns = {}
    for name, data_type in table.columns.items():
        values = [row.get(name) for row in rows]
        if decimal_match := re.fullmatch(r"decimal\((\d+),(\d+)\)", data_type):
            decimals = [
                None if value is None else Decimal(str(value)) for value in values
            ]
            columns[name] = pa.array(
                decimals, pa.decimal128(*map(int, decimal_match.groups()))
            )
        else:
            columns[name] = pa.array(values, _ARROW_TYPES[data_type])
    return pa.table(columns)


def create_dataframe(spark: SparkSession, table: Table, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(to_arrow(table, rows), table.schema)


def write_table(folder: Path | str, table: Table, rows: list[dict]) -> None:
    pq.write_table(to_arrow(table, rows), Path(folder) / f"{table.name}.parquet")


def append_file(folder: Path | str, table: Table, rows: list[dict]) -> None:
    """Append rows as a new Parquet file in the table's directory."""
    table_dir = Path(folder) / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Streaming file sources ignore names with a leading underscore, so they never read a partially written file.
    temp_path = table_dir / "_unfinished"
    pq.write_table(to_arrow(table, rows), temp_path)
    temp_path.rename(
        table_dir / f"delivery-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def read_rows(folder: Path | str, table: Table) -> list[dict]:
    return pq.read_table(Path(folder) / f"{table.name}.parquet").to_pylist()


def run_sql(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.read_parquet(f"{folder}/{table.name}.parquet").create_view(
                table.name
            )
        return connection.sql(sql).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[dict]:
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def select_columns(row: dict, *columns: str) -> dict:
    return {name: row[name] for name in columns}


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | pa.Table | list[dict]
) -> None:
    """Assert that rows match, ignoring order. Doubles are compared with a tolerance, all other values exactly."""
    actual_rows, expected_rows = (
        sorted(data if isinstance(data, list) else collect_rows(data), key=_order)
        for data in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row.keys() == expected_row.keys()
        pairs = {
            name: (actual_row[name], value) for name, value in expected_row.items()
        }
        differences = {
            name: pair for name, pair in pairs.items() if not _values_match(*pair)
        }
        assert not differences, f"(actual, expected) {differences} in {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _order(row: dict) -> list:
    """Build a sort key with non-float values first, so floating-point error cannot reorder rows."""
    values = [row[name] for name in sorted(row)]
    exact_keys = [
        (
            (0,)
            if value is None or isinstance(value, float)
            else (1, _to_comparable(value))
        )
        for value in values
    ]
    return [exact_keys, [value for value in values if isinstance(value, float)]]


def _to_comparable(value):
    return repr(value) if isinstance(value, list | dict) else value


def get_executed_operators(df: DataFrame) -> list[str]:
    """Execute a DataFrame and list its final physical plan's operators. Those under a reused exchange appear once."""

    def walk(node) -> list[str]:
        if node.nodeName() == "AdaptiveSparkPlan":
            return walk(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return walk(node.plan())
        children = (
            node.children().apply(index) for index in range(node.children().size())
        )
        return [
            node.simpleString(100),
            *(operator for child in children for operator in walk(child)),
        ]

    df.collect()
    return walk(df._jdf.queryExecution().executedPlan())


def largest_partition_share(df) -> float:
    partition_ids = df.withColumn("partition", spark_partition_id()).toPandas()[
        "partition"
    ]
    return partition_ids.value_counts(normalize=True).max()
