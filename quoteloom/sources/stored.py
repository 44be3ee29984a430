"""Read tables from a data directory.

A data directory either stores each table as ``<name>.parquet`` (a single file or a directory) or is a
warehouse root. This lets reports run directly on the ingestion output as well.
"""

from pyspark.sql import DataFrame, SparkSession

from quoteloom.storage.files import SharedFileSystem
from quoteloom.storage.warehouse import Transaction, Warehouse
from quoteloom.tables import (
    COIN_UPDATES,
    COINS,
    COINS_BEFORE_UPDATES,
    RAW_RECORDS,
    Table,
)


def table_path(data_dir: str, table: Table) -> str:
    return f"{data_dir.rstrip('/')}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table using its declared schema."""
    path = table_path(data_dir, table)
    if SharedFileSystem(spark, path).exists(path):
        return spark.read.schema(table.schema).parquet(path).selectExpr(*table.columns)
    snapshot = Warehouse(spark, data_dir).snapshot()
    if not snapshot.has(table):
        raise FileNotFoundError(f"{data_dir} has no table {table.name}")
    return snapshot.read(table)


def has_table(spark: SparkSession, data_dir: str, table: Table) -> bool:
    path = table_path(data_dir, table)
    return SharedFileSystem(spark, path).exists(path) or Warehouse(
        spark, data_dir
    ).snapshot().has(table)


def read_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RAW_RECORDS)


def read_coins_and_updates(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the pre-update coins and the update log. Ingestion merges immediately but retains that earlier version."""
    coins_table = (
        COINS_BEFORE_UPDATES
        if has_table(spark, data_dir, COINS_BEFORE_UPDATES)
        else COINS
    )
    return read_table(spark, data_dir, coins_table), read_table(
        spark, data_dir, COIN_UPDATES
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a table's files as a stream, oldest first, picking up new files as they arrive."""
    path = table_path(data_dir, table)
    reader = spark.readStream.schema(table.schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # The file source requires a directory or a glob, so address a single file with a glob that matches only it.
    is_file = SharedFileSystem(spark, path).is_file(path)
    return reader.parquet(
        path.removesuffix(".parquet") + "[.]parquet" if is_file else path
    )


def bootstrap_tables(transaction: Transaction, data_dir: str, *tables: Table) -> None:
    """Initialize tables that are missing from the warehouse with the data in ``data_dir``.

    Plain Parquet tables are attached in place and never modified. Tables not found in ``data_dir`` start empty.
    """
    fs = SharedFileSystem(transaction.spark, data_dir)
    for table in tables:
        if transaction.has(table):
            continue
        path = table_path(data_dir, table)
        if fs.exists(path):
            transaction.attach(table, fs.absolute(path))
        elif (source_snapshot := Warehouse(transaction.spark, data_dir).snapshot()).has(
            table
        ):
            transaction.append(table, source_snapshot.read(table))
        else:
            transaction.declare(table)
