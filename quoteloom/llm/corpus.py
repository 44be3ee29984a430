"""Readers for the Parquet tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: doc_id, text, ``lang`` where known, and any other columns."""
    return _read_parquet(spark, data_dir, "documents")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items (item_id, text) that must be excluded from training data."""
    return _read_parquet(spark, data_dir, "benchmark")


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the conversations table (conv_id, turn, role, text), one row per turn."""
    return _read_parquet(spark, data_dir, "conversations")


def _read_parquet(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")
