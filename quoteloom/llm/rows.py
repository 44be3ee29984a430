"""Helpers for keying, filtering, joining and numbering rows in the presence of key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

ROW_KEY_TYPE = "struct<no_id: boolean, doc_id: bigint, text_hash: bigint>"

# A group is considered hot when it would fill more than this fraction of a shuffle partition.
_HOT_SHARE_OF_PARTITION = 0.25


def row_key() -> Column:
    """Return the key that identifies a document, aliased as ``row``. Keys sort by ``doc_id``, nulls last."""
    doc_id = col("doc_id").cast("long")
    fields = (
        doc_id.isNull().alias("no_id"),
        doc_id.alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )
    return struct(*fields).alias("row")


def wrap_with_row_key(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a ``document`` struct next to the ``row`` key to avoid column name collisions."""
    # Match the exact type of stored keys so that joins need no cast and can reuse an existing partitioning by key.
    return docs.select(
        row_key().cast(ROW_KEY_TYPE).alias("row"), struct("*").alias("document")
    )


def drop_by_row_key(docs: DataFrame, keys_to_drop: DataFrame) -> DataFrame:
    """Return the documents whose key is not in the ``row`` column of ``keys_to_drop``."""
    return (
        wrap_with_row_key(docs)
        .join(keys_to_drop.select("row"), "row", "left_anti")
        .select("document.*")
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def join_groups(
    df: DataFrame, groups: DataFrame, key: str, row_count: int
) -> DataFrame:
    """Join ``df`` to ``groups`` on ``key``, handling skew. ``group_size`` must sum to at most ``row_count``.

    Hot groups use a broadcast join, so their rows are never shuffled. There are at most four hot groups per shuffle
    partition, which bounds the broadcast size. Both DataFrames are read twice, so materialize them first.
    """
    is_hot = col(
        "group_size"
    ) > row_count * _HOT_SHARE_OF_PARTITION / get_shuffle_partitions(df)
    hot_groups = groups.filter(is_hot)
    non_hot_joined = df.join(broadcast(hot_groups.select(key)), key, "left_anti").join(
        groups.filter(~is_hot), key
    )
    return df.join(broadcast(hot_groups), key).unionByName(non_hot_joined)


def with_salted_row_number(
    df: DataFrame, key: str, id_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add contiguous 0-based row numbers within each ``key``, in an order determined only by ``id_cols``.

    Rows are salted by a hash of ``id_cols``, and each salt's numbers are offset by the row count of preceding salts.
    """
    salted = df.withColumn(
        "_salt", pmod(xxhash64(*id_cols), lit(get_shuffle_partitions(df)))
    )
    running_count = F.sum("count").over(Window.partitionBy(key).orderBy("_salt"))
    offsets = (
        salted.groupBy(key, "_salt")
        .count()
        .select(key, "_salt", (running_count - col("count")).alias("_start"))
    )
    index_in_salt = (
        row_number().over(Window.partitionBy(key, "_salt").orderBy(*id_cols)) - 1
    )
    return (
        salted.join(offsets, [key, "_salt"])
        .withColumn(output_col, col("_start") + index_in_salt)
        .drop("_salt", "_start")
    )
