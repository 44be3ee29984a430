"""Exact deduplication against a persistent digest index, using only DataFrame operations.

The index is a Parquet table bucketed and sorted by digest, so the sort-merge join with a batch shuffles only the
batch's digests. Texts are duplicates if they are identical after removing ASCII whitespace.
"""

import hashlib
import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    lower,
    replace,
    sha2,
    struct,
    unhex,
)

from quoteloom.llm.rows import (
    ROW_KEY_TYPE,
    join_groups,
    wrap_with_row_key,
    row_key,
    drop_by_row_key,
)
from quoteloom.storage.files import SharedFileSystem
from quoteloom.storage.scratch import (
    materialize,
    materialize_counting,
    new_scratch_path,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"


def text_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of ``text`` with whitespace removed. Null is treated as empty."""
    normalized = reduce(
        lambda acc, char: replace(acc, lit(char)), WHITE_SPACE, coalesce(text, lit(""))
    )
    return unhex(sha2(normalized, 256))


class DigestIndex:
    """Single-writer index mapping each ``digest`` seen so far to its canonical document (``keeper``).

    Opens the index in ``folder``, creating it if needed. Without a folder, a new index is created in the scratch
    directory. ``buckets`` applies only on creation and defaults to the number of shuffle partitions.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, buckets: int | None = None
    ) -> None:
        folder = folder or new_scratch_path(spark, "digests")
        fs = SharedFileSystem(spark, folder)
        folder = fs.absolute(folder)
        layout_path = f"{folder}/layout.json"
        if not fs.exists(layout_path):
            buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            fs.publish_text(layout_path, json.dumps({"buckets": buckets}))
        self.buckets = int(json.loads(fs.read_text(layout_path))["buckets"])
        self._spark = spark
        self._table = f"digest_index_{hashlib.sha256(folder.encode()).hexdigest()[:16]}"
        location = f"{folder}/digests".replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} (digest binary, keeper {ROW_KEY_TYPE}) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )

    def read(self) -> DataFrame:
        self._spark.catalog.refreshTable(self._table)
        return self._spark.table(self._table).hint("merge")

    def unseen(self, entries: DataFrame) -> DataFrame:
        """Return the rows of ``entries`` whose digest is not in the index, with one partition per bucket."""
        return entries.repartition(self.buckets, "digest").join(
            self.read(), "digest", "left_anti"
        )

    def add(self, entries: DataFrame) -> None:
        """Append digests that are not yet indexed. ``entries`` must have one row per digest, with its keeper."""
        self.unseen(entries.select("digest", "keeper")).write.insertInto(self._table)

    def compacted(self, folder: str, buckets: int | None = None) -> "DigestIndex":
        """Copy the index to a new ``folder``, compacting each bucket's per-batch files into one sorted file.

        Increase ``buckets`` to keep tasks small as the corpus grows. The original index is not modified.
        """
        new_index = DigestIndex(self._spark, folder, buckets or self.buckets)
        new_index.add(self.read())
        return new_index


def find_exact_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Add a batch to the index and map each row to its canonical document.

    Indexed texts retain their canonical document. For a new text, the row with the most code points is chosen, with
    ties broken by smallest id (nulls last). Reprocessing a batch is therefore idempotent.
    Returns doc_id, keep_id, group_size (rows with that digest in this batch), kept, text_sha256 and the ``row`` key.
    Null, empty and blank texts form one group. Identical rows are counted individually and get the same flag.
    """
    text = coalesce("text", lit(""))
    digests, row_count = materialize_counting(
        docs.select(
            row_key(), text_digest(text).alias("digest"), length(text).alias("length")
        )
    )
    best_row = F.min(struct(-col("length"), "row"))["row"]
    groups = materialize(
        digests.groupBy("digest").agg(
            best_row.alias("keeper"), count("*").alias("group_size")
        )
    )
    index.add(groups)
    resolved = materialize(
        groups.drop("keeper")
        .repartition(index.buckets, "digest")
        .join(index.read(), "digest")
    )
    return join_groups(digests, resolved, "digest", row_count).select(
        "row.doc_id",
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (col("row") == col("keeper")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
        "row",
    )


def drop_exact_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Drop exact duplicates, preserving all columns. Rows with the same id and text are reduced to one.

    Duplicate keys are materialized first so Spark knows their size and avoids shuffling text when there are few.
    """
    kept = col("kept")
    duplicates = (
        find_exact_duplicates(docs, index)
        .filter(~kept | (col("group_size") > 1))
        .groupBy("row", "kept")
        .count()
    )
    keys_to_drop, repeated_kept_count = materialize_counting(
        duplicates.filter(~kept | (col("count") > 1)), kept
    )
    unique_docs = drop_by_row_key(docs, keys_to_drop)
    if not repeated_kept_count:
        return unique_docs
    repeated_docs = wrap_with_row_key(docs).join(
        keys_to_drop.filter(kept), "row", "left_semi"
    )
    return unique_docs.union(repeated_docs.dropDuplicates(["row"]).select("document.*"))
