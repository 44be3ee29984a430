import zlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from quoteloom.llm import jobs
from quoteloom.llm.corpus import read_documents
from quoteloom.llm.sharding import shard_documents
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    collect_sorted_tuples,
)


def size(text: str | None) -> int:
    return len((text or "").encode()) + 1


def shard_sizes(sharded_df, rows: list[tuple], num_shards: int) -> list[int]:
    """Return each shard's size in bytes, asserting that every row is assigned once and slots are contiguous."""
    entries_by_shard = defaultdict(list)
    assert collect_sorted_tuples(sharded_df, "doc_id", "text") == sort_rows(
        row[:2] for row in rows
    )
    for shard, slot, text in collect_sorted_tuples(sharded_df, "shard", "slot", "text"):
        entries_by_shard[shard].append((slot, size(text)))
    assert entries_by_shard.keys() <= set(range(num_shards))
    assert all(
        sorted(slot for slot, _ in entries) == list(range(len(entries)))
        for entries in entries_by_shard.values()
    )
    return [
        sum(doc_size for _, doc_size in entries_by_shard[shard])
        for shard in range(num_shards)
    ]


@pytest.mark.parametrize("shards", [1, 5])
def test_skewed_text_is_split_into_balanced_shards(spark, shards):
    rows = [
        (doc_id, generate_text(doc_id % 3 and doc_id, 5 + doc_id % 3 * 10))
        for doc_id in range(30_000)
    ]
    sizes = shard_sizes(shard_documents(documents(spark, rows), shards), rows, shards)
    assert all(
        abs(shard_size * shards / sum(sizes) - 1) <= 1 / 64 for shard_size in sizes
    )


def test_assigns_all_edge_case_rows_and_preserves_columns(spark):
    docs_df = documents(spark, make_edge_case_rows()).withColumn("shard", lit("mine"))
    sharded_df = shard_documents(docs_df)
    shard_sizes(sharded_df, make_edge_case_rows(), 16)
    assert sharded_df.columns == [*docs_df.columns, "slot"]
    assert set(collect_sorted_tuples(sharded_df, "key", "size", "range")) == {
        ("mine",) * 3
    }


def test_shards_and_slots_follow_sort_key_regardless_of_partitioning(spark):
    rows = [
        (
            doc_id,
            generate_text(doc_id, 8),
            generate_text(doc_id, 1) if doc_id % 9 else None,
        )
        for doc_id in range(3000)
    ]
    sharded_dfs = (
        shard_documents(documents(spark, rows, num_partitions), 3, col("lang"))
        for num_partitions in (1, 7)
    )
    results = [
        sorted(collect_sorted_tuples(df, "shard", "slot", "lang", "doc_id"))
        for df in sharded_dfs
    ]
    keys = [row[2] or "" for row in results[0]]
    assert results[0] == results[1] and keys == sorted(keys)


def test_manifest_matches_written_files(spark, sample_dir, tmp_path):
    manifest_df = jobs.assign_shards(
        spark, sample_dir, output_dir=str(tmp_path / "shards")
    )
    rows = collect_sorted_tuples(read_documents(spark, sample_dir), "doc_id", "text")
    expected = [
        (doc_id, size(text), zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in rows
    ]
    assert collect_sorted_tuples(
        manifest_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == sort_rows(expected)
    mean_shard_size = sum(row[1] for row in expected) / 16
    max_doc_size = max(row[1] for row in expected)
    for shard in range(16):
        shard_table = pq.read_table(tmp_path / "shards" / f"shard={shard}")
        assert shard_table["slot"].to_pylist() == list(range(len(shard_table)))
        assert (
            abs(sum(map(size, shard_table["text"].to_pylist())) - mean_shard_size)
            <= max_doc_size
        )
