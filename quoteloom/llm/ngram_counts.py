"""Count words and n-grams in Spark and write them to ``hash_arrays`` tables, without pruning.

Words are counted first and assigned ids in approximate frequency order, which makes n-grams compact enough to
shuffle. Each order's table then provides the continuation and context counts for the next lower order. All counts
are additive, so tasks pre-aggregate before each shuffle and frequent words or contexts do not cause skew.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession

from quoteloom.llm.hash_arrays import (
    HashTable,
    Lookup,
    downcast_counts,
    hash_rows,
    shard_spans,
    write_shard,
)
from quoteloom.llm.words import hash_strings
from quoteloom.llm.workers import map_batches, iter_row_chunks, to_utf8_bytes
from quoteloom.storage.files import SharedFileSystem

# The vocabulary columns are occurrence count and word id. These two ids are reserved for special tokens.
UNKNOWN, BEGIN = 0, 1

# The first column of an n-gram table is the occurrence count for the highest order, and the continuation count
# (distinct preceding words) for lower orders. Lower orders also have context columns: the total count of the longer
# n-grams with this prefix, and how many of those have a count of 1, 2, and 3 or more.
CONTEXT_COLUMNS = 4

# Words never contain spaces, so none can be mistaken for the end token.
_END_TOKEN_HASH = hash_strings([b"end of text"])
_COUNT_BATCH_BYTES = 4 * 2**20
_MERGE_BATCH_ROWS = 2**21
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MESSAGE_SCHEMA = "shard int, order int, size int, block binary, tally array<bigint>"


class CountTable(NamedTuple):
    """A hash table with its total count and frequency spectrum (entries with a count of 1, 2, 3, 4, and 5 or more)."""

    table: HashTable
    total: int
    spectrum: list[int]


class _NgramCounts(NamedTuple):
    """Parallel matrices of words and counts, with one row per n-gram."""

    grams: np.ndarray
    values: np.ndarray


def hash_tokens(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return all token hashes as a single column, and the token count of each text.

    Each text is lowercased (ASCII only), split on ASCII whitespace, and terminated with an end token.
    """
    hashes_per_text = [hash_strings(text.lower().split()) for text in texts]
    token_hashes = np.concatenate(
        [
            part
            for word_hashes in hashes_per_text
            for part in (word_hashes, _END_TOKEN_HASH)
        ]
    )
    return token_hashes[:, None], np.array(
        [len(word_hashes) + 1 for word_hashes in hashes_per_text]
    )


def padded(token_ids: np.ndarray, lengths: np.ndarray, pad_width: int) -> np.ndarray:
    """Return the token ids with ``pad_width`` ``BEGIN`` tokens inserted before each text."""
    return np.insert(
        token_ids, np.repeat(np.cumsum(lengths) - lengths, pad_width), BEGIN
    )


def count_words(docs: DataFrame, folder: str, shards: int) -> CountTable:
    """Build the vocabulary table of word counts and ids."""
    (vocabulary,) = _build_count_tables(
        docs,
        lambda texts: hash_tokens(texts)[0],
        {1: 2},
        f"{folder}/words",
        shards,
        _with_word_ids,
    )
    return vocabulary


def count_ngrams(
    docs: DataFrame, vocabulary: Lookup, folder: str, order: int, shards: int
) -> list[CountTable]:
    """Build one n-gram count table for each order from 1 to ``order``."""

    def extract_ngrams(texts: Sequence[bytes]) -> np.ndarray:
        token_hashes, lengths = hash_tokens(texts)
        windows = sliding_window_view(
            padded(vocabulary(hash_rows(token_hashes))[:, 1], lengths, order - 1), order
        )
        return windows[windows[:, -1] != BEGIN]

    columns_by_order = dict.fromkeys(range(1, order), 1 + CONTEXT_COLUMNS) | {order: 1}
    return _build_count_tables(
        docs,
        extract_ngrams,
        columns_by_order,
        f"{folder}/grams",
        shards,
        lambda values, _shard, _shards: values,
    )


def _build_count_tables(
    docs: DataFrame,
    extract_ngrams: Callable,
    columns_by_order: dict[int, int],
    prefix: str,
    shards: int,
    build_rows: Callable,
) -> list[CountTable]:
    """Build the count tables in a single Spark job, with one shuffle per order in ``columns_by_order``.

    Tasks exchange serialized blocks of counts. After writing a shard, a task also emits the shard's statistics, which
    pass through the remaining stages and are collected at the end of the job.
    """
    folders = {order: f"{prefix}-{order}-{uuid4().hex}" for order in columns_by_order}
    for folder in folders.values():
        SharedFileSystem(docs.sparkSession, folder).create_folder(folder)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        for rows in iter_row_chunks(batches, _COUNT_BATCH_BYTES):
            grams = extract_ngrams([text for (text,) in rows])
            yield _serialize_blocks(
                [_NgramCounts(grams, np.ones((len(grams), 1), np.uint8))], shards
            )

    def merge_and_write_shards(
        batches: Iterator[pa.RecordBatch], order: int
    ) -> Iterator[list[tuple]]:
        counts_by_shard, shard_stats = _deserialize_blocks(batches)
        for shard, partial_counts in counts_by_shard.items():
            hashes, counts = _merge_counts(partial_counts)
            write_shard(
                folders[order],
                shard,
                shards,
                hashes,
                build_rows(counts.values, shard, shards),
            )
            spectrum = np.bincount(
                np.minimum(counts.values[:, 0], 5).astype(np.intp), minlength=6
            )[1:]
            shard_stats.append(
                (
                    shard,
                    order,
                    None,
                    None,
                    [int(counts.values[:, 0].sum()), *spectrum.tolist()],
                )
            )
            if order > 1:
                yield _serialize_blocks(_derive_lower_order_counts(counts), shards)
        yield shard_stats

    with _shuffle_cleanup(docs.sparkSession):
        messages = map_batches(
            docs.select(to_utf8_bytes().alias("text")), count_partition, _MESSAGE_SCHEMA
        )
        for order in sorted(columns_by_order, reverse=True):
            partitioned = messages.repartitionById(shards, "shard")
            messages = map_batches(
                partitioned,
                partial(merge_and_write_shards, order=order),
                _MESSAGE_SCHEMA,
            )
        shard_stats = messages.collect()

    def build_count_table(order: int) -> CountTable:
        stats_by_shard = {
            row.shard: row.tally for row in shard_stats if row.order == order
        }
        total, *spectrum = np.sum([[0] * 6, *stats_by_shard.values()], axis=0).tolist()
        return CountTable(
            HashTable(
                folders[order], columns_by_order[order], shards, sorted(stats_by_shard)
            ),
            total,
            spectrum,
        )

    return list(map(build_count_table, sorted(columns_by_order)))


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as soon as each query in the ``with`` block finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def _with_word_ids(occurrences: np.ndarray, shard: int, shards: int) -> np.ndarray:
    """Append word ids assigned by descending frequency. Ids are interleaved across shards to avoid coordination."""
    ranks = np.argsort(np.argsort(~occurrences[:, 0], kind="stable"))
    return np.column_stack(
        [occurrences, (ranks * shards + shard + BEGIN + 1).astype(np.uint64)]
    )


def _derive_lower_order_counts(counts: _NgramCounts) -> list[_NgramCounts]:
    """Return each n-gram's contribution to its suffix's continuation count and its prefix's context counts."""
    count = counts.values[:, 0]
    suffix_counts, prefix_counts = np.zeros(
        (2, len(count), 1 + CONTEXT_COLUMNS), count.dtype
    )
    suffix_counts[:, 0] = count > 0
    for column, values in enumerate([count, count == 1, count == 2, count > 2], 1):
        prefix_counts[:, column] = values
    return [
        _NgramCounts(counts.grams[:, 1:], suffix_counts),
        _NgramCounts(counts.grams[:, :-1], prefix_counts),
    ]


def _merge_counts(
    partial_counts: list[_NgramCounts],
) -> tuple[np.ndarray, _NgramCounts]:
    """Sum counts by n-gram and return the hashes and merged counts, sorted by hash. Clears ``partial_counts``."""
    grams, values = (np.concatenate(arrays) for arrays in zip(*partial_counts))
    partial_counts.clear()
    hashes = hash_rows(grams)
    sort_indices = np.argsort(hashes)
    hashes = hashes[sort_indices]
    group_ends = np.flatnonzero(np.append(hashes[1:] != hashes[:-1], True))
    sums = [
        downcast_counts(
            np.diff(column[sort_indices].cumsum(dtype=np.int64)[group_ends], prepend=0)
        )
        for column in values.T.copy()
    ]
    return hashes[group_ends], _NgramCounts(
        grams.take(sort_indices[group_ends], axis=0), np.column_stack(sums)
    )


def _serialize_blocks(partial_counts: list[_NgramCounts], shards: int) -> list[tuple]:
    """Merge the counts into one compressed message per shard. Plain Spark rows would take several times the space.

    Rows are grouped by their counts and sorted by first word, which produces runs and small deltas. Each byte plane
    of each column is then compressed as its own block.
    """
    hashes, (grams, values) = _merge_counts(partial_counts)
    parameters = zstandard.ZstdCompressionParameters.from_level(1, min_match=7)
    compressor = zstandard.ZstdCompressor(compression_params=parameters)
    messages = []
    for shard, span in shard_spans(hashes, shards):
        sort_indices = np.argsort(
            hash_rows(values[span]) << np.uint64(48) ^ grams[span, 0]
        )
        rows = np.hstack([grams[span], values[span]]).take(sort_indices, axis=0)
        rows[1:, 0] = np.diff(rows[:, 0])
        stream, planes = compressor.compressobj(rows.nbytes), np.ascontiguousarray(
            rows.view(np.uint8).T
        )
        compressed = [
            stream.compress(plane) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
            for plane in planes
        ]
        messages.append(
            (
                shard,
                grams.shape[1],
                len(rows),
                b"".join([*compressed, stream.flush()]),
                None,
            )
        )
    return messages


def _deserialize_blocks(
    batches: Iterator[pa.RecordBatch],
) -> tuple[dict[int, list[_NgramCounts]], list[tuple]]:
    """Return the decoded counts by shard, merged periodically to save memory, and the shard statistics to forward."""
    counts_by_shard = defaultdict(list)
    unmerged_rows = defaultdict(int)
    shard_stats = []
    for message in (
        message for batch in batches for message in zip(*batch.to_pydict().values())
    ):
        shard, order, row_count, block, stats = message
        if stats:
            shard_stats.append(message)
            continue
        planes = np.frombuffer(zstandard.decompress(block), np.uint8).reshape(
            -1, row_count
        )
        rows = planes.T.copy().view(np.uint64)
        rows[:, 0] = np.cumsum(rows[:, 0])
        partial_counts = counts_by_shard[shard]
        partial_counts.append(
            _NgramCounts(rows[:, :order].copy(), downcast_counts(rows[:, order:]))
        )
        unmerged_rows[shard] += row_count
        if unmerged_rows[shard] > max(_MERGE_BATCH_ROWS, len(partial_counts[0].grams)):
            partial_counts[:], unmerged_rows[shard] = [
                _merge_counts(partial_counts)[1]
            ], 0
    return counts_by_shard, shard_stats
