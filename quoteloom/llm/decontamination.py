"""Detect documents that contain benchmark test items, even when their passages are reordered.

Documents are joined to items on *seeds*: shared n-grams of ``min_words`` words. Pairs whose seeds could cover enough
of the item are verified with greedy string tiling (see ``tiling``). Coverage is the tiled fraction of the item.

Word hashes and seeds for the items are computed on the executors. A benchmark of up to ``block_bytes`` is broadcast
for a map-side join. A larger benchmark stays distributed and is equi-joined on its seeds.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_or,
    call_function,
    ceil,
    col,
    collect_set,
    count,
    explode,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from quoteloom.llm.rows import (
    ROW_KEY_TYPE,
    join_groups,
    row_key,
    get_shuffle_partitions,
    drop_by_row_key,
)
from quoteloom.llm.tiling import greedy_string_tiling, window_hashes
from quoteloom.llm.words import hash_strings, tokenize_words
from quoteloom.llm.workers import map_rows, make_text_udf, to_utf8_bytes
from quoteloom.storage.scratch import (
    materialize,
    materialize_counting,
    materialize_with_metrics,
)

# Seeds with more document-item matches than this are salted across tasks to limit skew.
MATCHES_PER_SPLIT = 100_000
_FILTER_BITS = 27

_TILES_TYPE = "array<struct<item_start: int, text_start: int, length: int>>"
_LEAKS_TYPE = f"array<struct<item_id: bigint, coverage: double, tiles: {_TILES_TYPE}>>"


@dataclass(frozen=True)
class LeakPolicy:
    """A document leaks an item if tiles of at least ``min_words`` words cover ``min_coverage`` of the item.

    Words are alphanumeric runs, compared case-insensitively. Items shorter than ``min_words`` are never detected.
    """

    min_words: int = 4
    min_coverage: float = 0.5
    block_bytes: int = 16 * 2**20

    def __post_init__(self) -> None:
        if self.min_words < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                "min_words must be at least 1, and min_coverage above 0 and at most 1"
            )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, policy: LeakPolicy = LeakPolicy()
) -> DataFrame:
    """Return one row per document and leaked item of ``benchmark`` (item_id, text).

    The columns are doc_id, item_id, coverage, ``tiles`` (zero-based word positions) and the ``row`` key. Null and empty
    texts never match on either side. Duplicate items count once.
    """
    items, total_bytes = materialize_with_metrics(
        _hash_benchmark_items(benchmark, policy.min_words), F.sum("bytes")
    )
    strategy = (
        _find_leaks_by_broadcast
        if (total_bytes or 0) <= policy.block_bytes
        else _find_leaks_by_join
    )
    return strategy(docs, items, policy).select(
        "row.doc_id", "item_id", "coverage", "tiles", "row"
    )


def flag_leaks(
    docs: DataFrame, benchmark: DataFrame, policy: LeakPolicy = LeakPolicy()
) -> DataFrame:
    """Return doc_id, a ``contaminated`` flag, and the item_id and coverage of the best match for each input row.

    Ties in coverage go to the smallest item_id. Both item_id and coverage are null for a clean document.
    """
    sort_key = struct(-col("coverage"), "item_id", "coverage")
    top_leaks = (
        find_leaks(docs, benchmark, policy)
        .groupBy("row")
        .agg(F.min(sort_key).alias("worst"))
    )
    flagged = docs.select(row_key()).join(top_leaks, "row", "left")
    contaminated = col("worst").isNotNull().alias("contaminated")
    return flagged.select("row.doc_id", contaminated, "worst.item_id", "worst.coverage")


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, policy: LeakPolicy = LeakPolicy()
) -> DataFrame:
    """Drop documents that leak a benchmark item, preserving all columns."""
    return drop_by_row_key(docs, find_leaks(docs, benchmark, policy))


class SeedIndex:
    """Inverted index from each seed to its start offsets in the items' concatenated word hashes."""

    def __init__(self, items: pa.Table, policy: LeakPolicy) -> None:
        self._policy = policy
        self._item_ids = items["item_id"].to_pylist()
        self._words, seeds = (
            pc.list_flatten(items[name]).to_numpy().view(np.uint64)
            for name in ("words", "seeds")
        )
        self._lengths = pc.list_value_length(items["words"]).to_numpy().astype(np.int64)
        self._ends = np.cumsum(self._lengths)

        starts = np.arange(len(self._words), dtype=np.int32)
        starts = starts[starts + policy.min_words <= self._ends[self._item_at(starts)]]
        sort_order = np.argsort(seeds)
        self._starts = starts[sort_order]
        self._seeds = seeds[sort_order]
        # Almost no document windows match a seed. Prefilter on the seeds' top bits to skip the binary search.
        prefix_bits = max(20, len(seeds).bit_length() + 2)
        self._shift = np.uint64(64 - prefix_bits)
        self._possible = np.zeros(2**prefix_bits, bool)
        self._possible[self._seeds >> self._shift] = True

    def leaks(self, text: bytes) -> list[tuple]:
        """Return the id, coverage and tiles of each item leaked by ``text``."""
        doc_words = hash_strings(tokenize_words(text))
        leaks = []
        for item_idx in self._candidates(doc_words):
            item_words = self._words[
                self._ends[item_idx] - self._lengths[item_idx] : self._ends[item_idx]
            ]
            if leak := _detect_leak(item_words, doc_words, self._policy):
                leaks.append((self._item_ids[item_idx], *leak))
        return leaks

    def _candidates(self, doc_words: np.ndarray) -> list[int]:
        """Return indices of items whose seed coverage, an upper bound on tile coverage, meets the threshold."""
        windows = window_hashes(doc_words, self._policy.min_words)
        windows = np.unique(windows[self._possible[windows >> self._shift]])
        spans = zip(
            *(
                np.searchsorted(self._seeds, windows, side).tolist()
                for side in ("left", "right")
            )
        )
        starts = [self._starts[low:high] for low, high in spans if high > low]
        if not starts:
            return []
        covered_positions = np.unique(
            np.concatenate(starts)[:, None] + np.arange(self._policy.min_words)
        )
        item_indices, counts = np.unique(
            self._item_at(covered_positions), return_counts=True
        )
        return item_indices[
            counts / self._lengths[item_indices] >= self._policy.min_coverage
        ].tolist()

    def _item_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._ends, positions, "right")


def _detect_leak(
    item_words: np.ndarray, doc_words: np.ndarray, policy: LeakPolicy
) -> tuple[float, list] | None:
    """Return the coverage and sorted tiles, or None if coverage is below the threshold."""
    tiles = greedy_string_tiling(item_words, doc_words, policy.min_words)
    coverage = sum(tile.length for tile in tiles) / len(item_words)
    return (coverage, sorted(tiles)) if coverage >= policy.min_coverage else None


def _hash_benchmark_items(benchmark: DataFrame, min_words: int) -> DataFrame:
    """Return the ``item`` key, item_id, ``bytes``, and hashed ``words`` and ``seeds`` of each distinct item."""

    def hash_batch(texts: list[bytes]) -> list[tuple]:
        word_hashes = (hash_strings(tokenize_words(text)) for text in texts)
        return [
            (words.view(np.int64), window_hashes(words, min_words).view(np.int64))
            for words in word_hashes
        ]

    hash_udf = make_text_udf(
        benchmark.sparkSession,
        hash_batch,
        "struct<words: array<bigint>, seeds: array<bigint>>",
    )
    items = benchmark.select(
        "item_id", to_utf8_bytes().cast("string").alias("text")
    ).distinct()
    return items.select(
        struct("item_id", xxhash64("text").alias("text_hash")).alias("item"),
        (octet_length("text") + 1).alias("bytes"),
        hash_udf("text").alias("hashes"),
    ).select("item", "item.item_id", "bytes", "hashes.*")


def _find_leaks_by_broadcast(
    docs: DataFrame, items: DataFrame, policy: LeakPolicy
) -> DataFrame:
    index = SeedIndex(items.select("item_id", "words", "seeds").toArrow(), policy)
    index_bc = docs.sparkSession.sparkContext.broadcast(index)
    leaks_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: list(map(index_bc.value.leaks, texts)),
        _LEAKS_TYPE,
    )
    leaks = materialize(docs.select(row_key(), inline(leaks_udf("text"))))
    index_bc.unpersist()
    return leaks


def _find_leaks_by_join(
    docs: DataFrame, items: DataFrame, policy: LeakPolicy
) -> DataFrame:
    def verify_candidates(rows: list[tuple]) -> Iterator[tuple]:
        hash_words = cache(lambda text: hash_strings(tokenize_words(text)))
        for row, text, item_id, item_words in rows:
            if leak := _detect_leak(
                np.array(item_words, np.int64).view(np.uint64), hash_words(text), policy
            ):
                yield row, item_id, *leak

    pairs, pair_count = materialize_counting(_find_candidate_pairs(docs, items, policy))
    matched_items = materialize(
        items.drop("seeds").join(
            pairs.groupBy("item").agg(count("*").alias("group_size")), "item"
        )
    )
    texts = docs.select(
        row_key().cast(ROW_KEY_TYPE).alias("row"), to_utf8_bytes().alias("text")
    )
    candidates = texts.join(
        materialize(join_groups(pairs, matched_items, "item", pair_count)), "row"
    )
    schema = f"row {ROW_KEY_TYPE}, item_id bigint, coverage double, tiles {_TILES_TYPE}"
    return materialize(
        map_rows(
            candidates.select("row", "text", "item_id", "words"),
            verify_candidates,
            schema,
        )
    )


def _find_candidate_pairs(
    docs: DataFrame, items: DataFrame, policy: LeakPolicy
) -> DataFrame:
    """Return the (``row``, ``item``) pairs whose shared seeds cover at least ``min_coverage`` of the item."""
    item_seeds = items.select(
        "item",
        size("words").alias("length"),
        posexplode("seeds").alias("start", "seed"),
    )
    doc_seeds, row_count = _prefilter_seeds(docs, item_seeds, policy.min_words)
    doc_counts = doc_seeds.groupBy("seed").agg(count("*").alias("group_size"))
    splits = least(
        ceil(col("group_size") / MATCHES_PER_SPLIT * col("count")),
        lit(get_shuffle_partitions(docs)),
    )
    seed_stats = materialize(
        doc_counts.join(item_seeds.groupBy("seed").count(), "seed").withColumn(
            "splits", splits
        )
    )

    # Salt the join to limit skew: hash each seed's documents across its splits and replicate its items to all of them.
    salted = join_groups(doc_seeds, seed_stats, "seed", row_count).withColumn(
        "split", pmod(xxhash64("row"), "splits")
    )
    replicated = item_seeds.join(seed_stats, "seed").withColumn(
        "split", explode(sequence(lit(0), col("splits") - 1))
    )
    matches = salted.join(replicated, ["seed", "split"]).groupBy(
        "row", "item", "length"
    )
    pairs = matches.agg(sort_array(collect_set("start")).alias("starts"))
    next_starts = F.slice("starts", 2, size("starts"))
    increments = zip_with(
        "starts",
        next_starts,
        lambda start, end: least(end - start, lit(policy.min_words)),
    )
    covered_words = aggregate(increments, lit(0), lambda acc, x: acc + x)
    return pairs.filter(covered_words / col("length") >= policy.min_coverage).select(
        "row", "item"
    )


def _prefilter_seeds(
    docs: DataFrame, item_seeds: DataFrame, min_words: int
) -> tuple[DataFrame, int]:
    """Return (``row``, ``seed``) for document windows whose top bits match an item seed, along with the row count."""
    prefix = shiftrightunsigned("seed", 64 - _FILTER_BITS)
    mask = call_function("shiftleft", lit(1).cast("long"), (prefix % 64).cast("int"))
    cell_masks = (
        item_seeds.groupBy(shiftright(prefix, 6).alias("cell"))
        .agg(bit_or(mask).alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(2**_FILTER_BITS // 64, np.uint64)
    bitmap[cell_masks["cell"].to_numpy()] = (
        cell_masks["bits"].to_numpy().view(np.uint64)
    )
    bitmap_bc = docs.sparkSession.sparkContext.broadcast(bitmap)

    def get_candidate_seeds(text: bytes) -> np.ndarray:
        windows = window_hashes(hash_strings(tokenize_words(text)), min_words)
        cells, bit_offsets = np.divmod(windows >> (64 - _FILTER_BITS), 64)
        return np.unique(
            windows[(bitmap_bc.value[cells] >> bit_offsets) & 1 == 1]
        ).view(np.int64)

    seeds_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: list(map(get_candidate_seeds, texts)),
        "array<bigint>",
    )
    result = materialize_counting(
        docs.select(row_key(), explode(seeds_udf("text")).alias("seed"))
    )
    bitmap_bc.unpersist()
    return result
