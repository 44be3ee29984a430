"""Map-side token counting with a two-tier lookup.

The first tier is a broadcast hash table of token counts for frequent pre-tokens. Misses fall back to the second
tier, the worker's cache, and then to the tokenizer. Documents are never shuffled; only a bounded sketch of each
partition's frequent pre-tokens is.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from quoteloom.llm.tokenization import ID_BYTES, BroadcastTokenizer
from quoteloom.llm.words import hash_strings
from quoteloom.llm.workers import (
    map_batches,
    iter_row_chunks,
    make_text_udf,
    to_utf8_bytes,
)

MAX_SKETCH_ENTRIES = 2**17
# A pre-token of n bytes encodes to at most n + 1 tokens, so this limit keeps token counts within a uint8.
_MAX_PRE_TOKEN_BYTES = 64


@dataclass(frozen=True)
class LengthTable:
    """A direct-mapped hash table. Each 9-byte slot holds a pre-token's 64-bit hash and its token count."""

    hashes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, lengths: np.ndarray, slots: int) -> "LengthTable":
        """Build a table from entries in priority order, keeping the first entry on a slot collision."""
        table = cls(np.zeros(slots, np.uint64), np.zeros(slots, np.uint8))
        occupied_slots, first_indices = np.unique(hashes % slots, return_index=True)
        table.hashes[occupied_slots], table.lengths[occupied_slots] = (
            hashes[first_indices],
            lengths[first_indices],
        )
        return table

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return the token count for each hash, or 0 if the hash is not in the table."""
        slots = hashes % len(self.hashes)
        return np.where(self.hashes[slots] == hashes, self.lengths[slots], 0)


def token_count(
    docs: DataFrame, tokenizer_file: str, table_slots: int = 2**20
) -> Column:
    """Return a column for ``docs`` that counts the tokens in ``text``, without adding BOS, EOS or other special tokens.

    Null and empty texts count as 0. The lookup table is built in an initial pass over all documents. Its contents
    only determine which tier serves a lookup and never affect the counts.
    """
    tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer_file)
    broadcast_table = docs.sparkSession.sparkContext.broadcast(
        build_length_table(docs, tokenizer, table_slots)
    )

    def count_tokens(texts: list[bytes]) -> list[int]:
        encoder, counts = tokenizer.encoder(), []
        for pre_tokens in map(encoder.pre_tokens, texts):
            lengths = broadcast_table.value.look_up(hash_strings(pre_tokens))
            fallback_bytes = sum(
                len(encoder.cache[pre_tokens[i]])
                for i in np.flatnonzero(lengths == 0).tolist()
            )
            counts.append(int(lengths.sum()) + fallback_bytes // ID_BYTES)
        return counts

    return make_text_udf(docs.sparkSession, count_tokens, "bigint")("text")


def build_length_table(
    docs: DataFrame, tokenizer: BroadcastTokenizer, slots: int
) -> LengthTable:
    """Build the lookup table from per-partition heavy hitters, keeping the one with the highest total for each slot."""

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        encoder = tokenizer.encoder()
        pre_tokenized_texts = (
            encoder.pre_tokens(text)
            for rows in iter_row_chunks(batches)
            for (text,) in rows
        )
        eligible = (
            [word for word in words if len(word) <= _MAX_PRE_TOKEN_BYTES]
            for words in pre_tokenized_texts
        )
        sketch = find_heavy_hitters(eligible, min(slots, MAX_SKETCH_ENTRIES))
        words = list(sketch)
        yield {
            "slot": (hash_strings(words) % slots).view(np.int64),
            "word": words,
            "count": list(sketch.values()),
        }

    def compute_lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        cache = tokenizer.encoder().cache
        for batch in batches:
            words = batch["word"].to_pylist()
            yield {
                "hash": hash_strings(words).view(np.int64),
                "length": [len(cache[word]) // ID_BYTES for word in words],
            }

    candidates = map_batches(
        docs.select(to_utf8_bytes().alias("text")),
        find_candidates,
        "slot bigint, word binary, count bigint",
    )
    totals = (
        candidates.repartition("slot")
        .groupBy("slot", "word")
        .agg(F.sum("count").alias("count"))
    )
    top_per_slot = (
        totals.groupBy("slot")
        .agg(F.max(struct("count", "word")).alias("best"))
        .select("best.word")
    )
    entries = map_batches(
        top_per_slot, compute_lengths, "hash bigint, length int"
    ).toArrow()
    return LengthTable.of(
        entries["hash"].to_numpy().view(np.uint64), entries["length"].to_numpy(), slots
    )


def find_heavy_hitters(texts: Iterable[list[bytes]], max_entries: int) -> Counter:
    """Return up to ``max_entries`` frequent words with approximate counts (Misra and Gries, 1982).

    For n total words, each count is underestimated by at most n / (max_entries + 1). The bound also holds when
    sketches are merged by summing their counts.
    """
    counts = Counter()
    for words in texts:
        counts.update(words)
        if len(counts) > 2 * max_entries:
            counts = _prune_counts(counts, max_entries)
    return _prune_counts(counts, max_entries)


def _prune_counts(counts: Counter, max_entries: int) -> Counter:
    if len(counts) <= max_entries:
        return counts
    threshold = sorted(counts.values())[-max_entries - 1]
    return Counter(
        {word: count - threshold for word, count in counts.items() if count > threshold}
    )
