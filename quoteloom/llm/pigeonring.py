"""Link near-duplicate 64-bit fingerprints by Hamming distance using the pigeonring principle (Qin and Xiao, 2018).

Treat a fingerprint's segments as a ring. If two fingerprints differ in at most ``d`` bits, there is a segment from
which every chain of ``l`` consecutive segments differs in at most ``l * d / segments`` bits. The first segments of
the chain form the bucket keys, and the rest prune the candidates in a bucket before the full Hamming check.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_or,
    call_function,
    col,
    explode,
    inline,
    lit,
    sequence,
    struct,
    transform,
    xxhash64,
)

from quoteloom.llm.workers import map_batches
from quoteloom.storage.scratch import materialize, materialize_counting

BITS = 64


@dataclass(frozen=True)
class Ring:
    """Hamming distance threshold and search parameters. Only ``max_distance`` affects the result.

    The defaults produce 24 keys of 32 bits per fingerprint. A longer ``key_chain`` produces more and longer keys: 7
    gives 56 keys of 40 bits, which is worthwhile above roughly ten billion fingerprints.
    """

    max_distance: int = 3
    segments: int = 8
    key_chain: int = 5
    max_bucket: int = 1024

    def __post_init__(self) -> None:
        if not (
            0 <= self.max_distance < self.segments
            and 1 <= self.key_chain <= self.segments
        ):
            raise ValueError(
                "max_distance must be below segments, and key_chain from 1 to segments"
            )
        if BITS % self.segments or self.max_bucket < 2**self.max_distance:
            raise ValueError(
                "segments must divide 64, and max_bucket be at least 2 ** max_distance"
            )

    def budget(self, length: int) -> int:
        """Return the maximum Hamming distance allowed for a chain of ``length`` segments."""
        return length * self.max_distance // self.segments

    def mask(self, start: int, offsets: range | set[int]) -> int:
        """Return the bitmask of the segments at ``offsets`` from segment ``start``, as a signed integer."""
        width = BITS // self.segments
        bits = sum(
            (2**width - 1) << (start + offset) % self.segments * width
            for offset in offsets
        )
        return bits - (bits >> (BITS - 1) << BITS)

    def key_masks(self) -> list[tuple[int, int]]:
        """Return (start, mask) tuples such that any pair whose chain from ``start`` is within budget matches on a mask.

        Each differing segment adds at least one to the distance, so the budgets limit which segments can differ.
        """
        chain = set(range(self.key_chain))
        return [
            (start, self.mask(start, chain - set(differing)))
            for differing in combinations(sorted(chain), self.budget(self.key_chain))
            if all(
                min_distance <= self.budget(offset + 1)
                for min_distance, offset in enumerate(differing, 1)
            )
            for start in range(self.segments)
        ]

    def chain_masks(self) -> dict[int, np.ndarray]:
        """Map each chain length from ``key_chain`` to ``segments`` to its bitmasks, one per starting segment."""
        return {
            length: np.array(
                [self.mask(start, range(length)) for start in range(self.segments)],
                np.int64,
            )
            for length in range(self.key_chain, self.segments + 1)
        }


def find_spanning_edges(fingerprints: DataFrame, ring: Ring) -> DataFrame:
    """Return edges (src, dst) spanning exactly the near-duplicate components of the distinct ``fingerprint`` values.

    Tasks emit one edge from each fingerprint to a representative of its local component, rather than all pairs.
    """
    keys = array(*(_key(start, mask) for start, mask in ring.key_masks()))
    entries = _split_oversized_buckets(
        fingerprints.select(inline(keys), "fingerprint"), ring
    )
    return map_batches(
        entries.repartition("bucket").sortWithinPartitions("bucket"),
        lambda batches: (
            _link_near_pairs(*batch, ring) for batch in _rebatch_by_bucket(batches)
        ),
        "src bigint, dst bigint",
    )


def _key(start: int, mask: int) -> Column:
    bucket = xxhash64(lit(start), lit(mask), col("fingerprint").bitwiseAND(lit(mask)))
    return struct(bucket.alias("bucket"), lit(start).alias("start"))


def _split_oversized_buckets(entries: DataFrame, ring: Ring) -> DataFrame:
    """Split buckets until none exceeds ``max_bucket``, without losing any near-duplicate pair.

    The bits that vary within a bucket are partitioned into ``max_distance + 1`` masks. By the pigeonhole principle,
    a near-duplicate pair matches on at least one mask, so it shares that mask's sub-bucket.
    """
    finalized = []
    while True:
        varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
        bucket_stats = entries.groupBy("bucket").agg(
            F.count("*").alias("size"), varying_bits.alias("varying")
        )
        masks = _partition_bits(col("varying"), ring.max_distance + 1).alias("hands")
        oversized, num_oversized = materialize_counting(
            bucket_stats.filter(col("size") > ring.max_bucket).select("bucket", masks)
        )
        if not num_oversized:
            return reduce(DataFrame.unionByName, finalized, entries)
        finalized.append(entries.join(oversized, "bucket", "left_anti"))
        exploded = entries.join(oversized, "bucket").select(
            "*", explode("hands").alias("hand")
        )
        sub_bucket = xxhash64(
            "bucket", "hand", col("fingerprint").bitwiseAND(col("hand"))
        )
        entries = materialize(
            exploded.select(sub_bucket.alias("bucket"), "start", "fingerprint")
        )


def _partition_bits(bits: Column, num_masks: int) -> Column:
    """Distribute the set bits of a bigint round-robin across an array of ``num_masks`` masks."""
    zero = lit(0).cast("long")
    single_bits = transform(
        sequence(lit(0), lit(BITS - 1)),
        lambda n: call_function("shiftleft", zero + 1, n),
    )
    set_bits = F.filter(single_bits, lambda bit: bit.bitwiseAND(bits) != 0)

    def build_mask(mask_index: int) -> Column:
        mask_bits = F.filter(set_bits, lambda _, index: index % num_masks == mask_index)
        return aggregate(mask_bits, zero, lambda acc, bit: acc.bitwiseOR(bit))

    return array(*map(build_mask, range(num_masks)))


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Regroup sorted batches into (bucket, start, fingerprint) arrays so that no bucket spans multiple batches."""
    buffer = np.empty((3, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [
                buffer,
                [batch[name].to_numpy() for name in ("bucket", "start", "fingerprint")],
            ]
        )
        last_bucket_start = np.searchsorted(buffer[0], buffer[0, -1])
        yield buffer[:, :last_bucket_start]
        buffer = buffer[:, last_bucket_start:]
    yield buffer


def _link_near_pairs(
    buckets: np.ndarray, starts: np.ndarray, fingerprints: np.ndarray, ring: Ring
) -> dict[str, np.ndarray]:
    """Link near-duplicates by comparing entries at offsets 1, 2, ... in a bucket. The longest chain is the full check."""
    nodes, node_ids = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    active = np.arange(len(buckets))
    chain_masks = ring.chain_masks()
    for offset in count(1):
        active = active[active + offset < len(buckets)]
        candidates = active = active[buckets[active] == buckets[active + offset]]
        if not len(active):
            break
        for length, masks in chain_masks.items():
            differing_bits = (
                fingerprints[candidates] ^ fingerprints[candidates + offset]
            ) & masks[starts[candidates]]
            candidates = candidates[
                np.bitwise_count(differing_bits.view(np.uint64)) <= ring.budget(length)
            ]
        roots = _union_sets(roots, node_ids[candidates], node_ids[candidates + offset])
    is_non_root = roots != np.arange(len(nodes))
    return {"src": nodes[is_non_root], "dst": nodes[roots[is_non_root]]}


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of each node pair, compressing paths so every node points directly to its set's smallest node."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
