"""Range-partition documents into shards of nearly equal size using sampled split points.

Keys are sampled in proportion to record size, and the sample's quantiles split the key space into many small
ranges. Exact range sizes are then computed, and oversized ranges are resampled and split again. Adjacent ranges
are merged into shards. These steps use only keys and sizes, so the documents are shuffled just once.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    octet_length,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from quoteloom.llm.rows import get_shuffle_partitions
from quoteloom.storage.scratch import materialize

MAX_SHARDS = 2**14
MAX_RANGES = 2**16
RANGES_PER_SHARD = 128
RANGES_PER_PARTITION = 8
SAMPLES_PER_RANGE = 16
# A range is oversized when it exceeds this multiple of its target size.
MAX_RANGE_SKEW = 2

# A position in the global sort order: whether the key is non-null, the key, and a tie-breaker hash.
Position = tuple[bool, int | str | None, float]


def document_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null), plus one byte for a separator."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + 1


def shard_documents(
    docs: DataFrame, shards: int = 16, key: Column | None = None
) -> DataFrame:
    """Add each document's ``shard`` and ``slot``, its 0-based position within the shard in key order.

    ``key`` is an integer or string column, sorted nulls first. It defaults to a hash of the text, which mixes the
    sources. Records with the same key stay together unless they make a range oversized, so a hot key cannot skew the
    shards. For up to 512 shards, each deviates from the mean size by at most 1/64 of the mean or the size of the
    largest document, whichever is greater. Small inputs may leave some shards empty. Duplicate rows get adjacent
    slots. Existing ``shard`` and ``slot`` columns are overwritten.
    """
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"shards must be from 1 to {MAX_SHARDS}")
    records = docs.select(
        (xxhash64(coalesce("text", lit(""))) if key is None else key).alias("key"),
        xxhash64("doc_id", "text").alias("tie"),
        document_size().alias("size"),
        struct("*").alias("document"),
    )
    partitions_per_shard = -(-get_shuffle_partitions(docs) // shards)
    target_range_count = min(
        shards * max(RANGES_PER_SHARD, RANGES_PER_PARTITION * partitions_per_shard),
        MAX_RANGES,
    )
    positions = materialize(
        records.groupBy("key", "tie").agg(
            F.sum("size").alias("size"), F.count("*").alias("rows")
        )
    )
    split_points, ranges = _compute_balanced_ranges(positions, target_range_count)

    layout = docs.sparkSession.createDataFrame(
        _assign_ranges_to_shards(ranges, shards, partitions_per_shard)
    )
    assigned = _with_range(records, split_points).join(broadcast(layout), "range")
    slot = (
        col("first_slot")
        + row_number().over(Window.partitionBy("part").orderBy("key", "tie"))
        - 1
    )
    partitioned = assigned.repartitionById(
        shards * partitions_per_shard, "part"
    ).withColumn("slot", slot)
    document = (
        col("document").withField("shard", col("shard")).withField("slot", col("slot"))
    )
    return partitioned.select(document.alias("document")).select("document.*")


def write_shards(sharded: DataFrame, folder: str) -> DataFrame:
    """Write Parquet partitioned by ``shard`` to a new folder and read it back. Files hold consecutive slots in order."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )
    return sharded.sparkSession.read.schema(sharded.schema).parquet(folder)


def _compute_balanced_ranges(
    positions: DataFrame, target_range_count: int
) -> tuple[list[Position], list[Row]]:
    """Return split points and exact range sizes such that only a single-record range can be oversized.

    All records start in one range. The sampling rate doubles on each attempt, so the sample is eventually exact.
    """
    split_points: list[Position] = []
    for attempt in count():
        assigned = _with_range(positions, split_points)
        aggregates = (
            F.sum("size").alias("size"),
            F.sum("rows").alias("rows"),
            F.count("*").alias("positions"),
        )
        ranges = sorted(assigned.groupBy("range").agg(*aggregates).collect())
        target_size = sum(stats.size for stats in ranges) / target_range_count
        oversized = [
            stats.range
            for stats in ranges
            if stats.size > MAX_RANGE_SKEW * target_size and stats.positions > 1
        ]
        if not oversized:
            return split_points, ranges
        stride = target_size / SAMPLES_PER_RANGE / 2**attempt
        sample = _weighted_sample(
            assigned.filter(col("range").isin(oversized)), stride, seed=attempt
        )
        split_points = sorted(
            {*split_points, *_choose_split_points(sample, target_size)}
        )


def _weighted_sample(positions: DataFrame, stride: float, seed: int) -> list[tuple]:
    """Return a sorted sample of about one record per ``stride`` bytes, each weighted by the bytes it represents."""
    uniform_draw = pmod(xxhash64("key", "tie", lit(seed)), lit(2**52)) / 2**52
    sampled = positions.filter(uniform_draw * stride < col("size"))
    weight = greatest(col("size"), lit(stride)).alias("weight")
    sample = sampled.select(
        "range", col("key").isNotNull().alias("has_key"), "key", "tie", weight
    ).toArrow()
    return sorted(zip(*sample.to_pydict().values()))


def _choose_split_points(sample: list[tuple], target_size: float) -> Iterator[Position]:
    """Split each sampled range where its running weight would exceed ``target_size``, isolating any larger span."""
    for _, range_samples in groupby(sample, itemgetter(0)):
        running_weight = 0.0
        for start, end, weight in _iter_atomic_spans(
            range_samples, MAX_RANGE_SKEW * target_size
        ):
            if running_weight + weight > target_size:
                yield start
                running_weight = 0.0
            if weight > target_size:
                yield end
            else:
                running_weight += weight


def _iter_atomic_spans(
    range_samples: Iterator[tuple], max_weight: float
) -> Iterator[tuple[Position, Position, float]]:
    """Yield (start, end, weight) per key, or per record if the key's total weight exceeds ``max_weight``."""
    for key, records in groupby(range_samples, itemgetter(1, 2)):
        weights = {tiebreaker: weight for *_, tiebreaker, weight in records}
        if (total := sum(weights.values())) <= max_weight:
            yield (*key, float("-inf")), (*key, float("inf")), total
        else:
            yield from (
                ((*key, tiebreaker), (*key, tiebreaker + 1), weight)
                for tiebreaker, weight in weights.items()
            )


def _with_range(records: DataFrame, split_points: list[Position]) -> DataFrame:
    """Add a ``range`` index: the number of split points at or before the record's position."""
    broadcast_split_points = records.sparkSession.sparkContext.broadcast(split_points)

    @arrow_udf("int")
    def find_range(keys: pa.Array, tiebreakers: pa.Array) -> pa.Array:
        positions = (
            (key is not None, key, tiebreaker)
            for key, tiebreaker in zip(keys.to_pylist(), tiebreakers.to_pylist())
        )
        boundaries = broadcast_split_points.value
        return pa.array(
            [bisect_right(boundaries, position) for position in positions], pa.int32()
        )

    return records.withColumn(
        "range", find_range("key", "tie") if split_points else lit(0)
    )


def _assign_ranges_to_shards(
    ranges: list[Row], shards: int, partitions_per_shard: int
) -> pa.Table:
    """Assign each range to the shard partition that contains its midpoint. Each partition is written by one task."""
    total_size = sum(stats.size for stats in ranges)
    layout = []
    byte_offset = 0
    rows_in_shard = Counter()
    first_slots = {}
    for stats in ranges:
        partition = (
            (2 * byte_offset + stats.size)
            * shards
            * partitions_per_shard
            // (2 * total_size)
        )
        shard = partition // partitions_per_shard
        layout.append(
            (
                stats.range,
                partition,
                shard,
                first_slots.setdefault(partition, rows_in_shard[shard]),
            )
        )
        byte_offset += stats.size
        rows_in_shard[shard] += stats.rows
    fields = {
        "range": pa.int32(),
        "part": pa.int32(),
        "shard": pa.int32(),
        "first_slot": pa.int64(),
    }
    return pa.Table.from_struct_array(pa.array(layout, pa.struct(fields)))
