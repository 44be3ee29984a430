"""Skew-safe running aggregates over ordered groups of any size.

A window sends all rows of a key to one task. This module range-partitions hot keys into similarly sized slices:

1. Slice boundaries come from a bounded sample. They are embedded in the plan as literals, so a row's slice
   is a pure function of the row and a retried task produces the same output.
2. Each slice of a split key is reduced to a partial aggregate, which is used to compute the prefix aggregate
   over the preceding slices. That small table is materialized so that the final plan reads and shuffles
   its input only once, even for chained scans. Other keys are not split.
3. A regular window runs within each slice and is combined with the prefix aggregate.

The result is identical to a window over the whole key.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    dense_rank,
    expr,
    from_json,
    get,
    greatest,
    last,
    lead,
    lit,
    max_by,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from quoteloom.operators.parsing import with_pushdown_barrier
from quoteloom.operators.sizing import SliceSizing, estimate_slice_sizing
from quoteloom.storage.scratch import materialize

_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


@dataclass(frozen=True)
class PrecedingAggregate:
    """An aggregate over the rows with the same key that strictly precede the current row."""

    value: Column
    over_rows: Callable[[Column], Column]
    over_slice: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_before(value: Column, start: int = 0) -> PrecedingAggregate:
    """Return ``start`` plus the sum of an integer or boolean column over the preceding rows."""
    return PrecedingAggregate(
        value.cast("long"),
        over_rows=F.sum,
        over_slice=lambda column, _: F.sum(column),
        combine=lambda prefix, local: coalesce(prefix, lit(0))
        + coalesce(local, lit(0))
        + start,
    )


def row_number() -> PrecedingAggregate:
    """Return the 1-based row number within each key as a bigint."""
    return sum_before(lit(1), start=1)


def max_before(value: Column) -> PrecedingAggregate:
    """Return the maximum value over the preceding rows, or null if there is none."""
    return PrecedingAggregate(
        value,
        over_rows=F.max,
        over_slice=lambda column, _: F.max(column),
        combine=greatest,
    )


def last_before(value: Column) -> PrecedingAggregate:
    """Return the last non-null value over the preceding rows."""
    return PrecedingAggregate(
        value,
        over_rows=lambda column: last(column, ignorenulls=True),
        over_slice=lambda column, position: max_by(
            column, when(column.isNotNull(), position)
        ),
        combine=lambda prefix, local: coalesce(local, prefix),
    )


class OrderedGroups:
    """Rows grouped by ``key``, sorted ascending by ``order`` and split into balanced slices.

    ``order`` must be unique within each key; nulls sort first. ``like`` is counted and sampled eagerly.
    It only needs to approximate the distribution of the DataFrames scanned later, so pass the cheapest one with
    the key and order columns, such as the table before deduplication or parsing. Pass its row count as ``rows``
    to skip the count.
    """

    def __init__(
        self,
        like: DataFrame,
        key: Sequence[str],
        order: Sequence[Column | str],
        *,
        rows: int | None = None,
    ) -> None:
        self._key, self._order = list(key), list(order)
        self._group = struct(*key) if key else lit(0)
        sort_cols = (
            col(column) if isinstance(column, str) else column
            for column in (*key, *order)
        )
        self._position = struct(
            *(column.alias(f"part_{i}") for i, column in enumerate(sort_cols))
        )
        self._slice = f"_slice_{uuid4().hex[:8]}"
        self._cuts = self._choose_cuts(estimate_slice_sizing(like, rows))

    def scan(self, df: DataFrame, **aggregates: PrecedingAggregate) -> DataFrame:
        """Add a running aggregate column for each keyword argument.

        The result retains the slice column so that later scans of these groups can reuse the same shuffle.
        """
        sliced_df = df if self._slice in df.columns else self._with_slice(df)
        prefixes = dict.fromkeys(aggregates, lit(None))
        if self._cuts:
            prefixes = {name: col("_inherited")[name] for name in aggregates}
            same_slice = (col(self._slice) == col("_heir_slice")) & (
                self._group == col("_heir_group")
            )
            sliced_df = sliced_df.join(
                broadcast(materialize(self._heritage(sliced_df, aggregates))),
                same_slice,
                "left",
            )
        window = _rows_before(
            Window.partitionBy(*self._key, self._slice).orderBy(*self._order)
        )
        result_cols = {
            name: agg.combine(prefixes[name], agg.over_rows(agg.value).over(window))
            for name, agg in aggregates.items()
        }
        return sliced_df.withColumns(result_cols).drop(
            "_heir_slice", "_heir_group", "_inherited"
        )

    def _choose_cuts(self, sizing: SliceSizing) -> list[Row]:
        """Select evenly spaced slice boundaries from the sorted sample, for keys larger than one slice.

        There are fewer boundaries than slices. Each has a JSON-encoded ``position`` and a ``key_hash``.
        """
        if sizing.slices == 1:
            return []
        sorted_df = sizing.sample.repartition(1).sortWithinPartitions(
            *self._key, *self._order
        )
        sample = sorted_df.select(
            to_json(self._position, _JSON_OPTIONS).alias("position"),
            xxhash64(self._group).alias("key_hash"),
        ).collect()
        stride = len(sample) // sizing.slices + 1
        samples_per_key = Counter(row.key_hash for row in sample)
        return [
            row
            for row in sample[stride::stride]
            if samples_per_key[row.key_hash] > stride
        ]

    def _with_slice(self, df: DataFrame) -> DataFrame:
        """Add the slice ID: the number of boundaries at or before the row, or null if its key is not split.

        The binary search is unrolled into one projection per level so that it runs in generated code.
        """
        search_df = df.withColumns(
            {"_position": self._position, "_key_hash": xxhash64(self._group)}
        )
        hot_key_hashes = ", ".join(
            [
                "NULL",
                *(f"{value}L" for value in sorted({b.key_hash for b in self._cuts})),
            ]
        )
        search_df = search_df.withColumn(
            "_node", expr(f"CASE WHEN _key_hash IN ({hot_key_hashes}) THEN 0 END")
        )

        level_type = ArrayType(search_df.schema["_position"].dataType)
        for bit in reversed(range(len(self._cuts).bit_length())):
            level = ",".join(
                boundary.position
                for boundary in self._cuts[2**bit - 1 :: 2 ** (bit + 1)]
            )
            go_right = get(
                from_json(lit(f"[{level}]"), level_type, _JSON_OPTIONS), "_node"
            ) <= col("_position")
            search_df = search_df.withColumn(
                "_node", col("_node") * 2 + when(go_right, 1).otherwise(0)
            )
        return with_pushdown_barrier(search_df, self._slice, col("_node")).drop(
            "_position", "_key_hash", "_node"
        )

    def _heritage(
        self, sliced_df: DataFrame, aggregates: dict[str, PrecedingAggregate]
    ) -> DataFrame:
        """Compute the prefix aggregates for each slice of a split key. Returns at most two rows per boundary."""
        partials_df = (
            sliced_df.filter(col(self._slice).isNotNull())
            .groupBy(
                col(self._slice).alias("_heir_slice"), self._group.alias("_heir_group")
            )
            .agg(
                *(
                    agg.over_slice(agg.value, self._position).alias(name)
                    for name, agg in aggregates.items()
                )
            )
        )
        window = _rows_before(Window.partitionBy("_heir_group").orderBy("_heir_slice"))
        prefixes = (
            agg.over_rows(col(name)).over(window).alias(name)
            for name, agg in aggregates.items()
        )
        return partials_df.select(
            "_heir_slice", "_heir_group", struct(*prefixes).alias("_inherited")
        )


class OrderedGroupsWithDuplicates(OrderedGroups):
    """Ordered groups that may contain exact duplicates. ``order`` must be unique among a key's distinct rows.

    Duplicates are adjacent after sorting, so ``place`` counts them once without an extra shuffle to deduplicate. A
    scan may return any number of a row's duplicates, so it is not suitable for ``sum_before`` or ``row_number``.
    """

    def scan(self, df: DataFrame, **aggregates: PrecedingAggregate) -> DataFrame:
        if len(set(self._cuts)) < len(self._cuts):
            # Duplicates of one row fill a slice. No boundary can split them, but map-side aggregation removes them.
            df = df.distinct()
        return super().scan(df, **aggregates)

    def place(self) -> PrecedingAggregate:
        """Return the 1-based dense rank of each row within its key."""
        row_number_agg = row_number()
        distinct_before = dense_rank().over(self._within_slice()) - 1
        return replace(
            row_number_agg,
            combine=lambda prefix, _: row_number_agg.combine(prefix, distinct_before),
        )

    def ends_slice(self) -> Column:
        """Return whether a scanned row is the last in its slice. Always true for the last row of a key."""
        return lead(lit(False), default=True).over(self._within_slice())

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self._key, self._slice).orderBy(*self._order)

    def _heritage(
        self, sliced_df: DataFrame, aggregates: dict[str, PrecedingAggregate]
    ) -> DataFrame:
        return super()._heritage(
            sliced_df.filter(col(self._slice).isNotNull()).distinct(), aggregates
        )


def _rows_before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
