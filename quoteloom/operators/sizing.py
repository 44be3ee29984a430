"""Slice sizing and bounded sampling used by the skew-safe operators to split their input."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

# Session config key for the minimum number of rows per slice.
MIN_SLICE_ROWS_SETTING = "spark.quoteloom.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 50_000

MAX_SLICES = 65_536
# Slices are hashed to shuffle partitions; using several per partition evens out skew from collisions.
SLICES_PER_PARTITION = 8
SAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class SliceSizing:
    """The number of slices for an input, and a sample of about ``SAMPLES_PER_SLICE`` rows per slice.

    The sample only determines how work is distributed. It never affects results.
    """

    slices: int
    sample: DataFrame


def estimate_slice_sizing(df: DataFrame, row_count: int | None = None) -> SliceSizing:
    """Choose the slice count and sample for ``df``. Triggers a count unless ``row_count`` is provided."""
    conf = df.sparkSession.conf
    min_rows = int(conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))
    target_slices = SLICES_PER_PARTITION * int(conf.get("spark.sql.shuffle.partitions"))
    row_count = df.count() if row_count is None else row_count
    slice_count = max(1, min(row_count // min_rows, target_slices, MAX_SLICES))
    fraction = min(1.0, slice_count * SAMPLES_PER_SLICE / max(row_count, 1))
    return SliceSizing(slice_count, df.sample(fraction=fraction, seed=0))
