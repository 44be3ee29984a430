"""Windowed aggregation without a watermark: totals are stored in a table and updated as late rows arrive."""

from collections.abc import Callable, Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit

from quoteloom.functions.times import to_micros

WINDOW_BOUNDS = {"window_start": "timestamp", "window_end": "timestamp"}


def assign_windows(
    df: DataFrame, time_col: str, duration: timedelta, slide: timedelta | None = None
) -> DataFrame:
    """Emit each row once per window that contains its ``time_col`` value. Windows are aligned to UTC."""
    window = F.window(
        time_col,
        f"{to_micros(duration)} microseconds",
        f"{to_micros(slide or duration)} microseconds",
    )
    bounds = {"window_start": col("window.start"), "window_end": col("window.end")}
    return df.withColumn("window", window).withColumns(bounds).drop("window")


def merge_window_totals(
    totals: DataFrame,
    deltas: DataFrame,
    agg_funcs: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Merge ``deltas`` into ``totals`` and return only the affected windows.

    ``agg_funcs`` maps each measure to its aggregate function. All other columns of ``deltas`` form the grouping key.
    """
    key_cols = [name for name in deltas.columns if name not in agg_funcs]
    combined = totals.select(*deltas.columns, lit(False).alias("touched")).unionByName(
        deltas.withColumn("touched", lit(True))
    )
    merged = combined.groupBy(*key_cols).agg(
        bool_or("touched").alias("touched"),
        *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items()),
    )
    return merged.filter("touched").drop("touched")
