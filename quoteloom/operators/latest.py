"""Deduplicate to one row per key using aggregation.

Unlike a ranking window, these functions partially aggregate before the shuffle, so even a heavily skewed
key shuffles only one row per input partition.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by, struct

Columns = Iterable[Column | str]


def last_per_key(
    df: DataFrame, key: Columns, order: Columns, values: Columns, *extra_aggs: Column
) -> DataFrame:
    """Return the ``values`` of each key's last row by ``order``, including nulls, plus any ``extra_aggs``."""
    return _select_row_per_key(
        df, key, max_by(struct(*values), struct(*order)), extra_aggs
    )


def first_per_key(
    df: DataFrame, key: Columns, order: Columns, values: Columns, *extra_aggs: Column
) -> DataFrame:
    """Return the ``values`` of each key's first row by ``order``, including nulls, plus any ``extra_aggs``."""
    return _select_row_per_key(
        df, key, min_by(struct(*values), struct(*order)), extra_aggs
    )


def _select_row_per_key(
    df: DataFrame, key: Columns, row_agg: Column, extra_aggs: Iterable[Column]
) -> DataFrame:
    return (
        df.groupBy(*key)
        .agg(row_agg.alias("_row"), *extra_aggs)
        .select("*", "_row.*")
        .drop("_row")
    )
