"""A many-to-one join that salts hot keys to mitigate data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from quoteloom.operators.sizing import (
    SAMPLES_PER_SLICE,
    SliceSizing,
    estimate_slice_sizing,
)


def lookup(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Column | str,
    like: DataFrame | None = None,
    rows: int | None = None,
) -> DataFrame:
    """Join ``fact_df`` to a ``lookup_df`` with one row per join key, using an inner, left, semi or anti join.

    Adaptive query execution cannot split a skewed join when ``lookup_df`` was just aggregated on the join key,
    which is the usual case here. Instead, a key that spans several slices gets one salt per slice: its fact rows
    are distributed by a hash of ``spread_by`` and its lookup row is replicated. Other keys are not split, and
    Spark can still broadcast the lookup table if it is small enough.

    Hot keys are detected eagerly by sampling ``like`` (a cheaper DataFrame with the same keys) or, by default,
    ``fact_df``. That DataFrame is counted first unless its row count is passed as ``rows``.
    """
    sizing = estimate_slice_sizing(fact_df if like is None else like, rows)
    salts_df = _compute_hot_key_salts(sizing, on) if sizing.slices > 1 else None
    if salts_df is None:
        return fact_df.join(lookup_df, list(on), how)

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.join(
            broadcast(salts_df), _key_hash(on) == col("_hot_key"), "left"
        )
        return joined_df.withColumn("_salt", salt).drop("_hot_key", "_salts")

    salt_count = coalesce("_salts", lit(1))
    salted_fact_df = with_salt(fact_df, pmod(xxhash64(spread_by), salt_count))
    replicated_lookup_df = with_salt(
        lookup_df, explode(sequence(lit(0), salt_count - 1))
    )
    return salted_fact_df.join(replicated_lookup_df, [*on, "_salt"], how).drop("_salt")


def _key_hash(join_keys: Sequence[str]) -> Column:
    """Hash the join keys as strings so both sides match even if they use different integer widths."""
    return xxhash64(*(col(name).cast("string") for name in join_keys))


def _compute_hot_key_salts(
    sizing: SliceSizing, join_keys: Sequence[str]
) -> DataFrame | None:
    """Return the hash and salt count of each key larger than one slice, or None if there are no such keys.

    The result has fewer rows than there are slices. It is collected to the driver so that both sides of the
    join, and any retry, use the same values.
    """
    hot_keys = (
        sizing.sample.groupBy(_key_hash(join_keys).alias("_hot_key"))
        .agg(ceil(count("*") / SAMPLES_PER_SLICE).alias("_salts"))
        .filter(col("_salts") > 1)
        .toArrow()
    )
    return (
        sizing.sample.sparkSession.createDataFrame(hot_keys)
        if hot_keys.num_rows
        else None
    )
