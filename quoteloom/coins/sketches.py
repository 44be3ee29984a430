"""Approximate aggregations over the update log that shuffle fixed-size sketches instead of coin keys."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat,
    count,
    explode,
    floor,
    inline,
    left,
    length,
    lit,
    spark_partition_id,
    substr,
    substring_index,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from quoteloom.functions.times import utc_day
from quoteloom.tables import COIN_KEY

# Retaining 2**14 hashes gives exact counts up to that cardinality and a standard error of 0.8% above it.
_THETA_LOG_ENTRIES = 14

# The count error of a frequent-items sketch tracking m items is at most this constant times rows / m.
_FREQUENT_ITEMS_ERROR = 3.5
# Number of input partitions whose sketches are merged in one task before the final merge.
_MERGE_FAN_IN = 256


def distinct_coins(updates: DataFrame) -> DataFrame:
    """Count rows and estimate distinct coins per source, for each UTC day and overall (period 'all').

    A theta sketch depends only on the set of input values, so duplicates and row order do not affect the estimate.
    """
    # Hash the IDs first because the sketch ignores empty strings.
    daily_sketches = updates.groupBy("source", utc_day("ingested_at").alias("day")).agg(
        count("*").alias("rows"),
        theta_sketch_agg(xxhash64("external_id"), _THETA_LOG_ENTRIES).alias("sketch"),
    )
    period_sketches = daily_sketches.withColumn(
        "period", explode(array(col("day").cast("string"), lit("all")))
    )
    return period_sketches.groupBy("source", "period").agg(
        F.sum("rows").alias("delivered_rows"),
        theta_sketch_estimate(theta_union_agg("sketch", _THETA_LOG_ENTRIES)).alias(
            "distinct_coins"
        ),
    )


def find_hot_coins(
    updates: DataFrame, min_share: float = 0.003, tolerance: float = 0.001
) -> DataFrame:
    """Find heavy hitters in a single pass: coins that account for at least ``min_share`` of the rows.

    There are no false negatives, and no coin below ``min_share - tolerance`` is reported. The count error is
    at most ``tolerance / 2`` times the total row count.
    """
    if not 0 < tolerance < min_share:
        raise ValueError("tolerance must lie between 0 and min_share")
    max_items = lit(math.ceil(2 * _FREQUENT_ITEMS_ERROR / tolerance))

    # The sketch takes a single string, so length-prefix the composite key to make it unambiguous.
    encoded_key = concat(length("source").cast("string"), lit(":"), *COIN_KEY)
    partial_sketches = updates.groupBy(floor(spark_partition_id() / _MERGE_FAN_IN)).agg(
        call_function("approx_top_k_accumulate", encoded_key, max_items).alias(
            "sketch"
        ),
        count("*").alias("rows"),
    )
    # Group by a constant so that an empty log, which has no sketch to read, produces no rows.
    merged = partial_sketches.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", "sketch", max_items).alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    top_items = merged.select(
        "total_rows",
        inline(call_function("approx_top_k_estimate", "sketch", max_items)),
    )
    length_prefix = substring_index("item", ":", 1)
    key = substr("item", length(length_prefix) + 2)
    source_length = length_prefix.cast("int")
    return top_items.filter(
        col("count") >= col("total_rows") * (min_share - tolerance / 2)
    ).select(
        left(key, source_length).alias("source"),
        substr(key, source_length + 1).alias("external_id"),
        col("count").alias("estimated_rows"),
        "total_rows",
    )
