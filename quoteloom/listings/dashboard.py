"""Datasets for the dashboard charts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    desc,
    desc_nulls_last,
    lit,
    substring,
)

from quoteloom.functions.numbers import ratio
from quoteloom.functions.text import null_if_empty
from quoteloom.operators.paging import top_k
from quoteloom.tables import AMOUNT_COLUMNS, NEWS

SHORT_ID_LENGTH = 20


def get_top_recent_coins(
    coins: DataFrame, source: str, recent_limit: int, limit: int, chart_limit: int
) -> DataFrame:
    """Return the top ``limit`` coins by market cap among a source's ``recent_limit`` most recently updated.

    The first ``chart_limit`` are flagged with ``in_chart``.
    """
    recency_order = [desc("last_updated"), col("external_id")]
    recent_coins = (
        coins.filter(col("source") == source)
        .orderBy(*recency_order)
        .limit(recent_limit)
    )
    return top_k(
        recent_coins, [desc_nulls_last("market_cap"), *recency_order], limit, "rank"
    ).select(
        "rank",
        "external_id",
        "symbol",
        "name",
        *AMOUNT_COLUMNS,
        ratio(col("market_cap"), lit(10**9)).alias("market_cap_billions"),
        (col("rank") <= chart_limit).alias("in_chart"),
    )


def compute_market_cap_shares(coins: DataFrame, source: str) -> DataFrame:
    """Compute each coin's share of its source's total market cap."""
    source_coins = coins.filter(col("source") == source)
    market_cap = coalesce("market_cap", lit(0))
    return source_coins.select(
        "external_id",
        "symbol",
        coalesce(null_if_empty("name"), lit("N/A")).alias("name"),
        market_cap.alias("market_cap"),
        ratio(market_cap, source_coins.agg(F.sum("market_cap")).scalar()).alias(
            "share"
        ),
    )


def get_latest_headlines(coins: DataFrame, limit: int) -> DataFrame:
    news = coins.filter(col("source") == NEWS).select(
        "external_id", "name", "last_updated"
    )
    return top_k(news, [desc("last_updated"), "external_id"], limit, "position").select(
        "position",
        coalesce(null_if_empty("name"), lit("No title")).alias("headline"),
        col("last_updated").alias("published_at"),
        concat(substring("external_id", 1, SHORT_ID_LENGTH), lit("...")).alias(
            "short_id"
        ),
    )
