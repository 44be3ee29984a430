"""Price history derived from the update log. Only positive prices count as quotes."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, min_by, struct, when

from quoteloom.coins.timeline import UPDATE_ORDER
from quoteloom.functions.numbers import exceeds_share, percent_change, relative_change
from quoteloom.functions.text import canonical_symbol
from quoteloom.functions.times import to_micros, micros_between, utc_day
from quoteloom.operators.latest import last_per_key
from quoteloom.operators.ordered import OrderedGroups, last_before
from quoteloom.tables import COIN_KEY, PRIMARY_SOURCE

# Quotes are ordered by source event time; ingestion order only breaks ties.
QUOTE_ORDER = ("last_updated", *UPDATE_ORDER)


def filter_priced(df: DataFrame) -> DataFrame:
    return df.filter(col("current_price") > 0)


def compute_daily_ohlc(updates: DataFrame) -> DataFrame:
    """Compute OHLC prices per coin and UTC day. A later update for the same event time corrects or retracts a quote."""
    quotes = last_per_key(
        updates, [*COIN_KEY, "last_updated"], UPDATE_ORDER, ["current_price"]
    )
    return (
        filter_priced(quotes)
        .groupBy(*COIN_KEY, utc_day("last_updated").alias("day"))
        .agg(
            min_by("current_price", "last_updated").alias("open_price"),
            F.max("current_price").alias("high_price"),
            F.min("current_price").alias("low_price"),
            max_by("current_price", "last_updated").alias("close_price"),
            count("*").alias("quotes"),
        )
    )


def find_price_jumps(updates: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return quotes whose relative change from the coin's previous price exceeds ``threshold`` in either direction."""
    quotes = filter_priced(updates).select(*COIN_KEY, *QUOTE_ORDER, "current_price")
    price = col("current_price")
    previous_price = col("previous_price")
    scanned = OrderedGroups(quotes, COIN_KEY, QUOTE_ORDER).scan(
        quotes.distinct(), previous_price=last_before(price)
    )
    return scanned.filter(
        exceeds_share(F.abs(price - previous_price), previous_price, threshold)
    ).select(
        "update_id",
        *COIN_KEY,
        "last_updated",
        "previous_price",
        "current_price",
        percent_change(price, previous_price).alias("change_percent"),
    )


def asof_join_primary_quotes(
    updates: DataFrame, max_age: timedelta = timedelta(hours=24)
) -> DataFrame:
    """As-of join each secondary quote to the primary source's latest quote for the same entity.

    Sorts both sides together per entity and forward-fills the last primary quote, which avoids generating
    candidate pairs.
    """
    quotes = filter_priced(updates).select(
        "source",
        canonical_symbol().alias("canonical_symbol"),
        *QUOTE_ORDER,
        "current_price",
    )
    is_secondary = col("source") != PRIMARY_SOURCE
    primary_quote = when(
        ~is_secondary, struct("update_id", "last_updated", "current_price")
    )
    scanned = OrderedGroups(
        quotes, ["canonical_symbol"], ["last_updated", is_secondary, *UPDATE_ORDER]
    ).scan(quotes.distinct(), primary=last_before(primary_quote))
    is_fresh = micros_between("primary.last_updated", "last_updated") <= to_micros(
        max_age
    )
    matched_quote = when(is_fresh, col("primary"))
    return scanned.filter(is_secondary).select(
        "update_id",
        "source",
        "canonical_symbol",
        "last_updated",
        "current_price",
        matched_quote["update_id"].alias("market_update_id"),
        matched_quote["current_price"].alias("market_price"),
        relative_change(col("current_price"), matched_quote["current_price"]).alias(
            "deviation"
        ),
    )
