"""Reconstruct the history overwritten by upserts from the coins table and the update log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnull,
    lag,
    lit,
    sequence,
    struct,
    when,
)

from quoteloom.coins.timeline import TIMELINE_ORDER, build_timeline
from quoteloom.functions.times import micros_between, utc_day
from quoteloom.operators.latest import last_per_key
from quoteloom.operators.ordered import (
    OrderedGroups,
    OrderedGroupsWithDuplicates,
    last_before,
    max_before,
    sum_before,
)
from quoteloom.operators.parsing import explode_with_position
from quoteloom.storage.scratch import materialize_counting
from quoteloom.tables import COIN_KEY


def find_late_updates(coins: DataFrame, updates: DataFrame) -> DataFrame:
    """Return updates whose event time is earlier than the latest one already received for the same coin."""
    events = build_timeline(coins, updates).select(
        *COIN_KEY, *TIMELINE_ORDER, "last_updated"
    )
    scanned = OrderedGroups(events, COIN_KEY, TIMELINE_ORDER).scan(
        events.distinct(), newest_before=max_before(col("last_updated"))
    )
    return scanned.filter(
        col("is_update") & (col("last_updated") < col("newest_before"))
    ).select(
        "update_id",
        *COIN_KEY,
        "ingested_at",
        "last_updated",
        "newest_before",
        (micros_between("last_updated", "newest_before") / 1e6).alias("seconds_late"),
    )


def build_identity_history(coins: DataFrame, updates: DataFrame) -> DataFrame:
    """Build a type 2 slowly changing dimension with one row per version of a coin's symbol and name.

    A single shuffle reduces the timeline to its boundaries: the rows where the symbol or name changes, plus a
    sentinel after each coin's last row. Each version spans two consecutive boundaries.
    """
    events = build_timeline(coins, updates).select(
        *COIN_KEY, *TIMELINE_ORDER, "symbol", "name"
    )
    groups = OrderedGroupsWithDuplicates(
        events, COIN_KEY, [*TIMELINE_ORDER, "symbol", "name"]
    )
    identity = struct("symbol", "name")
    boundary_candidates, row_count = materialize_counting(
        groups.scan(events, previous=last_before(identity), place=groups.place())
        .withColumns(
            {
                "is_change": ~identity.eqNullSafe(col("previous")),
                "ends_slice": groups.ends_slice(),
            }
        )
        .filter("is_change OR ends_slice")
        .select(*COIN_KEY, "place", "symbol", "name", "ingested_at", "is_change")
    )
    end_sentinels = boundary_candidates.groupBy(*COIN_KEY).agg(
        (F.max("place") + 1).alias("place")
    )
    boundaries = boundary_candidates.filter("is_change").unionByName(
        end_sentinels, allowMissingColumns=True
    )

    versions = OrderedGroups(
        boundary_candidates, COIN_KEY, ["place"], rows=row_count
    ).scan(
        boundaries,
        version=sum_before(lit(1)),
        start=last_before(struct("symbol", "name", "ingested_at", "place")),
    )
    return versions.filter(col("version") > 0).select(
        *COIN_KEY,
        "version",
        "start.symbol",
        "start.name",
        col("start.ingested_at").alias("valid_from"),
        col("ingested_at").alias("valid_to"),
        (col("place") - col("start.place")).alias("observations"),
    )


def compute_daily_totals(coins: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute each source's end-of-day coin count and total market cap over the log's date range.

    Uses a cumulative sum of per-coin deltas to avoid generating a row for every coin on every day. Each window
    partition holds at most two rows per day.
    """
    events = build_timeline(coins, updates)
    day = when(col("is_update"), utc_day("ingested_at"))
    cap = coalesce("market_cap", lit(0)).alias("cap")
    closing_caps = last_per_key(
        events, [*COIN_KEY, day.alias("day")], TIMELINE_ORDER, [cap]
    )
    previous_cap = lag("cap").over(Window.partitionBy(*COIN_KEY).orderBy("day"))
    daily_deltas = (
        closing_caps.withColumn("previous_cap", previous_cap)
        .groupBy("source", "day")
        .agg(
            count_if(isnull("previous_cap")).alias("added_coins"),
            F.sum(col("cap") - coalesce("previous_cap", lit(0))).alias("added_cap"),
        )
    )

    days = updates.agg(
        sequence(utc_day(F.min("ingested_at")), utc_day(F.max("ingested_at")))
    ).scalar()
    calendar = events.select("source").distinct().select("source", days.alias("days"))
    date_spine = explode_with_position(calendar, "days", "day").select(
        "source", "day", lit(True).alias("is_day_end")
    )

    # Stored coins have a null day, so they sort first and seed the running totals.
    cumulative_window = Window.partitionBy("source").orderBy("day")
    totals = daily_deltas.unionByName(date_spine, allowMissingColumns=True).withColumns(
        {
            "coins": coalesce(F.sum("added_coins").over(cumulative_window), lit(0)),
            "total_market_cap": coalesce(
                F.sum("added_cap").over(cumulative_window), lit(0)
            ),
        }
    )
    return totals.filter("is_day_end").select(
        "source", "day", "coins", "total_market_cap"
    )
