"""Jobs for the coins table and its update log."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from quoteloom import defaults
from quoteloom.coins import history, prices, sketches, upsert
from quoteloom.sources.deliveries import RAW_ARCHIVE
from quoteloom.sources.stored import read_coins_and_updates, read_table
from quoteloom.storage.warehouse import Warehouse
from quoteloom.tables import COIN_UPDATES, COINS, RUNS, UNIFIED_COIN_SCHEMA
from quoteloom.validation.formats import POLLED_FORMATS
from quoteloom.validation.routing import route_records


def upsert_coins(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge the update log into the stored coins and commit the result as the new coins table."""
    merged = upsert.apply_updates(*read_coins_and_updates(spark, data_dir))
    return Warehouse(spark, output_dir).publish(COINS, merged).drop("coin_id")


def upsert_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the coins inserted and updated by each run."""
    return upsert.count_upsert_outcomes(*read_coins_and_updates(spark, data_dir))


def committed_coins(
    spark: SparkSession, data_dir: str, *, as_of: datetime = defaults.WEEK_BEFORE_REPORT
) -> DataFrame:
    """Return a snapshot of the coins table at ``as_of``, applying only runs that had succeeded by then."""
    coins, updates = read_coins_and_updates(spark, data_dir)
    committed = upsert.filter_by_successful_runs(
        updates, read_table(spark, data_dir, RUNS), "update_id", as_of
    )
    return upsert.apply_updates(coins, committed).select(*UNIFIED_COIN_SCHEMA, "run_id")


def compact_update_log(
    spark: SparkSession,
    data_dir: str,
    *,
    before: datetime = defaults.WEEK_BEFORE_REPORT,
    output_dir: str | None = None,
) -> DataFrame:
    """Compact updates ingested prior to ``before`` into one row per coin and commit the new update log."""
    log = read_table(spark, data_dir, upsert.COMPACTED_UPDATES)
    return Warehouse(spark, output_dir).publish(
        upsert.COMPACTED_UPDATES, upsert.compact_log(log, before)
    )


def replay_raw_archive(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the coins table from the raw records of successful runs, and quarantine invalid records."""
    archive = read_table(spark, data_dir, RAW_ARCHIVE)
    runs = read_table(spark, data_dir, RUNS)
    with Warehouse(spark, output_dir).transaction() as transaction:
        unified = route_records(
            transaction,
            upsert.filter_by_successful_runs(archive, runs, "raw_id"),
            POLLED_FORMATS,
        )
        rebuilt = transaction.replace(
            COINS.with_columns(versions="bigint"), upsert.rebuild_coins(unified)
        )
    return rebuilt.drop("coin_id")


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving updates that overwrite a coin with older data."""
    return history.find_late_updates(*read_coins_and_updates(spark, data_dir))


def coin_identity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every version of each coin's symbol and name with its validity period."""
    return history.build_identity_history(*read_coins_and_updates(spark, data_dir))


def daily_source_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each source's coin count and total market cap at the end of every day."""
    return history.compute_daily_totals(*read_coins_and_updates(spark, data_dir))


def daily_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate polled quotes into open, high, low and close (OHLC) prices per coin and day."""
    return prices.compute_daily_ohlc(read_table(spark, data_dir, COIN_UPDATES))


def price_jumps(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.5
) -> DataFrame:
    """Flag quotes whose relative change from the coin's previous price exceeds ``threshold`` in either direction."""
    return prices.find_price_jumps(read_table(spark, data_dir, COIN_UPDATES), threshold)


def cross_source_price_history(
    spark: SparkSession, data_dir: str, *, max_age: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Compute each secondary-source quote's deviation from the market price at that time."""
    return prices.asof_join_primary_quotes(
        read_table(spark, data_dir, COIN_UPDATES), max_age
    )


def approx_distinct_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct coins updated by each source, per day and overall."""
    return sketches.distinct_coins(read_table(spark, data_dir, COIN_UPDATES))


def approx_hot_coins(
    spark: SparkSession,
    data_dir: str,
    *,
    min_share: float = 0.003,
    tolerance: float = 0.001,
) -> DataFrame:
    """Find the coins that receive a large share of all updates."""
    return sketches.find_hot_coins(
        read_table(spark, data_dir, COIN_UPDATES), min_share, tolerance
    )
