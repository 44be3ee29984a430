"""Jobs that serve listing requests and populate the dashboard."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quoteloom.listings import dashboard, pages
from quoteloom.listings.pages import CoinRequest, RunRequest
from quoteloom.sources.stored import read_table
from quoteloom.tables import COINS, CSV, FAILED, MARKET, NEWS, RUNS

DEFAULT_COIN_REQUESTS = (
    CoinRequest(page=2),
    CoinRequest(symbol="quvx"),
    CoinRequest(source=MARKET, min_price=1, max_price=1000),
)
DEFAULT_RUN_REQUESTS = (
    RunRequest(page=3),
    RunRequest(source=MARKET, status=FAILED),
    RunRequest(status="started"),
)


def list_coins(
    spark: SparkSession,
    data_dir: str,
    *,
    requests: Sequence[CoinRequest] = DEFAULT_COIN_REQUESTS
) -> DataFrame:
    """Return the requested pages of coins, filtered by symbol, source and price, newest first."""
    coins = read_table(spark, data_dir, COINS)
    return pages.union_pages(
        pages.get_coin_page(coins, request) for request in requests
    )


def coin_page_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    requests: Sequence[CoinRequest] = DEFAULT_COIN_REQUESTS
) -> DataFrame:
    """Count the matching rows and pages for each listing request without fetching any page."""
    return pages.coin_page_counts(read_table(spark, data_dir, COINS), requests)


def list_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    requests: Sequence[RunRequest] = DEFAULT_RUN_REQUESTS
) -> DataFrame:
    """Return the requested pages of runs, filtered by source and status, newest first."""
    runs = read_table(spark, data_dir, RUNS)
    return pages.union_pages(pages.get_run_page(runs, request) for request in requests)


def list_source_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    sources: Sequence[str] = (NEWS, CSV),
    page_size: int = 50
) -> DataFrame:
    """Paginate the full listing of each given source, newest first."""
    return pages.paginate_by_source(
        read_table(spark, data_dir, COINS), sources, page_size
    )


def recent_runs(spark: SparkSession, data_dir: str, *, limit: int = 10) -> DataFrame:
    """List the latest runs per source, with an overall rank for the latest across all sources."""
    return pages.get_latest_runs(read_table(spark, data_dir, RUNS), limit)


def dashboard_top_coins(
    spark: SparkSession,
    data_dir: str,
    *,
    recent: int = 50,
    shown: int = 20,
    charted: int = 10
) -> DataFrame:
    """Rank the most recently updated market coins by market cap."""
    return dashboard.get_top_recent_coins(
        read_table(spark, data_dir, COINS), MARKET, recent, shown, charted
    )


def dashboard_cap_share(
    spark: SparkSession, data_dir: str, *, source: str = CSV
) -> DataFrame:
    """Compute each coin's share of a source's total market cap."""
    return dashboard.compute_market_cap_shares(
        read_table(spark, data_dir, COINS), source
    )


def dashboard_headlines(
    spark: SparkSession, data_dir: str, *, limit: int = 30
) -> DataFrame:
    """List the latest news headlines."""
    return dashboard.get_latest_headlines(read_table(spark, data_dir, COINS), limit)
