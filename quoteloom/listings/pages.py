"""Filtered, paginated listings of coins and runs. Every sort ends with a unique key, so pages never overlap."""

import operator
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    struct,
)

from quoteloom.functions.numbers import exact
from quoteloom.functions.times import descending_time_key
from quoteloom.operators.ordered import OrderedGroups, row_number
from quoteloom.operators.paging import (
    Page,
    validate_page_size,
    page_count,
    get_page,
    top_k,
    top_k_per_key,
)
from quoteloom.tables import COIN_KEY, UNIFIED_COIN_SCHEMA

COIN_LISTING_COLUMNS = ("coin_id", *UNIFIED_COIN_SCHEMA)


@dataclass(frozen=True)
class CoinRequest:
    """A request for one page of coins matching all given filters. The price bounds are inclusive."""

    symbol: str | None = None
    source: str | None = None
    min_price: float | None = None
    max_price: float | None = None
    page: int = 1
    page_size: int = 50

    def conditions(self) -> Iterable[Column]:
        if self.symbol is not None:
            yield col("symbol") == self.symbol.upper()
        if self.source is not None:
            yield col("source") == self.source
        if self.min_price is not None:
            yield col("current_price") >= exact(self.min_price)
        if self.max_price is not None:
            yield col("current_price") <= exact(self.max_price)


@dataclass(frozen=True)
class RunRequest:
    """A request for one page of runs matching all given filters."""

    source: str | None = None
    status: str | None = None
    page: int = 1
    page_size: int = 10

    def conditions(self) -> Iterable[Column]:
        if self.source is not None:
            yield col("source") == self.source
        if self.status is not None:
            yield col("status") == self.status


def get_coin_page(coins: DataFrame, request: CoinRequest) -> DataFrame:
    """Return the requested page, most recently updated first, with total item and page counts."""
    filtered_coins = reduce(
        DataFrame.where, request.conditions(), coins.select(*COIN_LISTING_COLUMNS)
    )
    page = get_page(
        filtered_coins, _coin_order(), Page(request.page, request.page_size)
    )
    return page.withColumn(
        "total_pages", page_count(col("total_items"), request.page_size)
    )


def coin_page_counts(coins: DataFrame, requests: Sequence[CoinRequest]) -> DataFrame:
    """Compute pagination counts for all requests in a single scan, including requests whose page is empty."""

    def build_counts(request_number: int, request: CoinRequest) -> Column:
        page = Page(request.page, request.page_size)
        total = count_if(reduce(operator.and_, request.conditions(), lit(True)))
        remaining = greatest(total - (page.number - 1) * page.size, lit(0))
        return struct(
            lit(request_number).alias("request"),
            lit(page.number).alias("page"),
            lit(page.size).alias("page_size"),
            least(remaining, lit(page.size)).alias("items_on_page"),
            total.alias("total_items"),
            page_count(total, page.size).alias("total_pages"),
        )

    counts = array(
        *(
            build_counts(number, request)
            for number, request in enumerate(requests, start=1)
        )
    )
    return coins.agg(counts.alias("answers")).select(inline("answers"))


def get_run_page(runs: DataFrame, request: RunRequest) -> DataFrame:
    """Return the requested page, most recently started first, with the total count of matching runs."""
    filtered_runs = reduce(DataFrame.where, request.conditions(), runs)
    page = get_page(filtered_runs, _run_order(), Page(request.page, request.page_size))
    return page.withColumnRenamed("total_items", "total_count")


def union_pages(pages: Iterable[DataFrame]) -> DataFrame:
    """Union the pages of several requests, tagging each with a 1-based ``request`` number."""
    numbered = (
        page.select(lit(number).alias("request"), "*")
        for number, page in enumerate(pages, start=1)
    )
    return reduce(DataFrame.unionByName, numbered)


def paginate_by_source(
    coins: DataFrame, sources: Sequence[str], page_size: int
) -> DataFrame:
    """Return the full listing of each source, with every coin's page number and position on that page."""
    validate_page_size(page_size)
    source_coins = coins.filter(col("source").isin(list(sources)))
    ranked = OrderedGroups(source_coins, ["source"], _coin_order()).scan(
        source_coins, rank=row_number()
    )
    # Small enough to broadcast: one row per requested source.
    totals = broadcast(
        source_coins.groupBy("source").agg(count("*").alias("total_items"))
    )
    return ranked.join(totals, "source").select(
        page_count(col("rank"), page_size).alias("page"),
        ((col("rank") - 1) % page_size + 1).cast("int").alias("position"),
        *COIN_LISTING_COLUMNS,
        "total_items",
        page_count(col("total_items"), page_size).alias("total_pages"),
    )


def get_latest_runs(runs: DataFrame, limit: int) -> DataFrame:
    """Return the latest ``limit`` runs per source. ``overall_rank`` is set only for the latest ``limit`` overall."""
    validate_page_size(limit)
    by_source = top_k_per_key(runs, ["source"], _run_order(), limit, "source_rank")
    overall = top_k(
        runs.select("run_id", "started_at"), _run_order(), limit, "overall_rank"
    ).drop("started_at")
    return by_source.join(broadcast(overall), "run_id", "left")


def _coin_order() -> list[Column | str]:
    return [descending_time_key("last_updated"), *COIN_KEY, "coin_id"]


def _run_order() -> list[Column | str]:
    return [descending_time_key("started_at"), "run_id"]
