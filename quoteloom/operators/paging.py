"""Top-k queries and pagination of ordered results."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, lit

from quoteloom.operators.ordered import OrderedGroups, row_number

MAX_PAGE_SIZE = 100
# A top-k query sends k rows from every partition to one task. Pages beyond this limit are ranked in parallel instead.
MAX_TOP_K = 1_000


@dataclass(frozen=True)
class Page:
    """Pagination parameters: a 1-based page number and a page size."""

    number: int = 1
    size: int = 50

    def __post_init__(self) -> None:
        if self.number < 1:
            raise ValueError(f"page must be at least 1, not {self.number}")
        validate_page_size(self.size)


def validate_page_size(size: int) -> None:
    if not 1 <= size <= MAX_PAGE_SIZE:
        raise ValueError(
            f"the number of rows must be from 1 to {MAX_PAGE_SIZE}, not {size}"
        )


def page_count(row_count: Column, page_size: int) -> Column:
    """Return the number of pages for ``row_count`` rows, which is also the page number of the row at that position."""
    return call_function("div", row_count + (page_size - 1), lit(page_size))


def top_k(
    df: DataFrame, order: Sequence[Column | str], limit: int, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows by ``order``, with a 1-based row number in ``rank_col``."""
    return (
        df.orderBy(*order)
        .limit(limit)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    )


def top_k_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order``, with a 1-based row number in ``rank_col``.

    Up to ``MAX_TOP_K``, Spark applies the limit within each input partition before the shuffle, so a hot key
    does not overload a single task.
    """
    if not 1 <= limit <= MAX_TOP_K:
        raise ValueError(f"the limit must be from 1 to {MAX_TOP_K}, not {limit}")
    row_num = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn(rank_col, row_num).filter(col(rank_col) <= limit)


def get_page(df: DataFrame, order: Sequence[Column | str], page: Page) -> DataFrame:
    """Return one page by ascending ``order``, with each row's global ``position`` and the ``total_items`` count."""
    end_position = page.number * page.size
    if end_position <= MAX_TOP_K:
        ranked_df = top_k(df, order, end_position, "position")
    else:
        ranked_df = OrderedGroups(df, [], order).scan(df, position=row_number())
    return ranked_df.filter(
        col("position").between(end_position - page.size + 1, end_position)
    ).select(
        col("position").cast("long"),
        *df.columns,
        df.agg(count("*")).scalar().alias("total_items"),
    )
