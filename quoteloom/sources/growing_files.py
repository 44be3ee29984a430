"""Read plain CSV files in place, picking up appended rows incrementally.

Files are read line by line, so a large file is split across tasks like any text file. Quoted cells may contain line
breaks, so whether a line starts inside quotes depends on all preceding lines. Ordered scans resolve this without
reading the file sequentially.
"""

import re
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    sort_array,
    struct,
    substr,
    url_decode,
    when,
)

from quoteloom.functions.delimited import parse_header, has_unclosed_quote
from quoteloom.functions.times import timestamp_literal
from quoteloom.operators.joins import lookup
from quoteloom.operators.ordered import OrderedGroups, last_before, sum_before
from quoteloom.sources.csv_files import to_connector_output, get_stored_cursors
from quoteloom.storage.files import SharedFileSystem
from quoteloom.storage.scratch import materialize
from quoteloom.storage.warehouse import empty_table
from quoteloom.tables import CSV, POLL_KEY, Table

# Lines of a polled file, ordered by (split_start, number). Checkpointed feeds also get a null placeholder line.
CSV_LINES = Table(
    "csv_lines",
    {
        "feed": "string",
        "polled_at": "timestamp",
        "split_start": "bigint",
        "number": "bigint",
        "line": "string",
    },
)

_LINE_ORDER = ("split_start", "number")
_SCHEME_AND_HOST_PATTERN = r"\A[^:/]+:(?://[^/]*)?"
_HEADER_INDEX = -1


def poll_files(
    directory: str,
    checkpoints: DataFrame,
    polled_at: datetime,
    path_to_feed: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Read and materialize the lines of all files under ``directory``, so downstream steps see the same snapshot.

    The feed name is the file's relative path, mapped through ``path_to_feed`` if given. A feed with a checkpoint but
    no file yields an empty poll. As usual in Spark, names starting with a dot or an underscore are ignored.
    """
    spark = checkpoints.sparkSession
    fs = SharedFileSystem(spark, directory)
    lines = empty_table(spark, CSV_LINES)
    if fs.exists(directory):
        root = re.sub(_SCHEME_AND_HOST_PATTERN, "", fs.absolute(directory)).rstrip("/")
        encoded_path = regexp_replace(
            "_metadata.file_path", _SCHEME_AND_HOST_PATTERN, ""
        )
        relative_path = substr(
            url_decode(replace(encoded_path, lit("+"), lit("%2B"))), lit(len(root) + 2)
        )
        lines = spark.read.text(
            directory, lineSep="\n", recursiveFileLookup=True
        ).select(
            (path_to_feed(relative_path) if path_to_feed else relative_path).alias(
                "feed"
            ),
            col("_metadata.file_block_start").alias("split_start"),
            monotonically_increasing_id().alias("number"),
            make_valid_utf8("value").alias("line"),
        )
    expected_feeds = checkpoints.filter(col("source") == CSV).select("feed")
    polled_lines = lines.unionByName(expected_feeds, allowMissingColumns=True)
    return materialize(
        polled_lines.withColumn("polled_at", timestamp_literal(polled_at))
    )


def read_new(lines: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Return records after the cursor in the connector schema, for one poll per file. Ordinals are file row indexes."""
    with_cursors = lookup(
        _with_row_index(lines),
        get_stored_cursors(checkpoints),
        ["feed"],
        "left",
        spread_by="number",
        like=lines,
    )
    is_header = col("row_index") == _HEADER_INDEX
    lines_to_parse = with_cursors.filter(
        is_header | (col("row_index") >= coalesce("record_count", lit(0)))
    )
    text = array_join(
        sort_array(collect_list(struct(*_LINE_ORDER, "line")))["line"], "\n"
    )
    records = materialize(
        lines_to_parse.groupBy(*POLL_KEY, "row_index").agg(
            regexp_replace(text, r"\r\z", "").alias("text")
        )
    )

    with_placeholders = records.unionByName(
        lines.select(*POLL_KEY).distinct(), allowMissingColumns=True
    )
    polls = with_placeholders.groupBy(*POLL_KEY).agg(
        parse_header(F.max(when(is_header, col("text")))).alias("header"),
        (F.max("row_index") + 1).alias("cursor_after"),
    )
    blocks = records.filter(~is_header).select(
        *POLL_KEY, col("row_index").alias("block_start"), array("text").alias("records")
    )
    enriched_blocks = lookup(blocks, polls, POLL_KEY, spread_by="block_start")
    return to_connector_output(
        enriched_blocks.unionByName(polls, allowMissingColumns=True)
    )


def _with_row_index(lines: DataFrame) -> DataFrame:
    """Add the ``row_index`` of each line's record, dropping lines that are not part of a record.

    Each line preserves the in-quotes state, toggles it, or resets it to a value independent of the previous state. The
    state at the start of a line is therefore the value of the last reset, inverted once for each toggle since then.
    """
    line = col("line")
    groups = OrderedGroups(lines, POLL_KEY, _LINE_ORDER)
    quote_transitions = lines.filter(line.isNotNull()).withColumns(
        {
            "opens": has_unclosed_quote(line),
            "stays_open": has_unclosed_quote(concat(lit('"'), line)),
        }
    )
    opens = col("opens")
    stays_open = col("stays_open")
    toggles = col("flips")
    with_toggles = groups.scan(quote_transitions, flips=sum_before(opens & ~stays_open))
    with_last_reset = groups.scan(
        with_toggles,
        anchor=last_before(when(opens == stays_open, opens.cast("long") + toggles)),
    )
    is_continuation = (coalesce("anchor", lit(0)) + toggles) % 2 == 1
    is_record_start = ~is_continuation & ~line.isin("", "\r")
    with_counts = groups.scan(with_last_reset, begun=sum_before(is_record_start))
    return with_counts.filter(is_record_start | is_continuation).withColumn(
        "row_index", col("begun") + is_record_start.cast("long") - 2
    )
