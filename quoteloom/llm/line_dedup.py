"""Deduplicate repeated runs of lines across a corpus using winnowing (Schleimer et al., 2003).

1. Fingerprint each window of ``min_lines`` lines by its minimum line hash. Identical windows select the same line,
   so duplicate runs of that length are guaranteed to share a fingerprint. Shorter windows with at least
   ``min_words`` words are fingerprinted separately.
2. Join positions on their fingerprint and drop those whose fingerprint is unique.
3. Expand each remaining position into the windows that selected it. Identical windows are matched against their
   earliest occurrence rather than pairwise.
4. Remove the later occurrences. Their overlapping windows together cover each repeated run in full.
"""

from collections.abc import Iterator
from itertools import accumulate, groupby

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    inline,
    least,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
)

from quoteloom.llm.rows import join_groups, row_key
from quoteloom.llm.tiling import window_hashes
from quoteloom.llm.words import hash_strings
from quoteloom.llm.workers import map_rows, make_text_udf, to_utf8_bytes
from quoteloom.storage.scratch import materialize, materialize_counting

_POSITIONS_TYPE = (
    "array<struct<fingerprint: bigint, hashes: array<bigint>, lines: array<int>>>"
)
_CLEANED_SCHEMA = (
    "doc_id bigint, text string, n_lines bigint, removed_lines bigint, "
    "removed_runs array<struct<first_line: int, last_line: int>>"
)


def remove_repeated_runs(
    docs: DataFrame, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """Remove all but the first occurrence of each run of at least ``min_lines`` lines or ``min_words`` words.

    Occurrences are ordered by document id, then by starting line. Lines are split on line feeds and compared with
    surrounding whitespace stripped. Blank lines neither count towards a run nor break it, and are removed if they
    fall inside one. Words are split on Unicode whitespace.

    Returns one row per input row: doc_id, the cleaned text, n_lines (before removal), removed_lines, and removed_runs
    with 0-based line numbers. Null text stays null; null and empty texts have zero lines. Duplicate input rows are
    treated as the same document, so they are not deduplicated against each other.
    """
    if min_lines < 1 or min_words < 1:
        raise ValueError("min_lines and min_words must be at least 1")
    window = struct("first_line", "last_line")
    duplicates = (
        find_repeated_windows(docs, min_lines, min_words)
        .groupBy("row")
        .agg(collect_set(window).alias("windows"))
    )
    texts = docs.select(
        row_key(), when(col("text").isNotNull(), to_utf8_bytes()).alias("text")
    )
    return map_rows(
        texts.join(duplicates, "row", "left").select("row.doc_id", "text", "windows"),
        _remove_window_lines,
        _CLEANED_SCHEMA,
    )


def find_repeated_windows(docs: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """Return the ``row``, ``first_line`` and ``last_line`` of each window that duplicates an earlier one."""

    def fingerprint_texts(texts: list[bytes]) -> list[list[tuple]]:
        return [
            winnow(text, min_lines)
            + fingerprint_short_windows(text, min_lines, min_words)
            for text in texts
        ]

    fingerprint_udf = make_text_udf(
        docs.sparkSession, fingerprint_texts, _POSITIONS_TYPE
    )
    positions = docs.select(row_key(), inline(fingerprint_udf("text")))
    window_size = least(size("hashes"), lit(min_lines))
    windows = transform(
        sequence(lit(0), size("hashes") - window_size),
        lambda start: struct(
            F.slice("hashes", start + 1, window_size).alias("content"),
            col("lines")[start].alias("first_line"),
            col("lines")[start + window_size - 1].alias("last_line"),
        ),
    )
    candidates = _filter_duplicate_keys(positions, "fingerprint").select(
        "row", inline(windows)
    )
    location = struct("row", "first_line")
    matched = _filter_duplicate_keys(
        candidates, "content", F.min(location).alias("earliest")
    )
    return matched.filter(location != col("earliest")).select(
        "row", "first_line", "last_line"
    )


def winnow(text: bytes, window_size: int) -> list[tuple[int, list[int], list[int]]]:
    """Return each fingerprint of a text with the line hashes and line numbers of the windows that selected it."""
    lines = _non_blank_lines(text)
    line_numbers = list(lines)
    hashes = hash_strings(list(lines.values())).view(np.int64).tolist()

    def find_min_hash_index(start: int) -> int:
        return hashes.index(min(hashes[start : start + window_size]), start)

    positions = []
    for min_index, starts in groupby(
        range(len(hashes) - window_size + 1), find_min_hash_index
    ):
        starts = list(starts)
        span = slice(starts[0], starts[-1] + window_size)
        positions.append((hashes[min_index], hashes[span], line_numbers[span]))
    return positions


def fingerprint_short_windows(
    text: bytes, min_lines: int, min_words: int
) -> list[tuple[int, list[int], list[int]]]:
    """Return (fingerprint, line hashes, line numbers) per window under ``min_lines`` with at least ``min_words`` words."""
    lines = _non_blank_lines(text)
    line_hashes = hash_strings(list(lines.values()))
    line_numbers = list(lines)
    hashes = line_hashes.view(np.int64).tolist()
    cumulative_words = [
        0,
        *accumulate(
            len(line.decode().split(maxsplit=min_words)) for line in lines.values()
        ),
    ]
    # Add the window size so that a single-line window does not collide with the same line's winnowing fingerprint.
    return [
        (
            fingerprint,
            hashes[start : start + window_size],
            line_numbers[start : start + window_size],
        )
        for window_size in range(1, min(min_lines, len(lines) + 1))
        for start, fingerprint in enumerate(
            (window_hashes(line_hashes, window_size) + window_size)
            .view(np.int64)
            .tolist()
        )
        if cumulative_words[start + window_size] - cumulative_words[start] >= min_words
    ]


def _non_blank_lines(text: bytes) -> dict[int, bytes]:
    return {
        line_number: line
        for line_number, line in enumerate(map(bytes.strip, text.split(b"\n")))
        if line
    }


def _filter_duplicate_keys(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Return the rows whose ``key`` occurs more than once, joined with their group's aggregates."""
    df, row_count = materialize_counting(df)
    groups = df.groupBy(key).agg(count("*").alias("group_size"), *aggregates)
    return join_groups(
        df, materialize(groups.filter(col("group_size") > 1)), key, row_count
    )


def _remove_window_lines(rows: list[tuple]) -> Iterator[tuple]:
    for doc_id, text, windows in rows:
        lines = text.split(b"\n") if text else []
        runs: list[tuple[int, int]] = []
        for first, last in sorted(
            (window["first_line"], window["last_line"]) for window in windows or ()
        ):
            if runs and first <= runs[-1][1] + 1:
                runs[-1] = runs[-1][0], max(runs[-1][1], last)
            else:
                runs.append((first, last))
        removed_lines = {
            line_number
            for first, last in runs
            for line_number in range(first, last + 1)
        }
        if removed_lines:
            text = b"\n".join(
                line
                for line_number, line in enumerate(lines)
                if line_number not in removed_lines
            )
        yield doc_id, text, len(lines), len(removed_lines), runs
