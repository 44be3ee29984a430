"""Ratcliff/Obershelp ("gestalt") string matching as a Spark expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    flatten,
    lit,
    position,
    sequence,
    struct,
    substr,
    transform,
    when,
)


def count_matching_characters(left: Column, right: Column) -> Column:
    """Count matching characters by finding the longest common substring and repeating on both sides of it.

    Ties are broken by earliest position in ``left``, then in ``right``, so argument order matters.
    The similarity score is twice this count divided by the combined length of the strings.
    """
    # Each iteration that makes progress matches at least one character of ``left``, so its length is an upper bound.
    unmatched = aggregate(
        sequence(lit(0), F.length(left)),
        array(_substring_pair(left, right)),
        lambda pairs, _: flatten(transform(pairs, _split_at_longest_match)),
    )
    return F.length(left) - F.length(array_join(unmatched["left"], ""))


def _substring_pair(left: Column, right: Column) -> Column:
    return struct(left.alias("left"), right.alias("right"))


def _longest_common_substring(left: Column, right: Column) -> Column:
    """Find the longest match in one pass over ``left``; it can grow by at most one character per end position."""

    def extend_match(best_match: Column, end: Column) -> Column:
        length = F.length(best_match)
        candidate = left.substr(end - length, length + 1)
        return when(right.contains(candidate), candidate).otherwise(best_match)

    return aggregate(sequence(lit(1), F.length(left)), lit(""), extend_match)


def _split_at_longest_match(piece: Column) -> Column:
    """Split a substring pair around its longest match. With no match, clear ``right`` so later iterations skip it."""
    left, right = piece["left"], piece["right"]

    def split_around(match: Column) -> Column:
        left_pos = position(match, left)
        right_pos = position(match, right)
        length = F.length(match)
        before = _substring_pair(
            F.left(left, left_pos - 1), F.left(right, right_pos - 1)
        )
        after = _substring_pair(
            substr(left, left_pos + length), substr(right, right_pos + length)
        )
        return when(length > 0, array(before, after)).otherwise(
            array(_substring_pair(left, lit("")))
        )

    split_pairs = flatten(
        transform(array(_longest_common_substring(left, right)), split_around)
    )
    return when((left == "") | (right == ""), array(piece)).otherwise(split_pairs)
