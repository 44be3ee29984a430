"""Find near-duplicate master entities with an exact similarity self-join on ticker and name."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    left,
    length,
    levenshtein,
    lit,
    sequence,
    shiftright,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from quoteloom.functions.text import normalize_name

# Ticker patterns shared by more than this many entities are also blocked on name segments.
HOT_PATTERN_THRESHOLD = 32


def find_near_duplicate_entities(
    entities: DataFrame, max_name_distance: int = 2
) -> DataFrame:
    """Return all entity pairs with ticker edit distance 1 and name edit distance at most ``max_name_distance``.

    Two tickers are one edit apart if and only if they match the same pattern 'prefix ? suffix', where the wildcard
    is a character in one and a different character or empty in the other. The pattern is used as the blocking
    key, and each block contains at most one ticker per wildcard value.

    Hot patterns are also blocked on name segments: k edits leave at least one of a name's k + 1 segments intact
    and near its original position (Li et al., "Pass-Join", 2011). Neither filter produces false negatives.
    """
    normalized = entities.select(
        col("canonical_symbol").alias("symbol"),
        col("canonical_name").alias("name"),
        normalize_name("canonical_name").alias("key"),
    ).filter((col("symbol") != "") & (col("key") != ""))
    candidates = (
        normalized.select("*", inline(_ticker_patterns(col("symbol"))))
        .withColumn("sharers", count("*").over(Window.partitionBy("pattern")))
        .filter(col("sharers") > 1)
    )

    def assign_blocks(df: DataFrame, name_blocks: Column, side: str) -> DataFrame:
        blocks = when(col("sharers") > HOT_PATTERN_THRESHOLD, name_blocks).otherwise(
            array(lit(0))
        )
        return df.select(
            "pattern",
            explode(blocks).alias("block"),
            struct("symbol", "name", "key").alias(side),
        )

    name_key = col("key")
    index_side = assign_blocks(
        candidates.filter("covers_character"),
        _index_segments(name_key, max_name_distance),
        "left",
    )
    probe_side = assign_blocks(
        candidates, _probe_segments(name_key, max_name_distance), "right"
    )
    entity_a = least("left", "right")
    entity_b = greatest("left", "right")
    return (
        index_side.join(probe_side, ["pattern", "block"])
        .filter(levenshtein("left.symbol", "right.symbol", 1) == 1)
        .select(
            entity_a["symbol"].alias("symbol_a"),
            entity_b["symbol"].alias("symbol_b"),
            entity_a["name"].alias("name_a"),
            entity_b["name"].alias("name_b"),
            levenshtein("left.key", "right.key", max_name_distance).alias(
                "name_distance"
            ),
        )
        .filter(col("name_distance") >= 0)
        .distinct()
    )


def _ticker_patterns(symbol: Column) -> Column:
    """Hash the prefix and suffix around each insertion point and each character of the ticker."""

    def build_pattern(position: Column) -> Column:
        prefix_length = shiftright(position, 1)
        wildcard_length = position.bitwiseAND(1)
        pattern_hash = xxhash64(
            left(symbol, prefix_length),
            substr(symbol, prefix_length + wildcard_length + 1),
        )
        return struct(
            pattern_hash.alias("pattern"),
            (wildcard_length == 1).alias("covers_character"),
        )

    return transform(sequence(lit(0), length(symbol) * 2), build_pattern)


def _segment_hash(
    name: Column, indexed_length: Column, index: Column, shift: Column, max_edits: int
) -> Column:
    """Hash segment ``index`` of ``name``, using the boundaries for a name of ``indexed_length`` offset by ``shift``."""
    start = (indexed_length * index / (max_edits + 1)).cast("int")
    end = (indexed_length * (index + 1) / (max_edits + 1)).cast("int")
    return xxhash64(indexed_length, index, name.substr(start + shift + 1, end - start))


def _index_segments(name: Column, max_edits: int) -> Column:
    indexes = sequence(lit(0), lit(max_edits))
    return transform(
        indexes,
        lambda index: _segment_hash(name, length(name), index, lit(0), max_edits),
    )


def _probe_segments(name: Column, max_edits: int) -> Column:
    """Hash every substring that could match an intact segment of a name within ``max_edits`` edits.

    The first intact segment is preceded by at most ``index`` edits and followed by the remaining ones.
    """
    probes = [
        [length_diff, index, shift]
        for length_diff in range(-max_edits, max_edits + 1)
        for index in range(max_edits + 1)
        for shift in range(-index, index + 1)
        if abs(length_diff - shift) <= max_edits - index
    ]
    return array_distinct(
        transform(
            lit(probes),
            lambda probe: _segment_hash(
                name, length(name) - probe[0], probe[1], probe[2], max_edits
            ),
        )
    )
