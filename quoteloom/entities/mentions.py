"""Find mentions of known assets in news headlines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    concat,
    explode,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    sort_array,
)

from quoteloom.tables import NEWS

_WORD_CHARACTER = r"[\p{L}\p{N}]"
_NON_WORD_CHARACTER = r"[^\p{L}\p{N}]"
_TOKEN = rf"{_WORD_CHARACTER}++|{_NON_WORD_CHARACTER}"


def find_mentions(coins: DataFrame, known_symbols: DataFrame) -> DataFrame:
    """Return one row per article and known symbol where a variant appears as a whole word in the headline.

    A matching variant's first token is always a headline token. Using it as the join key leaves few
    candidates for the regex check, even with a large variant list.
    """
    variants = (
        known_symbols.select("symbol", explode("variants").alias("written"))
        .select("symbol", lower("written").alias("variant"))
        .filter(col("variant") != "")
    )
    variants_by_token = variants.select(
        "*",
        regexp_extract("variant", _TOKEN, 0).alias("token"),
        _whole_word_pattern(col("variant")).alias("pattern"),
    )
    headlines = coins.filter(col("source") == NEWS).select(
        "external_id",
        lower("name").alias("headline"),
        col("last_updated").alias("published_at"),
    )
    tokens = array_distinct(regexp_extract_all("headline", lit(_TOKEN), 0))
    return (
        headlines.withColumn("token", explode(tokens))
        .join(variants_by_token, "token")
        .filter(regexp_like("headline", "pattern"))
        .groupBy("external_id", "symbol")
        .agg(
            sort_array(collect_set("variant")).alias("matched_variants"),
            F.max("published_at").alias("published_at"),
        )
    )


def _whole_word_pattern(literal: Column) -> Column:
    """Build a regex that matches ``literal`` when it is not adjacent to a letter or digit."""
    escaped = regexp_replace(literal, r"\p{Punct}", r"\\$0")
    return concat(
        lit(rf"(?:\A|{_NON_WORD_CHARACTER})"), escaped, lit(rf"(?!{_WORD_CHARACTER})")
    )
