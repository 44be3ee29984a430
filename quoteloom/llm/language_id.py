"""Compression-based language identification.

Each language has a zstandard raw-content dictionary built from its most common words. A text is compressed with
every dictionary and assigned the language with the smallest output. The prediction is rejected if the margin over
the runner-up is too small.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import regex
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    create_map,
    desc,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from quoteloom.llm.words import tokenize_words
from quoteloom.llm.workers import WorkerState, map_rows, make_text_udf, to_utf8_bytes

UNDETERMINED = "und"
MIN_MARGIN = 0.01
MAX_LANGUAGES = 256

# Compress in blocks; otherwise a long text would soon match against itself instead of the dictionary.
_BLOCK_BYTES = 2048
# zstandard stores a short block uncompressed, regardless of the dictionary, unless part of it compresses well.
_PADDING = b" " * 32
# The quick level matches greedily, which can be imprecise on short texts. Ambiguous cases also try the thorough level.
_QUICK_LEVEL, _THOROUGH_LEVEL = 5, 13
_AMBIGUOUS_MARGIN = 0.05
# Scripts without spaces produce very long words, so dictionary words are split into fragments.
_FRAGMENT_BYTES = 24
_LETTER = regex.compile(r"\p{L}")


def learn_dictionaries(
    labelled: DataFrame, sample_rows: int = 2000, max_words: int = 32_000
) -> dict[str, bytes]:
    """Build dictionary content for each ``lang`` from its top ``max_words`` words by document frequency.

    About ``sample_rows`` rows per language are sampled by hash. Duplicates count once. Rows with a null ``lang``
    or no words are ignored.
    """
    labelled = labelled.filter(col("lang").isNotNull())
    lang_counts = labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not lang_counts:
        return {}
    lang_row_count = create_map(*(lit(value) for row in lang_counts for value in row))[
        col("lang")
    ]
    sampled_docs = labelled.filter(
        pmod(xxhash64("doc_id", "text"), lang_row_count) < sample_rows
    )
    distinct_texts = sampled_docs.select(
        "lang", to_utf8_bytes().alias("text")
    ).distinct()

    partial_counts = map_rows(
        distinct_texts, _count_fragments, "lang string, word binary, uses bigint"
    )
    word_counts = partial_counts.groupBy("lang", "word").agg(
        F.sum("uses").alias("uses")
    )
    rank = row_number().over(
        Window.partitionBy("lang").orderBy(desc("uses"), xxhash64("word"))
    )
    top_words = word_counts.withColumn("rank", rank).filter(col("rank") <= max_words)
    # Matches near the end of a dictionary are the cheapest to encode, so the most common words go last.
    sorted_words = sort_array(collect_list(struct("rank", "word")), asc=False)["word"]
    contents = top_words.groupBy("lang").agg(sorted_words).toArrow()
    return {
        lang.as_py(): _join_words(fragments.as_py())
        for lang, fragments in zip(*contents.columns)
    }


def detect_language(
    spark: SparkSession,
    dictionaries: Mapping[str, bytes],
    min_margin: float = MIN_MARGIN,
) -> Column:
    """Return a struct column with the language prediction, based only on the ``text`` column.

    * ``lang``: the language that compresses the text best, with ties broken alphabetically.
    * ``margin``: the size reduction relative to the runner-up, from 0 to 1. It is 1 if there is no runner-up.
    * ``rejected``: whether the margin is below ``min_margin``.

    Null texts and texts with no letters are ``und`` and rejected. If there are no dictionaries, all other texts
    are ``und`` but not rejected.
    """
    compressors = WorkerState(spark, _Compressors, dict(dictionaries))

    def classify_batch(texts: list[bytes]) -> list[tuple[str, float, bool]]:
        return [_classify_text(text, compressors.value, min_margin) for text in texts]

    return make_text_udf(
        spark, classify_batch, "struct<lang: string, margin: double, rejected: boolean>"
    )("text")


def drop_unidentified(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Drop documents whose language prediction is rejected, preserving all columns."""
    return docs.filter(
        ~detect_language(docs.sparkSession, dictionaries, min_margin)["rejected"]
    )


def _count_fragments(rows: list[tuple]) -> Iterator[tuple]:
    counts_by_lang: dict[str, Counter] = {}
    for lang, text in rows:
        counts_by_lang.setdefault(lang, Counter()).update(set(tokenize_words(text)))
    for lang, counts in counts_by_lang.items():
        for word, count in counts.items():
            for start in range(0, len(word), _FRAGMENT_BYTES):
                yield lang, word[start : start + _FRAGMENT_BYTES], count


def _join_words(words: list[bytes]) -> bytes:
    return b" ".join([b"", *words, b""])


class _Compressors(dict):
    """Lazily initialized cache of per-language compressors, keyed by compression level."""

    def __init__(self, dictionaries: dict[str, bytes]) -> None:
        self.dictionaries = dictionaries

    def __missing__(self, level: int) -> dict[str, zstandard.ZstdCompressor]:
        self[level] = {
            lang: _build_compressor(content, level)
            for lang, content in self.dictionaries.items()
        }
        return self[level]


def _build_compressor(content: bytes, level: int) -> zstandard.ZstdCompressor:
    """Build a dictionary compressor with the smallest possible frame header."""
    parameters = zstandard.ZstdCompressionParameters.from_level(
        level,
        source_size=_BLOCK_BYTES,
        dict_size=len(content),
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _classify_text(
    text: bytes, compressors: _Compressors, min_margin: float
) -> tuple[str, float, bool]:
    if not _LETTER.search(text.decode()):
        return UNDETERMINED, 0.0, True
    if not compressors.dictionaries:
        return UNDETERMINED, 0.0, False
    normalized = _join_words(tokenize_words(text))
    blocks = [
        normalized[start : start + _BLOCK_BYTES] + _PADDING
        for start in range(0, len(normalized), _BLOCK_BYTES)
    ]
    margin, lang = _select_best_language(blocks, compressors[_QUICK_LEVEL])
    if margin < max(_AMBIGUOUS_MARGIN, min_margin):
        margin, lang = max(
            (margin, lang), _select_best_language(blocks, compressors[_THOROUGH_LEVEL])
        )
    return lang, margin, margin < min_margin


def _select_best_language(
    blocks: list[bytes], compressors: dict[str, zstandard.ZstdCompressor]
) -> tuple[float, str]:
    (best_size, lang), *others = sorted(
        (sum(map(len, map(compressor.compress, blocks))), lang)
        for lang, compressor in compressors.items()
    )
    return (1 - best_size / others[0][0] if others else 1.0), lang
