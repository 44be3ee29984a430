"""An n-gram language model with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

N-grams are counted in Spark (see ``ngram_counts``). Scoring needs no shuffle: each worker memory-maps the tables and
looks up the n-grams of its own documents. An order-3 model is about as large as its training text, and scoring is fast
as long as it fits in a machine's page cache. Train on a trusted corpus, then score any amount of data.
"""

import json
from dataclasses import asdict, dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from quoteloom.llm.hash_arrays import HashTable, Lookup, hash_rows
from quoteloom.llm.ngram_counts import (
    BEGIN,
    UNKNOWN,
    count_ngrams,
    count_words,
    padded,
    hash_tokens,
)
from quoteloom.llm.workers import make_text_udf
from quoteloom.storage.files import SharedFileSystem
from quoteloom.storage.scratch import new_scratch_path

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small or too uniform to estimate them.
FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]
TEXT_BYTES_PER_SHARD = 8 * 2**20
# A process can memory-map only about 65,000 files.
MAX_FILES = 2**15

_SCORE_BATCH_BYTES = 2 * 2**20
_SCORES_TYPE = "struct<n_tokens: bigint, n_known: bigint, base_score: double, score: double, perplexity: double>"


@dataclass(frozen=True)
class NgramModel:
    """A trained model: vocabulary, per-order count tables and discounts, and corpus totals."""

    tables: list[HashTable]
    discounts: list[list[float]]
    empty_context: list[int]
    tokens: int
    distinct_tokens: int

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "NgramModel":
        fields = json.loads(
            SharedFileSystem(spark, folder).read_text(f"{folder}/model.json")
        )
        return cls(
            **fields | {"tables": [HashTable(**table) for table in fields["tables"]]}
        )


def train(docs: DataFrame, order: int = 3, folder: str | None = None) -> NgramModel:
    """Train a model on the ``text`` column and save it to ``folder``, which must not already exist.

    Null and empty texts contribute only the end token, and duplicate rows are each counted. With no documents, the
    vocabulary contains only the unknown token.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    spark = docs.sparkSession
    folder = folder or new_scratch_path(spark, "ngrams")
    fs = SharedFileSystem(spark, folder)
    folder = fs.absolute(folder)
    fs.create_folder(folder)
    text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    target_shards = max(
        text_bytes // TEXT_BYTES_PER_SHARD, spark.sparkContext.defaultParallelism
    )
    shards = min(target_shards, MAX_FILES // (order + 1))

    word_counts = count_words(docs, folder, shards)
    ngram_counts = count_ngrams(
        docs, word_counts.table.lookup(spark), folder, order, shards
    )
    n1, n2, *n3_plus = ngram_counts[0].spectrum
    model = NgramModel(
        tables=[counts.table for counts in (word_counts, *ngram_counts)],
        discounts=[estimate_discounts(*counts.spectrum[:4]) for counts in ngram_counts],
        empty_context=[ngram_counts[0].total, n1, n2, sum(n3_plus)],
        tokens=word_counts.total,
        distinct_tokens=sum(word_counts.spectrum),
    )
    fs.publish_text(f"{folder}/model.json", json.dumps(asdict(model)))
    return model


def estimate_discounts(*spectrum: int) -> list[float]:
    """Estimate the three discounts from the counts of counts: the number of n-grams with count 1, 2, 3 and 4."""
    if not all(spectrum):
        return FALLBACK_DISCOUNTS
    ratio = spectrum[0] / (spectrum[0] + 2 * spectrum[1])
    discounts = [
        count - (count + 1) * ratio * spectrum[count] / spectrum[count - 1]
        for count in (1, 2, 3)
    ]
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def score_text(
    spark: SparkSession, model: NgramModel, copy_to_executors: bool = False
) -> Column:
    """Return a struct column of scores for the full ``text``. Null and empty texts are scored as a single end token.

    * ``n_tokens`` and ``n_known``: the token count, and how many of those tokens were seen in training.
    * ``score`` and ``perplexity``: the log10 probability and per-token perplexity of the text.
    * ``base_score``: the log10 probability under a baseline unigram model with add-0.5 smoothing.

    If ``copy_to_executors`` is set, workers memory-map local copies even if the model directory is mounted.
    """
    lookups = [table.lookup(spark, copy_to_executors) for table in model.tables]
    return make_text_udf(
        spark,
        lambda texts: _score_batch(texts, model, *lookups),
        _SCORES_TYPE,
        _SCORE_BATCH_BYTES,
    )("text")


def _score_batch(
    texts: list[bytes], model: NgramModel, vocab_lookup: Lookup, *ngram_lookups: Lookup
) -> list[tuple]:
    """Score texts by interpolating each order in turn, from a uniform distribution over the vocabulary plus UNKNOWN.

    The n-gram ending just before a token is its context at the next order, so each table is queried only once.
    """
    tokens, lengths = hash_tokens(texts)
    token_counts, token_ids = vocab_lookup(hash_rows(tokens)).T
    padded_ids = padded(token_ids, lengths, len(ngram_lookups) - 1)
    ends = np.flatnonzero(padded_ids != BEGIN)
    probs = 1 / (model.distinct_tokens + 1)
    contexts = np.array([model.empty_context])
    for order, (lookup, discounts) in enumerate(zip(ngram_lookups, model.discounts), 1):
        ngram_stats = lookup(hash_rows(sliding_window_view(padded_ids, order)))
        probs = _interpolate(
            ngram_stats[ends - order + 1, 0], contexts, discounts, probs
        )
        contexts = ngram_stats.take(ends - order, axis=0)[:, 1:]

    base_probs = (token_counts + 0.5) / (
        model.tokens + 0.5 * (model.distinct_tokens + 1)
    )
    per_token = (
        (token_ids != UNKNOWN).astype(np.int64),
        np.log10(base_probs),
        np.log10(probs),
    )
    n_known, base_scores, scores = (
        np.add.reduceat(values, np.cumsum(lengths) - lengths) for values in per_token
    )
    return list(
        zip(
            *(
                column.tolist()
                for column in (
                    lengths,
                    n_known,
                    base_scores,
                    scores,
                    10 ** (-scores / lengths),
                )
            )
        )
    )


def _interpolate(
    counts: np.ndarray,
    contexts: np.ndarray,
    discounts: list[float],
    lower_probs: np.ndarray | float,
) -> np.ndarray:
    """Interpolate discounted counts with lower-order probabilities. Unseen contexts back off to ``lower_probs``."""
    totals, *spectrum = contexts.T
    discounted = counts - np.array([0, *discounts])[np.minimum(counts, 3)]
    backoff_mass = sum(
        discount * n_types for discount, n_types in zip(discounts, spectrum)
    )
    return np.where(
        totals > 0,
        (discounted + backoff_mass * lower_probs) / np.maximum(totals, 1),
        lower_probs,
    )
