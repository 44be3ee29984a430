import math
import re
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from quoteloom.llm import jobs
from quoteloom.llm.hash_arrays import HashTable, shard_spans, write_shard
from quoteloom.llm.language_model import (
    FALLBACK_DISCOUNTS,
    NgramModel,
    estimate_discounts,
    score_text,
    train,
)
from tests.llm.corpora import documents, make_edge_case_rows, generate_text

BEGIN, END = "<begin mark>", "<end mark>"


def tokenize(text: str | None) -> list[str]:
    return [
        *re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        ),
        END,
    ]


class ReferenceKneserNeyModel:
    """Interpolated modified Kneser-Ney over tuples of words."""

    def __init__(self, texts: list[str | None], order: int) -> None:
        self.order = order
        self.occurrences = Counter(token for text in texts for token in tokenize(text))
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.grams(text))
        }
        for level in range(order - 1, 0, -1):
            self.counts[level] = Counter(ngram[1:] for ngram in self.counts[level + 1])
        self.followers = defaultdict(Counter)
        self.discounts = {}
        for level, counts in self.counts.items():
            counts_of_counts = Counter(counts.values())
            self.discounts[level] = [
                0,
                *estimate_discounts(
                    *(counts_of_counts[count] for count in (1, 2, 3, 4))
                ),
            ]
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][count] += 1
        self.chance = cache(self.chance)

    def grams(self, text: str | None) -> list[tuple]:
        padded = [BEGIN] * (self.order - 1) + tokenize(text)
        return [
            tuple(padded[start : start + self.order])
            for start in range(len(padded) - self.order + 1)
        ]

    def chance(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.occurrences) + 1)
        counts_of_counts = self.followers.get(ngram[:-1])
        discounts = self.discounts[len(ngram)]
        if not counts_of_counts:
            return self.chance(ngram[1:])
        ngram_count = self.counts[len(ngram)][ngram]
        context_count = sum(
            count * num_types for count, num_types in counts_of_counts.items()
        )
        backoff_mass = sum(
            discounts[min(count, 3)] * num_types
            for count, num_types in counts_of_counts.items()
        )
        return (
            ngram_count
            - discounts[min(ngram_count, 3)]
            + backoff_mass * self.chance(ngram[1:])
        ) / context_count

    def scores(self, text: str | None) -> tuple:
        counts = [self.occurrences[token] for token in tokenize(text)]
        smoothed_total = self.occurrences.total() + 0.5 * (len(self.occurrences) + 1)
        unigram_score = sum(
            math.log10((count + 0.5) / smoothed_total) for count in counts
        )
        score = sum(math.log10(self.chance(ngram)) for ngram in self.grams(text))
        return (
            len(counts),
            sum(map(bool, counts)),
            unigram_score,
            score,
            10 ** (-score / len(counts)),
        )


def assert_scores_match(
    spark,
    model: NgramModel,
    reference_model: ReferenceKneserNeyModel,
    rows: list[tuple],
    **options,
) -> None:
    scored_rows = (
        documents(spark, rows)
        .select("text", score_text(spark, model, **options))
        .collect()
    )
    assert len(scored_rows) == len(rows)
    for text, scores in scored_rows:
        assert tuple(scores) == pytest.approx(reference_model.scores(text), rel=1e-9)


@pytest.mark.parametrize(
    ("size", "largest"),
    [(1, 5), (255, 2**40), (20_000, 2**40), (20_000, 5), (1_000_000, 40)],
)
def test_hash_table_returns_stored_rows_and_zeros_for_missing_hashes(
    spark, tmp_path, size, largest
):
    rng = np.random.default_rng(size)
    hashes, missing_hashes = np.sort(
        rng.integers(2**64, size=(2, size), dtype=np.uint64)
    )
    rows = rng.integers(1, largest, size=(size, 2), dtype=np.uint64)
    spans = dict(shard_spans(hashes, 3))
    for shard, span in spans.items():
        write_shard(str(tmp_path), shard, 3, hashes[span], rows[span])
    lookup = HashTable(f"file:{tmp_path}", 2, 3, list(spans)).lookup(spark)
    assert (lookup(hashes[::-1]) == rows[::-1]).all()
    assert not lookup(
        np.append(missing_hashes, np.array([0, 2**64 - 1], np.uint64))
    ).any()


def test_estimates_discounts_from_counts_of_counts():
    assert estimate_discounts(100, 50, 20, 10) == pytest.approx([0.5, 1.4, 2.0])
    assert (
        estimate_discounts(100, 0, 20, 10)
        == estimate_discounts(100, 1, 500, 1)
        == FALLBACK_DISCOUNTS
    )


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceKneserNeyModel(
        [generate_text(seed, 200, "a b c") for seed in range(20)], 3
    )
    for context in [(BEGIN, BEGIN), ("a", "b"), ("unseen", "a"), ("a", "unseen")]:
        assert sum(
            model.chance((*context, token)) for token in [*model.occurrences, "unseen"]
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_reference_model(spark, order):
    training_rows = [
        *make_edge_case_rows(),
        *(
            (seed, generate_text(seed % 40, 60) + " the end" * 20)
            for seed in range(100)
        ),
    ]
    unseen_rows = [(500, generate_text(500, 300)), (501, "entirely new words")]
    model = train(documents(spark, training_rows), order)
    assert_scores_match(
        spark,
        model,
        ReferenceKneserNeyModel([text for _, text in training_rows], order),
        training_rows + unseen_rows,
    )


def test_saved_model_is_loaded_copied_to_executors_and_not_overwritten(spark, tmp_path):
    rows = [(seed, generate_text(seed, 50)) for seed in range(20)]
    model_dir = str(tmp_path / "model")
    train(documents(spark, rows), 3, model_dir)
    reference_model = ReferenceKneserNeyModel([text for _, text in rows], 3)
    assert_scores_match(
        spark,
        NgramModel.load(spark, model_dir),
        reference_model,
        rows,
        copy_to_executors=True,
    )
    with pytest.raises(FileExistsError):
        train(documents(spark, rows), 3, model_dir)


def test_model_trained_on_empty_corpus_treats_all_tokens_as_unknown(spark):
    assert_scores_match(
        spark,
        train(documents(spark, [])),
        ReferenceKneserNeyModel([], 2),
        [(1, "a b"), (2, None)],
    )


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    rows = jobs.score_documents(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 1) for row in rows
    )
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    held_out = [row for row in rows if row.held_out]
    assert sum(row.n_known for row in held_out) < sum(row.n_tokens for row in held_out)
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)
