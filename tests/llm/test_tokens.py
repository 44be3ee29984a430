"""Tests for tokenization, token counts and packing, using the upstream tokenizer libraries as references."""

import json
import random
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quoteloom.llm import jobs
from quoteloom.llm.corpus import read_documents
from quoteloom.llm.packing import assemble_sequences, pack, tokenize_pieces
from quoteloom.llm.packing_plan import (
    build_knapsack_table,
    lower_bound,
    plan_sequences,
    round_solution,
)
from quoteloom.llm.token_counts import (
    build_length_table,
    find_heavy_hitters,
    token_count,
)
from quoteloom.llm.tokenization import BroadcastTokenizer, load_encoder
from quoteloom.llm.words import hash_strings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    tokenizer_path,
    collect_sorted_tuples,
)

WORDS, BYTES, PIECES = TOKENIZERS = (
    "word_bpe_49k.json",
    "byte_bpe_50k.json",
    "piece_bpe_32k.model",
)
FRAGMENTS = [*"  \n\t\r.,!'(▁aBJsé1 ̸̌=漢", "'ll", "The", "<|endoftext|>", "<s>"]


@cache
def library(name: str):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=str(tokenizer_path(name))).encode
    tokenizer = Tokenizer.from_file(str(tokenizer_path(name)))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def encoder(name: str):
    return load_encoder(tokenizer_path(name).suffix, tokenizer_path(name).read_bytes())


def pack_token_ids(token_ids: list[int]) -> bytes:
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def expected_pieces(rows: list[tuple], capacity: int) -> list[tuple]:
    pieces = []
    for doc_id, text in rows:
        token_ids = [*library(WORDS)(text or ""), 1]
        for start in range(0, len(token_ids), capacity):
            piece_token_ids = token_ids[start : start + capacity]
            pieces.append(
                (
                    doc_id,
                    start // capacity,
                    start,
                    len(piece_token_ids),
                    pack_token_ids(piece_token_ids),
                )
            )
    return pieces


def validate_and_count_sequences(packed_df, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_sorted_tuples(packed_df, "sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(max_examples=1500, deadline=None, derandomize=True)
@given(
    text=st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join)
    | st.text()
    | st.sampled_from(EDGE_CASE_TEXTS[1:])
)
def test_pre_tokenization_preserves_token_ids(name, text):
    assert encoder(name).ids(text.encode()) == pack_token_ids(library(name)(text))


def test_european_letter_encoding_matches_reference_tokenizer():
    text = " ".join(
        f"{letter} a{letter}{letter},"
        for letter in map(chr, range(0x530))
        if letter.isalpha()
    )
    for word in text.split():
        assert encoder(WORDS).ids(word.encode()) == pack_token_ids(
            library(WORDS)(word)
        ), word


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding():
    modified_config = json.loads(tokenizer_path(WORDS).read_text()) | {
        "normalizer": None
    }
    config_bytes = json.dumps(modified_config).encode()
    text = "Keep THE case, please"
    assert load_encoder(".json", config_bytes).ids(text.encode()) == pack_token_ids(
        Tokenizer.from_buffer(config_bytes).encode(text).ids
    )


@pytest.mark.parametrize(
    ("name", "slots"), [(PIECES, 2**16), (PIECES, 8), (WORDS, 2**16), (BYTES, 2**16)]
)
def test_token_counts_match_reference_tokenizer(spark, name, slots):
    rows = make_edge_case_rows()
    docs_df = documents(spark, rows)
    counts_df = docs_df.withColumn(
        "tokens", token_count(docs_df, name, table_slots=slots)
    )
    assert collect_sorted_tuples(counts_df, "doc_id", "tokens") == sort_rows(
        (doc_id, len(library(name)(text or ""))) for doc_id, text in rows
    )


def test_length_table_contains_only_frequent_words(spark):
    docs_df = documents(
        spark, [(doc_id, f"the the the unbelievably w{doc_id}") for doc_id in range(50)]
    )
    table = build_length_table(docs_df, BroadcastTokenizer(spark, PIECES), slots=4096)
    lengths = table.look_up(hash_strings([b"the", b"unbelievably", b"unseen"]))
    assert lengths.tolist() == [1, len(library(PIECES)("unbelievably")), 0]


def test_length_table_covers_every_document_despite_many_duplicates(spark):
    text_expr = (
        "IF(id % 2000 = 0, repeat(concat('word', id, ' '), 500), 'a copy') AS text"
    )
    docs_df = spark.range(100_000, numPartitions=5).selectExpr(text_expr)
    words = [f"word{doc_id}" for doc_id in range(0, 100_000, 2000)]
    table = build_length_table(docs_df, BroadcastTokenizer(spark, PIECES), slots=2**20)
    lengths = table.look_up(hash_strings([word.encode() for word in words]))
    assert lengths.tolist() == [len(library(PIECES)(word)) for word in words]


def test_empty_corpus_has_no_token_counts(spark):
    docs_df = documents(spark, [(1, "text")]).limit(0)
    assert docs_df.select(token_count(docs_df, PIECES)).collect() == []


@given(
    st.lists(st.lists(st.sampled_from(b"a a a a b b c d e f g h i".split()))),
    st.integers(1, 4),
)
def test_heavy_hitters_summary_has_bounded_size_and_error(texts, max_entries):
    summary = find_heavy_hitters(texts, max_entries)
    exact_counts = Counter(word for words in texts for word in words)
    assert len(summary) <= max_entries
    assert all(
        0 <= count - summary[word] <= exact_counts.total() / (max_entries + 1)
        for word, count in exact_counts.items()
    )


def test_counts_sample_tokens_without_shuffle(spark, small_dir, capsys):
    counts_df = jobs.count_tokens(spark, small_dir)
    counts_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    texts = dict(
        collect_sorted_tuples(read_documents(spark, small_dir), "doc_id", "text")
    )
    for row in counts_df.collect():
        num_tokens = len(library(PIECES)(texts[row.doc_id]))
        assert row[1:] == (
            len(texts.pop(row.doc_id).encode()),
            num_tokens,
            num_tokens > 4096,
        )
    assert not texts


@given(st.lists(st.floats(0.01, 1) | st.just(-np.inf), min_size=1, max_size=24))
def test_knapsack_table_is_optimal(prices):
    prices, best_values = [-np.inf, *prices], [0.0]
    for capacity in range(1, len(prices)):
        best_values.append(
            max(
                best_values[-1],
                *(
                    prices[length] + best_values[capacity - length]
                    for length in range(1, capacity + 1)
                ),
            )
        )
    assert build_knapsack_table(np.array(prices)) == pytest.approx(best_values)


@settings(deadline=None, max_examples=40, derandomize=True)
@given(
    st.dictionaries(
        st.integers(1, 50), st.integers(1, 30) | st.integers(1, 10**11), max_size=8
    )
)
def test_packing_plan_matches_length_histogram(histogram):
    plan = plan_sequences(histogram, 50)
    packed_counts = Counter()
    for configuration, num_sequences in plan.items():
        assert sum(configuration) <= 50 and num_sequences > 0
        for length in configuration:
            packed_counts[length] += num_sequences
    assert packed_counts == histogram


def test_linear_program_beats_best_fit_decreasing_on_its_worst_case():
    """Check the classic worst case, where greedy packing uses 11/9 of the optimal number of sequences."""
    histogram = {510: 6_000_000, 270: 6_000_000, 260: 6_000_000, 230: 12_000_000}
    assert round_solution({}, histogram, 1000).total() == 11_000_000
    assert plan_sequences(histogram, 1000).total() <= 9_000_000 * 1.005


def test_packing_is_near_optimal_for_realistic_histogram():
    rng = random.Random(0)
    histogram = Counter(
        min(1024, int(rng.lognormvariate(5.2, 0.9)) + 1) for _ in range(50_000)
    )
    assert (
        plan_sequences(histogram, 1024).total() <= lower_bound(histogram, 1024) * 1.001
    )


def test_packed_sequences_round_trip_every_document(spark):
    capacity = 64
    boundary_rows = [(1, "a " * 63), (2, "a " * 64), (3, "a " * 127)]
    rows = [
        *make_edge_case_rows(),
        *boundary_rows,
        *((doc_id, generate_text(7, 9)) for doc_id in range(10, 400)),
    ]
    packed_df = pack(tokenize_pieces(documents(spark, rows), WORDS, capacity), capacity)
    validate_and_count_sequences(packed_df, capacity)
    recovered = [
        (
            entry.doc_id,
            entry.piece,
            entry.piece * capacity,
            entry.length,
            bytes(row.ids[4 * entry.offset :][: 4 * entry.length]),
        )
        for row in assemble_sequences(packed_df).collect()
        for entry in row.pieces
    ]
    assert sort_rows(recovered) == sort_rows(expected_pieces(rows, capacity))


def test_sample_packing_preserves_pieces_and_is_near_optimal(spark, sample_dir):
    pieces = expected_pieces(
        collect_sorted_tuples(read_documents(spark, sample_dir), "doc_id", "text"), 4096
    )
    packed_df = jobs.pack_sequences(spark, sample_dir)
    actual = collect_sorted_tuples(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    )
    assert actual == sort_rows((*piece[:4], zlib.crc32(piece[4])) for piece in pieces)
    assert (
        validate_and_count_sequences(packed_df, 4096)
        <= lower_bound(Counter(piece[3] for piece in pieces), 4096) + 1
    )


def test_pack_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack(spark.createDataFrame([(11,)], "length long"), capacity=10)
