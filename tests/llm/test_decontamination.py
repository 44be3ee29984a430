import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quoteloom.llm import decontamination, jobs
from quoteloom.llm.corpus import read_benchmark, read_documents
from quoteloom.llm.decontamination import LeakPolicy, drop_leaks, find_leaks, flag_leaks
from quoteloom.llm.tiling import greedy_string_tiling
from quoteloom.llm.words import hash_strings, tokenize_words
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    collect_sorted_tuples,
)

ITEM = [f"word{number}" for number in range(20)]
RUNS = st.sampled_from([[b"a"], [b"b"], [b"c"], [b"a", b"b"] * 5])
WORDS = st.lists(RUNS, max_size=12).map(lambda runs: sum(runs, []))


def reference_greedy_tiling(item: list, text: list, min_length: int) -> list[tuple]:
    """Compute greedy string tiling by brute force, repeatedly taking the longest remaining match."""
    item, text, tiles = list(item), list(text), []
    while True:
        longest_match = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                length = next(
                    (n for n, (a, b) in enumerate(zip(item[i:], text[j:])) if a != b),
                    None,
                )
                length = min(len(item) - i, len(text) - j) if length is None else length
                longest_match = (
                    (i, j, length) if length > longest_match[2] else longest_match
                )
        i, j, length = longest_match
        if length < min_length:
            return tiles
        tiles.append(longest_match)
        item[i : i + length], text[j : j + length] = [0] * length, [1] * length


def benchmark(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


@settings(max_examples=300, deadline=None, derandomize=True)
@given(WORDS, WORDS, st.integers(1, 5))
def test_karp_rabin_tiling_matches_brute_force(item, text, min_length):
    assert greedy_string_tiling(
        hash_strings(item), hash_strings(text), min_length
    ) == reference_greedy_tiling(item, text, min_length)


def test_tokenize_words_ignores_case_and_unicode_punctuation():
    assert tokenize_words("“Straße”—NO.1, हिन्दी".encode()) == [
        w.encode() for w in ("strasse", "no", "1", "हिन्दी")
    ]


def test_flags_reordered_and_reformatted_items_but_not_near_misses(spark):
    texts = {
        1: ["before", *ITEM, "after"],
        2: [*ITEM[15:], "and", *ITEM[5:10], *ITEM[:5], "then", *ITEM[10:15]],
        3: [f"{word.upper()}," for word in ITEM],
        4: ITEM[:10],
        5: ITEM[:9],
        6: ITEM[:9] * 5,
        7: ITEM[::-1],
        8: ["filler"] * 300_000 + ITEM,
    }
    rows = [
        *((doc_id, " ".join(words)) for doc_id, words in texts.items()),
        (None, " ".join(ITEM)),
        *make_edge_case_rows(),
    ]
    docs_df = documents(spark, rows)
    benchmark_df = benchmark(
        spark,
        [
            (9, " ".join(ITEM)),
            (7, " ".join(ITEM)),
            (1, None),
            (2, ""),
            (None, "two words"),
        ],
    )

    flagged_df = flag_leaks(docs_df, benchmark_df)
    expected_leaks = [
        (1, 7, 1.0),
        (2, 7, 1.0),
        (3, 7, 1.0),
        (4, 7, 0.5),
        (8, 7, 1.0),
        (None, 7, 1.0),
    ]
    assert flagged_df.count() == len(rows)
    assert (
        collect_sorted_tuples(
            flagged_df.filter("contaminated"), "doc_id", "item_id", "coverage"
        )
        == expected_leaks
    )
    clean_df = drop_leaks(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_tuples(clean_df, "doc_id", "text") == sort_rows(
        [*rows[4:7], *make_edge_case_rows()]
    )


@pytest.mark.parametrize("block_bytes", [2**20, 120])
def test_leaks_match_brute_force_regardless_of_block_size(spark, block_bytes):
    rng = random.Random(3)
    items, texts = (
        [rng.choices("abcd", k=length) for _ in range(n)]
        for length, n in ((12, 15), (30, 40))
    )
    expected = [
        (doc_id, item_id, covered_words / 12, sorted(tiles))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        for tiles in [reference_greedy_tiling(item, text, 4)]
        if (covered_words := sum(tile[2] for tile in tiles)) >= 6
    ]
    docs_df = documents(spark, list(enumerate(map(" ".join, texts))))
    item_rows = list(enumerate(map(" ".join, items)))
    actual = find_leaks(
        docs_df, benchmark(spark, item_rows * 2), LeakPolicy(block_bytes=block_bytes)
    ).collect()
    assert len(expected) > 20
    assert sorted((*row[:3], list(map(tuple, row.tiles))) for row in actual) == expected


def test_multi_block_benchmark_join_finds_same_leaks_without_seed_index(
    spark, monkeypatch
):
    texts = [" ".join([*ITEM[:8], generate_text(seed, 12)]) for seed in range(10)]
    benchmark_df = benchmark(
        spark,
        [
            *enumerate(texts),
            (None, texts[0]),
            (1, texts[2]),
            (20, None),
            (21, "two words"),
        ],
    )
    rows = [
        *enumerate(texts * 3),
        (0, texts[0]),
        (None, texts[1]),
        (40, " ".join(ITEM)),
        *make_edge_case_rows(),
    ]
    docs_df = documents(spark, rows)
    expected = sort_rows(find_leaks(docs_df, benchmark_df).collect())

    monkeypatch.setattr(
        decontamination,
        "SeedIndex",
        lambda *_: pytest.fail("the items left the executors"),
    )
    monkeypatch.setattr(decontamination, "MATCHES_PER_SPLIT", 20, raising=False)
    assert len(expected) > 32
    assert (
        sort_rows(
            find_leaks(docs_df, benchmark_df, LeakPolicy(block_bytes=120)).collect()
        )
        == expected
    )


def test_multi_block_benchmark_without_shared_seeds_drops_no_documents(spark):
    docs_df = documents(spark, [(1, "a b c d e")])
    benchmark_df = benchmark(spark, [(1, " ".join(ITEM))])
    assert drop_leaks(docs_df, benchmark_df, LeakPolicy(block_bytes=10)).count() == 1


def test_empty_benchmark_drops_no_documents(spark):
    assert (
        drop_leaks(documents(spark, [(1, "a b c d e")]), benchmark(spark, [])).count()
        == 1
    )


def test_flags_sample_documents_containing_a_benchmark_item(spark, sample_dir):
    items = [
        b" ".join(tokenize_words(text.encode()))
        for (text,) in collect_sorted_tuples(read_benchmark(spark, sample_dir), "text")
    ]
    rows = collect_sorted_tuples(read_documents(spark, sample_dir), "doc_id", "text")
    texts = {doc_id: b" ".join(tokenize_words(text.encode())) for doc_id, text in rows}
    expected = sort_rows(
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    )
    assert (
        collect_sorted_tuples(
            jobs.find_benchmark_leaks(spark, sample_dir), "doc_id", "contaminated"
        )
        == expected
    )
