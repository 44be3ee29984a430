import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from quoteloom.llm import jobs
from quoteloom.llm.corpus import read_documents
from quoteloom.llm.line_dedup import remove_repeated_runs, winnow
from tests.llm.corpora import (
    by_id,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    collect_sorted_tuples,
)


def reference_line_dedup(
    rows: list[tuple], min_lines: int, min_words: int = 50
) -> list[tuple]:
    """Deduplicate runs of lines by brute force, checking every sliding window in document order."""
    seen_windows, cleaned = set(), {}
    for doc_id, text in sorted(set(rows), key=by_id):
        lines, removed_indices = (text or "").split("\n"), set()
        nonblank_lines = [
            (index, line)
            for index, raw_line in enumerate(lines)
            if (line := raw_line.strip(" \t\r\x0b\x0c"))
        ]
        for width in range(1, min_lines + 1):
            for start in range(len(nonblank_lines) - width + 1):
                line_indices, window = zip(*nonblank_lines[start : start + width])
                if window in seen_windows and (
                    width == min_lines or len(" ".join(window).split()) >= min_words
                ):
                    removed_indices.update(range(line_indices[0], line_indices[-1] + 1))
                seen_windows.add(window)
        deduped_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
        cleaned[doc_id, text] = (doc_id, text and deduped_text, len(removed_indices))
    return sort_rows(cleaned[row] for row in rows)


@given(
    st.lists(st.sampled_from([b"a", b"b", b"c", b"d"]), max_size=30), st.integers(1, 5)
)
def test_winnow_covers_each_window_once_with_its_minimum_hash(lines, window_size):
    starts = []
    for fingerprint, hashes, line_indices in winnow(b"\n".join(lines), window_size):
        for start in range(len(hashes) - window_size + 1):
            assert min(hashes[start : start + window_size]) == fingerprint
            starts.append(line_indices[start])
    assert starts == list(range(len(lines) - window_size + 1))


def test_removes_entire_repeated_run_and_keeps_first_occurrence(spark):
    rows = [
        (2, "own\n a \nb\n\nc\nd\r\ne\nalso own"),
        (1, "a\nb\nc\nd\ne"),
        (3, "a\nb\nother\nd\ne"),
        (4, "p\nq\nr\nbetween\np\nq\nr"),
        (5, "b\nc\nd"),
        (6, None),
    ]
    actual = {
        row.doc_id: row[1:]
        for row in remove_repeated_runs(documents(spark, rows)).collect()
    }
    assert actual == {
        1: ("a\nb\nc\nd\ne", 5, 0, []),
        2: ("own\nalso own", 8, 6, [(1, 6)]),
        3: ("a\nb\nother\nd\ne", 5, 0, []),
        4: ("p\nq\nr\nbetween", 7, 3, [(4, 6)]),
        5: ("", 3, 3, [(0, 2)]),
        6: (None, 0, 0, []),
    }


def test_removes_one_or_two_line_duplicates_that_meet_min_words(spark):
    one_line = generate_text(1, 51)
    two_lines = f"{generate_text(2, 25)}\n\n{generate_text(3, 26)}"
    at_threshold = generate_text(4, 50).replace(" ", "\N{NO-BREAK SPACE}")
    below_threshold = generate_text(5, 49)
    original_text = (
        f"title\n{one_line}\ncaption\n{two_lines}\n{at_threshold}\n{below_threshold}"
    )
    cases = {
        1: (original_text, original_text, []),
        2: (one_line, "", [(0, 0)]),
        3: (f"before\n{two_lines}\nafter", "before\nafter", [(1, 3)]),
        4: (f"title\n{one_line}\nown", "own", [(0, 1)]),
        5: (f"own\n{one_line}\ncaption", "own", [(1, 2)]),
        6: (at_threshold, "", [(0, 0)]),
        7: (below_threshold, below_threshold, []),
        8: (
            f"{generate_text(6, 51)}\n{generate_text(6, 51)}",
            generate_text(6, 51),
            [(1, 1)],
        ),
    }
    deduped_df = remove_repeated_runs(
        documents(spark, [(doc_id, case[0]) for doc_id, case in cases.items()])
    )
    actual = {row.doc_id: (row.text, row.removed_runs) for row in deduped_df.collect()}
    assert actual == {doc_id: case[1:] for doc_id, case in cases.items()}


def test_windows_of_mixed_widths_match_brute_force(spark):
    rng = random.Random(0)
    lines = [generate_text(seed, seed % 8) for seed in range(24)]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randint(0, 20))))
        for doc_id in range(150)
    ]
    deduped_df = remove_repeated_runs(documents(spark, rows), min_lines=4, min_words=7)
    assert collect_sorted_tuples(
        deduped_df, "doc_id", "text", "removed_lines"
    ) == reference_line_dedup(rows, 4, 7)


@pytest.mark.parametrize("min_lines", [1, 3, 6])
def test_random_and_edge_case_documents_match_brute_force(spark, min_lines):
    rng = random.Random(min_lines)
    lines = ["hot", "hot", "hot", " hot", "", "a", "b", "c", "d", "é"]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randint(0, 40))))
        for doc_id in range(150)
    ]
    rows += [
        *make_edge_case_rows(),
        rows[0],
        rows[100],
        (None, rows[1][1]),
        (500, "same\n" * 20_000),
    ]
    deduped_df = remove_repeated_runs(documents(spark, rows), min_lines)
    assert collect_sorted_tuples(
        deduped_df, "doc_id", "text", "removed_lines"
    ) == reference_line_dedup(rows, min_lines)


def test_sample_matches_brute_force(spark, sample_dir):
    rows = collect_sorted_tuples(read_documents(spark, sample_dir), "doc_id", "text")
    deduped_df = jobs.remove_repeated_lines(spark, sample_dir)
    assert collect_sorted_tuples(
        deduped_df, "doc_id", "text", "removed_lines"
    ) == reference_line_dedup(rows, 3)
