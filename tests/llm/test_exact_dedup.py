import hashlib
import re
from collections import defaultdict

import pytest

from quoteloom.catalog import load_sql_definitions
from quoteloom.llm import jobs
from quoteloom.llm.corpus import read_documents
from quoteloom.llm.exact_dedup import (
    DigestIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
    text_digest,
)
from quoteloom.llm.rows import row_key
from tests.llm.corpora import (
    by_id,
    documents,
    sort_rows,
    make_edge_case_rows,
    run_corpus_sql,
    collect_sorted_tuples,
)
from tests.support.tables import assert_same_rows


def reference_exact_dedup(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[
            hashlib.sha256(
                re.sub(r"[\x20\x09-\x0D]", "", text or "").encode()
            ).hexdigest()
        ].append((doc_id, text))
    results = []
    for digest, members in groups.items():
        canonical = min(members, key=lambda row: (-len(row[1] or ""), by_id(row)))
        results += [
            (member[0], canonical[0], len(members), member == canonical, digest)
            for member in members
        ]
    return sort_rows(results)


def test_matches_reference_on_edge_cases_ties_and_skewed_text(spark):
    ties = [
        (5, "a b"),
        (4, "a\tb"),
        (3, "ab"),
        (None, "ab "),
        (6, "A b"),
        (8, "😀 c"),
        (7, "😀c"),
    ]
    rows = [
        *make_edge_case_rows(),
        *ties,
        *((doc_id, "hot text" + " " * (doc_id % 3)) for doc_id in range(10, 300)),
    ]
    result_df = find_exact_duplicates(documents(spark, rows), DigestIndex(spark))
    assert collect_sorted_tuples(
        result_df, "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    ) == reference_exact_dedup(rows)


def test_sample_matches_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(
        sample_dir, load_sql_definitions(["llm"])["exact_duplicates"]
    )
    assert_same_rows(jobs.exact_duplicates(spark, sample_dir), expected)


def test_index_persists_after_table_drop_and_inserts_are_idempotent(spark, tmp_path):
    index_dir = str(tmp_path / "it's an index")
    first_batch = [(1, "old"), (2, "o l d")]
    second_batch = [(3, "o  l  d"), (4, "new"), (4, "new"), (5, "new")]
    assert collect_sorted_tuples(
        drop_exact_duplicates(
            documents(spark, first_batch), DigestIndex(spark, index_dir, buckets=3)
        ),
        "doc_id",
    ) == [(2,)]
    for table in spark.catalog.listTables(pattern="digest_index_*"):
        spark.sql(f"DROP TABLE {table.name}")

    for _ in range(2):
        index = DigestIndex(spark, index_dir, buckets=50)
        docs_df = documents(spark, second_batch)
        deduped_df = drop_exact_duplicates(docs_df, index)
        assert (index.buckets, index.read().count()) == (3, 2)
        assert deduped_df.columns == docs_df.columns and collect_sorted_tuples(
            deduped_df, "doc_id", "digest"
        ) == [(4, "mine")]


@pytest.mark.parametrize("buckets", [2, 5])
def test_index_compaction_preserves_entries_and_writes_one_file_per_bucket(
    spark, tmp_path, buckets
):
    index = DigestIndex(spark, buckets=2)
    for start in (0, 50):
        docs_df = spark.range(start, start + 100).selectExpr(
            "id AS doc_id", "CAST(id AS string) AS text"
        )
        index.add(
            docs_df.select(
                text_digest(docs_df["text"]).alias("digest"), row_key().alias("keeper")
            )
        )
    compacted = index.compacted(str(tmp_path / "compacted"), buckets)
    assert len(list(tmp_path.rglob("*.parquet"))) == buckets
    assert index.read().count() == 150 and sorted(compacted.read().collect()) == sorted(
        index.read().collect()
    )


def test_bucketed_join_avoids_index_shuffle_and_python_udfs(spark, capsys):
    index = DigestIndex(spark, buckets=4)
    result_df = find_exact_duplicates(documents(spark, [(1, "a"), (2, "b")]), index)
    index.unseen(
        spark.range(9).selectExpr("CAST(CAST(id AS string) AS binary) AS digest")
    ).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_deduplication_keeps_one_canonical_row_per_group(spark):
    rows = [
        *make_edge_case_rows(),
        *[(7, "hot")] * 200,
        (8, "hot"),
        (8, "hot"),
        (9, "alone"),
    ]
    canonical_keys = {
        (doc_id, digest)
        for doc_id, _, _, is_canonical, digest in reference_exact_dedup(rows)
        if is_canonical
    }
    deduped_df = drop_exact_duplicates(documents(spark, rows), DigestIndex(spark))
    assert collect_sorted_tuples(deduped_df, "doc_id") == sort_rows(
        [(doc_id,) for doc_id, _ in canonical_keys]
    )


def test_deduplication_shuffles_text_once(spark, plain_shuffles, small_dir, capsys):
    drop_exact_duplicates(
        read_documents(spark, small_dir), DigestIndex(spark)
    ).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("Exchange hashpartitioning(row#") == 2
        and "hashpartitioning(cast(" not in plan
    )
