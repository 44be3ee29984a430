"""Tests for the corpus pipeline and invariants shared by all corpus jobs."""

import pytest

import corpus_pipeline
from quoteloom.catalog import get_area_jobs
from quoteloom.llm.corpus import read_documents
from quoteloom.llm.rows import join_groups, with_salted_row_number
from quoteloom.storage.scratch import materialize
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    collect_sorted_tuples,
)

OTHER_SYLLABLES = "schw eng ü pfz ocht"


def write_corpus(
    spark, corpus_dir, doc_rows: list[tuple], benchmark_rows: list[tuple]
) -> str:
    documents(spark, doc_rows).write.parquet(f"{corpus_dir}/documents.parquet")
    spark.createDataFrame(benchmark_rows, "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    turns_df = spark.createDataFrame(
        [], "conv_id long, turn long, role string, text string"
    )
    turns_df.write.parquet(f"{corpus_dir}/conversations.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), [], [])


@pytest.mark.parametrize("job", [*get_area_jobs("llm").values(), corpus_pipeline.run])
def test_empty_input_returns_empty_result_without_cross_join(
    spark, empty_corpus, job, capsys
):
    result_df = job(spark, empty_corpus)
    result_df.explain()
    plan = capsys.readouterr().out
    assert not any(
        operator in plan
        for operator in (
            "CartesianProduct",
            "BroadcastNestedLoopJoin",
            "BatchEvalPython",
        )
    )
    assert result_df.collect() == []


def test_each_stage_drops_targeted_rows_and_keeps_clean_documents(spark, tmp_path):
    clean_rows = [
        (
            (n, generate_text(n, 2000), "aa")
            if n % 2
            else (n, generate_text(n, 2000, OTHER_SYLLABLES), "bb")
        )
        for n in range(20)
    ]
    benchmark_text = generate_text(99, 30)
    bad_row_by_stage = {
        "language_id": (101, "12 34 56", "aa"),
        "exact_dedup": (102, clean_rows[1][1], None),
        "simhash_near_dedup": (103, clean_rows[3][1].title(), "aa"),
        "benchmark_decontamination": (
            104,
            f"{generate_text(50, 100)} {benchmark_text}",
            "aa",
        ),
    }
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        [*clean_rows, *bad_row_by_stage.values(), *make_edge_case_rows()],
        [(1, benchmark_text)],
    )
    docs_df = read_documents(spark, corpus_dir)
    expected_columns = docs_df.columns
    expected_ids = {row[0] for row in [*clean_rows, *bad_row_by_stage.values()]}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == expected_columns
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        expected_ids -= set(bad_row_by_stage.get(name, ())[:1])
        assert {
            doc_id
            for (doc_id,) in collect_sorted_tuples(
                docs_df.filter("doc_id < 1000"), "doc_id"
            )
        } == expected_ids
    # These edge-case rows remain: one copy of the duplicate, the other text with its ID, and both texts with null IDs.
    duplicate_id = make_edge_case_rows()[-4][0]
    assert (
        docs_df.filter(
            f"piece = 0 AND (doc_id IS NULL OR doc_id = {duplicate_id})"
        ).count()
        == 4
    )


def test_group_join_and_salted_row_number_handle_skewed_and_regular_keys(spark):
    members_df = spark.range(900).selectExpr(
        "id", "IF(id % 3 = 0, -1, id % 200) AS kind"
    )
    groups_df = members_df.groupBy("kind").count().toDF("kind", "group_size")
    joined_df = join_groups(members_df, groups_df, "kind", 900)
    assert collect_sorted_tuples(
        joined_df, "id", "group_size"
    ) == collect_sorted_tuples(members_df.join(groups_df, "kind"), "id", "group_size")
    expected_row_numbers = {
        (key, row_number)
        for key, size in groups_df.collect()
        for row_number in range(size)
    }
    assert (
        set(
            collect_sorted_tuples(
                with_salted_row_number(members_df, "kind", ["id"], "place"),
                "kind",
                "place",
            )
        )
        == expected_row_numbers
    )
