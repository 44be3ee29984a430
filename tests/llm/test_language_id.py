import pytest
from pyspark.sql.functions import col

from quoteloom.llm import jobs
from quoteloom.llm.corpus import read_documents
from quoteloom.llm.language_id import (
    drop_unidentified,
    detect_language,
    learn_dictionaries,
)
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    collect_sorted_tuples,
)

SYLLABLES = {
    "aa": "ka lo mi tu re sa",
    "bb": "schw eng ü pfz ocht",
    "cc": "жа ну ше ди кро",
}


@pytest.fixture(scope="module")
def dictionaries(spark):
    rows = [
        (doc_id, generate_text(doc_id, 80, SYLLABLES[lang]), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 20)
    ]
    return learn_dictionaries(
        documents(spark, [*rows, (None, None, "dd"), (99, "no label", None)])
    )


def collect_language_predictions(spark, rows, dictionaries) -> dict:
    predictions_df = documents(spark, rows).select(
        "doc_id", detect_language(spark, dictionaries).alias("language")
    )
    return dict(predictions_df.collect())


def test_held_out_accuracy(spark, large_dir):
    predictions_df = jobs.predict_languages(spark, large_dir).join(
        read_documents(spark, large_dir), "doc_id"
    )
    accuracy, rejection_rate, min_score, max_score = (
        predictions_df.filter(col("held_out") & col("text").rlike(r"\p{L}"))
        .selectExpr(
            "avg(int(lang = lang_pred))",
            "avg(int(rejected))",
            "min(score)",
            "max(score)",
        )
        .first()
    )
    assert (
        accuracy > 0.99 and rejection_rate < 0.005 and 0 <= min_score <= max_score <= 1
    )


def test_detection_ignores_case_and_punctuation_and_uses_full_text(spark, dictionaries):
    uppercase_text = generate_text(100, 30, SYLLABLES["cc"]).upper().replace(" ", "!! ")
    mixed_language_text = (
        generate_text(101, 1000, SYLLABLES["aa"])
        + " "
        + generate_text(102, 5000, SYLLABLES["bb"])
    )
    predictions = collect_language_predictions(
        spark, [(1, uppercase_text, "aa"), (2, mixed_language_text, "aa")], dictionaries
    )
    assert dictionaries.keys() == SYLLABLES.keys()
    assert [
        (predictions[doc_id].lang, predictions[doc_id].rejected) for doc_id in (1, 2)
    ] == [("cc", False), ("bb", False)]


def test_texts_without_letters_are_undetermined_and_low_margin_predictions_are_rejected(
    spark, dictionaries
):
    predictions = collect_language_predictions(
        spark, [(1, None), (2, ""), (3, "12 + 3"), (4, "ξψω ζθπ φχδ")], dictionaries
    )
    assert [tuple(predictions[doc_id]) for doc_id in (1, 2, 3)] == [
        ("und", 0.0, True)
    ] * 3
    assert tuple(predictions[4]) == ("aa", 0.0, True)


def test_text_with_letters_is_not_rejected_with_fewer_than_two_languages(
    spark, dictionaries
):
    assert learn_dictionaries(documents(spark, [(1, "unlabelled")])) == {}
    assert tuple(collect_language_predictions(spark, [(1, "abc")], {})[1]) == (
        "und",
        0.0,
        False,
    )
    assert tuple(
        collect_language_predictions(spark, [(1, "abc")], {"aa": dictionaries["aa"]})[1]
    ) == ("aa", 1.0, False)


def test_drop_unidentified_preserves_columns_and_identified_rows(spark, dictionaries):
    docs_df = documents(spark, make_edge_case_rows())
    identified_df = drop_unidentified(docs_df, dictionaries)
    assert identified_df.columns == docs_df.columns
    assert {doc_id for doc_id, _ in make_edge_case_rows()[-6:]} <= {
        doc_id for (doc_id,) in collect_sorted_tuples(identified_df, "doc_id")
    }
    assert identified_df.filter("text IS NULL OR trim(text) = ''").isEmpty()
