"""Tests that Python workers release objects between the steps of a job."""

import gc

import pytest

from quoteloom.llm.language_id import drop_unidentified
from quoteloom.llm.packing import tokenize_pieces
from quoteloom.llm.workers import map_rows
from tests.llm.corpora import documents, generate_text

STEPS = {
    "Tokenizer": lambda docs_df: tokenize_pieces(docs_df, "word_bpe_49k.json"),
    "ZstdCompressor": lambda docs_df: drop_unidentified(
        docs_df, {"aa": b" kalo mitu resa ", "bb": b" schweng pfzocht "}
    ),
}


@pytest.mark.parametrize("kind", STEPS)
def test_worker_releases_objects_from_previous_step(spark, kind):
    def count_retained_objects(_rows: list[tuple]) -> list[tuple]:
        referents = gc.get_referents(*gc.get_objects())
        return [(sum(type(obj).__name__ == kind for obj in referents),)]

    docs_df = documents(
        spark,
        [(doc_id, generate_text(doc_id, 50)) for doc_id in range(64)],
        partitions=16,
    )
    STEPS[kind](docs_df).collect()
    assert {
        row.held
        for row in map_rows(
            docs_df.select("text"), count_retained_objects, "held int"
        ).collect()
    } == {0}
