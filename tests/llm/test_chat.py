"""Tests for chat formatting. All conversation turns are synthetic."""

import hashlib
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit

from quoteloom.llm import jobs
from quoteloom.llm.chat import format_conversations, summarize_formatted_conversations
from quoteloom.llm.chat_template import ChatSyntaxError, ChatTemplate, Turn
from quoteloom.llm.corpus import read_conversations
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
)

TEMPLATES = [
    ChatTemplate(),
    ChatTemplate("<|im_start|>", "\n", "<|im_end|>"),
    ChatTemplate("aba", "bb", "##", "~"),
]
FRAGMENTS = [
    *"\\~#ab :\n<😀",
    "### ",
    ": ",
    "</turn>",
    "</tu",
    "<|im_start|>",
    "<|im_end|>",
]
CONTENT = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)
SCHEMA = "conv_id long, turn long, role string, text string"
DIGEST_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")


def expected_digests(rows: list[tuple]) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    digests = []
    for conv_id, turns in conversations.items():
        turns_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        turns_sha256, loss_sha256 = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (turns_text, loss_text)
        )
        digests.append((conv_id, len(turns), turns_sha256, len(loss_text), loss_sha256))
    return sort_rows(digests)


@pytest.mark.parametrize("template", TEMPLATES)
@settings(max_examples=500, deadline=None, derandomize=True)
@given(turns=st.lists(st.builds(Turn, CONTENT, CONTENT), max_size=3))
def test_render_and_parse_round_trip(template, turns):
    rendered = [template.render(turn) for turn in turns]
    assert template.parse("".join(map("".join, rendered))) == turns
    assert [template.unescape(turn.body) for turn in rendered] == [
        turn.text for turn in turns
    ]


def test_escapes_only_reserved_sequences():
    assert (
        "".join(ChatTemplate().render(Turn("user", "a: <b> ##")))
        == "### user: a: <b> ##</turn>\n"
    )
    assert (
        ChatTemplate().render(Turn("user", r"\### x: </turn> ok")).body
        == r"\\\### x: \</turn> ok"
    )


@pytest.mark.parametrize(
    "text",
    ["me: a</turn>\n", "### me: a", "### me: ### b: c</turn>\n", "### me</turn>\n"],
)
def test_parser_rejects_invalid_syntax(text):
    with pytest.raises(ChatSyntaxError):
        ChatTemplate().parse(text)


def test_rejects_ambiguous_template():
    with pytest.raises(ValueError, match="contain another"):
        ChatTemplate(opening="<turn>", separator=">")


def test_loss_mask_covers_only_assistant_text(spark):
    turns_df = spark.createDataFrame(
        [(1, 1, "assistant", "😀 yes"), (1, 0, "user", "hi")], SCHEMA
    )
    (row,) = format_conversations(turns_df).collect()
    assert row.text == "### user: hi</turn>\n### assistant: 😀 yes</turn>\n"
    assert [row.text[start:end] for start, end in row.loss_spans] == ["😀 yes"]


def test_edge_case_rows_and_large_conversation_round_trip(spark):
    roles = ("user", "assistant")
    rows = [
        *(
            (1, turn, roles[turn % 2], text)
            for turn, text in enumerate(
                [*EDGE_CASE_TEXTS, *FRAGMENTS, generate_text(1, 100_000)]
            )
        ),
        *((2, turn, roles[turn % 2], f"turn {turn}") for turn in range(-300, 1500)),
        *((3, None, "assistant", f"unnumbered {index}") for index in range(200)),
        (3, 0, "user", "b"),
        (3, 0, "user", "b"),
        (3, 0, None, "a"),
        (None, 0, "assistant", None),
    ]
    turns_df = spark.createDataFrame(rows, SCHEMA).withColumns(
        dict.fromkeys(["block", "part"], lit("mine"))
    )
    formatted_df = format_conversations(turns_df, part_chars=2000)
    assert (
        formatted_df.filter("conv_id > 1").agg(F.max(length("text"))).first()[0] < 2100
    )
    assert collect_sorted_tuples(
        summarize_formatted_conversations(formatted_df), *DIGEST_COLUMNS
    ) == expected_digests(rows)


def test_whole_flag_is_set_only_for_unsplit_conversations(spark):
    turns_by_conv_id = {
        1: [0, 1],
        2: [0, 1, 2],
        3: [0, 4],
        4: [0, None],
        5: [-4, 0],
        6: [0],
        None: [0, 9],
    }
    rows = [
        (conv_id, turn, "assistant", "ok")
        for conv_id, turns in turns_by_conv_id.items()
        for turn in turns
    ]
    formatted_df = format_conversations(
        spark.createDataFrame(rows, SCHEMA), block_turns=4, part_chars=40
    )
    assert collect_sorted_tuples(formatted_df.filter("whole"), "conv_id") == [
        (1,),
        (6,),
    ]
    assert collect_sorted_tuples(
        summarize_formatted_conversations(formatted_df.repartition(5)), *DIGEST_COLUMNS
    ) == expected_digests(rows)


def test_sample_conversations_round_trip(spark, sample_dir):
    rows = collect_sorted_tuples(
        read_conversations(spark, sample_dir), "conv_id", "turn", "role", "text"
    )
    assert collect_sorted_tuples(
        summarize_formatted_conversations(jobs.format_chats(spark, sample_dir)),
        *DIGEST_COLUMNS,
    ) == expected_digests(rows)
