"""Format conversations as training text with a loss mask, and audit the output by parsing it."""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, chain, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, expr, lit

from quoteloom.llm.chat_template import ChatTemplate, Turn
from quoteloom.llm.workers import map_batches, iter_row_chunks, to_utf8_bytes

_PART_SCHEMA = "conv_id bigint, block bigint, part int, text string, loss_spans array<struct<start: int, end: int>>"
_DIGEST_SCHEMA = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
_ROWS_PER_BATCH = 128


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    block_turns: int = 256,
    part_chars: int = 2**18,
) -> DataFrame:
    """Render ``turns`` (conv_id, turn, role, text) as ``text``, with ``loss_spans`` over ``trained_role`` messages.

    Span offsets are in code points and end-exclusive. A typical conversation produces one row. Very long ones are
    split at turn boundaries: each ``block`` of ``block_turns`` turn numbers is formatted independently, and starts a
    new ``part`` after ``part_chars`` characters. Sort by block (nulls last) and part to reassemble them. ``whole`` is
    true when a row holds the entire conversation.

    A null role or text is treated as empty. Null turn numbers sort last, and ties are broken by role and text.
    Duplicate rows count as separate turns. Rows with a null conv_id form one conversation. Other columns are ignored.
    """
    rows = turns.select(
        "conv_id",
        expr(f"turn div {block_turns:d}").alias("block"),
        "turn",
        *(to_utf8_bytes(name).cast("string").alias(name) for name in ("role", "text")),
    )
    # Signal that other blocks exist by adding a sentinel row of nulls to block 0, where it sorts before the turns.
    sentinels = (
        rows.filter(~col("block").eqNullSafe(0))
        .select("conv_id", lit(0).alias("block"))
        .distinct()
    )
    blocks = rows.unionByName(sentinels, allowMissingColumns=True).repartition(
        "conv_id", "block"
    )

    def render(sorted_rows: Iterator[tuple]) -> Iterator[tuple]:
        sentinel_key = None
        for (conv_id, block, is_sentinel), group in groupby(
            sorted_rows, lambda row: (*row[:2], row[2] is None)
        ):
            if is_sentinel:
                sentinel_key = conv_id, block
                continue
            is_only_block = block == 0 and sentinel_key != (conv_id, block)
            parts = _render_parts(
                (Turn(*turn_row[2:]) for turn_row in group),
                template,
                trained_role,
                part_chars,
            )
            for part_index, (part, next_part) in enumerate(
                pairwise(chain(parts, [None]))
            ):
                yield conv_id, block, part_index, *part, is_only_block and part_index == 0 and next_part is None

    return _map_in_order(
        blocks.sortWithinPartitions(*rows.columns).drop("turn"),
        render,
        f"{_PART_SCHEMA}, whole boolean",
    )


def summarize_formatted_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse and summarize each conversation using only the formatted output.

    Returns conv_id, n_turns, turns_sha256 (of role, line feed, text, line feed for each turn), loss_chars and
    loss_sha256 (of the unescaped text in the loss spans) and formatted_chars.

    ``whole`` conversations are summarized map-side to avoid shuffling their text. Hashing is order-dependent, so the
    parts of a split conversation are streamed sequentially through a single task.
    """

    def digest_map_side(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *key, text, spans, is_whole in rows:
            yield (
                (*key, None, None, _compute_digest([(text, spans)], template))
                if is_whole
                else (*key, text, spans, None)
            )

    def digest_parts(sorted_rows: Iterator[tuple]) -> Iterator[tuple]:
        for (conv_id, digest), parts in groupby(sorted_rows, itemgetter(0, 1)):
            yield conv_id, *(
                digest.values()
                if digest
                else _compute_digest((part[2:] for part in parts), template)
            )

    rows = formatted.select("conv_id", "block", "part", "text", "loss_spans", "whole")
    reduced = _map_in_order(
        rows, digest_map_side, f"{_PART_SCHEMA}, digest struct<{_DIGEST_SCHEMA}>"
    )
    sorted_parts = reduced.repartition("conv_id").sortWithinPartitions(
        "conv_id", asc_nulls_last("block"), "part"
    )
    parts = sorted_parts.select("conv_id", "digest", "text", "loss_spans")
    return _map_in_order(parts, digest_parts, f"conv_id bigint, {_DIGEST_SCHEMA}")


def _map_in_order(
    df: DataFrame, transform: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Apply ``transform`` to each partition as a row iterator, holding only a small batch in memory at a time."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        return batched(
            transform(chain.from_iterable(iter_row_chunks(batches))), _ROWS_PER_BATCH
        )

    return map_batches(df, process_partition, schema)


def _render_parts(
    turns: Iterable[Turn], template: ChatTemplate, trained_role: str, part_chars: int
) -> Iterator[tuple]:
    buffer, spans, length = [], [], 0
    for turn in turns:
        if length >= part_chars:
            yield "".join(buffer), spans
            buffer, spans, length = [], [], 0
        head, body, tail = template.render(turn)
        if turn.role == trained_role:
            spans.append((length + len(head), length + len(head) + len(body)))
        buffer += head, body, tail
        length += len(head) + len(body) + len(tail)
    yield "".join(buffer), spans


def _compute_digest(
    parts: Iterable[tuple], template: ChatTemplate
) -> tuple[int, str, int, str, int]:
    turns_digest = hashlib.sha256()
    loss_digest = hashlib.sha256()
    turn_count = loss_chars = formatted_chars = 0
    for text, spans in parts:
        formatted_chars += len(text)
        for turn in template.parse(text):
            turn_count += 1
            turns_digest.update(f"{turn.role}\n{turn.text}\n".encode())
        for span in spans:
            loss_text = template.unescape(text[span["start"] : span["end"]])
            loss_chars += len(loss_text)
            loss_digest.update(loss_text.encode())
    return (
        turn_count,
        turns_digest.hexdigest(),
        loss_chars,
        loss_digest.hexdigest(),
        formatted_chars,
    )
