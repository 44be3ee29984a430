"""Best-fit packing of whole documents into as few training sequences as possible.

Only the histogram of piece lengths (at most ``capacity`` rows) is collected to the driver, where it is used to build
a plan (see ``packing_plan``). Each piece is then assigned a slot in the plan by its rank among pieces of equal length.
"""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    expr,
    lit,
    sort_array,
    struct,
    transform,
)

from quoteloom.llm.packing_plan import Configuration, plan_sequences
from quoteloom.llm.rows import with_salted_row_number
from quoteloom.llm.tokenization import ID_BYTES, BroadcastTokenizer
from quoteloom.llm.workers import map_rows, to_utf8_bytes
from quoteloom.storage.scratch import materialize

_SLOT_FIELDS = (
    "length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
)


def tokenize_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into pieces only if it exceeds ``capacity``.

    Returns doc_id, piece (0-based), start (token offset within the document), length, and ``ids`` as
    little-endian 32-bit integers. Null or empty text produces one piece containing only ``end_id``. Every row is
    tokenized, including duplicates and rows with a null id.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer_file)
    end_token = end_id.to_bytes(ID_BYTES, "little")

    def tokenize_rows(rows: list[tuple]) -> Iterator[tuple]:
        encoder = tokenizer.encoder()
        for doc_id, text in rows:
            ids = encoder.ids(text) + end_token
            for piece_index, start in enumerate(
                range(0, len(ids) // ID_BYTES, capacity)
            ):
                piece = ids[start * ID_BYTES : (start + capacity) * ID_BYTES]
                yield doc_id, piece_index, start, len(piece) // ID_BYTES, piece

    texts = docs.select("doc_id", to_utf8_bytes().alias("text"))
    return map_rows(
        texts,
        tokenize_rows,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Replace ``ids`` with ``ids_crc32``, producing a manifest that a loader can verify its tokenization against."""
    return pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add each piece's ``sequence_id`` and its ``offset`` within that sequence. Both are 0-based and leave no gaps.

    ``pieces`` must have a ``length`` from 1 to ``capacity``. Other columns are passed through, so drop ``ids``
    first if only the assignment is needed. Duplicate pieces are assigned distinct positions.
    """
    pieces = materialize(pieces.select("length", struct("*").alias("piece")))
    histogram = dict(pieces.groupBy("length").count().limit(capacity + 1).collect())
    if not all(length in range(1, capacity + 1) for length in histogram):
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    slots = pieces.sparkSession.createDataFrame(
        _build_slot_table(plan_sequences(histogram, capacity))
    )

    ranked = with_salted_row_number(pieces, "length", ["piece"], "rank")
    rank = col("rank")
    join_condition = (
        (ranked["length"] == slots["length"])
        & (rank >= col("first_rank"))
        & (rank < col("end_rank"))
    )
    assigned = ranked.join(broadcast(slots), join_condition).select(
        col("piece")
        .withField(
            "sequence_id", expr("first_sequence + (rank - first_rank) div copies")
        )
        .withField(
            "offset", expr("first_offset + (rank - first_rank) % copies * piece.length")
        )
        .alias("piece")
    )
    return assigned.select("piece.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and the ``pieces`` metadata for an attention mask."""
    layout_cols = ("offset", "length", "doc_id", "piece")
    sorted_pieces = sort_array(collect_list(struct(*layout_cols, "ids")))
    return packed.groupBy("sequence_id").agg(
        aggregate(
            sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("ids"),
        transform(sorted_pieces, lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def _build_slot_table(plan: Counter[Configuration]) -> pa.Table:
    """Build a lookup table with the range of piece ranks assigned to each length of each configuration."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for configuration, num_sequences in sorted(plan.items(), reverse=True):
        offset = 0
        for length, copies in Counter(configuration).items():
            slots.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + num_sequences * copies,
                    copies,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += num_sequences * copies
            offset += length * copies
        sequence_id += num_sequences
    return pa.Table.from_struct_array(
        pa.array(slots, pa.struct(dict.fromkeys(_SLOT_FIELDS, pa.int64())))
    )
