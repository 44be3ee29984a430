"""Small test corpora. All texts are synthetic."""

import os
import random
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "document",
    "digest",
    "fingerprint",
    "key",
    "tie",
    "size",
    "range",
    "length",
    "kept",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "x",
    "two words",
    "  Padded,  twice  ",
    "1234 5678 !!",
    "no break wide\x85next\x1cfile\x00nul",
    "ΣΟΦΟΣ İstanbul STRAẞE J̌ é ́ ﬁne",
    "漢字だけの文章、空白なし。",
    "emoji 👩‍👩‍👧 end",
    "It's <|endoftext|> <|ENDOFTEXT|> <s> </s> <unk> a▁b ▁",
    "He said: \"WE'LL go (now), won't we?!\" ...yes;no,x.y",
]


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi tu re sa no vi pe du"
) -> str:
    """Generate ``num_words`` words of one to four random syllables each."""
    rng = random.Random(seed)
    syllable_choices = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_choices, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_edge_case_rows(first_id: int = 1000) -> list[tuple[int | None, str | None]]:
    """Build rows with edge-case texts, a very long text, a duplicate row, an ID with two texts, and two null IDs."""
    texts = [*EDGE_CASE_TEXTS, generate_text(1001, 200_000), generate_text(1002, 30)]
    rows = list(enumerate(texts, first_id))
    return [
        *rows,
        rows[-1],
        (rows[-1][0], generate_text(1003, 30)),
        (None, generate_text(1004, 30)),
        (None, generate_text(1005, 30)),
    ]


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Build a DataFrame of (doc_id, text) or (doc_id, text, lang) rows, with extra columns to test name collisions."""
    fields = {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}
    table = pa.Table.from_pylist(
        [dict(zip(fields, row)) for row in rows], pa.schema(fields)
    )
    conflicting_columns = dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("mine"))
    return (
        spark.createDataFrame(table)
        .repartition(partitions)
        .withColumns(conflicting_columns)
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples in a deterministic order."""
    return sort_rows(tuple(row) for row in df.select(*columns).collect())


def sort_rows(rows) -> list:
    return sorted(rows, key=repr)


def by_id(row: tuple) -> tuple:
    """Return a sort key that orders rows by ascending ID, nulls last."""
    return row[0] is None, row[0] or 0


def tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def run_corpus_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(sql).to_arrow_table()
