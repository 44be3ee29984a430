"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the corpus directory. Its result is materialized
in the shared scratch directory, so losing an executor only requires recomputing tasks in the current stage.
"""

from pyspark.sql import DataFrame, SparkSession

from quoteloom.llm import decontamination, exact_dedup, language_id, packing, simhash
from quoteloom.llm.corpus import read_benchmark, read_documents
from quoteloom.llm.pigeonring import Ring
from quoteloom.storage.scratch import materialize

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language identification on labelled documents and drop texts with no letters or an ambiguous language."""
    return language_id.drop_unidentified(docs, language_id.learn_dictionaries(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the longest document and breaking ties by smallest ID."""
    return exact_dedup.drop_exact_duplicates(docs, exact_dedup.DigestIndex(spark))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each connected component of near-duplicates (SimHash Hamming distance <= 3)."""
    return simhash.drop_near_duplicates(
        docs, shingle_words=3, ring=Ring(max_distance=3)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_leaks(docs, read_benchmark(spark, sf_dir))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into chunks and assign each a sequence, an offset and a checksum of its token IDs."""
    chunks = packing.tokenize_pieces(docs, TOKENIZER, SEQUENCE_TOKENS)
    return packing.pack(packing.with_checksums(chunks), SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_clear_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
