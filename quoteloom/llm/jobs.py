"""Job entry points, each applying one operator to a full table in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, octet_length

from quoteloom.llm import (
    chat,
    decontamination,
    exact_dedup,
    language_id,
    language_model,
    packing,
    sharding,
    simhash,
)
from quoteloom.llm.chat_template import ChatTemplate
from quoteloom.llm.corpus import read_benchmark, read_conversations, read_documents
from quoteloom.llm.decontamination import LeakPolicy
from quoteloom.llm.line_dedup import remove_repeated_runs
from quoteloom.llm.pigeonring import Ring
from quoteloom.llm.token_counts import token_count


def pack_sequences(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: str = "word_bpe_49k.json",
    capacity: int = 4096,
    end_id: int = 1
) -> DataFrame:
    """Pack tokenized documents into as few training sequences as possible. Returns one row per piece."""
    pieces = packing.tokenize_pieces(
        read_documents(spark, data_dir), tokenizer, capacity, end_id
    )
    return packing.pack(packing.with_checksums(pieces), capacity)


def exact_duplicates(
    spark: SparkSession, data_dir: str, *, index_dir: str | None = None
) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates.

    If ``index_dir`` is set, also deduplicate against all previous runs that used that index.
    """
    index = exact_dedup.DigestIndex(spark, index_dir)
    return exact_dedup.find_exact_duplicates(
        read_documents(spark, data_dir), index
    ).drop("row")


def predict_languages(
    spark: SparkSession,
    data_dir: str,
    *,
    sample_rows: int = 2000,
    min_margin: float = language_id.MIN_MARGIN
) -> DataFrame:
    """Predict each document's language. One third of the documents are held out from training for evaluation."""
    docs = read_documents(spark, data_dir)
    held_out = _is_held_out(folds=3)
    dictionaries = language_id.learn_dictionaries(docs.filter(~held_out), sample_rows)
    language = language_id.detect_language(spark, dictionaries, min_margin)
    return docs.select(
        "doc_id", held_out.alias("held_out"), language.alias("language")
    ).select(
        "doc_id",
        "held_out",
        col("language.lang").alias("lang_pred"),
        col("language.margin").alias("score"),
        "language.rejected",
    )


def assign_shards(
    spark: SparkSession,
    data_dir: str,
    *,
    shards: int = 16,
    output_dir: str | None = None
) -> DataFrame:
    """Partition the documents into shards of roughly equal byte size and return the manifest.

    If ``output_dir`` is set, the shards are also written there. ``grown_shard`` is always null: adding a shard moves
    every boundary, so the new assignment is not known in advance.
    """
    sharded = sharding.shard_documents(read_documents(spark, data_dir), shards)
    if output_dir:
        sharded = sharding.write_shards(sharded, output_dir)
    return sharded.select(
        "doc_id",
        sharding.document_size().alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def remove_repeated_lines(
    spark: SparkSession, data_dir: str, *, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """Remove from each document any runs of lines that occur earlier in the corpus."""
    return remove_repeated_runs(read_documents(spark, data_dir), min_lines, min_words)


def near_duplicates(
    spark: SparkSession, data_dir: str, *, shingle_words: int = 3, ring: Ring = Ring()
) -> DataFrame:
    """Return each document's SimHash and the smallest id among its near-duplicates."""
    return simhash.find_near_duplicates(
        read_documents(spark, data_dir), shingle_words, ring
    ).drop("row")


def format_chats(
    spark: SparkSession, data_dir: str, *, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render conversations as training text, with a loss mask over the assistant's messages."""
    return chat.format_conversations(read_conversations(spark, data_dir), template)


def score_documents(
    spark: SparkSession, data_dir: str, *, order: int = 3, model_dir: str | None = None
) -> DataFrame:
    """Score each document with a Kneser-Ney model trained on the corpus, holding out one fifth from training."""
    docs = read_documents(spark, data_dir)
    held_out = _is_held_out(folds=5)
    model = language_model.train(docs.filter(~held_out), order, model_dir)
    scores = language_model.score_text(spark, model)
    return docs.select(
        "doc_id", held_out.alias("held_out"), scores.alias("scores")
    ).select(
        "doc_id",
        "held_out",
        "scores.n_tokens",
        "scores.n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "scores.base_score",
        "scores.score",
        "scores.perplexity",
    )


def count_tokens(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: str = "piece_bpe_32k.model",
    limit: int = 4096
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those with more tokens than ``limit``."""
    docs = read_documents(spark, data_dir)
    counts = docs.select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        token_count(docs, tokenizer).alias("n_tokens"),
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def find_benchmark_leaks(
    spark: SparkSession, data_dir: str, *, policy: LeakPolicy = LeakPolicy()
) -> DataFrame:
    """Flag whether each document contains a benchmark test item."""
    return decontamination.flag_leaks(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir), policy
    )


def _is_held_out(folds: int) -> Column:
    """Flag about one in ``folds`` documents as held out by hashing doc_id. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(1)
