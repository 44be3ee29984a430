"""Near-duplicate document detection using SimHash (Charikar, 2002).

Documents are first grouped by fingerprint. ``pigeonring`` then finds edges between similar distinct fingerprints,
and the connected components of that graph form the duplicate clusters.
"""

from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lower, lpad
from xxhash import xxh64_intdigest

from quoteloom.llm.pigeonring import Ring, find_spanning_edges
from quoteloom.llm.rows import join_groups, row_key, drop_by_row_key
from quoteloom.llm.workers import make_text_udf
from quoteloom.operators.graph import connected_components
from quoteloom.storage.scratch import materialize, materialize_counting

SHINGLE_SEED = 42


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Compute the signed 64-bit SimHash of a text: the bits set in more than half of its shingle hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than ``shingle_words`` words
    is treated as a single shingle, and a text with no words returns 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, ring: Ring = Ring()
) -> DataFrame:
    """Cluster documents transitively, linking fingerprints within a Hamming distance of ``ring.max_distance``.

    Returns one row per input row: doc_id, fingerprint (16 hex digits), component_id (the cluster's smallest id, nulls
    last), kept (whether this is that document) and the ``row`` key. Null, empty and blank texts have fingerprint 0
    and are clustered like any other text. Identical rows all receive the same flag.
    """
    simhash_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: [simhash(t, shingle_words) for t in texts],
        "bigint",
    )
    fingerprints, row_count = materialize_counting(
        docs.select(row_key(), simhash_udf("text").alias("fingerprint"))
    )
    vertices = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("row").alias("first"), count("*").alias("group_size")
        )
    )
    labels = connected_components(find_spanning_edges(vertices, ring)).toDF(
        "fingerprint", "component"
    )
    members = materialize(
        vertices.join(labels, "fingerprint", "left").withColumn(
            "component", coalesce("component", "fingerprint")
        )
    )
    components = materialize(
        members.groupBy("component").agg(
            F.min("first").alias("keeper"), F.sum("group_size").alias("group_size")
        )
    )
    canonical_keys = join_groups(
        members.withColumnRenamed("group_size", "copies"),
        components,
        "component",
        row_count,
    )
    canonical_keys = materialize(
        canonical_keys.select(
            "fingerprint", "keeper", col("copies").alias("group_size")
        )
    )
    return join_groups(fingerprints, canonical_keys, "fingerprint", row_count).select(
        "row.doc_id",
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        col("keeper.doc_id").alias("component_id"),
        (col("row") == col("keeper")).alias("kept"),
        "row",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, ring: Ring = Ring()
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, preserving all columns.

    The duplicate keys are materialized first so that Spark knows their size and can avoid shuffling the text when
    there are few of them.
    """
    duplicates = find_near_duplicates(docs, shingle_words, ring).filter(~col("kept"))
    return drop_by_row_key(docs, materialize(duplicates.select("row")))
