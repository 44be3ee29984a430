import random
import re
from itertools import combinations

import pytest
import xxhash

from quoteloom.llm import jobs
from quoteloom.llm.corpus import read_documents
from quoteloom.llm.pigeonring import Ring, find_spanning_edges
from quoteloom.llm.simhash import drop_near_duplicates, find_near_duplicates
from tests.llm.corpora import (
    by_id,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    collect_sorted_tuples,
)


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: frozenset(component) for node, component in components.items()}


def find_near_duplicate_pairs(fingerprints, max_distance: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_simhash_clusters(rows: list[tuple]) -> list[tuple]:
    doc_fingerprints = sorted(
        ((doc_id, reference_simhash(text)) for doc_id, text in rows), key=by_id
    )
    fingerprints = [fingerprint for _, fingerprint in doc_fingerprints]
    components = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 3)
    )
    min_id_by_component = {}
    return sort_rows(
        [
            (
                doc_id,
                f"{fingerprint:016x}",
                min_id_by_component.setdefault(components[fingerprint], doc_id),
            )
            for doc_id, fingerprint in doc_fingerprints
        ]
    )


@pytest.mark.parametrize(
    "ring", [Ring(), Ring(key_chain=7), Ring(segments=4, key_chain=1)]
)
def test_every_three_bit_difference_passes_key_and_chain_filters(ring):
    key_masks = ring.key_masks()
    chain_masks = {
        length: masks.tolist() for length, masks in ring.chain_masks().items()
    }
    for bits in combinations(range(64), 3):
        difference = sum(1 << bit for bit in bits)
        assert any(
            all(
                (difference & masks[start]).bit_count() <= ring.budget(length)
                for length, masks in chain_masks.items()
            )
            for start, mask in key_masks
            if not difference & mask
        )


@pytest.mark.parametrize(
    "ring",
    [
        Ring(),
        Ring(max_bucket=40),
        Ring(max_distance=5, key_chain=3),
        Ring(max_distance=0),
    ],
)
def test_spanning_edges_match_brute_force_components_with_skewed_buckets(spark, ring):
    rng = random.Random(1)

    def flip_random_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for step in range(200):
        chain.append(flip_random_bits(chain[-1], 3 if step % 20 else 4))
    dense_cluster = [flip_random_bits(centre, rng.randint(3, 5)) for _ in range(700)]
    fingerprints = {
        value - 2**63
        for value in [
            *chain,
            *dense_cluster,
            *(flip_random_bits(value, 3) for value in dense_cluster[:200]),
        ]
    }
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = collect_sorted_tuples(
        find_spanning_edges(fingerprints_df, ring), "src", "dst"
    )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, ring.max_distance)
    )


def test_edge_cases_and_large_cluster_match_brute_force(spark):
    rows = [
        *make_edge_case_rows(),
        *(
            (doc_id, f"{generate_text(1, 400)} tail{doc_id % 60}")
            for doc_id in range(180)
        ),
    ]
    result_df = find_near_duplicates(documents(spark, rows))
    assert collect_sorted_tuples(
        result_df, "doc_id", "fingerprint", "component_id"
    ) == reference_simhash_clusters(rows)


def test_sample_matches_brute_force(spark, small_dir):
    rows = collect_sorted_tuples(read_documents(spark, small_dir), "doc_id", "text")
    assert collect_sorted_tuples(
        jobs.near_duplicates(spark, small_dir), "doc_id", "fingerprint", "component_id"
    ) == reference_simhash_clusters(rows)


def test_deduplication_keeps_smallest_id_per_cluster(spark):
    text = generate_text(1, 3000)
    rows = [
        (None, text),
        (7, text.upper()),
        (3, text + " more"),
        (7, generate_text(2, 50)),
        (8, None),
        (9, ""),
    ]
    docs_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == [
        (3, text + " more"),
        (7, generate_text(2, 50)),
        (8, None),
    ]
