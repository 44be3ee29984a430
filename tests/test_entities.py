"""Tests for entity jobs with no SQL reference, using brute-force results or held-out data."""

from itertools import combinations, product
from random import Random

import pytest

from quoteloom import tables
from quoteloom.entities import jobs
from quoteloom.entities.duplicates import (
    HOT_PATTERN_THRESHOLD,
    find_near_duplicate_entities,
)
from quoteloom.entities.pricing import PRICE_REVIEW
from quoteloom.storage.warehouse import Warehouse
from tests.support.model import find_components_bfs, group_by
from tests.support.tables import (
    assert_same_rows,
    at,
    create_dataframe,
    select_columns,
    read_rows,
    collect_rows,
)


def normalize_symbol(symbol: str) -> str:
    return symbol.upper().strip()


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        previous_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    previous_row[j] + (left_char != right_char),
                    previous_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def find_similar_pairs(entities: list[dict], max_name_distance: int = 2) -> list[dict]:
    sorted_entities = sorted(
        (row["canonical_symbol"], row["canonical_name"]) for row in entities
    )
    normalized_entities = [
        (symbol, name, name.lower().strip()) for symbol, name in sorted_entities
    ]
    return [
        {
            "symbol_a": a[0],
            "symbol_b": b[0],
            "name_a": a[1],
            "name_b": b[1],
            "name_distance": distance,
        }
        for a, b in combinations(
            [entity for entity in normalized_entities if entity[0] and entity[2]], 2
        )
        if edit_distance(a[0], b[0]) == 1
        and (distance := edit_distance(a[2], b[2])) <= max_name_distance
    ]


def test_resolve_master_entities_is_idempotent(spark, awkward_dir, tmp_path):
    first_run_rows = collect_rows(
        jobs.resolve_master_entities(spark, awkward_dir, output_dir=str(tmp_path))
    )
    assert any(row["is_new"] for row in first_run_rows)
    second_run_df = jobs.resolve_master_entities(
        spark, awkward_dir, output_dir=str(tmp_path)
    )
    assert_same_rows(second_run_df, [row | {"is_new": False} for row in first_run_rows])


def test_backfill_is_idempotent_and_preserves_existing_entities(
    spark, awkward_dir, tmp_path
):
    inserted_rows = collect_rows(
        jobs.backfill_entities(spark, awkward_dir, output_dir=str(tmp_path))
    )
    assert jobs.backfill_entities(
        spark, awkward_dir, output_dir=str(tmp_path)
    ).isEmpty()
    existing_rows = read_rows(awkward_dir, tables.ENTITIES)
    written_rows = collect_rows(Warehouse(spark, str(tmp_path)).read(tables.ENTITIES))
    assert all(row in written_rows for row in existing_rows)
    assert (
        len({row["entity_id"] for row in written_rows})
        == len(written_rows)
        == len(existing_rows) + len(inserted_rows)
    )


def test_link_entity_mappings_is_idempotent(spark, awkward_dir, tmp_path):
    first_run_rows = collect_rows(
        jobs.link_entity_mappings(spark, awkward_dir, output_dir=str(tmp_path))
    )
    jobs.link_entity_mappings(spark, awkward_dir, output_dir=str(tmp_path))
    expected = [select_columns(row, *tables.MAPPINGS.columns) for row in first_run_rows]
    assert_same_rows(Warehouse(spark, str(tmp_path)).read(tables.MAPPINGS), expected)


def test_entity_records_filters_by_normalized_symbol(spark, awkward_dir):
    all_records_df = jobs.entity_records(spark, awkward_dir)
    filtered_df = jobs.entity_records(spark, awkward_dir, symbol=" quvx")
    assert_same_rows(filtered_df, all_records_df.filter("canonical_symbol = 'QUVX'"))


def test_outliers_are_written_for_review(spark, awkward_dir, tmp_path):
    prices = collect_rows(
        jobs.consensus_price(spark, awkward_dir, output_dir=str(tmp_path))
    )
    review_rows = collect_rows(Warehouse(spark, str(tmp_path)).read(PRICE_REVIEW))
    outlier_counts = {
        symbol: len(rows)
        for (symbol,), rows in group_by(review_rows, "canonical_symbol").items()
    }
    assert outlier_counts == {
        row["canonical_symbol"]: row["outliers"] for row in prices if row["outliers"]
    }


def test_similar_tickers(spark, data_dir):
    expected = find_similar_pairs(read_rows(data_dir, tables.ENTITIES))
    assert expected
    assert_same_rows(jobs.similar_tickers(spark, data_dir), expected)


@pytest.mark.parametrize("max_name_distance", [0, 2, 3])
def test_finds_all_near_duplicates_in_hot_pattern(spark, max_name_distance):
    rng = Random(5)
    entities = [
        {
            "canonical_symbol": symbol,
            "canonical_name": "".join(rng.choices("abÉ", k=rng.randrange(1, 9))),
        }
        for symbol in [
            "X",
            *(
                "X" + chr(0x4E00 + offset)
                for offset in range(8 * HOT_PATTERN_THRESHOLD)
            ),
        ]
    ]
    pairs_df = find_near_duplicate_entities(
        create_dataframe(spark, tables.ENTITIES, entities), max_name_distance
    )
    assert_same_rows(pairs_df, find_similar_pairs(entities, max_name_distance))


def test_entity_clusters(spark, data_dir):
    coins = [
        coin
        for coin in read_rows(data_dir, tables.COINS)
        if coin["source"] != "rss_feed"
    ]
    edges = []
    for coin in coins:
        node = ("coin", coin["coin_id"])
        name = (coin["name"] or "").lower().strip()
        match_keys = {
            "id": coin["external_id"],
            "name": name,
            "symbol": normalize_symbol(coin["symbol"]),
        }
        edges += [
            (node, node),
            *((node, match_key) for match_key in match_keys.items() if match_key[1]),
        ]
    components = find_components_bfs(edges)
    clusters = group_by(
        [
            coin | {"cluster_id": components["coin", coin["coin_id"]][0][1]}
            for coin in coins
        ],
        "cluster_id",
    )
    expected = []
    for members in clusters.values():
        symbols = {normalize_symbol(coin["symbol"]) for coin in members} - {""}
        cluster_stats = {"cluster_size": len(members), "cluster_symbols": len(symbols)}
        expected += [
            select_columns(coin, "coin_id", "cluster_id") | cluster_stats
            for coin in members
        ]
    assert_same_rows(jobs.entity_clusters(spark, data_dir), expected)


def test_ticker_lineage(spark, data_dir):
    rows = read_rows(data_dir, tables.COINS) + read_rows(data_dir, tables.COIN_UPDATES)
    edges = [
        ((0, symbol), (1, row["source"], row["external_id"]))
        for row in rows
        if (symbol := normalize_symbol(row["symbol"]))
    ]
    symbols = [
        {"canonical_symbol": node[1], "family": root[1], "hops": distance // 2}
        for node, (root, distance) in find_components_bfs(edges).items()
        if node[0] == 0
    ]
    expected = [
        row | {"family_size": len(family)}
        for family in group_by(symbols, "family").values()
        for row in family
    ]
    assert_same_rows(jobs.ticker_lineage(spark, data_dir), expected)


def test_match_confidence_scores_every_pair_reproducibly(spark, data_dir):
    coins_by_id = {
        coin["coin_id"]: coin
        for coin in read_rows(data_dir, tables.COINS)
        if coin["source"] != "rss_feed"
    }
    entities = read_rows(data_dir, tables.ENTITIES)
    primary_by_symbol = {
        row["canonical_symbol"]: coins_by_id.get(row["primary_coin_id"])
        for row in entities
    }
    expected = [
        {"coin_id": coin["coin_id"], "primary_coin_id": primary["coin_id"]}
        | {"canonical_symbol": normalize_symbol(coin["symbol"])}
        | {"same_asset": coin["external_id"].lower() == primary["external_id"].lower()}
        | {"held_out": coin["created_at"] >= at("2025-02-01")}
        for coin in coins_by_id.values()
        if (primary := primary_by_symbol.get(normalize_symbol(coin["symbol"])))
        and primary is not coin
    ]
    pairs = collect_rows(
        jobs.match_confidence_model(spark, data_dir).orderBy("coin_id")
    )
    assert_same_rows([select_columns(pair, *expected[0]) for pair in pairs], expected)
    assert all(0 < pair["confidence"] < 1 for pair in pairs)
    assert (
        collect_rows(jobs.match_confidence_model(spark, data_dir).orderBy("coin_id"))
        == pairs
    )


@pytest.mark.parametrize("folder", ["sample_dir", "large_dir"])
def test_match_confidence_meets_auc_threshold_on_held_out_pairs(spark, request, folder):
    pairs = collect_rows(
        jobs.match_confidence_model(spark, request.getfixturevalue(folder)).filter(
            "held_out"
        )
    )
    positive_scores, negative_scores = (
        [pair["confidence"] for pair in pairs if pair["same_asset"] == label]
        for label in (True, False)
    )
    u_statistic = sum(
        (a > b) + (a == b) / 2 for a, b in product(positive_scores, negative_scores)
    )
    assert u_statistic / (len(positive_scores) * len(negative_scores)) >= 0.85
