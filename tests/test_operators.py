"""Tests that skew-safe operators match their naive equivalents and distribute hot keys across partitions."""

from random import Random
from unittest.mock import Mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, last, lit, timestamp_micros, when

from quoteloom.operators import graph
from quoteloom.operators.joins import lookup
from quoteloom.operators.logistic import BinnedFeature, fit_logistic_regression
from quoteloom.operators.ordered import (
    OrderedGroups,
    last_before,
    max_before,
    row_number,
    sum_before,
)
from quoteloom.operators.paging import MAX_TOP_K, Page, get_page
from tests.support.model import find_components_bfs
from tests.support.tables import assert_same_rows, largest_partition_share, collect_rows

ROWS = 12_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half of the rows share one key and most rows tie on ``time``."""
    row_id = col("id")
    return spark.range(ROWS, numPartitions=4).select(
        "id",
        when(row_id % 2 == 0, "hot")
        .when(row_id % 7 != 0, (row_id % 500).cast("string"))
        .alias("key"),
        when(row_id % 11 != 0, timestamp_micros(row_id % 3)).alias("time"),
        when(F.hash(row_id) % 300 == 0, F.hash(row_id, row_id) % 1000)
        .cast("long")
        .alias("rare_value"),
    )


@pytest.mark.parametrize("key", [["key"], []])
@pytest.mark.parametrize("kept", ["true", "id < 300 OR id > 11000"])
def test_sliced_scans_match_window_functions(skewed, key, kept):
    filtered_df = skewed.filter(kept)
    value = col("rare_value")
    scanned = OrderedGroups(skewed, key, ["time", "id"]).scan(
        filtered_df,
        number=row_number(),
        total=sum_before(value),
        most=max_before(value),
        last=last_before(value),
    )
    window = Window.partitionBy(*key).orderBy("time", "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected = filtered_df.select(
        "id",
        F.row_number().over(window).alias("number"),
        coalesce(F.sum(value).over(preceding_window), lit(0)).alias("total"),
        F.max(value).over(preceding_window).alias("most"),
        last(value, ignorenulls=True).over(preceding_window).alias("last"),
    )
    assert_same_rows(scanned.select(expected.columns), expected)


def test_scans_with_different_keys_can_be_chained(skewed):
    by_key = OrderedGroups(skewed, ["key"], ["id"]).scan(skewed, in_key=row_number())
    overall = OrderedGroups(skewed, [], ["id"]).scan(by_key, overall=row_number())
    assert overall.filter("overall = id + 1").count() == ROWS


def test_scan_distributes_hot_key_across_partitions(skewed, plain_shuffles):
    ranked = OrderedGroups(skewed, ["key"], ["time", "id"]).scan(
        skewed, rank=row_number()
    )
    assert largest_partition_share(ranked) < 0.25


def test_chained_sliced_scans_read_and_shuffle_input_once(skewed, capsys):
    groups = OrderedGroups(skewed, ["key"], ["id"])
    groups.scan(
        groups.scan(skewed, rank=row_number()), last_rank=last_before(col("rank"))
    ).explain()
    plan = capsys.readouterr().out
    assert [
        plan.count(node)
        for node in ("Range (", "Exchange hashpartitioning", "BroadcastExchange")
    ] == [1, 1, 2]


def test_scan_without_hot_key_uses_single_window(skewed, capsys):
    unskewed_df = skewed.filter("key <> 'hot'")
    OrderedGroups(unskewed_df, ["key"], ["time", "id"]).scan(
        unskewed_df, rank=row_number()
    ).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(skewed, plain_shuffles, how):
    lookup_df = skewed.filter("key <> '1'").groupBy("key").count()
    assert_same_rows(
        lookup(skewed, lookup_df, ["key"], how, spread_by="id"),
        skewed.join(lookup_df, "key", how),
    )


def test_lookup_matches_int_and_long_join_keys(spark):
    facts = spark.range(ROWS).withColumn("key", (col("id") % 2).cast("int"))
    assert (
        lookup(facts, spark.range(2).toDF("key"), ["key"], spread_by="id").count()
        == ROWS
    )


def test_lookup_distributes_hot_key_across_partitions(skewed, plain_shuffles):
    lookup_df = skewed.groupBy("key").count()
    assert largest_partition_share(skewed.join(lookup_df, "key", "left")) > 0.5
    assert (
        largest_partition_share(
            lookup(skewed, lookup_df, ["key"], "left", spread_by="id")
        )
        < 0.25
    )


def test_skew_handling_skips_count_when_row_count_is_provided(
    skewed, plain_shuffles, monkeypatch
):
    monkeypatch.setattr(
        type(skewed), "count", Mock(side_effect=AssertionError("counted again"))
    )
    ranked = OrderedGroups(skewed, ["key"], ["time", "id"], rows=ROWS).scan(
        skewed, rank=row_number()
    )
    joined = lookup(
        skewed,
        skewed.groupBy("key").count(),
        ["key"],
        "left",
        spread_by="id",
        rows=ROWS,
    )
    assert (
        largest_partition_share(ranked) < 0.25
        and largest_partition_share(joined) < 0.25
    )


@pytest.mark.parametrize(
    "number", [1, MAX_TOP_K // 70, MAX_TOP_K // 70 + 1, ROWS // 70 + 1, ROWS]
)
def test_shallow_and_deep_pagination_use_same_order(skewed, number):
    page = collect_rows(
        get_page(skewed, [-col("id")], Page(number, 70)).select(
            "position", "id", "total_items"
        )
    )
    positions = range(1, ROWS + 1)[(number - 1) * 70 : number * 70]
    assert_same_rows(
        page,
        [{"position": pos, "id": ROWS - pos, "total_items": ROWS} for pos in positions],
    )


def tangled_graph() -> list[tuple[int, int]]:
    """Build a 600-edge path, a star, a cycle with chords, a comb, isolated edges and a self-loop, with shuffled IDs."""
    rng = Random(3)
    edges = [(node, node + 1) for node in range(600)]
    edges += [(1000, leaf) for leaf in range(1001, 1400)]
    edges += [
        (2000 + node, 2000 + (node + step) % 90)
        for node in range(90)
        for step in (1, 7)
    ]
    edges += [(3000 + node, 3001 + node) for node in range(40)]
    edges += [(3000 + leaf % 40, 3100 + leaf) for leaf in range(80)]
    edges += [(4000 + 2 * pair, 4001 + 2 * pair) for pair in range(50)] + [
        (4000, 4000),
        (4001, 4000),
    ]
    node_ids = rng.sample(range(5000), 5000)
    return [(node_ids[src], node_ids[dst]) for src, dst in edges]


def test_connected_components(spark):
    edges = tangled_graph()
    components = dict(
        graph.connected_components(
            spark.createDataFrame(edges, "src int, dst int")
        ).collect()
    )
    roots = {node: root for node, (root, _) in find_components_bfs(edges).items()}
    assert components.keys() == roots.keys()
    assert all(
        roots[component] == roots[node] for node, component in components.items()
    )
    assert len(set(components.values())) == len(set(roots.values()))


def branched_chain() -> list[tuple[int, int]]:
    """Build a 1,000-edge path with 30 leaves per node and shuffled node IDs."""
    edges = [(node, node + 1) for node in range(1000)] + [
        (leaf % 1001, leaf) for leaf in range(1001, 31_031)
    ]
    node_ids = Random(4).sample(range(31_031), 31_031)
    return [(node_ids[src], node_ids[dst]) for src, dst in edges]


def rings_and_sparse_tangles() -> list[tuple[int, int]]:
    rng = Random(5)
    cycles = [
        (100 * size + node, 100 * size + (node + 1) % size)
        for size in range(3, 20)
        for node in range(size)
    ]
    edges = (
        cycles
        + [(rng.randrange(2000, 3000), rng.randrange(2000, 3000)) for _ in range(800)]
        + [(1, 1)]
    )
    node_ids = rng.sample(range(3000), 3000)
    return [(node_ids[src], node_ids[dst]) for src, dst in edges]


@pytest.mark.parametrize(
    "build", [branched_chain, tangled_graph, rings_and_sparse_tangles]
)
def test_distances_match_bfs_within_bounded_iterations(spark, monkeypatch, build):
    materialize_spy = Mock(wraps=graph.materialize_counting)
    doubling_spy = Mock(wraps=graph._doubled)
    monkeypatch.setattr(graph, "materialize_counting", materialize_spy)
    monkeypatch.setattr(graph, "_doubled", doubling_spy)
    edges = build()
    distances = graph.distances_to_min_node(
        spark.createDataFrame(edges, "src int, dst int")
    ).collect()
    assert {
        node: (root, distance) for node, root, distance in distances
    } == find_components_bfs(edges)
    assert doubling_spy.call_count < 20
    assert 0 < materialize_spy.call_count - doubling_spy.call_count < 30


def test_logistic_regression_recovers_per_bin_rates(spark):
    rates = {None: 0.5, 0.0: 0.02, 1.0: 0.3, 2.0: 0.99}
    rows = [
        (value, i < rate * 2000) for value, rate in rates.items() for i in range(2000)
    ]
    training = spark.createDataFrame(rows, "value double, label boolean")
    probability = fit_logistic_regression(
        training, "label", [BinnedFeature(col("value"), [1, 2])]
    )
    assert dict(
        training.select("value", probability).distinct().collect()
    ) == pytest.approx(rates, abs=0.005)
