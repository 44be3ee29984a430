"""Cluster coins and tickers using connected components."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    posexplode,
    substr,
    to_json,
)

from quoteloom.entities.resolution import with_canonical_symbol
from quoteloom.functions.text import canonical_symbol, normalize_name, null_if_empty
from quoteloom.operators.graph import connected_components, distances_to_min_node
from quoteloom.operators.joins import lookup
from quoteloom.storage.scratch import materialize
from quoteloom.tables import COIN_KEY, NEWS

# Node IDs are strings prefixed with the node type. Symbol nodes sort before coin nodes.
_SYMBOL_NODE_PREFIX = "1"
_COIN_NODE_PREFIX = "2"


def cluster_coins(coins: DataFrame) -> DataFrame:
    """Cluster non-news coins that are transitively connected by matching external IDs, symbols or names.

    Coins with the same symbol collapse into one node. Nodes that share an ID or name are linked to their
    minimum node rather than pairwise, so the graph only needs the edges that connect different symbols.
    """
    symbol = null_if_empty(canonical_symbol())
    coin_nodes = coins.filter(col("source") != NEWS).select(
        "coin_id",
        coalesce(
            _node(_SYMBOL_NODE_PREFIX, symbol),
            _node(_COIN_NODE_PREFIX, col("coin_id").cast("string")),
        ).alias("node"),
        array("external_id", normalize_name()).alias("traits"),
    )
    match_keys = coin_nodes.select(
        "coin_id", "node", posexplode("traits").alias("kind", "trait")
    ).filter(col("trait") != "")
    shared_keys = (
        match_keys.groupBy("kind", "trait")
        .agg(F.min("node").alias("dst"), F.max("node").alias("last"))
        .filter(col("dst") != col("last"))
    )
    edges = lookup(
        match_keys, shared_keys, ["kind", "trait"], spread_by="coin_id"
    ).select(col("node").alias("src"), "dst")

    nodes = materialize(
        coin_nodes.groupBy("node")
        .agg(F.min("coin_id").alias("first_coin"), count("*").alias("coins"))
        .join(connected_components(edges), "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    clusters = nodes.groupBy("component").agg(
        F.min("first_coin").alias("cluster_id"),
        F.sum("coins").alias("cluster_size"),
        count_if(col("node").startswith(_SYMBOL_NODE_PREFIX)).alias("cluster_symbols"),
    )
    node_clusters = lookup(nodes, clusters, ["component"], spread_by="node")
    return lookup(coin_nodes, node_clusters, ["node"], spread_by="coin_id").select(
        "coin_id", "cluster_id", "cluster_size", "cluster_symbols"
    )


def cluster_tickers(coins: DataFrame, updates: DataFrame) -> DataFrame:
    """Cluster symbols linked by ticker changes, with each symbol's hop count from its family's minimum symbol.

    A coin that has had multiple symbols gets its own node with an edge to each symbol. This bipartite graph keeps
    the edge count linear rather than quadratic in the symbols per coin. One hop therefore spans two edges.
    """
    columns = [*COIN_KEY, "symbol"]
    raw_symbols = (
        coins.select(*columns).unionByName(updates.select(*columns)).distinct()
    )
    coin_symbols = materialize(
        with_canonical_symbol(raw_symbols)
        .drop("symbol")
        .filter(col("canonical_symbol") != "")
    )
    renamed_coins = (
        coin_symbols.groupBy(*COIN_KEY)
        .agg((F.min("canonical_symbol") != F.max("canonical_symbol")).alias("renamed"))
        .filter("renamed")
    )
    edges = lookup(
        coin_symbols, renamed_coins, COIN_KEY, spread_by="canonical_symbol"
    ).select(
        _node(_SYMBOL_NODE_PREFIX, col("canonical_symbol")).alias("src"),
        _node(_COIN_NODE_PREFIX, to_json(array(*COIN_KEY))).alias("dst"),
    )
    related_symbols = (
        distances_to_min_node(materialize(edges))
        .filter(col("node").startswith(_SYMBOL_NODE_PREFIX))
        .select(
            _strip_node_prefix("node").alias("canonical_symbol"),
            _strip_node_prefix("root").alias("family"),
            (col("distance") / 2).cast("int").alias("hops"),
        )
    )
    family_sizes = related_symbols.groupBy("family").agg(
        count("*").alias("family_size")
    )
    families = lookup(
        related_symbols, family_sizes, ["family"], spread_by="canonical_symbol"
    )
    return (
        coin_symbols.select("canonical_symbol")
        .distinct()
        .join(families, "canonical_symbol", "left")
        .select(
            "canonical_symbol",
            coalesce("family", "canonical_symbol").alias("family"),
            coalesce("family_size", lit(1)).alias("family_size"),
            coalesce("hops", lit(0)).alias("hops"),
        )
    )


def _node(prefix: str, value: Column) -> Column:
    return concat(lit(prefix), value)


def _strip_node_prefix(node_col: str) -> Column:
    return substr(node_col, lit(2))
