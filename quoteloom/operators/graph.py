"""Connected components and shortest distances for graphs with high-degree nodes and long chains.

Each iteration is materialized to the shared scratch directory. This truncates the lineage, lets the job survive
executor loss, and gives every join two materialized inputs of known size, so adaptive query execution (AQE) can
broadcast them or split skewed partitions.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from quoteloom.operators.concurrency import run_concurrently
from quoteloom.operators.latest import first_per_key
from quoteloom.operators.paging import top_k_per_key
from quoteloom.storage.scratch import materialize, materialize_counting

SHORTCUTS_PER_NODE = 8
# Cap the shortcut length, which could otherwise double indefinitely around a cycle.
_MAX_SHORTCUT_LENGTH = 2**40
# Keep contracting only while each iteration retains at most this fraction of the links.
_WORTHWHILE_SHARE = 0.9

# SQL expressions for each walk column: (initial single-link walk, walk after joining to the ``next`` walk).
_WALK = {
    "src": ("src", "src"),
    "src_degree": ("src_degree", "src_degree"),
    "first": ("dst", "first"),
    "last": ("src", "next.last"),
    "dst": ("dst", "next.dst"),
    "dst_degree": ("degree", "next.dst_degree"),
    "length": ("length", "length + next.length"),
    "best": (
        "struct(root, distance + length AS distance)",
        "least(best, struct(next.best.root, next.best.distance + length AS distance))",
    ),
    "smallest": ("dst", "least(smallest, next.smallest)"),
    "goes_on": ("degree = 2", "next.goes_on AND smallest <> next.smallest"),
}
_FIRST_STEP, _JOINED_WALKS = (
    [f"{exprs[i]} AS {name}" for name, exprs in _WALK.items()] for i in (0, 1)
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each node of undirected ``edges`` (src, dst) to a ``component``, identified by one of its nodes.

    Each iteration merges adjacent nodes and contracts the edges accordingly. The graph is expected to shrink
    by a constant factor each time, so the number of iterations is logarithmic in its size, regardless of its
    diameter. Nodes with no edge to another node are excluded.
    """
    merge_mappings = []
    edges, edge_count = materialize_counting(_canonicalize_edges(edges))
    while edge_count:
        merge_mappings.append(
            materialize(_select_merge_targets(edges, seed=len(merge_mappings)))
        )
        edges, edge_count = materialize_counting(
            _contract_edges(edges, merge_mappings[-1])
        )

    components = (
        merge_mappings.pop() if merge_mappings else edges.toDF("node", "component")
    )
    for mapping in reversed(merge_mappings):
        components = mapping.join(
            components.toDF("component", "final"), "component", "left"
        ).select("node", coalesce("final", "component").alias("component"))
    return components


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = struct(col("dst").alias("src"), col("src").alias("dst"))
    return edges.select(inline(array(struct("src", "dst"), reversed_edge)))


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("src") != col("dst"))
    return non_loop_edges.select(
        least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    ).distinct()


def _select_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its lowest-hash neighbour or that node's lowest-hash neighbour, whichever hashes lower.

    Looking two hops ahead collapses a star of any size in one iteration.
    """
    ranked_neighbour = struct(
        xxhash64("dst", lit(seed)).alias("priority"), col("dst").alias("id")
    )
    best_neighbours = materialize(
        _symmetrize_edges(edges)
        .groupBy("src")
        .agg(F.min(ranked_neighbour).alias("best"))
    )
    return (
        best_neighbours.toDF("node", "first")
        .join(
            best_neighbours.toDF("neighbour", "second"),
            col("first.id") == col("neighbour"),
        )
        .select("node", least("first", "second")["id"].alias("component"))
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    remapped_edges = edges.join(mapping.toDF("src", "new_src"), "src").join(
        mapping.toDF("dst", "new_dst"), "dst"
    )
    return _canonicalize_edges(
        remapped_edges.select("new_src", "new_dst").toDF("src", "dst")
    )


def distances_to_min_node(edges: DataFrame) -> DataFrame:
    """For each ``node`` of undirected ``edges`` (src, dst), return its component's minimum node and the distance to it.

    Repeatedly pruning leaves and contracting paths to single links eliminates trees, chains and cycles in a
    logarithmic number of iterations. (root, distance) labels are then propagated through the remaining graph until
    convergence. Finally, the removed nodes are labelled from the endpoints of their paths.
    """
    labels = (
        _symmetrize_edges(edges)
        .select("src")
        .distinct()
        .selectExpr("src AS node", "src AS root", "0L AS distance")
    )
    links = _symmetrize_edges(_canonicalize_edges(edges)).withColumn(
        "length", lit(1).cast("long")
    )
    links, link_count = materialize_counting(links)
    back_link_stack, is_shrinking = [], True
    while link_count and is_shrinking:
        walks = _walk_to_junctions(links, labels)
        relabel = partial(
            materialize,
            _select_best_labels(
                labels, walks.select(col("src").alias("node"), "best.*")
            ),
        )
        junction_walks = walks.filter(col("dst_degree") > 2)
        back_link_stack.append(
            junction_walks.filter(col("src_degree") <= 2)
            .select("dst", "src", "length")
            .toDF(*links.columns)
        )
        between_junctions = junction_walks.filter(
            (col("src_degree") > 2) & (col("src") != col("dst"))
        )
        shortest_links = between_junctions.groupBy("src", "dst").agg(
            F.min("length").alias("length")
        )
        labels, (links, new_count) = run_concurrently(
            edges.sparkSession, [relabel, partial(materialize_counting, shortest_links)]
        )
        link_count, is_shrinking = (
            new_count,
            new_count <= link_count * _WORTHWHILE_SHARE,
        )
    if link_count:
        core_labels = labels.join(
            links.select(col("src").alias("node")).distinct(), "node", "left_semi"
        )
        labels = _select_best_labels(labels, _propagate_labels(core_labels, links))
    for back_links in reversed(back_link_stack):
        labels = materialize(
            _select_best_labels(labels, _get_candidate_labels(labels, back_links))
        )
    return labels.drop("improved")


def _walk_to_junctions(links: DataFrame, labels: DataFrame) -> DataFrame:
    """Extend each link through degree-2 nodes by pointer jumping, doubling the hop count in each iteration.

    A walk starts with the hop ``src`` -> ``first``, ends with ``last`` -> ``dst``, and tracks its total ``length`` and
    the ``best`` label seen. A walk that revisits its ``smallest`` node has completed a cycle and also terminates.
    """
    degrees = links.groupBy(col("src").alias("node")).agg(count("*").alias("degree"))
    nodes = materialize(degrees.join(labels, "node"))
    src_nodes = nodes.select("node", "degree").toDF("src", "src_degree")
    dst_nodes = nodes.withColumnRenamed("node", "dst")
    walks = links.join(src_nodes, "src").join(dst_nodes, "dst").selectExpr(*_FIRST_STEP)
    completed_batches = []
    while True:
        walks, active_count = materialize_counting(walks, col("goes_on"))
        if not active_count:
            return reduce(DataFrame.unionByName, completed_batches, walks)
        next_walks = walks.filter(col("src_degree") == 2).select(
            struct("*").alias("next")
        )
        join_condition = (col("dst") == col("next.src")) & (
            col("last") != col("next.first")
        )
        extended_walks = (
            walks.filter("goes_on")
            .join(next_walks, join_condition)
            .selectExpr(*_JOINED_WALKS)
        )
        completed_walks = walks.filter(~col("goes_on"))
        completed_batches.append(completed_walks.filter(col("src_degree") != 2))
        walks = completed_walks.filter(col("src_degree") == 2).unionByName(
            extended_walks
        )


def _propagate_labels(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Propagate updated labels until convergence, at which point they are exact.

    Plain propagation needs one iteration per hop, so each iteration also adds shortcuts that span two of the previous
    ones. Only a few are kept per node: they speed up convergence without affecting the result.
    """
    labels = labels.withColumn("improved", lit(False))
    shortcuts = links
    while True:
        candidates = _get_candidate_labels(
            labels.filter("improved"), links
        ).unionByName(_get_candidate_labels(labels, shortcuts))
        relax = partial(
            materialize_counting,
            _select_best_labels(labels, candidates),
            col("improved"),
        )
        extend = partial(materialize_counting, _doubled(shortcuts, links))
        (labels, improved_count), (shortcuts, shortcut_count) = run_concurrently(
            links.sparkSession, [relax, extend]
        )
        if not improved_count:
            return labels
        if shortcut_count:
            links = links.unionByName(shortcuts)


def _get_candidate_labels(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Return the candidate labels produced by propagating ``labels`` one hop along ``links``."""
    return labels.join(links, col("node") == col("src")).select(
        col("dst").alias("node"),
        "root",
        (col("distance") + col("length")).alias("distance"),
    )


def _select_best_labels(labels: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each node's minimum label and whether a candidate ``improved`` it. Ties keep the current label."""
    all_labels = labels.withColumn("improved", lit(False)).unionByName(
        candidates.withColumn("improved", lit(True))
    )
    label_cols = ["root", "distance", "improved"]
    return first_per_key(all_labels, ["node"], label_cols, label_cols)


def _doubled(shortcuts: DataFrame, links: DataFrame) -> DataFrame:
    """Combine consecutive shortcuts into longer ones, excluding node pairs that are already linked."""

    def limit_per_node(edges: DataFrame) -> DataFrame:
        return top_k_per_key(
            edges, ["src"], [xxhash64("src", "dst")], SHORTCUTS_PER_NODE, "choice"
        ).drop("choice")

    first_hops = shortcuts.filter(col("length") < _MAX_SHORTCUT_LENGTH).toDF(
        "src", "via", "first_half"
    )
    two_hop_paths = first_hops.join(
        limit_per_node(shortcuts).toDF("via", "dst", "second_half"), "via"
    )
    min_length = F.min(col("first_half") + col("second_half")).alias("length")
    extended_shortcuts = (
        two_hop_paths.filter(col("src") != col("dst"))
        .groupBy("src", "dst")
        .agg(min_length)
    )
    return limit_per_node(extended_shortcuts.join(links, ["src", "dst"], "left_anti"))
