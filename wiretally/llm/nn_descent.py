"""Near-duplicate detection for embeddings using NN-descent (Dong, Charikar and Li, 2011).

Random projection trees initialize a neighbour list for every vector. Each round then compares
neighbours of neighbours until the edge count converges. Recall is estimated against a brute-force
search on a sample, and more trees are built while it is too low. Every round is materialized to
shared storage.

Trees and rounds shuffle 32-byte sketches. A full vector is joined only to the groups where its
sketch is close to another, and is used there to verify candidate edges exactly.

Identical vectors are deduplicated before the search. Neighbour lists grow as edges fill them, up to
a limit. For a vector with more edges than that, :mod:`wiretally.llm.crowds` counts them exactly
without materializing them.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wiretally.functions.numbers import int_div, sum_or_zero
from wiretally.llm import sketches
from wiretally.llm.classes import EDGE_SCHEMA, contract, with_component_ids
from wiretally.llm.crowds import count_dense_cluster_edges
from wiretally.llm.neighbour_lists import NEIGHBOUR_LIST_SCHEMA, NeighbourLists
from wiretally.llm.vectors import group_by_dimension
from wiretally.operators.aggregate import grouped_sums
from wiretally.operators.joins import join_aggregate
from wiretally.workspace import spool

logger = logging.getLogger(__name__)

_AUDIT_BLOCK_ROWS = 1024
_SKETCH_PLANES, _TREE_PLANES = 1, 2


@dataclass(frozen=True)
class NNDescentConfig:
    """Tuning parameters for the NN-descent search.

    A neighbour list holds ``list_size`` neighbours and can grow to ``max_list_size`` edges. A forest
    has enough trees, with leaves of ``leaf_size``, for a pair at the threshold to share a leaf with
    probability ``seed_recall``. Each tree shuffles all sketches, so trees are built in batches of
    ``trees_at_once``. In each round, a node samples ``pivots`` of its nearest neighbours and as many
    of its linked neighbours. Rounds stop when the relative growth in edges is at most ``tolerance``.
    Recall is estimated on a sample of about ``audit_size`` vectors.
    """

    list_size: int = 8
    max_list_size: int = 64
    leaf_size: int = 128
    seed_recall: float = 0.998
    trees_at_once: int = 16
    pivots: int = 2
    tile_size: int = 512
    tolerance: float = 1e-6
    max_rounds: int = 12
    audit_size: int = 2048
    min_recall: float = 0.98
    max_forests: int = 4
    seed: int = 0

    def trees(self, n_nodes: int, threshold: float) -> int:
        depth = math.log2(max(n_nodes / self.leaf_size, 1)) + 0.5
        collision_prob = min((1 - math.acos(threshold) / math.pi) ** depth, 0.9)
        return math.ceil(math.log1p(-self.seed_recall) / math.log1p(-collision_prob))


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.95,
    descent: NNDescentConfig = NNDescentConfig(),
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Cluster vectors, linking only pairs with double-precision cosine similarity >= ``threshold``.

    Returns each row's ``key``, ``n_links`` (its number of edges to other rows), ``component_id``
    (the lowest key in its connected component), ``kept`` (whether the row has that key) and
    ``audited_recall`` (the estimated recall of the search).

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no edges.
    Vectors of different dimensions are never linked. Duplicate rows are all returned, linked to each
    other. A component's ID is null only if all its keys are null. No other column is read, and empty
    input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold is a cosine above 0 and up to 1, not {threshold}"
        )
    rows = embeddings.select(F.col(key).alias("key"), F.col(vector).alias("vector"))
    nodes = spool(_distinct_vectors(rows, descent.seed))
    components, recall = _run_nn_descent(nodes, threshold, descent)
    n_links = (F.col("linked") + F.col("copies") - 1).alias("n_links")
    results = nodes.join(components, "node").select("digest", n_links, "component_id")
    component_id = F.coalesce("component_id", "key")
    return join_aggregate(
        rows.select("key", _vector_digest()), results, ["digest"], "left"
    ).select(
        F.col("key").alias(key),
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        F.col("key").eqNullSafe(component_id).alias("kept"),
        F.lit(recall).alias("audited_recall"),
    )


def _distinct_vectors(df: DataFrame, seed: int) -> DataFrame:
    """Deduplicate the valid vectors and assign each a digest, a sketch and a ``node`` ID."""

    def compute_sketches(vectors: pa.Array) -> pa.Array:
        return sketches.compute_sign_sketches(vectors, (seed, _SKETCH_PLANES))

    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    return (
        df.filter(is_finite & F.exists("vector", lambda value: value != 0))
        .groupBy("vector")
        .agg(F.min("key").alias("first_key"), F.count("*").alias("copies"))
        .select(
            "*",
            _vector_digest(),
            F.arrow_udf(compute_sketches, "binary")("vector").alias("sketch"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def _vector_digest() -> Column:
    """Return a 128-bit hash of the vector. Includes the size because xxhash64 skips null elements."""
    hashes = [
        F.xxhash64(F.lit(salt), F.size("vector"), "vector").alias(salt) for salt in "ab"
    ]
    return F.struct(*hashes).alias("digest")


def _run_nn_descent(
    nodes: DataFrame, threshold: float, descent: NNDescentConfig
) -> tuple[DataFrame, float]:
    """The result of :func:`_classes` for the finished graph, and its audited recall."""
    neighbour_lists = NeighbourLists(
        threshold, descent.list_size, descent.max_list_size
    )
    vectors, n_nodes = nodes.select("node", "vector"), nodes.count()
    graph, overflows = (
        nodes.sparkSession.createDataFrame([], NEIGHBOUR_LIST_SCHEMA).limit(0),
        [],
    )

    def update_graph(groups: DataFrame) -> int:
        nonlocal graph
        merged = _update_neighbour_lists(graph, groups, vectors, neighbour_lists)
        graph = merged.filter("NOT overflow")
        overflows.append(merged.filter("overflow"))
        return graph.agg(sum_or_zero("links")).first()[0]

    n_trees = descent.trees(n_nodes, threshold)
    for forest_idx in range(descent.max_forests):
        for first_tree in range(0, n_trees, descent.trees_at_once):
            batch_size = min(n_trees - first_tree, descent.trees_at_once)
            seed = (descent.seed, _TREE_PLANES, forest_idx, first_tree)
            n_edges = update_graph(
                _assign_tree_leaves(nodes, batch_size, descent.leaf_size, seed)
            )
        for round_idx in range(descent.max_rounds):
            members = _build_candidate_groups(
                graph, descent, f"{descent.seed}/{forest_idx}/{round_idx}"
            )
            groups = members.join(nodes.select("node", "sketch"), "node").repartition(
                "group"
            )
            prev_n_edges, n_edges = n_edges, update_graph(
                groups.sortWithinPartitions("group")
            )
            if n_edges - prev_n_edges <= descent.tolerance * n_edges:
                break
        components = spool(
            _compute_components(nodes, graph, overflows, threshold, descent)
        )
        recall = _estimate_recall(
            vectors, n_nodes, components, threshold, descent, forest_idx
        )
        logger.info("Forest %d: audited recall %.4f", forest_idx, recall)
        if recall >= descent.min_recall:
            return components, recall
    logger.warning("The audited recall is %.4f, below %.4f", recall, descent.min_recall)
    return components, recall


def _compute_components(
    nodes: DataFrame,
    graph: DataFrame,
    overflows: list[DataFrame],
    threshold: float,
    descent: NNDescentConfig,
) -> DataFrame:
    """Return each node's ``component_id``, degree (``links``) and adjacent row count (``linked``)."""
    target = F.explode(_linked_neighbours())
    edges = reduce(DataFrame.unionByName, overflows, graph).select("node", target)
    star_edges = edges.toDF("source", "target").mapInArrow(contract, EDGE_SCHEMA)
    components = with_component_ids(nodes.select("node", "first_key"), star_edges)

    is_dense = (F.col("links") >= descent.max_list_size).alias("crowded")
    # Edges between non-dense nodes are symmetric, so each node can contribute its duplicate count
    # to the totals of its neighbours.
    counts = (
        graph.filter(~is_dense)
        .join(nodes.select("node", "copies"), "node")
        .select(target.alias("node"), "copies")
        .groupBy("node")
        .agg(F.count("*").alias("links"), F.sum("copies").alias("linked"))
    )
    if not graph.filter(is_dense).isEmpty():
        members = nodes.join(graph.select("node", is_dense), "node")
        members = members.join(components.select("node", "component"), "node")
        counts = counts.join(graph.filter(is_dense), "node", "left_anti")
        counts = counts.unionByName(
            count_dense_cluster_edges(members, threshold, descent.tile_size)
        )
        counts = grouped_sums(counts, ["node"], ["links", "linked"], prefix="")
    result = components.select("node", "component_id").join(counts, "node", "left")
    return result.fillna(0, ["links", "linked"])


def _linked_neighbours() -> Column:
    return F.slice("neighbours", 1, F.col("links").cast("int"))


def _assign_tree_leaves(
    nodes: DataFrame, n_trees: int, leaf_size: int, seed: tuple[int, ...]
) -> DataFrame:
    """Sort the vectors by their path in each tree and split them into equal-sized groups."""

    def compute_paths(vectors: pa.Array) -> pa.Array:
        return sketches.compute_tree_paths(vectors, n_trees, seed)

    tree_paths = F.posexplode(
        F.arrow_udf(compute_paths, "array<long>")("vector")
    ).alias("tree", "path")
    sort_keys = [
        "tree",
        "dimension",
        "path",
        F.xxhash64("node", "tree", F.lit(list(seed))),
    ]
    return (
        nodes.select("node", "sketch", F.size("vector").alias("dimension"), tree_paths)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("leaf", int_div(F.monotonically_increasing_id(), leaf_size))
        .select(
            "node", "sketch", F.xxhash64("tree", "dimension", "leaf").alias("group")
        )
    )


def _update_neighbour_lists(
    graph: DataFrame,
    groups: DataFrame,
    vectors: DataFrame,
    neighbour_lists: NeighbourLists,
) -> DataFrame:
    """Merge each group's candidates into the neighbour lists. ``before`` hashes the previous list.

    Candidate sets that occur in several groups, as is typical of near-duplicates, are deduplicated
    so that their vectors are compared only once.
    """
    find_candidates = partial(
        sketches.close_members, sketches.max_hamming_distance(neighbour_lists.threshold)
    )
    candidates = (
        groups.mapInArrow(find_candidates, sketches.CANDIDATE_GROUP_SCHEMA)
        .distinct()
        .select(
            F.xxhash64("members").alias("group"), F.explode("members").alias("node")
        )
        .join(vectors, "node")
        .repartition("group")
        .sortWithinPartitions("group")
    )
    return spool(
        candidates.mapInArrow(neighbour_lists.compare, NEIGHBOUR_LIST_SCHEMA)
        .unionByName(groups.mapInArrow(neighbour_lists.estimate, NEIGHBOUR_LIST_SCHEMA))
        .unionByName(graph.withColumn("before", F.xxhash64("neighbours")))
        .repartition("node")
        .sortWithinPartitions("node")
        .mapInArrow(neighbour_lists.merge, NEIGHBOUR_LIST_SCHEMA)
    )


def _build_candidate_groups(
    graph: DataFrame, descent: NNDescentConfig, salt: str
) -> DataFrame:
    """Build one round's ``group`` and ``node`` rows by sampling pivots for nodes with changed lists.

    A node is grouped with its pivot's nearest neighbours and with other nodes that chose that pivot.
    For a linked pivot, the whole neighbour list is compared, which already contains the node. All
    nodes rank pivots by the same random priorities, so a dense cluster shares a few pivots and isn't
    compared once per member.
    """

    def sample_pivots(candidates: Column) -> Column:
        def min_hash_node(hash_salt: str) -> Column:
            hashed = F.transform(
                candidates,
                lambda node: F.struct(
                    F.xxhash64(node, F.lit(hash_salt)), node.alias("node")
                ),
            )
            return F.array_min(hashed)["node"]

        samples = [min_hash_node(f"{salt}/{i}") for i in range(descent.pivots)]
        return F.explode(F.array_distinct(F.array(*samples))).alias("pivot")

    has_capacity = F.col("links") < descent.max_list_size
    changed = graph.filter(has_capacity & (F.xxhash64("neighbours") != F.col("before")))
    pivot_neighbours = graph.select(F.col("node").alias("pivot"), "neighbours")
    nearest = F.slice("neighbours", 1, descent.list_size)

    row_num = F.row_number().over(Window.partitionBy("pivot").orderBy("node"))
    nearest_groups = (
        changed.select("node", sample_pivots(nearest))
        .withColumn("party", int_div(row_num, 2 * descent.list_size))
        .groupBy("pivot", "party")
        .agg(F.collect_list("node").alias("visitors"))
        .join(pivot_neighbours, "pivot")
        .select(
            "pivot", "party", F.array_union(nearest, "visitors").alias("neighbours")
        )
    )
    linked_pivots = changed.filter("links > 0").select(
        sample_pivots(F.array_append(_linked_neighbours(), F.col("node")))
    )
    linked_groups = pivot_neighbours.join(linked_pivots.distinct(), "pivot").withColumn(
        "party", F.lit(-1)
    )
    return nearest_groups.unionByName(linked_groups).select(
        F.xxhash64("pivot", "party").alias("group"),
        F.explode(F.array_append("neighbours", F.col("pivot"))).alias("node"),
    )


def _estimate_recall(
    nodes: DataFrame,
    n_nodes: int,
    edge_counts: DataFrame,
    threshold: float,
    descent: NNDescentConfig,
    forest_idx: int,
) -> float:
    """Brute-force a fresh sample and return the lower of per-edge and mean per-vector recall."""
    sample_hash = F.pmod(F.xxhash64("vector", F.lit(forest_idx)), F.lit(n_nodes))
    sample = nodes.filter(sample_hash < descent.audit_size).toArrow()
    ids = sample["node"].to_numpy()
    vectors = sample["vector"].combine_chunks()
    queries = {
        unit_vectors.shape[1]: (ids[rows], unit_vectors)
        for rows, unit_vectors in group_by_dimension(vectors)
    }
    queries = nodes.sparkSession.sparkContext.broadcast(queries)
    ground_truth = (
        nodes.mapInArrow(
            partial(_brute_force_edges, queries, threshold), "node long, found long"
        )
        .groupBy("node")
        .agg(F.sum("found").alias("true_links"))
    )
    true_positives = F.least("links", "true_links")
    recall = F.least(
        F.sum(true_positives) / F.sum("true_links"),
        F.avg(true_positives / F.col("true_links")),
    )
    sample_counts = edge_counts.join(F.broadcast(ground_truth), "node")
    return sample_counts.agg(F.coalesce(recall, F.lit(1.0))).first()[0]


def _brute_force_edges(
    queries: Broadcast, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _AUDIT_BLOCK_ROWS):
            block = batch.slice(start, _AUDIT_BLOCK_ROWS)
            for rows, unit_vectors in group_by_dimension(block["vector"]):
                if unit_vectors.shape[1] in queries.value:
                    ids, query_vectors = queries.value[unit_vectors.shape[1]]
                    not_self = ids[:, None] != block["node"].to_numpy()[rows]
                    n_matches = np.count_nonzero(
                        (query_vectors @ unit_vectors.T >= threshold) & not_self, axis=1
                    )
                    yield pa.record_batch(
                        {"node": ids[n_matches > 0], "found": n_matches[n_matches > 0]}
                    )
