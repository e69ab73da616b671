"""Graph algorithms on an edge DataFrame with ``source`` and ``target`` columns.

Each iteration is materialized to shared storage, so executor loss only recomputes that iteration.
Neighbours are processed with aggregations and joins rather than adjacency lists, so Spark can
split a high-degree node across tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wiretally.functions.numbers import ceil_div
from wiretally.operators.joins import join_aggregate
from wiretally.session import shuffle_partitions
from wiretally.workspace import checkpoint, spool

EDGES_PER_LANE = 50_000


def connected_components(nodes: DataFrame, edges: DataFrame, node: str) -> DataFrame:
    """Add ``component`` to ``nodes``: the minimum node ID in each node's connected component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which need at most O(log^2 n) iterations for n nodes.
    """
    links = edges.filter(F.col("source") != F.col("target")).select(
        F.greatest("source", "target").alias("high"),
        F.least("source", "target").alias("low"),
    )
    links = spool(links.distinct())
    while not _is_star_forest(links):
        links = spool(_small_star(checkpoint(_large_star(links))))
    roots = links.select(F.col("high").alias(node), F.col("low").alias("component"))
    return nodes.join(roots, node, "left").withColumn(
        "component", F.coalesce("component", node)
    )


def _min_neighbours(links: DataFrame, node: str) -> DataFrame:
    return links.groupBy(F.col("high").alias(node)).agg(F.min("low").alias("lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's minimum neighbour, if smaller."""
    joined = join_aggregate(links, _min_neighbours(links, "low"), ["low"], "left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    other_endpoint = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = join_aggregate(links, _min_neighbours(links, "high"), ["high"])
    return joined.select(
        other_endpoint.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = links.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("links"), F.max("is_high").alias("leaf")
    )
    return degrees.filter((F.col("leaf") == 1) & (F.col("links") > 1)).isEmpty()


def find_roots(parents: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of each ``node`` in a forest that has a ``parent``.

    Uses pointer jumping: each iteration doubles the distance covered by the unresolved nodes.
    """
    parent_edges = parents.select("node", "parent", F.lit(1).cast("long"))
    unresolved = spool(parent_edges.toDF("node", "root", "depth"))
    resolved = unresolved.limit(0)
    while not unresolved.isEmpty():
        ancestors = (
            unresolved.withColumn("is_open", F.lit(True))
            .unionByName(resolved, allowMissingColumns=True)
            .select(F.col("node").alias("root"), F.struct("*").alias("above"))
        )
        updated = spool(
            unresolved.join(ancestors, "root", "left").select(
                "node",
                F.coalesce("above.root", "root").alias("root"),
                (F.col("depth") + F.zeroifnull("above.depth")).alias("depth"),
                "above.is_open",
            )
        )
        unresolved = updated.filter("is_open").drop("is_open")
        resolved = resolved.unionByName(
            updated.filter("is_open IS NULL").drop("is_open")
        )
    return resolved


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    node: str,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Compute the PageRank ``score`` of each distinct node over edges with a positive ``weight``.

    A node distributes its score in proportion to its outgoing edge weights; a dangling node
    distributes it evenly to all nodes. Scores are initialized uniformly and always sum to 1.
    """
    distinct_nodes = nodes.select(node).distinct()
    # Numeric IDs are much cheaper than names to shuffle in every iteration.
    ids = checkpoint(distinct_nodes.withColumn("id", F.monotonically_increasing_id()))
    node_count = ids.count()
    if node_count == 0:
        return ids.select(node, F.lit(0.0).alias("score"))

    links = checkpoint(
        _build_weighted_edges(ids.withColumnRenamed(node, "name"), edges)
    )
    self_loops = links.filter(F.col("lanes").isNotNull())
    scores = self_loops.withColumn("score", F.lit(1 / node_count))
    # Cache the edges partitioned by join key, so iterations shuffle only the scores and their sums.
    links = links.repartition(shuffle_partitions(links), "id", "lane").persist()
    try:
        for _ in range(iterations):
            contributions = checkpoint(_propagate_scores(scores, links))
            dangling_mass = 1 - contributions.agg(F.sum("sum")).first()[0]
            base_score = (1 - damping + damping * dangling_mass) / node_count
            scores = contributions.withColumn(
                "score", base_score + damping * F.col("sum")
            )
    finally:
        links.unpersist()
    return scores.join(ids, "id").select(node, "score")


def _propagate_scores(scores: DataFrame, links: DataFrame) -> DataFrame:
    """Return the ``sum`` of score contributions over each node's incoming edges."""
    all_salts = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)).alias("lane")
    return (
        links.join(
            scores.select("id", all_salts, "score").hint("shuffle_hash"), ["id", "lane"]
        )
        .groupBy(F.col("target_id").alias("id"))
        .agg(
            F.sum(F.col("score") * F.col("share")).alias("sum"),
            F.max("lanes").alias("lanes"),
        )
    )


def _build_weighted_edges(ids: DataFrame, edges: DataFrame) -> DataFrame:
    """Return edges as ``(id, lane, target_id, share)``, where ``lane`` salts high-degree nodes.

    Each node also gets a self-loop with share 0. This retains nodes with no incoming edges
    without an outer join, and stores the node's salt bucket count in ``lanes``.
    """
    out_degrees = edges.groupBy(F.col("source").alias("name")).agg(
        F.sum("weight").alias("outgoing"),
        ceil_div(F.count("*"), EDGES_PER_LANE).alias("lanes"),
    )
    sources = checkpoint(ids.join(out_degrees, "name", "left").fillna({"lanes": 1}))
    targets = ids.select(F.col("name").alias("target"), F.col("id").alias("target_id"))
    weighted_edges = (
        edges.join(sources.withColumnRenamed("name", "source"), "source")
        .join(targets, "target")
        .select(
            "id",
            F.pmod(F.xxhash64("target_id"), "lanes").alias("lane"),
            "target_id",
            (F.col("weight") / F.col("outgoing")).alias("share"),
        )
    )
    self_loop_columns = {
        "lane": F.lit(0),
        "target_id": F.col("id"),
        "share": F.lit(0.0),
    }
    self_loops = sources.select("id", "lanes").withColumns(self_loop_columns)
    return weighted_edges.unionByName(self_loops, allowMissingColumns=True)
