"""Exact edge counts for high-degree (``crowded``) vectors, whose edges overflow a neighbour list.

A component's *core* is its high-degree vectors within half the threshold angle of the centroid. By
the triangle inequality they form a clique, so a cluster of near-duplicates is counted in linear
time. All other pairs in a component with a high-degree endpoint are compared in tiles, and tasks
emit only counts.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiretally.functions.numbers import ceil_div
from wiretally.llm.batches import rebatch_by_group
from wiretally.llm.vectors import normalize_vectors, unit_vectors
from wiretally.operators.joins import join_aggregate, join_in_tiles
from wiretally.session import shuffle_partitions
from wiretally.workspace import spool

_ROUNDING_TOLERANCE = 1e-9


def count_dense_cluster_edges(
    members: DataFrame, threshold: float, tile_size: int
) -> DataFrame:
    """Return partial counts, per ``node``, of the edges that have a high-degree endpoint.

    ``links`` counts the edges, and ``linked`` counts the rows that the adjacent nodes represent.
    ``members`` must have columns ``node``, ``vector``, ``copies``, ``component`` and ``crowded``.
    """
    zoned_members = spool(_with_cluster_zones(members, threshold))
    zone_sizes = zoned_members.groupBy("component", "zone").agg(
        F.count("*").alias("nodes"), F.sum("copies").alias("rows")
    )
    members_with_sizes = join_aggregate(
        zoned_members, zone_sizes, ["component", "zone"]
    )
    core_counts = members_with_sizes.filter("zone = 'core'").select(
        "node",
        (F.col("nodes") - 1).alias("links"),
        (F.col("rows") - F.col("copies")).alias("linked"),
    )

    tile_index = F.pmod(F.xxhash64("node"), ceil_div(F.col("nodes"), tile_size))
    tiled_members = members_with_sizes.withColumn(
        "tile", F.struct("component", "zone", tile_index.alias("number"))
    )
    pairwise_counts = (
        tiled_members.join(
            _assign_tile_pairs(tiled_members.select("component", "tile").distinct()),
            "tile",
        )
        .select("meeting", "side", "node", "copies", "vector")
        .repartition(shuffle_partitions(members), "meeting")
        .sortWithinPartitions("meeting", "side")
        .mapInArrow(partial(_count, threshold), "node long, links long, linked long")
    )
    return core_counts.unionByName(pairwise_counts)


def _with_cluster_zones(members: DataFrame, threshold: float) -> DataFrame:
    """Return the members of components with high-degree nodes, labelled by ``zone``.

    High-degree nodes are 'core' if near the centroid and 'rim' otherwise. The rest are 'fringe'.
    """

    def dot(left: Column | str, right: str) -> Column:
        products = F.zip_with(left, right, lambda a, b: a * b)
        return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)

    unit_vector = F.arrow_udf(unit_vectors, "array<double>")("vector")
    centroids = (
        members.filter("crowded")
        .select("component", F.posexplode(unit_vector).alias("axis", "value"))
        .groupBy("component", "axis")
        .agg(F.avg("value").alias("mean"))
        .groupBy("component")
        .agg(
            F.sort_array(F.collect_list(F.struct("axis", "mean")))["mean"].alias(
                "centre"
            )
        )
    )
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + _ROUNDING_TOLERANCE
    is_near_centroid = dot(unit_vector, "centre") > half_angle_cosine * F.sqrt(
        dot("centre", "centre")
    )
    zone = (
        F.when(~F.col("crowded"), "fringe")
        .when(is_near_centroid, "core")
        .otherwise("rim")
    )
    members_with_centroids = join_aggregate(members, centroids, ["component"])
    return members_with_centroids.select(
        "component", zone.alias("zone"), "node", "copies", "vector"
    )


def _assign_tile_pairs(tiles: DataFrame) -> DataFrame:
    """Return the pair ID (``meeting``) and ``side`` of each ``tile`` in each pair to compare.

    A rim tile is also paired with itself.
    """
    tiles = spool(tiles)
    pairs = (
        join_in_tiles(
            tiles.toDF("component", "a"), tiles.toDF("component", "b"), "component"
        )
        .filter("a <= b AND (a.zone != b.zone OR a.zone = 'rim')")
        .withColumn("meeting", F.monotonically_increasing_id())
    )
    sides = F.posexplode(F.array_distinct(F.array("a", "b"))).alias("side", "tile")
    return spool(pairs).select("meeting", sides)


def _count(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, offsets in rebatch_by_group(batches, "meeting"):
        for start, stop in pairwise(offsets):
            split = stop - np.count_nonzero(batch["side"][start:stop])
            left = batch[start:split]
            right = batch[split:stop] if split < stop else left
            adjacency = (
                normalize_vectors(left["vector"]) @ normalize_vectors(right["vector"]).T
                >= threshold
            )
            if right is left:
                adjacency = np.triu(adjacency, 1)
            for tile, other_tile, is_edge in (
                (left, right, adjacency),
                (right, left, adjacency.T),
            ):
                counts = {
                    "links": is_edge.sum(axis=1),
                    "linked": is_edge @ other_tile["copies"].to_numpy(),
                }
                yield pa.record_batch({"node": tile["node"], **counts})
