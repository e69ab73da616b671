"""Subscriber segmentation using k-means on each subscriber's share of requests per category."""

from collections.abc import Mapping, Sequence

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiretally.operators.cleanse import filter_not_null
from wiretally.operators.enrich import explode_by_category
from wiretally.schema import SUBSCRIBER
from wiretally.sources.catalog import Table
from wiretally.workspace import checkpoint

# Segment ID -> category -> mean share.
Centroids = Mapping[int, Mapping[str, float]]


def compute_category_shares(edr: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return each subscriber's categorized ``hits`` and ``mix``, a map of category to share."""
    counts = F.map_from_entries(F.collect_list(F.struct("category", "count")))
    return (
        explode_by_category(filter_not_null(edr, SUBSCRIBER), lookup)
        .groupBy(SUBSCRIBER, "category")
        .count()
        .groupBy(SUBSCRIBER)
        .agg(F.sum("count").alias("hits"), counts.alias("mix"))
        .withColumn(
            "mix", F.transform_values("mix", lambda _, count: count / F.col("hits"))
        )
    )


def learn_segments(
    shares: DataFrame, centroids_table: Table, num_segments: int = 5, restarts: int = 3
) -> DataFrame:
    """Cluster subscribers into segments and save the centroids to ``centroids_table``.

    ``distance`` is the Euclidean distance from a subscriber's shares to their ``segment`` centroid.
    """
    shares = checkpoint(shares)
    categories_df = shares.select(F.explode(F.map_keys("mix"))).distinct()
    categories = sorted(category for (category,) in categories_df.collect())
    assignments = _fit_kmeans(shares, categories, num_segments, restarts)

    segment_sizes = assignments.groupBy("segment").count()
    centroids_table.replace_partitions(
        assignments.select("segment", F.explode("mix").alias("category", "share"))
        .groupBy("segment", "category")
        .agg(F.sum("share").alias("shares"))
        .join(segment_sizes, "segment")
        .select(
            "segment", "category", (F.col("shares") / F.col("count")).alias("share")
        )
    )
    distances = _centroid_distances(
        _read_centroids(centroids_table.read(shares.sparkSession))
    )
    assigned_distance = F.map_from_entries(distances)[F.col("segment")]
    return assignments.select(
        SUBSCRIBER, "hits", "segment", assigned_distance.alias("distance")
    )


def assign_segments(shares: DataFrame, centroids_df: DataFrame) -> DataFrame:
    """Assign new or existing subscribers to the segment with the nearest saved centroid."""
    distances = _centroid_distances(_read_centroids(centroids_df))
    nearest = F.array_min(
        F.transform(distances, lambda x: F.struct(x.distance, x.segment))
    )
    return shares.select(SUBSCRIBER, "hits", nearest.alias("nearest")).select(
        SUBSCRIBER, "hits", "nearest.segment", "nearest.distance"
    )


def _fit_kmeans(
    shares: DataFrame, categories: Sequence[str], num_segments: int, restarts: int
) -> DataFrame:
    """Fit k-means ``restarts`` times and add ``segment`` using the lowest-cost model."""
    if not categories:
        return shares.withColumn("segment", F.lit(0))
    features = F.transform(
        F.lit(list(categories)), lambda name: F.zeroifnull(F.col("mix")[name])
    )
    features_df = shares.withColumn("features", features)
    # The default block solver fails if there are fewer distinct feature vectors than clusters.
    kmeans = KMeans(
        k=num_segments, predictionCol="segment", maxIter=50, tol=1e-3, solver="row"
    )
    models = (kmeans.fit(features_df, {kmeans.seed: seed}) for seed in range(restarts))
    return min(models, key=lambda model: model.summary.trainingCost).transform(
        features_df
    )


def _read_centroids(centroids_df: DataFrame) -> Centroids:
    centroids: dict[int, dict[str, float]] = {}
    for segment, category, share in centroids_df.select(
        "segment", "category", "share"
    ).collect():
        centroids.setdefault(segment, {})[category] = share
    return centroids


def _centroid_distances(centroids: Centroids) -> Column:
    """Return ``(segment, distance)`` from ``mix`` to each centroid. Missing shares count as 0."""
    shares = F.col("mix")

    def distance(mean: Mapping[str, float]) -> Column:
        centroid = F.map_from_arrays(F.lit(list(mean)), F.lit(list(mean.values())))
        diffs = F.map_zip_with(
            shares, centroid, lambda _, a, b: F.zeroifnull(a) - F.zeroifnull(b)
        )
        return F.sqrt(
            F.aggregate(F.map_values(diffs), F.lit(0.0), lambda acc, x: acc + x**2)
        )

    entries = [
        F.struct(F.lit(segment), distance(mean)) for segment, mean in centroids.items()
    ]
    return F.array(*entries).cast("array<struct<segment: int, distance: double>>")
