"""Domain co-occurrence and subscriber similarity analysis."""

from datetime import timedelta
from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wiretally.operators.aggregate import collect_members
from wiretally.operators.cleanse import (
    filter_not_null,
    filter_with_domain,
    filter_with_usage_date,
)
from wiretally.operators.graph import connected_components, page_rank
from wiretally.operators.itemsets import find_frequent_itemsets
from wiretally.operators.joins import join_aggregate, join_lookup
from wiretally.operators.sequences import find_transitions
from wiretally.operators.similarity import (
    SimilarityThreshold,
    find_similar_pairs,
    build_similarity_edges,
)
from wiretally.plans.subscribers import SUBSCRIBER_DAY
from wiretally.schema import DOMAIN, SUBSCRIBER
from wiretally.workspace import checkpoint, spool

DOMAIN_SIMILARITY_THRESHOLD = SimilarityThreshold(Fraction(3, 10), min_shared=5)
SUBSCRIBER_SIMILARITY_THRESHOLD = SimilarityThreshold(
    Fraction(1, 2), min_size=6, largest_small_set=255
)


def domain_affinity(
    edr: DataFrame, threshold: SimilarityThreshold = DOMAIN_SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return all domain pairs whose subscriber sets meet the Jaccard similarity threshold."""
    return find_similar_pairs(_visits(edr), DOMAIN, SUBSCRIBER, threshold).select(
        F.col("set_a").alias("domain_a"),
        F.col("set_b").alias("domain_b"),
        F.col("size_a").alias("audience_a"),
        F.col("size_b").alias("audience_b"),
        F.col("shared").alias("shared_subscribers"),
        "jaccard",
    )


def similar_subscribers(
    edr: DataFrame, threshold: SimilarityThreshold = SUBSCRIBER_SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return all subscriber pairs with similar domain sets, such as devices in the same fleet."""
    return find_similar_pairs(_visits(edr), SUBSCRIBER, DOMAIN, threshold).select(
        F.col("set_a").alias("subscriber_a"),
        F.col("set_b").alias("subscriber_b"),
        F.col("shared").alias("shared_domains"),
        "jaccard",
    )


def domain_clusters(
    edr: DataFrame, threshold: SimilarityThreshold = DOMAIN_SIMILARITY_THRESHOLD
) -> DataFrame:
    """Cluster domains into the connected components of the audience similarity graph."""
    audiences = spool(_visits(edr).select(DOMAIN, SUBSCRIBER).distinct())
    edges = build_similarity_edges(audiences, DOMAIN, SUBSCRIBER, threshold)
    domains = checkpoint(
        connected_components(audiences.select(DOMAIN).distinct(), edges, DOMAIN)
    )
    sizes = domains.groupBy("component").agg(F.count("*").alias("cluster_size"))
    subscriber_counts = (
        audiences.join(domains, DOMAIN)
        .groupBy("component")
        .agg(F.count_distinct(SUBSCRIBER).alias("cluster_audience"))
    )
    return join_aggregate(
        domains, sizes.join(subscriber_counts, "component"), ["component"]
    ).select(
        DOMAIN,
        F.col("component").alias("cluster_name"),
        "cluster_size",
        "cluster_audience",
    )


def frequent_domain_sets(
    edr: DataFrame, min_support: Fraction = Fraction(2, 100), min_baskets: int = 5
) -> DataFrame:
    """Find frequent itemsets of two or more domains, with one basket per subscriber and day."""
    items = spool(
        filter_with_usage_date(_visits(edr)).select(*SUBSCRIBER_DAY, DOMAIN).distinct()
    )
    basket_count = items.select(*SUBSCRIBER_DAY).distinct().count()
    min_count = max(min_baskets, ceil(min_support * basket_count))

    # Baskets include only frequent domains. There are at most (mean basket size / min_support) of
    # them, which bounds the array size even for a shared login.
    frequent = checkpoint(
        items.groupBy(DOMAIN).count().filter(F.col("count") >= min_count)
    )
    baskets = collect_members(
        join_lookup(items, frequent, DOMAIN), SUBSCRIBER_DAY, DOMAIN, "items"
    )
    return find_frequent_itemsets(baskets, min_count).select(
        F.array_join("items", "/").alias("domain_set"),
        F.size("items").alias("set_size"),
        "baskets",
        F.try_divide("baskets", F.lit(basket_count)).alias("support"),
    )


def domain_rank(
    edr: DataFrame, iterations: int = 20, max_gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Compute each domain's PageRank in the graph of subscriber transitions between domains."""
    records = filter_not_null(_visits(edr), "start_time")
    edges = checkpoint(
        find_transitions(records, SUBSCRIBER, DOMAIN, max_gap)
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )

    def weighted_degree(vertex_col: str, output_col: str) -> DataFrame:
        return edges.groupBy(F.col(vertex_col).alias(DOMAIN)).agg(
            F.sum("weight").alias(output_col)
        )

    return (
        page_rank(records, edges, DOMAIN, iterations)
        .join(weighted_degree("target", "moves_in"), DOMAIN, "left")
        .join(weighted_degree("source", "moves_out"), DOMAIN, "left")
        .select(DOMAIN, "moves_in", "moves_out", "score")
        .fillna(0)
    )


def _visits(edr: DataFrame) -> DataFrame:
    return filter_with_domain(filter_not_null(edr, SUBSCRIBER))
