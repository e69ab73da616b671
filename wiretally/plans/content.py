"""Traffic by content category, beyond the two standard content reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wiretally.functions.numbers import percent
from wiretally.operators.aggregate import tonnage_and_hits
from wiretally.operators.cleanse import filter_not_null, with_total_bytes
from wiretally.operators.enrich import (
    explode_by_category,
    with_categories,
    with_gateway_names,
)
from wiretally.operators.ranking import dense_rank_by_measure, unpivot_measures
from wiretally.schema import (
    TIME_KEYS,
    DOWNLINK,
    GATEWAY,
    SUBSCRIBER,
    TOTAL_BYTES,
    UPLINK,
)


def category_share_overall(edr: DataFrame, lookup: DataFrame) -> DataFrame:
    """Compute each category's share of total network bytes per minute; null is uncategorised.

    A record with two categories counts towards both but only once in the denominator, so a
    minute's shares can sum to more than 100%.
    """
    records = with_categories(with_total_bytes(edr), lookup).select(
        *TIME_KEYS,
        TOTAL_BYTES,
        F.posexplode_outer("categories").alias("position", "category")
    )
    is_first_category = F.zeroifnull("position") == 0
    totals = records.groupBy(*TIME_KEYS, "category").agg(
        F.sum(TOTAL_BYTES).alias("tonnage"),
        F.sum(F.when(is_first_category, F.col(TOTAL_BYTES))).alias("counted_once"),
    )
    network_total = F.sum("counted_once").over(Window.partitionBy(*TIME_KEYS))
    return totals.withColumn("percent_overall", percent("tonnage", network_total)).drop(
        "counted_once"
    )


def subscriber_top_categories(
    edr: DataFrame, lookup: DataFrame, k: int = 5
) -> DataFrame:
    """Return each subscriber's overall top ``k`` categories by hits, downlink and uplink."""
    totals = (
        explode_by_category(filter_not_null(edr, SUBSCRIBER), lookup)
        .groupBy(SUBSCRIBER, "category")
        .agg(
            F.count("*").alias("hits"),
            F.sum(DOWNLINK).alias("down"),
            F.sum(UPLINK).alias("up"),
        )
    )
    measures = {"hits": "hits", "downlink": "down", "uplink": "up"}
    unpivoted = unpivot_measures(totals, [SUBSCRIBER, "category"], measures)
    ranked = dense_rank_by_measure(
        unpivoted, [SUBSCRIBER, "measure"], "amount", k, "category_rank"
    )
    return ranked.select(SUBSCRIBER, "measure", "category", "amount", "category_rank")


def gateway_category_cube(
    edr: DataFrame, lookup: DataFrame, gateways: DataFrame
) -> DataFrame:
    """Aggregate traffic by gateway and category, with subtotals and a grand total.

    A plain ``cube`` would double-count a record with two gateways or categories in the subtotals.
    Instead, a null meaning "all gateways" or "all categories" is appended to each array.
    """
    records = with_gateway_names(
        with_categories(with_total_bytes(edr), lookup), gateways
    )
    matched = records.filter((F.size("ggsn_names") > 0) & (F.size("categories") > 0))
    subtotal_key = F.lit(None).cast("string")
    has_gateway = F.col(GATEWAY).isNotNull()
    has_category = F.col("category").isNotNull()
    grain = (
        F.when(has_gateway & has_category, "both")
        .when(has_gateway, "gateway")
        .when(has_category, "category")
        .otherwise("all")
    )
    return (
        tonnage_and_hits(matched, ["ggsn_names", "categories", SUBSCRIBER])
        .withColumn(GATEWAY, F.explode(F.array_append("ggsn_names", subtotal_key)))
        .withColumn("category", F.explode(F.array_append("categories", subtotal_key)))
        .groupBy(GATEWAY, "category")
        .agg(
            F.sum("hits").alias("hits"),
            F.count_distinct(SUBSCRIBER).alias("subscribers"),
            F.sum("tonnage").alias("tonnage"),
        )
        .select(grain.alias("grain"), "*")
    )
