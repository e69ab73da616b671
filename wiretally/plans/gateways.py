"""Gateway analyses: top subscribers, point-in-time traffic, handovers and pools."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wiretally.functions.numbers import percent, sum_or_zero
from wiretally.operators.aggregate import (
    collect_members,
    grouped_sums,
    tonnage_and_hits,
    tonnage_by_keys,
)
from wiretally.operators.cleanse import (
    filter_not_null,
    filter_with_start_hour,
    filter_with_usage_date,
    with_total_bytes,
)
from wiretally.operators.enrich import gateway_addresses, explode_by_gateway
from wiretally.operators.graph import connected_components
from wiretally.operators.joins import join_lookup
from wiretally.operators.ranking import dense_rank_by_measure
from wiretally.operators.sequences import find_transitions
from wiretally.schema import GATEWAY_IP, DOWNLINK, GATEWAY, SUBSCRIBER, UPLINK
from wiretally.workspace import checkpoint


def gateway_top_subscribers(
    edr: DataFrame, gateways: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` subscribers per gateway and day, with their share of its tonnage."""
    keys = ["usage_date", GATEWAY]
    records = with_total_bytes(
        filter_with_usage_date(filter_not_null(edr, DOWNLINK, UPLINK))
    )
    usage = checkpoint(
        tonnage_by_keys(explode_by_gateway(records, gateways), [*keys, SUBSCRIBER])
    )
    subscriber_usage = filter_not_null(usage, SUBSCRIBER)
    return (
        dense_rank_by_measure(subscriber_usage, keys, "tonnage", k, "subscriber_rank")
        .join(grouped_sums(usage, keys, ["tonnage"], prefix="gateway_"), keys)
        .withColumn("percent_of_gateway", percent("tonnage", "gateway_tonnage"))
        .drop("gateway_tonnage")
    )


def gateway_tonnage_as_of(edr: DataFrame, rule_history: DataFrame) -> DataFrame:
    """Aggregate hourly traffic per gateway, joining the rules as of each transaction's start time.

    Records whose address had no named gateway at that time are grouped under a null name.
    """
    start = F.col("start_time")
    is_active = (F.col("valid_from") <= start) & F.coalesce(
        start < F.col("valid_to"), F.lit(True)
    )
    records = with_total_bytes(filter_with_start_hour(edr))
    enriched = join_lookup(records, rule_history, GATEWAY_IP, "left", is_active)
    totals = tonnage_and_hits(enriched, ["hour_start", GATEWAY])
    return totals.select("hour_start", GATEWAY, "hits", "tonnage")


def gateway_handovers(
    edr: DataFrame, gateways: DataFrame, max_gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Count handovers between consecutive records, and distinct subscribers, per gateway pair."""
    records = join_lookup(
        filter_not_null(edr, SUBSCRIBER, "start_time"),
        _first_gateway_per_address(gateways),
        GATEWAY_IP,
    )
    return (
        find_transitions(records, SUBSCRIBER, "first_gateway", max_gap)
        .groupBy(
            F.col("source").alias("from_gateway"), F.col("target").alias("to_gateway")
        )
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct(SUBSCRIBER).alias("subscribers"),
        )
    )


def gateway_pools(edr: DataFrame, gateways: DataFrame) -> DataFrame:
    """Group gateways connected by shared addresses into pools, without double counting records."""
    address_owners = _first_gateway_per_address(gateways)
    edges = gateway_addresses(gateways).join(address_owners, GATEWAY_IP)
    pools = connected_components(
        filter_not_null(gateways, GATEWAY).select(GATEWAY).distinct(),
        edges.select(
            F.col(GATEWAY).alias("source"), F.col("first_gateway").alias("target")
        ),
        GATEWAY,
    ).withColumnRenamed("component", "pool_name")
    traffic = (
        address_owners.join(pools, F.col("first_gateway") == F.col(GATEWAY))
        .join(tonnage_and_hits(with_total_bytes(edr), [GATEWAY_IP]), GATEWAY_IP, "left")
        .groupBy("pool_name")
        .agg(
            F.count("*").alias("addresses"),
            sum_or_zero("hits").alias("hits"),
            sum_or_zero("tonnage").alias("tonnage"),
        )
    )
    members = collect_members(pools, ["pool_name"], GATEWAY, "members")
    return members.join(traffic, "pool_name", "left").fillna(0)


def _first_gateway_per_address(gateways: DataFrame) -> DataFrame:
    """Map each address to the lexicographically first gateway that lists it."""
    return (
        gateway_addresses(gateways)
        .groupBy(GATEWAY_IP)
        .agg(F.min(GATEWAY).alias("first_gateway"))
    )
