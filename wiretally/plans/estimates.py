"""Approximate aggregations using mergeable sketches and sampling to avoid a full shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiretally.functions.numbers import int_div
from wiretally.functions.times import HOUR
from wiretally.functions.urls import url_resource
from wiretally.operators.cleanse import (
    filter_not_null,
    filter_with_domain,
    filter_with_start_hour,
    filter_with_traffic,
    filter_with_usage_date,
)
from wiretally.operators.enrich import explode_by_category, explode_by_gateway
from wiretally.operators.joins import join_lookup
from wiretally.operators.ranges import explode_range
from wiretally.schema import (
    GATEWAY_IP,
    DOMAIN,
    DOWNLINK,
    GATEWAY,
    SUBSCRIBER,
    TOTAL_BYTES,
    URL,
)
from wiretally.workspace import checkpoint

# 2**14 HyperLogLog registers: at most 16 kB per sketch, with a standard error below 1%.
_HLL_LG_CONFIG_K = 14
# A KLL sketch of this size has a rank error below 0.15% at 99% confidence.
_KLL_SIZE = 2000
_MERGE_GROUPS = 128
# Few records are delivered more than this many times.
_USUAL_COPIES = 3


def _with_merge_group(df: DataFrame) -> DataFrame:
    """Bucket input partitions into a ``group`` column so no single task merges every sketch."""
    return df.withColumn("group", F.spark_partition_id() % _MERGE_GROUPS)


def _subscriber_sketch() -> Column:
    # Hash first, because the sketch ignores empty strings.
    return F.hll_sketch_agg(F.xxhash64(SUBSCRIBER), _HLL_LG_CONFIG_K)


def approx_domain_reach(edr: DataFrame) -> DataFrame:
    """Return exact hit counts and approximate distinct subscribers per domain and day."""
    return (
        filter_with_usage_date(filter_with_domain(filter_not_null(edr, SUBSCRIBER)))
        .groupBy("usage_date", DOMAIN)
        .agg(
            F.count("*").alias("hits"),
            F.hll_sketch_estimate(_subscriber_sketch()).alias("subscribers"),
        )
    )


def hourly_subscriber_summaries(edr: DataFrame, gateways: DataFrame) -> DataFrame:
    """Return hit counts and a bounded-size HLL ``sketch`` of subscribers per gateway and hour."""
    return (
        explode_by_gateway(
            filter_with_start_hour(filter_not_null(edr, SUBSCRIBER)), gateways
        )
        .groupBy(GATEWAY, "hour_start")
        .agg(F.count("*").alias("hits"), _subscriber_sketch().alias("sketch"))
    )


def approx_active_subscribers(summaries: DataFrame) -> DataFrame:
    """Estimate hourly and rolling 24-hour distinct subscribers per gateway from hourly summaries.

    An hour may have several summaries, for example one from each load.
    """
    last_window_end = F.col("hour_start") + F.lit(23 * HOUR)
    window_ends = F.sequence("hour_start", last_window_end, F.lit(HOUR))
    is_current_hour = F.col("hour_start") == F.col("window_end")

    def estimate_subscribers(sketch: Column) -> Column:
        return F.hll_sketch_estimate(
            F.hll_union_agg(sketch, allowDifferentLgConfigK=True)
        )

    return (
        summaries.withColumn("window_end", F.explode(window_ends))
        .groupBy(GATEWAY, "window_end")
        .agg(
            F.sum(F.when(is_current_hour, F.col("hits"))).alias("hits"),
            estimate_subscribers(F.when(is_current_hour, F.col("sketch"))).alias(
                "subscribers_1h"
            ),
            estimate_subscribers(F.col("sketch")).alias("subscribers_24h"),
        )
        .filter(F.col("hits").isNotNull())
        .withColumnRenamed("window_end", "hour_start")
    )


def approx_transfer_size_quantiles(edr: DataFrame, lookup: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile download size per category."""
    quantiles = {"p50_bytes": 0.5, "p90_bytes": 0.9, "p99_bytes": 0.99}
    quantile_cols = [
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank)).alias(name)
        for name, rank in quantiles.items()
    ]
    return (
        _with_merge_group(explode_by_category(edr.filter(F.col(DOWNLINK) >= 0), lookup))
        .groupBy("category", "group")
        .agg(
            F.count("*").alias("hits"),
            F.max(DOWNLINK).cast("long").alias("max_bytes"),
            F.kll_sketch_agg_bigint(DOWNLINK, _KLL_SIZE).alias("sketch"),
        )
        .groupBy("category")
        .agg(
            F.sum("hits").alias("hits"),
            F.max("max_bytes").alias("max_bytes"),
            F.kll_merge_agg_bigint("sketch", _KLL_SIZE).alias("sketch"),
        )
        .select("category", "hits", "max_bytes", *quantile_cols)
    )


def approx_heavy_urls(edr: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Find resources with at least ``1 / inverse_support`` of all requests, in a single pass.

    The count error is less than a quarter of that threshold, so there are no false negatives, and
    no resource below half the threshold is returned.
    """
    # A frequent-items sketch with m counters has an error of at most 2.7 / m of all requests.
    num_counters = F.lit(12 * inverse_support)
    sketch = F.call_function("approx_top_k_accumulate", F.col("resource"), num_counters)
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), num_counters
    )
    top_k = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(2 * inverse_support)
    )
    return (
        _with_merge_group(edr.select(url_resource(F.col(URL)).alias("resource")))
        .filter(F.col("resource") != "")
        .groupBy("group")
        .agg(sketch.alias("sketch"), F.count("*").alias("hits"))
        # Group by a constant so empty input returns no rows; merging zero sketches would fail.
        .groupBy(F.lit("all"))
        .agg(merged_sketch.alias("sketch"), F.sum("hits").alias("total_hits"))
        .select(F.inline(top_k).alias("resource", "estimated_hits"), "total_hits")
        .filter(F.col("estimated_hits") >= F.col("total_hits") * 0.75 / inverse_support)
    )


def sample_records_by_size(
    edr: DataFrame,
    threshold: int = 1_000_000,
    seed: int = 0,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Sample records so ``estimated_bytes`` sums to an unbiased estimate of any group's tonnage.

    A record is sampled with probability ``total_bytes / threshold``, so large ones are always kept
    (threshold sampling: Duffield, Lund and Thorup, "Learn More, Sample Less", 2005). Sampling uses
    a hash of the record, so it is independent of row order and task retries. For records that can't
    be sampled, only the hash is shuffled. The ``carried`` columns are passed through to the output.
    """
    columns = ["record_id", SUBSCRIBER, GATEWAY_IP, "total_bytes", *carried]
    records = filter_with_traffic(edr).withColumnRenamed(TOTAL_BYTES, "total_bytes")
    records = records.select(*columns, F.xxhash64(F.lit(seed), *columns).alias("hash"))

    # Duplicates share a hash and would all be kept or all be dropped. Instead, use the hash to
    # stochastically round the expected number of sampled copies to an adjacent integer.
    def get_sample_count(num_copies: Column) -> Column:
        capped_bytes = num_copies * F.least("total_bytes", F.lit(threshold))
        return int_div(capped_bytes + F.pmod("hash", F.lit(threshold)), threshold)

    hot_keys = checkpoint(
        records.groupBy("hash").count().filter(F.col("count") > _USUAL_COPIES)
    )
    max_copies = F.coalesce("count", F.lit(_USUAL_COPIES))
    candidates = join_lookup(records, hot_keys, "hash", "left").filter(
        get_sample_count(max_copies) > 0
    )
    copy_counts = candidates.groupBy(*records.columns).count()
    sample = explode_range(
        copy_counts, F.lit(1).cast("long"), get_sample_count(F.col("count")), "copy"
    )
    weight = F.greatest("total_bytes", F.lit(threshold))
    return sample.select(*columns, weight.alias("estimated_bytes"))
