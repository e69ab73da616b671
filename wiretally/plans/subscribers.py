"""Usage per subscriber. Subscriber names are matched exactly, and null subscribers are excluded."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wiretally.functions.numbers import ceil_div, percent, sum_or_zero
from wiretally.functions.times import MINUTE, time_bucket_index
from wiretally.functions.urls import url_domain
from wiretally.operators.aggregate import tonnage_by_keys
from wiretally.operators.cleanse import (
    filter_not_null,
    filter_with_traffic,
    filter_with_usage_date,
    with_total_bytes,
)
from wiretally.operators.running import with_running_totals
from wiretally.operators.sequences import session_slot, with_session_start
from wiretally.schema import DOMAIN, DOWNLINK, SUBSCRIBER, TOTAL_BYTES, UPLINK, URL
from wiretally.workspace import checkpoint

SUBSCRIBER_DAY = (SUBSCRIBER, "usage_date")


def subscriber_records(edr: DataFrame) -> DataFrame:
    """Keep records with a subscriber and start time; add date, total bytes and nullable domain."""
    records = with_total_bytes(filter_with_usage_date(filter_not_null(edr, SUBSCRIBER)))
    return records.withColumn(DOMAIN, F.nullif(url_domain(F.col(URL)), F.lit("")))


def subscriber_daily_usage(edr: DataFrame) -> DataFrame:
    """Summarize bytes, active minutes, top domain and running total per subscriber and day."""
    records = subscriber_records(edr).withColumn(
        "slot", time_bucket_index(F.col("start_time"), MINUTE)
    )
    measures = {
        "downlink_bytes": DOWNLINK,
        "uplink_bytes": UPLINK,
        "tonnage": TOTAL_BYTES,
    }
    # Aggregate each day by domain (with a null slot) and by minute in a single scan.
    grouping_sets = [[*SUBSCRIBER_DAY, DOMAIN], [*SUBSCRIBER_DAY, "slot"]]
    daily_usage = (
        records.groupingSets(grouping_sets, *SUBSCRIBER_DAY, DOMAIN, "slot")
        .agg(*(sum_or_zero(column).alias(name) for name, column in measures.items()))
        .groupBy(*SUBSCRIBER_DAY)
        .agg(
            *(
                F.sum(F.when(F.isnull("slot"), F.col(name))).alias(name)
                for name in measures
            ),
            F.count("slot").alias("active_minutes"),
            F.count(DOMAIN).alias("domains"),
            _first_domain(-F.col("tonnage")).alias("top_domain"),
        )
    )
    running_window = Window.partitionBy(SUBSCRIBER).orderBy("usage_date")
    return daily_usage.select(
        *SUBSCRIBER_DAY,
        *measures,
        F.sum("tonnage").over(running_window).alias("running_tonnage"),
        "active_minutes",
        "domains",
        "top_domain",
    )


def subscriber_sessions(
    edr: DataFrame, max_gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Sessionize each subscriber's records, allowing up to ``max_gap`` between start times."""
    partial_aggs = (
        subscriber_records(edr)
        .groupBy(SUBSCRIBER, session_slot("start_time", max_gap), DOMAIN)
        .agg(
            F.min("start_time").alias("first"),
            F.max("start_time").alias("last"),
            F.min(F.struct("start_time", "record_id"))["record_id"].alias("first_id"),
            F.count("*").alias("hits"),
            F.sum(TOTAL_BYTES).alias("tonnage"),
        )
    )
    return (
        with_session_start(
            checkpoint(partial_aggs), [SUBSCRIBER], max_gap, "first", "last"
        )
        .groupBy(SUBSCRIBER, "session_start")
        .agg(
            F.max("last").alias("session_end"),
            F.sum("hits").alias("hits"),
            F.sum("tonnage").alias("tonnage"),
            F.count_distinct(DOMAIN).alias("domains"),
            _first_domain(F.col("first"), F.col("first_id")).alias("entry_domain"),
        )
    )


def subscriber_usage_percentiles(edr: DataFrame, num_bands: int = 100) -> DataFrame:
    """Compute bytes and cumulative share per subscriber percentile band, highest usage first."""
    usage = tonnage_by_keys(
        filter_with_traffic(filter_not_null(edr, SUBSCRIBER)), [SUBSCRIBER]
    )
    measures = {"rows": F.lit(1), "bytes": F.col("tonnage")}
    band = ceil_div(F.col("running_rows") * num_bands, F.col("overall_rows"))
    return (
        with_running_totals(usage, [F.desc("tonnage"), SUBSCRIBER], measures)
        .groupBy(band.cast("int").alias("band"))
        .agg(
            F.count("*").alias("subscribers"),
            F.min("tonnage").alias("min_usage"),
            F.max("tonnage").alias("max_usage"),
            F.sum("tonnage").alias("tonnage"),
            F.max(percent("running_bytes", "overall_bytes")).alias(
                "cumulative_percent"
            ),
        )
    )


def subscriber_retention(edr: DataFrame) -> DataFrame:
    """Compute daily retention for cohorts of subscribers grouped by first-seen date."""
    active_days = subscriber_records(edr).select(*SUBSCRIBER_DAY).distinct()
    # Every member is active on the cohort's first day, so the maximum is the cohort size.
    cohort_size = F.max("active_subscribers").over(Window.partitionBy("cohort_date"))
    first_seen = F.min("usage_date").over(Window.partitionBy(SUBSCRIBER))
    return (
        active_days.withColumn("cohort_date", first_seen)
        .groupBy(
            "cohort_date", F.datediff("usage_date", "cohort_date").alias("days_later")
        )
        .agg(F.count("*").alias("active_subscribers"))
        .select(
            "cohort_date",
            "days_later",
            cohort_size.alias("cohort_size"),
            "active_subscribers",
        )
        .withColumn("retained_percent", percent("active_subscribers", "cohort_size"))
    )


def _first_domain(*sort_keys: Column) -> Column:
    """Return an aggregate for the first non-null domain by ``sort_keys``, breaking ties by name."""
    return F.min(F.when(F.col(DOMAIN).isNotNull(), F.struct(*sort_keys, DOMAIN)))[
        DOMAIN
    ]
