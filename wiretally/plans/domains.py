"""Traffic by domain and host, beyond the standard domain report."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wiretally.functions.headers import reply_class
from wiretally.functions.numbers import percent, sum_or_zero
from wiretally.functions.times import DAY, floor_time
from wiretally.functions.urls import host_site, url_host
from wiretally.operators.aggregate import (
    grouped_sums,
    tonnage_and_hits,
    tonnage_by_keys,
)
from wiretally.operators.cleanse import (
    filter_not_null,
    filter_with_domain,
    filter_with_start_hour,
    filter_with_traffic,
    filter_with_usage_date,
    with_domain,
    with_total_bytes,
)
from wiretally.operators.joins import join_aggregate
from wiretally.operators.ranking import dense_rank_by_measure, unpivot_measures
from wiretally.operators.running import with_running_totals
from wiretally.plans.reports import successful_hits
from wiretally.schema import DOMAIN, DOWNLINK, REPLY_CODE, SUBSCRIBER, TOTAL_BYTES, URL
from wiretally.workspace import checkpoint

_REPLY_CLASSES = {
    "successes": 2,
    "redirects": 3,
    "client_errors": 4,
    "server_errors": 5,
}


def top_domains(domain_report: DataFrame, k: int = 10) -> DataFrame:
    """Return each hour's top ``k`` domains by bytes and by hits from the per-minute domain report.

    A domain in the top ``k`` for only one measure has a null rank for the other.
    """
    ranks = {"tonnage_rank": "tonnage", "hits_rank": "url_hits_count"}
    valid_rows = filter_not_null(domain_report, "hour").filter(F.col(DOMAIN) != "")
    hourly = grouped_sums(valid_rows, ["hour", DOMAIN], list(ranks.values()), prefix="")
    unpivoted = unpivot_measures(hourly, hourly.columns, ranks)
    return (
        dense_rank_by_measure(unpivoted, ["hour", "measure"], "amount", k)
        .groupBy(*hourly.columns)
        .agg(
            *(
                F.min(F.when(F.col("measure") == n, F.col("rank"))).alias(n)
                for n in ranks
            )
        )
    )


def host_tonnage(edr: DataFrame) -> DataFrame:
    """Aggregate traffic by normalised host, with each host's share of its site's tonnage."""
    hosts = checkpoint(
        with_total_bytes(filter_not_null(edr, URL))
        .groupBy(url_host(F.col(URL)).alias("host"))
        .agg(F.count("*").alias("hits"), sum_or_zero(TOTAL_BYTES).alias("tonnage"))
        .withColumn("site", host_site(F.col("host")))
    ).filter(F.col("host") != "")
    # A site can have millions of generated host names, too many for one window partition.
    sites = grouped_sums(hosts, ["site"], ["tonnage"], prefix="site_")
    share = percent("tonnage", "site_tonnage").alias("percent_of_site")
    return join_aggregate(hosts, sites, ["site"]).select(
        "host", "site", "hits", "tonnage", share
    )


def domain_tonnage_rollup(edr: DataFrame) -> DataFrame:
    """Roll up successful traffic and exact subscriber counts per domain by hour, day and overall."""
    hits = filter_with_start_hour(successful_hits(edr))
    periods = {
        "hour": F.col("hour_start"),
        "day": floor_time(F.col("hour_start"), DAY),
        "all": F.lit(None).cast("timestamp_ntz"),
    }
    return (
        tonnage_and_hits(hits, ["hour_start", DOMAIN, SUBSCRIBER])
        .withColumns(periods)
        .unpivot(
            [DOMAIN, SUBSCRIBER, "tonnage", "hits"],
            list(periods),
            "grain",
            "period_start",
        )
        .groupBy("grain", "period_start", DOMAIN)
        .agg(
            F.sum("tonnage").alias("tonnage"),
            F.sum("hits").alias("url_hits_count"),
            F.count_distinct(SUBSCRIBER).alias("subscribers"),
        )
    )


def domain_reply_mix(edr: DataFrame) -> DataFrame:
    """Return each domain's daily HTTP status class counts, error rate and error bytes."""
    records = with_total_bytes(
        with_domain(filter_with_usage_date(filter_not_null(edr, URL)))
    )
    status_class = F.col("reply_class")
    counts = (
        records.withColumn("reply_class", reply_class(F.col(REPLY_CODE)))
        .groupBy("usage_date", DOMAIN)
        .agg(
            F.count("*").alias("hits"),
            *(
                F.count_if(status_class == digit).alias(name)
                for name, digit in _REPLY_CLASSES.items()
            ),
            sum_or_zero(F.when(status_class.isin(4, 5), F.col(TOTAL_BYTES))).alias(
                "error_tonnage"
            ),
        )
    )
    classified_hits = sum(F.col(name) for name in _REPLY_CLASSES)
    return counts.select(
        "usage_date",
        DOMAIN,
        "hits",
        *_REPLY_CLASSES,
        (F.col("hits") - classified_hits).alias("other_codes"),
        percent(F.col("client_errors") + F.col("server_errors"), classified_hits).alias(
            "error_percent"
        ),
        "error_tonnage",
    )


def domain_traffic_ranking(edr: DataFrame) -> DataFrame:
    """Rank domains by bytes with their cumulative share, flagging those that carry the top 80%."""
    domains = tonnage_by_keys(filter_with_traffic(filter_with_domain(edr)), [DOMAIN])
    measures = {"rows": F.lit(1), "bytes": F.col("tonnage").cast("decimal(20, 0)")}
    ranked = with_running_totals(domains, [F.desc("tonnage"), DOMAIN], measures)
    running_bytes = F.col("running_bytes")
    overall_bytes = F.col("overall_bytes")
    return ranked.select(
        DOMAIN,
        "tonnage",
        F.col("running_rows").alias("domain_position"),
        percent(running_bytes.cast("double"), overall_bytes.cast("double")).alias(
            "cumulative_percent"
        ),
        ((running_bytes - F.col("tonnage")) * 100 < overall_bytes * 80).alias(
            "in_top_80"
        ),
    )


def trending_domains(edr: DataFrame, k: int = 20) -> DataFrame:
    """Return each day's top ``k`` domains by day-over-day hit gain, if the previous day has data."""
    daily = checkpoint(
        filter_with_usage_date(filter_with_domain(edr))
        .groupBy("usage_date", DOMAIN)
        .agg(F.count("*").alias("hits"))
    )
    comparable_dates = daily.select(
        F.date_add("usage_date", 1).alias("usage_date")
    ).distinct()
    previous_day_window = (
        Window.partitionBy(DOMAIN)
        .orderBy(F.unix_date("usage_date"))
        .rangeBetween(-1, -1)
    )
    gain = F.col("hits") - F.col("previous_hits")
    rank_window = Window.partitionBy("usage_date").orderBy(gain.desc(), DOMAIN)
    return (
        daily.withColumn(
            "previous_hits", F.zeroifnull(F.sum("hits").over(previous_day_window))
        )
        .filter(gain > 0)
        .withColumn("growth_percent", percent(gain, "previous_hits"))
        .withColumn("trend_rank", F.row_number().over(rank_window))
        .filter(F.col("trend_rank") <= k)
        .join(comparable_dates, "usage_date", "left_semi")
    )


def cache_savings(edr: DataFrame) -> DataFrame:
    """Estimate the downlink bytes per domain that a cache cleared daily would save.

    Objects are keyed by date, URL and size, and every download after the first is a cache hit.
    Duplicate records with the same ``record_id`` count as one download.
    """
    full_downloads = edr.filter((F.col(REPLY_CODE) == "200") & (F.col(DOWNLINK) > 0))
    objects = (
        filter_with_usage_date(full_downloads)
        .groupBy("usage_date", URL, DOWNLINK)
        .agg(F.count_distinct("record_id").alias("downloads"))
    )
    return (
        filter_with_domain(objects)
        .groupBy(DOMAIN)
        .agg(
            F.count("*").alias("objects"),
            F.sum("downloads").alias("downloads"),
            F.sum(F.col("downloads") * F.col(DOWNLINK)).alias("downlink_bytes"),
            F.sum((F.col("downloads") - 1) * F.col(DOWNLINK)).alias("saved_bytes"),
        )
        .withColumn("saved_percent", percent("saved_bytes", "downlink_bytes"))
    )
