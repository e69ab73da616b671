"""Tonnage per service, with third-party traffic attributed to the site that triggered it.

Usage records have no referrer, so attribution is inferred from timing:

* Hosts are grouped by site, which includes a service's own ``cdn.`` and ``api.`` hosts.
* A site is a *third party* if the operator lists it as a shared site, or if it serves almost no
  pages and nearly always appears just after one of many other sites. This heuristic detects
  trackers, but not CDNs that also serve pages or long streams.
* A request to a third party, to a bare IP address or without a host is attributed to the service
  that the same subscriber most recently requested within a short lookback window.

Under a shared login the most recent service may belong to another user, so attribution is only
correct on average. Every byte is counted exactly once.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiretally.functions.numbers import sum_or_zero
from wiretally.functions.times import MINUTE, time_bucket_index
from wiretally.functions.urls import host_site, is_ip_address, url_host
from wiretally.operators.cleanse import with_total_bytes
from wiretally.operators.enrich import with_categories
from wiretally.operators.joins import join_aggregate, join_lookup
from wiretally.operators.sequences import with_nearest
from wiretally.schema import SUBSCRIBER, TOTAL_BYTES, URL
from wiretally.workspace import checkpoint, spool


@dataclass(frozen=True)
class AttributionRules:
    """Thresholds for third-party detection, and the lookback window for attribution."""

    page_category: str = "text"
    max_page_share: float = 0.05
    # Maximum fraction of a site's subscriber-minutes in which it is the first site requested.
    max_opening_share: float = 0.3
    # Minimum number of distinct sites that it must have followed.
    min_sites_followed: int = 4
    # Subscriber-minutes with more sites may mix several users and are down-weighted proportionally.
    usual_sites_per_minute: int = 6
    reach: timedelta = timedelta(seconds=30)


DEFAULT_RULES = AttributionRules()


def attribute_traffic_to_services(
    edr: DataFrame,
    lookup: DataFrame,
    shared_sites: DataFrame | None = None,
    rules: AttributionRules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row per ``service`` with its own traffic and the traffic attributed to it.

    Unattributed traffic is reported under its own site, in a row whose ``kind`` is
    'third_party', 'address' or 'no_host' instead of 'service'.
    """
    is_attributed = F.col("cause").isNotNull()
    return (
        trace_causes(edr, lookup, shared_sites, rules)
        .groupBy(
            F.coalesce("cause", "site").alias("service"),
            F.when(is_attributed, "service").otherwise(F.col("kind")).alias("kind"),
        )
        .agg(
            F.sum("hits").alias("hits"),
            F.sum("tonnage").alias("tonnage"),
            sum_or_zero(F.when(~is_attributed, F.col("tonnage"))).alias("own_tonnage"),
            sum_or_zero(F.when(is_attributed, F.col("tonnage"))).alias(
                "credited_tonnage"
            ),
            sum_or_zero(F.when(is_attributed, F.col("hits"))).alias("credited_hits"),
        )
    )


def trace_causes(
    edr: DataFrame,
    lookup: DataFrame,
    shared_sites: DataFrame | None = None,
    rules: AttributionRules = DEFAULT_RULES,
) -> DataFrame:
    """Return traffic per subscriber, start time and ``site``, with its ``cause`` if attributed."""
    requests = spool(_aggregate_site_requests(edr, lookup, rules))
    is_traceable = (
        F.coalesce(F.col(SUBSCRIBER) != "", F.lit(False))
        & F.col("start_time").isNotNull()
    )
    sites = _find_third_party_sites(requests.filter(is_traceable), rules)
    if shared_sites is not None:
        sites = sites.union(shared_sites.select(F.lower(F.trim("site")))).distinct()
    third_parties = checkpoint(sites.withColumn("is_third_party", F.lit(True)))
    kind = (
        F.when(F.col("site") == "", "no_host")
        .when(is_ip_address(F.col("site")), "address")
        .when(F.col("is_third_party"), "third_party")
        .otherwise("service")
    )
    requests = join_lookup(requests, third_parties, "site", "left").select(
        SUBSCRIBER, "start_time", "site", kind.alias("kind"), "hits", "tonnage"
    )

    is_service = F.col("kind") == "service"
    services, non_services = (
        requests.filter(is_traceable & cond) for cond in (is_service, ~is_service)
    )
    return _attribute_to_last_service(non_services, services, rules.reach).unionByName(
        requests.filter(~is_traceable | is_service), allowMissingColumns=True
    )


def _attribute_to_last_service(
    requests: DataFrame, services: DataFrame, lookback: timedelta
) -> DataFrame:
    """Add ``cause``: the latest service requested within ``lookback``, using the min site on ties.

    Only distinct timestamps are sorted, so a shared login's many sites never land in one task.
    """
    join_keys = [SUBSCRIBER, "start_time"]
    candidates = services.groupBy(*join_keys).agg(F.min("site").alias("site"))
    request_times = requests.select(*join_keys).distinct()
    causes = with_nearest(request_times, candidates, [SUBSCRIBER], -lookback, "cause")
    return join_aggregate(
        requests, causes.withColumn("cause", F.col("cause.site")), join_keys
    )


def _aggregate_site_requests(
    edr: DataFrame, lookup: DataFrame, rules: AttributionRules
) -> DataFrame:
    """Aggregate traffic by subscriber, start time and site (``''`` if there is no host)."""
    return (
        with_categories(with_total_bytes(edr), lookup)
        .withColumn("host", url_host(F.coalesce(URL, F.lit(""))))
        .groupBy(SUBSCRIBER, "start_time", host_site(F.col("host")).alias("site"))
        .agg(
            F.min("record_id").alias("record_id"),
            F.count("*").alias("hits"),
            F.count_if(F.array_contains("categories", rules.page_category)).alias(
                "pages"
            ),
            sum_or_zero(TOTAL_BYTES).alias("tonnage"),
        )
    )


def _find_third_party_sites(requests: DataFrame, rules: AttributionRules) -> DataFrame:
    """Return sites that serve few pages, follow many others and rarely come first in a minute."""
    minute_keys = [SUBSCRIBER, "slot"]
    site_minutes = (
        requests.filter(F.col("site") != "")
        .withColumn("slot", time_bucket_index(F.col("start_time"), MINUTE))
        .groupBy(*minute_keys, "site")
        .agg(
            F.min("start_time").alias("start_time"),
            F.min("record_id").alias("record_id"),
            F.sum("hits").alias("hits"),
            F.sum("pages").alias("pages"),
        )
    )
    first_site = F.min(F.struct("start_time", "record_id", "site"))["site"]
    weight = F.least(rules.usual_sites_per_minute / F.count("*"), F.lit(1.0))
    first_sites = site_minutes.groupBy(*minute_keys).agg(
        first_site.alias("opener"), weight.alias("weight")
    )
    is_first_site = F.col("site") == F.col("opener")
    weighted_first_count = sum_or_zero(F.when(is_first_site, F.col("weight")))
    return (
        site_minutes.join(first_sites, minute_keys)
        .groupBy("site")
        .agg(
            (F.sum("pages") / F.sum("hits")).alias("page_share"),
            _upper_confidence_bound(weighted_first_count, F.sum("weight")).alias(
                "opening_share"
            ),
            F.count_distinct(F.when(~is_first_site, F.col("opener"))).alias(
                "sites_followed"
            ),
        )
        .filter(F.col("page_share") <= rules.max_page_share)
        .filter(F.col("opening_share") <= rules.max_opening_share)
        .filter(F.col("sites_followed") >= rules.min_sites_followed)
        .select("site")
    )


def _upper_confidence_bound(successes: Column, trials: Column) -> Column:
    """Return the upper 95% confidence bound of a proportion (Agresti and Coull, 1998).

    This prevents a site with few observations from being classified as a third party by chance.
    """
    proportion = (successes + 2) / (trials + 4)
    return proportion + 2 * F.sqrt(proportion * (1 - proportion) / (trials + 4))
