"""Query entry points that run each analysis on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wiretally.plans import (
    attribution,
    audiences,
    audits,
    capacity,
    completeness,
    content,
    domains,
    estimates,
    gateways,
    lookups,
    referrers,
    reports,
    subscribers,
)
from wiretally.sources.datasets import load, load_all, load_optional
from wiretally.sources.gateway_xml import parse_gateway_files
from wiretally.workspace import checkpoint


def record_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records failing each data quality check, per daily load."""
    return audits.record_quality_profile(load(spark, data_dir, "edr"))


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each tonnage report against the usage table, per hour."""
    edr, lookup, rules = load_all(spark, data_dir, "edr", "content_types", "gateways")
    return audits.report_reconciliation(edr, lookup, rules)


def unmatched_content_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the content types missing from the lookup, with their traffic."""
    edr, lookup = load_all(spark, data_dir, "edr", "content_types")
    return audits.unmatched_content_types(edr, lookup)


def lookup_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate, conflicting and unused keys in the content-type lookup."""
    edr, lookup = load_all(spark, data_dir, "edr", "content_types")
    return audits.lookup_key_audit(edr, lookup)


def gateway_address_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unknown, shared, duplicate and unused gateway addresses."""
    edr, rules = load_all(spark, data_dir, "edr", "gateways")
    return audits.gateway_address_audit(edr, rules)


def load_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile ingestion latency per gateway address."""
    return audits.load_delay_profile(load(spark, data_dir, "edr"))


def content_share_all_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the content share report without deduplicating transactions."""
    edr, lookup = load_all(spark, data_dir, "edr", "content_types")
    return reports.content_share(edr, lookup, dedupe="lookup")


def category_share_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's share of total network bytes per minute."""
    edr, lookup = load_all(spark, data_dir, "edr", "content_types")
    return content.category_share_overall(edr, lookup)


def subscriber_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscriber's top five categories by hits, downlink and uplink bytes."""
    edr, lookup = load_all(spark, data_dir, "edr", "content_types")
    return content.subscriber_top_categories(edr, lookup)


def gateway_category_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a traffic cube by gateway and category, without double counting in subtotals."""
    edr, lookup, rules = load_all(spark, data_dir, "edr", "content_types", "gateways")
    return content.gateway_category_cube(edr, lookup, rules)


def host_tonnage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by parsed URL host and site."""
    return domains.host_tonnage(load(spark, data_dir, "edr"))


def domain_tonnage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up domain traffic and subscribers per hour, per day and overall."""
    return domains.domain_tonnage_rollup(load(spark, data_dir, "edr"))


def domain_reply_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily HTTP status class breakdown and error rate per domain."""
    return domains.domain_reply_mix(load(spark, data_dir, "edr"))


def domain_traffic_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all domains by bytes, with their cumulative share."""
    return domains.domain_traffic_ranking(load(spark, data_dir, "edr"))


def trending_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 fastest-growing domains per day."""
    return domains.trending_domains(load(spark, data_dir, "edr"))


def cache_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the bytes that a daily cache would save per domain."""
    return domains.cache_savings(load(spark, data_dir, "edr"))


def gateway_top_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten subscribers by tonnage per gateway and day."""
    edr, rules = load_all(spark, data_dir, "edr", "gateways")
    return gateways.gateway_top_subscribers(edr, rules)


def gateway_tonnage_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly traffic per gateway, using a point-in-time join to the rule history."""
    edr, files = load_all(spark, data_dir, "edr", "gateway_files")
    history = checkpoint(lookups.gateway_rule_history(parse_gateway_files(files)))
    return gateways.gateway_tonnage_as_of(edr, history)


def gateway_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subscriber handovers between gateways."""
    edr, rules = load_all(spark, data_dir, "edr", "gateways")
    return gateways.gateway_handovers(edr, rules)


def gateway_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pools of gateways that share addresses, with their traffic."""
    edr, rules = load_all(spark, data_dir, "edr", "gateways")
    return gateways.gateway_pools(edr, rules)


def gateway_silent_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of at least 30 minutes in each gateway's records."""
    edr, rules = load_all(spark, data_dir, "edr", "gateways")
    return capacity.gateway_silent_periods(edr, rules)


def gateway_busy_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the busiest 60-minute window per gateway and day."""
    edr, rules = load_all(spark, data_dir, "edr", "gateways")
    return capacity.gateway_busy_hour(edr, rules)


def gateway_p95_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each gateway's daily 95th-percentile and peak bit rate."""
    edr, rules = load_all(spark, data_dir, "edr", "gateways")
    return capacity.gateway_p95_load(edr, rules)


def gateway_traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hourly traffic spikes per gateway, relative to the preceding day."""
    edr, rules = load_all(spark, data_dir, "edr", "gateways")
    return capacity.gateway_traffic_spikes(edr, rules)


def prorated_minute_tonnage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gateway load per minute, prorating long transfers over their duration."""
    edr, rules = load_all(spark, data_dir, "edr", "gateways")
    return capacity.prorated_minute_tonnage(edr, rules)


def peak_open_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent transactions per gateway and hour."""
    edr, rules = load_all(spark, data_dir, "edr", "gateways")
    return capacity.peak_open_transactions(edr, rules)


def subscriber_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily usage per subscriber."""
    return subscribers.subscriber_daily_usage(load(spark, data_dir, "edr"))


def subscriber_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each subscriber's records into browsing sessions."""
    return subscribers.subscriber_sessions(load(spark, data_dir, "edr"))


def subscriber_usage_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum bytes per subscriber percentile band, ranked by descending usage."""
    return subscribers.subscriber_usage_percentiles(load(spark, data_dir, "edr"))


def subscriber_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for each day's cohort of new subscribers."""
    return subscribers.subscriber_retention(load(spark, data_dir, "edr"))


def domain_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of domains with high subscriber overlap."""
    return audiences.domain_affinity(load(spark, data_dir, "edr"))


def similar_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of subscribers with nearly identical domain sets."""
    return audiences.similar_subscribers(load(spark, data_dir, "edr"))


def domain_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster domains by audience overlap."""
    return audiences.domain_clusters(load(spark, data_dir, "edr"))


def frequent_domain_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of domains that a subscriber uses on the same day."""
    return audiences.frequent_domain_sets(load(spark, data_dir, "edr"))


def domain_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each domain's centrality in the graph of subscriber transitions between domains."""
    return audiences.domain_rank(load(spark, data_dir, "edr"))


def attribute_traffic_to_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tonnage per service, including the third-party traffic attributed to it."""
    edr, lookup = load_all(spark, data_dir, "edr", "content_types")
    shared_sites = load_optional(spark, data_dir, "shared_sites")
    return attribution.attribute_traffic_to_services(edr, lookup, shared_sites)


def approx_domain_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct subscribers per domain and day."""
    return estimates.approx_domain_reach(load(spark, data_dir, "edr"))


def approx_transfer_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail download sizes per category."""
    edr, lookup = load_all(spark, data_dir, "edr", "content_types")
    return estimates.approx_transfer_size_quantiles(edr, lookup)


def approx_heavy_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most requested URLs, with estimated counts."""
    return estimates.approx_heavy_urls(load(spark, data_dir, "edr"))


def missing_record_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record ID ranges missing after each daily load, and when they arrived."""
    return completeness.missing_record_ranges(load(spark, data_dir, "edr"))


def request_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each root proxy request with the total traffic of its referrer tree."""
    return referrers.request_trees(load(spark, data_dir, "proxy_requests"))
