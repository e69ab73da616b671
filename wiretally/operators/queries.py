"""Standalone queries that run each standard report step on the full tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wiretally.operators import aggregate, cleanse, enrich, ranking
from wiretally.schema import (
    GATEWAY_IP,
    TIME_KEYS,
    DOWNLINK,
    GATEWAY,
    CONTENT_TYPE_HEADER,
    REPLY_CODE,
    SUBSCRIBER,
    UPLINK,
    URL,
)
from wiretally.sources.datasets import load, load_all


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the columns used by the domain report from all records."""
    return load(spark, data_dir, "edr").select(
        *TIME_KEYS, DOWNLINK, UPLINK, URL, REPLY_CODE
    )


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records where both the URL and the content type are non-null."""
    edr = load(spark, data_dir, "edr").select("record_id", URL, CONTENT_TYPE_HEADER)
    return cleanse.filter_not_null(edr, URL, CONTENT_TYPE_HEADER)


def filter_successful_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with a plain 2xx reply code."""
    edr = load(spark, data_dir, "edr").select("record_id", REPLY_CODE)
    return cleanse.filter_successful_hits(edr)


def replace_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return categorized records with the raw header replaced by the category."""
    records = cleanse.replace_columns(
        _load_categorized_records(spark, data_dir), {CONTENT_TYPE_HEADER: "category"}
    )
    return records.select("record_id", CONTENT_TYPE_HEADER)


def with_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's URL and domain."""
    return cleanse.with_domain(load(spark, data_dir, "edr").select("record_id", URL))


def normalize_content_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each record's content type header and strip its parameters."""
    return cleanse.normalize_content_type(
        load(spark, data_dir, "edr").select("record_id", CONTENT_TYPE_HEADER)
    )


def strip_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip enclosing quotes from each record's content type header."""
    return cleanse.strip_quotes(
        load(spark, data_dir, "edr").select("record_id", CONTENT_TYPE_HEADER)
    )


def with_total_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's byte counts and their 64-bit total."""
    edr = load(spark, data_dir, "edr").select("record_id", DOWNLINK, UPLINK)
    return cleanse.with_total_bytes(edr)


def flag_valid_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which numeric fields of each staging row are valid 32-bit integers."""
    flags = {
        "downlink_is_int": DOWNLINK,
        "uplink_is_int": UPLINK,
        "reply_code_is_int": REPLY_CODE,
    }
    staging = load(spark, data_dir, "edr_staging")
    return cleanse.flag_valid_integers(staging, flags).select("line_id", *flags)


def flag_success_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each record's reply code indicates success, by numeric value and by text."""
    return cleanse.flag_success_codes(
        load(spark, data_dir, "edr").select("record_id", REPLY_CODE)
    )


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the start and end times of each staging row as timestamps."""
    staging = load(spark, data_dir, "edr_staging")
    return cleanse.parse_timestamps(staging, ["start_time", "end_time"])


def flatten_gateway_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gateway name, IP address and hit count for each rule condition."""
    edr, gateways = load_all(spark, data_dir, "edr", "gateways")
    hits = edr.groupBy(GATEWAY_IP).count().withColumnRenamed("count", "hits")
    rule_hits = enrich.flatten_gateway_rules(gateways).join(hits, GATEWAY_IP, "left")
    return rule_hits.select(GATEWAY, GATEWAY_IP, "hits").fillna(0)


def join_content_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per record and category of its normalized content type."""
    return _load_categorized_records(spark, data_dir).select(
        "record_id", "content_type", "category"
    )


def join_gateway_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add gateway names, with one row per record and rule condition matching its IP address."""
    enriched = enrich.join_gateway_name(*load_all(spark, data_dir, "edr", "gateways"))
    return enriched.select("record_id", GATEWAY_IP, GATEWAY)


def dedupe_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate records by minute, subscriber, normalized content type and byte counts."""
    records = enrich.filter_with_content_type(load(spark, data_dir, "edr"))
    return enrich.dedupe_records(
        records, [*TIME_KEYS, SUBSCRIBER, "content_type", DOWNLINK, UPLINK]
    )


def grouped_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum downlink and uplink bytes per hour and subscriber."""
    edr = load(spark, data_dir, "edr")
    return aggregate.grouped_sums(edr, ["hour", SUBSCRIBER], [DOWNLINK, UPLINK])


def tonnage_and_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tonnage and hits per hour and reply code."""
    edr = cleanse.with_total_bytes(load(spark, data_dir, "edr"))
    return aggregate.tonnage_and_hits(edr, ["hour", REPLY_CODE])


def tonnage_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total network tonnage per minute."""
    return aggregate.tonnage_by_keys(
        cleanse.with_total_bytes(load(spark, data_dir, "edr")), TIME_KEYS
    )


def percent_of_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each minute's percentage of its hour's tonnage."""
    return aggregate.percent_of_group(tonnage_by_keys(spark, data_dir), ["hour"])


def collect_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the content categories requested by each subscriber."""
    records = _load_categorized_records(spark, data_dir)
    return aggregate.collect_members(records, [SUBSCRIBER], "category", "categories")


def dense_rank_by_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the minutes within each hour by tonnage."""
    minute_tonnage = tonnage_by_keys(spark, data_dir)
    return ranking.dense_rank_by_measure(
        minute_tonnage, ["hour"], "tonnage", output="minute_rank"
    )


def top_k_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's top ten subscribers by uplink bytes."""
    sums = grouped_sums(spark, data_dir)
    return ranking.top_k_per_group(
        sums, ["hour"], SUBSCRIBER, f"sum_{UPLINK}", 10, "by_uplink"
    )


def combine_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's top three subscribers by downlink and by uplink bytes, in two columns."""
    rankings = {"by_downlink": f"sum_{DOWNLINK}", "by_uplink": f"sum_{UPLINK}"}
    return ranking.combine_rankings(
        grouped_sums(spark, data_dir), ["hour"], SUBSCRIBER, rankings, 3
    )


def _load_categorized_records(spark: SparkSession, data_dir: str) -> DataFrame:
    edr, lookup = load_all(spark, data_dir, "edr", "content_types")
    return enrich.join_content_category(enrich.filter_with_content_type(edr), lookup)
