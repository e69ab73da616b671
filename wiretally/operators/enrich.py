"""Enrich usage records with content categories and gateway names.

Neither lookup has unique keys: a content type can have two categories, and an IP address can be
listed twice or under two gateways. Each function documents how it handles multiple matches.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wiretally.operators.aggregate import collect_members
from wiretally.operators.cleanse import filter_not_null, with_content_type
from wiretally.operators.joins import join_lookup
from wiretally.schema import GATEWAY_IP, GATEWAY, CONTENT_TYPE_HEADER


def lookup_entries(lookup: DataFrame) -> DataFrame:
    """Return the distinct ``(content_type, category)`` rows with a non-null, non-empty join key."""
    return (
        lookup.filter(F.col("content_type") != "")
        .select("content_type", "category")
        .distinct()
    )


def lookup_keys(lookup: DataFrame) -> DataFrame:
    """Return the distinct non-null, non-empty ``content_type`` join keys."""
    return lookup.filter(F.col("content_type") != "").select("content_type").distinct()


def collect_categories(lookup: DataFrame) -> DataFrame:
    """Return one row per valid join key, with a sorted array of its non-null ``categories``."""
    valid_entries = lookup.filter(F.col("content_type") != "")
    return collect_members(valid_entries, ["content_type"], "category", "categories")


def filter_with_content_type(records: DataFrame) -> DataFrame:
    """Drop records with a null header and add the normalized header as ``content_type``."""
    cleaned = with_content_type(filter_not_null(records, CONTENT_TYPE_HEADER))
    # Make the join key non-nullable, or the join's null check would normalize every header twice.
    return cleaned.withColumn("content_type", F.coalesce("content_type", F.lit("")))


def join_content_category(records: DataFrame, lookup: DataFrame) -> DataFrame:
    """Join each record to every distinct ``category`` of its ``content_type``, including null."""
    return join_lookup(records, lookup_entries(lookup), "content_type")


def explode_by_category(records: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return one row per raw record and distinct non-null ``category`` of its header."""
    return join_content_category(
        filter_with_content_type(records), filter_not_null(lookup, "category")
    )


def with_categories(records: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``content_type`` and its ``categories`` array, preserving one row per record."""
    joined = join_lookup(
        with_content_type(records), collect_categories(lookup), "content_type", "left"
    )
    return joined.withColumn("categories", F.coalesce("categories", F.array()))


def dedupe_records(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` and drop duplicate rows."""
    return records.select(*columns).distinct()


def flatten_gateway_rules(gateways: DataFrame) -> DataFrame:
    """Explode ``rules`` into one ``ggsn_ip`` row per condition, preserving duplicates."""
    other_columns = [name for name in gateways.columns if name != "rules"]
    rules = gateways.select(*other_columns, F.explode("rules").alias("rule"))
    return rules.select(
        *other_columns, F.explode("rule.conditions.value").alias(GATEWAY_IP)
    )


def gateway_addresses(gateways: DataFrame) -> DataFrame:
    """Return the distinct ``(ggsn_name, ggsn_ip)`` pairs where neither value is null."""
    return filter_not_null(
        flatten_gateway_rules(gateways), GATEWAY, GATEWAY_IP
    ).distinct()


def join_gateway_name(records: DataFrame, gateways: DataFrame) -> DataFrame:
    """Join records to gateway rules on IP address. An address listed twice yields two rows."""
    return join_lookup(records, flatten_gateway_rules(gateways), GATEWAY_IP)


def explode_by_gateway(records: DataFrame, gateways: DataFrame) -> DataFrame:
    """Return one row per record and distinct named gateway matching its IP address."""
    return join_lookup(records, gateway_addresses(gateways), GATEWAY_IP)


def with_gateway_names(records: DataFrame, gateways: DataFrame) -> DataFrame:
    """Add the matching gateways as a sorted ``ggsn_names`` array, preserving one row per record."""
    names_by_ip = collect_members(
        flatten_gateway_rules(gateways), [GATEWAY_IP], GATEWAY, "ggsn_names"
    )
    joined = join_lookup(records, names_by_ip, GATEWAY_IP, "left")
    return joined.withColumn("ggsn_names", F.coalesce("ggsn_names", F.array()))
