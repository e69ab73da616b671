"""The five standard traffic reports.

Reports group by the stored hour and minute, which aggregates across days; pass other ``time_keys``
to separate days. Totals differ between reports: only the domain report filters on the reply code,
and reports that join a lookup drop unmatched records.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame

from wiretally.operators.aggregate import (
    grouped_sums,
    percent_of_group,
    tonnage_and_hits,
    tonnage_by_keys,
)
from wiretally.operators.cleanse import (
    filter_not_null,
    filter_successful_hits,
    with_domain,
    with_total_bytes,
)
from wiretally.operators.enrich import (
    dedupe_records,
    filter_with_content_type,
    join_content_category,
    join_gateway_name,
)
from wiretally.operators.ranking import combine_rankings, combine_small_rankings
from wiretally.schema import (
    TIME_KEYS,
    DOMAIN,
    DOWNLINK,
    GATEWAY,
    CONTENT_TYPE_HEADER,
    SUBSCRIBER,
    TOTAL_BYTES,
    UPLINK,
    URL,
)

# "records" deduplicates transactions on the report's keys, content type and byte counts.
# "lookup" counts every transaction and deduplicates only the lookup rows.
DedupeMode = Literal["records", "lookup"]

BYTE_MEASURES = (DOWNLINK, UPLINK, TOTAL_BYTES)

# Maps each list column of the two top-k reports to the sum that it is ranked by.
TOP_LISTS = {f"max_sum_{measure}": f"sum_{measure}" for measure in BYTE_MEASURES}


def successful_hits(edr: DataFrame) -> DataFrame:
    """Return the input records of the domain report, with their domain and total bytes."""
    return with_total_bytes(
        with_domain(filter_successful_hits(filter_not_null(edr, URL)))
    )


def domain_tonnage(edr: DataFrame, time_keys: Sequence[str] = TIME_KEYS) -> DataFrame:
    """Aggregate bytes and hits of successful requests per minute and domain."""
    return tonnage_and_hits(
        successful_hits(edr), [*time_keys, DOMAIN], hits="url_hits_count"
    )


def content_records(
    edr: DataFrame,
    lookup: DataFrame,
    dedupe: DedupeMode = "records",
    time_keys: Sequence[str] = TIME_KEYS,
) -> DataFrame:
    """Return the input of the content share report, with one row per record and category."""
    records = with_domain(filter_not_null(edr, URL))
    return _categorize_records(records, lookup, [*time_keys, DOMAIN], dedupe)


def content_tonnage(
    edr: DataFrame,
    lookup: DataFrame,
    dedupe: DedupeMode = "records",
    time_keys: Sequence[str] = TIME_KEYS,
) -> DataFrame:
    """Sum bytes per minute, domain and content category (output as ``http_content_type``)."""
    records = content_records(edr, lookup, dedupe, time_keys)
    sums = tonnage_by_keys(records, [*time_keys, DOMAIN, "category"])
    return sums.withColumnRenamed("category", CONTENT_TYPE_HEADER)


def content_share(
    edr: DataFrame,
    lookup: DataFrame,
    dedupe: DedupeMode = "records",
    time_keys: Sequence[str] = TIME_KEYS,
) -> DataFrame:
    """Compute each category's bytes and share of a domain's categorized bytes, per minute."""
    return percent_of_group(
        content_tonnage(edr, lookup, dedupe, time_keys), [*time_keys, DOMAIN]
    )


def gateway_tonnage(
    edr: DataFrame, gateways: DataFrame, time_keys: Sequence[str] = TIME_KEYS
) -> DataFrame:
    """Sum bytes per minute and gateway. A record counts once per matching address entry."""
    enriched = join_gateway_name(with_total_bytes(edr), gateways)
    return tonnage_by_keys(enriched, [*time_keys, GATEWAY])


def top_subscribers(
    edr: DataFrame, k: int = 10, time_keys: Sequence[str] = ("hour",)
) -> DataFrame:
    """Return the top ``k`` subscribers per hour by downlink, uplink and total bytes."""
    sums = grouped_sums(with_total_bytes(edr), [*time_keys, SUBSCRIBER], BYTE_MEASURES)
    return combine_rankings(sums, time_keys, SUBSCRIBER, TOP_LISTS, k)


def top_content_types(
    edr: DataFrame,
    lookup: DataFrame,
    k: int = 5,
    dedupe: DedupeMode = "records",
    time_keys: Sequence[str] = TIME_KEYS,
) -> DataFrame:
    """Return the top ``k`` categories per subscriber and minute for each byte measure."""
    keys = [*time_keys, SUBSCRIBER]
    sums = grouped_sums(
        _categorize_records(edr, lookup, keys, dedupe),
        [*keys, "category"],
        BYTE_MEASURES,
    )
    # Regardless of subscriber volume, each group now has at most one row per lookup category.
    return combine_small_rankings(sums, keys, "category", TOP_LISTS, k)


def _categorize_records(
    records: DataFrame, lookup: DataFrame, keys: Sequence[str], dedupe: DedupeMode
) -> DataFrame:
    """Apply the ``dedupe`` mode and return one row per transaction and matching category."""
    if dedupe not in ("records", "lookup"):
        raise ValueError(f"dedupe is 'records' or 'lookup', not {dedupe!r}")
    valid_records = filter_with_content_type(records)
    if dedupe == "records":
        valid_records = dedupe_records(
            valid_records, [*keys, "content_type", DOWNLINK, UPLINK]
        )
    return with_total_bytes(join_content_category(valid_records, lookup))
