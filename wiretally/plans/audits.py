"""Data quality audits of the usage table and its lookups, including the traffic affected."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiretally.functions.headers import is_plain_success, reply_class
from wiretally.functions.numbers import percent, sum_or_zero
from wiretally.functions.times import seconds_between
from wiretally.operators.aggregate import tonnage_and_hits
from wiretally.operators.cleanse import (
    filter_not_null,
    with_content_type,
    with_load_date,
    with_total_bytes,
)
from wiretally.operators.enrich import flatten_gateway_rules, lookup_keys
from wiretally.operators.joins import join_lookup
from wiretally.operators.running import with_running_totals
from wiretally.plans import reports
from wiretally.schema import (
    GATEWAY_IP,
    DOWNLINK,
    GATEWAY,
    CONTENT_TYPE_HEADER,
    REPLY_CODE,
    SUBSCRIBER,
    TOTAL_BYTES,
    UPLINK,
    URL,
)

_INT32_MAX = 2**31 - 1


def _quality_checks() -> dict[str, Column]:
    """Return the failure condition of each row-level check, keyed by check name."""

    def is_false_or_null(condition: Column) -> Column:
        return ~F.coalesce(condition, F.lit(False))

    return {
        "no_subscriber": is_false_or_null(F.col(SUBSCRIBER) != ""),
        "no_url": is_false_or_null(F.col(URL) != ""),
        "no_bytes": F.col(TOTAL_BYTES).isNull(),
        "negative_bytes": F.least(DOWNLINK, UPLINK) < 0,
        "overflow": F.col(TOTAL_BYTES) > _INT32_MAX,
        "bad_clock": is_false_or_null(
            F.col("hour").between(0, 23) & F.col("minute").between(0, 59)
        ),
        "bad_code": reply_class(F.col(REPLY_CODE)).isNull(),
        "bad_times": is_false_or_null(F.col("start_time") <= F.col("end_time")),
    }


def record_quality_profile(edr: DataFrame) -> DataFrame:
    """Count the records that fail each quality check, per load date."""
    checks = _quality_checks()
    by_load_date = with_load_date(with_total_bytes(edr)).groupBy("load_date")
    counts = by_load_date.agg(
        F.count("*").alias("row_count"),
        *(F.count_if(failed).alias(n) for n, failed in checks.items()),
    )
    # Aggregate separately to keep the other counters out of the distinct-id shuffle.
    id_counts = by_load_date.agg(F.count_distinct("record_id").alias("ids"))
    return (
        counts.join(id_counts, "load_date")
        .withColumn("repeated_id", F.col("row_count") - F.col("ids"))
        .unpivot(
            ["load_date", "row_count"],
            [*checks, "repeated_id"],
            "check_name",
            "failed_rows",
        )
        .select("load_date", "check_name", "row_count", "failed_rows")
        .withColumn("failed_percent", percent("failed_rows", "row_count"))
    )


def report_reconciliation(
    edr: DataFrame, lookup: DataFrame, gateways: DataFrame
) -> DataFrame:
    """Reconcile each tonnage report against the usage table, per hour.

    ``dropped_tonnage`` comes from records that the report filters out. ``distortion`` is the
    remaining difference: the net effect of double-counting some records and deduplicating others.
    """
    known_types = lookup_keys(lookup).withColumn("known_type", F.lit(True))
    rule_counts = (
        flatten_gateway_rules(gateways)
        .groupBy(GATEWAY_IP)
        .agg(F.count("*").alias("listings"))
    )
    records = join_lookup(
        with_content_type(with_total_bytes(edr)), known_types, "content_type", "left"
    )
    records = join_lookup(records, rule_counts, GATEWAY_IP, "left")

    total = F.col(TOTAL_BYTES)
    has_url = F.col(URL).isNotNull()
    measures = {
        "input": total,
        "successful": F.when(has_url & is_plain_success(F.col(REPLY_CODE)), total),
        "typed": F.when(has_url & F.col("known_type"), total),
        "listed": F.when(F.col("listings") > 0, total),
        "per_listing": total * F.col("listings"),
    }
    # Only the content report needs a second scan, because it deduplicates records.
    deduplicated = reports.content_records(edr, lookup).select(
        "hour", total.alias("collapsed")
    )
    hourly_totals = (
        records.select(
            "hour", *(measure.alias(name) for name, measure in measures.items())
        )
        .unionByName(deduplicated, allowMissingColumns=True)
        .groupBy("hour")
        .agg(*(sum_or_zero(name).alias(name) for name in (*measures, "collapsed")))
    )

    def reconcile(report: str, included_col: str, reported_col: str) -> Column:
        return F.struct(
            F.lit(report).alias("report"),
            "hour",
            F.col("input").alias("input_tonnage"),
            (F.col("input") - F.col(included_col)).alias("dropped_tonnage"),
            F.col(reported_col).alias("report_tonnage"),
            (F.col(reported_col) - F.col(included_col)).alias("distortion"),
        )

    reconciliations = F.array(
        reconcile("domain_tonnage", "successful", "successful"),
        reconcile("content_share", "typed", "collapsed"),
        reconcile("gateway_tonnage", "listed", "per_listing"),
    )
    return hourly_totals.select(F.inline(reconciliations))


def content_type_traffic(edr: DataFrame) -> DataFrame:
    """Return hits, tonnage and the number of raw ``spellings`` per normalised content type."""
    headers = tonnage_and_hits(
        with_total_bytes(filter_not_null(edr, CONTENT_TYPE_HEADER)),
        [CONTENT_TYPE_HEADER],
    )
    return (
        with_content_type(headers)
        .groupBy("content_type")
        .agg(
            F.sum("hits").alias("hits"),
            F.sum("tonnage").alias("tonnage"),
            F.count("*").alias("spellings"),
        )
    )


def unmatched_content_types(edr: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return content types missing from the lookup, flagging those that match once trimmed."""
    keys = lookup_keys(lookup)
    trimmed_keys = keys.withColumnRenamed("content_type", "trimmed")
    return (
        content_type_traffic(edr)
        .join(keys, "content_type", "left_anti")
        .join(trimmed_keys, F.trim("content_type") == F.col("trimmed"), "left")
        .withColumn("matches_if_trimmed", F.col("trimmed").isNotNull())
        .drop("trimmed")
    )


def lookup_key_audit(edr: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return each content-type lookup key with its traffic and its most severe issue."""
    keys = lookup.groupBy("content_type").agg(
        F.count("*").alias("listings"), F.count_distinct("category").alias("categories")
    )
    traffic = content_type_traffic(edr).filter(F.col("content_type") != "")
    status = (
        F.when(F.coalesce("content_type", F.lit("")) == "", "blank")
        .when(F.col("categories") == 0, "no_category")
        .when(F.col("categories") > 1, "conflict")
        .when(F.col("listings") > 1, "repeated")
        .when(F.col("hits") == 0, "unused")
        .otherwise("ok")
    )
    return (
        keys.join(traffic, "content_type", "left")
        .select("content_type", "listings", "categories", "hits", "tonnage")
        .fillna(0)
        .withColumn("status", status)
    )


def gateway_address_audit(edr: DataFrame, gateways: DataFrame) -> DataFrame:
    """Return each gateway IP in the rules or in the traffic, with its most severe issue."""
    rules = (
        filter_not_null(flatten_gateway_rules(gateways), GATEWAY_IP)
        .groupBy(GATEWAY_IP)
        .agg(
            F.count("*").alias("listings"),
            F.count_distinct(GATEWAY).alias("gateway_count"),
        )
    )
    traffic = tonnage_and_hits(
        with_total_bytes(filter_not_null(edr, GATEWAY_IP)), [GATEWAY_IP]
    )
    status = (
        F.when(F.col("listings") == 0, "unknown")
        .when(F.col("gateway_count") > 1, "shared")
        .when(F.col("listings") > 1, "repeated")
        .when(F.col("hits") == 0, "unused")
        .otherwise("ok")
    )
    return (
        rules.join(traffic, GATEWAY_IP, "full")
        .select(GATEWAY_IP, "listings", "gateway_count", "hits", "tonnage")
        .fillna(0)
        .withColumn("status", status)
    )


def load_delay_profile(edr: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Compute exact percentiles of the delay from ``end_time`` to ``loaded_at``, per gateway IP.

    Percentiles come from a histogram of whole seconds, which avoids sorting the records.
    """
    delay = F.floor(seconds_between(F.col("end_time"), F.col("loaded_at"))).cast("long")
    histogram = (
        filter_not_null(edr, "end_time")
        .groupBy(GATEWAY_IP, delay.alias("delay"))
        .count()
    )
    cumulative = with_running_totals(
        histogram, ["delay"], {"rows": F.col("count")}, [GATEWAY_IP]
    )

    def percentile(rank: int) -> Column:
        reaches_rank = F.col("running_rows") * 100 >= F.col("overall_rows") * rank
        return F.min(F.when(reaches_rank, F.col("delay"))).alias(f"p{rank}_seconds")

    return cumulative.groupBy(GATEWAY_IP).agg(
        F.sum("count").alias("row_count"),
        *(percentile(rank) for rank in (50, 95, 99)),
        F.max("delay").alias("max_seconds"),
        sum_or_zero(F.when(F.col("delay") > late_after_seconds, F.col("count"))).alias(
            "late_rows"
        ),
    )
