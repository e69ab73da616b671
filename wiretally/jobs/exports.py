"""Jobs that store a copy, a sample or a summary of the usage table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wiretally.jobs.loads import get_distinct_dates, filter_by_dates
from wiretally.operators.cleanse import with_domain, with_load_date, with_total_bytes
from wiretally.operators.enrich import with_categories, with_gateway_names
from wiretally.plans.estimates import (
    hourly_subscriber_summaries,
    sample_records_by_size,
)
from wiretally.schema import DOWNLINK, GATEWAY, UPLINK
from wiretally.sources.catalog import Table
from wiretally.sources.journal import Journal, merge_once
from wiretally.workspace import checkpoint


def write_by_year(
    records: DataFrame, table_name: str, time_column: str = "start_time"
) -> Table:
    """Append all records to a table partitioned by ``usage_year`` (null for null timestamps)."""
    table = Table(table_name, ("usage_year",), rebalance=False)
    table.append(records.withColumn("usage_year", F.year(time_column)))
    return table


def year_totals(records: DataFrame) -> DataFrame:
    """Compute control totals per ``usage_year`` for a table written by :func:`write_by_year`."""
    return records.groupBy("usage_year").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("record_id").alias("record_ids"),
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
        F.sum(DOWNLINK).alias("downlink_bytes"),
        F.sum(UPLINK).alias("uplink_bytes"),
    )


def write_enriched_records(
    edr: DataFrame, lookup: DataFrame, gateways: DataFrame, database: str
) -> Table:
    """Write one row per record, enriched with domain, categories, gateway names and total bytes.

    The records are not shuffled. The input must include all records for each load date it contains,
    because those partitions are overwritten.
    """
    enriched = with_gateway_names(with_categories(with_domain(edr), lookup), gateways)
    table = Table(f"{database}.enriched_records", ("load_date",), rebalance=False)
    table.replace_partitions(with_load_date(with_total_bytes(enriched)))
    return table


def write_record_sample(edr: DataFrame, database: str) -> Table:
    """Write a size-weighted sample; samples from separate loads combine into a single sample.

    The input must include all records for each load date it contains, because those partitions
    are overwritten.
    """
    table = Table(f"{database}.record_sample", ("load_date",), rebalance=False)
    table.replace_partitions(
        sample_records_by_size(with_load_date(edr), carried=["load_date"])
    )
    return table


def write_subscriber_summaries(
    edr: DataFrame, gateways: DataFrame, database: str
) -> Table:
    """Merge records into the hit count and subscriber HLL sketch for each gateway and hour.

    The input must include all records for each load date it contains. Each load date is merged
    only once, so reruns are idempotent.
    """

    def summarize(records: DataFrame) -> DataFrame:
        summaries = hourly_subscriber_summaries(records, gateways)
        return summaries.withColumn("usage_date", F.col("hour_start").cast("date"))

    def merge_summaries(existing: DataFrame, updates: DataFrame) -> DataFrame:
        grouped = existing.unionByName(updates).groupBy(
            "usage_date", GATEWAY, "hour_start"
        )
        return grouped.agg(
            F.sum("hits").alias("hits"), F.hll_union_agg("sketch").alias("sketch")
        )

    table = Table(f"{database}.hourly_subscriber_summaries", ("usage_date",))
    table.create_for(summarize(edr))
    if pending_dates := Journal(edr.sparkSession, table).pending(
        get_distinct_dates(edr, "loaded_at")
    ):
        first_step, *other_steps = map(str, pending_dates)
        updates = checkpoint(
            summarize(filter_by_dates(edr, "loaded_at", pending_dates))
        )
        merge_once(table, first_step, updates, merge_summaries, also=other_steps)
    return table
