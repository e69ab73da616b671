"""Data retention: expire usage records and keep permanent aggregates without subscriber IDs.

Records are partitioned by usage date, then load date. A partition is deleted only after the
summary's journal marks it as merged. Each record is therefore counted exactly once, even with
late-arriving data or interrupted runs.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wiretally.jobs.loads import filter_by_dates
from wiretally.operators.aggregate import add_totals, tonnage_and_hits
from wiretally.operators.cleanse import with_domain, with_load_date, with_total_bytes
from wiretally.schema import GATEWAY_IP, DOMAIN
from wiretally.sources.catalog import Table
from wiretally.sources.journal import Journal, merge_once
from wiretally.workspace import checkpoint

_SUMMARY_KEYS = ["usage_date", DOMAIN, GATEWAY_IP]


def retained_records_table(database: str) -> Table:
    """Return the table of unexpired records. A null start time falls back to the load date."""
    return Table(
        f"{database}.kept_usage_records", ("usage_date", "load_date"), rebalance=False
    )


def summary_table(database: str) -> Table:
    """Return the table of expired hits and tonnage per usage date, domain and gateway address."""
    return Table(f"{database}.expired_usage_summary", ("usage_date",))


def store_loads(edr: DataFrame, database: str, load_dates: Sequence[date]) -> None:
    """Store the records for completed load dates, skipping loads that are already stored."""

    def select_records(dates: Sequence[date]) -> DataFrame:
        records = with_load_date(filter_by_dates(edr, "loaded_at", dates))
        return records.withColumn(
            "usage_date", F.coalesce("start_time", "loaded_at").cast("date")
        )

    table = retained_records_table(database)
    table.create_for(select_records([]))
    summary_table(database).create_for(_totals(select_records([])))
    journal = Journal(edr.sparkSession, table)
    pending_dates = journal.pending(load_dates)
    table.replace_partitions(select_records(pending_dates))
    for day in pending_dates:
        journal.mark_finished(str(day))


def expire_records(spark: SparkSession, database: str, cutoff: date) -> None:
    """Aggregate records with a usage date before ``cutoff`` into the summary, then delete them."""
    retained = retained_records_table(database)
    summary = summary_table(database)
    partition_key = F.concat_ws("_loaded_", "usage_date", "load_date")
    expired = retained.read(spark).filter(F.col("usage_date") < cutoff)
    dates_by_partition = dict(
        expired.select(partition_key, "usage_date").distinct().collect()
    )
    if pending_keys := Journal(spark, summary).pending(dates_by_partition):
        updates = checkpoint(_totals(expired.filter(partition_key.isin(pending_keys))))
        merge_once(
            summary,
            pending_keys[0],
            updates,
            partial(add_totals, keys=_SUMMARY_KEYS),
            also=pending_keys[1:],
        )
    for day in set(dates_by_partition.values()):
        retained.clear_partition(spark, day)


def usage_by_tier(spark: SparkSession, database: str) -> DataFrame:
    """Union the totals for expired (``tier`` 'summary') and retained ('detail') records."""
    summary = (
        summary_table(database).read_all(spark).withColumn("tier", F.lit("summary"))
    )
    detail = _totals(retained_records_table(database).read_all(spark)).withColumn(
        "tier", F.lit("detail")
    )
    return summary.unionByName(detail).select(*_SUMMARY_KEYS, "tier", "hits", "tonnage")


def _totals(records: DataFrame) -> DataFrame:
    return tonnage_and_hits(with_total_bytes(with_domain(records)), _SUMMARY_KEYS)
