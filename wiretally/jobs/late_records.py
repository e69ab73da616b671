"""Incremental updates to aggregate tables for late-arriving records."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wiretally.jobs.loads import get_distinct_dates, filter_by_dates
from wiretally.operators.aggregate import tonnage_by_keys
from wiretally.operators.cleanse import (
    filter_with_start_hour,
    with_load_date,
    with_total_bytes,
)
from wiretally.operators.ranking import top_k_per_group
from wiretally.plans.subscribers import SUBSCRIBER_DAY, subscriber_records
from wiretally.schema import SUBSCRIBER, TOTAL_BYTES
from wiretally.sources.catalog import Table, build_partition_filter
from wiretally.sources.journal import Journal, merge_once
from wiretally.workspace import spool


def daily_usage_table(database: str) -> Table:
    """Return the table of daily hits and tonnage per subscriber, with load metadata."""
    return Table(f"{database}.subscriber_daily_totals", ("usage_date",))


def hourly_top_table(database: str) -> Table:
    """Return the table of top subscribers by total bytes per calendar hour."""
    return Table(f"{database}.hourly_top_subscribers", ("hour_start",))


def merge_usage_loads(
    edr: DataFrame, database: str, load_dates: Sequence[date]
) -> list[date]:
    """Merge completed loads into the daily subscriber totals in load date order.

    Only the affected usage date partitions are rewritten. Previously applied loads are skipped,
    and the rest are aggregated in one scan of ``edr``. Returns the newly merged load dates.
    """
    table = daily_usage_table(database)
    table.create_for(_aggregate_loads(edr))
    journal = Journal(edr.sparkSession, table)
    pending = [
        day
        for day in sorted(set(load_dates))
        if not journal.is_finished(day.isoformat())
    ]
    if pending:
        totals = spool(
            _aggregate_loads(filter_by_dates(edr, "loaded_at", pending)),
            "last_load_date",
        )
        for day in pending:
            load_totals = totals.filter(F.col("last_load_date") == day)
            merge_once(table, day.isoformat(), load_totals, _merge_usage_totals)
    return pending


def _aggregate_loads(records: DataFrame) -> DataFrame:
    """Aggregate daily subscriber usage separately for each load, in the target table's schema."""
    return (
        with_load_date(subscriber_records(records))
        .groupBy(*SUBSCRIBER_DAY, "load_date")
        .agg(F.count("*").alias("hits"), F.sum(TOTAL_BYTES).alias("tonnage"))
        .withColumns(
            {"loads": F.lit(1).cast("long"), "last_load_date": F.col("load_date")}
        )
        .drop("load_date")
    )


def _merge_usage_totals(stored: DataFrame, changes: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("hits", "tonnage", "loads")]
    last_load_date = F.max("last_load_date").alias("last_load_date")
    return (
        stored.unionByName(changes).groupBy(*SUBSCRIBER_DAY).agg(*sums, last_load_date)
    )


def build_hourly_top(edr: DataFrame, database: str, k: int = 10) -> None:
    """Write the top ``k`` subscribers by total bytes for every hour that has records."""
    top_subscribers = _rank_hourly_subscribers(filter_with_start_hour(edr), k)
    hourly_top_table(database).replace_partitions(
        top_subscribers.withColumn("refreshed", F.lit(False))
    )


def refresh_hourly_top(
    edr: DataFrame, new_load: DataFrame, database: str, k: int = 10
) -> None:
    """Recompute rankings for the hours affected by ``new_load`` and mark them as ``refreshed``.

    A late record can move any subscriber into the top ``k``, so those hours are recomputed from
    all their records in ``edr``, which must include the new load.
    """
    affected_date_records = filter_by_dates(
        edr, "start_time", get_distinct_dates(new_load, "start_time")
    )
    hour_filter = build_partition_filter(filter_with_start_hour(new_load), "hour_start")
    top_subscribers = _rank_hourly_subscribers(
        filter_with_start_hour(affected_date_records).filter(hour_filter), k
    )
    hourly_top_table(database).replace_partitions(
        top_subscribers.withColumn("refreshed", F.lit(True))
    )


def _rank_hourly_subscribers(records: DataFrame, k: int) -> DataFrame:
    usage = tonnage_by_keys(with_total_bytes(records), ["hour_start", SUBSCRIBER])
    return top_k_per_group(
        usage, ["hour_start"], SUBSCRIBER, "tonnage", k, "top_by_total"
    )
