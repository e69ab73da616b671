"""Incremental appends and compaction for the per-load gateway report."""

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wiretally.jobs.loads import filter_by_dates
from wiretally.operators.aggregate import grouped_sums
from wiretally.operators.cleanse import with_load_date
from wiretally.plans.reports import gateway_tonnage
from wiretally.schema import TIME_KEYS, GATEWAY
from wiretally.sources.catalog import Table
from wiretally.sources.journal import Journal
from wiretally.workspace import checkpoint


def gateway_loads_table(database: str) -> Table:
    """Return the per-load report table, partitioned by hour as minute partitions are too small."""
    return Table(f"{database}.gateway_tonnage_by_load", ("hour",))


def append_gateway_reports(
    edr: DataFrame, gateways: DataFrame, database: str, load_dates: Sequence[date]
) -> None:
    """Idempotently append each load's gateway report, using a single scan for all loads.

    Existing rows are preserved. Completed loads are skipped, and only the missing rows are
    appended for an interrupted load.
    """

    def build_reports(dates: Sequence[date]) -> DataFrame:
        records = with_load_date(filter_by_dates(edr, "loaded_at", dates))
        reports = gateway_tonnage(
            records, gateways, time_keys=("load_date", *TIME_KEYS)
        )
        return reports.withColumn("merged_rows", F.lit(1).cast("long"))

    spark = edr.sparkSession
    table = gateway_loads_table(database)
    table.create_for(build_reports([]))
    journal = Journal(spark, table)
    pending_dates = journal.pending(load_dates)
    existing = table.read(spark).filter(F.col("load_date").isin(pending_dates))
    missing = checkpoint(
        build_reports(pending_dates).select(existing.columns).subtract(existing)
    )
    for day in pending_dates:
        table.append(missing.filter(F.col("load_date") == day))
        journal.mark_finished(str(day))


def compact_gateway_report(spark: SparkSession, database: str) -> None:
    """Compact the table to one row per key, with the source row count in ``merged_rows``.

    Merged rows have a null ``load_date``. Rows from an interrupted load are kept separate until
    that load completes.
    """
    table = gateway_loads_table(database)
    journal = Journal(spark, table)
    journal.recover()
    load_date = F.col("load_date")
    is_finished = load_date.cast("string").isin(journal.finished_steps())
    df = table.read(spark).withColumn("load_date", F.when(~is_finished, load_date))
    keys = ["load_date", *TIME_KEYS, GATEWAY]
    sum_cols = ["tonnage", "merged_rows"]
    journal.replace_partitions(
        f"compaction-{uuid.uuid4().hex}", grouped_sums(df, keys, sum_cols, "")
    )
