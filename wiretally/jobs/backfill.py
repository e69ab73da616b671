"""Resumable backfill of the date-partitioned domain report."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from wiretally.jobs.loads import get_distinct_dates, filter_by_dates
from wiretally.operators.cleanse import filter_with_usage_date
from wiretally.plans.reports import domain_tonnage
from wiretally.schema import TIME_KEYS
from wiretally.sources.catalog import Table
from wiretally.sources.journal import Journal

logger = logging.getLogger(__name__)


def daily_domain_table(database: str) -> Table:
    """Return the domain report table, partitioned by record start date."""
    return Table(f"{database}.daily_tonnage_per_domain", ("usage_date",))


def backfill_domain_report(
    edr: DataFrame,
    database: str,
    dates: Sequence[date] | None = None,
    rerun: bool = False,
    dates_per_write: int = 7,
) -> list[date]:
    """Backfill the domain report for ``dates`` (default: all start dates); return dates written.

    Completed dates are skipped unless ``rerun`` is set. Each date's partition is overwritten, so
    interruptions and reruns never duplicate rows. Each scan processes a batch of
    ``dates_per_write`` dates, and an interruption loses at most one batch.
    """
    table = daily_domain_table(database)
    table.create_for(_build_daily_report(edr))
    journal = Journal(edr.sparkSession, table)
    finished = set() if rerun else journal.finished_steps()
    target_dates = (
        get_distinct_dates(edr, "start_time") if dates is None else sorted(set(dates))
    )
    pending_dates = [day for day in target_dates if day.isoformat() not in finished]

    for offset in range(0, len(pending_dates), dates_per_write):
        batch = pending_dates[offset : offset + dates_per_write]
        table.replace_partitions(
            _build_daily_report(filter_by_dates(edr, "start_time", batch))
        )
        for day in batch:
            journal.mark_finished(day.isoformat())
        logger.info("Backfilled %s from %s to %s", table.name, batch[0], batch[-1])
    return pending_dates


def _build_daily_report(edr: DataFrame) -> DataFrame:
    return domain_tonnage(
        filter_with_usage_date(edr), time_keys=("usage_date", *TIME_KEYS)
    )
