"""Helpers for filtering records by start date or load date."""

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wiretally.functions.times import timestamp_ntz_literal
from wiretally.operators.cleanse import filter_not_null


def get_distinct_dates(records: DataFrame, column: str) -> list[date]:
    """Return the sorted, distinct non-null dates in a timestamp column."""
    dates = (
        filter_not_null(records, column).select(F.col(column).cast("date")).distinct()
    )
    return sorted(day for (day,) in dates.collect())


def filter_by_dates(
    records: DataFrame, column: str, dates: Sequence[date]
) -> DataFrame:
    """Return the records whose timestamp in ``column`` falls on one of ``dates``."""
    if not dates:
        return records.filter(F.lit(False))
    # A range predicate on the uncast column lets ORC skip stripes using their statistics.
    start = timestamp_ntz_literal(min(dates))
    end = timestamp_ntz_literal(datetime.combine(max(dates), time.max))
    timestamp = F.col(column)
    date_filter = timestamp.cast("date").isin(
        [timestamp_ntz_literal(day).cast("date") for day in dates]
    )
    return records.filter(timestamp.between(start, end) & date_filter)
