"""Operators on each key's records in ``start_time`` order.

Keys can be heavily skewed (a shared login can account for a third of all records), so no window
spans all of a key's records. Records are first split into consecutive chunks, and only the chunk
boundaries are sorted across the whole key.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wiretally.functions.times import time_bucket_index
from wiretally.session import shuffle_partitions


def sessionize_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    gap: timedelta,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Add ``session_start`` to intervals that run from ``start_col`` to ``end_col``.

    An interval continues its key's session if it starts at most ``gap`` after the latest preceding
    end time. Each key is processed in one task, so pre-aggregate by :func:`session_slot`.
    """
    window = Window.partitionBy(*keys).orderBy(start_col)
    max_previous_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_session_start = F.when(
        F.col(start_col) <= max_previous_end + F.lit(gap), None
    ).otherwise(F.col(start_col))
    return (
        intervals.withColumn("_opens", new_session_start)
        .withColumn("session_start", F.max("_opens").over(window))
        .drop("_opens")
    )


def session_slot(time_col: str, gap: timedelta) -> Column:
    """Return a time bucket short enough that a key's rows starting in it always share a session."""
    return time_bucket_index(F.col(time_col), gap).alias("slot")


def with_session_start(
    df: DataFrame, keys: Sequence[str], gap: timedelta, start_col: str, end_col: str
) -> DataFrame:
    """Apply :func:`sessionize_intervals` to any number of rows per slot. Keys must not be null."""
    bucketed = df.withColumn("slot", session_slot(start_col, gap))
    intervals = bucketed.groupBy(*keys, "slot").agg(
        F.min(start_col).alias(start_col), F.max(end_col).alias(end_col)
    )
    session_starts = sessionize_intervals(
        intervals, keys, gap, start_col, end_col
    ).drop(start_col, end_col)
    return bucketed.join(session_starts, [*keys, "slot"]).drop("slot")


def find_transitions(
    records: DataFrame, key: str, state_col: str, max_gap: timedelta
) -> DataFrame:
    """Return a ``(key, source, target)`` row per ``state_col`` change between consecutive records.

    Records are ordered by start time, record ID and state. Records starting more than ``max_gap``
    apart do not form a transition, and duplicates have no effect. The key must not be null.
    """
    # Using the input partition ID as the final sort key splits even large groups of duplicates.
    order_by = ["start_time", "record_id", "place", "origin"]
    partitioned = (
        records.select(key, "start_time", "record_id", F.col(state_col).alias("place"))
        .withColumn("origin", F.spark_partition_id())
        .repartitionByRange(key, *order_by)
        .withColumn("piece", F.spark_partition_id())
        # Hash partitioning for the window could put a hot key's chunks back in one partition.
        .repartitionById(shuffle_partitions(records), "piece")
    )
    lag_expr = F.lag(F.struct("start_time", "place"))
    previous = F.col("before")
    is_transition = (previous["place"] != F.col("place")) & (
        F.col("start_time") <= previous["start_time"] + F.lit(max_gap)
    )
    chunk_window = Window.partitionBy(key, "piece").orderBy(*order_by)
    # Group a key's boundary rows so each chunk's first row can read the previous chunk's last row.
    interior_chunk_id = F.when(~F.col("is_end"), F.col("piece"))
    boundary_window = Window.partitionBy(key, interior_chunk_id).orderBy(
        "piece", previous.isNotNull()
    )
    return (
        partitioned.withColumns(
            {
                "before": lag_expr.over(chunk_window),
                "next": F.lead(key).over(chunk_window),
            }
        )
        .withColumn("is_end", previous.isNull() | F.col("next").isNull())
        .filter(F.col("is_end") | is_transition)
        .withColumn("before", F.coalesce(previous, lag_expr.over(boundary_window)))
        .filter(is_transition)
        .select(key, previous["place"].alias("source"), F.col("place").alias("target"))
    )


def with_nearest(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    tolerance: timedelta,
    output: str,
) -> DataFrame:
    """As-of join each row to the nearest event with the same keys, added as a struct or null.

    A positive ``tolerance`` searches that far forward and a negative one that far backward; both
    include exact ``start_time`` matches. Ties resolve to the event with the lowest values.
    """
    is_forward = tolerance > timedelta(0)
    start_time = F.col("start_time")
    bucket = time_bucket_index(start_time, abs(tolerance))
    payload_columns = [
        name for name in events.columns if name not in (*keys, "start_time")
    ]

    # Replicate each event to its own time bucket and the adjacent one whose rows may match it.
    candidates = events.select(
        *keys,
        start_time,
        F.struct(start_time, *payload_columns).alias("_event"),
        F.explode(F.array(bucket, bucket - 1 if is_forward else bucket + 1)).alias(
            "_slot"
        ),
    )
    timeline = df.withColumn("_slot", bucket).unionByName(
        candidates, allowMissingColumns=True
    )
    asof_window = (
        Window.partitionBy(*keys, "_slot")
        .orderBy(
            start_time.desc() if is_forward else start_time.asc(),
            F.desc_nulls_last("_event"),
        )
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    within_tolerance = F.abs(F.col(output)["start_time"] - start_time) <= F.lit(
        abs(tolerance)
    )
    return (
        timeline.withColumn(
            output, F.last("_event", ignorenulls=True).over(asof_window)
        )
        .filter(F.col("_event").isNull())
        .select(*df.columns, F.when(within_tolerance, F.col(output)).alias(output))
    )
