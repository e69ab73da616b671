"""Grouped sums, counts and percentages. Map-side partial aggregation limits the cost of skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wiretally.functions.numbers import percent
from wiretally.schema import TOTAL_BYTES


def grouped_sums(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], prefix: str = "sum_"
) -> DataFrame:
    """Sum each of ``columns`` per key, prepending ``prefix`` to the output column names."""
    if not columns:
        raise ValueError("Name at least one column to sum")
    return df.groupBy(*keys).agg(
        *(F.sum(name).alias(prefix + name) for name in columns)
    )


def add_totals(stored: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``changes`` to the ``stored`` totals by key. A total is null only if null in both."""
    measures = [name for name in changes.columns if name not in keys]
    return grouped_sums(stored.unionByName(changes), keys, measures, prefix="")


def tonnage_by_keys(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum total bytes per key as ``tonnage``, which is null if all values in the group are null."""
    return records.groupBy(*keys).agg(F.sum(TOTAL_BYTES).alias("tonnage"))


def tonnage_and_hits(
    records: DataFrame, keys: Sequence[str], hits: str = "hits"
) -> DataFrame:
    """Return ``tonnage`` and the record count per key, including records with null total bytes."""
    return records.groupBy(*keys).agg(
        F.sum(TOTAL_BYTES).alias("tonnage"), F.count("*").alias(hits)
    )


def collect_members(
    df: DataFrame, keys: Sequence[str], column: str, output: str
) -> DataFrame:
    """Collect each key's distinct non-null values into a sorted array. Use only for small sets."""
    return df.groupBy(*keys).agg(F.sort_array(F.collect_set(column)).alias(output))


def percent_of_group(
    df: DataFrame,
    keys: Sequence[str],
    column: str = "tonnage",
    output: str = "percent_tonnage",
) -> DataFrame:
    """Add each row's percentage of its group total, or null if the total is zero.

    Each group is processed by a single task, so pre-aggregate the input to a few rows per group.
    """
    return df.withColumn(
        output, percent(column, F.sum(column).over(Window.partitionBy(*keys)))
    )
