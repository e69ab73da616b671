"""Build the hourly gateway report and restate it when rule versions arrive out of order.

Files arrive in ``file_id`` order. A version is *late* if a previously received version has the
same or a later effective time, meaning that it changes the rules retroactively.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wiretally.functions.times import HOUR, MICROSECOND, floor_time
from wiretally.plans.gateways import gateway_tonnage_as_of
from wiretally.plans.lookups import gateway_rule_history
from wiretally.schema import GATEWAY
from wiretally.sources.catalog import Table, build_partition_filter
from wiretally.workspace import checkpoint


def hourly_report_table(database: str) -> Table:
    """Return the table of hourly gateway hits and tonnage, using rules as of record start time."""
    return Table(f"{database}.hourly_gateway_tonnage", ("hour_start",))


def with_late_flag(parsed_files: DataFrame) -> DataFrame:
    """Filter to well-formed files and add an ``is_late`` flag."""
    rule_versions = parsed_files.filter(F.col("reject_reason").isNull())
    # The unpartitioned window only processes one ID and one timestamp per file.
    preceding_window = Window.orderBy("file_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    is_late = F.coalesce(
        F.max("valid_from").over(preceding_window) >= F.col("valid_from"), F.lit(False)
    )
    return rule_versions.join(
        rule_versions.select("file_id", is_late.alias("is_late")), "file_id"
    )


def build_hourly_report(edr: DataFrame, parsed_files: DataFrame, database: str) -> None:
    """Compute and write all hourly partitions of the report."""
    hourly_report_table(database).replace_partitions(_compute_report(edr, parsed_files))


def restate_hourly_report(
    edr: DataFrame, parsed_files: DataFrame, database: str
) -> None:
    """Recompute the hours affected by late rule versions and overwrite the changed partitions.

    Partitions missing after an interrupted run also count as changed, so a rerun restores them.
    """
    table = hourly_report_table(database)
    periods = _get_late_periods(parsed_files)
    recomputed = checkpoint(
        _compute_report(
            edr.filter(_in_affected_hours("start_time", periods)), parsed_files
        )
    )
    stored = table.read(edr.sparkSession).filter(
        _in_affected_hours("hour_start", periods)
    )
    row_counts = recomputed.unionByName(stored).groupBy(*recomputed.columns).count()
    partition_filter = build_partition_filter(
        row_counts.filter(F.col("count") == 1), "hour_start"
    )
    table.replace_partitions(recomputed.filter(partition_filter))


def compare_versions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two report versions, returning each row's old values, new values and ``outcome``."""
    value_columns = ["old_hits", "old_tonnage", "hits", "tonnage"]
    old = old.withColumnsRenamed({"hits": "old_hits", "tonnage": "old_tonnage"})
    outcome = (
        F.when(F.col("old_hits").isNull(), "inserted")
        .when(F.col("hits").isNull(), "deleted")
        .when(F.expr("old_hits = hits AND old_tonnage <=> tonnage"), "kept")
        .otherwise("updated")
    )
    return (
        old.unionByName(new, allowMissingColumns=True)
        .groupBy("hour_start", GATEWAY)
        .agg(*(F.max(name).alias(name) for name in value_columns))
        .withColumn("outcome", outcome)
    )


def _compute_report(edr: DataFrame, parsed_files: DataFrame) -> DataFrame:
    return gateway_tonnage_as_of(edr, checkpoint(gateway_rule_history(parsed_files)))


def _get_late_periods(parsed_files: DataFrame) -> list[tuple[str, str | None]]:
    """Return ``(valid_from, valid_to)`` for each late rule version that takes effect."""
    effective_versions = (
        with_late_flag(parsed_files)
        .groupBy("valid_from")
        .agg(F.max_by("is_late", "file_id").alias("is_late"))
        .withColumn("valid_to", F.lead("valid_from").over(Window.orderBy("valid_from")))
    )
    bounds = [F.col(name).cast("string") for name in ("valid_from", "valid_to")]
    return effective_versions.filter("is_late").select(*bounds).collect()


def _in_affected_hours(column: str, periods: list[tuple[str, str | None]]) -> Column:
    """Build a predicate for timestamps in hours overlapping any period. Supports scan pruning."""

    def build_period_filter(valid_from: str, valid_to: str | None) -> Column:
        start_filter = F.col(column) >= floor_time(
            F.lit(valid_from).cast("timestamp_ntz"), HOUR
        )
        last_hour = floor_time(
            F.lit(valid_to).cast("timestamp_ntz") - F.lit(MICROSECOND), HOUR
        )
        return (
            start_filter
            if valid_to is None
            else start_filter & (F.col(column) < last_hour + F.lit(HOUR))
        )

    return reduce(
        operator.or_, (build_period_filter(*period) for period in periods), F.lit(False)
    )
