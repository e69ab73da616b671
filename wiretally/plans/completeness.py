"""Completeness of the usage table after each daily load, based on gaps in its record ids.

Consecutive ids first loaded on the same date form a *run* (gaps and islands). For each load date,
only runs next to or inside a gap are processed, so cost scales with gap count, not gap length.
"""

from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wiretally.functions.numbers import sum_or_zero
from wiretally.operators.cleanse import with_load_date
from wiretally.operators.running import with_running_totals
from wiretally.workspace import spool

# Runs are found within blocks of 2**20 ids, so that no task sorts more than that.
_BLOCK_BITS = 20
_LOAD_RANGES_TYPE = "array<struct<load_date: date, lowest: long, highest: long>>"


def missing_record_ranges(edr: DataFrame) -> DataFrame:
    """Return the ranges of ids missing between two loaded ids, as of each load date.

    ``arrived_later`` counts the range's late-arriving ids. ``closed_at`` is when the last one was
    loaded, or null if any is still missing. Only the first load of each id is considered.
    """
    runs = spool(_find_contiguous_id_ranges(edr))
    load_date = F.col("load_date")
    first_id = F.col("first")
    last_id = F.col("last")
    is_loaded = F.col("came") <= load_date

    def borders_gap(adjacent_date_col: str) -> Column:
        return is_loaded & F.coalesce(F.col(adjacent_date_col) > load_date, F.lit(True))

    precedes_gap = borders_gap("next_came")
    follows_gap = borders_gap("previous_came")
    is_in_gap = ~is_loaded & first_id.between(F.col("lowest"), F.col("highest"))
    gap_runs = runs.select("*", F.inline(_id_bounds_by_load_date(edr))).filter(
        precedes_gap | follows_gap | is_in_gap
    )
    measures = {"known": is_loaded.cast("int")}
    numbered_runs = with_running_totals(gap_runs, [first_id], measures, ["load_date"])

    # A gap takes the number of the loaded run before it, so run n ends gap n - 1.
    is_own_gap = F.col("gap") == F.col("running_known")
    gap_ids = F.array("running_known", F.when(follows_gap, F.col("running_known") - 1))
    gaps = (
        numbered_runs.withColumn("gap", F.explode(F.array_compact(gap_ids)))
        .groupBy(load_date, "gap")
        .agg(
            F.max(
                F.when(is_own_gap & precedes_gap, F.try_add(last_id, F.lit(1)))
            ).alias("first_missing"),
            F.max(F.when(~is_own_gap, F.try_subtract(first_id, F.lit(1)))).alias(
                "last_missing"
            ),
            sum_or_zero(F.when(~is_loaded, last_id - first_id + 1)).alias(
                "arrived_later"
            ),
            F.max(F.when(~is_loaded, F.col("loaded_at"))).alias("closed_at"),
        )
        .filter("first_missing <= last_missing")
    )
    is_closed = F.col("first_missing") + F.col("arrived_later") > F.col("last_missing")
    return gaps.drop("gap").withColumn(
        "closed_at", F.when(is_closed, F.col("closed_at"))
    )


def _find_contiguous_id_ranges(edr: DataFrame) -> DataFrame:
    """Return each run's id bounds and load date, and the load dates of adjacent runs in its block."""
    ids = edr.groupBy("record_id").agg(F.min("loaded_at").alias("loaded_at"))
    ids = ids.withColumns(
        {
            "block": F.shiftright("record_id", _BLOCK_BITS),
            "came": F.col("loaded_at").cast("date"),
        }
    )
    row_num = F.row_number().over(
        Window.partitionBy("block", "came").orderBy("record_id")
    )
    runs = (
        ids.withColumn("skipped", F.pmod("record_id", F.lit(2**_BLOCK_BITS)) - row_num)
        .groupBy("block", "came", "skipped")
        .agg(
            F.min("record_id").alias("first"),
            F.max("record_id").alias("last"),
            F.max("loaded_at").alias("loaded_at"),
        )
    )
    block_window = Window.partitionBy("block").orderBy("first")
    adjacent_to_previous = F.lag("last").over(block_window) + 1 == F.col("first")
    adjacent_to_next = F.lead("first").over(block_window) - 1 == F.col("last")
    return runs.withColumns(
        {
            "previous_came": F.when(
                adjacent_to_previous, F.lag("came").over(block_window)
            ),
            "next_came": F.when(adjacent_to_next, F.lead("came").over(block_window)),
        }
    ).drop("block", "skipped")


def _id_bounds_by_load_date(edr: DataFrame) -> Column:
    """Return an array literal of load dates with their cumulative minimum and maximum record ids."""

    def merge_bounds(
        acc: tuple[date, int, int], row: tuple[date, int, int]
    ) -> tuple[date, int, int]:
        return row[0], min(acc[1], row[1]), max(acc[2], row[2])

    daily_bounds = (
        with_load_date(edr)
        .groupBy("load_date")
        .agg(F.min("record_id"), F.max("record_id"))
    )
    rows = sorted(daily_bounds.collect())
    return F.array(
        *(F.struct(*map(F.lit, row)) for row in accumulate(rows, merge_bounds))
    ).cast(_LOAD_RANGES_TYPE)
