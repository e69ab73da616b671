"""Running totals and row numbers over groups of any size, including a whole table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wiretally.workspace import checkpoint


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    values: Mapping[str, Column],
    keys: Sequence[str] = (),
) -> DataFrame:
    """For each ``name: value``, add ``running_<name>`` and ``overall_<name>``.

    The first is the group's cumulative sum up to and including the current row, and the second
    is the group total. A value of ``lit(1)`` gives the row number and row count.

    A plain window would sort each group in one task. Instead, rows are range-partitioned by sort
    order, each range is summed independently, and only the per-range subtotals are combined.
    """
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", F.struct(*keys, F.spark_partition_id().alias("_number"))
    )
    # Range boundaries are resampled on each evaluation, and both uses below need the same ones.
    partitioned = checkpoint(partitioned)

    # This window covers one subtotal per range, so it is small even without partition keys.
    group_window = Window.partitionBy(*(F.col("_range")[key] for key in keys))
    preceding_window = group_window.orderBy("_range._number").rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals = partitioned.groupBy("_range").agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    offsets = subtotals.select(
        "_range",
        *(
            F.zeroifnull(F.sum(name).over(preceding_window)).alias(f"running_{name}")
            for name in values
        ),
        *(F.sum(name).over(group_window).alias(f"overall_{name}") for name in values),
    )

    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"running_{name}": F.col(f"running_{name}")
        + F.zeroifnull(F.sum(value).over(running_window))
        for name, value in values.items()
    }
    return (
        partitioned.join(offsets, "_range").withColumns(running_totals).drop("_range")
    )
