"""Explode integer ranges of any length into rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiretally.session import shuffle_partitions


def explode_range(
    df: DataFrame, start: Column, end: Column, output: str, piece_length: int = 1024
) -> DataFrame:
    """Repeat each row for every integer in ``[start, end]``. Empty ranges produce no rows.

    Ranges are split into chunks of ``piece_length`` and repartitioned before being exploded, so
    a long range is distributed across tasks.
    """
    chunk_starts = F.explode(F.sequence(start, end, F.lit(piece_length)))
    chunks = df.filter(start <= end).withColumn("_start", chunk_starts)
    chunk_values = F.sequence(
        "_start", F.least(F.col("_start") + (piece_length - 1), end)
    )
    return (
        chunks.repartition(shuffle_partitions(df), *chunks.columns)
        .withColumn(output, F.explode(chunk_values))
        .drop("_start")
    )
