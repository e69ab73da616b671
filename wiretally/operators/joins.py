"""Joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiretally.functions.numbers import ceil_div
from wiretally.session import shuffle_partitions
from wiretally.workspace import checkpoint

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 64
_SALT_BUCKETS = 64


def fits_broadcast(df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> bool:
    """Return whether ``df`` is small enough to broadcast. Runs a Spark job to estimate its size."""
    row_bytes = F.octet_length(F.to_json(F.struct("*"))) + _ROW_OVERHEAD_BYTES
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= limit_bytes


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    condition: Column | None = None,
    limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Join ``df`` to a much smaller lookup table on ``key`` and an optional extra ``condition``.

    The lookup is broadcast if its estimated size is at most ``limit_bytes``. Otherwise the join
    is salted, with the lookup replicated across a fixed number of salt buckets.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A lookup join is 'inner' or 'left', not {how!r}")
    lookup = lookup.withColumnRenamed(key, "_key")
    join_conditions = [F.col(key) == F.col("_key")] + (
        [] if condition is None else [condition]
    )
    if fits_broadcast(lookup, limit_bytes):
        return df.join(F.broadcast(lookup), join_conditions, how).drop("_key")

    # Salting by input partition ID splits even identical rows and is stable across task retries.
    salted = df.withColumn("_salt", F.spark_partition_id() % _SALT_BUCKETS)
    replicated = lookup.withColumn(
        "_copy", F.explode(F.sequence(F.lit(0), F.lit(_SALT_BUCKETS - 1)))
    )
    join_conditions.append(F.col("_salt") == F.col("_copy"))
    return salted.join(replicated, join_conditions, how).drop("_key", "_salt", "_copy")


def join_aggregate(
    df: DataFrame, aggregate: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate of any size on its grouping keys, letting Spark split hot keys.

    Spark splits a skewed join only if both sides come directly from a shuffle. An aggregate is
    already partitioned by its keys and wouldn't be shuffled again, so it is checkpointed first.
    """
    return df.join(checkpoint(aggregate), list(keys), how)


def join_in_tiles(
    left: DataFrame, right: DataFrame, key: str, tile_rows: int = 500
) -> DataFrame:
    """Perform a many-to-many inner join, salting hot keys to distribute them across tasks.

    Each key's distinct ``right`` rows are hashed into salt buckets (tiles) of about ``tile_rows``
    rows, and its ``left`` rows are replicated to every bucket.
    """
    hot_keys = checkpoint(
        right.groupBy(key)
        .agg(ceil_div(F.count("*"), tile_rows).alias("_tiles"))
        .filter(F.col("_tiles") > 1)
    )
    if fits_broadcast(hot_keys):
        hot_keys = F.broadcast(hot_keys)
    num_salts = F.coalesce("_tiles", F.lit(1))
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    row_salt = F.pmod(F.xxhash64(*right.columns), num_salts)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        salted = df.join(hot_keys, key, "left").select(*df.columns, salt.alias("_tile"))
        # Cost scales with the join output, so small input partitions must not be coalesced.
        return salted.repartition(shuffle_partitions(df), key, "_tile")

    return (
        add_salt(left, all_salts)
        .join(add_salt(right, row_salt), [key, "_tile"])
        .drop("_tile")
    )


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``left`` rows that match a ``right`` row on ``keys``, using null-safe equality.

    If the distinct ``right`` keys are small enough to broadcast, ``left`` is not shuffled.
    """
    right_keys = checkpoint(right.select(F.struct(*keys).alias("_wanted")).distinct())
    right_keys = F.broadcast(right_keys) if fits_broadcast(right_keys) else right_keys
    return left.join(right_keys, F.struct(*keys) == F.col("_wanted"), "left_semi")


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``target`` with ``updates`` upserted on ``keys``, using null-safe equality."""
    update_keys = updates.select(F.struct(*keys).alias("_changed"))
    unchanged = target.join(
        update_keys, F.struct(*keys) == F.col("_changed"), "left_anti"
    )
    return unchanged.unionByName(updates)
