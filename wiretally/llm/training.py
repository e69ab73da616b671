"""Fold assignment and sampling of labelled data for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(key: str, n_folds: int, fold: int) -> Column:
    """Return whether the key string's CRC-32 modulo ``n_folds`` is ``fold``; false for null keys."""
    return (F.crc32(F.col(key).cast("string")) % n_folds).eqNullSafe(fold)


def labelled_sample(
    documents: DataFrame,
    labels: DataFrame,
    label: str,
    max_documents: int,
    key: str,
    text: str,
) -> DataFrame:
    """Return ``text``, boolean ``label`` and key hash (``draw``) for up to ``max_documents`` keys.

    The keys with the lowest hashes are selected, so the sample is deterministic. Null keys and
    labels are dropped, and a key with several labels is positive if any label is. The documents
    are not shuffled.
    """
    key_labels = labels.select(
        F.col(key).alias("key"), F.col(label).cast("boolean").alias("label")
    )
    key_labels = key_labels.dropna().groupBy("key").agg(F.max("label").alias("label"))
    fraction = min(1.0, (2 * max_documents + 100) / max(key_labels.count(), 1))
    # Prefilter by hash to keep the input of the final sort close to the sample size.
    sampled_keys = (
        key_labels.withColumn("draw", F.shiftrightunsigned(F.xxhash64("key"), 1))
        .filter(F.col("draw") <= fraction * 2**63)
        .orderBy("draw")
        .limit(max_documents)
    )
    texts = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return texts.join(F.broadcast(sampled_keys), "key").drop("key")
