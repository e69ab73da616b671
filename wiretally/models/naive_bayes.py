"""Multinomial naive Bayes with the model stored as a table, so the vocabulary is never truncated.

Training counts tokens by label, and scoring joins tokens to those counts. Only one total per label
is collected to the driver.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiretally.functions.numbers import sum_or_zero
from wiretally.operators.joins import join_lookup
from wiretally.workspace import checkpoint

_SMOOTHING = 0.05


def tokenize_features(**features: Column) -> Column:
    """Build a ``name=value`` token for each feature, or just ``name`` if the value is null."""
    return F.array(
        *(
            F.concat_ws("=", F.lit(name), value.cast("string"))
            for name, value in features.items()
        )
    )


def count_tokens(examples: DataFrame) -> DataFrame:
    """Fit the model by counting, per ``label``, the examples that contain each ``token``."""
    tokens = examples.select(
        "label", F.explode(F.array_distinct("tokens")).alias("token")
    )
    counts = checkpoint(tokens.groupBy("label", "token").count())
    if counts.isEmpty():
        raise ValueError("There is no labelled example to learn categories from")
    return counts


class NaiveBayes:
    """Classifier that replaces ``tokens`` with a ``predicted`` label and its ``confidence``.

    Confidence is the label's posterior probability. Out-of-vocabulary tokens are ignored.
    """

    def __init__(self, counts: DataFrame):
        self._totals = sorted(counts.groupBy("label").sum("count").collect())
        smoothing_total = _SMOOTHING * counts.select("token").distinct().count()

        def log_likelihood(label: str, total: int) -> Column:
            token_count = sum_or_zero(F.when(F.col("label") == label, F.col("count")))
            return F.log((token_count + _SMOOTHING) / (total + smoothing_total))

        log_likelihoods = F.array(*(log_likelihood(*total) for total in self._totals))
        self._weights = checkpoint(
            counts.groupBy("token").agg(log_likelihoods.alias("weights"))
        )

    def classify_features(
        self, df: DataFrame, feature_names: Sequence[str]
    ) -> DataFrame:
        """Classify rows tokenized with :func:`tokenize_features`.

        Uses one lookup join per feature, which avoids a shuffle as long as the lookups are small.
        """
        joined = df
        for index, name in enumerate(feature_names):
            weights = self._weights.filter(F.substring_index("token", "=", 1) == name)
            joined = joined.withColumn("token", F.col("tokens")[index])
            joined = join_lookup(
                joined, weights.toDF("token", f"_{name}"), "token", "left"
            )
        log_likelihoods = [
            sum(F.zeroifnull(F.col(f"_{name}")[i]) for name in feature_names)
            for i in range(len(self._totals))
        ]
        return self._decide(
            joined.select(*df.columns, F.array(*log_likelihoods).alias("_evidence"))
        )

    def classify_texts(self, df: DataFrame) -> DataFrame:
        """Classify rows with variable-length token arrays. Input rows must be distinct."""
        tokens = df.withColumn("token", F.explode_outer(F.array_distinct("tokens")))
        log_likelihoods = [
            sum_or_zero(F.col("weights")[i]) for i in range(len(self._totals))
        ]
        grouped = join_lookup(tokens, self._weights, "token", "left").groupBy(
            *df.columns
        )
        return self._decide(grouped.agg(F.array(*log_likelihoods).alias("_evidence")))

    def _decide(self, df: DataFrame) -> DataFrame:
        labels, totals = zip(*self._totals)
        scores = [
            F.col("_evidence")[index] + math.log(n) for index, n in enumerate(totals)
        ]
        index = F.array_position(F.array(*scores), F.col("_best")).cast("int") - 1
        normalizer = sum(F.exp(score - F.col("_best")) for score in scores)
        return (
            df.withColumn("_best", F.array_max(F.array(*scores)))
            .withColumns(
                {"predicted": F.lit(list(labels))[index], "confidence": 1 / normalizer}
            )
            .drop("tokens", "_evidence", "_best")
        )
