"""Feature selection for words and stems that are strongly overrepresented in toxic texts.

Spark counts every feature, and only the selected candidates are used for training. A candidate's
``evidence`` is the log-likelihood ratio of its toxic rate against the base rate.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiretally.functions.numbers import sum_or_zero
from wiretally.llm.sentences import split_utf8_sentences
from wiretally.workspace import spool

_MIN_TOXIC_TEXTS = 2
_MIN_EVIDENCE = 2.0
# A candidate's toxic rate must exceed the base rate by at least this fraction of (1 - base rate).
_MIN_LEAD = 1 / 3


def find_candidate_features(labelled: DataFrame) -> DataFrame:
    """Return each candidate ``feature`` and its ``evidence``, given ``text`` and boolean ``label``.

    The result is empty unless both classes have texts that contain words.
    """
    examples = labelled.select(F.col("text").cast("binary"), "label")
    counts = spool(
        examples.mapInArrow(
            _count_document_frequencies, "feature long, texts long, toxic long"
        )
        .groupBy("feature")
        .agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
    )
    # Sum over features so the base rate accounts for toxic texts being longer or shorter.
    total_toxic, total_texts = counts.agg(
        sum_or_zero("toxic"), sum_or_zero("texts")
    ).first()
    base_rate = (total_toxic + 0.5) / (total_texts + 1)

    n_texts, n_toxic = F.col("texts"), F.col("toxic")
    evidence = _log_likelihood_term(
        n_toxic, n_texts * base_rate
    ) + _log_likelihood_term(n_texts - n_toxic, n_texts * (1 - base_rate))
    return (
        counts.filter(n_toxic >= _MIN_TOXIC_TEXTS)
        .filter(n_toxic >= n_texts * (base_rate + _MIN_LEAD * (1 - base_rate)))
        .select("feature", evidence.alias("evidence"))
        .filter(F.col("evidence") >= _MIN_EVIDENCE)
    )


def _log_likelihood_term(observed: Column, expected: Column) -> Column:
    return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count, per batch, the ``texts`` containing each feature and how many are ``toxic``."""
    for batch in batches:
        chunks = (
            pa.table(
                {
                    "feature": sentences.features,
                    "text": sentences.text[sentences.feature_sentence],
                }
            )
            for sentences in split_utf8_sentences(batch["text"])
        )
        # Deduplicate across chunks as well, since a long text spans several.
        features, text_indices = _distinct(
            pa.concat_tables(map(_distinct, chunks))
        ).columns
        features, feature_indices = np.unique(features, return_inverse=True)
        is_toxic = np.asarray(batch["label"])[text_indices.to_numpy()]
        yield pa.record_batch(
            {
                "feature": features,
                "texts": np.bincount(feature_indices),
                "toxic": np.bincount(
                    feature_indices[is_toxic], minlength=len(features)
                ),
            }
        )


def _distinct(rows: pa.Table) -> pa.Table:
    return rows.group_by(rows.column_names, use_threads=False).aggregate([])
