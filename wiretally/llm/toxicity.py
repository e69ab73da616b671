"""Toxicity scoring with multiple-instance learning: a document is toxic if any sentence is.

Labels are document-level. Training fits sentence scores whose noisy-OR predicts those labels, so
the model can also identify the offending sentences, and a long text doesn't dilute any of them.

During training, every sentence has a small background rate that absorbs labels no known word
explains. Scoring excludes it, since a clean text would otherwise be flagged for its length alone.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiretally.llm import noisy_or
from wiretally.llm.batches import sizes_to_offsets, to_list_array
from wiretally.llm.frames import with_struct_fields
from wiretally.llm.sentences import SentenceBatch, split_utf8_sentences
from wiretally.llm.suspects import find_candidate_features
from wiretally.llm.training import labelled_sample
from wiretally.workspace import spool

_ROW_BYTES = 64
_BAG_SCHEMA = "draw long, content long, label boolean, size long, places array<long>, owners array<long>"
_RESULT_SCHEMA = """
    score double, n_sentences long, offending array<struct<start: long, end: long, score: double>>
"""


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model whose sentence logit is ``bias`` plus the ``weights`` of its hashed ``features``."""

    bias: float
    features: np.ndarray
    weights: np.ndarray

    def assess(self, texts: pa.Array, threshold: float) -> pa.StructArray:
        """Score a batch of UTF-8 texts, returning the fields described in :func:`with_toxicity`."""
        chunks = map(self._hazards, split_utf8_sentences(texts))
        text_indices, starts, ends, hazards = map(np.concatenate, zip(*chunks))
        sentence_scores = noisy_or.hazard_to_probability(hazards)
        document_scores = noisy_or.hazard_to_probability(
            np.bincount(text_indices, hazards, len(texts))
        )

        max_scores = np.zeros(len(texts))
        np.maximum.at(max_scores, text_indices, sentence_scores)
        cutoffs = np.where(
            document_scores >= threshold, np.minimum(max_scores, threshold), threshold
        )
        is_offending = sentence_scores >= cutoffs[text_indices]
        spans = [
            starts[is_offending],
            ends[is_offending],
            sentence_scores[is_offending],
        ]
        offending = to_list_array(
            pa.StructArray.from_arrays(spans, ["start", "end", "score"]),
            np.bincount(text_indices[is_offending], minlength=len(texts)),
        )
        fields = [
            document_scores,
            np.bincount(text_indices, minlength=len(texts)),
            offending,
        ]
        return pa.StructArray.from_arrays(fields, ["score", "n_sentences", "offending"])

    def _hazards(self, sentences: SentenceBatch) -> tuple[np.ndarray, ...]:
        """Return each sentence's text index, start, end and hazard above the background rate."""
        feature_indices, sentence_indices = sentences.occurrences(self.features)
        logits = self.bias + np.bincount(
            sentence_indices, self.weights[feature_indices], len(sentences.text)
        )
        hazards = noisy_or.logits_to_hazards(logits) - noisy_or.logits_to_hazards(
            self.bias
        )
        return sentences.text, sentences.start, sentences.end, hazards


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_documents: int = 12_000,
    max_bytes: int = 32 * 2**20,
    penalty: float = 1.0,
    key: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Fit on a hash sample of whole labelled texts, bounded by ``max_documents`` and ``max_bytes``.

    Feature selection considers every word and stem in the sample. A candidate's L1 penalty is
    ``penalty`` divided by its evidence, which favours stems shared by many toxic texts over rare
    words that fit by chance. Null labels are ignored, and duplicates with the same label count
    once. Without both toxic and clean examples, the model scores everything 0.
    """
    sample = spool(labelled_sample(documents, labels, label, max_documents, key, text))
    sample = _limit_sample_bytes(
        sample.withColumn("content", F.xxhash64("text", "label")), max_bytes
    )
    candidates = find_candidate_features(sample).toArrow().sort_by("feature")
    features, evidence = (column.to_numpy() for column in candidates.columns)
    bias, weights = noisy_or.fit_noisy_or(
        _collect_bags(sample, features), penalty / evidence
    )
    return ToxicityModel(bias, features[weights > 0], weights[weights > 0])


def with_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Add the ``score`` from 0 to 1, ``n_sentences``, and the ``offending`` sentences.

    A sentence is offending if its score reaches ``threshold``. If only the document score does,
    the highest-scoring sentence and any ties are reported. Each has zero-based ``start`` and
    ``end`` code point offsets. A text with no model features scores 0, even if null, empty or very
    long. Scores depend only on the full text, so identical texts score the same. The results
    overwrite input columns of the same names, and empty input produces empty output.
    """
    return with_struct_fields(documents, _score_toxicity(model, threshold, text))


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    return documents.filter(
        _score_toxicity(model, threshold, text)["score"] < threshold
    )


def _score_toxicity(model: ToxicityModel, threshold: float, text: str) -> Column:
    def score_batch(texts: pa.Array) -> pa.Array:
        return model.assess(texts, threshold)

    return F.arrow_udf(score_batch, _RESULT_SCHEMA)(F.col(text).cast("binary"))


def _limit_sample_bytes(sample: DataFrame, max_bytes: int) -> DataFrame:
    """Select keys in ``draw`` order, skipping duplicates and any that exceed the byte budget."""
    size_bytes = F.sum(F.zeroifnull(F.octet_length("text")) + _ROW_BYTES)
    key_sizes = sample.groupBy("draw").agg(F.min("content"), size_bytes)
    selected, remaining_bytes = {}, max_bytes
    for key_hash, content_hash, required_bytes in sorted(key_sizes.collect()):
        if required_bytes <= remaining_bytes and content_hash not in selected:
            selected[content_hash] = key_hash
            remaining_bytes -= required_bytes
    key_hashes = pa.table({"draw": pa.array(list(selected.values()), pa.int64())})
    return sample.join(
        F.broadcast(sample.sparkSession.createDataFrame(key_hashes)), "draw"
    )


def _collect_bags(sample: DataFrame, features: np.ndarray) -> noisy_or.Bags:
    """Collect the sample's feature occurrences to the driver. The texts stay on the executors."""
    examples = sample.select("draw", "content", "label", F.col("text").cast("binary"))
    bags = examples.mapInArrow(
        partial(_locate_features, features), _BAG_SCHEMA
    ).toArrow()
    # Sort so the floating-point sums, and therefore the model, are deterministic.
    bags = bags.sort_by([("draw", "ascending"), ("content", "ascending")])
    labels = bags["label"].to_numpy()
    sizes = bags["size"].to_numpy()
    feature_indices, sentence_indices = (
        pc.list_flatten(bags[name]).to_numpy() for name in ("places", "owners")
    )
    bag_offsets = sizes_to_offsets(sizes)[
        pc.list_parent_indices(bags["owners"]).to_numpy()
    ]
    return noisy_or.Bags(labels, sizes, feature_indices, bag_offsets + sentence_indices)


def _locate_features(
    features: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each text with its sentence count (``size``) and feature occurrences.

    ``places`` holds each occurrence's feature index, and ``owners`` its sentence index in the text.
    """
    for batch in batches:
        chunks, sentence_offset = [], 0
        for sentences in split_utf8_sentences(batch["text"]):
            feature_indices, sentence_indices = sentences.occurrences(features)
            chunks.append(
                (sentences.text, feature_indices, sentence_offset + sentence_indices)
            )
            sentence_offset += len(sentences.text)
        text_indices, feature_indices, sentence_indices = map(
            np.concatenate, zip(*chunks)
        )
        sizes = np.bincount(text_indices, minlength=batch.num_rows)
        hit_counts = np.bincount(
            text_indices[sentence_indices], minlength=batch.num_rows
        )
        yield (
            batch.drop_columns("text")
            .append_column("size", pa.array(sizes))
            .append_column("places", to_list_array(feature_indices, hit_counts))
            .append_column(
                "owners",
                to_list_array(
                    sentence_indices
                    - sizes_to_offsets(sizes)[text_indices[sentence_indices]],
                    hit_counts,
                ),
            )
        )
