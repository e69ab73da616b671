"""A quality classifier using boosted trees over language-agnostic, document-level statistics."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wiretally.llm import text_statistics
from wiretally.llm.boosting import BoostingConfig, Forest
from wiretally.llm.frames import apply_text_metric
from wiretally.llm.training import labelled_sample

_BYTE_CLASSES = {
    "upper_share": string.ascii_uppercase.encode(),
    "lower_share": string.ascii_lowercase.encode(),
    "digit_share": string.digits.encode(),
    "symbol_share": text_statistics.SYMBOLS,
    "stop_share": b".,;:",
    "exclamation_share": b"!?",
    "punctuation_share": string.punctuation.encode(),
    "blank_share": text_statistics.WHITE_SPACE,
    "non_ascii_share": bytes(range(0x80, 0x100)),
}
_BYTE_CLASS_MEMBERSHIP = np.array(
    [
        [byte in byte_class for byte_class in _BYTE_CLASSES.values()]
        for byte in range(256)
    ]
)


def document_statistics(text: bytes) -> dict[str, float]:
    """Compute the model's input features for a text. Shares with a zero denominator are 0."""
    words = text_statistics.encode_word_ids(text)
    lines = text_statistics.non_blank_lines(text)
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    word_counts = np.bincount(words)
    word_lengths = np.fromiter(
        map(len, text_statistics.iter_words(text)), np.int32, len(words)
    )
    byte_class_counts = (
        np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        @ _BYTE_CLASS_MEMBERSHIP
    )
    return {
        "words": len(words),
        "word_length": text_statistics.count_word_characters(text) / n_words,
        "short_word_share": np.count_nonzero(word_lengths <= 3) / n_words,
        "long_word_share": np.count_nonzero(word_lengths >= 25) / n_words,
        "distinct_word_share": np.count_nonzero(word_counts) / n_words,
        "top_word_share": word_counts.max(initial=0) / n_words,
        "doubled_word_share": np.count_nonzero(words[1:] == words[:-1]) / n_words,
        "words_per_line": len(words) / n_lines,
        "repeated_line_share": (len(lines) - len(set(lines))) / n_lines,
        "closed_line_share": sum(line.rstrip()[-1] in b'.!?"' for line in lines)
        / n_lines,
        "zstd_ratio": text_statistics.compression_ratio(text),
        **dict(zip(_BYTE_CLASSES, byte_class_counts / max(len(text), 1))),
    }


STATISTIC_NAMES = tuple(document_statistics(b""))


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_documents: int = 50_000,
    boosting: BoostingConfig = BoostingConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> Forest:
    """Fit the model on the statistics of a hash sample of at most ``max_documents`` labelled rows.

    The texts stay on the executors. Null labels are ignored. If there are no labelled rows, the
    model scores everything 0.5.
    """
    sample = labelled_sample(documents, labels, label, max_documents, key, text)
    statistics = apply_text_metric(_statistics_row, "text", "array<double>").alias(
        "statistics"
    )
    # Reapply the limit, since duplicate keys could push the sample above max_documents.
    sample = sample.select("draw", statistics, "label").orderBy("draw", "statistics")
    training_data = sample.limit(max_documents).toArrow()
    features = training_data["statistics"].combine_chunks().flatten().to_numpy()
    return boosting.fit(
        features.reshape(-1, len(STATISTIC_NAMES)), training_data["label"].to_numpy()
    )


def with_quality_score(
    documents: DataFrame, model: Forest, text: str = "text"
) -> DataFrame:
    """Add or replace ``score``: the probability, from 0 to 1, that the document is high quality.

    Null text is scored as empty text. The score uses the full text and no other column, so identical
    texts get identical scores. Empty input produces empty output.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        features = np.array([_statistics_row(value.as_py() or b"") for value in texts])
        return pa.array(model.predict(features.reshape(-1, len(STATISTIC_NAMES))))

    return documents.withColumn(
        "score", F.arrow_udf(score_batch, "double")(F.col(text).cast("binary"))
    )


def _statistics_row(text: bytes) -> list[float]:
    return list(map(float, document_statistics(text).values()))
