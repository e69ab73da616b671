"""Quality rules that reject text whose compression ratio is out of range for its length.

Longer prose compresses better, so the thresholds depend on length. Chunks are checked too, because
a long document can have a normal overall ratio despite a repetitive or random section.
All checks run during the scan, without a shuffle.
"""

import math
from bisect import bisect_right
from dataclasses import dataclass
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wiretally.llm import text_statistics
from wiretally.llm.frames import apply_text_metric, with_struct_fields


class CompressionBand(NamedTuple):
    """The acceptable compression ratios for texts of at least ``min_bytes``."""

    min_bytes: int
    lowest: float
    highest: float


# Prose ratios fall from about 0.75 at 200 bytes to 0.3-0.4 at 100 KB. Base64 never goes below 0.75.
PROSE_BANDS = (
    CompressionBand(0, 0.40, math.inf),
    CompressionBand(128, 0.34, 1.00),
    CompressionBand(256, 0.30, 0.92),
    CompressionBand(512, 0.27, 0.83),
    CompressionBand(1024, 0.24, 0.76),
    CompressionBand(2048, 0.22, 0.73),
    CompressionBand(4096, 0.20, 0.71),
    CompressionBand(16384, 0.16, 0.69),
    CompressionBand(131072, 0.10, 0.67),
)

_VERDICT_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, reason string,
    zstd_ratio double, repetitive_share double, incompressible_share double
"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the text quality checks.

    ``bands`` must be sorted by ``min_bytes``, starting at 0. ``max_bad_share`` is the maximum
    fraction of bytes allowed in chunks whose compression ratio is out of range.
    """

    bands: tuple[CompressionBand, ...] = PROSE_BANDS
    chunk_bytes: int = 1024
    max_bad_share: float = 0.3
    min_words: int = 50
    max_repeat_percent: int = 50

    def judge(self, text: bytes) -> dict:
        """Return the quality metrics and verdict for one text."""
        word_ids = text_statistics.encode_word_ids(text)
        lines = text_statistics.non_blank_lines(text)
        n_repeated = text_statistics.repeated_words(word_ids)
        ratio = text_statistics.compression_ratio(text)
        band = self.band_for(text)
        repetitive_share, incompressible_share = self._bad_shares(text)
        exceeds_bad_share = repetitive_share + incompressible_share > self.max_bad_share
        failures = {
            "too_short": len(word_ids) < self.min_words,
            "repeated_words": 100 * n_repeated
            > self.max_repeat_percent * len(word_ids),
            "repetitive": ratio < band.lowest,
            "incompressible": ratio > band.highest,
            "repetitive_chunks": exceeds_bad_share
            and repetitive_share >= incompressible_share,
            "incompressible_chunks": exceeds_bad_share,
        }
        return {
            "n_words": len(word_ids),
            "word_chars": text_statistics.count_word_characters(text),
            "n_symbols": text_statistics.count_symbols(text),
            "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": n_repeated,
            "base_failed": failures["too_short"] or failures["repeated_words"],
            "kept": not any(failures.values()),
            "reason": next(
                (reason for reason, failed in failures.items() if failed), None
            ),
            "zstd_ratio": ratio,
            "repetitive_share": repetitive_share,
            "incompressible_share": incompressible_share,
        }

    def band_for(self, text: bytes) -> CompressionBand:
        return self.bands[
            bisect_right(self.bands, len(text), key=attrgetter("min_bytes")) - 1
        ]

    def _bad_shares(self, text: bytes) -> tuple[float, float]:
        """Return the fractions of bytes in chunks with ratios below and above their band."""
        bytes_below = bytes_above = 0
        for start in range(0, len(text), self.chunk_bytes):
            chunk = text[start : start + self.chunk_bytes]
            ratio = text_statistics.compression_ratio(chunk)
            band = self.band_for(chunk)
            bytes_below += len(chunk) * (ratio < band.lowest)
            bytes_above += len(chunk) * (ratio > band.highest)
        return bytes_below / max(len(text), 1), bytes_above / max(len(text), 1)


def with_quality_verdicts(
    documents: DataFrame, rules: QualityRules = QualityRules(), text: str = "text"
) -> DataFrame:
    """Add quality metrics, a ``kept`` flag and the rejection ``reason``, if any, to each row.

    ``base_failed`` flags text with too few words, or too many words in repeated trigrams.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. Null text is treated as
    empty, so it fails as too short. Each text is evaluated in full, independently of other rows and
    columns, and a value exactly at a threshold passes. Result columns overwrite input columns of
    the same name. Empty input produces empty output.
    """
    return with_struct_fields(
        documents, apply_text_metric(rules.judge, text, _VERDICT_SCHEMA)
    )


def drop_rejected(
    documents: DataFrame, rules: QualityRules = QualityRules(), text: str = "text"
) -> DataFrame:
    """Return the rows that :func:`with_quality_verdicts` marks as kept, with columns unchanged."""
    return documents.filter(
        apply_text_metric(rules.judge, text, _VERDICT_SCHEMA)["kept"]
    )


def fit_bands(
    reference_corpus: DataFrame,
    margin: float = 0.2,
    min_documents: int = 100,
    text: str = "text",
) -> tuple[CompressionBand, ...]:
    """Fit bands for another kind of text, such as code, on all rows of a trusted corpus.

    Each band spans the 1st to 99th percentile of the ratios in its length bucket, widened by the
    relative ``margin``. Buckets with fewer than ``min_documents`` rows fall back to the prose band.
    """

    def measure_compression(text_bytes: bytes) -> tuple[int, float]:
        return QualityRules().band_for(
            text_bytes
        ).min_bytes, text_statistics.compression_ratio(text_bytes)

    ratios = reference_corpus.select(
        apply_text_metric(measure_compression, text, "band long, ratio double").alias(
            "one"
        )
    )
    band_stats = (
        ratios.groupBy("one.band")
        .agg(F.percentile_approx("one.ratio", [0.01, 0.99]), F.count("*"))
        .collect()
    )
    fitted_bands = {
        min_bytes: CompressionBand(min_bytes, low * (1 - margin), high * (1 + margin))
        for min_bytes, (low, high), count in band_stats
        if count >= min_documents
    }
    return tuple(fitted_bands.get(band.min_bytes, band) for band in PROSE_BANDS)
