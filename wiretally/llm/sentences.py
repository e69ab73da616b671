"""Vectorized sentence splitting and word feature hashing for batches of texts."""

import re
import sys
import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from functools import cache, lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wiretally.llm.batches import sizes_to_offsets, find_run_offsets

# Word prefixes act as stems, so inflections and compounds share learned weights.
STEM_LENGTHS = (3, 5, 7)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BLANK, _LINE_END, _STOP, _WIDE_STOP = 1, 2, 3, 4
_SENTENCE_TERMINATORS = {_LINE_END: "\n\r", _STOP: ".!?…", _WIDE_STOP: "。！？"}
_SENTENCE_END_PATTERN = re.compile(
    rf"[{_SENTENCE_TERMINATORS[_LINE_END]}{_SENTENCE_TERMINATORS[_WIDE_STOP]}]|[{_SENTENCE_TERMINATORS[_STOP]}]\s"
)
_WORD_END_PATTERN = re.compile(r"\s|\Z")
_MAX_LOOKAHEAD_CHARS = 2**16


class SentenceBatch(NamedTuple):
    """Each sentence's text index and span, and each feature's sentence index and word hash.

    A feature is the 64-bit hash of a word or of one of its stems.
    """

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    features: np.ndarray
    feature_sentence: np.ndarray
    feature_word: np.ndarray

    def occurrences(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``vocabulary`` index and sentence index of each matching feature.

        A repeated word counts once per sentence, but distinct words that share a stem each count.
        """
        vocab_indices = (
            pc.index_in(self.features, pa.array(vocabulary)).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(vocab_indices >= 0)
        matches = np.stack(
            [self.feature_word[hits], vocab_indices[hits], self.feature_sentence[hits]]
        )
        matches = matches[:, np.lexsort(matches)]
        _, vocab_indices, sentence_indices = matches[
            :, np.diff(matches, prepend=-1).any(axis=0)
        ]
        return vocab_indices, sentence_indices


def split_sentences(texts: Sequence[str]) -> SentenceBatch:
    """Split texts at line breaks, full-width terminators and other terminators before whitespace.

    Spans are in code points. Each sentence has at least one word, defined as a case-insensitive
    run of letters, marks and digits.
    """
    lowercase_table, char_class_table = _character_tables()
    code_points = np.frombuffer(
        "\n".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
    )
    text_starts = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
    letters = lowercase_table.take(code_points)
    char_classes = char_class_table.take(code_points)

    in_word = letters > 0
    word_bounds = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    word_starts = word_bounds[::2]
    word_ends = word_bounds[1::2]
    terminators = np.flatnonzero(char_classes > _BLANK)
    precedes_whitespace = np.isin(
        char_classes.take(terminators + 1, mode="clip"), (_BLANK, _LINE_END)
    )
    breaks = terminators[(char_classes[terminators] != _STOP) | precedes_whitespace]

    words_before = np.searchsorted(word_starts, breaks)
    end_break_indices = find_run_offsets(words_before)[1:-1]
    first_words = words_before[end_break_indices - 1]
    starts = word_starts[first_words]
    ends = breaks[end_break_indices]
    ends = ends + (char_classes[ends] != _LINE_END)
    text_indices = np.searchsorted(text_starts, starts, side="right") - 1

    sentence_indices = np.repeat(
        np.arange(len(end_break_indices)), words_before[end_break_indices] - first_words
    )
    features, word_indices = _hash_word_features(letters, word_starts, word_ends)
    text_offsets = text_starts[text_indices]
    starts = starts - text_offsets
    ends = ends - text_offsets
    return SentenceBatch(
        text_indices,
        starts,
        ends,
        features,
        sentence_indices[word_indices],
        features[word_indices],
    )


def split_sentences_chunked(
    texts: Iterable[str], chunk_chars: int = 2**16
) -> Iterator[SentenceBatch]:
    """Run :func:`split_sentences` on about ``chunk_chars`` characters at a time.

    A long text spans several batches. If the next 65,536 characters contain no terminator, the
    sentence is split at the end of the current word. This bounds memory without dropping any text.
    """

    def split_chunks(chunks: list[tuple[int, int, str]]) -> SentenceBatch:
        batch = split_sentences([chunk for *_, chunk in chunks])
        chunk_positions = np.array([chunk[:2] for chunk in chunks], np.int64).reshape(
            -1, 2
        )
        text_indices, offsets = chunk_positions[batch.text].T
        return batch._replace(
            text=text_indices, start=batch.start + offsets, end=batch.end + offsets
        )

    chunks, buffered_chars = [], 0
    for text_index, text in enumerate(texts):
        start = 0
        while start < len(text):
            end = _find_chunk_end(text, start + chunk_chars)
            chunks.append((text_index, start, text[start:end]))
            buffered_chars = buffered_chars + end - start
            start = end
            if buffered_chars >= chunk_chars:
                yield split_chunks(chunks)
                chunks, buffered_chars = [], 0
    yield split_chunks(chunks)


def split_utf8_sentences(texts: pa.Array) -> Iterator[SentenceBatch]:
    """Run :func:`split_sentences_chunked` on a batch of UTF-8 texts, treating nulls as empty."""
    return split_sentences_chunked(
        (text.as_py() or b"").decode(errors="replace") for text in texts
    )


def _find_chunk_end(text: str, min_end: int) -> int:
    search_end = min_end + _MAX_LOOKAHEAD_CHARS
    terminator = _SENTENCE_END_PATTERN.search(text, min_end, search_end)
    return (
        terminator
        or _WORD_END_PATTERN.search(text, search_end, search_end + _MAX_LOOKAHEAD_CHARS)
    ).end()


def _hash_word_features(
    letters: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return polynomial hashes of all words, then all stems, and the word index of each.

    All hashes are derived from a single prefix sum.
    """
    powers, inverse_powers = _multiplier_powers(
        max(18, (len(letters) - 1).bit_length())
    )
    prefix_sums = np.cumsum(letters * powers[: len(letters)])
    start_sums = prefix_sums[starts - 1]
    scale = inverse_powers[starts]

    word_indices = [np.arange(len(starts))]
    hashes = [(prefix_sums[ends - 1] - start_sums) * scale]
    for length in STEM_LENGTHS:
        eligible = np.flatnonzero(ends - starts >= length)
        word_indices.append(eligible)
        hashes.append(
            ~(
                (prefix_sums[starts[eligible] + length - 1] - start_sums[eligible])
                * scale[eligible]
            )
        )
    raw_hashes = np.concatenate(hashes)
    return ((raw_hashes ^ raw_hashes >> np.uint64(29)) * _HASH_MULTIPLIER).view(
        np.int64
    ), np.concatenate(word_indices)


@lru_cache(maxsize=1)
def _multiplier_powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(_HASH_MULTIPLIER), -1, 2**64))
    return np.cumprod(np.full(2**bits, _HASH_MULTIPLIER)), np.cumprod(
        np.full(2**bits, inverse)
    )


@cache
def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build code point lookup tables for lowercase form (0 if non-word) and boundary class."""
    lowercase_table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    char_class_table = np.zeros(len(lowercase_table), np.uint8)
    bmp_chars = list(map(chr, range(2**16)))
    lowercase_table[: 2**16] = [
        ord(c.lower()[0]) * (unicodedata.category(c)[0] in "LMN") for c in bmp_chars
    ]
    char_class_table[: 2**16] = [_BLANK * c.isspace() for c in bmp_chars]
    for char_class, characters in _SENTENCE_TERMINATORS.items():
        char_class_table[list(map(ord, characters))] = char_class
    return lowercase_table, char_class_table
