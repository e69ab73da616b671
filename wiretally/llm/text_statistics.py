"""Text statistics computed on UTF-8 bytes. Words are delimited by ASCII whitespace."""

import re
from collections.abc import Iterator
from functools import cache
from itertools import chain, count

import numpy as np
import zstandard

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\v\f\r"
_NON_WORD_BYTES = WHITE_SPACE + bytes(range(0x80, 0xC0))
_ZSTD_LEVEL = 3
# A word list takes many times the memory of its text, so split about 256 KB at a time.
_BLOCK_PATTERN = re.compile(rb".{1,262144}\S*", re.DOTALL)


def iter_words(text: bytes) -> Iterator[bytes]:
    return chain.from_iterable(
        block[0].split() for block in _BLOCK_PATTERN.finditer(text)
    )


def count_words(text: bytes) -> int:
    return sum(len(block[0].split()) for block in _BLOCK_PATTERN.finditer(text))


def encode_word_ids(text: bytes) -> np.ndarray:
    """Encode each word as the index of its first occurrence."""
    return np.fromiter(map({}.setdefault, iter_words(text), count()), np.int64)


def count_word_characters(text: bytes) -> int:
    """Count the code points in words: all bytes except whitespace and UTF-8 continuation bytes."""
    return len(text.translate(None, _NON_WORD_BYTES))


def count_symbols(text: bytes) -> int:
    return len(text) - len(text.translate(None, SYMBOLS))


def non_blank_lines(text: bytes) -> list[bytes]:
    return [line for line in text.split(b"\n") if line.strip()]


def repeated_words(word_ids: np.ndarray) -> int:
    """Count the words covered by repeated trigrams, given IDs from :func:`encode_word_ids`."""
    bigram_keys = word_ids[:-2] * len(word_ids) + word_ids[1:-1]
    last_ids = word_ids[2:]
    order = np.lexsort((last_ids, bigram_keys))
    is_duplicate = (np.diff(bigram_keys[order]) == 0) & (np.diff(last_ids[order]) == 0)
    duplicate_starts = np.sort(
        np.concatenate([order[:-1][is_duplicate], order[1:][is_duplicate]])
    )
    return int(np.minimum(np.diff(duplicate_starts, prepend=-3), 3).sum())


def compression_ratio(text: bytes) -> float:
    """Return Zstandard size over raw size: near 0 for repetition, near 1 for noise, 1 if empty."""
    return len(_compressor().compress(text)) / len(text) if text else 1.0


@cache
def _compressor() -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=_ZSTD_LEVEL)
