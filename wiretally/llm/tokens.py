"""Tokenization from a ``tokenizers`` file, with a per-worker cache of encoded words."""

import json
import os
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from wiretally.llm.batches import to_list_array, chunk_slices, utf8_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
CHUNK_BYTES = 2 * 2**20
_REMEMBERED_BYTES = 32 * 2**20
_BYTES_PER_CALL = 2**16


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a tokenizer file to the executors, defaulting to the one in ``$TOKENIZER_DIR``."""
    file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    return spark.sparkContext.broadcast(file.read_text(encoding="utf-8"))


class Encoder:
    """Caching encoder that exactly matches ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level tokenizer never merges across the boundaries of its split pattern. Texts are split
    at these boundaries, and only words missing from the worker's cache are tokenized. Any other
    kind of tokenizer receives whole texts.
    """

    def __init__(self, definition: str, special_as_text: bool = False):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = special_as_text
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        added_tokens = [token["content"].encode() for token in config["added_tokens"]]

        self._starts_word = np.arange(256) > 0x20
        # These bytes can start non-ASCII whitespace or an added token.
        self._starts_word[
            [0xC2, 0xE1, 0xE2, 0xE3, *(token[0] for token in added_tokens)]
        ] = False
        self._can_cut = _splits_by_byte_level_pattern(config) and not any(
            self._cuts(np.frombuffer(token + b"a", np.uint8)).any() or token[0] in b".,"
            for token in added_tokens
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and per-text offsets, treating nulls as empty."""
        data, text_offsets = utf8_bytes(texts)
        split_mask = (
            self._cuts(data) if self._can_cut else np.zeros(len(data) + 1, bool)
        )
        # A text's trailing whitespace doesn't belong to the first word of the next text.
        split_mask[text_offsets - 1] = False
        split_mask[text_offsets] = True
        word_offsets = np.flatnonzero(split_mask)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        ids = self._look_up(
            pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)
        )
        token_offsets = ids.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return ids.values.to_numpy(), token_offsets.astype(np.int64)

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        """Mark splits: a space or newline before a word, or a period or comma after A-Z or a-z."""
        split_mask = np.zeros(len(data) + 1, bool)
        whitespace_indices = np.flatnonzero(
            (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
        )
        split_mask[whitespace_indices] = self._starts_word[data[1:][whitespace_indices]]
        before_punctuation = np.flatnonzero(
            (data[1:] == ord(".")) | (data[1:] == ord(","))
        )
        lowercased = data[before_punctuation] | 0x20
        split_mask[before_punctuation + 1] = (lowercased >= ord("a")) & (
            lowercased <= ord("z")
        )
        return split_mask

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        dict_encoded = words.dictionary_encode()
        # Probe the smaller batch dictionary to avoid building a hash table of all cached words.
        dict_indices = pc.index_in(self._words, dict_encoded.dictionary)
        cache_indices = np.full(len(dict_encoded.dictionary), -1, np.int32)
        cache_indices[dict_indices.drop_null().to_numpy()] = np.flatnonzero(
            dict_indices.is_valid()
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))

        new_words = dict_encoded.dictionary.take(cache_misses)
        chunks = chunk_slices(np.diff(utf8_bytes(new_words)[1]), _BYTES_PER_CALL)
        self._ids = pa.concat_arrays(
            [self._ids, *(self._tokenize(new_words[chunk]) for chunk in chunks)]
        )
        self._words = pa.concat_arrays([self._words, new_words])
        # The memory pool would otherwise retain every previous copy of the two cache arrays.
        pa.default_memory_pool().release_unused()
        return self._ids.take(cache_indices).take(dict_encoded.indices)

    def _tokenize(self, words: pa.Array) -> pa.ListArray:
        texts = [word.decode(errors="replace") for word in words.to_pylist()]
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        return to_list_array(
            np.fromiter(chain.from_iterable(ids), np.uint32), list(map(len, ids))
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))


@lru_cache(maxsize=1)
def worker_encoder(definition: str, special_as_text: bool = False) -> Encoder:
    """Return the cached encoder shared by successive tasks on a Python worker."""
    # Disable tokenizer parallelism by default, since Spark allocates one core to this task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition, special_as_text)


def _splits_by_byte_level_pattern(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
    )
