"""Word-by-word encoding produces the same token IDs as tokenizing the full text."""

import os
from functools import cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, prose
from wiretally.llm import tokens

_FRAGMENTS = [*" \n\t\r.,'aZ1é!< \u0085  　\x1c😀", "  ", "\n\n", "'s", " the"]
fragments = st.sampled_from([*_FRAGMENTS, "<|endoftext|>"])
edge_case_texts = st.lists(fragments, max_size=12).map("".join) | st.text() | st.none()


@cache
def encoder_and_tokenizer(name):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    return tokens.Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def assert_same_ids(name, texts):
    encoder, tokenizer = encoder_and_tokenizer(name)
    ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@settings(max_examples=400, deadline=None, derandomize=True)
@given(st.lists(edge_case_texts, max_size=6))
@example(EDGE_CASE_TEXTS)
@example(["\n\n", "."])
def test_byte_level_ids_match_tokenizer(texts):
    assert_same_ids("byte_bpe_50k.json", texts)


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    assert_same_ids("word_bpe_49k.json", [*EDGE_CASE_TEXTS, prose(1)])


def test_word_cache_eviction_does_not_change_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 100)
    for seed in range(3):
        assert_same_ids("byte_bpe_50k.json", [prose(seed)])
