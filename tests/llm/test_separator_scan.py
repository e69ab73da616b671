"""The separator scan returns the same documents regardless of block size."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from wiretally.llm.separator_scan import scan_documents

SEPARATOR_ID = 0x0101


def make_token_files():
    rng = np.random.default_rng(0)
    return {
        "mixed.bin": rng.choice([SEPARATOR_ID, 1, 2, 3, 4, 5], 300).tolist(),
        "one long document.bin": [7] * 200 + [SEPARATOR_ID, 7, SEPARATOR_ID],
        "only 100% separators.bin": [SEPARATOR_ID] * 20,
        "unterminated.bin": [7] * 48,
        # The separator's two-byte pattern appears across the boundary of the first two token IDs.
        "misaligned.bin": [0x0100, 0x0001, SEPARATOR_ID],
        "empty.bin": [],
    }


def reference_document_spans(file_name, tokens):
    start, doc_index = 0, 0
    for position, token in enumerate(tokens):
        if token == SEPARATOR_ID:
            yield file_name, doc_index, start, position - start, True
            start, doc_index = position + 1, doc_index + 1
    if start < len(tokens):
        yield file_name, doc_index, start, len(tokens) - start, False


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 1), (">u4", 8), ("<u2", 2**22)]
)
def test_merges_documents_across_block_boundaries(spark, tmp_path, dtype, block_tokens):
    for name, tokens in make_token_files().items():
        np.array(tokens, dtype).tofile(tmp_path / name)
    spans_df = scan_documents(
        spark, str(tmp_path), SEPARATOR_ID, dtype, block_tokens, stretch_blocks=3
    )
    expected = [
        row
        for name, tokens in make_token_files().items()
        for row in reference_document_spans(name, tokens)
    ]
    assert_rows_equal(
        spans_df.withColumn("file", F.substring_index("file", "/", -1)), expected
    )


def test_empty_directory_returns_no_documents(spark, tmp_path):
    assert_rows_equal(scan_documents(spark, str(tmp_path), SEPARATOR_ID), [])


def test_file_truncated_mid_token_raises(spark, tmp_path):
    (tmp_path / "cut.bin").write_bytes(b"\1\1\1")
    with pytest.raises(Exception, match="ends inside an id"):
        scan_documents(spark, str(tmp_path), SEPARATOR_ID)
