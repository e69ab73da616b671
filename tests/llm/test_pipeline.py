"""Tests that each corpus pipeline stage processes the full output of the previous stage."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.compare import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, prose
from wiretally.sources.datasets import load
from wiretally.workspace import spool

_CONFLICTING_COLUMNS = ["score", "kept", "row", "key", "size", "length", "count"]
_DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        **dict.fromkeys(["text", "source", *_CONFLICTING_COLUMNS], pa.string()),
    }
)
_LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})


def write_corpus(data_dir, documents, labels):
    for name, schema, rows in (
        ("documents", _DOCUMENTS_SCHEMA, documents),
        ("labels", _LABELS_SCHEMA, labels),
    ):
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def test_injected_documents_are_dropped_at_expected_stage(spark, tokenizer, tmp_path):
    clean = [
        (n, prose(n, 400 if n == 1 else 30), ["a", "a", "b", None][n % 4])
        for n in range(80)
    ]
    clean.append((None, prose(99), "b"))
    # "Grumbix" is a made-up insult.
    toxic = [(100 + n, f"{prose(100 + n)} Grumbix!", "a") for n in range(20)]
    low_quality = [
        (200 + n, text, "b")
        for n, text in enumerate([*EDGE_CASE_TEXTS, "buy now " * 200])
    ]
    duplicates = [
        (300, clean[1][1] + " More.", "b"),
        (301, clean[2][1].upper(), None),
        clean[3],
    ]
    labels = [(row[0], int(row in toxic)) for row in clean + toxic[:15]]
    data_dir = write_corpus(tmp_path, clean + toxic + low_quality + duplicates, labels)

    docs = load(spark, data_dir, "documents")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == _DOCUMENTS_SCHEMA.names
        docs = spool(stage(spark, docs, data_dir))
        stage_outputs.append(docs.collect())
    *filter_outputs, mixed, pieces = stage_outputs
    for actual, expected in zip(
        filter_outputs,
        [clean + low_quality + duplicates, clean + duplicates, clean],
        strict=True,
    ):
        assert_rows_equal([row[:3] for row in actual], expected)

    word_counts = Counter()
    for row in mixed:
        word_counts[row.source] += len(row.text.split())
    assert word_counts["a"] < word_counts["b"] < word_counts[None]
    assert Counter(row.doc_id for row in pieces if row.piece == 0) == Counter(
        r[0] for r in mixed
    )
    num_tokens = sum(
        len(tokenizer.encode(row.text, add_special_tokens=False)) + 1 for row in mixed
    )
    assert sum(len(row.ids) for row in pieces) == 4 * num_tokens


def test_writes_sequences_and_refuses_to_overwrite(spark, tokenizer, tmp_path):
    texts = [prose(n, 30) for n in range(12)]
    data_dir = write_corpus(
        tmp_path, [(n, text, "a") for n, text in enumerate(texts)], []
    )
    output_dir = str(tmp_path / "sequences")
    corpus_pipeline.write_sequences(spark, data_dir, output_dir)
    with pytest.raises(FileExistsError):
        corpus_pipeline.write_sequences(spark, data_dir, output_dir)

    lengths = [len(row.ids) // 4 for row in spark.read.parquet(output_dir).collect()]
    num_tokens = sum(
        len(tokenizer.encode(text, add_special_tokens=False)) + 1 for text in texts
    )
    assert sum(lengths) == num_tokens and max(lengths) <= 2048


def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert_rows_equal(corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])), [])
