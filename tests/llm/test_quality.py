"""Tests for the boosted trees and the quality classifier built on them."""

import math
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_extra_columns,
)
from tests.tables import read_table
from wiretally.llm import quality, queries
from wiretally.llm.boosting import BoostingConfig
from wiretally.llm.training import labelled_sample


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def ring():
    """A forest fitted on data that no single split separates, plus held-out points and labels."""
    points = np.random.default_rng(0).standard_normal((3000, 3))
    is_inside = np.hypot(points[:, 0], points[:, 1]) < 1.2
    points[::7, 2] = np.nan
    return (
        BoostingConfig().fit(points[:2500], is_inside[:2500]),
        points[2500:],
        is_inside[2500:],
    )


def test_trees_learn_nonlinear_decision_boundary(ring):
    forest, points, is_inside = ring
    assert np.mean((forest.predict(points) >= 0.5) == is_inside) >= 0.97


def test_flat_traversal_matches_per_tree_traversal(ring):
    forest, points, _ = ring
    for point, predicted in zip(points[:40], forest.predict(points)):
        margin = forest.base
        for root in range(0, len(forest.value), 2 ** (forest.depth + 1) - 1):
            node = 0
            for _ in range(forest.depth):
                go_right = (
                    point[forest.feature[root + node]] > forest.threshold[root + node]
                )
                node = 2 * node + (2 if go_right else 1)
            margin += forest.value[root + node]
        assert predicted == pytest.approx(1 / (1 + math.exp(-margin)))


def test_document_statistics_match_hand_computed_values():
    actual = quality.document_statistics("GO GO é#.\nGO GO é#.\n\nlonger".encode())
    expected = {
        "words": 7,
        "word_length": 20 / 7,
        "top_word_share": 4 / 7,
        "doubled_word_share": 2 / 7,
        "repeated_line_share": 1 / 3,
        "closed_line_share": 2 / 3,
        "upper_share": 8 / 29,
        "symbol_share": 2 / 29,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_training_and_scoring_handle_edge_case_rows(spark):
    rows = [(n, prose(n) if n % 3 else prose(n).upper()) for n in range(100, 220)]
    label_rows = [(n, int(n % 3 > 0)) for n, _ in rows] + [
        (0, 0),
        (1, None),
        (None, 1),
        (100, 1),
    ]
    corpus_df = make_documents_df(
        spark, [*enumerate(EDGE_CASE_TEXTS), *rows, rows[0], (None, "no key")]
    )
    model = quality.train_quality_model(
        with_extra_columns(corpus_df, "label", "statistics"), labels(spark, label_rows)
    )

    test_rows = [
        (50, prose(1, 3000)),
        (51, prose(2, 3000).upper()),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    scored_df = quality.with_quality_score(
        with_extra_columns(make_documents_df(spark, test_rows), "score"), model
    )
    scores = dict(scored_df.select("doc_id", "score").collect())
    assert scores[50] > 0.7 > 0.3 > scores[51] and scores[0] == scores[1]
    assert all(0 <= score <= 1 for score in scores.values())
    assert_rows_equal(
        quality.with_quality_score(make_documents_df(spark, []), model), []
    )


def test_score_defaults_to_one_half_without_labels(spark):
    model = quality.train_quality_model(make_documents_df(spark, []), labels(spark, []))
    assert (
        quality.with_quality_score(make_documents_df(spark, [(1, "text")]), model)
        .first()
        .score
        == 0.5
    )


def test_labelled_sample_is_bounded_and_order_independent(spark):
    corpus_df = make_documents_df(spark, [(n, str(n)) for n in range(900)])
    label_rows = [(n, n % 2) for n in range(900)]
    first, second = (
        labelled_sample(
            corpus_df, labels(spark, rows), "quality", 50, "doc_id", "text"
        ).collect()
        for rows in (label_rows, label_rows[::-1])
    )
    assert len(first) == 50
    assert_rows_equal(first, second)


def test_query_is_accurate_on_held_out_documents(spark, medium_dir):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_table(medium_dir, "labels")
    }
    rows = queries.quality_scores(spark, medium_dir).collect()
    assert len(rows) == len(read_table(medium_dir, "documents"))
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    is_correct = [
        true_labels[r.doc_id] == r.predicted
        for r in rows
        if r.held_out and r.doc_id in true_labels
    ]
    assert np.mean(is_correct) >= 0.97


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold"),
    [
        (queries.quality_scores, "quality", 4, 2),
        (queries.toxicity_scores, "toxic", 5, 0),
    ],
)
def test_held_out_labels_do_not_leak_into_training(
    spark, small_dir, tmp_path, query, label, folds, fold
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % folds == fold

    label_rows = read_table(small_dir, "labels")
    flipped_labels = [
        {**row, label: row[label] ^ is_held_out(row["doc_id"])} for row in label_rows
    ]
    for name, rows in (
        ("labels", flipped_labels),
        ("documents", read_table(small_dir, "documents")),
    ):
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{name}.parquet")
    rows = query(spark, small_dir).collect()
    assert all(row.held_out == is_held_out(row.doc_id) for row in rows)
    assert_rows_equal(query(spark, str(tmp_path)), rows)
