"""Tests for NN-descent against a brute-force all-pairs comparison."""

import logging
import math

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpus import reference_component_ids, with_extra_columns
from tests.tables import read_table
from wiretally.llm import crowds, queries
from wiretally.llm.neighbour_lists import NeighbourLists
from wiretally.llm.nn_descent import NNDescentConfig, cluster_embeddings

RESULT_COLUMNS = ["vec_id", "n_links", "component_id", "kept"]


def make_embeddings_df(spark, rows):
    vec_ids, vectors = zip(*rows) if rows else ([], [])
    columns = [pa.array(vec_ids, pa.int64()), pa.array(vectors, pa.list_(pa.float64()))]
    return spark.createDataFrame(pa.table(columns, names=["vec_id", "embedding"]))


def brute_force_components(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    component_ids = reference_component_ids(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (node, int(adjacency[node].sum()), root, node == root)
        for node, root in component_ids.items()
    ]


def make_clustered_vectors(rng, num_clusters, cluster_size, noise_std):
    centres = np.repeat(rng.standard_normal((num_clusters, 32)), cluster_size, axis=0)
    return centres + noise_std * rng.standard_normal(centres.shape)


def test_neighbour_list_capacity_doubles_until_it_exceeds_degree():
    degrees = np.array([0, 7, 8, 15, 16, 1000])
    assert NeighbourLists(0.95, 8).capacity(degrees).tolist() == [
        8,
        8,
        16,
        16,
        32,
        1024,
    ]


def test_finds_all_cliques_chains_pairs_and_duplicates(spark, as_if_large):
    rng = np.random.default_rng(1)
    angles = 0.25 * np.arange(12)
    chain = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), ((0, 0), (0, 30)))
    clique = make_clustered_vectors(rng, 1, 150, 0.08)
    duplicates = np.repeat(clique[:2], 200, axis=0)
    pairs = make_clustered_vectors(rng, 40, 2, 0.12)
    singletons = make_clustered_vectors(rng, 400, 1, 0)
    vectors = rng.permutation(np.vstack([chain, clique, duplicates, pairs, singletons]))
    config = NNDescentConfig(leaf_size=32, trees_at_once=4, tile_size=40)
    result_df = cluster_embeddings(
        make_embeddings_df(spark, [*enumerate(vectors)]), descent=config
    )
    assert_rows_equal(
        result_df, [(*row, 1.0) for row in brute_force_components(vectors)]
    )


def test_descent_improves_low_forest_recall_and_audit_reports_it(spark, caplog):
    vectors = make_clustered_vectors(np.random.default_rng(2), 8, 60, 0.2)
    true_degrees = np.array([row[1] for row in brute_force_components(vectors)])

    def measure_recall(max_rounds):
        config = NNDescentConfig(
            leaf_size=8, seed_recall=0.8, max_rounds=max_rounds, max_forests=1
        )
        result_df = cluster_embeddings(
            make_embeddings_df(spark, [*enumerate(vectors)]), descent=config
        )
        rows = result_df.orderBy("vec_id").collect()
        degrees = np.array([row.n_links for row in rows])
        assert np.all(degrees <= true_degrees)
        assert rows[0].audited_recall == pytest.approx(
            degrees.sum() / true_degrees.sum(), abs=0.03
        )
        return rows[0].audited_recall

    with caplog.at_level(logging.WARNING):
        assert measure_recall(max_rounds=0) < 0.6
    assert "audited recall" in caplog.text
    assert measure_recall(max_rounds=4) > 0.97


def test_invalid_vectors_have_no_neighbours(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ] * 2
    similar_rows = [
        (20, [1e200, 0.0]),
        (21, [1e-200, 0.0]),
        (21, [1e-200, 0.0]),
        (None, [3.0, 0.1]),
    ]
    isolated_rows = [(30, [1.0, 0.0, 0.0]), (31, [-1.0, 0.0]), (None, [0.0, 1.0])]
    input_df = make_embeddings_df(
        spark, [*enumerate(invalid_vectors), *similar_rows, *isolated_rows]
    )
    result_df = cluster_embeddings(
        with_extra_columns(input_df, "node", "vector", "key", "kept")
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 30, 31, None)]
    expected += [
        (20, 3, 20, True),
        (21, 3, 20, False),
        (21, 3, 20, False),
        (None, 3, 20, False),
    ]
    assert_rows_equal(result_df.select(RESULT_COLUMNS), expected)


def test_null_elements_are_not_ignored_when_matching_duplicates(spark):
    input_df = make_embeddings_df(
        spark, [(1, [1.0, 2.0]), (2, [1.0, None, 2.0]), (3, [1.0, 2.0, None])]
    )
    assert_rows_equal(
        cluster_embeddings(input_df).select(RESULT_COLUMNS),
        [(vec_id, 0, vec_id, True) for vec_id in (1, 2, 3)],
    )


def test_vectors_differing_only_by_signed_zero_are_duplicates(spark):
    input_df = make_embeddings_df(spark, [(1, [1.0, -0.0]), (2, [1.0, 0.0])])
    assert_rows_equal(
        cluster_embeddings(input_df).select(RESULT_COLUMNS),
        [(1, 1, 1, True), (2, 1, 1, False)],
    )


def test_threshold_is_applied_in_double_precision(spark):
    max_angle = math.acos(0.95)
    rows = [
        *enumerate(
            [math.cos(a), math.sin(a)]
            for a in (0, max_angle - 1e-12, -max_angle - 1e-12)
        )
    ]
    expected = [(0, 1, 0, True), (1, 1, 0, False), (2, 0, 2, True)]
    assert_rows_equal(
        cluster_embeddings(make_embeddings_df(spark, rows)).select(RESULT_COLUMNS),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(cluster_embeddings(make_embeddings_df(spark, [])), [])


def test_query_matches_brute_force(spark, small_dir):
    rows = sorted(read_table(small_dir, "embeddings"), key=lambda row: row["vec_id"])
    vec_ids = [row["vec_id"] for row in rows]
    expected = brute_force_components(np.array([row["embedding"] for row in rows]))
    expected = [
        (vec_ids[node], degree, vec_ids[root], is_kept)
        for node, degree, root, is_kept in expected
    ]
    assert_rows_equal(
        queries.embedding_duplicates(spark, small_dir).select(RESULT_COLUMNS), expected
    )


def test_neighbour_counts_are_exact_for_dense_clusters_and_border_points(
    spark, as_if_large
):
    rng = np.random.default_rng(3)
    noise_stds = np.concatenate([np.full(120, 0.03), rng.uniform(0.1, 0.3, 150)])[
        :, None
    ]
    dense_cluster = rng.standard_normal(32) + noise_stds * rng.standard_normal(
        (len(noise_stds), 32)
    )
    # Each of these two clusters saturates its neighbour lists, yet together they form one clique.
    adjacent_clusters = np.repeat(np.eye(32)[:1] + 0.2 * np.eye(32)[1:3], 60, axis=0)
    adjacent_clusters += 0.001 * rng.standard_normal(adjacent_clusters.shape)
    pairs = make_clustered_vectors(rng, 50, 2, 0.1)
    vectors = rng.permutation(
        np.vstack([dense_cluster, dense_cluster[::9], adjacent_clusters, pairs])
    )
    config = NNDescentConfig(max_list_size=16, tile_size=30)
    result_df = cluster_embeddings(
        make_embeddings_df(spark, [*enumerate(vectors)]), descent=config
    )
    assert_rows_equal(
        result_df, [(*row, 1.0) for row in brute_force_components(vectors)]
    )


def test_counts_near_duplicates_without_pairwise_comparison(spark, monkeypatch):
    def assert_no_comparisons(threshold, batches):
        assert not any(batch.num_rows for batch in batches)
        yield from ()

    monkeypatch.setattr(crowds, "_count", assert_no_comparisons)
    vectors = make_clustered_vectors(np.random.default_rng(4), 1, 3000, 0.03)
    result_df = cluster_embeddings(make_embeddings_df(spark, [*enumerate(vectors)]))
    assert_rows_equal(
        result_df.groupBy("n_links", "component_id").count(), [(2999, 0, 3000)]
    )
