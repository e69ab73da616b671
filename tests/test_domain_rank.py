"""Tests for domain PageRank, using power iteration on a dense matrix as the reference."""

from itertools import pairwise

import numpy as np

from tests.compare import assert_rows_equal, fetch_rows
from wiretally.operators import graph
from wiretally.plans.queries import domain_rank


def reference_domain_rank(data_dir):
    visits = fetch_rows(
        data_dir,
        """SELECT radius_user_name, start_time, domain_name FROM records
        WHERE radius_user_name IS NOT NULL AND start_time IS NOT NULL AND domain_name <> ''
        ORDER BY radius_user_name, start_time, record_id, domain_name""",
    )
    domain_index = {
        domain: i for i, domain in enumerate({visit[2] for visit in visits})
    }
    num_domains = len(domain_index)
    edge_weights = np.zeros((num_domains, num_domains), dtype=int)
    for (subscriber_a, time_a, source), (subscriber_b, time_b, target) in pairwise(
        visits
    ):
        if (
            subscriber_a == subscriber_b
            and source != target
            and (time_b - time_a).total_seconds() <= 1800
        ):
            edge_weights[domain_index[source], domain_index[target]] += 1

    out_weights = edge_weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, edge_weights / np.maximum(out_weights, 1), 1 / num_domains
    )
    scores = np.full(num_domains, 1 / num_domains)
    for _ in range(20):
        scores = 0.15 / num_domains + 0.85 * scores @ transition_matrix
    return zip(
        domain_index,
        edge_weights.sum(axis=0).tolist(),
        edge_weights.sum(axis=1).tolist(),
        scores.tolist(),
    )


def test_scores_match_power_iteration(spark, small_dir):
    assert_rows_equal(domain_rank(spark, small_dir), reference_domain_rank(small_dir))


def test_salting_high_degree_nodes_preserves_scores(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(graph, "EDGES_PER_LANE", 2)
    assert_rows_equal(
        domain_rank(spark, awkward_dir), reference_domain_rank(awkward_dir)
    )


def test_empty_input_returns_no_scores(spark, empty_dir):
    assert_rows_equal(domain_rank(spark, empty_dir), [])
