"""Test SimHash clustering and Hamming search against brute-force pairwise comparison."""

import random
import re
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    reference_component_ids,
    prose,
    with_extra_columns,
)
from tests.tables import read_table
from wiretally.llm import pigeonhole, queries, simhash


def reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[n : n + 4]) for n in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def brute_force_near_pairs(fingerprints, max_distance):
    pairs = combinations(fingerprints.items(), 2)
    return [
        (a, b)
        for (a, x), (b, y) in pairs
        if ((x ^ y) % 2**64).bit_count() <= max_distance
    ]


def reference_components(rows):
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    component_ids = reference_component_ids(
        fingerprints, brute_force_near_pairs(fingerprints, 4)
    )
    return [
        (doc_id, fingerprint, component_ids[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    ]


def test_fingerprints_match_reference():
    for text in [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "a b c d e",
        "A b " * 9,
        prose(1),
        prose(2, 4000),
    ]:
        assert simhash.simhash(
            (text or "").encode()
        ) % 2**64 == reference_fingerprint(text)


def test_thresholds_cover_max_distance_at_minimum_cost():
    costs = [
        np.random.default_rng(part).random((50, 6)).cumsum(axis=1) ** 3
        for part in range(3)
    ]
    valid_allocations = [
        ts for ts in product(range(-1, 5), repeat=3) if sum(ts) == 4 - 3 + 1
    ]
    for query, allocation in enumerate(pigeonhole.allocate_thresholds(costs)):
        total_costs = {
            ts: sum(cost[query, t + 1] for cost, t in zip(costs, ts))
            for ts in valid_allocations
        }
        assert total_costs[tuple(allocation)] == pytest.approx(
            min(total_costs.values())
        )


def test_threshold_allocation_skips_skewed_part():
    skewed_costs = 1e6 * np.arange(6)[None]
    sparse_costs = np.array([[0, 1, 20, 300, 4000, 50_000]])
    assert pigeonhole.allocate_thresholds(
        [2 * sparse_costs, skewed_costs, sparse_costs]
    ).tolist() == [[1, -1, 2]]


def test_groups_correlated_bits_into_same_part():
    rng = np.random.default_rng(0)
    bits = np.tile(rng.random((2000, 4)) < 0.5, 16) ^ (rng.random((2000, 64)) < 0.2)
    bits = np.pad(bits, ((0, 0), (0, 1)), constant_values=1).astype(int)
    bit_groups = pigeonhole.group_correlated_bits(bits.T @ bits, 4)
    assert sorted(map(sorted, bit_groups)) == [
        list(range(first, 64, 4)) for first in range(4)
    ]


def test_part_count_decreases_with_fingerprint_count():
    assert [pigeonhole.choose_part_count(10**power, 4) for power in (5, 8, 11)] == [
        4,
        3,
        2,
    ]


@pytest.mark.parametrize(
    ("max_distance", "n_parts"), [(4, None), (4, 3), (3, 2), (4, 6), (0, None)]
)
def test_hamming_search_preserves_components_with_skewed_bits(
    spark, as_if_large, max_distance, n_parts
):
    rng = random.Random(max_distance)
    fingerprints = set()
    for i in range(140):
        base = rng.getrandbits(64) & rng.choice([2**64 - 1, 2**64 - 2**30])
        fingerprints |= {
            base,
            base ^ sum(1 << bit for bit in rng.sample(range(64), i % 7)),
        }
    signed = np.array(list(fingerprints), np.uint64).view(np.int64).tolist()
    nodes_df = spark.createDataFrame(
        [(value,) for value in signed], "node long"
    ).coalesce(2)
    edges = pigeonhole.find_hamming_edges(
        nodes_df, max_distance, n_parts, tile_rows=16
    ).collect()
    expected = brute_force_near_pairs(dict(zip(signed, signed)), max_distance)
    assert reference_component_ids(signed, edges) == reference_component_ids(
        signed, expected
    )


def test_clusters_edge_cases_near_duplicates_and_exact_duplicates(spark, as_if_large):
    words = prose(5, 60).split()
    near_duplicates = [
        " ".join(words[:n] + words[n + n % 9 :]) for n in range(0, 400, 7)
    ]
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *near_duplicates,
                *[prose(6)] * 40,
                *map(prose, range(10, 30)),
            ]
        )
    ]
    input_df = with_extra_columns(
        make_documents_df(spark, rows + rows[-1:]), "node", "key", "fingerprint"
    )
    actual = [
        (doc_id, bits % 2**64, cluster)
        for doc_id, bits, cluster in simhash.cluster_by_simhash(input_df).collect()
    ]
    expected = reference_components(rows)
    assert_rows_equal(actual, expected + expected[-1:])


def test_deduplication_keeps_one_row_per_cluster(spark):
    rows = [
        (5, prose(1)),
        (2, prose(1).upper()),
        (2, prose(1).upper()),
        (None, prose(1)),
    ]
    rows += [
        (2, prose(2)),
        (None, prose(3)),
        (None, prose(3)),
        (8, None),
        (9, ""),
        (7, prose(4)),
    ]
    deduped_df = simhash.drop_near_duplicates(
        with_extra_columns(make_documents_df(spark, rows), "key", "row", "count")
    )
    expected = [
        (2, prose(1).upper()),
        (2, prose(2)),
        (None, prose(3)),
        (8, None),
        (7, prose(4)),
    ]
    assert_rows_equal(deduped_df, [(*row, *["extra"] * 4) for row in expected])


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(simhash.drop_near_duplicates(make_documents_df(spark, [])), [])


def test_query_matches_brute_force(spark, small_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_table(small_dir, "documents")]
    expected = [
        (doc_id, f"{bits:016x}", cluster)
        for doc_id, bits, cluster in reference_components(rows)
    ]
    assert any(doc_id != cluster for doc_id, _, cluster in expected)
    assert_rows_equal(queries.simhash_duplicates(spark, small_dir), expected)
