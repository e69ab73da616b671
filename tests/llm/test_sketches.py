"""Test sign sketches against the exact angles they approximate."""

import math

import numpy as np
import pyarrow as pa
import pytest

from wiretally.llm import sketches
from wiretally.llm.neighbour_lists import NeighbourLists


def make_grouped_batches(vectors, groups):
    sketch = sketches.compute_sign_sketches(pa.array(list(vectors)), (0,))
    return [
        pa.record_batch(
            {"node": np.arange(len(vectors)), "sketch": sketch, "group": groups}
        )
    ]


def unit_vectors_from_angles(*angles):
    return np.column_stack([np.cos(angles), np.sin(angles)])


@pytest.mark.parametrize("threshold", [0.5, 0.95, 0.9999, 1.0])
@pytest.mark.parametrize("dimension", [2, 300])
def test_pairs_at_similarity_threshold_are_candidates(threshold, dimension):
    planes = np.linalg.qr(
        np.random.default_rng(1).standard_normal((2000, dimension, 2))
    ).Q
    pairs = unit_vectors_from_angles(0, math.acos(threshold)) @ planes.swapaxes(1, 2)
    batches = make_grouped_batches(pairs.reshape(-1, dimension), np.arange(4000) // 2)
    candidates = pa.concat_batches(
        [*sketches.close_members(sketches.max_hamming_distance(threshold), batches)]
    )
    assert candidates["members"].to_pylist() == np.arange(4000).reshape(-1, 2).tolist()


def test_splits_groups_into_connected_components_and_drops_singletons():
    batches = make_grouped_batches(
        unit_vectors_from_angles(0, 3, 0.4, 4.7, 3.1, 0.8, 0, 2), [1] * 6 + [2] * 2
    )
    (candidates,) = sketches.close_members(sketches.max_hamming_distance(0.95), batches)
    assert candidates["members"].to_pylist() == [[0, 2, 5], [1, 4]]


def test_estimates_rank_distant_neighbours_and_stay_below_threshold():
    (estimates,) = NeighbourLists(0.95, 2).estimate(
        make_grouped_batches(unit_vectors_from_angles(0, 0.1, 3, 2, 1.2), [1] * 5)
    )
    assert estimates["neighbours"][0].as_py() == [4, 3]
    assert estimates["cosines"][0].as_py() == pytest.approx(np.cos([1.2, 2]), abs=0.25)
    assert max(estimates["cosines"].flatten().to_pylist()) < 0.95
