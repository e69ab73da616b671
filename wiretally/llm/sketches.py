"""Sign random projection sketches for approximate nearest neighbour search (Charikar, 2002).

A sketch records which side of 256 random hyperplanes a vector lies on, in 32 bytes for any
dimension. Each bit of two sketches differs with probability ``angle / pi``, so Hamming distance
ranks neighbours and identifies the candidate pairs that need an exact vector comparison.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from wiretally.llm.batches import (
    to_list_array,
    chunk_slices,
    find_run_offsets,
    utf8_bytes,
    rebatch_by_group,
)
from wiretally.llm.classes import find_component_roots
from wiretally.llm.vectors import group_by_dimension

SKETCH_BITS = 256
CANDIDATE_GROUP_SCHEMA = "members array<long>"
_WORD_BITS = 64
_SKETCH_WORDS = SKETCH_BITS // _WORD_BITS
_MAX_FALSE_NEGATIVE_RATE = 1e-7
_CHUNK_CELLS = 2**17


def compute_sign_sketches(vectors: pa.Array, seed: tuple[int, ...]) -> pa.Array:
    """Return each vector's sign sketch as bytes."""
    buffers = [None, pa.py_buffer(_pack_projection_signs(vectors, _SKETCH_WORDS, seed))]
    sketches = pa.Array.from_buffers(pa.binary(SKETCH_BITS // 8), len(vectors), buffers)
    return sketches.cast(pa.binary())


def compute_tree_paths(
    vectors: pa.Array, n_trees: int, seed: tuple[int, ...]
) -> pa.Array:
    """Pack the signs of 64 random projections into one integer per vector and tree."""
    return to_list_array(
        _pack_projection_signs(vectors, n_trees, seed).ravel(),
        np.full(len(vectors), n_trees),
    )


def max_hamming_distance(threshold: float) -> int:
    """Return the Hamming distance exceeded with probability <= 1e-7 at the cosine ``threshold``."""
    mismatch_prob = math.acos(threshold) / math.pi
    binomial_pmf = [
        math.comb(SKETCH_BITS, bits)
        * mismatch_prob**bits
        * (1 - mismatch_prob) ** (SKETCH_BITS - bits)
        for bits in range(SKETCH_BITS + 1)
    ]
    return int(np.searchsorted(np.cumsum(binomial_pmf), 1 - _MAX_FALSE_NEGATIVE_RATE))


def iter_group_distances(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield node IDs and pairwise Hamming distances, stacked over groups of equal size."""
    for batch, offsets in rebatch_by_group(batches, "group"):
        nodes = batch["node"].to_numpy()
        sizes = np.diff(offsets)
        words = (
            utf8_bytes(batch["sketch"])[0].view(np.uint64).reshape(-1, _SKETCH_WORDS).T
        )
        for size in np.unique(sizes).tolist():
            starts = offsets[:-1][sizes == size]
            for chunk in chunk_slices(np.full(len(starts), size**2), _CHUNK_CELLS):
                rows = starts[chunk, None] + np.arange(size)
                distances = np.zeros((len(rows), size, size), np.int32)
                for word in words:
                    distances += np.bitwise_count(
                        word[rows][:, :, None] ^ word[rows][:, None, :]
                    )
                yield nodes[rows], distances


def close_members(
    limit: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the sorted ``members`` of each non-singleton connected component within a group.

    Two nodes share an edge if their Hamming distance is at most ``limit``.
    """
    for nodes, distances in iter_group_distances(batches):
        size, nodes = nodes.shape[1], nodes.ravel()
        row, column = np.divmod(np.flatnonzero(distances <= limit), size)
        edges = np.stack([row, row - row % size + column])
        roots = find_component_roots(edges[:, edges[0] < edges[1]], len(nodes))
        rows = np.flatnonzero(np.bincount(roots)[roots] > 1)
        if len(rows):
            rows = rows[np.lexsort((nodes[rows], roots[rows]))]
            yield pa.record_batch(
                {
                    "members": to_list_array(
                        nodes[rows], np.diff(find_run_offsets(roots[rows]))
                    )
                }
            )


def _pack_projection_signs(
    vectors: pa.Array, n_words: int, seed: tuple[int, ...]
) -> np.ndarray:
    words = np.zeros((len(vectors), n_words), np.int64)
    for indices, normalized in group_by_dimension(vectors):
        rng = np.random.default_rng(seed)
        for word_index in range(n_words):
            signs = (
                normalized @ rng.standard_normal((normalized.shape[1], _WORD_BITS)) > 0
            )
            words[indices, word_index] = (
                np.packbits(signs, axis=1).view(np.int64).ravel()
            )
    return words
