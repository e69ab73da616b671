"""Per-partition NN-descent steps: comparing neighbourhoods and merging neighbour lists.

A list holds a node's ``neighbours`` and their ``cosines``. Entries at or above the threshold are
edges, counted in ``links``. A list saturated with edges doubles in capacity, up to a maximum size.
Excess edges are emitted as ``overflow`` rows, which preserve connectivity but aren't searched.

Cosine similarities are exact for edges. For distant neighbours they only guide the search, so they
are estimated.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wiretally.llm.batches import (
    to_list_array,
    chunk_slices,
    find_run_offsets,
    spans,
    rebatch_by_group,
)
from wiretally.llm.classes import contract
from wiretally.llm.sketches import (
    SKETCH_BITS,
    max_hamming_distance,
    iter_group_distances,
)
from wiretally.llm.vectors import normalize_vectors

NEIGHBOUR_LIST_SCHEMA = """
    node long, neighbours array<long>, cosines array<double>, links long, before long,
    overflow boolean
"""
_CHUNK_CELLS = 2**19


@dataclass(frozen=True)
class NeighbourLists:
    threshold: float
    size: int
    max_size: int = 64

    def capacity(self, edge_counts: np.ndarray) -> np.ndarray:
        """Return ``size``, doubled as often as needed to exceed each edge count."""
        return self.size << np.frexp(edge_counts // self.size)[1].astype(np.int64)

    def estimate(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each node's nearest candidates in its ``group``, with estimated cosines.

        Only pairs whose ``sketch`` Hamming distance exceeds the cutoff are considered.
        """
        max_distance = max_hamming_distance(self.threshold)
        for nodes, distances in iter_group_distances(batches):
            group_size = nodes.shape[1]
            distances[distances <= max_distance] = SKETCH_BITS + 1
            sorted_keys = np.sort(
                distances.reshape(-1, group_size) * group_size
                + np.arange(group_size, dtype=np.int32)
            )
            nearest_distances, column = np.divmod(
                sorted_keys[:, : self.size], group_size
            )
            is_distant = nearest_distances <= SKETCH_BITS
            row = np.nonzero(is_distant)[0]
            cosines = np.cos(nearest_distances[is_distant] * np.pi / SKETCH_BITS)
            candidates = row, nodes[row // group_size, column[is_distant]], cosines
            yield _to_record_batch(
                nodes.ravel(), *candidates, *np.zeros((2, nodes.size), np.int64)
            )

    def compare(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each node's nearest candidates in its ``group``, by exact ``vector`` similarity."""
        for batch, offsets in rebatch_by_group(batches, "group"):
            nodes = batch["node"].to_numpy()
            vectors = batch["vector"]
            group_sizes = np.diff(offsets)
            dimensions = vectors.value_lengths().to_numpy()[offsets[:-1]]
            for group_size, dimension in set(
                zip(group_sizes.tolist(), dimensions.tolist())
            ):
                starts = offsets[:-1][
                    (group_sizes == group_size) & (dimensions == dimension)
                ]
                cell_counts = np.full(
                    len(starts), group_size * (group_size + dimension)
                )
                for chunk in chunk_slices(cell_counts, _CHUNK_CELLS):
                    row_indices = starts[chunk, None] + np.arange(group_size)
                    unit_vectors = normalize_vectors(
                        vectors.take(row_indices.ravel())
                    ).reshape(-1, group_size, dimension)
                    yield self._offers(nodes[row_indices], unit_vectors)

    def merge(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merge lists sorted by node into one list per node, nearest first, summing ``before``."""
        carryover = []
        for batch in batches:
            for chunk in chunk_slices(
                batch["neighbours"].value_lengths().to_numpy(), _CHUNK_CELLS
            ):
                merged, overflow_edges = self._merged([*carryover, batch[chunk]])
                yield merged[:-1]
                yield from map(_to_overflow_batch, contract([overflow_edges]))
                carryover = [merged[-1:]]
        yield from carryover

    def _offers(self, nodes: np.ndarray, unit_vectors: np.ndarray) -> pa.RecordBatch:
        """Select candidate neighbours by pairwise cosine within a stack of equal-sized groups."""
        group_size = nodes.shape[1]
        cosines = unit_vectors @ unit_vectors.swapaxes(1, 2)
        # Enforce symmetry so that rounding errors can't create an edge in only one direction.
        cosines = np.minimum(cosines, cosines.swapaxes(1, 2))
        cosines[:, np.arange(group_size), np.arange(group_size)] = -np.inf
        cosines = cosines.reshape(-1, group_size)

        edge_counts = np.count_nonzero(cosines >= self.threshold, axis=1)
        cutoff_indices = np.maximum(group_size - self.capacity(edge_counts), 0)
        cutoffs = np.take_along_axis(
            np.sort(cosines, axis=1), cutoff_indices[:, None], axis=1
        )
        row, column = np.nonzero(cosines >= np.maximum(cutoffs, -2))
        candidates = row, nodes[row // group_size, column], cosines[row, column]
        return _to_record_batch(
            nodes.ravel(), *candidates, edge_counts, np.zeros_like(edge_counts)
        )

    def _merged(
        self, batches: list[pa.RecordBatch]
    ) -> tuple[pa.RecordBatch, pa.RecordBatch]:
        """Return the merged neighbour lists and the edges that overflow ``max_size``."""

        def concat_column(name: str, transform=lambda values: values) -> np.ndarray:
            return np.concatenate([transform(batch[name]) for batch in batches])

        nodes = concat_column("node")
        list_sizes = concat_column("neighbours", lambda lists: lists.value_lengths())
        neighbours = concat_column("neighbours", lambda lists: lists.flatten())
        cosines = concat_column("cosines", lambda lists: lists.flatten())
        offsets = find_run_offsets(nodes)
        n_nodes = len(offsets) - 1
        node_indices = np.repeat(
            np.repeat(np.arange(n_nodes), np.diff(offsets)), list_sizes
        )

        encoded_neighbours = pa.array(neighbours).dictionary_encode()
        pair_keys = (
            node_indices * len(encoded_neighbours.dictionary)
            + encoded_neighbours.indices.to_numpy()
        )
        # Deduplicate pairs, keeping the highest cosine so that an estimate never replaces an edge.
        selected = np.lexsort((neighbours, -cosines, node_indices))
        selected = selected[
            np.sort(np.unique(pair_keys[selected], return_index=True)[1])
        ]
        edge_counts = np.bincount(
            node_indices[selected][cosines[selected] >= self.threshold],
            minlength=n_nodes,
        )
        rank = spans(0, np.bincount(node_indices[selected], minlength=n_nodes))
        overflow_indices = selected[
            (rank >= self.max_size) & (rank < edge_counts[node_indices[selected]])
        ]
        selected = selected[
            rank
            < np.minimum(self.capacity(edge_counts), self.max_size)[
                node_indices[selected]
            ]
        ]

        nodes = nodes[offsets[:-1]]
        previous_counts = np.add.reduceat(concat_column("before"), offsets[:-1])
        entries = node_indices[selected], neighbours[selected], cosines[selected]
        return (
            _to_record_batch(
                nodes, *entries, np.minimum(edge_counts, self.max_size), previous_counts
            ),
            pa.record_batch(
                {
                    "source": nodes[node_indices[overflow_indices]],
                    "target": neighbours[overflow_indices],
                }
            ),
        )


def _to_overflow_batch(stars: pa.RecordBatch) -> pa.RecordBatch:
    edge_counts = np.ones(stars.num_rows, np.int64)
    entries = (
        np.arange(stars.num_rows),
        stars["target"],
        np.full(stars.num_rows, np.nan),
    )
    return _to_record_batch(
        stars["source"],
        *entries,
        edge_counts,
        np.zeros_like(edge_counts),
        overflow=True
    )


def _to_record_batch(
    nodes: np.ndarray,
    node_indices: np.ndarray,
    neighbours: np.ndarray,
    cosines: np.ndarray,
    edge_counts: np.ndarray,
    previous_counts: np.ndarray,
    overflow: bool = False,
) -> pa.RecordBatch:
    list_sizes = np.bincount(node_indices, minlength=len(nodes))
    return pa.record_batch(
        {
            "node": nodes,
            "neighbours": to_list_array(neighbours, list_sizes),
            "cosines": to_list_array(cosines, list_sizes),
            "links": edge_counts,
            "before": previous_counts,
            "overflow": np.full(len(nodes), overflow),
        }
    )
