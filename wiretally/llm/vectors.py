"""L2 normalization of embeddings in Arrow arrays, so dot products are cosine similarities."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from wiretally.llm.batches import sizes_to_offsets, to_list_array, spans


def normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """Convert vectors of equal dimension to a float64 matrix with L2-normalized rows."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and L2-normalized vectors for each distinct dimension."""
    dimensions = vectors.value_lengths().to_numpy()
    for dimension in np.unique(dimensions):
        indices = np.flatnonzero(dimensions == dimension)
        yield indices, normalize_vectors(vectors.take(indices))


def unit_vectors(vectors: pa.Array) -> pa.Array:
    """L2-normalize vectors whose dimensions may differ."""
    sizes = vectors.value_lengths().to_numpy()
    offsets = sizes_to_offsets(sizes)
    values = np.empty(sizes.sum())
    for indices, normalized in group_by_dimension(vectors):
        values[spans(offsets[indices], sizes[indices])] = normalized.ravel()
    return to_list_array(values, sizes)
