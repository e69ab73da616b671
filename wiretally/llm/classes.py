"""Cluster near-duplicates into connected components, given edges between 64-bit ``node`` IDs."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wiretally.operators.graph import connected_components
from wiretally.operators.joins import join_aggregate
from wiretally.workspace import spool

EDGE_SCHEMA = "source long, target long"
_MAX_BUFFERED_EDGES = 2**20


def with_component_ids(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``first_key`` in each node's connected component."""
    star_edges = links.hint("rebalance", "target").mapInArrow(contract, EDGE_SCHEMA)
    members = spool(connected_components(nodes, star_edges, "node"))
    component_ids = members.groupBy("component").agg(
        F.min("first_key").alias("component_id")
    )
    return join_aggregate(members, component_ids, ["component"])


def contract(links: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges into star graphs, about a million edges at a time.

    This preserves connectivity, and a dense cluster emits one edge per node instead of per pair.
    """
    buffer, n_buffered = [], 0
    for batch in links:
        buffer.append(batch)
        n_buffered += batch.num_rows
        if n_buffered >= _MAX_BUFFERED_EDGES:
            yield _to_star_edges(pa.concat_batches(buffer))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _to_star_edges(pa.concat_batches(buffer))


def find_component_roots(edges: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node in each node's component, using root hooking and pointer jumping.

    Nodes are ``range(n_nodes)``, and each column of ``edges`` holds the endpoints of one edge.
    """
    roots = np.arange(n_nodes)
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return roots


def _to_star_edges(links: pa.RecordBatch) -> pa.RecordBatch:
    """Return an edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(
        np.concatenate([links["source"], links["target"]]), return_inverse=True
    )
    roots = find_component_roots(endpoints.reshape(2, -1), len(nodes))
    is_leaf = roots != np.arange(len(nodes))
    return pa.record_batch({"source": nodes[is_leaf], "target": nodes[roots[is_leaf]]})
