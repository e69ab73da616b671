"""An exact Hamming self-join of 64-bit fingerprints, using the general pigeonhole principle.

Split the bits into m parts, and give part i a threshold t_i >= -1 such that the t_i + 1 sum to
d + 1. A fingerprint within distance d of a query is then within t_i of it in some part. Each query
picks the thresholds that minimize its estimated candidate count, which avoids the parts where its
value is frequent. See Qin et al., "GPH: Similarity Search in Hamming Space" (2018).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wiretally.functions.numbers import ceil_div
from wiretally.llm.batches import chunk_slices, spans, rebatch_by_group
from wiretally.llm.classes import EDGE_SCHEMA, contract
from wiretally.llm.frames import broadcast_if_small
from wiretally.session import shuffle_partitions
from wiretally.workspace import spool

FINGERPRINT_BITS = 64
# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 100
_SLICE_BITS = 16
_CHUNK_ROWS = 2**19

BitPositions = tuple[int, ...]


@dataclass(frozen=True)
class FingerprintPart:
    """A subset of bit positions, split into ``slices`` narrow enough to store exact ``counts``.

    ``counts[s][value, d]`` is the number of fingerprints that differ from ``value`` in exactly
    ``d`` bits of slice ``s``.
    """

    bits: BitPositions
    slices: list[BitPositions]
    counts: list[np.ndarray]

    def costs(self, queries: np.ndarray, total: int) -> np.ndarray:
        """Estimate each query's cost for every threshold from -1 up, assuming independent slices."""
        n_radii = self.counts[0].shape[1]
        expected_counts = np.eye(1, n_radii) * total
        for bits, counts in zip(self.slices, self.counts):
            probs = counts[_extract_bits(queries, bits)] / total
            expected_counts = np.column_stack(
                [
                    (expected_counts[:, : d + 1] * probs[:, d::-1]).sum(axis=1)
                    for d in range(n_radii)
                ]
            )
        n_probes = np.array(
            [_hamming_ball_size(len(self.bits), radius) for radius in range(n_radii)],
            float,
        )
        return np.pad(
            expected_counts.cumsum(axis=1) + PROBE_COST * n_probes, ((0, 0), (1, 0))
        )


def find_hamming_edges(
    nodes: DataFrame,
    max_distance: int,
    n_parts: int | None = None,
    tile_rows: int = 1024,
) -> DataFrame:
    """Return edges connecting all pairs of distinct ``node`` fingerprints within ``max_distance`` bits.

    Matches are contracted to star graphs rather than listed pairwise. ``n_parts`` (by default
    derived from the number of fingerprints) and ``tile_rows`` affect only performance. ``nodes`` is
    scanned several times.
    """
    nodes = nodes.select("node")
    moments = _sum_over_fingerprints(
        nodes, _bit_cooccurrence_matrix, (FINGERPRINT_BITS + 1) ** 2
    ).reshape(FINGERPRINT_BITS + 1, FINGERPRINT_BITS + 1)
    total = int(moments[FINGERPRINT_BITS, FINGERPRINT_BITS])
    layout = group_correlated_bits(
        moments, n_parts or choose_part_count(total, max_distance)
    )
    # The broadcast holds at most seven tables of 2**16 values, regardless of the fingerprint count.
    parts = nodes.sparkSession.sparkContext.broadcast(
        _build_parts_with_counts(nodes, layout, max_distance)
    )
    bucket_rows = nodes.mapInArrow(
        partial(_emit_entries_and_probes, parts, total),
        "bucket long, node long, is_probe boolean",
    )
    return (
        _tile_skewed_buckets(bucket_rows, tile_rows)
        .repartition(shuffle_partitions(nodes), "tile")
        .sortWithinPartitions("tile")
        .mapInArrow(
            lambda batches: contract(_verify_candidates(max_distance, batches)),
            EDGE_SCHEMA,
        )
    )


def choose_part_count(total: int, max_distance: int) -> int:
    """Return the lowest-cost part count. Fewer parts need more probes but yield fewer candidates."""

    def estimate_cost(n_parts: int) -> float:
        radii = [(max_distance + 1 + part) // n_parts - 1 for part in range(n_parts)]
        n_probes = sum(
            _hamming_ball_size(FINGERPRINT_BITS // n_parts, radius) for radius in radii
        )
        return n_probes * (PROBE_COST + total / 2 ** (FINGERPRINT_BITS / n_parts))

    return min(range(2, max(max_distance, 2) + 1), key=estimate_cost)


def group_correlated_bits(moments: np.ndarray, n_parts: int) -> list[BitPositions]:
    """Split the bits evenly, greedily building each part from the most correlated remaining bits.

    This confines skew to a few parts, which a query can then skip.
    """
    means = moments[:FINGERPRINT_BITS, FINGERPRINT_BITS] / max(
        moments[FINGERPRINT_BITS, FINGERPRINT_BITS], 1
    )
    covariance = moments[:FINGERPRINT_BITS, :FINGERPRINT_BITS] / max(
        moments[FINGERPRINT_BITS, FINGERPRINT_BITS], 1
    ) - np.outer(means, means)
    variance = np.maximum(np.diag(covariance), 1e-12)
    affinity = covariance**2 / np.outer(variance, variance)
    np.fill_diagonal(affinity, 0)

    unassigned = list(range(FINGERPRINT_BITS))
    layout = []
    for parts_left in range(n_parts, 0, -1):
        width = len(unassigned) // parts_left
        bits = [
            unassigned.pop(
                affinity[np.ix_(unassigned, unassigned)].sum(axis=1).argmax()
            )
        ]
        while len(bits) < width:
            bits.append(
                unassigned.pop(affinity[np.ix_(unassigned, bits)].sum(axis=1).argmax())
            )
        layout.append(tuple(bits))
    return layout


def allocate_thresholds(costs: list[np.ndarray]) -> np.ndarray:
    """Find the per-part thresholds that minimize each query's total cost, by dynamic programming.

    ``costs[part][query, t + 1]`` is the cost of threshold ``t``, up to the maximum distance.
    """
    n_queries, n_thresholds = costs[0].shape
    min_cost, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            cost[:, : budget + 1] + min_cost[:, budget::-1]
            for budget in range(n_thresholds)
        ]
        choices.append(np.column_stack([option.argmin(axis=1) for option in options]))
        min_cost = np.column_stack([option.min(axis=1) for option in options])

    remaining = np.full(n_queries, n_thresholds - 1)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[np.arange(n_queries), remaining])
        remaining = remaining - allocations[-1]
    return np.column_stack([remaining, *reversed(allocations)]) - 1


def _build_parts_with_counts(
    nodes: DataFrame, layout: list[BitPositions], max_distance: int
) -> list[FingerprintPart]:
    slices_by_part = [
        [
            tuple(bit_slice.tolist())
            for bit_slice in np.array_split(bits, -(-len(bits) // _SLICE_BITS))
        ]
        for bits in layout
    ]
    slices = [bit_slice for part_slices in slices_by_part for bit_slice in part_slices]
    histograms = _sum_over_fingerprints(
        nodes, partial(_slice_histograms, slices), len(slices) << _SLICE_BITS
    )
    counts = {
        bits: _counts_by_distance(histogram[: 2 ** len(bits)], max_distance)
        for bits, histogram in zip(slices, histograms.reshape(len(slices), -1))
    }
    return [
        FingerprintPart(
            bits, bit_slices, [counts[bit_slice] for bit_slice in bit_slices]
        )
        for bits, bit_slices in zip(layout, slices_by_part)
    ]


def _counts_by_distance(histogram: np.ndarray, max_distance: int) -> np.ndarray:
    values = np.arange(len(histogram))
    counts = np.zeros((len(histogram), max_distance + 1), np.float32)
    counts[:, 0] = histogram
    for bit in range(len(histogram).bit_length() - 1):
        counts[:, 1:] += counts[values ^ (1 << bit), :-1]
    return counts


def _sum_over_fingerprints(nodes: DataFrame, count_fn, size: int) -> np.ndarray:
    """Sum ``count_fn(fingerprints)``, an array of fixed length ``size``, over all fingerprints."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (count_fn(_get_fingerprints(batch)) for batch in batches),
            np.zeros(size, np.int64),
        )
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "count": counts[cells]})

    cell_totals = (
        nodes.mapInArrow(sum_partition, "cell long, count long")
        .groupBy("cell")
        .sum("count")
    )
    cells, counts = cell_totals.toArrow().columns
    sums = np.zeros(size, np.int64)
    sums[cells.to_numpy()] = counts.to_numpy()
    return sums


def _bit_cooccurrence_matrix(fingerprints: np.ndarray) -> np.ndarray:
    """Count how often each pair of bits is set together, including an extra bit that is always 1."""
    bits = np.ones((len(fingerprints), FINGERPRINT_BITS + 1))
    bits[:, :FINGERPRINT_BITS] = (
        fingerprints[:, None] >> np.arange(FINGERPRINT_BITS, dtype=np.uint64) & 1
    )
    return (bits.T @ bits).astype(np.int64).ravel()


def _slice_histograms(
    slices: list[BitPositions], fingerprints: np.ndarray
) -> np.ndarray:
    values_by_slice = (_extract_bits(fingerprints, bits) for bits in slices)
    return np.concatenate(
        [
            np.bincount(slice_values, minlength=2**_SLICE_BITS)
            for slice_values in values_by_slice
        ]
    )


def _emit_entries_and_probes(
    parts: Broadcast, total: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit an index entry per fingerprint and part, plus probes within its threshold for that part."""
    for fingerprints in map(_get_fingerprints, batches):
        thresholds = allocate_thresholds(
            [part.costs(fingerprints, total) for part in parts.value]
        )
        for part, part_thresholds in zip(parts.value, thresholds.T):
            yield from _emit_bucket_rows(fingerprints, part.bits, 0, is_probe=False)
            for distance in range(part_thresholds.max(initial=-1) + 1):
                queries = fingerprints[part_thresholds >= distance]
                yield from _emit_bucket_rows(
                    queries, part.bits, distance, is_probe=True
                )


def _emit_bucket_rows(
    fingerprints: np.ndarray, bits: BitPositions, distance: int, is_probe: bool
) -> Iterator[pa.RecordBatch]:
    """Emit a row per bucket at exactly ``distance`` in the part. Bits outside it are set to 1."""
    flip_masks = _bit_flip_masks(bits, distance)
    outside_mask = ~np.uint64(sum(1 << bit for bit in bits))
    for chunk in chunk_slices(np.full(len(fingerprints), len(flip_masks)), _CHUNK_ROWS):
        buckets = ((fingerprints[chunk, None] | outside_mask) ^ flip_masks).ravel()
        yield pa.record_batch(
            {
                "bucket": buckets.view(np.int64),
                "node": np.repeat(fingerprints[chunk], len(flip_masks)).view(np.int64),
                "is_probe": np.full(len(buckets), is_probe),
            }
        )


def _tile_skewed_buckets(df: DataFrame, tile_rows: int) -> DataFrame:
    """Salt both sides of skewed buckets. Each ``tile`` pairs one probe salt with one entry salt."""
    is_probe = F.col("is_probe")
    skewed_buckets = spool(
        df.groupBy("bucket")
        .agg(
            ceil_div(F.count_if(is_probe), tile_rows).alias("probe_lanes"),
            ceil_div(F.count_if(~is_probe), tile_rows).alias("entry_lanes"),
        )
        .filter("probe_lanes > 1 OR entry_lanes > 1")
    )
    n_probe_salts, n_entry_salts = (
        F.greatest(name, F.lit(1)) for name in skewed_buckets.columns[1:]
    )
    salt = F.pmod(
        F.xxhash64("node"), F.when(is_probe, n_probe_salts).otherwise(n_entry_salts)
    )
    other_side_salts = F.sequence(
        F.lit(0), F.when(is_probe, n_entry_salts).otherwise(n_probe_salts) - 1
    )
    tile = F.when(is_probe, F.xxhash64("bucket", "own", "other"))
    tile = tile.otherwise(F.xxhash64("bucket", "other", "own"))
    return (
        df.join(broadcast_if_small(skewed_buckets), "bucket", "left")
        .select(
            *df.columns, salt.alias("own"), F.explode(other_side_salts).alias("other")
        )
        .select(tile.alias("tile"), "node", is_probe)
    )


def _verify_candidates(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare each probe with its tile's entries on all bits, emitting matches where probe > entry."""
    for batch, offsets in rebatch_by_group(batches, "tile"):
        fingerprints = _get_fingerprints(batch)
        is_probe = np.asarray(batch["is_probe"])
        probes = fingerprints[is_probe]
        entries = fingerprints[~is_probe]
        tile_idx = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[is_probe]
        entry_offsets = np.searchsorted(np.flatnonzero(~is_probe), offsets)
        starts = entry_offsets[tile_idx]
        n_candidates = np.diff(entry_offsets)[tile_idx]
        for chunk in chunk_slices(n_candidates, _CHUNK_ROWS):
            source = np.repeat(probes[chunk], n_candidates[chunk])
            target = entries[spans(starts[chunk], n_candidates[chunk])]
            is_match = (np.bitwise_count(source ^ target) <= max_distance) & (
                source > target
            )
            edges = {
                "source": source[is_match].view(np.int64),
                "target": target[is_match].view(np.int64),
            }
            yield pa.record_batch(edges)


def _get_fingerprints(batch: pa.RecordBatch) -> np.ndarray:
    return batch["node"].to_numpy().view(np.uint64)


def _extract_bits(fingerprints: np.ndarray, bits: BitPositions) -> np.ndarray:
    """Extract the given bits of each fingerprint and pack them into the low bits of an integer."""
    signed = fingerprints.view(np.int64)
    return sum((signed >> bit & 1) << position for position, bit in enumerate(bits))


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(comb(width, distance) for distance in range(radius + 1))


@cache
def _bit_flip_masks(bits: BitPositions, distance: int) -> np.ndarray:
    masks = [
        sum(1 << bit for bit in flipped_bits)
        for flipped_bits in combinations(bits, distance)
    ]
    return np.array(masks, np.uint64)
