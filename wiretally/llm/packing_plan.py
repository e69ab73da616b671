"""Bin packing by linear grouping, computed from a histogram of lengths.

Follows Fernandez de la Vega and Lueker, "Bin packing can be solved within 1 + epsilon in linear
time" (1981), with the column generation of Gilmore and Gomory (1961). Sequences with the same layout
are handled as one range, so runtime and plan size depend on the capacity, not the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-7
_MAX_PRICING_ROUNDS = 200


class PlacementRun(NamedTuple):
    """Consecutively ranked pieces of one length, assigned to consecutive sequences."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _SequenceRange(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    sequences: int


def plan_runs(
    histogram: Mapping[int, int], capacity: int, groups: int, large_share: float
) -> list[PlacementRun]:
    """Pack ``histogram[length]`` pieces of each length, approximately minimizing the sequence count."""
    large_counts = {
        size: n
        for size, n in histogram.items()
        if capacity * large_share < size < capacity
    }
    layout = _PackingLayout(capacity)
    if large_counts:
        linear_groups = build_linear_groups(large_counts, groups)
        rounded_sizes = np.array([group[0][0] for group in linear_groups])
        demand = np.array([sum(count for _, count in group) for group in linear_groups])
        for slots, n_sequences in solve_configuration_lp(
            rounded_sizes, demand, capacity
        ):
            layout.substitute([linear_groups[group] for group in slots], n_sequences)
    # Place the small pieces, plus the few large ones left over from rounding the LP solution down.
    for length in sorted(histogram, reverse=True):
        layout.best_fit(length, histogram[length] - layout.placed[length])
    return layout.runs


def build_linear_groups(histogram: Mapping[int, int], groups: int) -> list[deque]:
    """Split the pieces, longest first, into equal-sized groups of ``(length, count)`` entries."""
    group_size = -(-sum(histogram.values()) // groups)
    linear_groups, free_slots = [], 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                linear_groups.append(deque())
                free_slots = group_size
            n_assigned = min(count, free_slots)
            linear_groups[-1].append((length, n_assigned))
            count = count - n_assigned
            free_slots = free_slots - n_assigned
    return linear_groups


def solve_configuration_lp(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[list[int], int]]:
    """Solve the configuration LP, round down, and return (group indices, sequence count) pairs.

    Every simplex basis is a feasible packing, so it is safe to stop at the iteration limits.
    """
    basis = np.diag(capacity // sizes)
    basis_inv = np.diag(1 / np.diag(basis))
    solution = basis_inv @ demand
    for _ in range(_MAX_PRICING_ROUNDS):
        candidates = _solve_pricing_knapsack(sizes, basis_inv.sum(axis=0), capacity)
        for n_pivots in range(len(sizes) + 1):
            values = candidates @ basis_inv.sum(axis=0)
            if values.max() <= 1 + _TOLERANCE:
                break
            entering = candidates[values.argmax()]
            direction = basis_inv @ entering
            eligible_rows = np.flatnonzero(direction > _TOLERANCE)
            leaving = eligible_rows[
                np.argmin(solution[eligible_rows] / direction[eligible_rows])
            ]
            step = solution[leaving] / direction[leaving]
            pivot_row = basis_inv[leaving] / direction[leaving]
            solution = np.maximum(solution - step * direction, 0)
            basis_inv -= np.outer(direction, pivot_row)
            basis[leaving], basis_inv[leaving], solution[leaving] = (
                entering,
                pivot_row,
                step,
            )
        if not n_pivots:
            break
    return [
        (np.repeat(np.arange(len(sizes)), configuration).tolist(), n_sequences)
        for configuration, n_sequences in zip(
            basis, (solution + _TOLERANCE).astype(np.int64).tolist()
        )
        if n_sequences
    ]


def _solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Find the highest-value configuration containing each size by solving an unbounded knapsack."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    # Capacities within one step differ by less than the smallest size, so they are independent.
    for start in range(sizes.min(), capacity + 1 - sizes.min(), sizes.min()):
        capacities = np.arange(start, start + sizes.min())
        remaining = capacities[:, None] - sizes
        options = np.where(
            remaining >= 0, best_value[np.maximum(remaining, 0)] + prices, 0
        )
        best_value[capacities] = np.maximum(options.max(axis=1), 0)
        last_item[capacities] = np.where(
            best_value[capacities] > 0, options.argmax(axis=1), -1
        )

    configurations = np.eye(len(sizes))
    capacities = capacity - sizes
    while len(unfilled := np.flatnonzero(last_item[capacities] >= 0)):
        added_items = last_item[capacities[unfilled]]
        configurations[unfilled, added_items] += 1
        capacities[unfilled] -= sizes[added_items]
    return configurations


class _PackingLayout:
    """Tracks the sequences opened so far and the placement runs assigned to them."""

    def __init__(self, capacity: int):
        self.runs: list[PlacementRun] = []
        self.placed: Counter = Counter()
        self._capacity = capacity
        self._opened = 0
        self._by_room: list[_SequenceRange] = []

    def substitute(self, slots: list[deque], n_sequences: int) -> None:
        """Open sequences for one configuration and fill each slot with its group's actual pieces."""
        ranges = [self._open(n_sequences)]
        for group in slots:
            pending, ranges = ranges, []
            while pending and group:
                target, (length, count) = pending.pop(), group.popleft()
                n_assigned = min(count, target.sequences)
                filled, remainder = self._put(target, length, n_assigned, 1)
                ranges.append(filled)
                if remainder.sequences:
                    pending.append(remainder)
                if count > n_assigned:
                    group.appendleft((length, count - n_assigned))
            ranges += pending
        self._keep(*ranges)

    def best_fit(self, length: int, count: int) -> None:
        """Place each of ``count`` equal-length pieces in the fullest sequence that can hold it."""
        while count:
            best_idx = bisect_left(self._by_room, (length,))
            if best_idx < len(self._by_room):
                target = self._by_room.pop(best_idx)
            else:
                target = self._open(-(-count // (self._capacity // length)))
            per_sequence = min(count, target.room // length)
            n_sequences = min(target.sequences, count // per_sequence)
            self._keep(*self._put(target, length, n_sequences, per_sequence))
            count -= n_sequences * per_sequence

    def _open(self, n_sequences: int) -> _SequenceRange:
        self._opened += n_sequences
        return _SequenceRange(self._capacity, self._opened - n_sequences, n_sequences)

    def _keep(self, *ranges: _SequenceRange) -> None:
        for seq_range in ranges:
            if seq_range.room and seq_range.sequences:
                insort(self._by_room, seq_range)

    def _put(
        self, target: _SequenceRange, length: int, n_sequences: int, per_sequence: int
    ) -> tuple[_SequenceRange, _SequenceRange]:
        """Add pieces to the first ``n_sequences`` of a range; return the updated and remaining ranges."""
        n_pieces = n_sequences * per_sequence
        offset = self._capacity - target.room
        self.runs.append(
            PlacementRun(
                length,
                self.placed[length],
                n_pieces,
                target.first,
                per_sequence,
                offset,
            )
        )
        self.placed[length] += n_pieces
        return (
            _SequenceRange(
                target.room - per_sequence * length, target.first, n_sequences
            ),
            _SequenceRange(
                target.room, target.first + n_sequences, target.sequences - n_sequences
            ),
        )
