"""Bin packing by linear grouping, planned from the length histogram.

Large lengths are rounded up within groups of equal cardinality, leaving few distinct sizes. A linear
program (LP) chooses how often to use each configuration of those sizes. Actual pieces then replace
their rounded sizes, and the remaining pieces are packed with best-fit decreasing.

Identically filled sequences are handled as one run, so the running time and plan size scale with the
capacity and the number of groups rather than with the number of pieces.
"""

from __future__ import annotations

import logging
from bisect import bisect_left, insort
from collections import defaultdict, deque
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# The LP solver stops once its relative optimality gap is provably within this tolerance.
TOLERANCE = 5e-4

log = logging.getLogger(__name__)


class Placement(NamedTuple):
    """An assignment of equal-length pieces to consecutive sequences.

    Starting at `first_piece` and `first_sequence`, every sequence receives `each` pieces at `offset`. Pieces are
    numbered from 0 by descending length, and a placement ends just before the next placement's `first_piece`.
    """

    first_piece: int
    first_sequence: int
    each: int
    offset: int


class _SequenceRun(NamedTuple):
    """A run of `count` consecutive sequences starting at `first`, each with remaining capacity `free`."""

    free: int
    first: int
    count: int


def build_linear_groups(counts: np.ndarray, groups: int) -> dict[int, deque[list[int]]]:
    """Split a length histogram into groups of equal cardinality, as rounded size -> [length, count] entries.

    Each group is rounded up to its longest piece, and groups with the same rounded size are merged.
    """
    lengths = np.flatnonzero(counts)[::-1]
    cumulative_counts = np.cumsum(counts[lengths]).tolist()
    total = int(counts.sum())
    group_starts = {total * group // groups for group in range(groups)}
    groups_by_size, size = defaultdict(deque), 0
    for start, end in pairwise(sorted(group_starts.union(cumulative_counts))):
        length = int(lengths[bisect_left(cumulative_counts, end)])
        size = length if start in group_starts else size
        groups_by_size[size].append([length, end - start])
    return dict(groups_by_size)


def _price_configurations(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """For each size, return the highest-value configuration containing it at `dual_prices`, as a row of counts."""
    best_value = np.zeros(capacity + 1)
    best_item = np.zeros(capacity + 1, int)
    min_size = int(sizes.min())
    for start in range(min_size, capacity + 1, min_size):
        free_space = np.arange(start, min(start + min_size, capacity + 1))
        remaining = free_space[:, None] - sizes
        values = np.where(remaining >= 0, best_value[remaining] + dual_prices, 0)
        best_value[free_space], best_item[free_space] = values.max(axis=1).clip(
            0
        ), values.argmax(axis=1)
    configurations = np.eye(len(sizes))
    free_space = capacity - sizes
    while len(active_rows := np.flatnonzero(best_value[free_space] > 0)):
        items = best_item[free_space[active_rows]]
        configurations[active_rows, items] += 1
        free_space[active_rows] -= sizes[items]
    return configurations


def solve_configuration_lp(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the configurations (rows of counts per size) and usage counts that minimise the number of sequences.

    Uses the revised simplex method with knapsack-based column generation. Usage counts are fractional.
    Runs until the optimality gap is within `TOLERANCE`, and logs the remaining gap if it stalls before that.
    """
    max_per_sequence = (capacity // sizes).astype(float)
    basis = np.diag(max_per_sequence)
    basis_inv = np.diag(1 / max_per_sequence)
    # Equal-sized groups make the LP highly degenerate; perturb each demand differently to prevent cycling.
    usage = basis_inv @ (
        demand / demand.max() + 1e-7 * np.sqrt(np.arange(2, len(sizes) + 2))
    )
    while True:
        candidates = _price_configurations(sizes, basis_inv.sum(axis=0), capacity)
        prev_objective = usage.sum()
        gap = (candidates @ basis_inv.sum(axis=0)).max() - 1
        num_pivots = 0
        while (
            num_pivots < len(sizes)
            and (values := candidates @ basis_inv.sum(axis=0)).max() > 1 + TOLERANCE
        ):
            entering = candidates[values.argmax()]
            direction = basis_inv @ entering
            ratios = np.divide(
                usage,
                direction,
                out=np.full(len(usage), np.inf),
                where=direction > 1e-7,
            )
            leaving = ratios.argmin()
            pivot_row = basis_inv[leaving] / direction[leaving]
            usage -= ratios[leaving] * direction
            basis_inv -= np.outer(direction, pivot_row)
            basis[leaving], usage[leaving], basis_inv[leaving] = (
                entering,
                ratios[leaving],
                pivot_row,
            )
            num_pivots += 1
        if not num_pivots:
            break
        if not usage.sum() < prev_objective:
            log.warning(
                "rounding errors stopped the packing programme up to %.2f%% above its optimum",
                100 * gap,
            )
            break
    return basis.astype(int), (basis_inv @ demand).clip(0)


class _PackingState:
    """Track the sequences opened so far and the placements that fill them."""

    def __init__(self, counts: np.ndarray) -> None:
        self.capacity = len(counts) - 1
        self.unplaced = counts.tolist()
        self.placements: list[Placement] = []
        self._next_piece = (counts.sum() - np.cumsum(counts)).tolist()
        self._opened = 0
        self._runs: list[_SequenceRun] = []

    def _open(self, count: int) -> _SequenceRun:
        self._opened += count
        return _SequenceRun(self.capacity, self._opened - count, count)

    def _put(
        self, run: _SequenceRun, num_sequences: int, length: int, per_sequence: int
    ) -> tuple[_SequenceRun, _SequenceRun]:
        """Place `per_sequence` pieces in each of a run's first `num_sequences` sequences, splitting the run in two."""
        self.placements.append(
            Placement(
                self._next_piece[length],
                run.first,
                per_sequence,
                self.capacity - run.free,
            )
        )
        self._next_piece[length] += num_sequences * per_sequence
        self.unplaced[length] -= num_sequences * per_sequence
        remainder = _SequenceRun(
            run.free, run.first + num_sequences, run.count - num_sequences
        )
        return (
            _SequenceRun(run.free - per_sequence * length, run.first, num_sequences),
            remainder,
        )

    def _keep(self, *runs: _SequenceRun) -> None:
        for run in runs:
            if run.count and run.free:
                insort(self._runs, run)

    def substitute(self, slots: list[deque[list[int]]], count: int) -> None:
        """Open `count` sequences and fill each slot of their configuration with actual pieces from its group."""
        runs = [self._open(count)]
        for group in slots:
            next_runs = []
            for run in runs:
                while run.count and group:
                    num_placed = min(run.count, group[0][1])
                    filled_run, run = self._put(run, num_placed, group[0][0], 1)
                    next_runs.append(filled_run)
                    group[0][1] -= num_placed
                    if not group[0][1]:
                        group.popleft()
                next_runs.append(run)
            runs = [run for run in next_runs if run.count]
        self._keep(*runs)

    def best_fit(self, length: int) -> None:
        """Place each remaining piece of the given length in the fullest sequence that can hold it."""
        while remaining := self.unplaced[length]:
            run_index = bisect_left(self._runs, (length,))
            if run_index < len(self._runs):
                run = self._runs.pop(run_index)
            else:
                run = self._open(max(remaining // (self.capacity // length), 1))
            per_sequence = min(run.free // length, remaining)
            self._keep(
                *self._put(
                    run, min(run.count, remaining // per_sequence), length, per_sequence
                )
            )


def plan_packing(
    counts: np.ndarray, groups: int = 256, large_fraction: float = 0.25
) -> list[Placement]:
    """Return placements, in piece order, for `counts[n]` pieces of each length `n`. The capacity is `len(counts) - 1`.

    A piece is large if it takes more than `large_fraction` of a sequence. Pieces that fill a whole sequence
    leave nothing to optimise, so they are excluded from grouping.
    """
    state = _PackingState(counts)
    lengths = np.arange(len(counts))
    is_large = (lengths > large_fraction * state.capacity) & (lengths < state.capacity)
    if groups_by_size := build_linear_groups(counts * is_large, groups):
        sizes = np.array(list(groups_by_size))
        demand = np.array(
            [sum(count for _, count in group) for group in groups_by_size.values()],
            float,
        )
        for configuration, usage in zip(
            *solve_configuration_lp(sizes, demand, state.capacity)
        ):
            if num_sequences := int(usage + 1e-6):
                state.substitute(
                    [
                        groups_by_size[size]
                        for size in np.repeat(sizes, configuration).tolist()
                    ],
                    num_sequences,
                )
    for length in range(state.capacity, 0, -1):
        state.best_fit(length)
    return sorted(state.placements)
