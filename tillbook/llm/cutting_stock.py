"""Solve the cutting stock (bin packing) problem by column generation.

Uses the method of Gilmore and Gomory (1961). A pattern specifies how many items of each size go in
one bin, and a linear program (LP) decides how often to use each pattern. The LP's dual values price
the sizes. A knapsack subproblem then finds patterns whose value exceeds the cost of one bin, and
those enter the LP. Runtime depends on the number of distinct sizes, not the number of items.
"""

import logging
from collections import Counter, deque
from collections.abc import Callable, Mapping
from typing import NamedTuple

import numpy as np

# Stop once the LP is provably within this relative gap of its optimum, or within half a bin.
# Column generation tails off, so also stop if the total improvement over the last
# `_MAX_STALLED_ITERATIONS` pricing iterations is within the same tolerance.
_OPTIMALITY_GAP = 5e-4
_MAX_STALLED_ITERATIONS = 80
_EPSILON = 1e-12

_log = logging.getLogger(__name__)


class Pattern(NamedTuple):
    """A packing pattern: the item count per size (`copies`) and the number of `bins` using it."""

    copies: dict[int, int]
    bins: int


def _best_patterns(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Return the highest-value pattern containing each size. `sizes` must be sorted ascending."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for subcapacity in range(sizes[0], capacity + 1):
        num_feasible = sizes.searchsorted(subcapacity, "right")
        candidate_values = (
            best_value[subcapacity - sizes[:num_feasible]] + prices[:num_feasible]
        )
        if candidate_values[item := candidate_values.argmax()] > 0:
            best_value[subcapacity], last_item[subcapacity] = (
                candidate_values[item],
                item,
            )

    patterns = np.eye(len(sizes))
    free_capacity = capacity - sizes
    while len(active_rows := np.flatnonzero(last_item[free_capacity] >= 0)):
        items = last_item[free_capacity[active_rows]]
        patterns[active_rows, items] += 1
        free_capacity[active_rows] -= sizes[items]
    return patterns


class _Basis:
    """Simplex basis: a square `patterns` matrix, its `inverse`, and the `bins` that meet demand.

    The inverse is updated only by pivoting, because NumPy's multithreaded matrix inversion has been
    observed to hang in a process running a Spark session.
    """

    def __init__(self, sizes: np.ndarray, demand: np.ndarray, capacity: int):
        """Initialize with greedy largest-first patterns, using each until a size is exhausted."""
        self.patterns = np.eye(len(sizes))
        self.inverse = np.eye(len(sizes))
        self.bins = demand
        has_demand = np.ones(len(sizes), bool)
        while has_demand.any():
            pattern = np.zeros(len(sizes))
            free_capacity = capacity
            while len(
                feasible := np.flatnonzero(has_demand & (sizes <= free_capacity))
            ):
                pattern[feasible[-1]], free_capacity = divmod(
                    free_capacity, sizes[feasible[-1]]
                )
            has_demand[self.pivot(pattern)] = False

    def pivot(self, pattern: np.ndarray) -> int:
        """Pivot `pattern` into the basis by the minimum ratio test and return the leaving row."""
        nonzero = np.flatnonzero(pattern)
        direction = (self.inverse[:, nonzero] * pattern[nonzero]).sum(axis=1)
        candidate_rows = np.flatnonzero(direction > 1e-6)
        row = candidate_rows[
            (self.bins[candidate_rows] / direction[candidate_rows]).argmin()
        ]
        step = self.bins[row] / direction[row]
        pivot_row = self.inverse[row] / direction[row]
        affected_rows = np.flatnonzero(np.abs(direction) > _EPSILON)
        self.inverse[affected_rows] -= np.outer(direction[affected_rows], pivot_row)
        self.bins = np.maximum(self.bins - step * direction, 0)
        self.patterns[row], self.inverse[row], self.bins[row] = pattern, pivot_row, step
        return row


def _make_sparse_matvec(patterns: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that computes `patterns @ x`, exploiting the sparsity of the patterns."""
    rows, cols = np.nonzero(patterns)
    counts = patterns[rows, cols]
    row_starts = np.flatnonzero(np.diff(rows, prepend=-1))
    return lambda x: np.add.reduceat((x[cols].T * counts).T, row_starts)


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation and return the patterns, one per row, and fractional bin counts.

    Uses the revised simplex method, so the solution stays feasible at every iteration.
    """
    # Perturb the demand slightly to prevent cycling among degenerate solutions.
    perturbed = demand * (1 + 1e-6 * np.random.default_rng(0).random(len(sizes)))
    basis = _Basis(sizes, perturbed, capacity)
    lower_bound = sizes @ perturbed / capacity
    recent_totals = deque([np.inf], maxlen=_MAX_STALLED_ITERATIONS)
    while True:
        prices = basis.inverse.sum(axis=0)
        candidates = _best_patterns(sizes, prices, capacity)
        matvec = _make_sparse_matvec(candidates)
        gains = matvec(prices) - 1
        recent_totals.append(total := basis.bins.sum())
        lower_bound = max(lower_bound, total / (1 + gains.max()))
        if min(total - lower_bound, recent_totals[0] - total) <= max(
            lower_bound * _OPTIMALITY_GAP, 0.5
        ):
            _log.info(
                "The patterns fill %.0f bins; %.0f is a lower bound", total, lower_bound
            )
            bins = (basis.inverse * demand).sum(axis=1)
            return basis.patterns.astype(np.int64), np.maximum(bins, 0)

        # Pivot by steepest edge until the dual prices have changed enough to need new patterns.
        edge_norms = np.sqrt((matvec(basis.inverse.T) ** 2).sum(axis=1))
        gain_threshold = gains.max() / 4
        while gains.max() > gain_threshold:
            entering = (gains / edge_norms).argmax()
            gains -= gains[entering] * matvec(
                basis.inverse[basis.pivot(candidates[entering])]
            )


def _greedy_pattern(remaining: Counter, capacity: int) -> dict[int, int]:
    """Build a pattern by greedily packing the largest remaining items that fit."""
    copies, free_capacity = {}, capacity
    for size in sorted(remaining, reverse=True):
        if count := min(remaining[size], free_capacity // size):
            copies[size] = count
            free_capacity -= count * size
    return copies


def plan_bins(demand: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Return patterns with integer bin counts that exactly meet the demand for each size.

    The LP solution is rounded down. The few remaining items of each size are packed using the
    patterns with the largest fractional parts first, and then by first-fit decreasing.
    """
    remaining = +Counter(demand)
    if not remaining:
        return []
    if min(remaining) < 1 or max(remaining) > capacity:
        raise ValueError(f"Sizes must lie between 1 and {capacity}")
    sizes = sorted(remaining)
    counts = np.array([remaining[size] for size in sizes], float)
    basis, bins = solve_relaxation(np.array(sizes), counts, capacity)
    lp_patterns = [
        {sizes[item]: int(row[item]) for item in np.flatnonzero(row)} for row in basis
    ]
    plan = []

    def allocate_bins(copies: dict[int, int], max_bins: int) -> None:
        if num_bins := min(
            max_bins, *(remaining[size] // count for size, count in copies.items())
        ):
            plan.append(Pattern(copies, num_bins))
            remaining.subtract(
                {size: count * num_bins for size, count in copies.items()}
            )

    whole_bins, fractions = np.divmod(bins + 1e-6, 1)
    for pattern, num_bins in zip(lp_patterns, whole_bins):
        allocate_bins(pattern, int(num_bins))
    for pattern_index in np.argsort(-fractions, kind="stable"):
        allocate_bins(lp_patterns[pattern_index], 1)
    while num_remaining := remaining.total():
        allocate_bins(_greedy_pattern(remaining, capacity), num_remaining)
    return plan
