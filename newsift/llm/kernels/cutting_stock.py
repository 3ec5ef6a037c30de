"""Cutting-stock solver for a histogram of item sizes, using column generation (Gilmore and Gomory).

Class ``i`` contains the items of size ``i + 1``, and the bin capacity equals the number of classes.
A pattern gives the number of items of each class in one bin. Time and memory do not grow with the
item count.
"""

from __future__ import annotations

import numpy as np

# Stop once the linear program's relative optimality gap is within this tolerance.
TOLERANCE = 1e-3
_PIVOTS_PER_CLASS = 40
_EPSILON = 1e-9


def best_pattern(prices: np.ndarray) -> np.ndarray:
    """Find the highest-priced pattern by solving an unbounded knapsack with dynamic programming."""
    capacity = len(prices)
    profits = np.maximum(prices, 0.0)
    best_values = np.zeros(capacity + 1)
    last_class = np.zeros(capacity + 1, np.int64)
    for free_space in range(1, capacity + 1):
        values = profits[:free_space] + best_values[free_space - 1 :: -1]
        last_class[free_space] = best_class = values.argmax()
        best_values[free_space] = values[best_class]
    pattern = np.zeros(capacity, np.int64)
    free_space = capacity
    while free_space:
        pattern[last_class[free_space]] += profits[last_class[free_space]] > 0
        free_space -= last_class[free_space] + 1
    return pattern


def solve_relaxation(demand: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns and fractional counts that meet the demand exactly with the fewest bins.

    Solves the LP relaxation with the revised simplex method. The entering column is the best
    pattern at the current dual prices.
    """
    present = np.flatnonzero(demand)
    items_per_bin = len(demand) // (present + 1)
    patterns = np.zeros((len(present), len(demand)), np.int64)
    patterns[np.arange(len(present)), present] = items_per_bin
    basis_inv = np.diag(1.0 / items_per_bin)
    # Perturb the demand to break ties in the ratio test, which prevents cycling.
    counts = basis_inv @ (
        demand[present] + np.random.default_rng(0).uniform(0, 1e-3, len(present))
    )
    prices = np.zeros(len(demand))
    lower_bound = demand[present] @ (present + 1.0) / len(demand)

    for _ in range(_PIVOTS_PER_CLASS * len(present)):
        prices[present] = basis_inv.sum(axis=0)
        pattern = best_pattern(prices)
        lower_bound = max(lower_bound, counts.sum() / (prices @ pattern))
        if counts.sum() <= (1 + TOLERANCE) * lower_bound:
            break
        direction = basis_inv @ pattern[present]
        ratios = np.where(
            direction > _EPSILON, counts / np.maximum(direction, _EPSILON), np.inf
        )
        leaving = ratios.argmin()
        counts = np.maximum(counts - ratios[leaving] * direction, 0.0)
        counts[leaving], patterns[leaving] = ratios[leaving], pattern
        pivot_row = basis_inv[leaving] / direction[leaving]
        basis_inv -= np.outer(direction, pivot_row)
        basis_inv[leaving] = pivot_row
    return patterns, counts


def cutting_plan(demand: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Return patterns and integer counts that pack every item exactly once.

    The LP solution is rounded down. The remaining items, at most one bin per class, are packed
    into additional bins using first-fit decreasing.
    """
    plan, remaining = [], demand.copy()

    def add_pattern(pattern: np.ndarray, max_count: float) -> None:
        count = int(
            min(max_count, (remaining[pattern > 0] // pattern[pattern > 0]).min())
        )
        if count:
            plan.append((pattern, count))
            remaining[:] -= count * pattern

    for pattern, count in zip(*solve_relaxation(demand), strict=True):
        add_pattern(pattern, count + 0.01)
    while remaining.any():
        pattern, free_space = np.zeros_like(remaining), len(remaining)
        for size in np.flatnonzero(remaining)[::-1] + 1:
            pattern[size - 1] = min(remaining[size - 1], free_space // size)
            free_space -= pattern[size - 1] * size
        add_pattern(pattern, np.inf)
    return plan
