"""Solve the cutting-stock problem over a length histogram using column generation (Gilmore and Gomory).

A pattern specifies how many items of each length are packed into one sequence. A linear program (LP) chooses
how often to use each pattern. Its dual values feed a knapsack pricing subproblem that finds patterns with
negative reduced cost. Runtime depends on the number of distinct lengths, not on the number of items.
"""

from __future__ import annotations

import numpy as np

_EPSILON = 1e-7
# Optimality gap at which the solver stops: absolute (in sequences) and relative to the lower bound.
_ABSOLUTE_GAP, _RELATIVE_GAP = 0.5, 5e-4
_MAX_PRICING_ITERATIONS = 300


def bucket_lengths(
    lengths: np.ndarray, counts: np.ndarray, max_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Round ascending lengths up into at most ``max_buckets`` widths and return ``(widths, demand)``.

    Merges that add the least padding are applied first.
    """
    widths, demand = lengths, counts.copy()
    while len(widths) > max_buckets:
        merge_idx = np.argmin(np.diff(widths) * demand[:-1])
        demand[merge_idx + 1] += demand[merge_idx]
        widths = np.delete(widths, merge_idx)
        demand = np.delete(demand, merge_idx)
    return widths, demand


def price_patterns(
    widths: np.ndarray, limits: np.ndarray, duals: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve the bounded knapsack pricing subproblem and return candidate patterns within ``limits``.

    The first pattern is optimal. The rest reuse the same dynamic programming table: for each width, they
    start with one item of that width and fill the remaining capacity with the best combination.
    """
    best_values, choices = np.zeros(capacity + 1), []
    for item in np.flatnonzero(duals > _EPSILON)[::-1]:
        remaining, quantity = int(limits[item]), 1
        while remaining:
            quantity = min(quantity, remaining)
            size = quantity * int(widths[item])
            candidate_values = best_values[:-size] + quantity * duals[item]
            selected = np.zeros(capacity + 1, bool)
            np.greater(candidate_values, best_values[size:], out=selected[size:])
            np.maximum(best_values[size:], candidate_values, out=best_values[size:])
            choices.append((item, quantity, size, selected))
            remaining = remaining - quantity
            quantity = 2 * quantity

    patterns = np.eye(len(widths) + 1, len(widths), -1, dtype=np.int64)
    free_capacity = capacity - patterns @ widths
    for item, quantity, size, selected in reversed(choices):
        mask = selected[free_capacity]
        patterns[mask, item] += quantity
        free_capacity[mask] -= size
    return np.minimum(patterns, limits)


def _max_pattern_uses(pattern: np.ndarray, available: np.ndarray) -> int:
    return (available[pattern > 0] // pattern[pattern > 0]).min()


def _build_initial_patterns(
    widths: np.ndarray, demand: np.ndarray, capacity: int
) -> np.ndarray:
    """Build initial patterns by greedily filling each sequence with the widest remaining items."""
    patterns, remaining = [], demand.copy()
    while remaining.any():
        pattern = np.zeros_like(demand)
        free_capacity = capacity
        while len(
            candidates := np.flatnonzero(
                (widths <= free_capacity) & (pattern < remaining)
            )
        ):
            widest = candidates[-1]
            pattern[widest] = min(remaining[widest], free_capacity // widths[widest])
            free_capacity -= pattern[widest] * widths[widest]
        patterns.append(pattern)
        remaining -= _max_pattern_uses(pattern, remaining) * pattern
    return np.array(patterns)


def _compute_pattern_values(patterns: np.ndarray, duals: np.ndarray) -> np.ndarray:
    # Use einsum because matmul would incur thread pool overhead on each of thousands of small calls.
    return np.einsum("ij,j->i", patterns, duals)


def solve_relaxation(
    widths: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns and fractional use counts that meet the demand with a near-minimal number of sequences.

    Solves the LP relaxation with the revised simplex method, starting from greedy patterns and adding
    columns through knapsack pricing.
    """
    limits = np.minimum(demand, capacity // widths)
    basis = np.diag(limits)
    basis_inv = np.diag(1 / limits)
    # Perturb the demand to prevent cycling among degenerate bases.
    uses = basis_inv @ (demand + np.random.default_rng(0).uniform(0, 1e-5, len(demand)))
    lower_bound = demand @ widths / capacity
    pool = _build_initial_patterns(widths, demand, capacity).astype(float)
    duals = basis_inv.sum(axis=0)
    for _ in range(_MAX_PRICING_ITERATIONS):
        for _ in range(4 * len(pool)):
            gains = _compute_pattern_values(pool, duals) - 1
            pattern, gain = pool[gains.argmax()], gains.max()
            if gain <= _RELATIVE_GAP / 10:
                break
            nonzero_idx = np.flatnonzero(pattern)
            direction = basis_inv[:, nonzero_idx] @ pattern[nonzero_idx]
            eligible_rows = np.flatnonzero(direction > _EPSILON)
            leaving = eligible_rows[
                np.argmin(uses[eligible_rows] / direction[eligible_rows])
            ]
            step = uses[leaving] / direction[leaving]
            pivot_row = basis_inv[leaving] / direction[leaving]
            affected_rows = np.flatnonzero(abs(direction) > _EPSILON**2)
            basis_inv[affected_rows] -= np.outer(direction[affected_rows], pivot_row)
            uses = np.maximum(uses - step * direction, 0)
            basis[leaving], basis_inv[leaving], uses[leaving] = pattern, pivot_row, step
            duals -= gain * pivot_row
        new_patterns = price_patterns(widths, limits, duals, capacity)
        lower_bound = max(lower_bound, duals @ demand / max(new_patterns[0] @ duals, 1))
        if uses.sum() - lower_bound <= _ABSOLUTE_GAP + _RELATIVE_GAP * lower_bound:
            break
        pool = np.vstack(
            [
                new_patterns,
                pool[
                    np.argsort(_compute_pattern_values(pool, duals))[-3 * len(widths) :]
                ],
            ]
        )
    return basis, uses


def plan_patterns(
    widths: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return ``(pattern, uses)`` pairs with integer use counts that meet the demand exactly.

    The LP solution is rounded down, then rounded up in descending order of fractional part while enough
    items remain. The process repeats on the residual demand.
    """
    plan, remaining = [], demand.copy()
    while len(unmet_idx := np.flatnonzero(remaining)):
        basis, uses = solve_relaxation(
            widths[unmet_idx], remaining[unmet_idx], capacity
        )
        patterns = np.zeros((len(basis), len(widths)), np.int64)
        patterns[:, unmet_idx] = basis
        frac_parts, int_parts = np.modf(uses)
        rounded_up = [
            (idx, 1)
            for idx in np.argsort(-frac_parts)
            if frac_parts[idx] >= frac_parts.max() / 3
        ]
        for idx, requested_uses in [*enumerate(int_parts), *rounded_up]:
            pattern = patterns[idx]
            if feasible_uses := int(
                min(requested_uses, _max_pattern_uses(pattern, remaining))
            ):
                plan.append((pattern, feasible_uses))
                remaining -= feasible_uses * pattern
    return plan
