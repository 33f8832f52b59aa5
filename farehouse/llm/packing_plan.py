"""Bin-packing planner using linear grouping (Fernandez de la Vega and Lueker, 1981).

The plan is built from the length histogram alone. It records how many sequences use each
combination of lengths, so its size depends on the capacity rather than the number of documents.

1. Sort large items into groups of equal cardinality and round each up to its group's maximum.
2. Solve a linear program over these few sizes to find how often to use each configuration.
3. Replace the rounded sizes with actual lengths.
4. Pack the small items, and the few left over from rounding the LP solution, by best-fit decreasing.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np

NUM_SIZE_GROUPS = 768

# An item is large if its length exceeds capacity / divisor. One plan is built per divisor, each with
# half as many groups as the previous one, since more items per configuration make the LP harder.
LARGE_ITEM_DIVISORS = (3, 4, 6)

_TOLERANCE = 1e-9
_PIVOTS_PER_SIZE = 40


class SequenceBatch(NamedTuple):
    """A number of sequences with the same layout, given as runs of (length, copies)."""

    sequences: int
    runs: tuple[tuple[int, int], ...]


def plan_packing(
    histogram: Mapping[int, int], capacity: int, groups: int = NUM_SIZE_GROUPS
) -> list[SequenceBatch]:
    """Pack all items in the histogram and return the candidate plan with the fewest sequences."""
    plans = (
        _build_plan(histogram, capacity, max(groups >> i, 1), divisor)
        for i, divisor in enumerate(LARGE_ITEM_DIVISORS)
    )
    return min(plans, key=lambda plan: sum(batch.sequences for batch in plan))


def _build_plan(
    histogram: Mapping[int, int], capacity: int, groups: int, divisor: int
) -> list[SequenceBatch]:
    remaining = Counter(histogram)
    large_items = {
        length: remaining.pop(length)
        for length in histogram
        if length * divisor > capacity
    }
    size_groups = build_linear_groups(large_items, groups)
    # A length equal to a group's size does not need rounding up to the next larger size.
    for larger_size, size in pairwise(size_groups):
        size_groups[size][size] += size_groups[larger_size].pop(size, 0)
    sizes = np.array(list(size_groups))
    demands = np.array([group.total() for group in size_groups.values()])
    batches = []
    for num_sequences, configuration in (
        solve_configuration_lp(sizes, demands, capacity) if large_items else ()
    ):
        filled = [SequenceBatch(num_sequences, ())]
        for size in np.repeat(sizes, configuration).tolist():
            filled = [
                new_batch
                for batch in filled
                for new_batch in _assign_group_members(batch, size_groups[size])
            ]
        batches += [batch for batch in filled if batch.runs]
    return best_fit_decreasing(batches, sum(size_groups.values(), remaining), capacity)


def build_linear_groups(
    histogram: Mapping[int, int], groups: int
) -> dict[int, Counter]:
    """Map each rounded size to its length counts. Groups with the same maximum share an entry."""
    cardinality = -(-sum(histogram.values()) // groups)
    size_groups, free_slots = defaultdict(Counter), 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                group_max, free_slots = length, cardinality
            num_assigned = min(count, free_slots)
            size_groups[group_max][length] += num_assigned
            count = count - num_assigned
            free_slots = free_slots - num_assigned
    return size_groups


def solve_configuration_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> list[tuple[int, np.ndarray]]:
    """Solve the LP by the simplex method and return (count, configuration) pairs, rounded down.

    Uses column generation driven by the dual prices of the sizes. Every intermediate basis is
    feasible, so stopping at the pivot limit only costs a little packing efficiency.
    """
    basis = np.diag(capacity // sizes)
    basis_inv = np.diag(1 / basis.diagonal())
    # Perturb the demands, since equal values would tie the ratio test at nearly every pivot.
    solution = basis_inv @ (
        demands + np.random.default_rng(0).uniform(0, 1e-3, len(sizes))
    )
    candidates = basis[:1]
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = basis_inv.sum(axis=0)
        if (candidates @ dual_prices).max() <= 1 + _TOLERANCE:
            candidates = _solve_pricing_knapsack(sizes, dual_prices, capacity)
        entering = candidates[np.argmax(candidates @ dual_prices)]
        if entering @ dual_prices <= 1 + _TOLERANCE:
            break
        direction = basis_inv @ entering
        eligible_rows = np.flatnonzero(direction > _TOLERANCE)
        leaving = eligible_rows[
            np.argmin(solution[eligible_rows] / direction[eligible_rows])
        ]
        step = solution[leaving] / direction[leaving]
        pivot_row = basis_inv[leaving] / direction[leaving]
        solution -= step * direction
        changed_rows = np.flatnonzero(direction)
        basis_inv[changed_rows] -= np.outer(direction[changed_rows], pivot_row)
        basis[leaving], solution[leaving], basis_inv[leaving] = (
            entering,
            step,
            pivot_row,
        )
    return [
        (int(count), configuration)
        for count, configuration in zip(solution, basis)
        if count >= 1
    ]


def _solve_pricing_knapsack(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack to find the highest-value configuration containing each size."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for start in range(sizes.min(), capacity + 1, sizes.min()):
        free_space = np.arange(start, min(start + sizes.min(), capacity + 1))
        residual = free_space[:, None] - sizes
        values = np.where(residual >= 0, best_value[residual] + dual_prices, 0)
        best_value[free_space] = np.maximum(values.max(axis=1), 0)
        last_item[free_space] = np.where(
            best_value[free_space] > 0, values.argmax(axis=1), -1
        )
    configurations = np.eye(len(sizes))
    free_space = capacity - sizes
    while len(active_rows := np.flatnonzero(last_item[free_space] >= 0)):
        item_idx = last_item[free_space[active_rows]]
        configurations[active_rows, item_idx] += 1
        free_space[active_rows] -= sizes[item_idx]
    return configurations


def _assign_group_members(
    batch: SequenceBatch, length_counts: Counter
) -> Iterator[SequenceBatch]:
    """Assign one item to each sequence until the group is exhausted. Mutates ``length_counts``."""
    num_unassigned = batch.sequences
    for length, count in length_counts.items():
        if num_assigned := min(count, num_unassigned):
            length_counts[length] -= num_assigned
            num_unassigned -= num_assigned
            yield SequenceBatch(num_assigned, (*batch.runs, (length, 1)))
    if num_unassigned:
        yield SequenceBatch(num_unassigned, batch.runs)


def best_fit_decreasing(
    batches: list[SequenceBatch], histogram: Mapping[int, int], capacity: int
) -> list[SequenceBatch]:
    """Pack items, longest first, where they leave the least free space, one batch at a time."""
    batches_by_space = defaultdict(list)
    sorted_spaces = []

    def add_batch(free_space: int, batch: SequenceBatch) -> None:
        if batch.sequences:
            if not batches_by_space[free_space]:
                insort(sorted_spaces, free_space)
            batches_by_space[free_space].append(batch)

    for batch in batches:
        add_batch(
            capacity - sum(length * copies for length, copies in batch.runs), batch
        )
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            best_fit_idx = bisect_left(sorted_spaces, length)
            free_space = (
                sorted_spaces[best_fit_idx]
                if best_fit_idx < len(sorted_spaces)
                else capacity
            )
            copies = min(free_space // length, count)
            batch = (
                batches_by_space[free_space].pop()
                if free_space < capacity
                else SequenceBatch(count // copies, ())
            )
            if free_space < capacity and not batches_by_space[free_space]:
                del sorted_spaces[best_fit_idx]
            num_assigned = min(batch.sequences, count // copies)
            add_batch(
                free_space, SequenceBatch(batch.sequences - num_assigned, batch.runs)
            )
            add_batch(
                free_space - length * copies,
                SequenceBatch(num_assigned, (*batch.runs, (length, copies))),
            )
            count -= num_assigned * copies
    return [
        batch for free_space in sorted_spaces for batch in batches_by_space[free_space]
    ]
