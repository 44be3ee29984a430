"""Compute a bin-packing plan for training sequences from the histogram of piece lengths alone.

A *configuration* is a multiset of lengths that fits into one sequence. The configuration linear program minimizes
the fractional number of sequences whose configurations cover the histogram (Gilmore and Gomory, 1961).
It is solved approximately by multiplicative weights (Young, 2001; Garg and Koenemann, 2007) and then rounded.
Time and memory depend on the capacity, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Mapping

import numpy as np

Configuration = tuple[int, ...]

# Total decrease in a length's log price as its demand is covered. The low rate strongly favours full sequences, which
# suits a dense histogram. The higher rates find the true dual prices when some padding is unavoidable.
LEARNING_RATES = (0.002, 0.5, 8.0)
# Skip the remaining learning rates once a plan is within this fraction of the lower bound, plus one sequence.
OPTIMALITY_TOLERANCE = 1e-4
# Initial prices slightly favour long pieces, leaving the short ones to fill gaps.
LONG_PIECE_BIAS = 1.002
# Approximate number of steps per solution, divided among the lengths.
STEP_BUDGET = 16_384
# Each step changes few prices, so the knapsack table is reused for one extra step per this many uncovered lengths.
LENGTHS_PER_TABLE_REUSE = 32


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> Counter[Configuration]:
    """Return sequence counts per configuration that hold exactly the pieces in ``histogram`` (length to count).

    Each fractional solution is rounded twice: as is, and with only its full configurations. The plan with the fewest
    sequences is returned.
    """
    target_count = lower_bound(histogram, capacity) * (1 + OPTIMALITY_TOLERANCE) + 1
    plans = []
    for learning_rate in LEARNING_RATES:
        solution = solve_relaxation(histogram, capacity, learning_rate)
        full_configurations = {
            lengths: count
            for lengths, count in solution.items()
            if sum(lengths) == capacity
        }
        plans += [
            round_solution(candidate, histogram, capacity)
            for candidate in (solution, full_configurations)
        ]
        if min(plan.total() for plan in plans) <= target_count:
            break
    return min(plans, key=Counter.total)


def lower_bound(histogram: Mapping[int, int], capacity: int) -> int:
    """Return a lower bound on the sequence count, from the total tokens and the pieces over half the capacity."""
    token_bound = -(
        -sum(length * count for length, count in histogram.items()) // capacity
    )
    return max(
        token_bound,
        sum(count for length, count in histogram.items() if 2 * length > capacity),
    )


def solve_relaxation(
    histogram: Mapping[int, int], capacity: int, learning_rate: float
) -> dict[Configuration, float]:
    """Approximately solve the LP relaxation, returning a fractional sequence count per configuration.

    Each length has a price, initially about its fraction of the capacity. Each step adds a small amount of the most
    valuable configuration and decays the prices of its lengths, so that less covered lengths are selected next.
    """
    demand = np.zeros(capacity + 1)
    demand[list(histogram)] = list(histogram.values())
    prices = np.where(
        demand > 0, (np.arange(capacity + 1) / capacity) ** LONG_PIECE_BIAS, -np.inf
    )
    uncovered = demand.copy()
    step_fraction = max(len(histogram) / STEP_BUDGET, 1 / 256)
    solution: dict[Configuration, float] = defaultdict(float)
    while uncovered.max() >= 1:
        table = build_knapsack_table(prices)
        for _ in range(1 + np.count_nonzero(uncovered >= 1) // LENGTHS_PER_TABLE_REUSE):
            copies = _trace_best_configuration(prices, table, uncovered)
            if not copies:
                break
            step = min(
                min(uncovered[length], max(n, step_fraction * demand[length])) / n
                for length, n in copies.items()
            )
            solution[tuple(sorted(copies.elements(), reverse=True))] += step
            for length, n in copies.items():
                uncovered[length] -= step * n
                prices[length] *= np.exp(-learning_rate * step * n / demand[length])
                if uncovered[length] < 1:
                    prices[length] = -np.inf
    return solution


def build_knapsack_table(prices: np.ndarray) -> np.ndarray:
    """Compute the maximum total price for each capacity by dynamic programming (unbounded knapsack)."""
    table = np.zeros(len(prices))
    for length in np.flatnonzero(prices > 0).tolist():
        size, value = length, prices[length]
        # Binary splitting: bundles of 1, 2, 4, ... copies can form any count. Dominated bundles can be skipped.
        while size < len(table) and value > table[size] + 1e-12:
            np.maximum(table[size:], table[:-size] + value, out=table[size:])
            size, value = 2 * size, 2 * value
    return table


def _trace_best_configuration(
    prices: np.ndarray, table: np.ndarray, uncovered: np.ndarray
) -> Counter[int]:
    """Backtrack a configuration from the knapsack table at the current prices, without exceeding uncovered demand."""
    copies: Counter[int] = Counter()
    candidate_prices = prices.copy()
    free_space = len(prices) - 1
    while length := int(
        (candidate_prices[: free_space + 1] + table[free_space::-1]).argmax()
    ):
        copies[length] += 1
        free_space -= length
        if copies[length] + 1 > uncovered[length]:
            candidate_prices[length] = -np.inf
    return copies


def round_solution(
    solution: Mapping[Configuration, float], histogram: Mapping[int, int], capacity: int
) -> Counter[Configuration]:
    """Round each fractional count down, then pack the remaining pieces using best-fit decreasing.

    Sequences with the same configuration are filled in bulk, so the running time does not grow with the counts.
    """
    sequences = _SequencesByFreeSpace(capacity)
    remaining = Counter(histogram)
    for configuration, fractional_count in solution.items():
        sequences.add(configuration, int(fractional_count))
        for length in configuration:
            remaining[length] -= int(fractional_count)
    for length, count in sorted(remaining.items(), reverse=True):
        while count:
            configuration, available = sequences.take_tightest(length) or ((), count)
            copies = min(count, (capacity - sum(configuration)) // length)
            filled = min(available, count // copies)
            sequences.add(configuration + (length,) * copies, filled)
            sequences.add(configuration, available - filled)
            count -= filled * copies
    return sequences.plan()


class _SequencesByFreeSpace:
    """Groups of sequences with the same configuration, indexed by free space for best-fit lookup."""

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._rooms: list[int] = []
        self._groups: dict[int, list[tuple[Configuration, int]]] = defaultdict(list)

    def add(self, configuration: Configuration, count: int) -> None:
        if configuration and count:
            free_space = self._capacity - sum(configuration)
            if not self._groups[free_space]:
                insort(self._rooms, free_space)
            self._groups[free_space].append((configuration, count))

    def take_tightest(self, length: int) -> tuple[Configuration, int] | None:
        index = bisect_left(self._rooms, length)
        if index == len(self._rooms):
            return None
        groups = self._groups[self._rooms[index]]
        if len(groups) == 1:
            del self._rooms[index]
        return groups.pop()

    def plan(self) -> Counter[Configuration]:
        plan: Counter[Configuration] = Counter()
        for groups in self._groups.values():
            for configuration, count in groups:
                plan[configuration] += count
        return plan
