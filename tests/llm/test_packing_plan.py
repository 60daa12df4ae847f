"""The packing plan: its linear program against an exact optimum, and whole plans against the lower bound."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from marketlens.llm.packing import plan_sequences, solve_configurations


def check(histogram: dict[int, int], capacity: int) -> int:
    """The number of sequences of a plan that holds every piece once and fits."""
    plan = plan_sequences(histogram, capacity)
    placed: Counter = Counter()
    for items, times in plan:
        assert times > 0 and sum(k * n for k, n in items.items()) <= capacity
        placed.update({k: n * times for k, n in items.items()})
    assert placed == Counter(histogram)
    return sum(times for _, times in plan)


def test_linear_program_covers_all_pieces_near_the_optimum():
    # Thirds and halves: the optimum is 30 / 2 + 90 / 3 = 45 full sequences of (6, 6) and (4, 4, 4).
    sizes, wanted = np.array([4, 6]), np.array([90.0, 30.0])
    solution = solve_configurations(sizes, wanted, 12)
    cover = np.zeros(2)
    for items, times in solution.items():
        assert sum(int(sizes[k]) * n for k, n in items) <= 12
        for k, n in items:
            cover[k] += n * times
    assert (cover >= wanted - 1e-6).all() and 45 - 1e-6 <= sum(solution.values()) <= 45 * 1.1


@pytest.mark.parametrize("seed", range(4))
@pytest.mark.parametrize("n", [200, 20_000])
def test_plans_with_short_documents_reach_the_lower_bound(seed, n):
    rng = random.Random(seed)
    histogram = Counter(min(4096, 1 + int(rng.lognormvariate(5.5, 1.2))) for _ in range(n))
    bound = -(-sum(k * c for k, c in histogram.items()) // 4096)
    assert check(histogram, 4096) <= bound + 1


def test_odd_histograms():
    assert check({}, 4096) == 0
    assert check({4096: 7}, 4096) == 7
    assert check({1: 4097}, 4096) == 2
    assert check({2049: 5}, 4096) == 5
    assert check({1: 3, 2: 2}, 3) == 3
    assert check({1000: 10**9, 3096: 10**9}, 4096) <= 10**9 * 1.1
    assert check({1366: 2 * 10**9, 1365: 4 * 10**9}, 4096) <= 2 * 10**9 * 1.1
