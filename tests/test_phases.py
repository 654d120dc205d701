"""Growth phases against all ways to cut a short series, and against the
growth that DuckDB counts. The short series are made up for the test."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np

from conftest import duck_rows
from copperline.jobs import history as hj
from copperline.operators.phases import phase_lengths


def cheapest(growth):
    n = len(growth)
    steps = [(b - a) ** 2 for a, b in zip(growth, growth[1:])]
    price = 3 * max(1.0, sum(steps) / len(steps) / 2 if steps else 0.0) * math.log(n)
    best = None
    for cuts in itertools.product((0, 1), repeat=n - 1):
        edges = [0, *(i + 1 for i, cut in enumerate(cuts) if cut), n]
        parts = [growth[a:b] for a, b in zip(edges, edges[1:])]
        cost = sum(sum((x - sum(p) / len(p)) ** 2 for x in p) + price for p in parts)
        key = (round(cost, 6), len(parts), [-len(p) for p in parts])
        best = min(best or key, key)
    return [-size for size in best[2]]


def test_phases_are_the_cheapest():
    rng = random.Random(1)
    for _ in range(150):
        level, growth = 0, []
        for _ in range(rng.randint(1, 10)):
            level = rng.choice((level, level, level, rng.randint(-60, 60)))
            growth.append(level + rng.choice((0, 0, 1, -1)))
        assert phase_lengths(np.array(growth)) == cheapest(growth)


def test_breaks_are_found_and_steady_series_left_alone():
    steady = [3, 4, 3, 2, 3, 4, 3, 3] * 6
    assert phase_lengths(np.array(steady)) == [48]
    assert phase_lengths(np.array(steady + [30 + x for x in steady])) == [48, 48]
    assert phase_lengths(np.array(steady + [-500, 500] + steady)) == [48, 1, 1, 48]


def test_phases_cover_each_province(spark, small_dir):
    growth = {}
    for code, at, value in duck_rows(hj.PROVINCE_GROWTH_SQL, small_dir)[1]:
        growth.setdefault(code, []).append((at, value))
    expected = []
    for code, series in growth.items():
        start = 0
        for phase, size in enumerate(phase_lengths(np.array([v for _, v in series])), 1):
            part = series[start:start + size]
            expected.append((code, phase, part[0][0], part[-1][0], size, sum(v for _, v in part) / size))
            start += size
    found = hj.register_growth_phases(spark, small_dir).collect()
    assert sorted(map(tuple, found)) == sorted(expected)
