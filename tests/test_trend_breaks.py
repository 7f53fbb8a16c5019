"""Changes of level against every possible way to cut a series."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from answerscope.plans import trend_breaks


def cheapest(series, min_months, penalty):
    def squares(part):
        return sum(x * x for x in part) - Fraction(sum(part)) ** 2 / len(part)

    cut_cost = Fraction(penalty) * sum((a - b) ** 2 for a, b in zip(series, series[1:])) / (len(series) - 1) / 2
    ways = []
    for n_cuts in range(len(series) // min_months):
        for cuts in combinations(range(1, len(series)), n_cuts):
            periods = [series[a:b] for a, b in zip((0, *cuts), (*cuts, len(series)))]
            if min(map(len, periods)) >= min_months:
                ways.append((sum(map(squares, periods)) + n_cuts * cut_cost, n_cuts, cuts))
    return list(min(ways)[2])


@pytest.mark.parametrize("penalty", [0, 1, 5])
def test_matches_all_ways(penalty):
    rng = random.Random(penalty)
    series = [[rng.choice([0, 1, level, level, 9]) for level in [rng.randrange(9)] * 5 + [rng.randrange(9)] * 7] for _ in range(60)]
    series += [[3] * 12, [0] * 6 + [5] * 6]
    found = trend_breaks.level_changes(np.array(series, float), 3, penalty)
    assert [list(cuts) for cuts in found] == [cheapest(row, 3, penalty) for row in series]
    assert [list(c) for c in trend_breaks.level_changes(2.0 * np.array(series), 3, penalty)] == [list(c) for c in found]
    assert not trend_breaks.level_changes(np.ones((1, 5)), 3, penalty)[0].size


def test_planted_changes_are_dated(spark):
    rng, start = np.random.default_rng(1), 2012 * 12 + 5
    rows = []
    for tag, levels in {"rising": [40] * 30 + [90] * 50, "fading": [60] * 50 + [0] * 30, "steady": [50] * 80}.items():
        rows += [(tag, (start + i) // 12, (start + i) % 12 + 1, int(n)) for i, n in enumerate(rng.poisson(levels)) if n]
    monthly = spark.createDataFrame(rows + [("steady", None, None, 999)], "tags_distinct string, year int, month int, total_count long")
    found = {r.tags_distinct: r for r in trend_breaks.monthly_breaks(monthly, 6, 25).collect()}
    assert found.keys() == {"rising", "fading"}
    assert abs(found["rising"].year * 12 + found["rising"].month - 1 - start - 30) <= 1
    assert abs(found["fading"].year * 12 + found["fading"].month - 1 - start - 50) <= 1
    assert found["fading"].mean_after < 2 and found["rising"].mean_after == pytest.approx(90, abs=5)
