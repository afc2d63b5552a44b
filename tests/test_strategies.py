"""Portfolio weights, the momentum backtest and prices around splits, against plain loops. All prices are invented."""

from __future__ import annotations

import datetime as dt
import math
import random
from statistics import mean, stdev

import pytest

from marketpanel.operators import returns, strategies


def plain_weights(names, risk, correlation):
    """Halve the ordered list of names, one half after the other."""
    def variance(part):
        held = {c: risk[c] ** -2 for c in part}
        total = sum(held.values())
        return max(0, sum(held[a] * held[b] * risk[a] * risk[b] * correlation(a, b) for a in part for b in part) / total**2)

    weight = dict.fromkeys(names, 1.0)
    parts = [names]
    while parts:
        part = parts.pop()
        if len(part) > 1:
            first, rest = part[: len(part) // 2], part[len(part) // 2 :]
            v1, v2 = variance(first), variance(rest)
            for half, share in ((first, v2), (rest, v1)):
                for c in half:
                    weight[c] *= share / (v1 + v2) if v1 + v2 else 0.5
            parts += [first, rest]
    return weight


@pytest.mark.parametrize("size", [2, 3, 7, 16])
def test_weights_equal_halving_the_list(spark, size):
    rng = random.Random(size)
    names = [f"C{i:02}" for i in range(size)]
    rng.shuffle(names)
    common = [rng.gauss(0, 1) for _ in range(70)]
    moves = {c: [rng.uniform(0.5, 3) * (x + rng.gauss(0, 1)) for x in common] for c in names}
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=i) for i in range(70)]
    cells = spark.createDataFrame([(c, d, r) for c in names for d, r in zip(days, moves[c])], "Company string, Date date, Daily_Return double")
    half = returns.half_matrix(cells)
    known = {(r["company_a"], r["company_b"]): r["correlation"] for r in half.collect()}
    order = spark.createDataFrame([(c, i) for i, c in enumerate(names)], "Company string, position int")
    found = {r["Company"]: r["weight"] for r in strategies.risk_parity_weights(cells, half, order).collect()}
    risk = {c: stdev(moves[c]) for c in names}
    assert found == pytest.approx(plain_weights(names, risk, lambda a, b: 1 if a == b else known[min(a, b), max(a, b)]))
    assert sum(found.values()) == pytest.approx(1)


def test_momentum_equals_a_loop_over_months(spark):
    rng = random.Random(4)
    months = [dt.date(2018 + i // 12, i % 12 + 1, 1) for i in range(30)]
    close = {(c, i): rng.choice([50.0, 100.0, 200.0]) for c in "ABCDEFG" for i in range(30) if rng.random() < 0.85}
    bars = spark.createDataFrame([(c, months[i], p) for (c, i), p in close.items()], "Company string, period_start date, Close double")
    expected, before, value, market = [], set(), 100.0, 100.0
    for i in range(12, max(i for _, i in close)):
        ranked = sorted((c for c in "ABCDEFG" if (c, i) in close and (c, i - 12) in close), key=lambda c: (-close[c, i] / close[c, i - 12], c))
        if ranked:
            held = ranked[: math.ceil(len(ranked) / 5)]
            change = {c: 100 * (close.get((c, i + 1), close[c, i]) / close[c, i] - 1) for c in ranked}
            ours, all_of_them = mean(change[c] for c in held), mean(change.values())
            value, market = value * (1 + ours / 100), market * (1 + all_of_them / 100)
            expected.append((months[i + 1], len(ranked), len(held), len(set(held) - before), ours, all_of_them, value, market))
            before = set(held)
    found = sorted(tuple(r) for r in strategies.momentum_backtest(bars).collect())
    assert [r[:4] for r in found] == [r[:4] for r in expected]
    assert [x for r in found for x in r[4:]] == pytest.approx([x for r in expected for x in r[4:]], abs=1e-9)


def test_days_around_splits_equal_a_loop_over_events(spark):
    rng = random.Random(5)
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=2 * i) for i in range(40)]
    close = {c: [rng.uniform(50, 60) for _ in days] for c in "ABC"}
    rows = [(c, d, p, False) for c in "ABC" for d, p in zip(days, close[c])] + [("A", days[5] + dt.timedelta(days=1), 900.0, True)]
    panel = spark.createDataFrame(rows, "Company string, Date date, Close double, bad_tick boolean")
    late = days[20] - dt.timedelta(days=1)
    calendar = [("A", days[20], 2.0), ("A", late, 1.1), ("A", late, 1.1), ("B", days[11], 2.0), ("B", days[10], 2.0), ("C", days[15], None),
                ("C", days[35], 2.0), ("C", days[39] + dt.timedelta(days=9), 2.0), ("Z", days[20], 2.0)]
    splits = spark.createDataFrame(calendar, "symbol string, date date, ratio double")
    change = {c: [None] + [100 * (b / a - 1) for a, b in zip(p, p[1:])] for c, p in close.items()}
    beyond = lambda c, i: change[c][i] - mean(change[x][i] for x in "ABC")
    total = 0.0
    found = {r["day"]: r for r in strategies.split_event_study(panel, splits).collect()}
    assert sorted(found) == list(range(-10, 11))
    for day in range(-10, 11):
        values = [beyond("A", 20 + day), beyond("B", 11 + day)]
        total += mean(values)
        assert tuple(found[day]) == pytest.approx((day, 2, mean(values), total, mean(values) * 2**0.5 / stdev(values)))
    assert strategies.split_event_study(panel, splits.limit(0)).count() == 0
