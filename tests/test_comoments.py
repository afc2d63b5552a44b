"""Pair correlation by blocks against a plain loop over every pair."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from marketpanel.operators import comoments, returns

SCHEMA = "Date date, Company string, Daily_Return double"


def plain_correlation(cells, min_periods):
    series = {}
    for date, company, value in cells:
        series.setdefault(company, {})[date] = value
    found = {}
    for a in series:
        for b in series:
            shared = sorted(series[a].keys() & series[b].keys())
            if a >= b or not shared:
                continue
            x, y = [series[a][d] for d in shared], [series[b][d] for d in shared]
            mx, my = math.fsum(x) / len(x), math.fsum(y) / len(y)
            sxx, syy = math.fsum((v - mx) ** 2 for v in x), math.fsum((v - my) ** 2 for v in y)
            varies = len(set(x)) > 1 and len(set(y)) > 1
            r = math.fsum((v - mx) * (w - my) for v, w in zip(x, y)) / math.sqrt(sxx * syy) if varies else None
            found[a, b] = (len(shared), None if r is None or len(shared) < min_periods else round(r, 9))
    return found


def rows_of(df):
    return {(r["company_a"], r["company_b"]): (r["overlap"], r["correlation"] if r["correlation"] is None else round(r["correlation"], 9)) for r in df.collect()}


@pytest.fixture(scope="module")
def cells():
    rng = random.Random(11)
    days = [dt.date(1965, 1, 1) + dt.timedelta(days=11 * i) for i in range(900)]
    found = []
    for n in range(23):
        start, end = sorted(rng.sample(range(900), 2))
        value = {0: lambda: 0.1, 1: lambda: rng.choice([0.3, 0.3, 0.3, 0.7])}.get(n % 8, lambda: rng.gauss(0.05, 2))
        found += [(d, f"C{n}é" if n % 2 else f"c{n}", value()) for d in days[start:end] if rng.random() < 0.8]
    # Two companies that are constant before a border of the ranges, at different values after it.
    found += [(d, name, 0.1 if d.year < 1981 else later) for name, later in (("still", 0.1), ("step", 0.2)) for d in days]
    return found


@pytest.mark.parametrize("side, days", [(256, 2048), (4, 512)])
def test_blocks_equal_a_loop_over_pairs(spark, monkeypatch, cells, side, days):
    monkeypatch.setattr(comoments, "SIDE", side)
    monkeypatch.setattr(comoments, "DAYS", days)
    assert rows_of(returns.pair_correlation(spark.createDataFrame(cells, SCHEMA), 60)) == plain_correlation(cells, 60)


def test_only_pairs_of_chosen_companies(spark, monkeypatch, cells):
    monkeypatch.setattr(comoments, "SIDE", 4)
    table = spark.createDataFrame(cells, SCHEMA)
    for chosen in (["c0", "C3é", "step", "unknown"], ["unknown"], sorted({c for _, c, _ in cells})):
        only = spark.createDataFrame([(c,) for c in chosen], "Company string")
        wanted = {pair: r for pair, r in plain_correlation(cells, 60).items() if set(pair) & set(chosen)}
        assert rows_of(returns.pair_correlation(table, 60, only)) == wanted
    assert returns.pair_correlation(spark.createDataFrame([], SCHEMA)).count() == 0


def test_sums_of_pairs_are_not_shuffled(spark, capsys, cells):
    """There are far more pairs than companies, so each pair leaves its task as one finished row."""
    returns.pair_correlation(spark.createDataFrame(cells, SCHEMA)).explain()
    plan = capsys.readouterr().out
    assert "Exchange" in plan and "hashpartitioning(company_a" not in plan
