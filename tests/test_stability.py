"""Clusters of single years against one analysis for each year."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from marketpanel.plans import pipelines
from marketpanel.schema import CLEAN_SCHEMA

from brute import sequential_tree
from test_comoments import plain_correlation


def test_years_together_equal_one_tree_for_each_year(spark, tmp_path):
    rng = random.Random(4)
    bars, cells = [], {}
    for year, companies in {2001: "ABCDE", 2002: "ABCDF", 2003: "AB"}.items():
        groups = {c: rng.randrange(2) for c in companies}
        market = [(rng.gauss(0, 2), rng.gauss(0, 2)) for _ in range(80)]
        for c in companies:
            price = 100.0
            for i, moves in enumerate(market):
                price *= 1 + (moves[groups[c]] + rng.gauss(0, 0.5)) / 100
                day = dt.date(year, 3, 1) + dt.timedelta(i)
                if i:
                    cells.setdefault(year, []).append((day, c, (price / last - 1) * 100))
                last = price
                bars.append(tuple({"Company": c, "Date": day, "Close": price}.get(f.name) for f in CLEAN_SCHEMA))
    expected = {}
    for year, found in cells.items():
        names = sorted({c for _, c, _ in found})
        if len(names) < 3:
            continue
        r = plain_correlation(found, 60)
        distance = {(i, j): 1 - r[names[i], names[j]][1] for i, j in itertools.combinations(range(len(names)), 2)}
        members = {i: {n} for i, n in enumerate(names)}
        for step, (left, right, _, _) in enumerate(sequential_tree(len(names), distance, "average")[: len(names) - 3]):
            members[len(names) + step] = members.pop(left) | members.pop(right)
        for a, b in itertools.combinations(names, 2):
            measured, together, last_year = expected.get((a, b), (0, 0, None))
            same = any({a, b} <= m for m in members.values())
            expected[a, b] = (measured + 1, together + same, year if same else last_year)
    result = pipelines.run_stability(spark.createDataFrame(bars, CLEAN_SCHEMA), str(tmp_path), k=3)
    rows = {(r["company_a"], r["company_b"]): (r["years_measured"], r["years_together"], r["last_together"]) for r in result.collect()}
    assert rows == expected
