"""Updating stored tables from a second delivery, on price files made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from marketpanel.operators import cleaning, returns
from marketpanel.plans import deliveries
from marketpanel.schema import COMPANY_META_SCHEMA, MASTER_COLUMNS, PRICE_FILES_SCHEMA, PRICE_LINES_SCHEMA, STANDARD_HEADER
from marketpanel.sources.vendor import VendorTables, master_rows
from helpers import spark_rows

START = dt.date(2020, 1, 1)


def price_file(seed: int, days: int = 90) -> list[str]:
    rng = random.Random(seed)
    lines = [",".join(STANDARD_HEADER)]
    for day in range(days):
        price = f"{100 + rng.gauss(0, 5):.2f}"
        row = {"Date": START + dt.timedelta(day), "Series": "EQ", "Open": price, "High": price, "Low": price, "Close": price, "Volume": "10"}
        lines.append(",".join(str(row.get(c, "")) for c in STANDARD_HEADER))
    return lines


def delivery(spark, files: dict[str, list[str]], sector: str = "BANKS") -> VendorTables:
    now = dt.datetime(2025, 1, 1)
    listing = [(f"raw/{name}", name, now) for name in files]
    lines = [(f"raw/{name}", i, text) for name, texts in files.items() for i, text in enumerate(texts, 1)]
    meta = [("Company A", sector, "A", "EQ", "x"), ("Company B", "IT", "B", "EQ", "y")]
    return VendorTables(
        spark.createDataFrame(listing, PRICE_FILES_SCHEMA), spark.createDataFrame(lines, PRICE_LINES_SCHEMA), spark.createDataFrame(meta, COMPANY_META_SCHEMA)
    )


def whole(tables: VendorTables):
    """The clean table and correlations of one delivery, computed at once."""
    bars = cleaning.clean_bars(master_rows(tables))
    pairs = returns.pair_correlation(returns.returns_pivot(returns.daily_returns(bars)))
    return spark_rows(bars.select(*MASTER_COLUMNS)), spark_rows(pairs)


def stored(spark, store: str):
    pairs = deliveries.current_correlations(spark, store)
    updated = {(r["company_a"], r["company_b"]) for r in pairs.filter("updated").collect()}
    return (spark_rows(deliveries.current_bars(spark, store)), spark_rows(pairs.drop("updated"))), updated


def contents(store: str) -> dict[str, float]:
    return {os.path.join(folder, f): os.path.getmtime(os.path.join(folder, f)) for folder, _, files in os.walk(store) for f in files}


@pytest.fixture(scope="module")
def first():
    return {f"{c}.csv": price_file(i) for i, c in enumerate("ABCDE")} | {"EMPTY.csv": [], "ZERO.csv": price_file(0, 0)}


def test_update_equals_a_fresh_load_and_keeps_what_is_unchanged(spark, tmp_path, first):
    store = str(tmp_path / "store")
    deliveries.apply_delivery(delivery(spark, first), store)
    assert stored(spark, store)[0] == whole(delivery(spark, first))

    # B gets shorter, C only a line that cleaning drops, D is withdrawn, F is new.
    second = {k: v for k, v in first.items() if k != "D.csv"}
    second |= {"B.csv": first["B.csv"][:70], "C.csv": first["C.csv"] + ["not-a-date" + "," * 14], "F.csv": price_file(9)}
    deliveries.apply_delivery(delivery(spark, second), store)
    tables, updated = stored(spark, store)
    assert tables == whole(delivery(spark, second))
    assert updated == {("A", "B"), ("B", "C"), ("B", "E"), ("A", "F"), ("B", "F"), ("C", "F"), ("E", "F")}
    computed = {tuple(r) for r in spark.read.parquet(f"{store}/pairs/version=1").select("company_a", "company_b").collect()}
    assert computed == updated

    files = contents(store)
    deliveries.apply_delivery(delivery(spark, second), store)
    assert contents(store) == files and stored(spark, store) == (tables, updated)

    # Going back restores D; a new sector changes the rows of A, but no returns.
    deliveries.apply_delivery(delivery(spark, first, sector="IT"), store)
    tables, updated = stored(spark, store)
    assert tables == whole(delivery(spark, first, sector="IT"))
    assert {("A", "C"), ("A", "E"), ("C", "D")} <= updated and ("C", "E") not in updated


@pytest.mark.parametrize("part", ["pairs", "deliveries"])
def test_a_stopped_update_changes_nothing_and_resumes(spark, tmp_path, monkeypatch, first, part):
    store = str(tmp_path / "store")
    small = {k: first[k] for k in ("A.csv", "B.csv", "C.csv")}
    deliveries.apply_delivery(delivery(spark, small), store)
    before = stored(spark, store)
    later = small | {"C.csv": first["C.csv"][:80]}
    write = deliveries.write_part

    def stop(rows, store, name, version):
        if name == part:
            raise KeyboardInterrupt
        write(rows, store, name, version)

    monkeypatch.setattr(deliveries, "write_part", stop)
    with pytest.raises(KeyboardInterrupt):
        deliveries.apply_delivery(delivery(spark, later), store)
    assert stored(spark, store) == before
    monkeypatch.undo()
    deliveries.apply_delivery(delivery(spark, later), store)
    assert stored(spark, store)[0] == whole(delivery(spark, later))
