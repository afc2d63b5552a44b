"""Hand-worked cases for the cleaning, quartile and correlation rules, on rows built here."""

from __future__ import annotations

import pytest

from marketpanel.operators import cleaning, quality, returns
from marketpanel.schema import MASTER_COLUMNS

# Made-up master rows: (Company, Date, Open, High, Low, Close, Volume, Trades); other fields constant.
DIRTY = [
    ("AAA", "2020-01-06", "10", "12", "9", "110", "100", "5"),
    ("AAA", "2020-01-03", "10", "12", "9", "100", "100", ""),
    ("AAA", "2020-01-03", "10", "12", "9", "100.0", "100", "NaN"),
    ("AAA", "2020-01-09", "10", "12", "9", "121", "0", "5"),
    ("AAA", "2020-01-09", "10", "12", "9", "145.2", "100", "5"),
    ("BBB", "not-a-date", "10", "12", "9", "10", "100", "5"),
    ("BBB", "2020-01-03", "0", "12", "9", "10", "100", "5"),
    ("BBB", "2020-01-06", "10", "8", "9", "10", "100", "5"),
    ("BBB", "2020-01-07", "10", "12", "9", "abc", "100", "5"),
    ("BBB", "2020-01-08", "10", "12", "9", "10", "-1", "5"),
    ("BBB", "2020-01-09", "10", "10", "10", "10", "100", "5"),
    (None, "2020-01-09", "10", "12", "9", "10", "100", "5"),
]


def _master(spark):
    rows = []
    for i, (company, date, o, h, lo, c, v, t) in enumerate(DIRTY, start=1):
        full = {col: "1" for col in MASTER_COLUMNS}
        full.update(Company=company, Sector="S", Date=date, Symbol=company, Series="EQ",
                    Open=o, High=h, Low=lo, Close=c, Volume=v, Trades=t)
        rows.append(tuple(full[col] for col in MASTER_COLUMNS) + ("f.csv", i))
    schema = ", ".join(f"{c} string" for c in MASTER_COLUMNS) + ", src_path string, src_line long"
    return spark.createDataFrame(rows, schema)


def test_missing_values_count_raw_text(spark):
    got = {r["column_name"]: (r["missing"], r["percentage"]) for r in quality.missing_values(_master(spark)).collect()}
    assert got["Company"] == (1, 8.33)
    assert got["Trades"] == (2, 16.67)
    assert got["Close"] == (0, 0.0)
    assert len(got) == 17


def test_copies_then_validation(spark):
    distinct = cleaning.drop_duplicate_rows(cleaning.coerce_types(_master(spark)))
    counts = cleaning.cleaning_counts(distinct).first()
    assert counts["duplicate_rows"] == 1
    assert counts["invalid_rows"] == 6
    kept = sorted(r["src_line"] for r in cleaning.validate_rows(distinct).collect())
    assert kept == [1, 2, 4, 5, 11]


def test_returns_gaps_and_repeated_dates(spark):
    bars = cleaning.clean_bars(_master(spark))
    ret = {r["src_line"]: r["Daily_Return"] for r in returns.daily_returns(bars).collect()}
    assert ret[2] is None and ret[11] is None
    assert ret[1] == pytest.approx(10.0) and ret[4] == pytest.approx(10.0) and ret[5] == pytest.approx(20.0)
    gap = {r["Company"]: (r["max_gap_days"], str(r["gap_end"])) for r in quality.max_trading_gap(bars).collect()}
    assert gap == {"AAA": (3, "2020-01-06")}
    dups = sorted(r["Close"] for r in quality.duplicate_dates(bars).collect())
    assert dups == [121.0, 145.2]
    cells = {(str(r["Date"]), r["Company"]): r["Daily_Return"] for r in returns.returns_pivot(returns.daily_returns(bars)).collect()}
    assert cells[("2020-01-06", "AAA")] == pytest.approx(10.0)
    assert cells[("2020-01-09", "AAA")] == pytest.approx(15.0)
    assert all(c != "BBB" for _, c in cells)


def test_quartiles_interpolate_and_fences_are_strict(spark):
    rows = [(float(v),) if v is not None else (None,) for v in [1, 2, 3, 4, 5, 100, None]]
    df = spark.createDataFrame(rows, "Open double")
    out = quality.iqr_outliers(df, columns=["Open"]).first()
    assert (out["q1"], out["q3"], out["lower"], out["upper"], out["outliers"]) == (2.25, 4.75, -1.5, 8.5, 1)
    rows[5] = (8.5,)
    out = quality.iqr_outliers(spark.createDataFrame(rows, "Open double"), columns=["Open"]).first()
    assert out["outliers"] == 0


def test_correlation_overlap_and_constant_series(spark):
    # Made-up return cells: day t, company, return.
    cells = []
    for t in range(60):
        cells += [(t, "A", float(t % 7)), (t, "B", 2.0 * (t % 7) + 1), (t, "C", -float(t % 7)), (t, "E", 1.0)]
    cells += [(t, "D", float(t % 7)) for t in range(59)]
    cells += [(t, "F", float(t % 7)) for t in range(1, 61)]
    df = spark.createDataFrame(cells, "day int, Company string, Daily_Return double").selectExpr(
        "date_add(DATE'2020-01-01', day) AS Date", "Company", "Daily_Return"
    )
    matrix = {(r["company_a"], r["company_b"]): r["correlation"] for r in returns.correlation_matrix(df).collect()}
    kept = sorted({a for a, _ in matrix})
    assert kept == ["A", "B", "C", "F"]
    assert matrix[("A", "B")] == pytest.approx(1.0)
    assert matrix[("A", "C")] == pytest.approx(-1.0)
    assert matrix[("A", "F")] == 0.0
    assert all(matrix[(x, x)] == 1.0 for x in kept)
