"""Hand-worked cases of the price analyses, the vendor folder reader and stored trees. All prices are invented."""

from __future__ import annotations

import datetime as dt

import pytest

from marketpanel.operators import audits, cleaning, clustering, explore, insights, quality, returns
from marketpanel.plans import pipelines
from marketpanel.schema import MASTER_COLUMNS, SOURCE_LINE, SOURCE_PATH
from marketpanel.sources.vendor import VendorTables, combined_rows, master_rows, read_csv_folder

HEADER = "Date,Symbol,Series,Prev Close,Open,High,Low,Last,Close,VWAP,Volume,Turnover,Trades,Deliverable Volume,%Deliverble"


def day(n: int) -> dt.date:
    return dt.date(2020, 1, 1) + dt.timedelta(days=n)


def bars(spark, rows):
    """Clean bars from (company, sector, date, close, turnover, line)."""
    kinds = {"Company": "string", "Sector": "string", "Symbol": "string", "Series": "string", "Date": "date"}
    schema = ", ".join(f"`{c}` {kinds.get(c, 'double')}" for c in MASTER_COLUMNS)
    given = [{"Company": c, "Sector": s, "Date": d, "Close": p, "Turnover": t} for c, s, d, p, t, _ in rows]
    data = [(*[g.get(c) for c in MASTER_COLUMNS], r[0], r[5]) for g, r in zip(given, rows)]
    return spark.createDataFrame(data, f"{schema}, `{SOURCE_PATH}` string, `{SOURCE_LINE}` long")


def test_a_second_industry_changes_no_sum_and_no_return(spark):
    prices = [100.0, 110.0, 99.0]
    once = [("A", "X", day(i), p, 10.0, i) for i, p in enumerate(prices)]
    twice = once + [("A", "Y", day(i), p, 10.0, i) for i, p in enumerate(prices)]
    sectors = spark.createDataFrame([("A", "X")], "Company string, sector string")
    seen = []
    for rows in (once, twice):
        b = insights.one_row_per_line(bars(spark, rows))
        risk = insights.risk_return(returns.daily_returns(b), sectors).first()
        seen.append((insights.sector_treemap(b, sectors).first()["turnover"], risk["mean_return"], risk["volatility"]))
    assert seen[0] == seen[1]
    assert seen[0][0] == 30.0 and seen[0][1] == pytest.approx(0.0)


def test_splits_are_no_crash(spark):
    b = bars(spark, [("A", None, day(0), 100.0, None, 1), ("A", None, day(1), 51.0, None, 2), ("B", None, day(0), 7.0, None, 1)])
    splits = [("A", day(1), 2.0), ("A", day(1), 2.0), ("A", day(1), None), ("A", day(0), 5.0), ("Z", day(9), 3.0)]
    out = returns.split_adjusted_returns(b, spark.createDataFrame(splits, "symbol string, date date, ratio double")).collect()
    found = {(r["Company"], r["Date"]): (r["Split_Factor"], r["Adjusted_Close"], r["Adjusted_Return"]) for r in out}
    assert found[("A", day(0))] == (2.0, 50.0, None)
    assert found[("A", day(1))][:2] == (1.0, 51.0) and found[("A", day(1))][2] == pytest.approx(2.0)
    assert found[("B", day(0))] == (1.0, 7.0, None)


def test_drawdown_takes_the_deepest_fall_between_dates(spark):
    rows = [("A", None, day(i), p, None, i) for i, p in enumerate([100.0, 60.0, 120.0, 90.0, 60.0])]
    rows += [("B", None, day(0), 5.0, None, 0), ("B", None, day(0), 1.0, None, 1), ("B", None, day(1), 6.0, None, 2)]
    found = {r["Company"]: tuple(r)[1:] for r in insights.drawdowns(bars(spark, rows)).collect()}
    assert found["A"][0] == pytest.approx(-50.0) and found["A"][1:] == (day(2), 120.0, day(4), 60.0)
    assert found["B"] == (0.0, None, None, None, None)


def test_rolling_volatility_waits_for_a_full_window(spark):
    cells = spark.createDataFrame([("A", day(7 * i), float(i % 2)) for i in range(4)], "Company string, Date date, Daily_Return double")
    found = [r["volatility_3"] for r in insights.rolling_volatility(cells, (3,)).orderBy("Date").collect()]
    assert found[:2] == [None, None] and found[2:] == pytest.approx([0.57735, 0.57735], abs=1e-5)


def test_shock_days_need_no_minimum_of_companies(spark):
    cells = [("A", day(i), 0.0) for i in range(30)] + [("A", day(30), 50.0)]
    shocks = insights.market_shock(spark.createDataFrame(cells, "Company string, Date date, Daily_Return double")).collect()
    assert [(r["Date"], r["companies"]) for r in shocks] == [(day(30), 1)]


def test_quartiles_are_exact(spark):
    values = [("a", float(v)) for v in range(1001)] + [("b", 4.0)] * 50 + [("c", 1.0), ("c", 2.0)]
    found = quality.exact_quartiles(spark.createDataFrame(values, "column_name string, value double")).collect()
    assert {(r[0], r[1]): r[2] for r in found} == {
        ("a", 0.25): 250.0, ("a", 0.75): 750.0, ("b", 0.25): 4.0, ("b", 0.75): 4.0, ("c", 0.25): 1.25, ("c", 0.75): 1.75,
    }


def test_vendor_folder_from_its_root(spark, tmp_path):
    raw = tmp_path / "feed" / "raw"
    raw.mkdir(parents=True)
    line = "2020-01-01,OLD,EQ,1,2,3,1,2,2.5,2,100,250,,50,0.5"
    (raw / "A+B C.csv").write_text(f"{HEADER}\n{line}\n{line.replace('01-01', '01-02')}\n")
    (raw / "ONLYHEAD.csv").write_text(HEADER + "\n")
    (raw / "ZERO.csv").write_text("")
    files, lines = read_csv_folder(spark, str(tmp_path / "feed"))
    assert {(r["path"], r["file_name"]) for r in files.collect()} == {(f"raw/{n}", n) for n in ("A+B C.csv", "ONLYHEAD.csv", "ZERO.csv")}
    assert sorted((r["path"], r["line_no"]) for r in lines.collect()) == [*(("raw/A+B C.csv", i) for i in (1, 2, 3)), ("raw/ONLYHEAD.csv", 1)]
    meta = spark.createDataFrame([], "company_name string, industry string, symbol string, series string, isin_code string")
    master = master_rows(VendorTables(files=files, lines=lines, meta=meta)).collect()
    assert sorted((r["Company"], r["Date"], r["Close"]) for r in master) == [("A+B C", "2020-01-01", "2.5"), ("A+B C", "2020-01-02", "2.5")]


def test_a_stored_tree_serves_only_its_own_input(spark, tmp_path):
    schema = "company_a string, company_b string, distance double"
    first = spark.createDataFrame([("a", "b", 0.1), ("a", "c", 0.5), ("b", "c", 0.7)], schema)
    other = spark.createDataFrame([("a", "b", 0.9), ("a", "c", 0.5), ("b", "c", 0.2)], schema)
    heights = lambda df, linkage: [round(r["height"], 6) for r in clustering.linkage_tree(df, linkage, str(tmp_path)).merges.orderBy("step").collect()]
    assert heights(first, "average") == [0.1, 0.6]
    assert heights(first, "complete") == [0.1, 0.7]
    assert heights(other, "average") == [0.2, 0.7]
    assert clustering._fingerprint(first.repartition(7)) == clustering._fingerprint(first.coalesce(1))


def test_no_brushed_cells_keep_the_previous_choice(spark):
    grid = spark.createDataFrame([("a", "b", 0, 1)], "company_a string, company_b string, row_pos int, col_pos int")
    for cells in (None, [], grid.filter("false")):
        assert [tuple(r) for r in explore.selected_companies(grid, cells, ["z", "y", "z"]).orderBy("position").collect()] == [("y", 0), ("z", 1)]


def test_bars_that_only_the_combined_file_holds(spark):
    def line(symbol, date, close):
        return f"{date},{symbol},EQ,1,2,3,1,2,{close},2,100,250,,50,0.5"

    texts = {
        "raw/A.csv": [HEADER, line("OLD", "2020-01-01", 2), line("OLD", "2020-01-02", 2)],
        "raw/MKT100_all.csv": [
            HEADER, line("A", "2020-01-01", "2.0"), line("A", "2020-01-02", 3), line("A", "2020-01-02", 3), line("A", "2020-01-03", 2),
            line("a", "2020-01-01", 2), line("A", "2020-01-04", 0), line("A", "04-01-2020", 2), "",
        ],
    }
    files = spark.createDataFrame([(p, p[4:], None) for p in texts], "path string, file_name string, modified_at timestamp_ntz")
    lines = spark.createDataFrame([(p, i + 1, t) for p in texts for i, t in enumerate(texts[p])], "path string, line_no long, text string")
    meta = spark.createDataFrame([("A", "X", "A", "EQ", None), ("A", "Y", "A", "EQ", None)], "company_name string, industry string, symbol string, series string, isin_code string")
    tables = VendorTables(files=files, lines=lines, meta=meta)
    clean = cleaning.clean_bars(master_rows(tables))
    assert clean.count() == 4
    found = audits.combined_file_check(cleaning.clean_bars(combined_rows(tables)), clean).collect()
    assert sorted((r["Company"], str(r["Date"]), r["Close"], r["reason"]) for r in found) == [
        ("A", "2020-01-02", 3.0, "other values"), ("A", "2020-01-03", 2.0, "no date"), ("a", "2020-01-01", 2.0, "no company"),
    ]


def test_rolling_correlation_uses_shared_dates_only(spark):
    a = {0: 1.0, 1: 2.0, 2: 3.0, 3: 9.0, 4: 1.0, 5: 1.0, 6: 1.0}
    b = {0: 2.0, 1: 4.0, 2: 6.0, 4: 9.0, 5: 1.0, 6: 2.0}
    rows = [(name, day(i), v) for name, series in (("A", a), ("B", b), ("C", {0: 1.0})) for i, v in series.items()]
    cells = spark.createDataFrame(rows, "Company string, Date date, Daily_Return double")
    pair = returns.most_shared_pair(cells)
    assert [tuple(r) for r in pair.collect()] == [("A", "B")]
    found = {r["Date"]: r["correlation"] for r in returns.rolling_correlation(cells, pair, 3).collect()}
    assert sorted(found) == [day(i) for i in (0, 1, 2, 4, 5, 6)]
    assert found[day(0)] is None and found[day(1)] is None and found[day(6)] is None
    assert found[day(2)] == pytest.approx(1.0)
    assert found[day(4)] == pytest.approx(-0.596040, abs=1e-6)


def test_csv_tables_read_back_unchanged(spark, tmp_path):
    rows = [(None, 0.1 + 0.2), ("", 1e16), (" a, b ", None), ('say "x"', -0.0), ("back\\", 5e-324)]
    df = spark.createDataFrame(rows, "name string, value double")
    for _ in range(2):
        pipelines.write_csv(df, str(tmp_path / "t"))
    assert sorted(map(repr, pipelines.read_csv(spark, str(tmp_path / "t"), df.schema).collect())) == sorted(map(repr, df.collect()))


def test_csv_folder_is_cleaned_and_saved(spark, tmp_path):
    raw = tmp_path / "feed" / "raw"
    raw.mkdir(parents=True)
    line = "2020-01-01,OLD,EQ,1,2,3,1,2,2.5,2,100,250,,50,0.5"
    (raw / "A&B.csv").write_text(f"{HEADER}\n{line}\n{line}\n{line.replace('2020-01-01', 'never')}\n")
    (raw / "ONLYHEAD.csv").write_text(HEADER + "\n")
    (raw / "ZERO.csv").write_text("")
    (raw / "equity_meta.csv").write_text('Company Name,Industry,Symbol,Series,ISIN Code\n"A, B",OIL,A&B,EQ,\n')
    found = pipelines.csv_folder_refresh(spark, str(tmp_path / "feed"), str(tmp_path / "out")).collect()
    assert [(r["Company"], r["Sector"], r["Date"], r["Close"], r["Trades"]) for r in found] == [("A&B", "OIL", dt.date(2020, 1, 1), 2.5, None)]
    without = spark.read.option("header", "true").csv(str(tmp_path / "out" / "files_without_rows")).collect()
    assert sorted(r["file_name"] for r in without) == ["ONLYHEAD.csv", "ZERO.csv"]
    assert spark.read.option("header", "true").csv(str(tmp_path / "out" / "master")).count() == 3


def test_missing_bars_are_market_dates_between_clean_ones(spark):
    # Day 3 is a holiday on which only C trades; D starts late and lacks nothing before that.
    sent = {"A": [0, 1, 5, 6], "B": [0, 1, 2, 4, 5, 6], "C": [0, 1, 2, 3, 4, 5, 6], "D": [5, 6], "E": [0, 1, 2, 4, 6]}
    rows = [(c, day(i), True) for c, days in sent.items() for i in days] + [("A", day(2), False), ("A", day(3), False), ("A", day(8), False)]
    found = {tuple(r) for r in quality.missing_bars(spark.createDataFrame(rows, "Company string, Date date, clean boolean")).collect()}
    assert found == {("A", day(2), day(4), 2, 1), ("E", day(5), day(5), 1, 0)}
