"""Data quality audits of the master and clean tables.

Global figures are one aggregate each (partial per task, merged once); per
company checks use the bucketed ordering helpers, so a long history is never
one task's work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.functions.numeric import percentage_half_even
from marketpanel.functions.parsing import is_missing
from marketpanel.operators.ordering import with_previous, with_rank
from marketpanel.schema import MASTER_COLUMNS, OUTLIER_COLUMNS, SOURCE_LINE, SOURCE_PATH
from marketpanel.session import stored

# Rows per block of source lines when walking a file in line order.
LINE_BLOCK = 1 << 16


def _unpivot(df: DataFrame, columns: Sequence[str], ids: Sequence[str], name: str, value: str) -> DataFrame:
    return df.unpivot(list(ids), list(columns), name, value)


# ---------------------------------------------------------------- missing values


def missing_values(master: DataFrame) -> DataFrame:
    """Missing fields per master column, counted on the raw text.

    A field is missing when null or exactly a missing token. One row per
    column, all 17, with ``percentage`` = 100 * missing / rows rounded half to
    even to 2 decimals (0 on an empty table).
    """
    counts = master.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(is_missing(F.col(c))).alias(c) for c in MASTER_COLUMNS],
    )
    order = F.create_map(*[x for i, c in enumerate(MASTER_COLUMNS) for x in (F.lit(c), F.lit(i))])
    long = _unpivot(counts, MASTER_COLUMNS, ["_rows"], "column_name", "missing")
    return long.select(
        "column_name",
        F.col("missing").cast("long").alias("missing"),
        percentage_half_even(F.col("missing"), F.col("_rows")).alias("percentage"),
        order[F.col("column_name")].alias("_order"),
    ).orderBy("_order").drop("_order")


def missing_values_by_company(master: DataFrame) -> DataFrame:
    """Missing fields per (Company, column), with the percentage of the company's rows."""
    counts = master.groupBy(F.col("Company").alias("_company")).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(is_missing(F.col(c))).alias(c) for c in MASTER_COLUMNS],
    )
    long = _unpivot(counts, MASTER_COLUMNS, ["_company", "_rows"], "column_name", "missing")
    return long.select(
        F.col("_company").alias("Company"),
        "column_name",
        F.col("missing").cast("long").alias("missing"),
        percentage_half_even(F.col("missing"), F.col("_rows")).alias("percentage"),
    )


# ---------------------------------------------------------------- summaries


def dataset_summary(bars: DataFrame, column_count: int = len(MASTER_COLUMNS)) -> DataFrame:
    """One row: rows, columns, distinct companies and sectors, first and last date.

    Distinct counts are exact; nulls are not counted. On an empty table the
    counts are 0 and the dates null.
    """
    return bars.agg(
        F.count(F.lit(1)).cast("long").alias("row_count"),
        F.lit(column_count).cast("int").alias("column_count"),
        F.count_distinct("Company").cast("long").alias("companies"),
        F.count_distinct("Sector").cast("long").alias("sectors"),
        F.min("Date").alias("first_date"),
        F.max("Date").alias("last_date"),
    )


def overview_stats(bars: DataFrame) -> DataFrame:
    """Home page counters: stocks, sectors, calendar years with data, records."""
    return bars.agg(
        F.count_distinct("Company").cast("long").alias("stocks"),
        F.count_distinct("Sector").cast("long").alias("sectors"),
        F.count_distinct(F.year("Date")).cast("long").alias("years"),
        F.count(F.lit(1)).cast("long").alias("records"),
    )


def company_sector(bars: DataFrame) -> DataFrame:
    """Each company's sector: the smallest non-null Sector of its rows, else null."""
    return bars.groupBy("Company").agg(F.min("Sector").alias("sector"))


def company_summary(bars: DataFrame) -> DataFrame:
    """Per company: rows, distinct dates, first and last date, and its sector."""
    return bars.groupBy("Company").agg(
        F.count(F.lit(1)).cast("long").alias("row_count"),
        F.count_distinct("Date").cast("long").alias("distinct_dates"),
        F.min("Date").alias("first_date"),
        F.max("Date").alias("last_date"),
        F.min("Sector").alias("sector"),
    )


def sector_summary(bars: DataFrame) -> DataFrame:
    """Per Sector value (null is its own group): companies, rows and date range."""
    return bars.groupBy("Sector").agg(
        F.count_distinct("Company").cast("long").alias("companies"),
        F.count(F.lit(1)).cast("long").alias("row_count"),
        F.min("Date").alias("first_date"),
        F.max("Date").alias("last_date"),
    )


def yearly_bar_counts(bars: DataFrame) -> DataFrame:
    """Rows and active companies per calendar year."""
    return bars.groupBy(F.year("Date").cast("int").alias("cal_year")).agg(
        F.count(F.lit(1)).cast("long").alias("row_count"),
        F.count_distinct("Company").cast("long").alias("companies"),
    )


# ---------------------------------------------------------------- outliers


def _long_values(bars: DataFrame, columns: Sequence[str], ids: Sequence[str] = ()) -> DataFrame:
    cast = bars.select(*ids, *[F.col(c).cast("double").alias(c) for c in columns])
    return _unpivot(cast, columns, ids, "column_name", "value").filter(F.col("value").isNotNull())


def _fences(q: DataFrame, factor: float) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    return q.select(
        "column_name", "q1", "q3",
        (F.col("q1") - F.lit(factor) * iqr).alias("lower"),
        (F.col("q3") + F.lit(factor) * iqr).alias("upper"),
    )


def exact_quartiles(
    values: DataFrame,
    probabilities: Sequence[float] = (0.25, 0.75),
    accuracy: int = 10000,
    buckets: int = 1024,
) -> DataFrame:
    """Exact linearly interpolated quantiles per ``column_name``, without a global sort.

    For rank ``h = (n - 1) * p`` the quantile is ``v[floor h] + frac(h) *
    (v[floor h + 1] - v[floor h])`` over the sorted non-null values. Holding
    every value in one buffer does not scale, so each wanted rank is bracketed:
    ``percentile_approx`` gives values whose ranks lie within ``n / accuracy``
    of the target, and the values below and inside the bracket are counted
    exactly. The bracket is then cut into ``buckets`` equal-width slices and
    narrowed to the slice that holds the rank. The values left are grouped (a
    value repeated a billion times is one row with a count) and ranked exactly.
    Every table takes these same steps, whatever its size.

    ``values`` has ``(column_name, value)`` with no nulls. Returns
    ``(column_name, p, value)``.
    """
    values = stored(values, "quartiles", "values")
    totals = values.groupBy("column_name").agg(F.count(F.lit(1)).alias("n"))
    target = None
    for p in probabilities:
        t = totals.select(
            "column_name", F.lit(p).alias("p"), "n",
            F.floor((F.col("n") - 1) * F.lit(p)).cast("long").alias("k"),
        )
        target = t if target is None else target.unionByName(t)
    ranks = target.select("column_name", "p", "n", F.col("k").alias("rank")).unionByName(
        target.filter(F.col("k") + 1 < F.col("n")).select("column_name", "p", "n", (F.col("k") + 1).alias("rank"))
    )
    margin = 2.0 / accuracy
    cuts = [max(0.0, min(1.0, x)) for p in probabilities for x in (p - margin, p + margin)]
    approx = values.groupBy("column_name").agg(F.percentile_approx("value", cuts, accuracy).alias("_b"))
    bracket = None
    for i, p in enumerate(probabilities):
        b = approx.select("column_name", F.lit(p).alias("p"),
                          F.col("_b")[2 * i].alias("lo"), F.col("_b")[2 * i + 1].alias("hi"))
        bracket = b if bracket is None else bracket.unionByName(b)
    # One bracket row per column and probability: a broadcast of proven size.
    stats = values.join(F.broadcast(bracket), "column_name").groupBy("column_name", "p", "lo", "hi").agg(
        F.count_if(F.col("value") < F.col("lo")).alias("below"),
        F.count_if((F.col("value") >= F.col("lo")) & (F.col("value") <= F.col("hi"))).alias("inside"),
        F.min("value").alias("vmin"), F.max("value").alias("vmax"),
    )
    checked = ranks.join(stats, ["column_name", "p"])
    ok = (F.col("rank") >= F.col("below")) & (F.col("rank") < F.col("below") + F.col("inside"))
    # A rank outside its bracket (approximation error) falls back to the whole column.
    state = checked.select(
        "column_name", "p", "rank",
        F.when(ok, F.col("lo")).otherwise(F.col("vmin")).alias("lo"),
        F.when(ok, F.col("hi")).otherwise(F.col("vmax")).alias("hi"),
        F.when(ok, F.col("below")).otherwise(F.lit(0)).alias("below"),
    )
    key = ["column_name", "p", "rank"]
    state = stored(state, "quartiles", "brackets")
    in_bracket = values.join(F.broadcast(state), "column_name").filter(
        (F.col("value") >= F.col("lo")) & (F.col("value") <= F.col("hi"))
    )
    width = (F.col("hi") - F.col("lo")) / F.lit(buckets)
    slot = F.coalesce(F.try_divide(F.col("value") - F.col("lo"), width), F.lit(0.0))
    slot = F.least(F.floor(slot), F.lit(buckets - 1)).cast("int")
    hist = in_bracket.groupBy(*key, "below", slot.alias("slot")).agg(
        F.count(F.lit(1)).alias("m"), F.min("value").alias("smin"), F.max("value").alias("smax")
    )
    upto = Window.partitionBy(*key).orderBy("slot").rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.withColumn("_upto", F.col("below") + F.sum("m").over(upto))
    chosen = hist.filter(F.col("_upto") > F.col("rank")).groupBy(*key).agg(
        F.min_by(F.struct("smin", "smax", (F.col("_upto") - F.col("m")).alias("b")), F.col("slot")).alias("s")
    )
    state = stored(
        chosen.select(*key, F.col("s.smin").alias("lo"), F.col("s.smax").alias("hi"), F.col("s.b").alias("below")),
        "quartiles", "slices",
    )
    inside = (
        values.join(F.broadcast(state), "column_name")
        .filter((F.col("value") >= F.col("lo")) & (F.col("value") <= F.col("hi")))
        .groupBy(*key, "below", "value")
        .agg(F.count(F.lit(1)).alias("m"))
    )
    upto = Window.partitionBy(*key).orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    picked = (
        inside.withColumn("_upto", F.col("below") + F.sum("m").over(upto))
        .filter(F.col("_upto") > F.col("rank"))
        .groupBy(*key)
        .agg(F.min("value").alias("v"))
    )
    out = target.join(
        picked.select("column_name", "p", F.col("rank").alias("k"), F.col("v").alias("v0")),
        ["column_name", "p", "k"],
    ).join(
        picked.select("column_name", "p", (F.col("rank") - 1).alias("k"), F.col("v").alias("v1")),
        ["column_name", "p", "k"],
        "left",
    )
    frac = (F.col("n") - 1) * F.col("p") - F.col("k")
    value = F.when(F.col("v1").isNull() | (frac == 0), F.col("v0")).otherwise(
        F.col("v0") + frac * (F.col("v1") - F.col("v0"))
    )
    return out.select("column_name", "p", value.alias("value"))


def iqr_outliers(bars: DataFrame, columns: Sequence[str] = OUTLIER_COLUMNS, factor: float = 1.5) -> DataFrame:
    """Values outside the ``factor`` x IQR fences of the whole table, per column.

    Quartiles are exact (linear interpolation at rank ``(n - 1) * p``) over all
    companies together; a value equal to a fence is not an outlier. Nothing is
    removed. One row per column: q1, q3, lower, upper, outliers.
    """
    values = _long_values(bars, columns)
    q = exact_quartiles(values)
    quart = q.groupBy("column_name").agg(
        F.max(F.when(F.col("p") == 0.25, F.col("value"))).alias("q1"),
        F.max(F.when(F.col("p") == 0.75, F.col("value"))).alias("q3"),
    )
    return _count_outside(values, _fences(quart, factor), columns)


def approx_iqr_outliers(
    bars: DataFrame, columns: Sequence[str] = OUTLIER_COLUMNS, factor: float = 1.5, accuracy: int = 100000
) -> DataFrame:
    """Outlier counts from approximate quartiles, for tables too large for exact ones.

    q1 and q3 are values of the column from ``percentile_approx``; their rank
    error is at most ``n / accuracy`` (1e-5 of the rows by default, well
    inside one in a thousand). The fences follow from them exactly and the
    outlier count is exact for those fences. One aggregation pass plus one
    counting pass.
    """
    values = _long_values(bars, columns)
    quart = values.groupBy("column_name").agg(
        F.percentile_approx("value", [0.25, 0.75], accuracy).alias("_q")
    ).select("column_name", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3"))
    return _count_outside(values, _fences(quart, factor), columns)


def _count_outside(values: DataFrame, fences: DataFrame, columns: Sequence[str]) -> DataFrame:
    # one fence row per audited column: a broadcast of proven size
    joined = values.join(F.broadcast(fences), "column_name")
    outside = (F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))
    counts = joined.groupBy("column_name").agg(F.count_if(outside).cast("long").alias("outliers"))
    order = F.create_map(*[x for i, c in enumerate(columns) for x in (F.lit(c), F.lit(i))])
    return (
        fences.join(counts, "column_name", "left")
        .select("column_name", "q1", "q3", "lower", "upper",
                F.coalesce(F.col("outliers"), F.lit(0)).cast("long").alias("outliers"))
        .orderBy(order[F.col("column_name")])
    )


def outlier_rows(bars: DataFrame, columns: Sequence[str] = OUTLIER_COLUMNS, factor: float = 1.5) -> DataFrame:
    """Every (row, column) value strictly outside the whole-table fences, for review."""
    values = _long_values(bars, columns, ids=["Company", "Date"])
    fences = iqr_outliers(bars, columns, factor).select("column_name", "lower", "upper")
    joined = values.join(F.broadcast(fences), "column_name")
    return joined.filter((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))).select(
        "Company", "Date", "column_name", "value", "lower", "upper"
    )


# ---------------------------------------------------------------- date audits


def _date_order(df: DataFrame) -> list[Column]:
    order = [F.col("Date")]
    if SOURCE_PATH in df.columns:
        order += [F.col(SOURCE_PATH), F.col(SOURCE_LINE)]
    # ascending order puts a null Sector first, as the tie-break wants
    order.append(F.col("Sector"))
    return order


def _source_order(df: DataFrame) -> list[Column]:
    return [F.col(SOURCE_PATH), F.col(SOURCE_LINE), F.col("Sector")]


def _source_bucket() -> Column:
    return F.struct(F.col(SOURCE_PATH), F.floor(F.col(SOURCE_LINE) / F.lit(LINE_BLOCK)))


def out_of_order_rows(bars: DataFrame) -> DataFrame:
    """Rows whose Date is earlier than the previous row of the same company in file order.

    File order is the source path, then the line (a row kept from several
    copies takes its first line). These late rows are what chronology errors
    are made of.
    """
    prev = with_previous(bars, ["Company"], _source_order(bars), _source_bucket(), ["Date"])
    return prev.filter(F.col("Date") < F.col("_prev_Date")).select(
        F.col(SOURCE_PATH).alias("path"), F.col(SOURCE_LINE).cast("long").alias("line_no"),
        "Company", "Date", F.col("_prev_Date").alias("previous_date"),
    )


def chronology_errors(bars: DataFrame) -> DataFrame:
    """Companies whose dates go backwards in file order (equal dates pass)."""
    return out_of_order_rows(bars).select("Company").distinct()


def duplicate_dates(bars: DataFrame) -> DataFrame:
    """Every row whose (Company, Date) occurs more than once, with the group size.

    The groups are counted with a partial aggregate and joined back, so a
    date repeated many times is not one window task.
    """
    groups = bars.groupBy("Company", "Date").agg(F.count(F.lit(1)).alias("dup_count")).filter(
        F.col("dup_count") > 1
    )
    return bars.join(groups, ["Company", "Date"]).select(
        *MASTER_COLUMNS, F.col("dup_count").cast("long").alias("dup_count")
    )


def _gaps(bars: DataFrame) -> DataFrame:
    prev = with_previous(bars, ["Company"], _date_order(bars), F.year("Date"), ["Date"])
    return prev.filter(F.col("_prev_Date").isNotNull()).select(
        "Company", F.col("_prev_Date").alias("gap_start"), F.col("Date").alias("gap_end"),
        F.datediff(F.col("Date"), F.col("_prev_Date")).cast("int").alias("gap_days"),
    )


def max_trading_gap(bars: DataFrame) -> DataFrame:
    """Per company, the longest calendar-day gap between consecutive rows and its end.

    A repeated date is a gap of 0; when the maximum repeats, the earliest end
    date wins. Companies with one row have no gap and are omitted.
    """
    return _gaps(bars).groupBy("Company").agg(
        F.max("gap_days").alias("max_gap_days"),
        F.min_by("gap_end", F.struct((-F.col("gap_days")).alias("g"), F.col("gap_end").alias("d"))).alias("gap_end"),
    )


def top_trading_gaps(bars: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` companies with the longest gap, longest first, ties by Company."""
    gaps = max_trading_gap(bars)
    top = gaps.orderBy(F.desc("max_gap_days"), F.asc("Company")).limit(k)
    return with_rank(top, [F.desc("max_gap_days"), F.asc("Company")], "_pos").select(
        (F.col("_pos") + 1).cast("int").alias("rank"), "Company", "max_gap_days", "gap_end"
    )


def trading_gaps(bars: DataFrame, min_days: int = 30) -> DataFrame:
    """Every gap of at least ``min_days`` calendar days, such as a suspension."""
    return _gaps(bars).filter(F.col("gap_days") >= min_days)


def market_calendar(days: DataFrame) -> DataFrame:
    """Every date on which some company traded, with the market dates around it.

    ``days`` has one row per Company and Date. A market date is one on which
    more than half of the companies trade that are then between their first and
    last date. Columns: Date, ``market``, ``until`` (market dates up to this
    date), ``earlier`` and ``later`` (the nearest market dates on either side).
    """
    spans = days.groupBy("Company").agg(F.min("Date").alias("first"), F.max("Date").alias("last"))
    starts = spans.groupBy(F.col("first").alias("Date")).agg(F.count("*").alias("starts"))
    ends = spans.groupBy(F.col("last").alias("Date")).agg(F.count("*").alias("ends"))
    dates = days.groupBy("Date").agg(F.count("*").alias("traded")).join(starts, "Date", "left").join(ends, "Date", "left").na.fill(0)
    # One row per calendar day, however many companies there are, so these windows may run in one task.
    order = Window.orderBy("Date")
    so_far, before, after = order.rowsBetween(Window.unboundedPreceding, 0), order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(1, Window.unboundedFollowing)
    active = F.sum("starts").over(so_far) - F.coalesce(F.sum("ends").over(before), F.lit(0))
    dates = dates.select("Date", (2 * F.col("traded") > active).alias("market"))
    open_date = F.when(F.col("market"), F.col("Date"))
    return dates.select(
        "Date", "market", F.count(open_date).over(so_far).alias("until"), F.max(open_date).over(before).alias("earlier"), F.min(open_date).over(after).alias("later")
    )


def missing_bars(days: DataFrame) -> DataFrame:
    """Runs of market dates that a company lacks between two of its clean dates.

    ``days`` has one row per Company and Date that the vendor sent, with
    ``clean``: whether a row of that day survived cleaning. ``rejected_days``
    counts the missing dates of which cleaning dropped all rows; the others
    never came with a readable date. Nothing is missing before a company's
    first clean date or after its last.
    """
    placed = days.join(market_calendar(days.filter("clean").select("Company", "Date")), "Date", "left")
    order = Window.partitionBy("Company").orderBy("Date")
    rejected = F.count_if(~F.col("clean") & F.coalesce("market", F.lit(False))).over(order.rowsBetween(Window.unboundedPreceding, 0))
    placed = placed.withColumn("rejected", rejected).filter("clean")
    previous = F.lag(F.struct("until", "later", "rejected")).over(order)
    gaps = placed.withColumn("previous", previous)
    missing = F.col("until") - F.col("market").cast("long") - F.col("previous.until")
    return gaps.select(
        "Company",
        F.col("previous.later").alias("first_missing"),
        F.col("earlier").alias("last_missing"),
        missing.alias("missing_days"),
        (F.col("rejected") - F.col("previous.rejected")).alias("rejected_days"),
    ).filter("missing_days > 0")


# ---------------------------------------------------------------- the report


def quality_report(
    master: DataFrame,
    distinct_rows: DataFrame,
    bars: DataFrame,
) -> DataFrame:
    """The data quality report as one long table.

    Columns: section, subject, metric, value (DOUBLE), date_value (DATE).
    Sections: summary, missing, removed, outliers, dates, gaps. The date
    audits run on the clean rows sorted by Company and Date, so the
    chronology count is 0 there by construction.
    """
    from marketpanel.operators.cleaning import cleaning_counts

    def row(section: str, subject: Column, metric: Column, value: Column, date_value: Column) -> list[Column]:
        return [
            F.lit(section).alias("section"), subject.cast("string").alias("subject"),
            metric.cast("string").alias("metric"), value.cast("double").alias("value"),
            date_value.cast("date").alias("date_value"),
        ]

    none = F.lit(None)
    summary = dataset_summary(bars)
    parts = [
        summary.select(*row("summary", none, F.lit(m), F.col(m), none))
        for m in ["row_count", "column_count", "companies", "sectors"]
    ]
    parts += [summary.select(*row("summary", none, F.lit(m), none, F.col(m))) for m in ["first_date", "last_date"]]
    miss = missing_values(master)
    parts += [
        miss.select(*row("missing", F.col("column_name"), F.lit(m), F.col(m), none)) for m in ["missing", "percentage"]
    ]
    counts = cleaning_counts(distinct_rows)
    parts += [counts.select(*row("removed", none, F.lit(m), F.col(m), none)) for m in ["duplicate_rows", "invalid_rows"]]
    parts.append(iqr_outliers(bars).select(*row("outliers", F.col("column_name"), F.lit("outliers"), F.col("outliers"), none)))
    dups = bars.groupBy("Company", "Date").agg(F.count(F.lit(1)).alias("n")).agg(
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("v")
    )
    parts.append(dups.select(*row("dates", none, F.lit("duplicate_dates"), F.col("v"), none)))
    # Sorted by Company and Date, a company's dates cannot decrease: the check
    # runs on the sorted order and reports the count it finds.
    sorted_errors = _gaps(bars).agg(F.count_distinct(F.when(F.col("gap_days") < 0, F.col("Company"))).alias("v"))
    parts.append(sorted_errors.select(*row("dates", none, F.lit("chronology_errors"), F.col("v"), none)))
    parts.append(top_trading_gaps(bars).select(
        *row("gaps", F.col("Company"), F.lit("max_gap_days"), F.col("max_gap_days"), F.col("gap_end"))
    ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
