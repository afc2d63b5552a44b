"""Daily returns and pairwise correlation of companies.

Matrices stay long: the return matrix is ``(Date, Company, Daily_Return)``
and the correlation matrix is an edge table ``(company_a, company_b, ...)``.
Correlation is pairwise-complete: each pair's means and variances come from
the dates both companies have, so nothing is filled or standardised up front.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.functions.numeric import clip
from marketpanel.operators.comoments import pair_moments
from marketpanel.operators.ordering import with_position, with_previous, with_rank
from marketpanel.schema import ANALYSIS_COLUMNS, MASTER_COLUMNS, SOURCE_LINE, SOURCE_PATH

MIN_PERIODS = 60


def _order(bars: DataFrame):
    order = [F.col("Date")]
    if SOURCE_PATH in bars.columns:
        order += [F.col(SOURCE_PATH), F.col(SOURCE_LINE)]
    # ascending order puts a null Sector first, as the tie-break wants
    order.append(F.col("Sector"))
    return order


def price_rows(bars: DataFrame) -> DataFrame:
    """The columns that returns rest on: closing prices and what puts them in order."""
    return bars.select(*[c for c in (*ANALYSIS_COLUMNS, "Sector", SOURCE_PATH, SOURCE_LINE) if c in bars.columns])


def daily_returns(bars: DataFrame, yearly: bool = False) -> DataFrame:
    """Percent change of Close from the company's previous row.

    Rows of a company are ordered by Date, then file order, then Sector. The
    previous row is the one just before, however old and even on the same
    date; a company's first row is null. Prev_Close is ignored and splits are
    not adjusted. With ``yearly``, each year starts afresh, without a return on
    a company's first row. The lag runs per (company, year) and is stitched across
    years, so a long history is split over tasks. ``bars`` is read twice: store it
    first if it is costly.
    """
    extra = [c for c in (SOURCE_PATH, SOURCE_LINE) if c in bars.columns]
    dated = bars.withColumn("_year", F.year("Date"))
    prev = with_previous(dated, ["Company", "_year"] if yearly else ["Company"], _order(bars), "_year", ["Close"])
    ret = (F.try_divide(F.col("Close"), F.col("_prev_Close")) - F.lit(1.0)) * F.lit(100.0)
    return prev.select(*[c for c in MASTER_COLUMNS if c in bars.columns], *extra, ret.alias("Daily_Return"))


def returns_pivot(returns: DataFrame) -> DataFrame:
    """The long Date x Company return matrix: null returns dropped, repeated cells averaged."""
    return (
        returns.filter(F.col("Daily_Return").isNotNull())
        .groupBy("Date", "Company")
        .agg(F.avg("Daily_Return").alias("Daily_Return"))
    )


def pair_correlation(
    cells: DataFrame, min_periods: int = MIN_PERIODS, only: DataFrame | None = None, yearly: bool = False
) -> DataFrame:
    """Pearson correlation of each pair over the dates both have.

    ``cells`` is read twice, so store it first; with ``only``, a table of
    companies, pairs of two others are left out; ``yearly`` correlates each
    calendar year for itself.

    Null when the overlap is below ``min_periods`` (60 passes, 59 does not) or
    either series is constant on the shared dates; it never raises. Pairs with
    no shared date are absent.
    """
    m = pair_moments(cells, only, yearly)
    ok = (F.col("overlap") >= min_periods) & (F.col("var_x") > 0) & (F.col("var_y") > 0)
    corr = F.when(ok, F.try_divide(F.col("cov"), F.sqrt(F.col("var_x") * F.col("var_y"))))
    return m.select(*["year"] * yearly, "company_a", "company_b", F.col("overlap").cast("long").alias("overlap"), corr.alias("correlation"))


def kept_companies(cells: DataFrame, min_periods: int = MIN_PERIODS, yearly: bool = False) -> DataFrame:
    """Companies the correlation matrix keeps: at least ``min_periods`` returns, non-zero variance.

    Adds ``n`` (own returns) and ``leaf``, the 0-based rank of the name in code
    point order. ``yearly`` judges and numbers them for each ``year``.
    """
    by = ["year"] * yearly
    own = cells.withColumn("year", F.year("Date")).groupBy(*by, "Company").agg(F.count(F.lit(1)).alias("n"), F.var_pop("Daily_Return").alias("v"))
    kept = own.filter((F.col("n") >= min_periods) & (F.col("v") > 0)).select(*by, "Company", "n")
    return with_position(kept, ["Company"], "leaf", partition_by=by)


def half_matrix(cells: DataFrame, correlations: DataFrame | None = None, min_periods: int = MIN_PERIODS, kept: DataFrame | None = None) -> DataFrame:
    """Each pair a < b of kept companies with its correlation, or 0 where it is null or unmeasured.

    ``overlap`` is the number of shared dates (0 if none), so a filled 0 can be
    told from a measured one. Every company is expanded to the ids behind its
    own, so no table is crossed with another. If ``kept`` has a ``year``, so
    has the result, with the pairs of each.
    """
    kept = kept_companies(cells, min_periods) if kept is None else kept
    by = ["year"] * ("year" in kept.columns)
    measured = correlations if correlations is not None else pair_correlation(cells, min_periods, yearly=bool(by))
    # One row for each company.
    last = F.max("leaf").over(Window.partitionBy(*by))
    a = kept.withColumn("last", last).filter("leaf < last").select(
        *by, F.col("Company").alias("company_a"), F.explode(F.sequence(F.col("leaf") + 1, F.col("last"))).alias("leaf")
    )
    pairs = a.join(kept.select(*by, F.col("Company").alias("company_b"), "leaf"), [*by, "leaf"])
    return pairs.join(measured, [*by, "company_a", "company_b"], "left").select(
        *by, "company_a", "company_b",
        F.coalesce("correlation", F.lit(0.0)).alias("correlation"),
        F.coalesce("overlap", F.lit(0)).cast("long").alias("overlap"),
    )


def correlation_matrix(
    cells: DataFrame, correlations: DataFrame | None = None, min_periods: int = MIN_PERIODS
) -> DataFrame:
    """The full square matrix of kept companies, both orders and the diagonal.

    Off the diagonal as in ``half_matrix``; on it 1 and the company's own
    number of returns.
    """
    return full_matrix(half_matrix(cells, correlations, min_periods), kept_companies(cells, min_periods))


def full_matrix(half: DataFrame, kept: DataFrame) -> DataFrame:
    """Mirror a half matrix and add the diagonal."""
    sides = lambda a, b: F.struct(F.col(a).alias("company_a"), F.col(b).alias("company_b"))
    both = half.select(F.explode(F.array(sides("company_a", "company_b"), sides("company_b", "company_a"))).alias("s"), "correlation", "overlap")
    own = kept.select(F.col("Company").alias("company_a"), F.col("Company").alias("company_b"), F.lit(1.0).alias("correlation"), F.col("n").alias("overlap"))
    return both.select("s.*", "correlation", "overlap").unionByName(own)


def correlation_distance(matrix: DataFrame) -> DataFrame:
    """``1 - correlation`` clipped to [0, 2], for each pair a < b (the condensed triangle)."""
    return matrix.filter(F.col("company_a") < F.col("company_b")).select(
        *["year"] * ("year" in matrix.columns), "company_a", "company_b", clip(F.lit(1.0) - F.col("correlation"), 0.0, 2.0).alias("distance")
    )


def top_correlated_pairs(correlations: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most correlated pairs among measured (non-null) correlations."""
    measured = correlations.filter(F.col("correlation").isNotNull())
    order = [F.desc("correlation"), F.asc("company_a"), F.asc("company_b")]
    top = measured.orderBy(*order).limit(k)
    return with_rank(top, order, "_pos").select(
        (F.col("_pos") + 1).cast("int").alias("rank"), "company_a", "company_b", "overlap", "correlation"
    )


def nearest_company(correlations: DataFrame) -> DataFrame:
    """For each company, the partner with the highest measured correlation (ties: smallest name)."""
    measured = correlations.filter(F.col("correlation").isNotNull())
    both = measured.select(F.col("company_a").alias("Company"), F.col("company_b").alias("nearest"),
                           "correlation", "overlap").unionByName(
        measured.select(F.col("company_b").alias("Company"), F.col("company_a").alias("nearest"),
                        "correlation", "overlap")
    )
    # highest correlation first, then the smallest name: a max over (corr, -name)
    # cannot negate a string, so take the min over (-corr, name)
    best = both.groupBy("Company").agg(
        F.min(F.struct((-F.col("correlation")).alias("neg"), F.col("nearest"), F.col("correlation"),
                       F.col("overlap"))).alias("b")
    )
    return best.select("Company", F.col("b.nearest").alias("nearest"), F.col("b.correlation").alias("correlation"),
                       F.col("b.overlap").alias("overlap"))


def sector_correlation_summary(correlations: DataFrame, sectors: DataFrame) -> DataFrame:
    """Mean, min and max measured correlation of pairs within and across sectors.

    ``sectors`` is ``(Company, sector)``; companies without a sector are left
    out. Each pair is counted once, under its two sectors in code point order.
    """
    s = sectors.filter(F.col("sector").isNotNull())
    measured = correlations.filter(F.col("correlation").isNotNull())
    j = (
        measured.join(s.select(F.col("Company").alias("company_a"), F.col("sector").alias("_sa")), "company_a")
        .join(s.select(F.col("Company").alias("company_b"), F.col("sector").alias("_sb")), "company_b")
    )
    return j.groupBy(
        F.least("_sa", "_sb").alias("sector_a"), F.greatest("_sa", "_sb").alias("sector_b")
    ).agg(
        F.count(F.lit(1)).cast("long").alias("pairs"),
        F.avg("correlation").alias("mean_correlation"),
        F.min("correlation").alias("min_correlation"),
        F.max("correlation").alias("max_correlation"),
    )


def usable_splits(splits: DataFrame) -> DataFrame:
    """The splits whose ratio is a positive finite number."""
    return splits.filter(F.col("ratio").isNotNull() & ~F.isnan("ratio") & (F.col("ratio") > 0) & (F.col("ratio") < float("inf")))


def with_split_factor(bars: DataFrame, splits: DataFrame) -> DataFrame:
    """The bars with ``Split_Factor``: how many of today's shares one share of that date has become.

    ``splits`` has symbol, date and ratio (new shares per old share). A row's
    factor is the product of its company's ratios after its date. Equal split
    rows count once, different ratios on one date all apply, and a ratio that
    is null or no positive finite number is ignored.
    """
    dated = usable_splits(splits).select(F.col("symbol").alias("_symbol"), F.col("date").alias("_until"), "ratio").distinct()
    dated = dated.groupBy("_symbol", "_until").agg(F.product("ratio").alias("_ratio"))
    by_date = Window.partitionBy("_symbol").orderBy("_until")
    factors = dated.select(
        "_symbol",
        F.lag("_until").over(by_date).alias("_from"),
        "_until",
        F.product("_ratio").over(by_date.rowsBetween(0, Window.unboundedFollowing)).alias("_factor"),
    )
    between = (F.col("_from").isNull() | (F.col("Date") >= F.col("_from"))) & (F.col("Date") < F.col("_until"))
    rows = bars.join(factors, (F.col("Company") == F.col("_symbol")) & between, "left")
    return rows.withColumn("Split_Factor", F.coalesce("_factor", F.lit(1.0))).drop("_symbol", "_from", "_until", "_factor")


def split_adjusted_returns(bars: DataFrame, splits: DataFrame) -> DataFrame:
    """Close per share of today, and its percent change from the company's previous row."""
    rows = with_split_factor(bars, splits).withColumn("Adjusted_Close", F.col("Close") / F.col("Split_Factor"))
    prev = with_previous(rows, ["Company"], _order(bars), F.year("Date"), ["Adjusted_Close"])
    change = (F.try_divide("Adjusted_Close", "_prev_Adjusted_Close") - 1.0) * 100.0
    return prev.select("Company", "Date", "Close", "Split_Factor", "Adjusted_Close", change.alias("Adjusted_Return"))


def most_shared_pair(cells: DataFrame) -> DataFrame:
    """The two companies with returns on the most common dates; ties go to the smallest names."""
    shared = pair_moments(cells).select("company_a", "company_b", "overlap")
    return shared.orderBy(F.desc("overlap"), "company_a", "company_b").limit(1).select("company_a", "company_b")


def rolling_correlation(cells: DataFrame, pair: DataFrame, window: int = MIN_PERIODS) -> DataFrame:
    """Correlation of a pair's returns over its last ``window`` shared dates, for every shared date.

    ``pair`` has company_a and company_b. Null while there are fewer shared
    dates than ``window``, and where a company's returns in it are all equal.
    A name without returns gives no rows.
    """
    x = cells.select(F.col("Company").alias("company_a"), "Date", F.col("Daily_Return").alias("x"))
    y = cells.select(F.col("Company").alias("company_b"), "Date", F.col("Daily_Return").alias("y"))
    both = x.join(pair, "company_a").join(y, ["company_b", "Date"])
    last = Window.partitionBy("company_a", "company_b").orderBy("Date").rowsBetween(1 - window, 0)
    varies = lambda c: F.min(c).over(last) < F.max(c).over(last)
    ready = (F.count(F.lit(1)).over(last) == window) & varies("x") & varies("y")
    correlation = F.try_divide(F.covar_pop("x", "y").over(last), F.sqrt(F.var_pop("x").over(last) * F.var_pop("y").over(last)))
    return both.select("company_a", "company_b", "Date", F.when(ready, correlation).alias("correlation"))
