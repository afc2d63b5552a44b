"""Analyses the dashboard plans pages for: risk and return, market shocks,
sector rotation and a sector treemap.

These have no fixed reference output; each is defined here by its purpose
and built from the daily returns with grouped aggregates and joins.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.schema import SOURCE_LINE, SOURCE_PATH

TRADING_DAYS = 252


def one_row_per_line(bars: DataFrame) -> DataFrame:
    """The bars without the extra rows of companies that are listed under several industries.

    Such rows come from one source line and differ only in Sector, which is
    left null; sums and returns then count each price line once.
    """
    return bars.withColumn("Sector", F.lit(None).cast("string")).dropDuplicates([SOURCE_PATH, SOURCE_LINE])


def risk_return(returns: DataFrame, sectors: DataFrame, trading_days: int = TRADING_DAYS) -> DataFrame:
    """Per company: how much it earned per day and how much it swung.

    From the non-null daily returns (percent): count, mean, sample standard
    deviation (volatility), both annualised over ``trading_days`` (mean x
    days, volatility x sqrt(days)), their ratio, the share of up days, and
    the worst and best day. ``sectors`` gives each company's sector.
    """
    r = returns.filter(F.col("Daily_Return").isNotNull())
    stats = r.groupBy("Company").agg(
        F.count(F.lit(1)).cast("long").alias("returns"),
        F.avg("Daily_Return").alias("mean_return"),
        F.stddev_samp("Daily_Return").alias("volatility"),
        F.min("Daily_Return").alias("worst_day"),
        F.max("Daily_Return").alias("best_day"),
        (F.count_if(F.col("Daily_Return") > 0) / F.count(F.lit(1))).alias("up_share"),
    )
    return stats.join(sectors, "Company", "left").select(
        "Company", "sector", "returns", "mean_return", "volatility",
        (F.col("mean_return") * F.lit(trading_days)).alias("annual_return"),
        (F.col("volatility") * F.lit(math.sqrt(trading_days))).alias("annual_volatility"),
        F.try_divide(F.col("mean_return"), F.col("volatility")).alias("return_to_risk"),
        "up_share", "worst_day", "best_day",
    )


def market_days(cells: DataFrame) -> DataFrame:
    """The equal-weighted market return per date (mean over the companies with a return)."""
    return cells.groupBy("Date").agg(F.avg("Daily_Return").alias("market_return"), F.count(F.lit(1)).alias("companies"))


def market_shock(cells: DataFrame, z: float = 3.0) -> DataFrame:
    """Market-wide shock days and how each company moved on them.

    A shock day is a date whose equal-weighted market return lies at least
    ``z`` standard deviations from the mean market return over all dates;
    ``companies`` tells how many returns it rests on. For every
    company with a return on a shock day: its return and its excess over the
    market.
    """
    days = market_days(cells)
    moments = days.agg(F.avg("market_return").alias("mu"), F.stddev_samp("market_return").alias("sd")).first()
    mu, sd = moments["mu"], moments["sd"]
    if mu is None or not sd:
        zscore = F.lit(None).cast("double")
    else:
        zscore = (F.col("market_return") - F.lit(mu)) / F.lit(sd)
    shocks = days.withColumn("zscore", zscore).filter(F.abs(F.col("zscore")) >= z)
    return cells.join(shocks, "Date").select(
        "Date", F.col("market_return"), "zscore", F.col("companies").cast("long").alias("companies"),
        "Company", "Daily_Return",
        (F.col("Daily_Return") - F.col("market_return")).alias("excess_return"),
    )


def sector_rotation(cells: DataFrame, sectors: DataFrame) -> DataFrame:
    """Monthly sector performance and each sector's rank in the month.

    A company's monthly return compounds its daily returns
    (``exp(sum(log1p(r / 100))) - 1``, in percent); a sector's is the mean
    over its companies that traded in the month. ``rank`` 1 is the best
    sector of the month, so a change of leader shows rotation. Months hold a
    bounded number of sectors, so the rank window is small.
    """
    monthly = cells.groupBy("Company", F.trunc("Date", "month").alias("month")).agg(
        ((F.exp(F.sum(F.log1p(F.col("Daily_Return") / 100.0))) - 1.0) * 100.0).alias("company_return")
    )
    with_sector = monthly.join(sectors.filter(F.col("sector").isNotNull()), "Company")
    per_sector = with_sector.groupBy("month", "sector").agg(
        F.count(F.lit(1)).cast("long").alias("companies"), F.avg("company_return").alias("sector_return")
    )
    w = Window.partitionBy("month").orderBy(F.desc("sector_return"), F.asc("sector"))
    return per_sector.withColumn("rank", F.row_number().over(w).cast("int"))


def sector_treemap(bars: DataFrame, sectors: DataFrame) -> DataFrame:
    """Sector and company sizes for a treemap: traded value per company within its sector.

    Size is the company's total Turnover over the clean table (rows without
    Turnover add nothing); ``share`` is its part of the sector's total.
    """
    per_company = bars.groupBy("Company").agg(
        F.coalesce(F.sum("Turnover"), F.lit(0.0)).alias("turnover"),
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.max("Date").alias("last_date"),
    )
    j = per_company.join(sectors, "Company", "left")
    totals = j.groupBy(F.col("sector").alias("_sector")).agg(F.sum("turnover").alias("sector_turnover"))
    return j.join(totals, F.col("sector").eqNullSafe(F.col("_sector"))).select(
        "sector", "Company", "turnover", "rows", "last_date", "sector_turnover",
        F.try_divide(F.col("turnover"), F.col("sector_turnover")).alias("share"),
    )


def rolling_volatility(cells: DataFrame, windows: tuple[int, ...] = (20, 60)) -> DataFrame:
    """Sample standard deviation of each company's last returns, that of the date included.

    Null while a company has fewer returns than the window. Windows count the
    company's own dates with a return, not calendar days.
    """
    by_date = Window.partitionBy("Company").orderBy("Date")

    def volatility(n: int):
        last = by_date.rowsBetween(1 - n, 0)
        return F.when(F.count("Daily_Return").over(last) == n, F.stddev_samp("Daily_Return").over(last))

    return cells.select("Company", "Date", *[volatility(n).alias(f"volatility_{n}") for n in windows])


def drawdowns(bars: DataFrame) -> DataFrame:
    """Per company: the lowest Close relative to a Close of an earlier date, in percent, with both dates.

    Ties go to the earliest trough, then the earliest peak. Without any fall
    the drawdown is 0 and the dates and prices are null. Splits are not
    adjusted.
    """
    days = bars.groupBy("Company", "Date").agg(F.min("Close").alias("low"), F.max("Close").alias("high"))
    earlier = Window.partitionBy("Company").orderBy("Date").rowsBetween(Window.unboundedPreceding, -1)
    # Of equal peaks the earliest has the largest negated day number.
    peak = F.max(F.struct("high", (-F.unix_date("Date")).alias("day"))).over(earlier)
    falls = days.withColumn("peak", peak).select(
        "Company",
        F.when(
            F.col("low") < F.col("peak.high"),
            F.struct(
                (F.col("low") / F.col("peak.high")).alias("ratio"), F.col("Date").alias("trough_date"),
                F.date_from_unix_date(-F.col("peak.day")).alias("peak_date"),
                F.col("peak.high").alias("peak_close"), F.col("low").alias("trough_close"),
            ),
        ).alias("fall"),
    )
    worst = falls.groupBy("Company").agg(F.min("fall").alias("f"))
    drawdown = F.coalesce((F.col("f.ratio") - 1.0) * 100.0, F.lit(0.0)).alias("drawdown")
    return worst.select("Company", drawdown, "f.peak_date", "f.peak_close", "f.trough_date", "f.trough_close")
