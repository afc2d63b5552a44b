"""The table that analyses should read: one corrected, split-adjusted bar per company and date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.operators.returns import with_split_factor
from marketpanel.schema import SOURCE_LINE, SOURCE_PATH

PRICES = ["Open", "High", "Low", "Close"]


def analysis_panel(bars: DataFrame, splits: DataFrame, jump: float = 3.0) -> DataFrame:
    """One bar per Company and Date, in today's shares, with bad price ticks flagged.

    Of several rows the latest in source order counts, so a correction replaces
    the first report. Sector is the company's smallest. A bad tick is a Close
    more than ``jump`` times both its neighbours, or less than that part of
    both; it stays in the table. A price that stays at its new level is none.
    """
    latest = F.max_by(F.struct(*PRICES, "Volume"), F.struct(SOURCE_PATH, SOURCE_LINE)).alias("bar")
    days = bars.groupBy("Company", "Date").agg(latest, F.min("Sector").alias("Sector"))
    rows = with_split_factor(days.select("Company", "Date", "Sector", "bar.*"), splits)
    rows = rows.withColumns({**{p: F.col(p) / F.col("Split_Factor") for p in PRICES}, "Volume": F.col("Volume") * F.col("Split_Factor")})
    company = Window.partitionBy("Company")
    before, after = (side("Close").over(company.orderBy("Date")) for side in (F.lag, F.lead))
    close = F.col("Close")
    bad = (close > jump * F.greatest(before, after)) | (close * jump < F.least(before, after))
    bad = F.when(before.isNotNull() & after.isNotNull(), bad).otherwise(F.lit(False))
    return rows.select("Company", F.min("Sector").over(company).alias("Sector"), "Date", *PRICES, "Volume", "Split_Factor", bad.alias("bad_tick"))


def period_bars(panel: DataFrame) -> DataFrame:
    """Weekly, monthly and yearly bars of the panel, and their change from the company's bar before.

    Weeks run from Monday, also across New Year. Bad ticks give no price but
    count in Volume and trading_days; a period of bad ticks only has no bar.
    """
    periods = F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("Date", p).alias("period_start")) for p in ("week", "month", "year")])
    rows = panel.withColumn("in", F.explode(periods)).select("*", "in.*")
    good = ~F.col("bad_tick")
    priced = F.when(good, F.col("Date"))
    found = rows.groupBy("Company", "period", "period_start").agg(
        F.min_by("Open", priced).alias("Open"),
        F.max(F.when(good, F.col("High"))).alias("High"),
        F.min(F.when(good, F.col("Low"))).alias("Low"),
        F.max_by("Close", priced).alias("Close"),
        F.sum("Volume").alias("Volume"),
        F.count("*").alias("trading_days"),
    ).filter("Close is not null")
    before = F.lag("Close").over(Window.partitionBy("Company", "period").orderBy("period_start"))
    return found.withColumn("period_return", (F.col("Close") / before - 1) * 100)
