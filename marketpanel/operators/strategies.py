"""What an investor makes of the analysis panel: portfolio weights, a momentum backtest, prices around splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.operators.returns import usable_splits


def panel_returns(panel: DataFrame) -> DataFrame:
    """Percent change of Close from the company's previous panel row; bad ticks are left out first."""
    before = F.lag("Close").over(Window.partitionBy("Company").orderBy("Date"))
    change = (F.try_divide(F.col("Close"), before) - 1) * 100
    return panel.filter(~F.col("bad_tick")).select("Company", "Date", change.alias("Daily_Return"))


# ---------------------------------------------------------------- risk parity


def halving_path(position: Column, size: Column) -> Column:
    """The parts that hold a position while a list is halved down to single places, each with its other half.

    A part's id is made from its first position and its size. Of an odd
    number, the first half is the smaller.
    """
    part_id = lambda first, size: first * F.lit(1 << 31) + size

    def halve(state: Column, _: Column) -> Column:
        half = F.floor(state["size"] / 2)
        middle = state["first"] + half
        low, high = part_id(state["first"], half), part_id(middle, state["size"] - half)
        is_low = position < middle
        step = F.struct(F.when(is_low, low).otherwise(high).alias("part"), F.when(is_low, high).otherwise(low).alias("other"))
        halved = F.struct(
            F.when(is_low, state["first"]).otherwise(middle).alias("first"),
            F.when(is_low, half).otherwise(state["size"] - half).alias("size"),
            F.concat(state["path"], F.array(step)).alias("path"),
        )
        return F.when(state["size"] > 1, halved).otherwise(state)

    start = F.struct(
        F.lit(0).cast("long").alias("first"),
        size.cast("long").alias("size"),
        F.array().cast("array<struct<part: bigint, other: bigint>>").alias("path"),
    )
    rounds = F.sequence(F.lit(1), F.ceil(F.log2(size)).cast("int") + 1)
    return F.aggregate(rounds, start, halve)["path"]


def risk_parity_weights(cells: DataFrame, half: DataFrame, order: DataFrame) -> DataFrame:
    """Weights that spread risk evenly over groups of companies that move together.

    ``cells`` has the returns, ``half`` each pair's correlation and ``order``
    the companies' positions in the correlation tree. The ordered list is
    halved down to single companies, and each time the calmer half gets the
    larger share, by the variance of both when held in proportion to inverse
    variance. Halves without any variance share evenly. Each pair of companies
    counts in the parts that hold both, which are two on average.
    """
    risk = cells.groupBy("Company").agg(F.stddev_samp("Daily_Return").alias("volatility"))
    size = F.count("*").over(Window.partitionBy())  # one row for each company
    companies = order.join(risk, "Company").withColumn("path", halving_path(F.col("position"), size))
    side = lambda s: companies.select(
        F.col("Company").alias(f"company_{s}"), F.col("volatility").alias(f"risk_{s}"), F.col("path.part").alias(f"parts_{s}")
    )
    shared = half.join(side("a"), "company_a").join(side("b"), "company_b").select(
        F.explode(F.array_intersect("parts_a", "parts_b")).alias("part"),
        (F.col("correlation") / (F.col("risk_a") * F.col("risk_b"))).alias("joint"),
    ).groupBy("part").agg(F.sum("joint").alias("joint"))
    steps = companies.select("Company", "position", "volatility", F.inline("path"))
    own = steps.groupBy("part").agg(F.sum(1 / F.col("volatility") ** 2).alias("own"))
    variance = own.join(shared, "part", "left").select(
        "part", F.greatest((F.col("own") + 2 * F.coalesce("joint", F.lit(0.0))) / F.col("own") ** 2, F.lit(0.0)).alias("variance")
    )
    beside = variance.select(F.col("part").alias("other"), F.col("variance").alias("beside"))
    share = F.coalesce(F.try_divide("beside", F.col("variance") + F.col("beside")), F.lit(0.5))
    return steps.join(variance, "part").join(beside, "other").groupBy("Company", "position", "volatility").agg(
        F.product(share).alias("weight")
    )


# ---------------------------------------------------------------- momentum


def momentum_backtest(bars: DataFrame, months: int = 12, parts: int = 5) -> DataFrame:
    """Buy the past year's winners each month, against holding every company.

    ``bars`` are monthly bars. The companies with a bar now and ``months`` ago
    are ranked by the growth between; the best of ``parts`` equal parts,
    rounded up, are held through the next month with equal weights. Ties go to
    the smaller name. Without a bar in that month a company returns 0. There
    are no costs.
    """
    close = lambda name, shift: bars.select("Company", F.add_months("period_start", shift).alias("period_start"), F.col("Close").alias(name))
    grown = close("now", 0).join(close("past", months), ["Company", "period_start"])
    grown = grown.join(close("later", -1), ["Company", "period_start"], "left")
    in_month = Window.partitionBy("month")
    place = F.row_number().over(in_month.orderBy(F.desc(F.col("now") / F.col("past")), "Company"))
    ranked = grown.withColumn("month", F.add_months("period_start", 1)).select(
        "month", "Company",
        (F.coalesce(F.col("later") / F.col("now"), F.lit(1.0)) * 100 - 100).alias("change"),
        (place <= F.ceil(F.count("*").over(in_month) / parts)).alias("held"),
    )
    ranked = ranked.filter(F.col("month") <= bars.agg(F.max("period_start")).scalar())
    # From here on there is one row for each month, so the whole history fits one window.
    by_month = Window.orderBy("month")
    results = ranked.groupBy("month").agg(
        F.count("*").alias("ranked"),
        F.count_if("held").alias("held"),
        F.avg(F.when(F.col("held"), F.col("change"))).alias("portfolio_return"),
        F.avg("change").alias("market_return"),
    ).withColumn("before", F.lag("month").over(by_month))
    last_held = F.lag("month").over(Window.partitionBy("Company").orderBy("month"))
    bought = ranked.filter("held").select("month", last_held.alias("last_held")).join(results.select("month", "before"), "month")
    bought = bought.groupBy("month").agg(F.count_if(F.col("last_held").isNull() | (F.col("last_held") < F.col("before"))).alias("bought"))
    value = lambda change: F.product(1 + F.col(change) / 100).over(by_month.rowsBetween(Window.unboundedPreceding, 0)) * 100
    return results.join(bought, "month").select(
        "month", "ranked", "held", "bought", "portfolio_return", "market_return",
        value("portfolio_return").alias("portfolio_value"), value("market_return").alias("market_value"),
    )


# ---------------------------------------------------------------- prices around splits


def split_event_study(panel: DataFrame, splits: DataFrame, days: int = 10) -> DataFrame:
    """Mean return beyond the market's on each trading day around share splits, and how sure it is.

    Day 0 is the company's first row on or after the split's date. Splits with
    the same day 0 are one event, and one without a return on each of the days
    is left out. ``t_stat`` is null where all events have the same value.
    """
    by_company = Window.partitionBy("Company").orderBy("Date")
    rows = panel_returns(panel)
    market = rows.groupBy("Date").agg(F.avg("Daily_Return").alias("market"))
    numbered = rows.select("*", F.row_number().over(by_company).alias("n"), F.lag("Date").over(by_company).alias("before"))
    dated = usable_splits(splits).select(F.col("symbol").alias("Company"), F.col("date").alias("split_date"))
    first = (F.col("split_date") <= F.col("Date")) & (F.col("before").isNull() | (F.col("split_date") > F.col("before")))
    events = numbered.join(dated, "Company").filter(first).select("Company", F.col("n").alias("event")).distinct()
    around = events.withColumn("day", F.explode(F.sequence(F.lit(-days), F.lit(days)))).withColumn("n", F.col("event") + F.col("day"))
    abnormal = numbered.join(market, "Date").select("Company", "n", (F.col("Daily_Return") - F.col("market")).alias("abnormal"))
    found = around.join(abnormal.filter("abnormal is not null"), ["Company", "n"])
    whole = F.count("*").over(Window.partitionBy("Company", "event")) == 2 * days + 1
    varies = F.min("abnormal") < F.max("abnormal")
    by_day = found.withColumn("whole", whole).filter("whole").groupBy("day").agg(
        F.count("*").alias("events"),
        F.avg("abnormal").alias("mean_abnormal"),
        F.when(varies, F.avg("abnormal") * F.sqrt(F.count("*")) / F.stddev_samp("abnormal")).alias("t_stat"),
    )
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row for each day
    return by_day.select("day", "events", "mean_abnormal", F.sum("mean_abnormal").over(so_far).alias("cumulative"), "t_stat")
