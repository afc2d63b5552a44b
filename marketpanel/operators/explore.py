"""The dashboard's data: option lists, sorted views, slices and selections."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.operators.ordering import with_position, with_rank
from marketpanel.schema import MASTER_COLUMNS, SOURCE_LINE, SOURCE_PATH

DateLike = str | dt.date | None
Names = Sequence[str] | DataFrame | None


def _sort_columns(df: DataFrame) -> list[str]:
    """Company, Date, then file order when known, then Sector (nulls of Company and Date last)."""
    cols = ["Company", "Date"]
    if SOURCE_PATH in df.columns:
        cols += [SOURCE_PATH, SOURCE_LINE]
    return cols + ["Sector"]


_NULLS_LAST = ("Company", "Date")


def _sort_orders(df: DataFrame):
    return [
        F.col(c).asc_nulls_last() if c in _NULLS_LAST else F.col(c).asc_nulls_first() for c in _sort_columns(df)
    ]


def sort_bars(bars: DataFrame) -> DataFrame:
    """The bars in (Company, Date, file order, Sector) order, with that order as ``position``.

    Positions run 0..rows-1 without gaps. The numbering is split over ranges
    of the sort key, so it spreads over tasks; the order itself is exposed as
    a column because row order is not kept by later operations.
    """
    ranked = with_position(bars, _sort_columns(bars), "position", nulls_last=_NULLS_LAST)
    return ranked.select(*MASTER_COLUMNS, F.col("position").cast("long").alias("position"))


def preview(master: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` master rows in sorted order (Date compared as text), with ``position``."""
    top = master.orderBy(*_sort_orders(master)).limit(n)
    ranked = with_rank(top, _sort_orders(master), "position")
    return ranked.select(*MASTER_COLUMNS, F.col("position").cast("int").alias("position"))


def column_types(df: DataFrame) -> DataFrame:
    """Each column's name and Spark type, in column order."""
    spark = df.sparkSession
    rows = [(i, name, kind) for i, (name, kind) in enumerate(df.dtypes)]
    return spark.createDataFrame(rows, "ordinal int, column_name string, data_type string")


def date_options(bars: DataFrame) -> DataFrame:
    """The distinct trading dates with label ``03-Jan-2000``, ISO value, position and default flags."""
    dates = bars.select("Date").filter(F.col("Date").isNotNull()).distinct()
    bounds = dates.agg(F.min("Date").alias("lo"), F.max("Date").alias("hi")).first()
    ranked = with_position(dates, ["Date"], "position")
    return ranked.select(
        "Date",
        F.date_format("Date", "dd-MMM-yyyy").alias("label"),
        F.date_format("Date", "yyyy-MM-dd").alias("value"),
        F.col("position").cast("int").alias("position"),
        (F.col("Date") == F.lit(bounds["lo"])).alias("is_default_start"),
        (F.col("Date") == F.lit(bounds["hi"])).alias("is_default_end"),
    )


def category_options(bars: DataFrame) -> DataFrame:
    """Sorted distinct sectors (non-null) and companies, each with its position in its kind."""
    sectors = bars.select(F.lit("sector").alias("kind"), F.col("Sector").alias("value")).filter(
        F.col("value").isNotNull()
    ).distinct()
    companies = bars.select(F.lit("company").alias("kind"), F.col("Company").alias("value")).filter(
        F.col("value").isNotNull()
    ).distinct()
    ranked = with_position(sectors.unionByName(companies), ["value"], "position", partition_by=["kind"])
    return ranked.select("kind", "value", F.col("position").cast("int").alias("position"))


def _names(bars: DataFrame, names: Names, column: str) -> DataFrame | None:
    """Rows whose ``column`` is in ``names`` (a list, or a one-column DataFrame of names)."""
    if names is None:
        return bars
    if isinstance(names, DataFrame):
        picked = names.select(F.col(names.columns[0]).alias("_name")).distinct()
        return bars.join(picked, bars[column] == picked["_name"], "left_semi")
    return bars.filter(F.col(column).isin(list(names)))


def close_series(bars: DataFrame, companies: Names) -> DataFrame:
    """Closing prices of the chosen companies: one row per clean row, repeated dates included.

    ``companies`` is a list of exact names or a DataFrame of names (a semi
    join, for choices too long to inline). An empty list gives no rows.
    """
    if companies is None:
        companies = []
    return _names(bars, companies, "Company").select("Company", "Date", "Close")


def slice_bars(
    bars: DataFrame,
    start: DateLike = None,
    end: DateLike = None,
    sectors: Names = None,
    companies: Names = None,
) -> DataFrame:
    """Bars in an inclusive date range whose Sector and Company are in the given lists.

    A null bound or list means no restriction; an empty list matches nothing;
    a null Sector passes only when ``sectors`` is null. The filters are plain
    predicates, so they reach the scan of a stored table.
    """
    out = bars
    if start is not None:
        out = out.filter(F.col("Date") >= F.lit(start).cast("date"))
    if end is not None:
        out = out.filter(F.col("Date") <= F.lit(end).cast("date"))
    out = _names(out, sectors, "Sector")
    out = _names(out, companies, "Company")
    return out


def selected_companies(
    clustered: DataFrame, cells: Iterable[tuple[int, int]] | DataFrame | None, previous: Iterable[str] = ()
) -> DataFrame:
    """Companies picked by brushing heatmap cells ``(row_pos, col_pos)``.

    With no cells - null, an empty list or an empty table - the previous choice stays. Otherwise the result is the
    distinct company_a and company_b of the brushed cells; cells off the
    matrix add nothing. ``position`` ranks the names in code point order.
    """
    spark = clustered.sparkSession
    if isinstance(cells, DataFrame):
        brushed = cells.select(F.col("row_pos").cast("int").alias("row_pos"), F.col("col_pos").cast("int").alias("col_pos"))
        has_cells = not cells.isEmpty()
    else:
        cell_list = list(cells or [])
        has_cells = len(cell_list) > 0
        brushed = spark.createDataFrame([(int(r), int(c)) for r, c in cell_list], "row_pos int, col_pos int")
    if not has_cells:
        names = spark.createDataFrame([(p,) for p in previous], "Company string").distinct()
    else:
        hit = clustered.join(brushed.distinct(), ["row_pos", "col_pos"], "left_semi")
        names = hit.select(F.explode(F.array("company_a", "company_b")).alias("Company")).distinct()
    ranked = with_position(names, ["Company"], "position")
    return ranked.select("Company", F.col("position").cast("int").alias("position"))


def brushed_close_series(
    bars: DataFrame, clustered: DataFrame, cells, previous: Iterable[str] = ()
) -> DataFrame:
    """Closing prices of the companies in the brushed cells (the brush drives the chart)."""
    chosen = selected_companies(clustered, cells, previous).select("Company")
    return close_series(bars, chosen)
