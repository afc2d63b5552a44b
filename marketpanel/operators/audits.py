"""Audits of the delivery itself: files, headers, symbols and metadata."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.functions.parsing import is_missing
from marketpanel.schema import REQUIRED_COLUMNS, SOURCE_PATH, STANDARD_HEADER
from marketpanel.sources.vendor import data_lines, file_headers


def empty_source_audit(scanned: DataFrame, lines: DataFrame) -> DataFrame:
    """Scanned files with no data row: zero-byte, header-only, or header plus blank lines."""
    with_data = data_lines(lines).select("path").distinct()
    return scanned.join(with_data, "path", "left_anti").select("file_name", "Company")


def schema_drift_audit(
    scanned: DataFrame, lines: DataFrame, standard: Sequence[str] = STANDARD_HEADER
) -> DataFrame:
    """Scanned files whose header line differs from the standard one.

    ``missing_columns`` lists the standard names absent (standard order),
    ``extra_columns`` the unknown names (header order), ``reordered`` tells
    whether the standard names present appear in another relative order.
    Files without lines are absent.
    """
    std = F.array(*[F.lit(s) for s in standard])
    h = file_headers(lines).join(scanned.select("path", "file_name"), "path")
    hdr = F.col("header")
    present_in_header = F.filter(hdr, lambda x: F.array_contains(std, x))
    present_in_std = F.filter(std, lambda x: F.array_contains(hdr, x))
    return h.filter(hdr != std).select(
        "file_name",
        F.size(hdr).cast("int").alias("n_fields"),
        F.filter(std, lambda x: ~F.array_contains(hdr, x)).alias("missing_columns"),
        F.filter(hdr, lambda x: ~F.array_contains(std, x)).alias("extra_columns"),
        (present_in_header != present_in_std).alias("reordered"),
    )


def unmatched_companies(master: DataFrame, meta: DataFrame) -> DataFrame:
    """Companies (with master rows) whose name equals no metadata symbol."""
    symbols = meta.select(F.col("symbol").alias("Company")).filter(F.col("Company").isNotNull()).distinct()
    return (
        master.join(symbols, "Company", "left_anti")
        .groupBy("Company")
        .agg(F.count(F.lit(1)).cast("long").alias("row_count"))
    )


def repeated_metadata_symbols(meta: DataFrame) -> DataFrame:
    """Symbols on two or more metadata rows: rows, distinct industries, exact copies."""
    cols = meta.columns
    per_row = meta.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_row.groupBy("symbol")
        .agg(
            F.sum("_n").cast("long").alias("row_count"),
            F.count_distinct("industry").cast("long").alias("industries"),
            (F.sum("_n") - F.count(F.lit(1))).cast("long").alias("exact_copies"),
        )
        .filter(F.col("row_count") >= 2)
    )


def stale_symbol_audit(scanned: DataFrame, lines: DataFrame) -> DataFrame:
    """Per file, Symbol field values that name another symbol than the file's company."""
    headers = file_headers(lines).select(
        "path", F.array_position(F.col("header"), F.lit("Symbol")).cast("int").alias("_pos")
    )
    rows = data_lines(lines).join(scanned.select("path", "file_name", "Company"), "path").join(headers, "path")
    sym = F.when(F.col("_pos") > 0, F.try_element_at(F.split(F.col("text"), ",", -1), F.col("_pos")))
    tagged = rows.select("file_name", "Company", sym.alias("file_symbol"))
    stale = tagged.filter(~is_missing(F.col("file_symbol")) & (F.col("file_symbol") != F.col("Company")))
    return stale.groupBy("file_name", "file_symbol", "Company").agg(F.count(F.lit(1)).cast("long").alias("row_count"))


def file_audit(scanned: DataFrame, lines: DataFrame, bars: DataFrame) -> DataFrame:
    """Per scanned file: data lines, clean rows whose first line is in it, their dates, write time."""
    delivered = data_lines(lines).groupBy("path").agg(F.count(F.lit(1)).alias("data_lines"))
    kept = bars.groupBy(F.col(SOURCE_PATH).alias("path")).agg(
        F.count(F.lit(1)).alias("clean_rows"), F.min("Date").alias("first_date"), F.max("Date").alias("last_date")
    )
    return scanned.join(delivered, "path", "left").join(kept, "path", "left").select(
        "file_name",
        F.coalesce("data_lines", F.lit(0)).cast("long").alias("data_lines"),
        F.coalesce("clean_rows", F.lit(0)).cast("long").alias("clean_rows"),
        "first_date", "last_date", "modified_at",
    )


def combined_file_check(combined: DataFrame, bars: DataFrame) -> DataFrame:
    """Distinct valid bars of the combined file that no company file reports alike.

    Bars agree when company, date, the four prices and volume are equal; valid
    bars have no nulls there. ``reason`` tells what the clean table ``bars``
    lacks: the company, the date of that company, or only the same values.
    """
    alone = combined.select(*REQUIRED_COLUMNS).distinct().join(bars, REQUIRED_COLUMNS, "left_anti")
    dates = bars.select("Company", "Date").distinct().withColumn("_date", F.lit(True))
    names = bars.select("Company").distinct().withColumn("_name", F.lit(True))
    reason = F.when(F.col("_name").isNull(), "no company").when(F.col("_date").isNull(), "no date").otherwise("other values")
    return alone.join(dates, ["Company", "Date"], "left").join(names, "Company", "left").select(*REQUIRED_COLUMNS, reason.alias("reason"))
