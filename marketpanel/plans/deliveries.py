"""Keep the clean table and the pair correlations current from delivery to delivery.

A vendor's delivery replaces its files in full. Most of them are as before, so
an update cleans only the files of companies whose lines or metadata changed,
and correlates only pairs in which a company's returns changed.

Stored tables are never rewritten. Each update adds a version with the rows it
has computed, and a list of all companies that says in which version each one's
rows are. That list takes effect with the record that is written last: an
update that stops before it leaves the tables as they were, and the next run
overwrites what it left. Rows of replaced or withdrawn files stay in their old
versions, where nothing reads them.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from marketpanel.operators import cleaning, returns
from marketpanel.schema import CLEAN_SCHEMA, MASTER_COLUMNS, SOURCE_LINE, SOURCE_PATH
from marketpanel.session import Scratch
from marketpanel.sources.vendor import VendorTables, attach_sector, is_price_file, master_rows, scanned_files

PRINT = "struct<n: bigint, sum: decimal(38,0)>"

SCHEMAS = {
    "deliveries": "print {0}, version int",
    "companies": "Company string, input {0}, rows {0}, returns {0}, stored_in int, paired_in int, updated boolean, version int",
    "bars": ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CLEAN_SCHEMA) + f", {SOURCE_PATH} string, {SOURCE_LINE} long, version int",
    "cells": "Date date, Company string, Daily_Return double, version int",
    "pairs": "company_a string, company_b string, overlap long, correlation double, version int",
}


def fingerprint(*columns: str) -> Column:
    """What tells two sets of rows apart, whatever their order: their number and the sum of their hashes."""
    # Hashing skips nulls, so which columns are null is hashed as well.
    row = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])
    return F.struct(F.count(F.lit(1)).alias("n"), F.sum(row.cast("decimal(20,0)")).cast("decimal(38,0)").alias("sum"))


def company_prints(tables: VendorTables) -> DataFrame:
    """A fingerprint for each company of all that its rows are made from: file lines and metadata."""
    lines = tables.lines.filter(is_price_file(F.col("path"))).groupBy("path").agg(fingerprint("line_no", "text").alias("lines"))
    files = attach_sector(scanned_files(tables.files), tables.meta).join(lines, "path", "left")
    return files.select("Company", "path", "Sector", "lines.*").groupBy("Company").agg(fingerprint("path", "Sector", "n", "sum").alias("input"))


def read_part(spark: SparkSession, store: str, name: str) -> DataFrame:
    """All versions of a stored table, with their numbers; no rows before the first."""
    schema = SCHEMAS[name].format(PRINT)
    try:
        return spark.read.schema(schema).parquet(f"{store}/{name}")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_part(rows: DataFrame, store: str, name: str, version: int) -> None:
    rows.write.mode("overwrite").parquet(f"{store}/{name}/version={version}")


def current_companies(spark: SparkSession, store: str) -> DataFrame:
    """The companies of the latest delivery."""
    latest = read_part(spark, store, "deliveries").agg(F.max("version")).first()[0]
    return read_part(spark, store, "companies").filter(F.col("version") == F.lit(latest)).drop("version")


def current_rows(spark: SparkSession, store: str, name: str, companies: DataFrame) -> DataFrame:
    """The rows of ``bars`` or ``cells`` that hold for the given companies."""
    where = companies.select("Company", F.col("stored_in").alias("version"))
    return read_part(spark, store, name).join(where, ["Company", "version"]).drop("version")


def current_bars(spark: SparkSession, store: str) -> DataFrame:
    """The clean table of the latest delivery."""
    return current_rows(spark, store, "bars", current_companies(spark, store)).select(*MASTER_COLUMNS)


def current_correlations(spark: SparkSession, store: str, min_periods: int = returns.MIN_PERIODS) -> DataFrame:
    """The pair correlations of the latest delivery, null below ``min_periods`` shared dates.

    ``updated`` tells whether that delivery changed clean rows of either company.
    """
    companies = current_companies(spark, store)
    side = lambda s: companies.select(F.col("Company").alias(f"company_{s}"), F.col("paired_in").alias(f"in_{s}"), F.col("updated").alias(f"updated_{s}"))
    pairs = read_part(spark, store, "pairs").join(side("a"), "company_a").join(side("b"), "company_b")
    # A pair is computed anew whenever the returns of either company change.
    return pairs.filter(F.col("version") == F.greatest("in_a", "in_b")).select(
        "company_a",
        "company_b",
        "overlap",
        F.when(F.col("overlap") >= min_periods, F.col("correlation")).alias("correlation"),
        (F.col("updated_a") | F.col("updated_b")).alias("updated"),
    )


def apply_delivery(tables: VendorTables, store: str) -> None:
    """Bring the tables below ``store`` to the state of a delivery, which holds all files that now count.

    New files are added, changed ones replaced, and rows of files that are
    gone go too. The delivery that was applied last changes nothing. Only one
    update may run at a time.
    """
    spark = tables.lines.sparkSession
    with Scratch(spark, "delivery") as scratch:
        prints = scratch.store(company_prints(tables), "prints")
        delivery = prints.select("Company", "input.*").agg(fingerprint("Company", "n", "sum").alias("print"))
        last = read_part(spark, store, "deliveries").orderBy(F.desc("version")).limit(1).collect()
        if last and last[0]["print"] == delivery.first()["print"]:
            return
        version = last[0]["version"] + 1 if last else 0
        before = current_companies(spark, store).withColumnsRenamed({c: f"old_{c}" for c in ("input", "rows", "returns", "updated")})
        companies = scratch.store(prints.join(before, "Company", "left").withColumn("same", F.col("input").eqNullSafe(F.col("old_input"))), "companies")

        changed = companies.filter(~F.col("same")).select("Company")
        paths = scanned_files(tables.files).join(changed, "Company", "left_semi").select("path")
        files = tables.files.join(paths, "path", "left_semi")
        lines = tables.lines.join(paths, "path", "left_semi")
        bars = cleaning.clean_bars(master_rows(replace(tables, files=files, lines=lines)))
        write_part(bars.select(*MASTER_COLUMNS, SOURCE_PATH, SOURCE_LINE), store, "bars", version)
        of_version = lambda name: read_part(spark, store, name).filter(F.col("version") == version)
        write_part(returns.returns_pivot(returns.daily_returns(of_version("bars"))), store, "cells", version)

        rows = of_version("bars").groupBy("Company").agg(fingerprint(*MASTER_COLUMNS).alias("rows"))
        series = of_version("cells").groupBy("Company").agg(fingerprint("Date", "Daily_Return").alias("returns"))
        known = companies.join(rows, "Company", "left").join(series, "Company", "left")
        same, both = F.col("same"), lambda c: F.col(c).eqNullSafe(F.col(f"old_{c}"))
        now = scratch.store(known.select(
            "Company",
            "input",
            F.when(same, F.col("old_rows")).otherwise(F.col("rows")).alias("rows"),
            F.when(same, F.col("old_returns")).otherwise(F.col("returns")).alias("returns"),
            F.when(same, F.col("stored_in")).otherwise(version).alias("stored_in"),
            F.when(same | both("returns") & F.col("paired_in").isNotNull(), F.col("paired_in")).otherwise(version).alias("paired_in"),
            (~same & ~both("rows")).alias("updated"),
        ), "now")
        cells = scratch.store(current_rows(spark, store, "cells", now), "cells")
        write_part(returns.pair_correlation(cells, min_periods=1, only=now.filter(F.col("paired_in") == version)), store, "pairs", version)
        write_part(now, store, "companies", version)
        write_part(delivery.coalesce(1), store, "deliveries", version)
