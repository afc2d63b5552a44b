"""From master rows to the clean daily bar table.

The order of the steps sets every count (and matches the dashboard's cleaning
script): missing values are profiled on the raw text, types are parsed, exact
copies are collapsed, then invalid rows are dropped. Each step is a DataFrame
to DataFrame function; ``clean_bars`` chains them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpanel.functions.parsing import parse_iso_date, parse_number
from marketpanel.schema import MASTER_COLUMNS, NUMERIC_COLUMNS, SOURCE_LINE, SOURCE_PATH

_SOURCE = [SOURCE_PATH, SOURCE_LINE]


def _source_columns(df: DataFrame) -> list[str]:
    return [c for c in _SOURCE if c in df.columns]


def coerce_types(master: DataFrame, date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Parse the master table's text into typed columns; no row is dropped.

    Date must be exactly a valid ``date_format`` date; the 12 numeric columns
    must be finite decimal numbers (white space around them is allowed).
    Anything else - missing tokens, junk, NaN, infinity - becomes null.
    Company, Sector, Symbol and Series pass unchanged. Source columns, when
    present, are kept.
    """
    out = []
    for c in MASTER_COLUMNS:
        if c == "Date":
            out.append(parse_iso_date(F.col(c), date_format).alias(c))
        elif c in NUMERIC_COLUMNS:
            out.append(parse_number(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return master.select(*out, *_source_columns(master))


def drop_duplicate_rows(typed: DataFrame) -> DataFrame:
    """Collapse rows equal in all 17 typed columns (null equals null) into one.

    Adds ``copies``, the number of input rows equal to the kept one. The kept
    row's source position is the first of its copies (smallest path, then
    line). The grouping pre-aggregates on the map side, so a line resent many
    times shuffles once per task, not once per copy.
    """
    aggs = [F.count(F.lit(1)).alias("copies")]
    src = _source_columns(typed)
    if src:
        aggs.append(F.min(F.struct(*[F.col(c) for c in src])).alias("_first"))
    grouped = typed.groupBy(*MASTER_COLUMNS).agg(*aggs)
    cols = [F.col(c) for c in MASTER_COLUMNS] + [F.col("copies")]
    if src:
        cols += [F.col("_first")[c].alias(c) for c in src]
    return grouped.select(*cols)


def invalid_reason(df: DataFrame | None = None) -> Column:
    """The first validity rule a typed row breaks, or null for a valid row.

    Rules, in order: a required field is null; a price is not positive; the
    volume is negative; High is below Low. Zero volume, High equal to Low, a
    null Sector and Open or Close outside Low..High all pass.
    """
    c = F.col
    null_field = (
        c("Company").isNull() | c("Date").isNull() | c("Open").isNull() | c("High").isNull()
        | c("Low").isNull() | c("Close").isNull() | c("Volume").isNull()
    )
    non_positive = (c("Open") <= 0) | (c("High") <= 0) | (c("Low") <= 0) | (c("Close") <= 0)
    return (
        F.when(null_field, F.lit("null_field"))
        .when(non_positive, F.lit("non_positive_price"))
        .when(c("Volume") < 0, F.lit("negative_volume"))
        .when(c("High") < c("Low"), F.lit("high_below_low"))
    )


def is_invalid() -> Column:
    """True for a row that fails validation; never null."""
    return invalid_reason().isNotNull()


def _after_collapse(test: Column, df: DataFrame) -> Column:
    """Tie a row test to the collapsed rows' ``copies`` so it runs once per distinct row.

    A test on grouping columns alone would be pushed below the aggregate and
    into the scan's joins, where every parsed field is re-derived from its
    text for each reference; referring to ``copies`` keeps the test on the
    already parsed, already collapsed rows.
    """
    if "copies" in df.columns:
        return F.when(F.col("copies") > 0, test)
    return test


def validate_rows(distinct_rows: DataFrame) -> DataFrame:
    """Keep the rows that pass validation."""
    return distinct_rows.filter(_after_collapse(~is_invalid(), distinct_rows))


def invalid_rows(distinct_rows: DataFrame) -> DataFrame:
    """The rows validation removes, each with the first rule it breaks as ``reason``."""
    tagged = distinct_rows.withColumn("reason", _after_collapse(invalid_reason(), distinct_rows))
    return tagged.filter(F.col("reason").isNotNull())


def clean_bars(master: DataFrame, date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Master rows to clean bars: type, collapse exact copies, drop invalid rows.

    The result has the 17 clean columns plus ``copies`` and the source
    position of each row's first line, which later steps use as file order.
    The same (Company, Date) may still repeat with different values.
    """
    return validate_rows(drop_duplicate_rows(coerce_types(master, date_format)))


def clean_columns(df: DataFrame) -> DataFrame:
    """Project a clean-shaped table to its 17 public columns."""
    return df.select(*MASTER_COLUMNS)


@dataclass(frozen=True)
class CleaningCounts:
    """The audit counts of one cleaning run."""

    input_rows: int
    duplicate_rows: int
    invalid_rows: int
    clean_rows: int


def cleaning_counts(distinct_rows: DataFrame) -> DataFrame:
    """One row: input rows, extra copies removed, invalid rows removed, clean rows.

    Computed in one pass over the deduplicated rows.
    """
    invalid = is_invalid()
    return distinct_rows.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("input_rows"),
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("long").alias("duplicate_rows"),
        F.count_if(invalid).cast("long").alias("invalid_rows"),
        F.count_if(~invalid).cast("long").alias("clean_rows"),
    )
