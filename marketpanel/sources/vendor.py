"""The vendor folder as tables, and the scan that turns it into master rows.

The feed lands as a folder of text files. It is read as three tables:

* ``price_files`` - the folder listing: ``path``, ``file_name``, ``modified_at``;
* ``price_lines`` - every text line of every file: ``path``, ``line_no``, ``text``;
* ``company_meta`` - the metadata file split into columns.

``read_vendor_tables`` loads them from Parquet; ``read_csv_folder`` builds the
same two file tables from a real folder of CSV files, so the rest of the
library does not care where the lines came from.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketpanel.functions.parsing import company_from_file_name, header_column_name
from marketpanel.schema import (
    COMBINED_FILE,
    COMPANY_ALIASES,
    COMPANY_META_SCHEMA,
    EXCLUDED_FILE_NAMES,
    FILE_FIELD_COLUMNS,
    MASTER_COLUMNS,
    PRICE_FOLDER,
    SOURCE_LINE,
    SOURCE_PATH,
)

CSV_FORMAT = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


@dataclass(frozen=True)
class VendorTables:
    """The three input tables of one delivery."""

    files: DataFrame
    lines: DataFrame
    meta: DataFrame


def read_vendor_tables(spark: SparkSession, root: str) -> VendorTables:
    """Read ``price_files``, ``price_lines`` and ``company_meta`` Parquet tables under ``root``.

    A missing table raises before any work is done.
    """
    base = root.rstrip("/")
    return VendorTables(
        files=spark.read.parquet(f"{base}/price_files.parquet"),
        lines=spark.read.parquet(f"{base}/price_lines.parquet"),
        meta=spark.read.parquet(f"{base}/company_meta.parquet"),
    )


def read_csv_folder(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read a real vendor folder into the ``price_files`` and ``price_lines`` shapes.

    ``folder`` is the delivery's root, the one that holds ``raw``; paths are
    relative to it. Every file is listed; those of zero bytes, which Spark does
    not open, have no write time. Any file is read line by line, so a large one is split over tasks. A file's
    lines are numbered from 1; where a large file was split, numbers go on from
    the byte at which the part begins, so they still rise but leave gaps.
    """
    inside = "/" + folder.rstrip("/").rsplit("/", 1)[-1] + "/"

    def relative(path: Column) -> Column:
        below = F.substring(path, F.locate(inside, path) + len(inside), F.length(path))
        return F.url_decode(F.replace(below, F.lit("+"), F.lit("%2B")))

    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    written = listing.select(relative(F.col("path")).alias("path"), F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"))
    # The names are those that the session holds for its own scan.
    names = spark.createDataFrame([(f,) for f in listing.inputFiles()], "file string").select(relative(F.col("file")).alias("path"))
    files = names.join(written, "path", "left").select(
        "path", F.regexp_extract("path", r"([^/]*)$", 1).alias("file_name"), "modified_at"
    )
    text = spark.read.option("recursiveFileLookup", "true").text(folder).select(
        relative(F.col("_metadata.file_path")).alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
        F.col("value").alias("text"),
    )
    first = text.groupBy("path", "block").agg(F.min("row").alias("first"))
    number = F.col("block") + F.col("row") - F.col("first") + 1
    return files, text.join(first, ["path", "block"]).select("path", number.alias("line_no"), "text")


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV with a header: an empty field is null, a quoted empty one is empty text."""
    # Spark reads text equal to nullValue as null, so it is one that no field of a line can hold.
    reader = spark.read.schema(schema).options(**CSV_FORMAT, nullValue="\n", enforceSchema="false")
    return reader.csv(path)


def read_meta_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the metadata CSV with all five columns as text (no type inference)."""
    header_names = ["Company Name", "Industry", "Symbol", "Series", "ISIN Code"]
    raw = read_csv(spark, path, T.StructType([T.StructField(h, T.StringType()) for h in header_names]))
    return raw.toDF(*COMPANY_META_SCHEMA.fieldNames())


def is_price_file(
    path: Column, folder: str = PRICE_FOLDER, excluded: Sequence[str] = EXCLUDED_FILE_NAMES, extension: str = ".csv"
) -> Column:
    """Whether a path is one that the loader reads.

    It sits directly in ``folder`` (no deeper folder), ends in ``extension``
    (case-sensitive, so ``.CSV`` is skipped) and is not one of the ``excluded``
    names (the metadata and combined files).
    """
    prefix = folder.rstrip("/") + "/"
    name = F.substring(path, F.lit(len(prefix) + 1), F.length(path))
    return path.startswith(prefix) & ~name.contains("/") & name.endswith(extension) & ~name.isin(list(excluded))


def scanned_files(files: DataFrame, aliases: Mapping[str, str] = COMPANY_ALIASES) -> DataFrame:
    """The price files the loader reads, each with its company: the name without ``.csv``, then aliased."""
    return files.filter(is_price_file(F.col("path")) & F.col("path").endswith(F.concat(F.lit("/"), "file_name"))).select(
        "path", "file_name", "modified_at", company_from_file_name(F.col("file_name"), aliases).alias("Company")
    )


def file_headers(lines: DataFrame) -> DataFrame:
    """Line 1 of every file, split on commas into its field names (exact text)."""
    return lines.filter(F.col("line_no") == 1).select(
        "path", F.split(F.col("text"), ",", -1).alias("header")
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """Every non-empty line after the header."""
    return lines.filter((F.col("line_no") > 1) & (F.col("text") != F.lit("")))


def header_positions(headers: DataFrame, columns: Sequence[str] = FILE_FIELD_COLUMNS) -> DataFrame:
    """For each file, the 1-based field position of each table column (0 when absent).

    Header names become column names by ``header_column_name``; when a name
    repeats, the first field wins. This is computed once per file, so the
    per-line work is a plain array lookup.
    """
    mapped = headers.select("path", F.transform(F.col("header"), lambda x: header_column_name(x)).alias("_names"))
    return mapped.select(
        "path",
        *[F.array_position(F.col("_names"), F.lit(c)).cast("int").alias(f"_pos_{c}") for c in columns],
    )


def file_layouts(files: DataFrame, lines: DataFrame, columns: Sequence[str] = FILE_FIELD_COLUMNS) -> DataFrame:
    """``files`` with the field position of each table column: one small table to join the lines with."""
    return files.join(header_positions(file_headers(lines), columns), "path")


def price_rows(layouts: DataFrame, lines: DataFrame, columns: Sequence[str] = FILE_FIELD_COLUMNS) -> DataFrame:
    """Data lines of the files in ``layouts`` as rows of raw text fields, aligned by header name.

    Files are matched by header name, not position, so the older 14-field
    layout lands in the right columns and a column the file lacks is null.
    Each row keeps its source path and line number, and gets the further
    columns of its file. A file with several layout rows gives each line
    as many times.
    """
    attached = [c for c in layouts.columns if c != "path" and not c.startswith("_pos_")]
    rows = data_lines(lines).join(layouts, "path").withColumn("_fields", F.split(F.col("text"), ",", -1))

    def field(c: str):
        pos = F.col(f"_pos_{c}")
        return F.when(pos > 0, F.try_element_at(F.col("_fields"), pos))

    return rows.select(
        *attached,
        *[field(c).alias(c) for c in columns],
        F.col("path").alias(SOURCE_PATH),
        F.col("line_no").alias(SOURCE_LINE),
    )


def sector_dimension(meta: DataFrame) -> DataFrame:
    """The metadata as ``(Symbol, Sector)``: the industry is used as the sector.

    Repeated symbols are kept, so a file joins once per metadata row.
    """
    return meta.select(F.col("symbol").alias("Symbol"), F.col("industry").alias("Sector"))


def attach_sector(rows: DataFrame, meta: DataFrame) -> DataFrame:
    """Left-join the sector on ``Company == symbol`` (exact).

    No match leaves Sector null; a symbol listed k times gives k rows. The
    metadata side is small in practice but its size is not bounded, so the
    join strategy is left to Spark, which broadcasts it at run time when the
    measured size allows and shuffles otherwise.
    """
    dim = sector_dimension(meta).withColumnRenamed("Symbol", "_symbol")
    joined = rows.join(dim, rows["Company"] == dim["_symbol"], "left").drop("_symbol")
    return joined


def master_rows(tables: VendorTables) -> DataFrame:
    """The master table: one row per data line of each scanned file, as raw text.

    Columns are the 17 master columns (Symbol is the Company, whatever the file
    says) plus the source path and line number. Repeated lines stay repeated;
    header-only and zero-byte files add nothing. Company, sector and field
    positions are joined per file first, so the lines take part in one join,
    and only those of scanned files.
    """
    files = attach_sector(scanned_files(tables.files), tables.meta).select("path", "Company", "Sector")
    lines = tables.lines.filter(is_price_file(F.col("path")))
    rows = price_rows(file_layouts(files, lines), lines)
    return rows.withColumn("Symbol", F.col("Company")).select(*MASTER_COLUMNS, SOURCE_PATH, SOURCE_LINE)


def combined_rows(tables: VendorTables) -> DataFrame:
    """The combined file's data lines in the shape of ``master_rows``, without sectors.

    Company is each line's Symbol field, exactly as written.
    """
    columns = [*FILE_FIELD_COLUMNS, "Symbol"]
    lines = tables.lines.filter(F.col("path") == COMBINED_FILE)
    files = tables.files.filter(F.col("path") == COMBINED_FILE).select("path")
    # One file has one layout row.
    rows = price_rows(F.broadcast(file_layouts(files, lines, columns)), lines, columns)
    return rows.withColumns({"Company": F.col("Symbol"), "Sector": F.lit(None).cast("string")}).select(
        *MASTER_COLUMNS, SOURCE_PATH, SOURCE_LINE
    )
