"""Column names, types and the fixed vocabularies of the price feed."""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 columns of the master and clean tables, in their canonical order.
MASTER_COLUMNS = [
    "Company", "Sector", "Date", "Symbol", "Series",
    "Open", "High", "Low", "Close", "Last", "Prev_Close", "VWAP",
    "Volume", "Turnover", "Trades", "Deliverable_Volume", "Percent_Deliverable",
]

# Columns parsed as numbers when the master table is typed.
NUMERIC_COLUMNS = [
    "Open", "High", "Low", "Close", "Last", "Prev_Close", "VWAP",
    "Volume", "Turnover", "Trades", "Deliverable_Volume", "Percent_Deliverable",
]

# Columns that pass through typing unchanged.
TEXT_COLUMNS = ["Company", "Sector", "Symbol", "Series"]

# Columns read from a price file's own fields (Symbol is replaced by the file name,
# Company and Sector are attached).
FILE_FIELD_COLUMNS = ["Date", "Series"] + NUMERIC_COLUMNS

# Columns a validity rule requires to be present.
REQUIRED_COLUMNS = ["Company", "Date", "Open", "High", "Low", "Close", "Volume"]

# Columns audited for 1.5 x IQR outliers.
OUTLIER_COLUMNS = ["Open", "High", "Low", "Close", "Volume", "Turnover"]

# Columns the analysis stage needs in a stored clean table.
ANALYSIS_COLUMNS = ["Company", "Date", "Close"]

# Text values that count as a missing field: the default NA tokens of the pandas
# CSV reader, which the dashboard's files were written for.
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

# The vendor's standard 15-field header, misspelling included.
STANDARD_HEADER = [
    "Date", "Symbol", "Series", "Prev Close", "Open", "High", "Low", "Last",
    "Close", "VWAP", "Volume", "Turnover", "Trades", "Deliverable Volume",
    "%Deliverble",
]

# Header names that do not follow the "space becomes underscore" rule.
HEADER_RENAMES = {"%Deliverble": "Percent_Deliverable"}

# File names in the vendor folder that are not per-company price files.
EXCLUDED_FILE_NAMES = ["equity_meta.csv", "MKT100_all.csv"]

# The file that repeats recent lines of the largest companies; its Symbol field names the company.
COMBINED_FILE = "raw/MKT100_all.csv"

# The company metadata file, below the delivery's root.
META_FILE = "raw/equity_meta.csv"

# File stems whose company is listed under another symbol in the metadata.
COMPANY_ALIASES = {"MM": "M&M"}

# Sub-folder of the vendor folder that holds the price files.
PRICE_FOLDER = "raw"

# Source-order columns carried alongside the clean table (file, then line).
SOURCE_PATH = "src_path"
SOURCE_LINE = "src_line"

MASTER_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in MASTER_COLUMNS])

CLEAN_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ["Company", "Sector"]]
    + [T.StructField("Date", T.DateType())]
    + [T.StructField(c, T.StringType()) for c in ["Symbol", "Series"]]
    + [T.StructField(c, T.DoubleType()) for c in NUMERIC_COLUMNS]
)

PRICE_FILES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("modified_at", T.TimestampNTZType()),
])

PRICE_LINES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("text", T.StringType()),
])

COMPANY_META_SCHEMA = T.StructType([
    T.StructField("company_name", T.StringType()),
    T.StructField("industry", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("series", T.StringType()),
    T.StructField("isin_code", T.StringType()),
])
