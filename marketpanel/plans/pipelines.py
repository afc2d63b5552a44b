"""End-to-end jobs: build the master table, clean it, analyse it.

Each stage reads the previous stage's stored output and overwrites its own,
so stages can run as separate jobs on a schedule. ``full_refresh`` runs the
three in order and records each finished stage with a fingerprint of its
input: running it again on the same input reuses the stored outputs, and a
run after a failure starts again at the stage that failed.

Stored tables are Parquet; CSV is only used at the edges (``write_csv``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from marketpanel.operators import audits, cleaning, clustering, quality, returns
from marketpanel.schema import ANALYSIS_COLUMNS, CLEAN_SCHEMA, MASTER_COLUMNS, META_FILE, SOURCE_LINE, SOURCE_PATH
from marketpanel.session import fresh_work_path, stored, work_path
from marketpanel.sources.vendor import CSV_FORMAT, VendorTables, master_rows, read_csv, read_csv_folder, read_meta_csv, read_vendor_tables, scanned_files

PAGE_COLUMNS = ["company_a", "company_b", "correlation", "overlap", "row_pos", "col_pos", "cluster_a", "cluster_b"]


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as CSV with a header (a folder of part files).

    White space is kept, and empty text is quoted to tell it from null;
    ``read_csv`` gives the same rows back.
    """
    df.write.mode("overwrite").options(**CSV_FORMAT).csv(path)


def write_table(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as Parquet."""
    df.write.mode("overwrite").parquet(path)


def _read(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).limit(1).collect()
        return True
    except AnalysisException:
        return False


# ---------------------------------------------------------------- stage 1: master


def master_summary(master: DataFrame) -> DataFrame:
    """The loader's summary of the master table (dates still text)."""
    return master.agg(
        F.count(F.lit(1)).cast("long").alias("row_count"),
        F.lit(len(MASTER_COLUMNS)).alias("column_count"),
        F.count_distinct("Company").cast("long").alias("companies"),
        F.count_distinct("Sector").cast("long").alias("sectors"),
        F.min("Date").alias("first_date"),
        F.max("Date").alias("last_date"),
    )


def run_build_master(tables: VendorTables, out: str) -> DataFrame:
    """Write the master table sorted by Company, then Date as text, and its summary.

    The stored table keeps each row's source path and line so the cleaning
    stage can recover file order. Returns the stored table.
    """
    spark = tables.lines.sparkSession
    master = master_rows(tables)
    ordered = master.orderBy(
        F.col("Company").asc_nulls_last(), F.col("Date").asc_nulls_last(), SOURCE_PATH, SOURCE_LINE
    )
    write_table(ordered, f"{out}/master")
    stored = _read(spark, f"{out}/master")
    write_table(master_summary(stored), f"{out}/master_summary")
    return stored


# ---------------------------------------------------------------- stage 2: clean


def run_clean(master: DataFrame, out: str) -> DataFrame:
    """Clean the stored master table; write the clean table, the counts and the report.

    Steps, in the order that fixes the counts: profile missing values on the
    raw text, parse types, collapse exact copies, drop invalid rows (written
    to a quarantine table), then audit the survivors. ``master`` is read more
    than once, so store it first.
    """
    spark = master.sparkSession
    distinct = cleaning.drop_duplicate_rows(cleaning.coerce_types(master))
    write_table(distinct, f"{out}/distinct_rows")
    distinct = _read(spark, f"{out}/distinct_rows")
    bars = cleaning.validate_rows(distinct).drop("copies")
    write_table(bars, f"{out}/clean")
    write_table(cleaning.invalid_rows(distinct).drop("copies"), f"{out}/invalid_rows")
    write_table(cleaning.cleaning_counts(distinct), f"{out}/cleaning_counts")
    clean = _read(spark, f"{out}/clean")
    write_table(quality.quality_report(master.select(*MASTER_COLUMNS), distinct, clean), f"{out}/quality_report")
    return clean


# ---------------------------------------------------------------- stage 3: analysis


def check_analysis_input(bars: DataFrame) -> None:
    """Stop before any write when the clean table lacks Company, Date or Close."""
    missing = [c for c in ANALYSIS_COLUMNS if c not in bars.columns]
    if missing:
        raise ValueError(f"clean table lacks required columns: {', '.join(missing)}")


def page_from(matrix: DataFrame, tree: clustering.LinkageTree, k: int) -> DataFrame:
    order = clustering.leaf_order(tree)
    labels = clustering.flat_clusters(tree, k)
    placed = clustering.clustered_matrix(matrix, order)
    la = labels.select(F.col("Company").alias("company_a"), F.col("cluster").alias("cluster_a"))
    lb = labels.select(F.col("Company").alias("company_b"), F.col("cluster").alias("cluster_b"))
    return placed.join(la, "company_a").join(lb, "company_b").select(*PAGE_COLUMNS)


@dataclass(frozen=True)
class AnalysisOutputs:
    returns: str
    cells: str
    matrix: str
    labels: str
    order: str
    tree: str
    page: str


def analysis_paths(out: str) -> AnalysisOutputs:
    return AnalysisOutputs(
        returns=f"{out}/daily_returns", cells=f"{out}/returns_long", matrix=f"{out}/correlation_matrix",
        labels=f"{out}/flat_clusters", order=f"{out}/leaf_order", tree=f"{out}/tree", page=f"{out}/correlation_page",
    )


def run_analysis(
    bars: DataFrame, out: str, k: int = 5, min_periods: int = returns.MIN_PERIODS, linkage: str = "average"
) -> DataFrame:
    """Store returns, the long return matrix, the correlation matrix, the tree, labels, order and page.

    Fails before writing anything on a clean table without Company, Date or
    Close. Fewer than 2 kept companies, or ``k`` above their number, stop it
    before labels, order and page are written.
    """
    check_analysis_input(bars)
    clustering.check_linkage(linkage)
    spark = bars.sparkSession
    p = analysis_paths(out)
    write_table(returns.daily_returns(bars), p.returns)
    cells = returns.returns_pivot(_read(spark, p.returns))
    write_table(cells, p.cells)
    write_table(returns.correlation_matrix(_read(spark, p.cells), min_periods=min_periods), p.matrix)
    matrix = _read(spark, p.matrix)
    # The tree gets a folder of its own; the record of it is what a later cut follows.
    store = fresh_work_path(spark, "trees", linkage)
    tree = clustering.linkage_tree(returns.correlation_distance(matrix), linkage, store)
    write_table(spark.createDataFrame([(store,)], "store string"), p.tree)
    if k < 1 or k > tree.n_leaves:
        raise ValueError(f"k must lie in 1..{tree.n_leaves}; got {k}")
    write_table(clustering.leaf_order(tree), p.order)
    return recut(spark, out, k)


def recut(spark: SparkSession, out: str, k: int) -> DataFrame:
    """A new k for a stored analysis: only the cut and the page are recomputed."""
    p = analysis_paths(out)
    matrix = _read(spark, p.matrix)
    tree = clustering.load_tree(spark, _read(spark, p.tree).first()["store"])
    write_table(clustering.flat_clusters(tree, k), p.labels)
    write_table(page_from(matrix, tree, k), p.page)
    return _read(spark, p.page)


def run_stability(bars: DataFrame, out: str, k: int = 5, min_periods: int = returns.MIN_PERIODS) -> DataFrame:
    """Cluster every calendar year for itself, all in the same rounds, and count who stays together.

    Years with fewer than ``k`` kept companies, or fewer than two, are left
    out. Stores each year's labels and the result below ``out``.
    """
    spark = bars.sparkSession
    prices = stored(returns.price_rows(bars), "prices")
    write_table(returns.returns_pivot(returns.daily_returns(prices, yearly=True)), f"{out}/returns_long")
    cells = _read(spark, f"{out}/returns_long")
    kept = returns.kept_companies(cells, min_periods, yearly=True)
    full = kept.groupBy("year").count().filter(F.col("count") >= max(k, 2)).select("year")
    write_table(returns.half_matrix(cells, min_periods=min_periods, kept=kept.join(full, "year")), f"{out}/half_matrix")
    half = _read(spark, f"{out}/half_matrix")
    labels = spark.createDataFrame([], "year int, Company string, cluster int")
    if not half.isEmpty():
        distances = returns.correlation_distance(half).withColumnRenamed("year", "tree")
        tree = clustering.linkage_tree(distances, "average", f"{out}/trees")
        labels = clustering.cut_into(tree, [k]).select(F.col("tree").alias("year"), "Company", "cluster")
    write_table(labels, f"{out}/labels")
    write_table(clustering.cluster_stability(_read(spark, f"{out}/labels")), f"{out}/stability")
    return _read(spark, f"{out}/stability")


# ---------------------------------------------------------------- the whole refresh


def input_fingerprint(tables: VendorTables) -> str:
    """A content fingerprint of a delivery: row counts and sums of row hashes per table."""
    parts = []
    for df in (tables.files, tables.lines, tables.meta):
        row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")).alias("h")).first()
        parts.append(f"{row['n']}.{int(row['h'] or 0) & 0xFFFFFFFFFFFFFFFF:x}")
    return "-".join(parts)


def _stage_done(spark: SparkSession, out: str, stage: str, token: str) -> bool:
    path = f"{out}/_stages/{stage}"
    if not _exists(spark, path):
        return False
    return _read(spark, path).filter(F.col("token") == token).limit(1).count() > 0


def _mark(spark: SparkSession, out: str, stage: str, token: str | None) -> None:
    """Record that a stage's output belongs to ``token``, or to nothing while it is being replaced."""
    spark.createDataFrame([(token,)], "token string").write.mode("overwrite").parquet(f"{out}/_stages/{stage}")


def full_refresh(spark: SparkSession, root: str, out: str | None = None, k: int = 5) -> DataFrame:
    """Build the master table, clean it with its report, then analyse correlations and clusters.

    Missing input tables stop the job before anything is written. Each stage
    reads the stored output of the one before. Returns the stored correlation
    page.
    """
    tables = read_vendor_tables(spark, root)
    token = input_fingerprint(tables)
    if out is None:
        out = work_path(spark, "refresh", token)
    stages = [
        ("master", "master", lambda: run_build_master(tables, out)),
        ("clean", "clean", lambda: run_clean(_read(spark, f"{out}/master"), out)),
        ("analysis", f"analysis/{k}", lambda: run_analysis(_read(spark, f"{out}/clean"), f"{out}/analysis", k=k)),
    ]
    for i, (stage, name, run) in enumerate(stages):
        token = f"{token}/{name}"
        if not _stage_done(spark, out, stage, token):
            # A stop from here on must not leave a record of outputs that are half replaced or rest on older ones.
            for later, _, _ in stages[i:]:
                _mark(spark, out, later, None)
            run()
            _mark(spark, out, stage, token)
    return _read(spark, analysis_paths(f"{out}/analysis").page)


def csv_folder_refresh(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Load a vendor folder of CSV files and save its master and clean tables as CSV.

    ``folder`` holds ``raw`` with the price files and the metadata file.
    Replaces ``master``, ``clean`` and ``files_without_rows`` below ``out``;
    the last names the price files that hold no data. Returns the clean table
    as read back from its CSV.
    """
    files, lines = read_csv_folder(spark, folder)
    files, lines = stored(files, "csv_folder", "files"), stored(lines, "csv_folder", "lines")
    tables = VendorTables(files=files, lines=lines, meta=read_meta_csv(spark, f"{folder.rstrip('/')}/{META_FILE}"))
    write_csv(audits.empty_source_audit(scanned_files(files), lines), f"{out}/files_without_rows")
    master = stored(master_rows(tables), "csv_folder", "master")
    write_csv(master.select(*MASTER_COLUMNS), f"{out}/master")
    write_csv(cleaning.clean_columns(cleaning.clean_bars(master)), f"{out}/clean")
    return read_csv(spark, f"{out}/clean", CLEAN_SCHEMA)
