"""The named queries: each reads a delivery folder and returns one DataFrame.

Every function takes ``(spark, root)``, where ``root`` holds the
``price_files``, ``price_lines`` and ``company_meta`` tables, and runs its
operator chain over the whole delivery. Parameters the dashboard lets a user
choose have keyword defaults that restrict nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel.operators import audits, cleaning, clustering, explore, insights, panel, quality, returns, strategies
from marketpanel.schema import MASTER_COLUMNS
from marketpanel.plans.pipelines import input_fingerprint, run_analysis, run_build_master, run_clean, run_stability, write_table
from marketpanel.session import fresh_work_path, is_complete, stored, work_path
from marketpanel.sources.vendor import VendorTables, combined_rows, master_rows, read_vendor_tables, scanned_files


# ---------------------------------------------------------------- shared chains


# Brush every cell of the heatmap.
ALL_CELLS = "all cells"


def tables(spark: SparkSession, root: str) -> VendorTables:
    return read_vendor_tables(spark, root)


def master_with_source(spark: SparkSession, root: str) -> DataFrame:
    """Master rows with their source path and line."""
    return master_rows(tables(spark, root))


def distinct_typed(spark: SparkSession, root: str) -> DataFrame:
    """Typed master rows with exact copies collapsed (with ``copies`` and first source line)."""
    return cleaning.drop_duplicate_rows(cleaning.coerce_types(master_with_source(spark, root)))


def bars_with_source(spark: SparkSession, root: str) -> DataFrame:
    """The clean bars with their first source line (file order)."""
    return cleaning.validate_rows(distinct_typed(spark, root))


def return_cells(spark: SparkSession, root: str) -> DataFrame:
    return returns.returns_pivot(returns.daily_returns(bars_with_source(spark, root)))


def stored_cells(bars: DataFrame) -> DataFrame:
    """The long return matrix of ``bars``, stored because correlations read it more than once.

    The prices are stored before it, as returns read them twice and would clean the delivery each time.
    """
    prices = stored(returns.price_rows(bars), "prices")
    return stored(returns.returns_pivot(returns.daily_returns(prices)), "return_cells")


def distances(spark: SparkSession, root: str, min_periods: int = returns.MIN_PERIODS) -> DataFrame:
    cells = stored_cells(bars_with_source(spark, root))
    return returns.correlation_distance(returns.half_matrix(cells, min_periods=min_periods))


def analysis_store(spark: SparkSession, root: str) -> str:
    """Where the matrix and trees of this delivery are stored; equal deliveries share them."""
    return work_path(spark, "analyses", f"{input_fingerprint(tables(spark, root))}-{returns.MIN_PERIODS}")


def stored_prices(spark: SparkSession, root: str, store: str) -> DataFrame:
    """The clean prices of the delivery, kept in ``store`` so that charts and clusters needn't clean it again."""
    if not is_complete(spark, f"{store}/prices"):
        write_table(returns.price_rows(bars_with_source(spark, root)), f"{store}/prices")
    return spark.read.parquet(f"{store}/prices")


def stored_matrix(spark: SparkSession, root: str, store: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The half correlation matrix of the delivery and its kept companies, computed once."""
    store = store or analysis_store(spark, root)
    if not is_complete(spark, f"{store}/half"):
        cells = stored(returns.returns_pivot(returns.daily_returns(stored_prices(spark, root, store))), "return_cells")
        returns.kept_companies(cells).write.mode("overwrite").parquet(f"{store}/kept")
        kept = spark.read.parquet(f"{store}/kept")
        returns.half_matrix(cells, kept=kept).write.mode("overwrite").parquet(f"{store}/half")
    return spark.read.parquet(f"{store}/half"), spark.read.parquet(f"{store}/kept")


def tree(spark: SparkSession, root: str, linkage: str = "average", store: str | None = None) -> clustering.LinkageTree:
    """The merge tree of the delivery, built once; it is found by the input, without its correlations."""
    clustering.check_linkage(linkage)
    store = store or analysis_store(spark, root)
    found = clustering.load_tree(spark, f"{store}/{linkage}")
    return found or clustering.linkage_tree(returns.correlation_distance(stored_matrix(spark, root, store)[0]), linkage, f"{store}/{linkage}")


def merge_steps(found: clustering.LinkageTree) -> DataFrame:
    return found.merges.select("step", "left_id", "right_id", "height", "size")


# ---------------------------------------------------------------- ingest and cleaning


def raw_master(spark: SparkSession, root: str) -> DataFrame:
    """Master table: one row of raw text fields per price line, company and sector attached."""
    return master_with_source(spark, root).select(*MASTER_COLUMNS)


def build_master(spark: SparkSession, root: str) -> DataFrame:
    """Write the master table, sorted, and its summary; returns the stored table."""
    return run_build_master(tables(spark, root), fresh_work_path(spark, "master")).select(*MASTER_COLUMNS)


def coerce_types(spark: SparkSession, root: str) -> DataFrame:
    """Typed master rows; bad values are null and no row is dropped."""
    return cleaning.coerce_types(raw_master(spark, root))


def drop_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct typed rows with the number of input copies of each."""
    return distinct_typed(spark, root).select(*MASTER_COLUMNS, "copies")


def validate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct typed rows that pass validation (equal to the clean table), stored with the counts of those that don't."""
    out = fresh_work_path(spark, "valid_rows")
    distinct = stored(distinct_typed(spark, root), "distinct_rows")
    write_table(cleaning.cleaning_counts(distinct), f"{out}/cleaning_counts")
    write_table(cleaning.clean_columns(cleaning.validate_rows(distinct)), f"{out}/rows")
    return spark.read.parquet(f"{out}/rows")


def invalid_rows(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine: the rows validation removes, with the first rule each breaks."""
    return stored(cleaning.invalid_rows(distinct_typed(spark, root)).select(*MASTER_COLUMNS, "reason"), "invalid_rows")


def clean_bars(spark: SparkSession, root: str) -> DataFrame:
    """Write the clean, typed daily bar table with its counts, quarantine and quality report; returns the table."""
    return cleaning.clean_columns(run_clean(stored(master_with_source(spark, root), "raw_rows"), fresh_work_path(spark, "clean")))


# ---------------------------------------------------------------- quality


def missing_values(spark: SparkSession, root: str) -> DataFrame:
    return quality.missing_values(raw_master(spark, root))


def missing_values_by_company(spark: SparkSession, root: str) -> DataFrame:
    return quality.missing_values_by_company(raw_master(spark, root))


def dataset_summary(spark: SparkSession, root: str) -> DataFrame:
    return quality.dataset_summary(bars_with_source(spark, root))


def overview_stats(spark: SparkSession, root: str) -> DataFrame:
    return quality.overview_stats(bars_with_source(spark, root))


def company_summary(spark: SparkSession, root: str) -> DataFrame:
    return quality.company_summary(bars_with_source(spark, root))


def sector_summary(spark: SparkSession, root: str) -> DataFrame:
    return quality.sector_summary(bars_with_source(spark, root))


def yearly_bar_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.yearly_bar_counts(bars_with_source(spark, root))


def iqr_outliers(spark: SparkSession, root: str) -> DataFrame:
    return quality.iqr_outliers(bars_with_source(spark, root))


def approx_iqr_outliers(spark: SparkSession, root: str) -> DataFrame:
    return quality.approx_iqr_outliers(bars_with_source(spark, root))


def outlier_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.outlier_rows(bars_with_source(spark, root))


def chronology_errors(spark: SparkSession, root: str) -> DataFrame:
    return quality.chronology_errors(bars_with_source(spark, root))


def out_of_order_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.out_of_order_rows(bars_with_source(spark, root))


def duplicate_dates(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_dates(bars_with_source(spark, root))


def max_trading_gap(spark: SparkSession, root: str) -> DataFrame:
    return quality.max_trading_gap(bars_with_source(spark, root))


def top_trading_gaps(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return quality.top_trading_gaps(bars_with_source(spark, root), k)


def trading_gaps(spark: SparkSession, root: str, min_days: int = 30) -> DataFrame:
    return quality.trading_gaps(bars_with_source(spark, root), min_days)


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Clean the delivery once, store the report beside the clean table and return it."""
    out = fresh_work_path(spark, "clean")
    run_clean(stored(master_with_source(spark, root), "raw_rows"), out)
    return spark.read.parquet(f"{out}/quality_report")


# ---------------------------------------------------------------- delivery audits


def empty_source_audit(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return audits.empty_source_audit(scanned_files(t.files), t.lines)


def schema_drift_audit(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return audits.schema_drift_audit(scanned_files(t.files), t.lines)


def unmatched_companies(spark: SparkSession, root: str) -> DataFrame:
    return audits.unmatched_companies(raw_master(spark, root), tables(spark, root).meta)


def repeated_metadata_symbols(spark: SparkSession, root: str) -> DataFrame:
    return audits.repeated_metadata_symbols(tables(spark, root).meta)


def stale_symbol_audit(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return audits.stale_symbol_audit(scanned_files(t.files), t.lines)


def file_audit(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return audits.file_audit(scanned_files(t.files), t.lines, bars_with_source(spark, root))


def missing_bars(spark: SparkSession, root: str) -> DataFrame:
    """Trading days that companies lack while the market was open, and how many of them cleaning dropped."""
    typed = cleaning.coerce_types(master_with_source(spark, root)).filter("Company is not null and Date is not null")
    days = typed.groupBy("Company", "Date").agg(F.bool_or(~cleaning.is_invalid()).alias("clean"))
    return quality.missing_bars(stored(days, "trading_days"))


def combined_file_check(spark: SparkSession, root: str) -> DataFrame:
    """Valid bars of the combined file, which the load skips, that the company files lack or report differently."""
    bars = stored(bars_with_source(spark, root), "clean_bars")
    return audits.combined_file_check(cleaning.clean_bars(combined_rows(tables(spark, root))), bars)


# ---------------------------------------------------------------- dashboard views


def sort_bars(spark: SparkSession, root: str) -> DataFrame:
    return explore.sort_bars(bars_with_source(spark, root))


def preview(spark: SparkSession, root: str) -> DataFrame:
    """The first five master rows, stored with a table of each column's name and type."""
    out = fresh_work_path(spark, "preview")
    write_table(explore.preview(master_with_source(spark, root)), f"{out}/rows")
    first = spark.read.parquet(f"{out}/rows")
    write_table(explore.column_types(first), f"{out}/column_types")
    return first


def date_options(spark: SparkSession, root: str) -> DataFrame:
    return explore.date_options(bars_with_source(spark, root))


def category_options(spark: SparkSession, root: str) -> DataFrame:
    return explore.category_options(bars_with_source(spark, root))


def _all_companies(bars: DataFrame) -> DataFrame:
    return bars.select("Company").distinct()


def close_series(spark: SparkSession, root: str, companies=None) -> DataFrame:
    """Closing prices of ``companies``; by default every company of the clean table."""
    bars = bars_with_source(spark, root)
    return explore.close_series(bars, _all_companies(bars) if companies is None else companies)


def slice_bars(spark: SparkSession, root: str, start=None, end=None, sectors=None, companies=None) -> DataFrame:
    bars = bars_with_source(spark, root)
    return cleaning.clean_columns(explore.slice_bars(bars, start, end, sectors, companies))


# ---------------------------------------------------------------- returns and correlation


def daily_returns(spark: SparkSession, root: str) -> DataFrame:
    return returns.daily_returns(bars_with_source(spark, root)).select(*MASTER_COLUMNS, "Daily_Return")


def returns_pivot(spark: SparkSession, root: str) -> DataFrame:
    return return_cells(spark, root)


def pair_correlation(spark: SparkSession, root: str, min_periods: int = returns.MIN_PERIODS) -> DataFrame:
    return returns.pair_correlation(stored_cells(bars_with_source(spark, root)), min_periods)


def correlation_matrix(spark: SparkSession, root: str, min_periods: int = returns.MIN_PERIODS) -> DataFrame:
    return returns.correlation_matrix(stored_cells(bars_with_source(spark, root)), min_periods=min_periods)


def correlation_distance(spark: SparkSession, root: str, min_periods: int = returns.MIN_PERIODS) -> DataFrame:
    return distances(spark, root, min_periods)


def top_correlated_pairs(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return returns.top_correlated_pairs(pair_correlation(spark, root), k)


def nearest_company(spark: SparkSession, root: str) -> DataFrame:
    return returns.nearest_company(pair_correlation(spark, root))


def slice_correlation(
    spark: SparkSession, root: str, start=None, end=None, sectors=None, companies=None,
    min_periods: int = returns.MIN_PERIODS,
) -> DataFrame:
    """Pair correlations recomputed on a slice: the slice's first row per company has no return."""
    sliced = explore.slice_bars(bars_with_source(spark, root), start, end, sectors, companies)
    return returns.pair_correlation(stored_cells(sliced), min_periods)


def sector_correlation_summary(spark: SparkSession, root: str) -> DataFrame:
    bars = bars_with_source(spark, root)
    pc = returns.pair_correlation(stored_cells(bars))
    return returns.sector_correlation_summary(pc, quality.company_sector(bars))


# ---------------------------------------------------------------- clustering


def linkage_tree(spark: SparkSession, root: str) -> DataFrame:
    return merge_steps(tree(spark, root, "average"))


def complete_linkage_tree(spark: SparkSession, root: str) -> DataFrame:
    return merge_steps(tree(spark, root, "complete"))


def single_linkage_tree(spark: SparkSession, root: str) -> DataFrame:
    return merge_steps(tree(spark, root, "single"))


def flat_clusters(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return clustering.flat_clusters(tree(spark, root), k)


def leaf_order(spark: SparkSession, root: str) -> DataFrame:
    return clustering.leaf_order(tree(spark, root))


def height_clusters(spark: SparkSession, root: str, ratio: float = 0.7) -> DataFrame:
    return clustering.height_clusters(tree(spark, root), ratio)


def cluster_ladder(spark: SparkSession, root: str) -> DataFrame:
    return clustering.cluster_ladder(tree(spark, root))


def clustered_matrix(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    store = store or analysis_store(spark, root)
    matrix = returns.full_matrix(*stored_matrix(spark, root, store))
    return clustering.clustered_matrix(matrix, clustering.leaf_order(tree(spark, root, store=store)))


def cluster_correlation_summary(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    store = analysis_store(spark, root)
    clusters = clustering.flat_clusters(tree(spark, root, store=store), k)
    return clustering.cluster_correlation_summary(clusters, stored_matrix(spark, root, store)[0])


def cluster_sector_mix(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    store = analysis_store(spark, root)
    sectors = quality.company_sector(stored_prices(spark, root, store))
    return clustering.cluster_sector_mix(clustering.flat_clusters(tree(spark, root, store=store), k), sectors)


def _all_cells(clustered: DataFrame) -> DataFrame:
    return clustered.select("row_pos", "col_pos")


def selected_companies(spark: SparkSession, root: str, cells=ALL_CELLS, previous=()) -> DataFrame:
    """Companies of the brushed cells, by default of the whole heatmap; null or no cells keep ``previous``."""
    clustered = clustered_matrix(spark, root)
    return explore.selected_companies(clustered, _all_cells(clustered) if cells is ALL_CELLS else cells, previous)


def brushed_close_series(spark: SparkSession, root: str, cells=ALL_CELLS, previous=()) -> DataFrame:
    store = analysis_store(spark, root)
    clustered, bars = clustered_matrix(spark, root, store), stored_prices(spark, root, store)
    return explore.brushed_close_series(bars, clustered, _all_cells(clustered) if cells is ALL_CELLS else cells, previous)


def correlation_clusters(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The correlation page in one table: matrix cells with leaf positions and cluster labels.

    Returns, matrix, tree, labels and leaf order are stored, so that another
    ``k`` needs only ``pipelines.recut``.
    """
    bars = stored(bars_with_source(spark, root), "clean_bars")
    return run_analysis(bars, fresh_work_path(spark, "analysis"), k=k)


def cluster_stability(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """How many calendar years each pair of companies spends in the same correlation cluster."""
    return run_stability(bars_with_source(spark, root), fresh_work_path(spark, "stability"), k)


# ---------------------------------------------------------------- planned pages


def line_returns(bars: DataFrame) -> DataFrame:
    """Returns by date and company, with every price line counted once."""
    return returns.returns_pivot(returns.daily_returns(insights.one_row_per_line(bars)))


def risk_return(spark: SparkSession, root: str) -> DataFrame:
    bars = bars_with_source(spark, root)
    return insights.risk_return(returns.daily_returns(insights.one_row_per_line(bars)), quality.company_sector(bars))


def market_shock(spark: SparkSession, root: str) -> DataFrame:
    return insights.market_shock(line_returns(bars_with_source(spark, root)))


def sector_rotation(spark: SparkSession, root: str) -> DataFrame:
    bars = bars_with_source(spark, root)
    return insights.sector_rotation(line_returns(bars), quality.company_sector(bars))


def sector_treemap(spark: SparkSession, root: str) -> DataFrame:
    bars = bars_with_source(spark, root)
    return insights.sector_treemap(insights.one_row_per_line(bars), quality.company_sector(bars))


def rolling_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Volatility of each company's last 20 and 60 daily returns, for a risk chart."""
    return insights.rolling_volatility(line_returns(bars_with_source(spark, root)))


def rolling_correlation(
    spark: SparkSession, root: str, companies: tuple[str, str] | None = None, window: int = returns.MIN_PERIODS
) -> DataFrame:
    """How two companies' co-movement changes; by default of the pair with the most shared dates."""
    cells = stored(line_returns(bars_with_source(spark, root)), "line_returns")
    if companies is None:
        pair = returns.most_shared_pair(cells)
    else:
        pair = spark.createDataFrame([tuple(sorted(companies))], "company_a string, company_b string")
    return returns.rolling_correlation(cells, pair, window)


def drawdowns(spark: SparkSession, root: str) -> DataFrame:
    """Each company's deepest fall of Close from a peak to a later trough."""
    return insights.drawdowns(bars_with_source(spark, root))


def split_adjusted_returns(spark: SparkSession, root: str) -> DataFrame:
    """Closing prices and returns in which a share split is no crash."""
    bars = insights.one_row_per_line(bars_with_source(spark, root))
    return returns.split_adjusted_returns(bars, split_calendar(spark, root))


def split_calendar(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/splits.parquet")


def panel_rows(spark: SparkSession, root: str) -> DataFrame:
    return panel.analysis_panel(bars_with_source(spark, root), split_calendar(spark, root))


def analysis_panel(spark: SparkSession, root: str) -> DataFrame:
    """Store one corrected, split-adjusted bar per company and date, replacing the earlier panel."""
    path = work_path(spark, "analysis_panel")
    write_table(panel_rows(spark, root), path)
    return spark.read.parquet(path)


def period_bars(spark: SparkSession, root: str) -> DataFrame:
    """Weekly, monthly and yearly price bars per company."""
    return panel.period_bars(panel_rows(spark, root))


# ---------------------------------------------------------------- strategies


def risk_parity_weights(spark: SparkSession, root: str) -> DataFrame:
    """Portfolio weights that spread risk evenly over groups of companies that move together."""
    cells = stored(returns.returns_pivot(strategies.panel_returns(panel_rows(spark, root))), "panel_returns")
    half = stored(returns.half_matrix(cells), "panel_correlations")
    tree = clustering.linkage_tree(returns.correlation_distance(half), "average", fresh_work_path(spark, "trees", "panel"))
    return strategies.risk_parity_weights(cells, half, clustering.leaf_order(tree))


def momentum_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Whether buying the past year's winners each month would have beaten holding every company."""
    months = period_bars(spark, root).filter("period = 'month'").select("Company", "period_start", "Close")
    return strategies.momentum_backtest(stored(months, "month_bars"))


def split_event_study(spark: SparkSession, root: str) -> DataFrame:
    """Whether prices move unusually in the trading days before and after share splits."""
    return strategies.split_event_study(stored(panel_rows(spark, root), "panel"), split_calendar(spark, root))
