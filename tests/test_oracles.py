"""Each query against its reference SQL on DuckDB, on two small deliveries.

The SQL is an independent statement of what the query returns; rows are
compared as multisets, floats to 9 decimals.
"""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from marketpanel.plans import queries as q
from marketpanel.plans import queries_sql as sql

from helpers import duck, duck_rows, spark_rows

PAIRS = [
    ("build_master", q.build_master, sql.BUILD_MASTER_SQL),
    ("coerce_types", q.coerce_types, sql.COERCE_TYPES_SQL),
    ("drop_duplicate_rows", q.drop_duplicate_rows, sql.DROP_DUPLICATE_ROWS_SQL),
    ("validate_rows", q.validate_rows, sql.VALIDATE_ROWS_SQL),
    ("invalid_rows", q.invalid_rows, sql.INVALID_ROWS_SQL),
    ("clean_bars", q.clean_bars, sql.CLEAN_BARS_SQL),
    ("missing_values", q.missing_values, sql.MISSING_VALUES_SQL),
    ("missing_values_by_company", q.missing_values_by_company, sql.MISSING_VALUES_BY_COMPANY_SQL),
    ("dataset_summary", q.dataset_summary, sql.DATASET_SUMMARY_SQL),
    ("overview_stats", q.overview_stats, sql.OVERVIEW_STATS_SQL),
    ("company_summary", q.company_summary, sql.COMPANY_SUMMARY_SQL),
    ("sector_summary", q.sector_summary, sql.SECTOR_SUMMARY_SQL),
    ("yearly_bar_counts", q.yearly_bar_counts, sql.YEARLY_BAR_COUNTS_SQL),
    ("iqr_outliers", q.iqr_outliers, sql.IQR_OUTLIERS_SQL),
    ("outlier_rows", q.outlier_rows, sql.OUTLIER_ROWS_SQL),
    ("chronology_errors", q.chronology_errors, sql.CHRONOLOGY_ERRORS_SQL),
    ("out_of_order_rows", q.out_of_order_rows, sql.OUT_OF_ORDER_ROWS_SQL),
    ("duplicate_dates", q.duplicate_dates, sql.DUPLICATE_DATES_SQL),
    ("max_trading_gap", q.max_trading_gap, sql.MAX_TRADING_GAP_SQL),
    ("top_trading_gaps", q.top_trading_gaps, sql.TOP_TRADING_GAPS_SQL),
    ("trading_gaps", q.trading_gaps, sql.TRADING_GAPS_SQL),
    ("missing_bars", q.missing_bars, sql.MISSING_BARS_SQL),
    ("empty_source_audit", q.empty_source_audit, sql.EMPTY_SOURCE_AUDIT_SQL),
    ("schema_drift_audit", q.schema_drift_audit, sql.SCHEMA_DRIFT_AUDIT_SQL),
    ("unmatched_companies", q.unmatched_companies, sql.UNMATCHED_COMPANIES_SQL),
    ("repeated_metadata_symbols", q.repeated_metadata_symbols, sql.REPEATED_METADATA_SYMBOLS_SQL),
    ("stale_symbol_audit", q.stale_symbol_audit, sql.STALE_SYMBOL_AUDIT_SQL),
    ("file_audit", q.file_audit, sql.FILE_AUDIT_SQL),
    ("sort_bars", q.sort_bars, sql.SORT_BARS_SQL),
    ("preview", q.preview, sql.PREVIEW_SQL),
    ("date_options", q.date_options, sql.DATE_OPTIONS_SQL),
    ("category_options", q.category_options, sql.CATEGORY_OPTIONS_SQL),
    ("close_series", q.close_series, sql.CLOSE_SERIES_SQL),
    ("slice_bars", q.slice_bars, sql.SLICE_BARS_SQL),
    ("daily_returns", q.daily_returns, sql.DAILY_RETURNS_SQL),
    ("returns_pivot", q.returns_pivot, sql.RETURNS_PIVOT_SQL),
    ("pair_correlation", q.pair_correlation, sql.PAIR_CORRELATION_SQL),
    ("correlation_matrix", q.correlation_matrix, sql.CORRELATION_MATRIX_SQL),
    ("correlation_distance", q.correlation_distance, sql.CORRELATION_DISTANCE_SQL),
    ("top_correlated_pairs", q.top_correlated_pairs, sql.TOP_CORRELATED_PAIRS_SQL),
    ("nearest_company", q.nearest_company, sql.NEAREST_COMPANY_SQL),
    ("slice_correlation", q.slice_correlation, sql.SLICE_CORRELATION_SQL),
    ("sector_correlation_summary", q.sector_correlation_summary, sql.SECTOR_CORRELATION_SUMMARY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,reference", PAIRS, ids=[p[0] for p in PAIRS])
def test_query_matches_reference_sql(spark, data_dir, folder, name, query, reference):
    root = f"{data_dir}/{folder}"
    result = query(spark, root)
    dates = [f.name for f in result.schema.fields if isinstance(f.dataType, T.DateType)]
    got = spark_rows(result)
    want = duck_rows(duck(root), reference, result.columns, dates=dates)
    assert len(got) == len(want), f"{name}: {len(got)} rows, reference {len(want)}"
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,reference", [(q.analysis_panel, sql.ANALYSIS_PANEL_SQL), (q.period_bars, sql.PERIOD_BARS_SQL)], ids=["panel", "periods"])
def test_split_adjusted_bars_match_reference_sql(spark, data_dir, folder, query, reference):
    """Adjusted volumes are large fractions, whose last digits depend on the order of a sum or product."""
    result = query(spark, f"{data_dir}/{folder}")
    dates = [f.name for f in result.schema.fields if isinstance(f.dataType, T.DateType)]
    got, want = spark_rows(result), duck_rows(duck(f"{data_dir}/{folder}"), reference, result.columns, dates=dates)
    assert len(got) == len(want)
    differ = [(g, w) for g, w in zip(got, want) if any(a != b and not (isinstance(a, float) and a == pytest.approx(b, rel=1e-9, abs=1e-8)) for a, b in zip(g, w))]
    assert not differ, differ[:2]
