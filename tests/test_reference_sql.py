"""The Spark jobs against the DuckDB reference SQL, on the small and the odd tables."""

from __future__ import annotations

import duckdb
import pytest

from stylepulse import jobs, reference_sql

JOBS = {
    "parse_date_text": jobs.parse_date_text,
    "style_key_normalize": jobs.style_key_normalize,
    "conform_orders": jobs.conform_orders,
    "conform_returns": jobs.conform_returns,
    "conform_catalog": jobs.conform_catalog,
    "master_table": jobs.master_table,
    "watchlist": jobs.watchlist_report,
    "returns_type_split": jobs.returns_type_split,
    "inventory_forecast": jobs.inventory_forecast,
    "daily_orders": jobs.daily_orders,
    "window_kpis": jobs.window_kpis,
    "returns_summary": jobs.returns_summary,
    "return_reason_heatmap": jobs.return_reason_heatmap,
    "top_return_reasons": jobs.top_return_reasons,
    "trailing_window": jobs.trailing_window,
    "size_shares": jobs.size_shares,
    "status_distribution": jobs.status_distribution,
    "top_styles": jobs.top_styles,
    "high_return_styles": jobs.high_return_styles,
    "gmv_labels": jobs.gmv_labels,
    "duplicate_order_lines": jobs.duplicate_order_lines,
    "uncatalogued_styles": jobs.uncatalogued_styles,
    "master_table_live_date": jobs.master_table_live_date,
    "ad_recommendations": jobs.ad_recommendations,
    "zero_sale_styles": jobs.zero_sale_styles,
    "filter_master": jobs.filter_master,
    "filter_watchlist": jobs.filter_watchlist,
    "top_rto_share": jobs.top_rto_share,
    "top_return_share": jobs.top_return_share,
    "top_forecast": jobs.top_forecast,
    "size_allocation": jobs.size_allocation,
    "report_window": jobs.report_window,
    "table_row_counts": jobs.table_row_counts,
    "filter_facets": jobs.filter_facets,
    "watchlist_backfill": jobs.watchlist_backfill,
    "forecast_backtest": jobs.forecast_backtest,
    "daily_report_refresh": jobs.daily_report_refresh,
    "export_master_csv": jobs.export_master_csv,
    "export_watchlist_csv_bom": jobs.export_watchlist_csv_bom,
    "table_preview": jobs.table_preview,
    "headline_kpis": jobs.headline_kpis,
    "forecast_components": jobs.forecast_components,
    "style_universe": jobs.style_universe,
    "style_sales_totals": jobs.style_sales_totals,
    "style_return_rate": jobs.style_return_rate,
    "period_orders": jobs.period_orders,
    "period_returns": jobs.period_returns,
    "incremental_master_refresh": jobs.incremental_master_refresh,
    "table_profile": jobs.table_profile,
    "approx_top_styles": jobs.approx_top_styles,
    "order_discounts": jobs.order_discounts,
    "return_survival": jobs.return_survival,
    "style_id_suggestions": jobs.style_id_suggestions,
    "cleaned_master_table": jobs.cleaned_master_table,
}
# Queries whose SQL exists but whose job lives outside the library (streams
# are replayed by the checks); they are compared there.
OUTSIDE_LIBRARY = {"streaming_order_ingest", "streaming_return_ingest", "streaming_daily_totals"}


def _duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for table in ("order_export", "return_export", "catalog_export"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{source_dir}/{table}.parquet')")
    return con


def test_every_reference_has_a_job():
    assert set(reference_sql.reports()) == set(JOBS) | OUTSIDE_LIBRARY
