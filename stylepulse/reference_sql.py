"""Reference SQL for DuckDB: an independent statement of what core reports return.

Each ``<report>.sql`` beside its plan reads the conformed common table
expressions ``sales``, ``returns`` and ``catalog`` (plus ``date_vocab`` and
``key_vocab``) defined in ``operators/conformed_exports.sql`` over the raw
export tables. ``statement`` joins the two into one runnable query, used by
the tests to check the Spark jobs against a second engine.
"""

from __future__ import annotations

from importlib import resources

_CONFORMED = ("stylepulse.operators", "conformed_exports.sql")
REPORT_FILES = {
    "master_table": ("stylepulse.plans", "master_table.sql"),
    "watchlist": ("stylepulse.plans", "watchlist.sql"),
    "returns_type_split": ("stylepulse.plans", "returns_type_split.sql"),
    "inventory_forecast": ("stylepulse.plans", "inventory_forecast.sql"),
    "daily_orders": ("stylepulse.plans", "daily_orders.sql"),
    "window_kpis": ("stylepulse.plans", "window_kpis.sql"),
    "returns_summary": ("stylepulse.plans", "returns_summary.sql"),
    "return_reason_heatmap": ("stylepulse.plans", "return_reason_heatmap.sql"),
    "top_return_reasons": ("stylepulse.plans", "top_return_reasons.sql"),
    "trailing_window": ("stylepulse.plans", "trailing_window.sql"),
    "size_shares": ("stylepulse.plans", "size_shares.sql"),
    "status_distribution": ("stylepulse.plans", "status_distribution.sql"),
    "top_styles": ("stylepulse.plans", "top_styles.sql"),
    "high_return_styles": ("stylepulse.plans", "high_return_styles.sql"),
    "gmv_labels": ("stylepulse.plans", "gmv_labels.sql"),
    "duplicate_order_lines": ("stylepulse.operators", "duplicate_order_lines.sql"),
    "uncatalogued_styles": ("stylepulse.operators", "uncatalogued_styles.sql"),
    "master_table_live_date": ("stylepulse.plans", "master_table_live_date.sql"),
    "ad_recommendations": ("stylepulse.plans", "ad_recommendations.sql"),
    "zero_sale_styles": ("stylepulse.plans", "zero_sale_styles.sql"),
    "filter_master": ("stylepulse.plans", "filter_master.sql"),
    "filter_watchlist": ("stylepulse.plans", "filter_watchlist.sql"),
    "top_rto_share": ("stylepulse.plans", "top_rto_share.sql"),
    "top_return_share": ("stylepulse.plans", "top_return_share.sql"),
    "top_forecast": ("stylepulse.plans", "top_forecast.sql"),
    "size_allocation": ("stylepulse.plans", "size_allocation.sql"),
    "report_window": ("stylepulse.plans", "report_window.sql"),
    "table_row_counts": ("stylepulse.plans", "table_row_counts.sql"),
    "filter_facets": ("stylepulse.plans", "filter_facets.sql"),
    "watchlist_backfill": ("stylepulse.plans", "watchlist_backfill.sql"),
    "forecast_backtest": ("stylepulse.plans", "forecast_backtest.sql"),
    "streaming_daily_totals": ("stylepulse.streaming", "streaming_daily_totals.sql"),
    "daily_report_refresh": ("stylepulse.plans", "daily_report_refresh.sql"),
    "export_master_csv": ("stylepulse.sources", "export_master_csv.sql"),
    "export_watchlist_csv_bom": ("stylepulse.sources", "export_watchlist_csv_bom.sql"),
    "table_preview": ("stylepulse.plans", "table_preview.sql"),
    "headline_kpis": ("stylepulse.plans", "headline_kpis.sql"),
    "forecast_components": ("stylepulse.plans", "forecast_components.sql"),
    "style_universe": ("stylepulse.operators", "style_universe.sql"),
    "style_sales_totals": ("stylepulse.operators", "style_sales_totals.sql"),
    "style_return_rate": ("stylepulse.operators", "style_return_rate.sql"),
    "period_orders": ("stylepulse.operators", "period_orders.sql"),
    "period_returns": ("stylepulse.operators", "period_returns.sql"),
    "table_profile": ("stylepulse.plans", "table_profile.sql"),
    "approx_top_styles": ("stylepulse.operators", "approx_top_styles.sql"),
    "order_discounts": ("stylepulse.plans", "order_discounts.sql"),
    "return_survival": ("stylepulse.plans", "return_survival.sql"),
    "style_id_suggestions": ("stylepulse.plans", "style_id_suggestions.sql"),
    "cleaned_master_table": ("stylepulse.plans", "cleaned_master_table.sql"),
}
# Reports whose result is, by definition, that of another statement: the
# streams end as the conformed tables, the incremental master as the master.
ALIASES = {
    "streaming_order_ingest": "conform_orders",
    "streaming_return_ingest": "conform_returns",
    "incremental_master_refresh": "master_table",
}
# Reports whose SQL reads other reports, included as common table expressions.
USES_REPORTS = {
    **{name: ["master_table"] for name in ("status_distribution", "top_styles", "high_return_styles", "gmv_labels",
                                             "filter_master", "table_row_counts")},
    **{name: ["master_table_live_date"] for name in ("ad_recommendations", "zero_sale_styles")},
    "filter_watchlist": ["watchlist"],
    "filter_facets": ["master_table", "watchlist"],
    "top_rto_share": ["returns_type_split"],
    "top_return_share": ["returns_type_split"],
    "top_forecast": ["inventory_forecast"],
    "size_allocation": ["inventory_forecast", "size_shares"],
    "daily_report_refresh": ["master_table", "watchlist", "returns_type_split", "inventory_forecast"],
    "export_master_csv": ["master_table"],
    "export_watchlist_csv_bom": ["watchlist"],
    "headline_kpis": ["master_table"],
}
# Reports that are a plain projection of the conformed expressions.
PROJECTIONS = {
    "parse_date_text": "SELECT raw_text, parsed_ts, CAST(parsed_ts AS DATE) AS parsed_date FROM date_vocab",
    "style_key_normalize": "SELECT raw_style_id, style_key FROM key_vocab",
    "conform_orders": "SELECT * FROM sales",
    "conform_returns": "SELECT * FROM returns",
    "conform_catalog": "SELECT * FROM catalog",
}


def _read(package: str, name: str) -> str:
    return resources.files(package).joinpath(name).read_text(encoding="utf-8")


def _body(sql: str) -> str:
    """The SQL without its leading comment lines."""
    lines = sql.strip().splitlines()
    while lines and lines[0].startswith("--"):
        lines.pop(0)
    return "\n".join(lines).strip()


def statement(report: str) -> str:
    """A runnable DuckDB query for ``report`` over the raw export tables."""
    report = ALIASES.get(report, report)
    ctes = _body(_read(*_CONFORMED))
    for inner in USES_REPORTS.get(report, []):
        ctes = f"{ctes},\n{inner} AS (\n{_body(_read(*REPORT_FILES[inner]))}\n)"
    query = PROJECTIONS.get(report) or _body(_read(*REPORT_FILES[report]))
    if query[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{query[5:]}"
    return f"WITH {ctes}\n{query}"


def reports() -> list[str]:
    return [*PROJECTIONS, *REPORT_FILES, *ALIASES]
