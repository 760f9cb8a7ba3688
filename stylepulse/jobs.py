"""Runnable jobs: each reads a seller snapshot folder and returns its report.

Every job has the signature ``job(spark, source_dir) -> DataFrame``. The
source folder holds the export tables as ``<name>.parquet``. Jobs that the
business runs on a schedule also write their output below the session's
shared folder (see ``stylepulse.runtime``) and return what they wrote.

The as-of day and thresholds come from ``Params``; the module-level
``PARAMS`` is the default set for the 2024-12-31 snapshot.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stylepulse.operators import activity, audit, sketches, upsert
from stylepulse.operators import conform as conform_ops
from stylepulse.operators import headers as header_ops
from stylepulse.params import Params
from stylepulse.plans import (
    breaks,
    cohorts,
    discounts,
    forecast,
    history,
    master,
    models,
    overview,
    profile,
    refresh,
    repair,
    returns,
    sizes,
    suggestions,
    survival,
    vocabulary,
    watchlist,
)
from stylepulse.plans import uploads as uploads_plan
from stylepulse.runtime import dataset_dir, ensure_checkpoint_dir
from stylepulse.sources import conformed, csv_export, snapshots
from stylepulse.sources import uploads as upload_sources
from stylepulse.sources.exports import (
    CATALOG_EXPORT,
    ORDER_EXPORT,
    REGIONAL_ORDER_FILES,
    RETURN_EXPORT,
    UPLOAD_FILES,
    read_export,
    read_exports,
    table_path,
)
from stylepulse.sources.file_rows import replace_files
from stylepulse.sources.tables import write_day_partition, write_table

PARAMS = Params(as_of=_dt.date(2024, 12, 31))


# Conformed inputs -----------------------------------------------------------------
#
# Each file of an export is conformed once into a typed table below the shared
# folder; every job reads that table, and first brings it up to date.


def _conformed(spark: SparkSession, source_dir: str, export: str, conform: Callable[..., DataFrame], date: str | None = None) -> DataFrame:
    root = dataset_dir(spark, source_dir, "conformed", export)
    return conformed.current(spark, root, table_path(source_dir, export), conform, date)


def _sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return _conformed(spark, source_dir, ORDER_EXPORT, conform_ops.conform_orders, "order_date")


def _returns(spark: SparkSession, source_dir: str) -> DataFrame:
    return _conformed(spark, source_dir, RETURN_EXPORT, conform_ops.conform_returns, "return_date")


def _catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    return _conformed(spark, source_dir, CATALOG_EXPORT, conform_ops.conform_catalog)


def _base(spark: SparkSession, source_dir: str, params: Params = PARAMS, use_live_date: bool = False) -> DataFrame:
    return master.style_base(
        _sales(spark, source_dir), _returns(spark, source_dir), _catalog(spark, source_dir), params, use_live_date
    )


def _recent_base(spark: SparkSession, source_dir: str, params: Params = PARAMS) -> DataFrame:
    """``_base`` for reports that need no lifetime figures: only the days of their windows are read."""
    days = max(params.forecast_lookback_days, 2 * params.report_window_days)
    sales = _sales(spark, source_dir).where(activity.in_days(F.col("order_date"), params.as_of - _dt.timedelta(days=days), params.as_of))
    return master.style_base(sales, _recent_returns(spark, source_dir, params), _catalog(spark, source_dir), params)


def _recent_returns(spark: SparkSession, source_dir: str, params: Params) -> DataFrame:
    since = params.as_of - _dt.timedelta(days=params.return_window_days)
    return _returns(spark, source_dir).where(activity.in_days(F.col("return_date"), since, params.as_of))


# Conforming jobs ------------------------------------------------------------------


def conform_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed sales facts, every export row kept, written as the sales table."""
    return _sales(spark, source_dir)


def conform_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed return facts with quantity and type defaults, written as the returns table."""
    return _returns(spark, source_dir)


def conform_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed listings with key and live date, written as the catalog table."""
    return _catalog(spark, source_dir)


# Style reports --------------------------------------------------------------------


def master_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flagship per-style report, written for the as-of day."""
    report = master.master_from_base(_base(spark, source_dir))
    return write_day_partition(report, dataset_dir(spark, source_dir, "reports", "master"), PARAMS.as_of)


def master_table_live_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return master.master_from_base(_base(spark, source_dir, use_live_date=True))


def watchlist_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """This week's against last week's demand per style, written for the as-of day."""
    report = watchlist.watchlist_from_base(_base(spark, source_dir), PARAMS)
    return write_day_partition(report, dataset_dir(spark, source_dir, "reports", "watchlist"), PARAMS.as_of)


def returns_type_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """RTO against customer returns per style over the returns window, written for the as-of day."""
    report = returns.returns_split_from_base(_recent_base(spark, source_dir))
    return write_day_partition(report, dataset_dir(spark, source_dir, "reports", "returns_split"), PARAMS.as_of)


def inventory_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units each recently selling style needs for the sales event, written for the as-of day."""
    report = forecast.forecast_from_base(_recent_base(spark, source_dir), PARAMS)
    return write_day_partition(report, dataset_dir(spark, source_dir, "reports", "forecast"), PARAMS.as_of)


def ad_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    return master.ad_recommendations(master_table_live_date(spark, source_dir), PARAMS)


def zero_sale_styles(spark: SparkSession, source_dir: str) -> DataFrame:
    return master.zero_sale_styles(master_table_live_date(spark, source_dir), PARAMS.zero_sale_age_days)


def high_return_styles(spark: SparkSession, source_dir: str) -> DataFrame:
    return overview.high_return_styles(master.master_from_base(_base(spark, source_dir)), PARAMS.high_return_pct)


def filter_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """Example overview filter: active or new high-return styles whose id starts with sty2000."""
    report = master.master_from_base(_base(spark, source_dir))
    return master.filter_master(report, statuses=["Active", "New"], buckets=[], risks=["High Returns"], search="^sty2000")


def filter_watchlist(spark: SparkSession, source_dir: str) -> DataFrame:
    """Example overview filter: rising or starting styles whose id ends in 0."""
    report = watchlist.watchlist_from_base(_base(spark, source_dir), PARAMS)
    return watchlist.filter_watchlist(report, tags=["RISING", "STARTED"], search="0$")


# Overview ------------------------------------------------------------------------


def trailing_window(spark: SparkSession, source_dir: str) -> DataFrame:
    return overview.trailing_window(_sales(spark, source_dir), PARAMS.as_of, PARAMS.kpi_window_days)


def report_window(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and GMV for a rolling week, the last calendar month and October 2024."""
    t = PARAMS.as_of
    periods = [
        ("rolling_days", *overview.last_days(t, 7)),
        ("calendar_months", *overview.full_months(t)),
        ("between_dates", *overview.between(_dt.date(2024, 10, 1), _dt.date(2024, 10, 31))),
    ]
    return overview.report_window(_sales(spark, source_dir), periods)


def daily_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return overview.daily_orders(_sales(spark, source_dir), PARAMS.as_of, PARAMS.kpi_window_days)


def status_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return overview.status_distribution(master.master_from_base(_base(spark, source_dir)))


def window_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return overview.window_kpis(_sales(spark, source_dir), _returns(spark, source_dir), PARAMS.as_of, PARAMS.kpi_window_days)


def filter_facets(spark: SparkSession, source_dir: str) -> DataFrame:
    base = _base(spark, source_dir)
    return overview.filter_facets(master.master_from_base(base), watchlist.watchlist_from_base(base, PARAMS))


def top_styles(spark: SparkSession, source_dir: str) -> DataFrame:
    return overview.top_styles(master.master_from_base(_base(spark, source_dir)))


def _split(spark: SparkSession, source_dir: str) -> DataFrame:
    return returns.returns_split_from_base(_recent_base(spark, source_dir))


def top_rto_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return overview.top_rto_share(_split(spark, source_dir))


def top_return_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return overview.top_return_share(_split(spark, source_dir))


def top_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return overview.top_forecast(forecast.forecast_from_base(_recent_base(spark, source_dir), PARAMS))


def top_return_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    return returns.top_return_reasons(_returns(spark, source_dir))


def returns_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return returns.returns_summary(_returns(spark, source_dir))


def return_reason_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    return returns.return_reason_heatmap(_returns(spark, source_dir), PARAMS)


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    report = master.master_from_base(_base(spark, source_dir))
    return overview.table_row_counts(_sales(spark, source_dir), _returns(spark, source_dir), report)


def table_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    return overview.table_preview(_sales(spark, source_dir))


def gmv_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return overview.gmv_labels(master.master_from_base(_base(spark, source_dir)))


# Uploaded files -------------------------------------------------------------------


def _uploads(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_export(spark, source_dir, UPLOAD_FILES)


def upload_encoding(spark: SparkSession, source_dir: str) -> DataFrame:
    return uploads_plan.upload_encoding(_uploads(spark, source_dir))


def csv_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    return upload_sources.csv_cells(_uploads(spark, source_dir))


def project_roles(spark: SparkSession, source_dir: str) -> DataFrame:
    return uploads_plan.project_roles(_uploads(spark, source_dir))


def standardize_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    return header_ops.standardize_headers(uploads_plan.header_rows(_uploads(spark, source_dir)))


def clean_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    return header_ops.clean_headers(uploads_plan.header_rows(_uploads(spark, source_dir)))


def validate_upload_files(spark: SparkSession, source_dir: str) -> DataFrame:
    return uploads_plan.validate_upload_files(_uploads(spark, source_dir))


def _quarantine(spark: SparkSession, source_dir: str, slot: str, origin: str) -> str:
    return dataset_dir(spark, source_dir, "imports", "quarantine", origin, slot)


def _import(spark: SparkSession, source_dir: str, slot: str, rows: DataFrame, files: DataFrame, origin: str = UPLOAD_FILES) -> DataFrame:
    """Write the quarantine list, and make ``rows`` the slot's only rows of ``files``.

    A file sent again leaves what its latest version gives: nothing if that is rejected or
    empty. The rows of other files stay. ``origin`` is the table that holds the files.
    """
    rejected = uploads_plan.quarantined_files(files).where(F.col("slot") == slot)
    rejected.write.mode("overwrite").parquet(_quarantine(spark, source_dir, slot, origin))
    return replace_files(files.where(F.col("slot") == slot), rows, dataset_dir(spark, source_dir, "imports", "rows", origin, slot))


def import_order_files(spark: SparkSession, source_dir: str) -> DataFrame:
    files = _uploads(spark, source_dir)
    return _import(spark, source_dir, "sales", uploads_plan.import_order_files(files), files)


def import_return_files(spark: SparkSession, source_dir: str) -> DataFrame:
    files = _uploads(spark, source_dir)
    return _import(spark, source_dir, "returns", uploads_plan.import_return_files(files), files)


def import_catalog_files(spark: SparkSession, source_dir: str) -> DataFrame:
    files = _uploads(spark, source_dir)
    return _import(spark, source_dir, "catalog", uploads_plan.import_catalog_files(files), files)


def import_regional_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales files of sellers with other regional settings, added to the imported sales."""
    files = read_export(spark, source_dir, REGIONAL_ORDER_FILES).withColumn("slot", F.lit("sales"))
    rows = _import(spark, source_dir, "sales", uploads_plan.import_regional_orders(files), files, REGIONAL_ORDER_FILES)
    return rows.select("file_id", "record_no", "day_first", "order_ts", "order_date", "style_id", "style_key", "net_gmv")


def _last_upload_day(spark: SparkSession, source_dir: str) -> _dt.date:
    """The day of the latest accepted sales file, or of the latest file if none was accepted."""
    rejected = spark.read.parquet(_quarantine(spark, source_dir, "sales", UPLOAD_FILES)).select("file_id", F.lit(True).alias("rejected"))
    files = _uploads(spark, source_dir).select("file_id", "slot", "uploaded_at").join(rejected, "file_id", "left")
    accepted = (F.col("slot") == "sales") & F.col("rejected").isNull()
    sales_day, any_day = files.agg(F.max(F.when(accepted, F.to_date("uploaded_at"))), F.max(F.to_date("uploaded_at"))).first()
    return sales_day or any_day or PARAMS.as_of


def upload_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """From upload to report: every uploaded file imported, and the style reports built from those rows alone.

    Without any catalog record the styles sold are listed.
    """
    sales, rets = import_order_files(spark, source_dir), import_return_files(spark, source_dir)
    catalog = import_catalog_files(spark, source_dir)
    if catalog.isEmpty():
        catalog = _sold_styles(sales)
    params = PARAMS.with_as_of(_last_upload_day(spark, source_dir))
    return _style_reports(spark, dataset_dir(spark, source_dir, "upload_reports"), catalog, sales, rets, params).select(
        "style_id", "style_key", "orders", "gmv", "units_returned", "return_pct", "age_days", "status", "risk_flag",
        "tag", "momentum", "rto_share", "total_required",
    )


def table_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = {name: spark.read.parquet(table_path(source_dir, name)) for name in (ORDER_EXPORT, RETURN_EXPORT, CATALOG_EXPORT)}
    return profile.table_profile(tables)


# Audits, sizes and approximate figures ------------------------------------------


def duplicate_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.duplicate_order_lines(read_export(spark, source_dir, ORDER_EXPORT))


def uncatalogued_styles(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.uncatalogued_styles(_sales(spark, source_dir), _catalog(spark, source_dir))


def size_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    return sizes.size_shares(_sales(spark, source_dir), PARAMS)


def size_allocation(spark: SparkSession, source_dir: str) -> DataFrame:
    sales = _sales(spark, source_dir)
    return sizes.size_allocation(forecast.forecast_from_base(_recent_base(spark, source_dir), PARAMS), sizes.size_shares(sales, PARAMS), PARAMS)


def approx_distinct_styles_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.approx_distinct_per_day(_sales(spark, source_dir))


def approx_top_styles(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.heavy_hitters(_sales(spark, source_dir))


def return_reason_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """The style-by-reason heatmap of the returns window as a wide table."""
    heatmap = returns.return_reason_heatmap(_returns(spark, source_dir), PARAMS)
    return returns.return_reason_pivot(heatmap, returns.pivot_reasons(heatmap))


# Exports --------------------------------------------------------------------------


def export_master_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the master table as CSV for spreadsheets; return the folder read back."""
    report = master.master_from_base(_base(spark, source_dir))
    path = dataset_dir(spark, source_dir, "exports", "master_csv")
    csv_export.write_csv(report, path)
    return csv_export.read_csv(spark, path, report.schema)


def export_watchlist_csv_bom(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the watchlist as UTF-8 CSV with a byte-order mark; return it read back."""
    report = watchlist.watchlist_from_base(_base(spark, source_dir), PARAMS)
    path = dataset_dir(spark, source_dir, "exports", "watchlist_csv")
    csv_export.write_csv(report, path, with_bom=True)
    return csv_export.read_csv(spark, path, report.schema)


# Upserts --------------------------------------------------------------------------


def _merged(spark: SparkSession, source_dir: str, export: str, conform: Callable[..., DataFrame], table: str, key: str) -> DataFrame:
    conform(spark, source_dir)
    return upsert.merge_added(spark, dataset_dir(spark, source_dir, "tables", table), dataset_dir(spark, source_dir, "conformed", export), key)


def order_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the order export into the current-sales table (one row per order line)."""
    return _merged(spark, source_dir, ORDER_EXPORT, _sales, "sales_current", "order_line_id")


def return_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the return export into the current-returns table (one row per return line)."""
    return _merged(spark, source_dir, RETURN_EXPORT, _returns, "returns_current", "return_line_id")


# History replays ------------------------------------------------------------------


def watchlist_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """The watchlist for every day of December 2024."""
    return history.watchlist_backfill(
        _sales(spark, source_dir), _catalog(spark, source_dir), _dt.date(2024, 12, 1), _dt.date(2024, 12, 31), PARAMS
    )


def forecast_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The forecast at 12 weekly dates from 2024-10-01, against the orders that followed."""
    return history.forecast_backtest(_sales(spark, source_dir), _catalog(spark, source_dir), _dt.date(2024, 10, 1), 12, PARAMS)


# Scheduled refreshes ----------------------------------------------------------------


def daily_report_refresh(spark: SparkSession, source_dir: str, params: Params = PARAMS) -> DataFrame:
    """The scheduled run for the as-of day of ``params``: conformed tables (written once per
    snapshot), the four reports of the day and their CSV exports."""
    out_root = dataset_dir(spark, source_dir, "daily")
    return refresh.daily_report_refresh(
        spark, _sales(spark, source_dir), _returns(spark, source_dir), _catalog(spark, source_dir), out_root, params
    )


# Cutoff of the master table's previous refresh, on ingestion time.
PREVIOUS_REFRESH_CUTOFF = _dt.datetime(2024, 12, 24)


def incremental_master_refresh(spark: SparkSession, source_dir: str, params: Params = PARAMS) -> DataFrame:
    """Refresh the stored master from the rows that arrived since its last cutoff.

    The first run totals the older rows as it parses them: it needs few of their columns and doesn't store them.
    """
    state_root = dataset_dir(spark, source_dir, "tables", "master_incremental")
    exports = read_exports(spark, source_dir)
    return refresh.incremental_master_refresh(
        spark,
        state_root,
        exports,
        lambda: (conform_ops.conform_orders(exports.orders), conform_ops.conform_returns(exports.returns)),
        _catalog(spark, source_dir),
        params,
        PREVIOUS_REFRESH_CUTOFF,
    )


# Models ---------------------------------------------------------------------------

# Lines ordered before this day train the return model; it scores the next two months.
PROPENSITY_SPLIT_DAY = _dt.date(2024, 10, 1)
PROPENSITY_SCORE_END = _dt.date(2024, 11, 30)


def return_propensity_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return probability of each order line of Oct-Nov 2024, learned from earlier lines."""
    lines = upsert.latest_per_key(_sales(spark, source_dir), "order_line_id")
    return models.return_propensity(
        lines,
        read_export(spark, source_dir, RETURN_EXPORT),
        _catalog(spark, source_dir),
        PROPENSITY_SPLIT_DAY,
        PROPENSITY_SCORE_END,
        model_path=dataset_dir(spark, source_dir, "models", "return_propensity"),
    )


def demand_forecast_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Learned next-event units per style beside the rule-based forecast."""
    sales = _sales(spark, source_dir)
    rule_forecast = forecast.forecast_from_base(_recent_base(spark, source_dir), PARAMS)
    return models.demand_forecast(sales, _catalog(spark, source_dir), rule_forecast, PARAMS)


# Shared rules as reports ----------------------------------------------------------


def parse_date_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct raw date text of the three exports, parsed."""
    return vocabulary.parse_date_text(
        [
            read_export(spark, source_dir, ORDER_EXPORT).select("created_on"),
            read_export(spark, source_dir, RETURN_EXPORT).select("return_registered_on"),
            read_export(spark, source_dir, CATALOG_EXPORT).select("first_updated"),
        ]
    )


def style_key_normalize(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct raw style id spelling of the three exports with its key."""
    return vocabulary.style_key_normalize(
        [read_export(spark, source_dir, name).select("style_id") for name in (ORDER_EXPORT, RETURN_EXPORT, CATALOG_EXPORT)]
    )


# Overview headline and building blocks ---------------------------------------------


def headline_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, GMV and return rate of the last 30 days (closed window), and active styles."""
    report = master.master_from_base(_base(spark, source_dir))
    return overview.headline_kpis(_sales(spark, source_dir), _returns(spark, source_dir), report, PARAMS.as_of, PARAMS.kpi_window_days)


def style_universe(spark: SparkSession, source_dir: str) -> DataFrame:
    """The style ids and keys the per-style reports cover."""
    return activity.style_universe(_catalog(spark, source_dir), _sales(spark, source_dir))


def style_sales_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lifetime orders, GMV and first and last order per style key."""
    act = activity.sales_activity(_sales(spark, source_dir), PARAMS)
    return act.select("style_key", "orders", F.col("gmv").cast("double").alias("gmv"), "first_order_ts", "last_order_ts")


def style_return_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lifetime returned units and units per order per style key."""
    return activity.style_return_rate(_sales(spark, source_dir), _returns(spark, source_dir))


def period_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per style key in the watchlist's recent and previous periods."""
    return activity.sales_activity(_sales(spark, source_dir), PARAMS).select("style_key", "orders_recent", "orders_prev")


def period_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Returned units per style key over the returns window: total, RTO and other."""
    act = activity.return_activity(_recent_returns(spark, source_dir, PARAMS), PARAMS)
    return act.where(F.col("split_rows") > 0).select(
        "style_key",
        (F.col("split_rto") + F.col("split_other")).alias("units_returned"),
        F.col("split_rto").alias("rto_units"),
        F.col("split_other").alias("other_units"),
    )


def forecast_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """The forecast formula's unrounded parts per selling style, with the z used."""
    return forecast.forecast_parts_from_base(_recent_base(spark, source_dir), PARAMS)


# Comparisons ----------------------------------------------------------------------


def return_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each month's orders that came back, week by week."""
    return cohorts.return_cohorts(_sales(spark, source_dir), _returns(spark, source_dir))


def size_return_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each size's return rate beside its style's."""
    return cohorts.size_return_rates(_sales(spark, source_dir), _returns(spark, source_dir))


def brand_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, GMV, styles sold and returns per brand and month."""
    return cohorts.brand_months(_sales(spark, source_dir), _returns(spark, source_dir))


def order_discounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order with the list price of its day and the discount on it."""
    return discounts.order_discounts(_sales(spark, source_dir), _catalog(spark, source_dir))


def return_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    """The share of each style's orders expected to come back in the end."""
    return survival.return_survival(_sales(spark, source_dir), _returns(spark, source_dir), PARAMS.as_of)


def demand_breaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The days on which a style's daily orders changed level."""
    return breaks.demand_breaks(_sales(spark, source_dir), PARAMS.as_of)


def style_id_suggestions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog styles that sold but unlisted style ids may stand for."""
    return suggestions.style_id_suggestions(_sales(spark, source_dir), _catalog(spark, source_dir))


def distinct_styles_any_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Styles sold between any two months, from stored daily sketches."""
    days = snapshots.commit(sketches.daily_style_sketches(_sales(spark, source_dir)), dataset_dir(spark, source_dir, "tables", "daily_styles"))
    return sketches.styles_sold_by_period(days)


def cleaned_master_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The master table's figures from repaired order and return lines, beside the raw ones.

    The repaired lines are written, with a list of every value that was changed.
    """
    root = dataset_dir(spark, source_dir, "repaired")
    newest = write_table(repair.newest_order_lines(read_export(spark, source_dir, ORDER_EXPORT)), f"{root}/newest_orders")
    styled = repair.with_styles_of_skus(newest)
    # Written so that the size of this table is known before the lines are joined to it.
    unusual = write_table(repair.unusual_prices(styled), f"{root}/unusual_prices")
    order_lines = write_table(repair.with_usual_prices(styled, unusual), f"{root}/orders")
    newest_returns = repair.newest_return_lines(_returns(spark, source_dir))
    return_lines = write_table(repair.with_styles_of_orders(newest_returns, order_lines), f"{root}/returns")
    write_table(repair.changes(order_lines, return_lines), f"{root}/changes")
    return repair.cleaned_master_table(order_lines, return_lines, _catalog(spark, source_dir), _sales(spark, source_dir), PARAMS)


def _style_reports(spark: SparkSession, root: str, catalog: DataFrame, sales: DataFrame, rets: DataFrame, params: Params) -> DataFrame:
    """The master table with watchlist tag, momentum, undelivered share and required units.

    The four reports are written for their day, from one aggregation of the facts.
    """
    ensure_checkpoint_dir(spark)
    base = master.style_base(sales, rets, catalog, params).checkpoint()
    styles = write_day_partition(master.master_from_base(base), f"{root}/master", params.as_of)
    tags = write_day_partition(watchlist.watchlist_from_base(base, params), f"{root}/watchlist", params.as_of)
    needs = write_day_partition(forecast.forecast_from_base(base, params), f"{root}/forecast", params.as_of)
    split = write_day_partition(returns.returns_split_from_base(base), f"{root}/returns_split", params.as_of)
    return (
        styles.join(tags.select("style_id", "tag", "momentum"), "style_id")
        .join(split.select("style_id", "rto_share"), "style_id", "left")
        .join(needs.select("style_id", "total_required"), "style_id", "left")
    )


def _sold_styles(sales: DataFrame) -> DataFrame:
    """A catalog of the styles sold, for sellers without one."""
    return sales.select(F.col("style_key").alias("style_id"), "style_key").distinct()


def reports_without_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """The per-style reports for a seller without a catalog: every style sold is listed."""
    sales = _sales(spark, source_dir)
    root = dataset_dir(spark, source_dir, "reports_without_catalog")
    return _style_reports(spark, root, _sold_styles(sales), sales, _returns(spark, source_dir), PARAMS).select(
        "style_id", "style_key", "orders", "gmv", "first_order_date", "last_order_date", "units_returned", "return_pct",
        "age_days", "newness_bucket", "status", "risk_flag", "tag", "momentum", "total_required",
    )


#: Settings to compare: the usual ones, a strict view of returns, and a long season with heavy traffic.
SETTINGS = {
    "default": PARAMS,
    "strict": Params(
        as_of=_dt.date(2024, 11, 30), high_return_pct=0.2, new_age_days=30, watch_min_orders=5, report_window_days=14,
        forecast_lookback_days=60, event_days=5, traffic_multiplier=2.0, forecast_return_rate=0.3,
    ),
    "festive": Params(
        as_of=_dt.date(2024, 12, 15), high_return_pct=0.5, new_age_days=90, watch_min_orders=2, report_window_days=30,
        forecast_lookback_days=90, event_days=15, traffic_multiplier=4.5, forecast_return_rate=0.1,
    ),
}


def reports_by_settings(spark: SparkSession, source_dir: str, settings: dict[str, Params] = SETTINGS) -> DataFrame:
    """The style reports under several settings, one below the other."""
    tables = _catalog(spark, source_dir), _sales(spark, source_dir), _returns(spark, source_dir)
    runs = [
        _style_reports(spark, dataset_dir(spark, source_dir, "settings", run), *tables, params).select(
            F.lit(run).alias("run"), F.lit(params.as_of).alias("as_of"), "style_id", "age_days", "return_pct",
            "status", "risk_flag", "tag", "momentum", "total_required",
        )
        for run, params in settings.items()
    ]
    return reduce(DataFrame.unionByName, runs)
