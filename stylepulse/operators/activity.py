"""Per-style activity: one aggregate per fact table feeds every style report.

All windowed counts the reports need (lifetime, the watchlist's recent and
previous periods, the forecast lookback, the returns window) are conditional
aggregates of a single ``groupBy("style_key")``. Spark runs it as a partial
aggregate before the shuffle and a final one after, so a style holding a large
share of all rows costs one partial row per input partition, not a hot task.
Catalyst drops the conditional columns a report does not select.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stylepulse.params import Params


def day(d: _dt.date, offset: int = 0) -> Column:
    return F.lit(d + _dt.timedelta(days=offset))


def in_days(date_col: Column, start: _dt.date, end: _dt.date) -> Column:
    """date within [start, end], both ends included; null dates never match."""
    return date_col.between(F.lit(start), F.lit(end))


def watch_periods(as_of: _dt.date, window: int) -> tuple[tuple[_dt.date, _dt.date], tuple[_dt.date, _dt.date]]:
    """Recent period [T-W, T] (W+1 dates) and previous period [T-2W, T-W-1]."""
    t = as_of
    recent = (t - _dt.timedelta(days=window), t)
    prev = (t - _dt.timedelta(days=2 * window), t - _dt.timedelta(days=window + 1))
    return recent, prev


def sales_activity(sales: DataFrame, params: Params) -> DataFrame:
    """Per style key: lifetime orders, GMV, first and last order, and window counts."""
    t = params.as_of
    recent, prev = watch_periods(t, params.report_window_days)
    lookback = (t - _dt.timedelta(days=params.forecast_lookback_days), t)
    d = F.col("order_date")
    return sales.groupBy("style_key").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("net_gmv").alias("gmv"),
        F.min("order_ts").alias("first_order_ts"),
        F.max("order_ts").alias("last_order_ts"),
        F.count_if(in_days(d, *recent)).alias("orders_recent"),
        F.count_if(in_days(d, *prev)).alias("orders_prev"),
        F.count_if(in_days(d, *lookback)).alias("orders_lookback"),
    )


def return_activity(returns: DataFrame, params: Params) -> DataFrame:
    """Per style key: lifetime units, recent units by type and the returns-window split."""
    t = params.as_of
    recent, _ = watch_periods(t, params.report_window_days)
    split = (t - _dt.timedelta(days=params.return_window_days), t)
    d = F.col("return_date")
    units = F.col("units_returned")
    rto = F.col("is_rto")

    def units_if(cond: Column) -> Column:
        return F.sum(F.when(cond, units).otherwise(F.lit(0.0)))

    in_recent = in_days(d, *recent)
    in_split = in_days(d, *split)
    return returns.groupBy("style_key").agg(
        F.sum(units).alias("units_returned"),
        units_if(in_recent).alias("returns_recent"),
        units_if(in_recent & rto).alias("rto_recent"),
        units_if(in_recent & ~rto).alias("other_recent"),
        F.count_if(in_split).alias("split_rows"),
        units_if(in_split & rto).alias("split_rto"),
        units_if(in_split & ~rto).alias("split_other"),
    )


def catalog_styles(catalog: DataFrame) -> DataFrame:
    """The style universe: each distinct catalog spelling with its key.

    Spellings that share a key each stay, so every catalog id gets its own
    report row. ``catalog`` is the conformed catalog (null ids already gone).
    Spellings are collected per key, first within each task, so repeated rows
    don't travel and the joins to the per-key aggregates reuse the shuffle.
    """
    spellings = catalog.groupBy("style_key").agg(F.collect_set("style_id").alias("style_ids"))
    return spellings.select(F.explode("style_ids").alias("style_id"), "style_key")


def catalog_live(catalog: DataFrame) -> DataFrame:
    """Earliest live timestamp per style key, over every spelling of the key."""
    return catalog.groupBy("style_key").agg(F.min("live_ts").alias("live_first_ts"))


def style_universe(catalog: DataFrame, sales: DataFrame) -> DataFrame:
    """The styles reports are built for: the catalog's spellings, or, only when
    the catalog has no rows, the distinct sales keys (id = key)."""
    if catalog.isEmpty():
        return sales.select(F.col("style_key").alias("style_id"), "style_key").distinct()
    return catalog_styles(catalog)


def style_return_rate(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Lifetime units returned per style key and units per order (0 without orders).

    Keys with returns but no sales appear too, with rate 0; the rate may
    exceed 1 when a unit comes back more than once.
    """
    orders = sales.groupBy("style_key").agg(F.count(F.lit(1)).alias("orders"))
    units = returns.groupBy("style_key").agg(F.sum("units_returned").alias("units_returned"))
    both = orders.join(units, "style_key", "full")
    n = F.coalesce(F.col("orders"), F.lit(0).cast("bigint"))
    u = F.coalesce(F.col("units_returned"), F.lit(0.0))
    return both.select(
        "style_key",
        n.alias("orders"),
        u.alias("units_returned"),
        F.when(n > 0, u / n).otherwise(F.lit(0.0)).alias("return_pct"),
    )
