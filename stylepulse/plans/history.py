"""Reports replayed over many as-of days in one plan.

Rather than rebuilding a report once per day, sales are first counted per
(style, day). Each daily count is then sent to exactly the as-of days whose
windows contain it: ``explode(sequence(...))`` over a range bounded by the
window lengths, so the fan-out per daily row is a small constant. One
aggregate per (style, as-of day) then yields every run's window counts at
once. Catalog styles are paired with the run days by exploding the list of
days per style (no join without keys).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stylepulse.functions import rules
from stylepulse.operators.activity import catalog_styles
from stylepulse.params import Params
from stylepulse.plans.forecast import forecast_components


def daily_style_orders(sales: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """Order rows per (style_key, order_date) for dates in [start, end]."""
    return (
        sales.groupBy("style_key", "order_date")
        .agg(F.count(F.lit(1)).alias("orders"))
        .where(F.col("order_date").between(F.lit(start), F.lit(end)))
    )


def _days(start: _dt.date, end: _dt.date) -> Column:
    return F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))


def watchlist_backfill(sales: DataFrame, catalog: DataFrame, start: _dt.date, end: _dt.date, params: Params) -> DataFrame:
    """The watchlist's tag, window counts and momentum for every as-of day in [start, end].

    Age uses the style's lifetime first order (any date), as the master table
    built on each day does.
    """
    w = params.report_window_days
    daily = daily_style_orders(sales, start - _dt.timedelta(days=2 * w), end)
    # A sale on day x is recent for as-of days x..x+W and previous for x+W+1..x+2W.
    first = F.greatest(F.col("order_date"), F.lit(start))
    last = F.least(F.date_add("order_date", 2 * w), F.lit(end))
    spread = daily.where(first <= last).select(
        "style_key", "orders", "order_date", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 DAY"))).alias("as_of")
    )
    lag = F.datediff("as_of", "order_date")
    counts = spread.groupBy("style_key", "as_of").agg(
        F.sum(F.when(lag <= w, F.col("orders")).otherwise(0)).alias("orders_recent"),
        F.sum(F.when(lag > w, F.col("orders")).otherwise(0)).alias("orders_prev"),
    )
    first_order = sales.groupBy("style_key").agg(F.min("order_ts").alias("first_order_ts"))
    runs = catalog_styles(catalog).join(first_order, "style_key", "left").select(
        "style_id", "style_key", "first_order_ts", F.explode(_days(start, end)).alias("as_of")
    )
    joined = runs.join(counts, ["style_key", "as_of"], "left")
    recent = F.coalesce("orders_recent", F.lit(0)).cast("bigint")
    prev = F.coalesce("orders_prev", F.lit(0)).cast("bigint")
    out = joined.select(
        "as_of",
        "style_id",
        rules.age_days(F.col("first_order_ts"), F.col("as_of")).alias("age_days"),
        recent.alias("orders_recent"),
        prev.alias("orders_prev"),
        rules.momentum(recent, prev).alias("momentum"),
    )
    tag = rules.watchlist_tag(
        F.col("age_days"), F.col("orders_recent"), F.col("orders_prev"), F.col("momentum"),
        params.new_age_days, params.watch_min_orders,
    )
    return out.select("as_of", "style_id", tag.alias("tag"), "orders_recent", "orders_prev", "momentum")


def windowed_counts(
    sales: DataFrame, first: _dt.date, runs: int, step_days: int, windows: dict[str, tuple[int, int]]
) -> DataFrame:
    """Orders per (style_key, as_of) in lag windows, for run days ``first + step*k``.

    ``windows`` maps an output column to an inclusive range of lags, a lag
    being ``as_of - order_date`` in days (negative lags look ahead). A daily
    count on day x reaches run k when ``first + step*k - x`` lies within the
    union of the windows, so it is exploded over that bounded range of k.
    All days of a style meet in one task before that (they are no more than the calendar has), so
    that a task holds the counts of its own styles only and the exploded rows aren't shuffled.
    """
    lag_lo = min(lo for lo, _ in windows.values())
    lag_hi = max(hi for _, hi in windows.values())
    last_run = first + _dt.timedelta(days=step_days * (runs - 1))
    daily = daily_style_orders(sales, first - _dt.timedelta(days=lag_hi), last_run - _dt.timedelta(days=lag_lo))
    daily = daily.repartition("style_key")
    offset = F.datediff("order_date", F.lit(first))
    k_lo = F.greatest(F.ceil((offset + lag_lo) / step_days), F.lit(0)).cast("int")
    k_hi = F.least(F.floor((offset + lag_hi) / step_days), F.lit(runs - 1)).cast("int")
    spread = daily.where(k_lo <= k_hi).select(
        "style_key", "orders", "order_date", F.explode(F.sequence(k_lo, k_hi)).alias("__k")
    ).withColumn("as_of", F.date_add(F.lit(first), F.col("__k") * step_days))
    lag = F.datediff("as_of", "order_date")
    return spread.groupBy("style_key", "as_of").agg(
        *[F.sum(F.when(lag.between(lo, hi), F.col("orders")).otherwise(0)).cast("bigint").alias(name)
          for name, (lo, hi) in windows.items()]
    )


def forecast_backtest(
    sales: DataFrame, catalog: DataFrame, first: _dt.date, runs: int, params: Params, step_days: int = 7
) -> DataFrame:
    """The forecast replayed every ``step_days`` from ``first``, against actual orders.

    For run day d: n = orders in [d-L, d], the watchlist's recent [d-W, d] and
    previous [d-2W, d-W-1] counts for momentum, and actual orders in
    [d+1, d+E] (the event days after d).
    """
    lookback, w, event = params.forecast_lookback_days, params.report_window_days, params.event_days
    counts = windowed_counts(
        sales, first, runs, step_days,
        {"n": (0, lookback), "recent": (0, w), "prev": (w + 1, 2 * w), "actual_orders": (-event, -1)},
    )
    selling = counts.where(F.col("n") > 0)
    avg = F.col("n").cast("double") / F.lit(float(lookback))
    parts = forecast_components(avg, rules.momentum(F.col("recent"), F.col("prev")), params)
    forecasts = catalog_styles(catalog).join(selling, "style_key").select(
        "as_of",
        "style_id",
        rules.round_half_even(parts["net"], 0).alias("net_forecast"),
        parts["total"].alias("total_required"),
        "actual_orders",
    )
    return forecasts.withColumn("abs_error", F.abs(F.col("actual_orders").cast("double") - F.col("net_forecast")))
