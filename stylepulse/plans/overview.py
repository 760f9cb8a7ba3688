"""Overview figures: trailing windows, reporting periods, KPIs, facets, labels.

Every figure is an aggregate over the conformed facts or a projection of a
style report. Global totals are one-row aggregates (partial per task, merged
once); where one total divides another table, it enters as a scalar
subquery rather than a join.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stylepulse.functions import rules
from stylepulse.operators.ranking import top_k


def trailing_window(sales: DataFrame, as_of: _dt.date, days: int) -> DataFrame:
    """Sales facts dated in [T-N, T], both ends included (N+1 dates)."""
    start = as_of - _dt.timedelta(days=days)
    return sales.where(F.col("order_date").between(F.lit(start), F.lit(as_of))).select(
        "order_line_id", "order_date", "style_key", "sku", "net_gmv"
    )


def last_days(as_of: _dt.date, days: int) -> tuple[_dt.date, _dt.date]:
    """The period of ``days`` dates that ends on ``as_of``."""
    return as_of - _dt.timedelta(days=days - 1), as_of


def full_months(as_of: _dt.date, months: int = 1) -> tuple[_dt.date, _dt.date]:
    """Whole calendar months before ``as_of``, from the one that holds the day 30 days per month before their end.

    The month just ended isn't reported on the first day of the next, when its orders are still coming in.
    """
    yesterday = as_of - _dt.timedelta(days=1)
    end = yesterday.replace(day=1) - _dt.timedelta(days=1)
    return (end - _dt.timedelta(days=30 * months)).replace(day=1), end


def between(one: _dt.date, other: _dt.date) -> tuple[_dt.date, _dt.date]:
    """The period bounded by two dates, in either order."""
    return min(one, other), max(one, other)


def report_window(sales: DataFrame, periods: list[tuple[str, _dt.date, _dt.date]]) -> DataFrame:
    """Orders and GMV per named period, all periods in one scan of the facts."""
    d = F.col("order_date")
    aggs = []
    for i, (_, start, end) in enumerate(periods):
        hit = d.between(F.lit(start), F.lit(end))
        aggs.append(F.count_if(hit).alias(f"o{i}"))
        aggs.append(F.coalesce(F.sum(F.when(hit, F.col("net_gmv"))).cast("double"), F.lit(0.0)).alias(f"g{i}"))
    totals = sales.agg(*aggs)
    rows = [
        F.struct(
            F.lit(mode).alias("mode"),
            F.lit(start).alias("start_date"),
            F.lit(end).alias("end_date"),
            F.col(f"o{i}").alias("orders"),
            F.col(f"g{i}").alias("gmv"),
        )
        for i, (mode, start, end) in enumerate(periods)
    ]
    return totals.select(F.inline(F.array(*rows)))


def daily_orders(sales: DataFrame, as_of: _dt.date, days: int) -> DataFrame:
    """Orders per day on or after T-N (no upper bound); days without orders are absent."""
    since = as_of - _dt.timedelta(days=days)
    return (
        sales.where(F.col("order_date") >= F.lit(since))
        .groupBy("order_date")
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def status_distribution(master: DataFrame) -> DataFrame:
    return master.groupBy("status").agg(F.count(F.lit(1)).alias("styles"))


def window_kpis(sales: DataFrame, returns: DataFrame, as_of: _dt.date, days: int) -> DataFrame:
    """Sales and return totals for dates on or after T-N, future-dated rows included."""
    since = as_of - _dt.timedelta(days=days)
    s = sales.where(F.col("order_date") >= F.lit(since)).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.coalesce(F.sum("net_gmv").cast("double"), F.lit(0.0)).alias("total_gmv"),
    )
    units = F.col("units_returned")
    r = returns.where(F.col("return_date") >= F.lit(since)).agg(
        F.coalesce(F.sum(units), F.lit(0.0)).alias("total_returns"),
        F.coalesce(F.sum(F.when(F.col("is_rto"), units)), F.lit(0.0)).alias("rto_qty"),
        F.coalesce(F.sum(F.when(~F.col("is_rto"), units)), F.lit(0.0)).alias("return_qty"),
    )
    total_returns = r.select("total_returns").scalar()
    rto_qty = r.select("rto_qty").scalar()
    return_qty = r.select("return_qty").scalar()
    return s.select(
        "total_orders",
        "total_gmv",
        total_returns.alias("total_returns"),
        rules.safe_ratio(total_returns, F.col("total_orders")).alias("return_pct"),
        rto_qty.alias("rto_qty"),
        return_qty.alias("return_qty"),
        rules.safe_ratio(rto_qty, total_returns).alias("rto_pct"),
        F.lit(days).cast("bigint").alias("window_days"),
        F.lit(f"{since.isoformat()} to {as_of.isoformat()}").alias("date_range"),
    )


def filter_facets(master: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Distinct (facet, value) pairs present: statuses, newness buckets, tags."""
    from_master = master.select(
        F.inline(
            F.array(
                F.struct(F.lit("status").alias("facet"), F.col("status").alias("value")),
                F.struct(F.lit("newness_bucket").alias("facet"), F.col("newness_bucket").alias("value")),
            )
        )
    )
    from_watch = watchlist.select(F.lit("tag").alias("facet"), F.col("tag").alias("value"))
    return from_master.unionByName(from_watch).distinct()


def top_styles(master: DataFrame, k: int = 10) -> DataFrame:
    ranked = top_k(master, [F.col("orders").desc(), F.col("style_id").asc()], k)
    return ranked.select("rank", "style_id", "orders", "gmv", "return_pct", "status", "risk_flag")


def top_rto_share(split: DataFrame, k: int = 10) -> DataFrame:
    ranked = top_k(split, [F.col("rto_share").desc(), F.col("style_id").asc()], k)
    return ranked.select("rank", "style_id", "rto_qty", "total_returns", "rto_share")


def top_return_share(split: DataFrame, k: int = 10) -> DataFrame:
    ranked = top_k(split, [F.col("return_share").desc(), F.col("style_id").asc()], k)
    return ranked.select("rank", "style_id", "return_qty", "total_returns", "return_share")


def top_forecast(forecast: DataFrame, k: int = 10) -> DataFrame:
    ranked = top_k(forecast, [F.col("total_required").desc(), F.col("style_id").asc()], k)
    return ranked.select("rank", "style_id", "avg_daily_sales", "total_required")


def high_return_styles(master: DataFrame, threshold: float) -> DataFrame:
    """Styles at or above the return-rate threshold, ranked by rate then style id."""
    from stylepulse.operators.ranking import rank_all

    hits = master.where(F.col("return_pct") >= threshold).select(
        "style_id", "orders", "units_returned", "return_pct", "status"
    )
    ranked = rank_all(hits, [F.col("return_pct").desc(), F.col("style_id").asc()])
    return ranked.select("rank", "style_id", "orders", "units_returned", "return_pct", "status")


def table_row_counts(sales: DataFrame, returns: DataFrame, master: DataFrame) -> DataFrame:
    def count_as(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")

    return count_as(sales, "sales").unionByName(count_as(returns, "returns")).unionByName(count_as(master, "master"))


def table_preview(sales: DataFrame, n: int = 10) -> DataFrame:
    """A repeatable preview: the first n sales rows by order line, then arrival."""
    return (
        sales.orderBy(F.col("order_line_id").asc(), F.col("ingested_at").asc())
        .limit(n)
        .select("order_line_id", "order_ts", "style_id", "style_key", "sku", "net_gmv", "ingested_at")
    )


def gmv_labels(master: DataFrame) -> DataFrame:
    return master.select("style_id", "gmv", rules.gmv_label(F.col("gmv")).alias("gmv_label"))


def headline_kpis(sales: DataFrame, returns_df: DataFrame, master: DataFrame, as_of: _dt.date, days: int) -> DataFrame:
    """The overview's headline figures over [T-N, T], both ends included.

    Orders and GMV of the window, returned units of the window per order, the
    number of master styles whose status is Active, and the period label.
    """
    since = as_of - _dt.timedelta(days=days)
    window = (since, as_of)
    s = sales.where(F.col("order_date").between(F.lit(since), F.lit(as_of))).agg(
        F.count(F.lit(1)).alias("total_orders_30d"),
        F.coalesce(F.sum("net_gmv").cast("double"), F.lit(0.0)).alias("total_gmv_30d"),
    )
    returned = (
        returns_df.where(F.col("return_date").between(F.lit(window[0]), F.lit(window[1])))
        .agg(F.coalesce(F.sum("units_returned"), F.lit(0.0)))
        .scalar()
    )
    active = master.where(F.col("status") == rules.STATUS_ACTIVE).agg(F.count(F.lit(1))).scalar()
    return s.select(
        "total_orders_30d",
        "total_gmv_30d",
        rules.safe_ratio(returned, F.col("total_orders_30d")).alias("return_pct_30d"),
        active.cast("bigint").alias("active_styles"),
        F.lit(f"{since.isoformat()} to {as_of.isoformat()}").alias("date_range"),
    )
