"""The master table: lifetime performance, age, status and risk per catalog style.

Plan: the catalog's distinct spellings, left-joined on ``style_key`` to one
sales aggregate and one returns aggregate. All three inputs are shuffled by
``style_key`` once; the aggregates are already partitioned that way, so both
joins reuse the distribution. Facts whose key is not in the catalog drop out
of the per-style reports (they still count in the overview totals).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stylepulse.functions import rules
from stylepulse.operators.activity import catalog_live, catalog_styles, return_activity, sales_activity
from stylepulse.params import Params

MASTER_COLUMNS = [
    "style_id", "style_key", "first_updated", "age_days", "newness_bucket", "orders", "gmv",
    "first_order_date", "last_order_date", "units_returned", "return_pct", "status", "risk_flag",
]

# Activity columns carried beside the master columns for the reports built on it.
_CARRIED = [
    "orders_recent", "orders_prev", "orders_lookback", "returns_recent", "rto_recent",
    "other_recent", "split_rows", "split_rto", "split_other",
]


def style_base(
    sales: DataFrame,
    returns: DataFrame,
    catalog: DataFrame,
    params: Params,
    use_live_date: bool | None = None,
) -> DataFrame:
    """Master columns plus the window activity of each catalog style.

    ``sales``, ``returns`` and ``catalog`` are conformed tables. With
    ``use_live_date`` the age comes from the earliest catalog live date of the
    key, falling back to the first order.
    """
    return base_from_activity(
        catalog, sales_activity(sales, params), return_activity(returns, params), params, use_live_date
    )


def base_from_activity(
    catalog: DataFrame,
    sales_act: DataFrame,
    return_act: DataFrame,
    params: Params,
    use_live_date: bool | None = None,
) -> DataFrame:
    """``style_base`` from per-key activity aggregates (see ``operators.activity``).

    Activity columns missing from the aggregates count as 0, so a caller that
    only tracks lifetime totals (the incremental master) can use it too.
    """
    live = params.use_live_date if use_live_date is None else use_live_date
    styles = catalog_styles(catalog)
    if live:
        styles = styles.join(catalog_live(catalog), "style_key", "left")
    base = styles.join(sales_act, "style_key", "left").join(return_act, "style_key", "left")
    present = set(base.columns)
    zero = F.lit(0.0)

    def count_col(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0).cast("bigint")) if c in present else F.lit(0).cast("bigint")

    def units_col(c: str) -> Column:
        return F.coalesce(F.col(c), zero) if c in present else zero

    first_updated = F.col("first_order_ts")
    if live:
        first_updated = F.coalesce(F.col("live_first_ts"), first_updated)
    base = base.select(
        "style_id",
        "style_key",
        first_updated.alias("first_updated"),
        count_col("orders").alias("orders"),
        F.coalesce(F.col("gmv").cast("double"), zero).alias("gmv"),
        F.col("first_order_ts").alias("first_order_date"),
        F.col("last_order_ts").alias("last_order_date"),
        units_col("units_returned").alias("units_returned"),
        *[count_col(c).alias(c) for c in ("orders_recent", "orders_prev", "orders_lookback", "split_rows")],
        *[units_col(c).alias(c) for c in ("returns_recent", "rto_recent", "other_recent", "split_rto", "split_other")],
    )
    age = rules.age_days(F.col("first_updated"), F.lit(params.as_of))
    return_pct = rules.safe_ratio(F.col("units_returned"), F.col("orders"))
    base = base.withColumns({"age_days": age, "return_pct": return_pct})
    base = base.withColumns(
        {
            "newness_bucket": rules.newness_bucket(F.col("age_days")),
            "status": rules.style_status(F.col("first_updated"), F.col("age_days"), F.col("orders"), params.zero_sale_age_days),
            "risk_flag": rules.risk_flag(F.col("return_pct"), params.high_return_pct),
        }
    )
    return base.select(*MASTER_COLUMNS, *_CARRIED)


def master_from_base(base: DataFrame) -> DataFrame:
    return base.select(*MASTER_COLUMNS)


def master_table(sales: DataFrame, returns: DataFrame, catalog: DataFrame, params: Params) -> DataFrame:
    """Lifetime orders, GMV, returns, age, newness, status and risk per catalog style."""
    return master_from_base(style_base(sales, returns, catalog, params, use_live_date=False))


def master_table_live_date(sales: DataFrame, returns: DataFrame, catalog: DataFrame, params: Params) -> DataFrame:
    """The master table aged from the catalog live date, so unsold listings show as zero-sale."""
    return master_from_base(style_base(sales, returns, catalog, params, use_live_date=True))


def filter_master(
    master: DataFrame,
    statuses: list[str] | None = None,
    buckets: list[str] | None = None,
    risks: list[str] | None = None,
    search: str = "",
) -> DataFrame:
    """Rows whose status, bucket and risk are among the choices and whose style id
    matches ``search`` as a case-insensitive regular expression. An empty choice
    or search means no filter on that part."""
    cond = F.lit(True)
    if statuses:
        cond = cond & F.col("status").isin(*statuses)
    if buckets:
        cond = cond & F.col("newness_bucket").isin(*buckets)
    if risks:
        cond = cond & F.col("risk_flag").isin(*risks)
    if search:
        cond = cond & F.col("style_id").rlike("(?i)" + search)
    return master.where(cond)


def zero_sale_styles(master_live: DataFrame, zero_sale_age: int) -> DataFrame:
    """Listed styles never sold although live for at least ``zero_sale_age`` days."""
    return master_live.where((F.col("orders") == 0) & (F.col("age_days") >= zero_sale_age)).select(
        "style_id", "style_key", "first_updated", "age_days", "newness_bucket", "status"
    )


def ad_recommendations(master_live: DataFrame, params: Params) -> DataFrame:
    """Advertising action per style: scale, stop, push new, push zero-sale or watch."""
    rec = rules.ad_recommendation(
        F.col("orders"), F.col("return_pct"), F.col("age_days"),
        params.ad_min_orders, params.high_return_pct, params.new_age_days,
    )
    return master_live.select("style_id", "style_key", "orders", "return_pct", "age_days", rec.alias("recommendation"))
