"""Momentum watchlist: this week's demand against last week's, per catalog style.

Built from the same per-style base as the master table, so it has one row per
master row, idle styles included. The recent period is [T-W, T] (W+1 dates)
and the previous one [T-2W, T-W-1], with W = ``report_window_days``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stylepulse.functions import rules
from stylepulse.params import Params

WATCHLIST_COLUMNS = [
    "style_id", "style_key", "tag", "orders_recent", "orders_prev", "returns_recent", "return_pct",
    "momentum", "is_new", "note", "rto_qty", "return_qty",
]


def watchlist_from_base(base: DataFrame, params: Params) -> DataFrame:
    """``base`` is ``stylepulse.plans.master.style_base`` for the same as-of day."""
    recent, prev = F.col("orders_recent"), F.col("orders_prev")
    mom = rules.momentum(recent, prev)
    tag = rules.watchlist_tag(F.col("age_days"), recent, prev, F.col("momentum"), params.new_age_days, params.watch_min_orders)
    out = base.select(
        "style_id",
        "style_key",
        "age_days",
        "orders_recent",
        "orders_prev",
        "returns_recent",
        rules.safe_ratio(F.col("returns_recent"), recent).alias("return_pct"),
        mom.alias("momentum"),
        F.col("rto_recent").alias("rto_qty"),
        F.col("other_recent").alias("return_qty"),
    ).withColumn("tag", tag)
    out = out.withColumns(
        {
            "is_new": F.when(F.col("tag") == rules.TAG_NEW, F.lit("YES")).otherwise(F.lit("")),
            "note": rules.watchlist_note(F.col("tag"), F.col("return_pct"), params.new_age_days, params.high_return_pct),
        }
    )
    return out.select(*WATCHLIST_COLUMNS)


def filter_watchlist(watchlist: DataFrame, tags: list[str] | None = None, search: str = "") -> DataFrame:
    """Rows with a chosen tag whose style id matches ``search`` (regex, any case).
    An empty tag list or search means no filter on that part."""
    cond = F.lit(True)
    if tags:
        cond = cond & F.col("tag").isin(*tags)
    if search:
        cond = cond & F.col("style_id").rlike("(?i)" + search)
    return watchlist.where(cond)
