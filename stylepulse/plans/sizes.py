"""Size curves and the split of required units across sizes.

The share of a size is its share of the style's orders over the lookback.
Allocation gives each size ``floor(max(total*share, total*min_share,
min_units))`` units, then hands one extra unit to the sizes ranked best by
``total*share / (base+1)`` (ties by size, descending) while the ranks fit in
the units still missing. The sum may exceed or fall short of the total; the
rule does not force it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stylepulse.params import Params


def size_shares(sales: DataFrame, params: Params) -> DataFrame:
    """Per (style_key, sku): recent orders and their share of the style's orders.

    Orders are counted per (style, size) first; the per-style total is a
    window over those few size rows, not over raw orders.
    """
    start = params.as_of - _dt.timedelta(days=params.size_split_lookback_days)
    counts = (
        sales.where(F.col("order_date").between(F.lit(start), F.lit(params.as_of)) & F.col("sku").isNotNull())
        .groupBy("style_key", "sku")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    total = F.sum("orders").over(Window.partitionBy("style_key"))
    return counts.withColumn("share", F.col("orders") / total)


def size_allocation(forecast: DataFrame, shares: DataFrame, params: Params) -> DataFrame:
    """Units per (style_id, sku) for each forecast style and each of its sizes."""
    total = F.col("total_required")
    paired = forecast.select("style_id", "style_key", "total_required").join(
        shares.select("style_key", "sku", "share"), "style_key"
    )
    base = F.floor(
        F.greatest(
            total * F.col("share"),
            total * F.lit(params.size_split_min_share),
            F.lit(float(params.size_split_min_units)),
        )
    ).cast("bigint")
    with_base = paired.withColumn("__base", base)
    # A style id has one key, so partitioning by (key, id) groups exactly by id
    # while reusing the join's distribution on the key (no extra shuffle).
    per_style = Window.partitionBy("style_key", "style_id")
    ranking = Window.partitionBy("style_key", "style_id").orderBy(
        F.when(F.col("share") > 0, 0).otherwise(1),
        (total * F.col("share") / (F.col("__base") + 1)).desc(),
        F.col("sku").desc(),
    )
    remaining = total - F.sum("__base").over(per_style)
    ranked = with_base.withColumns({"__remaining": remaining, "__rank": F.row_number().over(ranking)})
    extra = (F.col("share") > 0) & (F.col("__rank") <= F.col("__remaining"))
    return ranked.select(
        "style_id",
        "style_key",
        "sku",
        "share",
        "total_required",
        (F.col("__base") + F.when(extra, 1).otherwise(0)).cast("bigint").alias("allocated_units"),
    )
