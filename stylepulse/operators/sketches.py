"""Approximate and heavy-hitter aggregates for overviews at scale."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
#: Size of a stored sketch: 2 to this power registers, for a relative standard deviation of 0.65 %.
SKETCH_LG_K = 14


def approx_distinct_per_day(sales: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct style keys sold per day (the empty key counts).

    Each task builds a HyperLogLog++ sketch per day and the final step merges
    sketches, so memory per group is a few KB however many rows a day has.
    """
    return (
        sales.where(F.col("order_date").isNotNull())
        .groupBy("order_date")
        .agg(F.approx_count_distinct("style_key", rsd).cast("double").alias("styles_sold"))
    )


def heavy_hitters(sales: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Style keys holding at least ``min_share`` of all order rows, with their counts.

    Counting per key is an ordinary partial-then-final aggregate: each task
    emits one partial count per key it saw, so a key with a third of all rows
    costs one row per task in the shuffle. That makes exact counts as cheap
    as a frequency sketch here, and the report is exact (well inside the
    allowed error). The total enters as a scalar subquery.
    """
    counts = sales.groupBy("style_key").agg(F.count(F.lit(1)).alias("approx_orders"))
    total = sales.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("approx_orders") >= total * F.lit(min_share)).select(
        "style_key", F.col("approx_orders").cast("double").alias("approx_orders")
    )


def daily_style_sketches(sales: DataFrame) -> DataFrame:
    """One sketch of the style keys sold (the empty one included) per day with orders.

    Sketches of several days merge into that of all of them, in which a style counts once. Each takes
    some kilobytes at most, so a period is answered from them without reading orders.
    """
    # The sketch leaves out empty strings, so each key gets a first letter.
    key = F.concat(F.lit("k"), "style_key")
    return sales.where(F.col("order_date").isNotNull()).groupBy("order_date").agg(F.hll_sketch_agg(key, SKETCH_LG_K).alias("sketch"))


def styles_sold_between(days: DataFrame, first: _dt.date, last: _dt.date) -> DataFrame:
    """One row: the estimated number of styles sold from ``first`` to ``last``, from daily sketches; 0 without orders."""
    chosen = days.where(F.col("order_date").between(F.lit(first), F.lit(last)))
    return chosen.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.lit(0)).cast("double").alias("styles_sold"))


def styles_sold_by_period(days: DataFrame) -> DataFrame:
    """The estimated number of styles sold in every period from one month with orders to another, from daily sketches.

    Months are few. Each period's sketch is that of the period before with one more month merged in.
    """
    months = days.groupBy(F.trunc("order_date", "month").alias("to_month")).agg(F.hll_union_agg("sketch").alias("sketch"))
    starts = F.collect_list("to_month").over(Window.orderBy("to_month").rowsBetween(Window.unboundedPreceding, 0))
    periods = months.withColumn("starts", starts).withColumn("from_month", F.explode("starts"))
    so_far = Window.partitionBy("from_month").orderBy("to_month").rowsBetween(Window.unboundedPreceding, 0)
    merged = periods.withColumn("merged", F.hll_union_agg("sketch").over(so_far))
    return merged.select("from_month", "to_month", F.hll_sketch_estimate("merged").cast("double").alias("styles_sold"))
