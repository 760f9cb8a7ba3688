"""What share of a style's orders will come back in the end."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Returns later than this many days after the order don't count.
HORIZON_DAYS = 60


def return_survival(sales: DataFrame, returns: DataFrame, as_of: _dt.date, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Per style its order lines, how many came back within ``horizon`` days, and the share expected to.

    Returns of recent orders are still due, so their share so far is too low. The expected share
    is the Kaplan-Meier estimate: on each day after the order, those that come back are set against
    the lines that are still out and have been followed for that long; the shares kept are multiplied.

    A line is one ``order_line_id`` with its earliest order and return dates. Lines are counted by
    style and day before a style's days meet, at most ``horizon`` + 2 of them, in one row.
    """
    day = F.lit(as_of)
    lines = sales.groupBy("order_line_id").agg(
        F.min("order_date").alias("order_date"), F.coalesce(F.min(F.when(F.col("style_key") != "", F.col("style_key"))), F.lit("")).alias("style_key")
    ).where(F.col("order_date") <= day)
    back = returns.where(F.col("order_line_id").isNotNull() & (F.col("return_date") <= day)).groupBy("order_line_id").agg(F.min("return_date").alias("return_date"))
    days = F.least(F.greatest(F.datediff(F.coalesce("return_date", day), "order_date"), F.lit(0)), F.lit(horizon + 1))
    counts = lines.join(back, "order_line_id", "left").groupBy("style_key", days.alias("day")).agg(
        F.count(F.lit(1)).alias("lines"), F.count("return_date").alias("returned")
    )
    styles = counts.groupBy("style_key").agg(
        F.sum("lines").alias("lines"), F.sum(F.when(F.col("day") <= horizon, F.col("returned")).otherwise(0)).alias("returned"),
        F.sort_array(F.collect_list(F.struct("day", "lines", "returned"))).alias("days"),
    )
    # From day to day: how many lines are still out and followed, and the share of all that never came back.
    start = F.struct(F.col("lines").alias("out"), F.lit(1.0).alias("kept"))
    step = lambda so_far, day: F.struct(
        (so_far.out - day.lines).alias("out"), F.when(day.day <= horizon, so_far.kept * (1 - day.returned / so_far.out)).otherwise(so_far.kept).alias("kept")
    )
    share = F.col("returned") / F.col("lines")
    kept = F.aggregate("days", start, step).kept
    return styles.select("style_key", "lines", "returned", share.alias("returned_share"), F.greatest(1 - kept, share).alias("expected_share"))
