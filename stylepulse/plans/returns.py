"""Returns analysis: RTO against customer returns, reasons and totals.

RTO (return to origin) is a parcel that never reached the buyer; the other
returns came back from a buyer. The split is per catalog style over the
returns window [T-N, T]; reason reports read every return row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stylepulse.params import Params

SPLIT_COLUMNS = ["style_id", "style_key", "rto_qty", "return_qty", "total_returns", "rto_share", "return_share"]


def returns_split_from_base(base: DataFrame) -> DataFrame:
    """Catalog styles with returns in the window whose units do not sum to 0.

    Quantities are truncated toward zero; shares use the untruncated sums and
    divide by total returns, so they add up to 1.
    """
    rto, other = F.col("split_rto"), F.col("split_other")
    total = rto + other
    return base.where((F.col("split_rows") > 0) & (total != 0)).select(
        "style_id",
        "style_key",
        rto.cast("bigint").alias("rto_qty"),
        other.cast("bigint").alias("return_qty"),
        total.cast("bigint").alias("total_returns"),
        (rto / total).alias("rto_share"),
        (other / total).alias("return_share"),
    )


def returns_summary(returns: DataFrame) -> DataFrame:
    """All-time returned units: total, RTO and other (one row; sums of nothing are 0)."""
    units = F.col("units_returned")
    return returns.agg(
        F.coalesce(F.sum(units), F.lit(0.0)).alias("total_units"),
        F.coalesce(F.sum(F.when(F.col("is_rto"), units)), F.lit(0.0)).alias("rto_units"),
        F.coalesce(F.sum(F.when(~F.col("is_rto"), units)), F.lit(0.0)).alias("other_units"),
    )


def return_reason_heatmap(returns: DataFrame, params: Params) -> DataFrame:
    """Long form of the style-by-reason heatmap: units per (style_key, reason).

    Rows dated on or after T-N count, future ones included; reasons compare
    exactly as written and null reasons drop out.
    """
    since = params.as_of - _dt.timedelta(days=params.return_window_days)
    return (
        returns.where((F.col("return_date") >= F.lit(since)) & F.col("reason").isNotNull())
        .groupBy("style_key", "reason")
        .agg(F.sum("units_returned").alias("units"))
    )


def pivot_reasons(heatmap: DataFrame) -> list[str]:
    """The distinct reasons of a heatmap, sorted. They become columns, whose names a plan must know."""
    return [row["reason"] for row in heatmap.select("reason").distinct().orderBy("reason").toLocalIterator()]


def reason_column_names(reasons: list[str]) -> list[str]:
    """Column names for reasons: the text itself, with ``_<n>`` appended when it
    collides (ignoring case, as Spark resolves names) with an earlier one."""
    seen: dict[str, int] = {"style_key": 1}
    names = []
    for reason in reasons:
        key = reason.lower()
        if key in seen:
            seen[key] += 1
            name = f"{reason}_{seen[key]}"
            seen[name.lower()] = 1
        else:
            seen[key] = 1
            name = reason
        names.append(name)
    return names


def return_reason_pivot(heatmap: DataFrame, reasons: list[str]) -> DataFrame:
    """The heatmap as a wide table: one row per style key, one column per reason
    in ``reasons`` (units returned), 0 where the style has none of that reason.

    Spark's pivot keeps one array buffer per group indexed by reason; the
    columns are then renamed by position, which also separates reasons that
    differ only in case.
    """
    names = reason_column_names(reasons)
    wide = heatmap.groupBy("style_key").pivot("reason", reasons).agg(F.sum("units")).toDF("style_key", *names)
    return wide.select("style_key", *[F.coalesce(F.col(f"`{n}`"), F.lit(0.0)).alias(n) for n in names])


def top_return_reasons(returns: DataFrame, k: int = 10) -> DataFrame:
    """The k reasons with most return rows (not units), all time; ties by reason."""
    from stylepulse.operators.ranking import top_k

    counts = returns.where(F.col("reason").isNotNull()).groupBy("reason").agg(F.count(F.lit(1)).alias("returns"))
    return top_k(counts, [F.col("returns").desc(), F.col("reason").asc()], k).select("rank", "reason", "returns")
