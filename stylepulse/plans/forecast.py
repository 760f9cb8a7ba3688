"""Inventory forecast for a sales event, per recently selling catalog style.

In double arithmetic and in this order, with n the style's orders over the
lookback [T-L, T] (L+1 dates) and m its watchlist momentum:

    avg    = n / L
    gross  = avg * event_days * traffic * (1 + clamp(m, -0.3, 0.5))
    net    = gross * (1 - return_rate)
    safety = z * sqrt(gross)
    total  = ceil(net + safety)

The operation order matters: a last-bit difference can move the ceiling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stylepulse.functions import rules
from stylepulse.params import SAFETY_Z, Params

FORECAST_COLUMNS = [
    "style_id", "style_key", "avg_daily_sales", "gross_forecast", "net_forecast", "safety_stock",
    "total_required", "lead_time_days", "service_level",
]

MOMENTUM_FLOOR, MOMENTUM_CAP = -0.3, 0.5


def forecast_components(avg: Column, mom: Column, params: Params) -> dict[str, Column]:
    """Unrounded gross, net, safety and total for daily rates ``avg``."""
    m = F.coalesce(mom, F.lit(0.0)) if params.use_momentum_adjust else F.lit(0.0)
    clamped = F.least(F.greatest(m, F.lit(MOMENTUM_FLOOR)), F.lit(MOMENTUM_CAP))
    gross = avg * F.lit(float(params.event_days)) * F.lit(float(params.traffic_multiplier)) * (F.lit(1.0) + clamped)
    net = gross * F.lit(1.0 - params.forecast_return_rate)
    safety = F.lit(SAFETY_Z) * F.sqrt(F.greatest(gross, F.lit(0.0)))
    total = F.ceil(net + safety).cast("bigint")
    return {"gross": gross, "net": net, "safety": safety, "total": total}


def service_level_label(level: float) -> str:
    return f"{level:.0%}"


def forecast_from_base(base: DataFrame, params: Params) -> DataFrame:
    """``base`` is ``stylepulse.plans.master.style_base`` for the same as-of day."""
    selling = base.where(F.col("orders_lookback") > 0)
    avg = F.col("orders_lookback").cast("double") / F.lit(float(params.forecast_lookback_days))
    mom = rules.momentum(F.col("orders_recent"), F.col("orders_prev"))
    parts = forecast_components(avg, mom, params)
    return selling.select(
        "style_id",
        "style_key",
        rules.round_half_even(avg, 2).alias("avg_daily_sales"),
        rules.round_half_even(parts["gross"], 0).alias("gross_forecast"),
        rules.round_half_even(parts["net"], 0).alias("net_forecast"),
        rules.round_half_even(parts["safety"], 0).alias("safety_stock"),
        parts["total"].alias("total_required"),
        F.lit(params.leadtime_days).cast("bigint").alias("lead_time_days"),
        F.lit(service_level_label(params.service_level)).alias("service_level"),
    )


def forecast_parts_from_base(base: DataFrame, params: Params) -> DataFrame:
    """The unrounded daily rate, gross, net, safety stock and total per selling style."""
    selling = base.where(F.col("orders_lookback") > 0)
    avg = F.col("orders_lookback").cast("double") / F.lit(float(params.forecast_lookback_days))
    mom = rules.momentum(F.col("orders_recent"), F.col("orders_prev"))
    parts = forecast_components(avg, mom, params)
    return selling.select(
        "style_id",
        "style_key",
        avg.alias("avg_daily_sales"),
        mom.alias("momentum"),
        parts["gross"].alias("gross"),
        parts["net"].alias("net"),
        parts["safety"].alias("safety_stock"),
        parts["total"].alias("total_required"),
        F.lit(SAFETY_Z).alias("z"),
    )
