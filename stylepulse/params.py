"""Business parameters shared by every report.

One frozen dataclass holds every knob a seller can turn. Jobs take a
``Params`` argument, so two reports built with the same object always agree,
and ``dataclasses.replace(params, ...)`` derives a variant without mutation.
"""

from __future__ import annotations

import dataclasses
import datetime as _dt


@dataclasses.dataclass(frozen=True)
class Params:
    """Thresholds, windows and forecast knobs, with the defaults sellers start from."""

    as_of: _dt.date = _dt.date(2024, 12, 31)
    # Status and risk.
    zero_sale_age_days: int = 14
    high_return_pct: float = 0.35
    new_age_days: int = 60
    # Watchlist.
    watch_min_orders: int = 3
    report_window_days: int = 7
    # Returns split and reason heatmap.
    return_window_days: int = 60
    # Inventory forecast.
    forecast_lookback_days: int = 30
    event_days: int = 10
    traffic_multiplier: float = 3.0
    forecast_return_rate: float = 0.25
    leadtime_days: int = 7
    service_level: float = 0.9
    use_momentum_adjust: bool = True
    # Size allocation.
    size_split_lookback_days: int = 60
    size_split_min_share: float = 0.05
    size_split_min_units: int = 1
    # Advertising rules.
    ad_min_orders: int = 2
    # Overview KPI window.
    kpi_window_days: int = 30
    # Option: age from the catalog live date.
    use_live_date: bool = False

    def with_as_of(self, as_of: _dt.date) -> "Params":
        return dataclasses.replace(self, as_of=as_of)


DEFAULT = Params()

# The status rule treats styles up to this age as new; it is fixed in the
# business rules rather than tied to ``new_age_days``.
STATUS_NEW_AGE_DAYS = 60

# z-score used for safety stock; the service level is only echoed.
SAFETY_Z = 1.28
