"""Days on which a style's daily demand changes level."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAYS = 180
#: Both sides of a break last at least this long.
SHORTEST = 7
#: How much better two levels must explain the orders than one, as a log likelihood of counts.
LEAST_GAIN = 10.0
_TIE = 1e-9


def _fit(orders: np.ndarray, days: np.ndarray) -> np.ndarray:
    """Log likelihood of counts at their mean level, without what all levels share."""
    return orders * np.log(np.where(orders > 0, orders, 1) / days)


def level_changes(daily: np.ndarray, shortest: int = SHORTEST, least_gain: float = LEAST_GAIN) -> list[int]:
    """The days (from 0) on which a new level starts: stretches are split at their best day as long as that gains enough."""
    totals = np.concatenate([[0], np.cumsum(daily)]).astype(float)
    found: list[int] = []
    stretches = [(0, len(daily))]
    while stretches:
        start, end = stretches.pop()
        days = np.arange(start + shortest, end - shortest + 1)
        if not len(days):
            continue
        before, after = totals[days] - totals[start], totals[end] - totals[days]
        gains = _fit(before, days - start) + _fit(after, end - days) - _fit(before + after, np.float64(end - start))
        if gains.max() >= least_gain:
            split = int(days[np.argmax(gains >= gains.max() - _TIE)])
            found.append(split)
            stretches += [(start, split), (split, end)]
    return sorted(found)


def _breaks(frames: Iterator[pd.DataFrame], first: _dt.date, days: int) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for style_key, sold in zip(frame["style_key"], frame["sold"]):
            daily = np.zeros(days, dtype=np.int64)
            for day in sold:
                daily[day["day"]] = day["orders"]
            splits = [0, *level_changes(daily), days]
            rates = [float(daily[start:end].mean()) for start, end in zip(splits, splits[1:])]
            rows += [(style_key, first + _dt.timedelta(days=split), *pair) for split, pair in zip(splits[1:], zip(rates, rates[1:]))]
        yield pd.DataFrame(rows, columns=["style_key", "break_date", "rate_before", "rate_after"])


def demand_breaks(sales: DataFrame, as_of: _dt.date, days: int = DAYS) -> DataFrame:
    """The breaks in each style's daily orders over the last ``days``, with the mean daily orders on either side.

    Orders are counted by style and day first. One row per style with its at most ``days`` counts
    then goes to the search, which is spread over the cluster by style.
    """
    first = as_of - _dt.timedelta(days=days - 1)
    daily = sales.where(F.col("order_date").between(F.lit(first), F.lit(as_of))).groupBy("style_key", F.datediff("order_date", F.lit(first)).alias("day")).agg(
        F.count(F.lit(1)).alias("orders")
    )
    styles = daily.groupBy("style_key").agg(F.collect_list(F.struct("day", "orders")).alias("sold"), F.sum("orders").alias("orders"))
    # One level explains fewer orders well enough: at best, all of them fall on the fewest days allowed.
    enough = F.col("orders") * F.log(F.lit(days / SHORTEST)) >= LEAST_GAIN
    return styles.where(enough).mapInPandas(
        partial(_breaks, first=first, days=days), "style_key string, break_date date, rate_before double, rate_after double"
    )
