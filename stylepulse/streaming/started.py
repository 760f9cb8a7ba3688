"""Styles reported once, as soon as they start selling, while order rows stream in.

The keyed state holds for each style its orders of the last days by order date, and whether it
was reported; styles are dealt to a fixed number of states. Rows are counted by style, arrival and date before they are shuffled, so a style
that holds much of the stream sends few of them. Arrivals of a batch are taken in order, so it
doesn't matter how the stream is cut. Days that can no longer count are
dropped.
"""

from __future__ import annotations

import datetime as _dt
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from stylepulse.operators.conform import conform_orders

#: Days of the recent period besides the day itself, and of it and the one before.
RECENT_DAYS, KNOWN_DAYS = 7, 14
LEAST_ORDERS = 3
#: Files land in order of arrival; rows may be this much older than the newest row of an earlier batch.
DISORDER_DAYS = 1
#: Styles share this many states: a call for each style would take longer than its work.
STATE_PARTS = 1024
STARTED_SCHEMA = "style_key string, started_at timestamp_ntz, orders_recent long"
_ARRIVALS = "style_key string, ingested_at timestamp_ntz, order_date date, orders long"
_EPOCH_DAY = _dt.date(1970, 1, 1).toordinal()
_STATE = "reported array<string>, styles array<string>, days array<int>, orders array<long>"


def _counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        yield frame.groupby(["style_key", "ingested_at", "order_date"], dropna=False).size().reset_index(name="orders")


def _numbers(rows: pd.DataFrame) -> list[tuple[int, int, int | None, int]]:
    """Arrival in microseconds, its day, the order's day (if known) and the orders of each row.

    Numbers instead of rows and dates: a popular style has millions of arrivals.
    """
    moments = rows["ingested_at"].to_numpy("datetime64[us]")
    arrived = (moments.astype("datetime64[D]").astype("int64") + _EPOCH_DAY).tolist()
    dates = rows["order_date"].to_numpy("datetime64[D]")
    ordered = (dates.astype("int64") + _EPOCH_DAY).astype("object")
    ordered[np.isnat(dates)] = None
    return list(zip(moments.astype("int64").tolist(), arrived, ordered.tolist(), rows["orders"].tolist()))


def _first(arrivals: list[tuple[int, int, int | None, int]], known: Counter[int]) -> tuple[int, int] | None:
    today = recent = previous = None
    for place, (moment, day, ordered, orders) in enumerate(arrivals, 1):
        if day != today:
            today = day
            recent = sum(known[d] for d in range(today - RECENT_DAYS, today + 1))
            previous = sum(known[d] for d in range(today - KNOWN_DAYS, today - RECENT_DAYS))
        if ordered is not None:
            known[ordered] += orders
            if today - RECENT_DAYS <= ordered <= today:
                recent += orders
            elif today - KNOWN_DAYS <= ordered < today - RECENT_DAYS:
                previous += orders
        # All rows of a moment count before it is judged.
        if recent >= LEAST_ORDERS and not previous and (place == len(arrivals) or arrivals[place][0] != moment):
            return moment, recent
    return None


def first_start(arrivals: pd.DataFrame, known: Counter[int]) -> tuple[pd.Timestamp, int] | None:
    """When a style starts selling, and its recent orders then; adds its orders by day number to ``known``.

    It starts with the first arrival at which it has enough orders of the last days and none of the
    days before. Rows without a date count for no day, but their arrival is one.
    """
    start = _first(_numbers(arrivals.sort_values("ingested_at")), known)
    return start and (pd.Timestamp(start[0], unit="us"), start[1])


def _started(key: tuple[int], frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    reported, styles, days, orders = state.get if state.exists else ([], [], [], [])
    reported, known = set(reported), defaultdict(Counter)
    for style, day, count in zip(styles, days, orders):
        known[style][day] = count
    rows = pd.concat(frames).sort_values(["style_key", "ingested_at"])
    arrivals = zip(rows["style_key"].tolist(), _numbers(rows))
    found = []
    for style, own in groupby(arrivals, itemgetter(0)):
        if style not in reported and (start := _first([arrival for _, arrival in own], known[style])):
            found.append((style, *start))
            reported.add(style)
            del known[style]
    # Older days can't count for any arrival still to come.
    oldest = rows["ingested_at"].max().toordinal() - KNOWN_DAYS - DISORDER_DAYS
    kept = [(style, day, count) for style, own in known.items() for day, count in own.items() if count and day >= oldest]
    state.update((sorted(reported), *([entry[k] for entry in kept] for k in range(3))))
    if found:
        names, moments, recent = zip(*found)
        yield pd.DataFrame({"style_key": names, "started_at": pd.to_datetime(moments, unit="us"), "orders_recent": recent})


def started_styles(stream: DataFrame) -> DataFrame:
    """``style_key``, ``started_at`` and ``orders_recent`` of each style that starts selling, from a stream of export rows."""
    rows = conform_orders(stream).select("style_key", "ingested_at", "order_date")
    arrivals = rows.mapInPandas(_counted, _ARRIVALS).withColumn("part", F.pmod(F.xxhash64("style_key"), F.lit(STATE_PARTS)))
    return arrivals.groupBy("part").applyInPandasWithState(_started, STARTED_SCHEMA, _STATE, "append", GroupStateTimeout.NoTimeout)


def start_reports(stream: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Append each started style to the table at ``table_dir``; a restart neither loses nor repeats one."""
    writer = started_styles(stream).writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start(table_dir)
