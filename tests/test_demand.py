"""Discounts, survival, breaks, suggestions, sketches and started styles against plain versions."""

from __future__ import annotations

import datetime as _dt
import math
import random
import time
from collections import Counter

import numpy as np
import pandas as pd

from stylepulse.operators import sketches
from stylepulse.plans import breaks, discounts, suggestions, survival
from stylepulse.streaming import started

DAY = _dt.date(2024, 12, 31)
AT = _dt.datetime


def test_orders_get_the_price_live_at_their_time(spark):
    chosen = random.Random(1)
    moment = lambda: AT(2024, 1, chosen.randint(1, 9), chosen.choice((0, 12)))
    listings = [(chosen.choice("ab"), moment(), float(chosen.randint(-1, 5))) for _ in range(40)] + [("a", None, 9.0), ("b", AT(2024, 1, 1), None), ("", AT(2024, 1, 1), 7.0)]
    orders = [(n, chosen.choice([None, *(moment() for _ in range(8))]), chosen.choice(["a", "b", "c", ""]), float(chosen.randint(-1, 4))) for n in range(200)]
    sales = spark.createDataFrame(orders, "order_line_id long, order_ts timestamp_ntz, style_key string, gmv double").selectExpr("*", "cast(gmv as decimal(18,4)) net_gmv")
    catalog = spark.createDataFrame(listings + listings[:5], "style_key string, live_ts timestamp_ntz, price double").selectExpr("*", "cast(price as decimal(18,4)) mrp")
    got = {row.order_line_id: (row.list_price and float(row.list_price), row.discount) for row in discounts.order_discounts(sales, catalog).collect()}
    for n, ordered, key, gmv in orders:
        live = [(live_ts, mrp) for style, live_ts, mrp in listings if style == key != "" and live_ts and mrp and mrp > 0 and ordered and live_ts <= ordered]
        price = max(live)[1] if live else None
        assert got[n] == (price, 1 - gmv / price if price and gmv > 0 else None)


def test_recent_orders_do_not_lower_the_expected_share(spark):
    days = lambda n: DAY - _dt.timedelta(days=n)
    # Style a: of 4 lines one returns after 10 days, one after 30; two are followed for 20 and 90 days.
    orders = [(1, days(80), "a"), (1, days(70), ""), (2, days(50), "a"), (3, days(20), "a"), (4, days(90), "a"), (4, days(90), "a"), (5, days(5), "b"), (6, None, "b"), (7, days(-1), "b")]
    # An early return, one after the horizon, one that is still to come and one without a line.
    orders += [(8, days(100), "c"), (9, days(100), "c")]
    back = [(1, days(70)), (1, days(60)), (2, days(20)), (5, days(-2)), (8, days(101)), (9, days(30)), (None, days(1))]
    sales = spark.createDataFrame(orders, "order_line_id long, order_date date, style_key string")
    found = survival.return_survival(sales, spark.createDataFrame(back, "order_line_id long, return_date date"), DAY).collect()
    got = {row.style_key: (row.lines, row.returned, row.returned_share, round(row.expected_share, 9)) for row in found}
    assert got == {"a": (4, 2, 0.5, round(1 - 3 / 4 * 1 / 2, 9)), "b": (1, 0, 0.0, 0.0), "c": (2, 1, 0.5, 0.5)}


def _splits(daily: list[int], start: int, end: int) -> list[int]:
    """The splits of a stretch, trying every day."""
    level = lambda a, b: sum(daily[a:b]) * math.log(sum(daily[a:b]) / (b - a)) if sum(daily[a:b]) else 0.0
    gains = {day: level(start, day) + level(day, end) - level(start, end) for day in range(start + 7, end - 6)}
    best = max(gains.values(), default=0)
    if best < 10:
        return []
    day = next(day for day, gain in gains.items() if gain >= best - 1e-9)
    return [*_splits(daily, start, day), day, *_splits(daily, day, end)]


def test_planted_breaks_are_found(spark):
    random_days = np.random.default_rng(4)
    daily = {
        "steady": np.full(180, 3), "gone": np.where(np.arange(180) < 120, 4, 0), "": random_days.poisson(np.where(np.arange(180) < 60, 1, 6)),
        "peak": np.where((np.arange(180) >= 100) & (np.arange(180) < 107), 20, 1), "few": (np.arange(180) == 5) * 1, "last": np.where(np.arange(180) >= 170, 3, 0),
    } | {f"r{n}": random_days.poisson(random_days.choice([0.2, 1, 5], 6).repeat(30)) for n in range(20)}
    first = DAY - _dt.timedelta(days=179)
    rows = [(key, first + _dt.timedelta(days=day)) for key, counts in daily.items() for day, count in enumerate(counts) for _ in range(count)]
    rows += [("steady", first - _dt.timedelta(days=1))] * 500 + [("steady", None)]
    found = breaks.demand_breaks(spark.createDataFrame(rows, "style_key string, order_date date"), DAY).collect()
    got = {(row.style_key, (row.break_date - first).days): (row.rate_before, row.rate_after) for row in found}
    expected = {}
    for key, counts in daily.items():
        edges = [0, *_splits([int(count) for count in counts], 0, 180), 180]
        rates = [counts[a:b].mean() for a, b in zip(edges, edges[1:])]
        expected |= {(key, day): pair for day, pair in zip(edges[1:], zip(rates, rates[1:]))}
    assert got.keys() == expected.keys() and all(np.allclose(got[place], expected[place]) for place in got)
    assert got["gone", 120] == (4.0, 0.0) and ("peak", 100) in got and not any(key in ("steady", "few") for key, _ in got)


def _one_error(a: str, b: str) -> bool:
    edits = {a[:n] + a[n + 1 :] for n in range(len(a))} | {a[:n] + a[n + 1] + a[n] + a[n + 2 :] for n in range(len(a) - 1)}
    longer = {b[:n] + b[n + 1 :] for n in range(len(b))}
    replaced = len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1
    return a != b and (b in edits or a in longer or replaced)


def test_suggestions_are_all_keys_within_one_error(spark):
    chosen = random.Random(2)
    words = lambda count: sorted({"".join(chosen.choices("ab1é😀", k=chosen.randint(1, 5))) for _ in range(count)})
    sold, listed = words(150), words(150)
    missing = [key for key in sold if key not in listed]
    keys = lambda rows: spark.createDataFrame([(key,) for key in rows], "style_key string")
    got = Counter(tuple(row) for row in suggestions.near_keys(keys([*missing, ""]), keys([*listed, *listed[:9], ""])).collect())
    assert got == Counter((a, b) for a in missing for b in listed if _one_error(a, b))


def test_same_brand_needs_a_common_brand(spark):
    sales = spark.createDataFrame([("s10", " Acme "), ("s10", "Other"), ("x9", None), ("x9", ""), ("s1", "Acme")], "style_key string, brand string")
    sales = sales.selectExpr("*", "cast(1 as decimal(18,4)) net_gmv", "cast(null as timestamp_ntz) order_ts")
    catalog = spark.createDataFrame([("s1", "ACME"), ("s11", "else"), ("x8", None), ("x", "")], "style_key string, brand string")
    got = sorted(tuple(row) for row in suggestions.style_id_suggestions(sales, catalog).collect())
    assert got == [("s10", "s1", 2, True), ("s10", "s11", 2, False), ("x9", "x", 2, False), ("x9", "x8", 2, False)]


def test_shortened_spellings_are_not_sent_through_the_driver(spark):
    keys = spark.createDataFrame([("s1",), ("s12",)], "style_key string")
    plan = suggestions.near_keys(keys, keys)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_stored_sketches_answer_any_period(spark):
    chosen = random.Random(7)
    rows = [(f"s{chosen.randint(1, 3000)}", _dt.date(2024, chosen.choice((1, 2, 5, 12)), chosen.randint(1, 28))) for _ in range(9000)] + [("", _dt.date(2024, 2, 1)), ("s1", None)]
    days = sketches.daily_style_sketches(spark.createDataFrame(rows + rows[:50], "style_key string, order_date date")).cache()
    exact = lambda first, last: len({key for key, date in rows if date and first <= date <= last})
    got = {(row.from_month, row.to_month): row.styles_sold for row in sketches.styles_sold_by_period(days).collect()}
    months = [_dt.date(2024, month, 1) for month in (1, 2, 5, 12)]
    assert got.keys() == {(a, b) for a in months for b in months if a <= b}
    assert all(abs(sold / exact(a, b.replace(day=28)) - 1) < 0.05 for (a, b), sold in got.items())
    first, last = _dt.date(2024, 1, 20), _dt.date(2024, 2, 3)
    assert abs(sketches.styles_sold_between(days, first, last).first()[0] / exact(first, last) - 1) < 0.05
    assert sketches.styles_sold_between(days, _dt.date(2023, 1, 1), _dt.date(2023, 2, 1)).first()[0] == 0


def test_a_style_starts_with_enough_recent_orders_after_a_pause():
    day = lambda n, hour=0: pd.Timestamp(2024, 3, n, hour)
    rows = lambda *arrivals: pd.DataFrame([(at, date and _dt.date(2024, 3, date), orders) for at, date, orders in arrivals], columns=["ingested_at", "order_date", "orders"])
    start = started.first_start
    assert start(rows((day(20, 2), 20, 1), (day(20, 1), 13, 2), (day(21), 21, 5)), Counter()) == (day(20, 2), 3)
    # An order of the week before holds it back until that is over; an arrival without a date counts as one.
    known = Counter()
    assert start(rows((day(20), 12, 1), (day(20), 20, 3)), known) is None
    assert start(rows((day(26), None, 1)), known) is None
    assert start(rows((day(27), None, 1)), known) == (day(27), 3)
    # Orders dated ahead count from their day on.
    assert start(rows((day(1), 9, 4), (day(8), None, 1)), Counter()) is None


def test_a_start_among_many_arrivals_is_found_in_one_pass():
    # A popular style whose orders of the week before never pause, until the last arrival.
    many = pd.date_range("2024-03-20", periods=300_000, freq="100ms")
    arrivals = pd.DataFrame({"ingested_at": [*many, pd.Timestamp(2024, 3, 27)], "order_date": _dt.date(2024, 3, 12), "orders": 1})
    arrivals.loc[5, "order_date"] = _dt.date(2024, 3, 20)
    arrivals.loc[300_000, ["order_date", "orders"]] = _dt.date(2024, 3, 27), 2
    began = time.process_time()
    assert started.first_start(arrivals, Counter()) == (pd.Timestamp(2024, 3, 27), 3)
    assert time.process_time() - began < 5
