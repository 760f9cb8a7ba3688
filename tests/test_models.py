"""Training data of the learned models: small, and the same as from the plain lines."""

from __future__ import annotations

import datetime as _dt

import pytest

from stylepulse.plans import history, models


def test_counts_of_a_style_are_made_where_its_days_are(spark):
    days = [("a", _dt.date(2024, 1, 1)), ("a", _dt.date(2024, 1, 9)), ("a", _dt.date(2024, 1, 9)), ("b", _dt.date(2024, 1, 15))]
    sales = spark.createDataFrame(days, "style_key string, order_date date")
    counts = history.windowed_counts(sales, _dt.date(2024, 1, 8), 2, 7, {"last_14": (0, 13), "next_7": (-7, -1)})
    assert sorted(map(tuple, counts.collect())) == [
        ("a", _dt.date(2024, 1, 8), 1, 2), ("a", _dt.date(2024, 1, 15), 2, 0),
        ("b", _dt.date(2024, 1, 8), 0, 1), ("b", _dt.date(2024, 1, 15), 1, 0),
    ]
    shuffles = [line for line in counts._jdf.queryExecution().executedPlan().toString().split("\n") if "Exchange hashpartitioning" in line]
    assert shuffles and not any("as_of" in line for line in shuffles)


def test_lines_get_the_smoothed_rates_of_their_kind(spark):
    # Made-up lines; blank sizes and brands are kinds of their own.
    rows = [(1, "a", "M", "X", 1.0), (2, "a", "M", "x ", 0.0), (3, "a", None, None, 1.0), (4, "b", "M", None, 0.0), (5, "b", "M", None, 0.0)]
    lines = spark.createDataFrame(rows, "order_line_id long, style_key string, sku string, brand string, returned double").selectExpr("*", "9.0 net_gmv")
    catalog = spark.createDataFrame([("a", "Shoes"), ("c", "Hats")], "style_key string, category string")
    found = {row.order_line_id: row for row in models.propensity_features(lines, catalog, models.kind_counts(lines)).collect()}
    prior, weight = 2 / 5, models.RATE_PRIOR_WEIGHT
    rate = lambda returned, count: pytest.approx((returned + prior * weight) / (count + weight))
    assert {n: row.style_rate for n, row in found.items()} == {1: rate(2, 3), 2: rate(2, 3), 3: rate(2, 3), 4: rate(0, 2), 5: rate(0, 2)}
    assert {n: row.size_rate for n, row in found.items()} == {n: prior if n == 3 else rate(1, 4) for n in found}
    assert {n: row.brand_rate for n, row in found.items()} == {n: rate(1, 2) if n < 3 else prior for n in found}
    assert {n: row.category_rate for n, row in found.items()} == {n: rate(2, 3) if n < 4 else rate(0, 2) for n in found}
