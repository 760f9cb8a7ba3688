"""Repaired lines on made-up rows with hand-worked results."""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from stylepulse.params import Params
from stylepulse.plans import repair

AT = _dt.datetime
ORDERS = "order_line_id long, style_id string, seller_sku string, final_amount string, ingested_at timestamp_ntz"
RETURNS = "return_line_id long, style_key string, order_line_id long, units_returned double, ingested_at timestamp_ntz"


def _repaired(spark, orders, returns):
    styled = repair.with_styles_of_skus(repair.newest_order_lines(spark.createDataFrame(orders, ORDERS)))
    lines = repair.with_usual_prices(styled, repair.unusual_prices(styled))
    back = repair.with_styles_of_orders(repair.newest_return_lines(spark.createDataFrame(returns, RETURNS)), lines)
    return lines, back


def test_lines_are_repaired(spark):
    first, later = AT(2024, 5, 1), AT(2024, 5, 2)
    orders = [
        (1, "A", "a-M", "10", first), (1, "B", "a-M", "30", later), (1, "A", "a-M", "20", later),  # the later ones tie
        (2, "A ", "a-M", "10", first), (3, None, "a-M", "10", first), (4, "", "c-M", "5", first),
        (5, "A", "a-L", "1500", first), (6, "A", "a-L", "1499", first), (7, "A", "a-L", "N/A", first),
        (8, "b", "b-M", "7", first), (9, "c", "b-M", "7", first), (10, " ", "b-M", "701", first), (10, "x", "b-M", "1", None),
    ]
    returns = [
        (1, "", 3, 1.0, first), (1, "", None, 2.0, first), (2, "", None, 1.0, first), (3, "", 4, 1.0, first), (4, "z", 1, 1.0, first), (5, "", 99, 1.0, first),
    ]
    lines, back = _repaired(spark, orders, returns)
    got = {row.order_line_id: (row.style_key, float(row.net_gmv)) for row in lines.collect()}
    # Prices of style a: 10, 10, 20, 1499, 1500, so 20 is usual; of style b: 7 and 701, so nothing is a hundred times 354.
    assert got == {
        1: ("a", 20.0), 2: ("a", 10.0), 3: ("a", 10.0), 4: ("", 5.0), 5: ("a", 1500.0), 6: ("a", 1499.0), 7: ("a", 0.0),
        8: ("b", 7.0), 9: ("c", 7.0), 10: ("b", 701.0),
    }
    assert {row.return_line_id: (row.style_key, row.units_returned) for row in back.collect()} == {
        1: ("a", 1.0), 2: ("", 1.0), 3: ("", 1.0), 4: ("z", 1.0), 5: ("", 1.0),
    }
    listed = {(row.table, row.line_id, row.field, row.old_value, row.new_value) for row in repair.changes(lines, back).collect()}
    assert listed == {("orders", 3, "style_key", "", "a"), ("orders", 10, "style_key", "", "b"), ("returns", 1, "style_key", "", "a")}


def test_misplaced_zeros_become_the_median(spark):
    prices = ["1.0001", "1.0002", "100.015", "-5", "0", "1", "200"]
    lines = spark.createDataFrame([(n, "a", "a-M", price, AT(2024, 5, 1)) for n, price in enumerate(prices)], ORDERS)
    styled = repair.with_styles_of_skus(repair.newest_order_lines(lines))
    # Of the five positive prices 1.0002 is in the middle; without the dearest the middle two are averaged.
    assert {float(row.net_gmv): row.usual for row in repair.unusual_prices(styled).collect()} == {200.0: Decimal("1.0002")}
    fewer = repair.unusual_prices(styled.where("order_line_id < 6"))
    assert {float(row.net_gmv): row.usual for row in fewer.collect()} == {100.015: Decimal("1.00015")}


def test_repeated_rows_change_only_the_raw_figures(spark):
    orders = [(1, "a", "a-M", "10", AT(2024, 5, 1)), (2, None, "a-M", "20", AT(2024, 5, 1)), (3, "b", "b-M", "5", AT(2024, 5, 1))]
    returns = [(1, "", 2, 1.0, AT(2024, 6, 1))]
    catalog = spark.createDataFrame([("A", "a"), ("a", "a"), ("new", "new")], "style_id string, style_key string")

    def report(times: int):
        lines, back = _repaired(spark, orders * times, returns * times)
        sales = spark.createDataFrame([("a", 10.0), ("", 20.0), ("b", 5.0)] * times, "style_key string, net_gmv double")
        found = repair.cleaned_master_table(lines, back, catalog, sales, Params(as_of=_dt.date(2024, 12, 31)))
        return sorted(tuple(row) for row in found.collect())

    assert report(1) == [("A", "a", 2, 30.0, 1.0, 0.5, "High Returns", 1, 10.0), ("a", "a", 2, 30.0, 1.0, 0.5, "High Returns", 1, 10.0), ("new", "new", 0, 0.0, 0.0, 0.0, "", 0, 0.0)]
    assert [row[:7] for row in report(3)] == [row[:7] for row in report(1)] and report(3)[0][7:] == (3, 30.0)


def test_empty_tables_give_no_lines(spark):
    lines, back = _repaired(spark, [], [])
    assert lines.isEmpty() and back.isEmpty()
