"""Reports on a small hand-worked dataset (as-of 2024-06-30).

Expected values are worked out by hand from the rules: one style with an
unparseable order date, spelling variants of keys (`` STY1 ``, ``sty1``,
``1002.0``, ``01002``), a non-numeric price, a blank quantity and type, an
uncatalogued style (STY9) and two unsold listings (STY6, STY7).
"""

from __future__ import annotations

import datetime as _dt

import pytest

from stylepulse.operators.conform import conform_catalog, conform_orders, conform_returns
from stylepulse.params import Params
from stylepulse.plans import overview, forecast, master, returns, watchlist
from stylepulse.streaming.ingest import ORDER_EXPORT_SCHEMA, RETURN_EXPORT_SCHEMA

P = Params(as_of=_dt.date(2024, 6, 30))
ARRIVAL = _dt.datetime(2024, 7, 3)

ORDERS = [
    ("2024-03-01", " STY1 ", "100"), ("2024-06-16", "sty1", "100"), ("2024-06-22", "STY1", "100"),
    ("2024-06-23", "STY1", "100"), ("2024-06-25", "STY1", "100"), ("2024-06-30", "STY1", "100"),
    ("not a date", "STY1", "100"), ("2024-04-01", "1002.0", "200"), ("2024-06-24", "01002", "200"),
    ("2024-06-26", "1002", "200"), ("2024-06-28", "1002", "200"), ("2024-04-30", "STY3", "50"),
    ("2024-06-18", "STY3", "50"), ("2024-06-19", "STY3", "50"), ("2024-06-27", "STY3", "50"),
    ("2024-06-30", "STY4", "abc"), ("2024-01-15", "STY5", "300"), ("2024-05-31", "STY9", "10"),
    ("2024-07-02", "STY9", "10"),
]
RETURNS = [
    ("2024-06-23", "STY1", "1", "RTO", "Size Issue"), ("2024-06-29", "sty1", "2", "Return", "Quality"),
    ("2024-07-01", "STY1", "1", "Return", "Quality"), ("2024-05-01", "1002", "", "rto delivered", "Size Issue"),
    ("2024-04-30", "1002", "1", "Return", "Quality"), ("2024-06-20", "STY3", "1", "", None),
]
CATALOG = [
    ("STY1", "2024-03-01"), ("1002", "2024-04-01"), ("STY3", "2024-04-30"), ("STY4", "2024-06-30"),
    ("STY5", "2024-01-15"), ("STY6", "2024-01-01"), ("STY7", "2024-06-25"),
]


@pytest.fixture(scope="module")
def tables(spark):
    orders = spark.createDataFrame(
        [(i, d, s, f"{s}-M", "M", "Brand", a, ARRIVAL) for i, (d, s, a) in enumerate(ORDERS)], ORDER_EXPORT_SCHEMA
    )
    rets = spark.createDataFrame(
        [(100 + i, None, d, s, q, t, r, "Brand", ARRIVAL) for i, (d, s, q, t, r) in enumerate(RETURNS)],
        RETURN_EXPORT_SCHEMA,
    )
    catalog = spark.createDataFrame(
        [(s, "Brand", "Tops", f"Listing {s}", d, "999") for s, d in CATALOG],
        "style_id string, brand string, category string, product_name string, first_updated string, mrp string",
    )
    return conform_orders(orders), conform_returns(rets), conform_catalog(catalog)


def by_id(df, cols):
    return {r["style_id"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_master_table(tables):
    sales, rets, catalog = tables
    got = by_id(master.master_table(sales, rets, catalog, P),
                ["age_days", "newness_bucket", "orders", "gmv", "units_returned", "return_pct", "status", "risk_flag"])
    assert got == {
        "STY1": (121, "91d+", 7, 700.0, 4.0, 4 / 7, "Active", "High Returns"),
        "1002": (90, "61-90d", 4, 800.0, 2.0, 0.5, "Active", "High Returns"),
        "STY3": (61, "61-90d", 4, 200.0, 1.0, 0.25, "Active", ""),
        "STY4": (0, "0-7d", 1, 0.0, 0.0, 0.0, "New", ""),
        "STY5": (167, "91d+", 1, 300.0, 0.0, 0.0, "Active", ""),
        "STY6": (None, "Unknown", 0, 0.0, 0.0, 0.0, "Catalog-Only", ""),
        "STY7": (None, "Unknown", 0, 0.0, 0.0, 0.0, "Catalog-Only", ""),
    }


def test_master_live_date_and_ads(tables):
    sales, rets, catalog = tables
    live = master.master_table_live_date(sales, rets, catalog, P)
    assert by_id(live, ["age_days", "status"])["STY6"] == (181, "Zero-Sale")
    assert by_id(live, ["age_days", "status"])["STY7"] == (5, "New")
    ads = by_id(master.ad_recommendations(live, P), ["recommendation"])
    assert ads == {
        "STY1": ("STOP (High Returns)",), "1002": ("STOP (High Returns)",), "STY3": ("SCALE",),
        "STY4": ("PUSH (New Discovery)",), "STY7": ("PUSH (New Discovery)",), "STY5": ("WATCH",),
        "STY6": ("PUSH (Zero-Sale)",),
    }
    assert {r["style_id"] for r in master.zero_sale_styles(live, 14).collect()} == {"STY6"}


def test_watchlist(tables):
    sales, rets, catalog = tables
    base = master.style_base(sales, rets, catalog, P)
    got = by_id(watchlist.watchlist_from_base(base, P),
                ["tag", "orders_recent", "orders_prev", "returns_recent", "return_pct", "momentum", "is_new", "note", "rto_qty", "return_qty"])
    assert got["STY1"] == ("RISING", 3, 2, 3.0, 1.0, 0.5, "", "High returns (100.0%)", 1.0, 2.0)
    assert got["1002"] == ("STARTED", 3, 0, 0.0, 0.0, 1.0, "", "Started performing recently", 0.0, 0.0)
    assert got["STY3"] == ("FALLING", 1, 2, 0.0, 0.0, -0.5, "", "FALLING", 0.0, 0.0)
    assert got["STY4"] == ("NEW", 1, 0, 0.0, 0.0, 1.0, "YES", "New (≤ 60d)", 0.0, 0.0)
    for idle in ("STY5", "STY6", "STY7"):
        assert got[idle] == ("FLAT", 0, 0, 0.0, 0.0, 0.0, "", "", 0.0, 0.0)


def test_returns_split(tables):
    sales, rets, catalog = tables
    base = master.style_base(sales, rets, catalog, P)
    got = by_id(returns.returns_split_from_base(base), ["rto_qty", "return_qty", "total_returns", "rto_share", "return_share"])
    assert got == {"STY1": (1, 2, 3, 1 / 3, 2 / 3), "1002": (1, 0, 1, 1.0, 0.0), "STY3": (0, 1, 1, 0.0, 1.0)}


def test_inventory_forecast_rounds_half_even(tables):
    sales, rets, catalog = tables
    base = master.style_base(sales, rets, catalog, P)
    got = by_id(forecast.forecast_from_base(base, P),
                ["avg_daily_sales", "gross_forecast", "net_forecast", "safety_stock", "total_required", "lead_time_days", "service_level"])
    assert got == {
        "STY1": (0.17, 8.0, 6.0, 4.0, 10, 7, "90%"),
        "1002": (0.10, 4.0, 3.0, 3.0, 7, 7, "90%"),  # gross is exactly 4.5
        "STY3": (0.10, 2.0, 2.0, 2.0, 4, 7, "90%"),
        "STY4": (0.03, 2.0, 1.0, 2.0, 3, 7, "90%"),  # gross is exactly 1.5
    }


def test_overview_figures(tables):
    sales, rets, catalog = tables
    kpis = overview.window_kpis(sales, rets, P.as_of, 30).collect()[0].asDict()
    assert kpis == {
        "total_orders": 14, "total_gmv": 1270.0, "total_returns": 5.0, "return_pct": 5 / 14,
        "rto_qty": 1.0, "return_qty": 4.0, "rto_pct": 0.2, "window_days": 30,
        "date_range": "2024-05-31 to 2024-06-30",
    }
    assert returns.returns_summary(rets).collect()[0].asDict() == {"total_units": 7.0, "rto_units": 2.0, "other_units": 5.0}
    heat = {(r["style_key"], r["reason"]): r["units"] for r in returns.return_reason_heatmap(rets, P).collect()}
    assert heat == {("sty1", "Quality"): 3.0, ("sty1", "Size Issue"): 1.0, ("1002", "Size Issue"): 1.0}
    daily = {r["order_date"]: r["orders"] for r in overview.daily_orders(sales, P.as_of, 30).collect()}
    assert daily[_dt.date(2024, 6, 30)] == 2 and daily[_dt.date(2024, 7, 2)] == 1 and sum(daily.values()) == 14
    top = [(r["rank"], r["style_id"]) for r in overview.top_styles(master.master_table(sales, rets, catalog, P)).collect()]
    assert top[:4] == [(1, "STY1"), (2, "1002"), (3, "STY3"), (4, "STY4")]
    assert len(top) == 7


def test_report_windows(spark, tables):
    sales, _, _ = tables
    t = P.as_of
    assert overview.last_days(t, 7) == (_dt.date(2024, 6, 24), t)
    assert overview.full_months(t) == (_dt.date(2024, 5, 1), _dt.date(2024, 5, 31))
    assert overview.full_months(_dt.date(2024, 7, 1)) == (_dt.date(2024, 5, 1), _dt.date(2024, 5, 31))
    assert overview.full_months(_dt.date(2024, 5, 15)) == (_dt.date(2024, 3, 1), _dt.date(2024, 4, 30))
    assert overview.between(_dt.date(2024, 6, 10), _dt.date(2024, 6, 1)) == (
        _dt.date(2024, 6, 1), _dt.date(2024, 6, 10))
    rows = overview.report_window(sales, [("rolling_days", _dt.date(2024, 6, 24), t)]).collect()
    assert rows[0]["orders"] == 7 and rows[0]["gmv"] == 850.0


def test_reports_do_not_depend_on_the_session_time_zone(spark, tiny_dir):
    from stylepulse.sources.exports import read_exports
    from tests.compare import assert_same, spark_rows

    def build():
        ex = read_exports(spark, tiny_dir)
        sales, rets, catalog = conform_orders(ex.orders), conform_returns(ex.returns), conform_catalog(ex.catalog)
        base = master.style_base(sales, rets, catalog, P)
        return spark_rows(master.master_from_base(base)), spark_rows(watchlist.watchlist_from_base(base, P))

    before = spark.conf.get("spark.sql.session.timeZone")
    utc = build()
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        shifted = build()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert_same(shifted[0], utc[0], "master")
    assert_same(shifted[1], utc[1], "watchlist")
