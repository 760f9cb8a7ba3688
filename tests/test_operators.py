"""Ranking, size allocation, sketches and history replays against direct computations."""

from __future__ import annotations

import datetime as _dt
import random

from pyspark.sql import functions as F

from stylepulse import jobs
from stylepulse.operators.ranking import rank_all, top_k
from stylepulse.operators.sketches import approx_distinct_per_day, heavy_hitters
from stylepulse.params import Params
from stylepulse.plans import history, master, sizes, watchlist


def test_rank_all_matches_sorting(spark):
    rng = random.Random(7)
    rows = [(f"s{i:04d}", rng.choice([0.5, 0.25, 0.75, None, 0.5])) for i in range(500)]
    df = spark.createDataFrame(rows, "style_id string, pct double").repartition(5)
    order = [F.col("pct").desc_nulls_last(), F.col("style_id").asc()]
    got = [(r["rank"], r["style_id"]) for r in rank_all(df, order, partitions=4).orderBy("rank").collect()]
    expected = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert got == [(i + 1, r[0]) for i, r in enumerate(expected)]
    head = [r["style_id"] for r in top_k(df, order, 3).orderBy("rank").collect()]
    assert head == [r[0] for r in expected[:3]]


def test_size_allocation_examples(spark):
    p = Params()
    forecast = spark.createDataFrame(
        [("A", "a", 10), ("B", "b", 10), ("C", "c", 2), ("D", "d", 100), ("E", "e", 100)],
        "style_id string, style_key string, total_required long",
    )
    shares = spark.createDataFrame(
        [("a", "S", 0.25), ("a", "M", 0.5), ("a", "L", 0.25), ("b", "S", 0.16), ("b", "M", 0.84),
         ("c", "S", 0.25), ("c", "M", 0.5), ("c", "L", 0.25), ("d", "S", 1.0), ("d", "M", 0.0),
         ("e", "S", 0.25), ("e", "M", 0.25)],
        "style_key string, sku string, share double",
    )
    got = {(r["style_id"], r["sku"]): r["allocated_units"] for r in sizes.size_allocation(forecast, shares, p).collect()}
    assert [got[("A", s)] for s in "SML"] == [3, 5, 2]
    assert [got[("B", s)] for s in "SM"] == [1, 9]
    assert [got[("C", s)] for s in "SML"] == [1, 1, 1]
    assert [got[("D", s)] for s in "SM"] == [100, 5]
    assert [got[("E", s)] for s in "SM"] == [26, 26]


def test_size_shares_sum_to_one(spark, tiny_dir):
    shares = sizes.size_shares(jobs._sales(spark, tiny_dir), jobs.PARAMS)
    sums = shares.groupBy("style_key").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r["s"] - 1.0) < 1e-9 for r in sums)


def test_sketches_against_exact(spark, tiny_dir):
    sales = jobs._sales(spark, tiny_dir)
    exact = {r["order_date"]: r["n"] for r in sales.where("order_date is not null").groupBy("order_date")
             .agg(F.countDistinct("style_key").alias("n")).collect()}
    approx = {r["order_date"]: r["styles_sold"] for r in approx_distinct_per_day(sales).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[d] - n) <= 0.05 * n for d, n in exact.items())
    total = sales.count()
    counts = {r["style_key"]: r["n"] for r in sales.groupBy("style_key").agg(F.count(F.lit(1)).alias("n")).collect()}
    hitters = {r["style_key"] for r in heavy_hitters(sales).collect()}
    assert {k for k, n in counts.items() if n >= 0.01 * total} <= hitters
    assert all(counts[k] >= 0.005 * total for k in hitters)


def test_backfill_last_day_equals_watchlist(spark, tiny_dir):
    sales, rets, catalog = jobs._sales(spark, tiny_dir), jobs._returns(spark, tiny_dir), jobs._catalog(spark, tiny_dir)
    p = jobs.PARAMS
    back = history.watchlist_backfill(sales, catalog, _dt.date(2024, 12, 1), p.as_of, p)
    last = back.where(F.col("as_of") == F.lit(p.as_of)).drop("as_of")
    wl = watchlist.watchlist_from_base(master.style_base(sales, rets, catalog, p), p)
    cols = ["style_id", "tag", "orders_recent", "orders_prev", "momentum"]
    assert sorted(last.select(cols).collect()) == sorted(wl.select(cols).collect())
    mid = _dt.date(2024, 12, 10)
    p_mid = p.with_as_of(mid)
    wl_mid = watchlist.watchlist_from_base(master.style_base(sales, rets, catalog, p_mid), p_mid)
    assert sorted(back.where(F.col("as_of") == F.lit(mid)).select(cols).collect()) == sorted(wl_mid.select(cols).collect())


def test_backtest_matches_single_day_forecast(spark, tiny_dir):
    from stylepulse.plans import forecast

    sales, rets, catalog = jobs._sales(spark, tiny_dir), jobs._returns(spark, tiny_dir), jobs._catalog(spark, tiny_dir)
    day = _dt.date(2024, 11, 5)
    back = history.forecast_backtest(sales, catalog, _dt.date(2024, 10, 1), 12, jobs.PARAMS)
    p = jobs.PARAMS.with_as_of(day)
    single = forecast.forecast_from_base(master.style_base(sales, rets, catalog, p), p)
    got = sorted((r["style_id"], r["net_forecast"], r["total_required"]) for r in back.where(F.col("as_of") == F.lit(day)).collect())
    want = sorted((r["style_id"], r["net_forecast"], r["total_required"]) for r in single.collect())
    assert got == want
    actual = sales.where(F.col("order_date").between(F.lit(_dt.date(2024, 11, 6)), F.lit(_dt.date(2024, 11, 15))))
    counts = {r["style_key"]: r["n"] for r in actual.groupBy("style_key").agg(F.count(F.lit(1)).alias("n")).collect()}
    keys = {r["style_id"]: r["style_key"] for r in catalog.collect()}
    for r in back.where(F.col("as_of") == F.lit(day)).collect():
        assert r["actual_orders"] == counts.get(keys[r["style_id"]], 0)
