"""Stateful jobs: upserts, the incremental master and the daily refresh."""

from __future__ import annotations

import dataclasses
import datetime as _dt
import tempfile

import pytest
from pyspark.sql import functions as F

from stylepulse import jobs
from stylepulse.operators import conform, upsert
from stylepulse.operators.ranking import rank_all
from stylepulse.plans import refresh
from stylepulse.runtime import dataset_dir
from stylepulse.sources.exports import read_exports
from tests.compare import assert_same, spark_rows


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_latest_per_key_matches_brute_force(spark):
    t = _dt.datetime(2024, 1, 1)
    rows = [(1, t, "a"), (1, t + _dt.timedelta(1), "b"), (1, t + _dt.timedelta(1), "b"), (2, t, None), (2, t, "z"),
            (3, None, "n"), (3, t, "m")]
    df = spark.createDataFrame(rows, "id long, ingested_at timestamp_ntz, v string")
    got = {r["id"]: (r["ingested_at"], r["v"]) for r in upsert.latest_per_key(df, "id").collect()}
    assert got[1] == (t + _dt.timedelta(1), "b")
    assert got[2][0] == t and got[3] == (t, "m")


def test_merge_is_order_and_batch_independent_and_idempotent(spark, tiny_dir):
    sales = jobs._sales(spark, tiny_dir)
    batches = [sales.where(F.col("order_line_id") % 3 == k) for k in range(3)]
    once = upsert.merge_batch(spark, _scratch() + "/t", sales, "order_line_id", block_size=1000)
    root = _scratch() + "/t"
    for b in reversed(batches):
        upsert.merge_batch(spark, root, b, "order_line_id", block_size=1000)
    merged = upsert.merge_batch(spark, root, batches[1], "order_line_id", block_size=1000)  # replay
    assert_same(spark_rows(merged), spark_rows(once), "batched merge")
    assert once.count() == sales.select("order_line_id").distinct().count()


def test_merge_rewrites_only_touched_blocks(spark, tiny_dir):
    from stylepulse.sources import blocks

    sales = jobs._sales(spark, tiny_dir)
    root = _scratch() + "/t"
    upsert.merge_batch(spark, root, sales, "order_line_id", block_size=1000)
    before = blocks.current_versions(spark, root)
    newest = max(before)
    late = sales.where(F.floor(F.col("order_line_id") / 1000) == newest)
    upsert.merge_batch(spark, root, late, "order_line_id", block_size=1000)
    after = blocks.current_versions(spark, root)
    assert after[newest] == before[newest] + 1
    assert {b: v for b, v in after.items() if b != newest} == {b: v for b, v in before.items() if b != newest}


def test_incremental_master_equals_full_rebuild(spark, odd_dir):
    root = _scratch() + "/state"
    exports = read_exports(spark, odd_dir)
    catalog = jobs._catalog(spark, odd_dir)
    cutoff = _dt.datetime(2024, 12, 24)
    history = lambda: (jobs._sales(spark, odd_dir), jobs._returns(spark, odd_dir))
    first = refresh.incremental_master_refresh(spark, root, exports, history, catalog, jobs.PARAMS, cutoff)
    full = jobs.master_table(spark, odd_dir)
    assert_same(spark_rows(first), spark_rows(full), "incremental")
    unneeded = lambda: pytest.fail("a stored state needs no history")
    second = refresh.incremental_master_refresh(spark, root, exports, unneeded, catalog, jobs.PARAMS, cutoff)
    assert_same(spark_rows(second), spark_rows(full), "rerun")


def test_daily_refresh_rerun_keeps_one_copy(spark, tiny_dir):
    out = _scratch()
    tables = (jobs._sales(spark, tiny_dir), jobs._returns(spark, tiny_dir), jobs._catalog(spark, tiny_dir))
    first = {r["report"]: r["rows"] for r in refresh.daily_report_refresh(spark, *tables, out, jobs.PARAMS).collect()}
    second = {r["report"]: r["rows"] for r in refresh.daily_report_refresh(spark, *tables, out, jobs.PARAMS).collect()}
    assert first == second and set(first) == {"master", "watchlist", "returns_split", "forecast"}
    stored = spark.read.parquet(f"{out}/reports/master").count()
    assert stored == first["master"]


def _orders(spark, rows):
    """Made-up order export rows (line id, style id, arrival) of one unit at 100 rupees."""
    full = [(n, "2024-12-01", style, "sku", "M", "brand", "100", arrived) for n, style, arrived in rows]
    columns = "order_line_id long, created_on string, style_id string, seller_sku string, size string, brand string, final_amount string, ingested_at timestamp_ntz"
    return spark.createDataFrame(full, columns)


def test_incremental_master_counts_late_rows_and_new_listings_once(spark, tiny_dir):
    root, day = _scratch() + "/state", _dt.datetime(2024, 12, 20)
    nothing = read_exports(spark, tiny_dir).returns.limit(0)
    catalog = lambda *styles: spark.createDataFrame([(s, s, None) for s in styles], "style_id string, style_key string, live_ts timestamp_ntz")
    rows = [(1, "a", day), (2, "b", day), (3, "a", day + _dt.timedelta(9))]

    def orders_of(rows, *styles):
        exports = dataclasses.replace(read_exports(spark, tiny_dir), orders=_orders(spark, rows), returns=nothing)
        history = lambda: (conform.conform_orders(exports.orders), conform.conform_returns(exports.returns))
        report = refresh.incremental_master_refresh(spark, root, exports, history, catalog(*styles), jobs.PARAMS, _dt.datetime(2024, 12, 24))
        return {r["style_id"]: r["orders"] for r in report.collect()}

    assert orders_of(rows, "a") == {"a": 2}
    rows.append((4, "a", day + _dt.timedelta(9)))
    assert orders_of(rows, "a", "b") == {"a": 3, "b": 1}
    rows.append((5, "b", day + _dt.timedelta(10)))
    assert orders_of(rows, "a", "b") == {"a": 3, "b": 2} == orders_of(rows, "a", "b")


def test_an_export_that_grows_is_conformed_again(spark):
    source = _scratch()
    for n in (1, 2):
        _orders(spark, [(k, "a", _dt.datetime(2024, 12, 1)) for k in range(n)]).write.mode("overwrite").parquet(f"{source}/order_export.parquet")
        assert jobs.conform_orders(spark, source).count() == n


def test_stored_tables_do_not_depend_on_the_application(spark, tiny_dir):
    assert spark.sparkContext.applicationId not in dataset_dir(spark, tiny_dir, "tables")


def test_every_rank_is_given_once(spark):
    rows = spark.range(400_000, numPartitions=7).select(F.xxhash64("id").alias("value"), F.repeat(F.lit("x"), 20).alias("extra"))
    low, high, n = rank_all(rows, [F.col("value").desc()]).agg(F.min("rank"), F.max("rank"), F.countDistinct("rank")).first()
    assert (low, high, n) == (1, 400_000, 400_000)


def test_first_master_refresh_stores_no_conformed_orders_or_returns(spark, tiny_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "dataset_dir", lambda spark, source_dir, *parts: "/".join([str(tmp_path), *parts]))
    assert jobs.incremental_master_refresh(spark, tiny_dir).count() > 0
    assert [folder.name for folder in (tmp_path / "conformed").iterdir()] == ["catalog_export"]
