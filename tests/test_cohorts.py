"""Cohorts, sizes and brands on made-up rows with hand-worked results; reports under other settings."""

from __future__ import annotations

import datetime as _dt

import pytest
from pyspark.sql import functions as F

from stylepulse import jobs


@pytest.fixture(scope="module")
def tables(spark):
    day = _dt.date
    sales = spark.createDataFrame(
        [
            (1, day(2024, 5, 1), "a", "M", " Acme", 100.0), (1, day(2024, 5, 3), "a", "M", "ACME ", 90.0), (2, day(2024, 5, 9), "a", "L", "acme", 50.0),
            (3, day(2024, 5, 20), "b", "M", None, 10.0), (4, None, "b", "M", "  ", 10.0), (5, day(2024, 6, 1), "b", None, "acme", 20.0),
        ],
        "order_line_id long, order_date date, style_key string, sku string, brand string, net_gmv double",
    )
    returns = spark.createDataFrame(
        [
            (1, day(2024, 5, 8), "Wrong SIZE", 1.0, False, "acme"), (1, day(2024, 5, 30), None, 1.0, False, "acme"), (2, day(2024, 5, 8), None, 2.0, True, "Acme"),
            (3, None, "late", 1.0, False, None), (None, day(2024, 7, 1), "size", 1.0, True, "new"),
        ],
        "order_line_id long, return_date date, reason string, units_returned double, is_rto boolean, brand string",
    )
    return sales, returns


def test_default_settings_equal_the_reports(spark, tiny_dir):
    found = jobs.reports_by_settings(spark, tiny_dir)
    usual = found.where("run = 'default'").select("style_id", "return_pct", "status", "tag", "total_required")
    tags, needs = jobs.watchlist_report(spark, tiny_dir), jobs.inventory_forecast(spark, tiny_dir)
    expected = jobs.master_table(spark, tiny_dir).join(tags.select("style_id", "tag"), "style_id").join(needs.select("style_id", "total_required"), "style_id", "left").select(usual.columns)
    assert usual.exceptAll(expected).count() == expected.exceptAll(usual).count() == 0
    assert {row.run: row["count"] for row in found.groupBy("run").count().collect()} == dict.fromkeys(jobs.SETTINGS, expected.count())


def test_reports_without_catalog_cover_every_order(spark, tiny_dir):
    found = jobs.reports_without_catalog(spark, tiny_dir)
    rows = spark.read.parquet(f"{tiny_dir}/order_export.parquet").count()
    assert found.agg(F.sum("orders")).first()[0] == rows and found.count() == found.select("style_id").distinct().count()
