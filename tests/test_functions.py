"""Column expressions on small hand-made values, odd ones included."""

from __future__ import annotations

import datetime as _dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stylepulse.functions import date_number, parse_date_text, plain_number, rules, style_key
from stylepulse.functions.dates import with_parsed_date
from stylepulse.functions.keys import with_style_key
from stylepulse.functions.text import utrim, utrim_column
from stylepulse.operators import conform

KEYS = {
    None: "", "007": "7", "1e3": "1000", "12.50": "12.50", "12D": "12d", " STY1 ": "sty1", "\tsty1 ": "sty1",
    "020000123": "20000123", "20000123.0": "20000123", "2.0000123E+07": "20000123",
    "9007199254740993": "9007199254740993", "123456789012345678901234567890123456789012": "123456789012345678901234567890123456789012",
    "-5.0": "-5", "+5": "5", "-0": "0", "000": "0", "1_000": "1_000", ".5": ".5", "5.": "5", "100e-2": "1",
    "1e-3": "1e-3", "0x1p3": "0x1p3", "": "", "   ": "",
}


def test_style_key_examples(spark):
    df = spark.createDataFrame([(k,) for k in KEYS], "raw string")
    got = {r["raw"]: r["key"] for r in df.select("raw", style_key(F.col("raw")).alias("key")).collect()}
    assert got == KEYS
    staged = {r["raw"]: r["key"] for r in with_style_key(df, "raw", "key").collect()}
    assert staged == KEYS


def test_style_key_laws(spark):
    df = spark.createDataFrame([(k,) for k in KEYS if k is not None], "raw string")
    keyed = df.select(style_key(F.col("raw")).alias("k"), style_key(F.upper(F.concat(F.lit(" \t"), "raw", F.lit(" ")))).alias("k2"))
    again = keyed.select("k", "k2", style_key(F.col("k")).alias("kk")).collect()
    assert all(r["k"] == r["kk"] for r in again)  # the key of a key is itself
    assert all(r["k"] == r["k2"] for r in again)  # case and edge space never matter


DATES = {
    "2024-02-30": None, "45292.5": _dt.datetime(2024, 1, 1, 12), "45292": _dt.datetime(2024, 1, 1),
    "1": _dt.datetime(1899, 12, 31), "0": None, "2958465": _dt.datetime(9999, 12, 31), "2958466": None,
    "03/04/2024": _dt.datetime(2024, 3, 4), "31/31/2024": None, "00-00-0000": None,
    "03-04-2024 7:05": _dt.datetime(2024, 3, 4, 7, 5), "05-jan-2024": _dt.datetime(2024, 1, 5),
    "5 JAN 2024": _dt.datetime(2024, 1, 5), "Jan 5, 2024 10:11:12": _dt.datetime(2024, 1, 5, 10, 11, 12),
    "2024/1/5 3:04": _dt.datetime(2024, 1, 5, 3, 4), " 2024-01-05 ": _dt.datetime(2024, 1, 5),
    "2024-01-05 10:11:12": _dt.datetime(2024, 1, 5, 10, 11, 12), "": None, "not a date": None, "#N/A": None,
    "2024-01-05 24:00": None, "2024-01-05 10:11:60": None, "2024-01-05T10:11:12": None, "2024-1-5": None,
    "Sept 5, 2024": None, None: None, "2/30/2024": None, "3-4/2024": None, "3/4/2024 5:06:60": None, "3/4/2024 24:00": None,
    "\u00a03/4/2024 5:06:07\u2003": _dt.datetime(2024, 3, 4, 5, 6, 7), "2024/2/30": None, "2024/1/5 3:04:05": _dt.datetime(2024, 1, 5, 3, 4, 5),
}


def test_dates_of_digits_read_day_first(spark):
    df = spark.createDataFrame([("13/04/2024 5:06",), ("04/13/2024",), ("3-4-2024",), ("2024/1/5",)], "raw string")
    both = with_parsed_date(df.withColumn("whole", parse_date_text(F.col("raw"), day_first=True)), "raw", "ts", day_first=True)
    got = {r["raw"]: r["ts"] for r in both.collect()}
    assert got == {r["raw"]: r["whole"] for r in both.collect()}
    assert got == {
        "13/04/2024 5:06": _dt.datetime(2024, 4, 13, 5, 6), "04/13/2024": None,
        "3-4-2024": _dt.datetime(2024, 4, 3), "2024/1/5": _dt.datetime(2024, 1, 5),
    }


def test_columns_are_trimmed_like_expressions(spark):
    texts = ["a", "", " ", "a b", "\ta\u00a0", "\u2003\u00e9", "\u00e9\u2003", "\u00e9", "a\n", "\x1fa", "a\x7f", "~!", "\x00a", None]
    df = spark.createDataFrame([(t,) for t in texts], "raw string")
    rows = df.select(utrim(F.col("raw")).alias("expression"), utrim_column(F.col("raw")).alias("column")).collect()
    assert [r["column"] for r in rows] == [r["expression"] for r in rows]


def test_parse_date_text_examples(spark):
    df = spark.createDataFrame([(k,) for k in DATES], "raw string")
    got = {r["raw"]: r["ts"] for r in df.select("raw", parse_date_text(F.col("raw")).alias("ts")).collect()}
    assert got == DATES
    staged = {r["raw"]: r["ts"] for r in with_parsed_date(df, "raw", "ts").collect()}
    assert staged == DATES


def test_parse_is_independent_of_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([("2024-03-10 02:30:00",), ("45292.5",)], "raw string")
        got = [r[0] for r in df.select(parse_date_text(F.col("raw"))).collect()]
        assert got == [_dt.datetime(2024, 3, 10, 2, 30), _dt.datetime(2024, 1, 1, 12)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_day_first_swaps_numeric_forms(spark):
    df = spark.createDataFrame([("03/04/2024",), ("2024-03-04",)], "raw string")
    got = [r[0] for r in df.select(parse_date_text(F.col("raw"), day_first=True)).collect()]
    assert got == [_dt.datetime(2024, 4, 3), _dt.datetime(2024, 3, 4)]


def test_date_number(spark):
    df = spark.createDataFrame([(_dt.date(2024, 1, 1),), (None,), (_dt.date(1, 1, 1),)], "d date")
    assert [r[0] for r in df.select(date_number(F.col("d"))).collect()] == [1432480, 0, 693595]


def test_plain_numbers(spark):
    cases = ["1,299.00", "₹100", "N/A", "NaN", "Infinity", "", " 12.5 ", "-3", "1e3", "1.23456", None, "one"]
    df = spark.createDataFrame([(c,) for c in cases], "raw string")
    got = [r[0] for r in df.select(plain_number(F.col("raw"), "decimal(18,4)")).collect()]
    assert got == [None, None, None, None, None, None, Decimal("12.5000"), Decimal("-3.0000"), Decimal("1000.0000"),
                   Decimal("1.2346"), None, None]


@pytest.mark.parametrize(
    "age,bucket", [(-1, "0-7d"), (7, "0-7d"), (8, "8-30d"), (30, "8-30d"), (31, "31-60d"), (60, "31-60d"),
                   (61, "61-90d"), (90, "61-90d"), (91, "91d+"), (None, "Unknown")],
)
def test_newness_bucket_boundaries(spark, age, bucket):
    df = spark.createDataFrame([(age,)], "age bigint")
    assert df.select(rules.newness_bucket(F.col("age"))).collect()[0][0] == bucket


def test_risk_momentum_and_tags(spark):
    df = spark.createDataFrame([(7 / 20,), (0.349,), (None,), (float("nan"),)], "p double")
    assert [r[0] for r in df.select(rules.risk_flag(F.col("p"), 0.35)).collect()] == ["High Returns", "", "", ""]
    cases = [(61, 23, 20, "FLAT"), (61, 17, 20, "FLAT"), (61, 2, 0, "RISING"), (61, 3, 0, "STARTED"),
             (61, 0, 1, "FALLING"), (60, 0, 0, "NEW"), (None, 0, 0, "FLAT")]
    df = spark.createDataFrame(cases, "age bigint, recent bigint, prev bigint, tag string")
    mom = rules.momentum(F.col("recent"), F.col("prev"))
    out = df.select("tag", rules.watchlist_tag(F.col("age"), F.col("recent"), F.col("prev"), mom, 60, 3).alias("got"))
    assert all(r["tag"] == r["got"] for r in out.collect())


def test_gmv_labels_and_percent_notes(spark):
    cases = {999.0: "₹999", 1000.0: "₹1.0K", 100000.0: "₹1.00 L", 10000000.0: "₹1.00 Cr", -5000.0: "₹-5,000",
             None: "0", 12345.0: "₹12.3K", 123456789.0: "₹12.35 Cr"}
    df = spark.createDataFrame([(k,) for k in cases], "g double")
    got = {r["g"]: r["l"] for r in df.select("g", rules.gmv_label(F.col("g")).alias("l")).collect()}
    assert got == cases
    notes = spark.createDataFrame([(3 / 7,), (1.0,), (0.35,)], "p double").select(
        rules.watchlist_note(F.lit("FLAT"), F.col("p"), 60, 0.35)
    )
    assert [r[0] for r in notes.collect()] == ["High returns (42.9%)", "High returns (100.0%)", "High returns (35.0%)"]


def test_conforming_code_is_small_enough_to_be_compiled(spark):
    # The JVM interprets methods of more than 8000 bytes, which makes every row several times slower.
    text = lambda names: spark.createDataFrame([("1",) * len(names.split())], ", ".join(f"{name} string" for name in names.split()))
    orders = conform.conform_orders(text("order_line_id created_on style_id size brand final_amount ingested_at"))
    returns = conform.conform_returns(text("return_line_id order_line_id return_registered_on style_id quantity return_type return_reason brand ingested_at"))
    for table in (orders, returns):
        code = spark._jvm.PythonSQLUtils.explainString(table._jdf.queryExecution(), "codegen")
        sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", code)]
        assert sizes and max(sizes) < 8000
