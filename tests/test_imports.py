"""Imports and reports on made-up uploads and export rows with hand-worked results."""

from __future__ import annotations

import datetime as _dt

from stylepulse import jobs
from stylepulse.plans import master, profile, returns, uploads, watchlist

FILES = "file_id long, slot string, file_name string, uploaded_at timestamp_ntz, content binary"


def _files(spark, *files: tuple[str, str, str]):
    """Made-up uploads from (slot, day, text)."""
    rows = [(n, slot, f"{n}.csv", _dt.datetime.fromisoformat(f"{day}T10:00:00"), bytearray(text.encode())) for n, (slot, day, text) in enumerate(files)]
    return spark.createDataFrame(rows, FILES)


def test_each_file_has_its_own_date_order(spark):
    header = "Order Date,Style ID,Price\n"
    files = _files(
        spark,
        ("any", "2024-05-01", header + '02/05/2024,A,10\n13/05/2024 9:30,A,x\n14-05-2024,a,1\n05/13/2024,B,2\n2024-05-02,B,3\n'),
        ("any", "2024-05-01", header + "02/05/2024,A,10\n13/05/2024,A,1\n05/13/2024,B,2\n"),
        ("any", "2024-05-01", header + '"3/4/2024",A,\nNA,B,5" heel\n'),
        ("any", "2024-05-01", "Order Date,Price\n13/05/2024,1\n"),
    ).drop("slot")
    got = {(row.file_id, row.record_no): (row.day_first, row.order_ts, row.style_key, row.net_gmv) for row in uploads.import_regional_orders(files).collect()}
    at = _dt.datetime
    assert got == {
        (0, 1): (True, at(2024, 5, 2), "a", 10), (0, 2): (True, at(2024, 5, 13, 9, 30), "a", 0), (0, 3): (True, at(2024, 5, 14), "a", 1),
        (0, 4): (True, None, "b", 2), (0, 5): (True, at(2024, 5, 2), "b", 3),
        (1, 1): (False, at(2024, 2, 5), "a", 10), (1, 2): (False, None, "a", 1), (1, 3): (False, at(2024, 5, 13), "b", 2),
        (2, 1): (False, at(2024, 3, 4), "a", 0), (2, 2): (False, None, "b", 0),
    }


SALES = "Created On,Style ID,Final Price\n2024-05-01,S1,100\n2024-05-30,s1,50\n2024-05-31,S2,10\n"
RETURNS = "Return Date,Style ID,Quantity,Type\n2024-05-31,S1,2,RTO\n2024-05-31,S1,1,Customer\n"
CATALOG = "Style ID,STYLE ID,Brand,Live Date\nx,S1,Acme,2024-04-01\ny,,Acme,2024-04-01\nz,S3,NA,soon\n"


def test_catalog_files(spark):
    files = _files(spark, ("catalog", "2024-06-01", CATALOG), ("catalog", "2024-06-01", "Name,My SKU\nShirt,K9\n"), ("catalog", "2024-06-01", "Name\nShirt\n"))
    got = sorted(tuple(row) for row in uploads.import_catalog_files(files).collect())
    live = _dt.datetime(2024, 4, 1)
    assert got == [(0, 1, "S1", "s1", "Acme", live, live.date()), (0, 3, "S3", "s3", None, None, None), (1, 1, "K9", "k9", None, None, None)]


def _upload_folder(spark, tmp_path, *files) -> str:
    _files(spark, *files).write.parquet(str(tmp_path / "upload_files.parquet"))
    return str(tmp_path)


def test_reports_from_uploads_alone(spark, tmp_path):
    rejected = ("sales", "2024-07-09", "Created On,Price\n2024-05-01,1\n")
    folder = _upload_folder(spark, tmp_path, ("sales", "2024-05-31", SALES), rejected, ("returns", "2024-06-20", RETURNS), ("catalog", "2024-06-20", CATALOG))
    columns = ["style_id", "orders", "gmv", "units_returned", "age_days", "tag", "rto_share", "total_required"]
    # S1: 2 orders in 30 days, doubling demand: 3 units, 2.25 net of returns, 2.2 of safety stock.
    for _ in range(2):
        got = sorted(tuple(row) for row in jobs.upload_reports(spark, folder).select(columns).collect())
        assert got == [("S1", 2, 150.0, 3.0, 30, "NEW", 2 / 3, 5), ("S3", 0, 0.0, 0.0, None, "FLAT", None, None)]
    assert jobs.import_order_files(spark, folder).count() == 3


def test_a_file_sent_again_leaves_only_its_latest_version(spark, tmp_path):
    """Each slot's files come back rejected, empty, with a header alone, shorter, and unchanged; one more is new."""
    first = [(slot, "2024-06-01", text) for slot, text in (("sales", SALES), ("returns", RETURNS), ("catalog", CATALOG)) for _ in range(5)]
    lacking = {"sales": "Created On,Price\n2024-05-01,1\n", "returns": "Quantity\n1\n", "catalog": "Name\nShirt\n"}
    again = []
    for place, (slot, day, text) in enumerate(first):
        header, record = text.splitlines()[:2]
        again.append((slot, day, [lacking[slot], "", header, f"{header}\n{record}\n", text][place % 5]))
    again.append(("sales", "2024-06-02", SALES))
    folder = str(tmp_path)
    imports = {"sales": jobs.import_order_files, "returns": jobs.import_return_files, "catalog": jobs.import_catalog_files}
    plain = {"sales": uploads.import_order_files, "returns": uploads.import_return_files, "catalog": uploads.import_catalog_files}
    for delivery in (first, again, again):
        files = _files(spark, *delivery)
        files.write.mode("overwrite").parquet(f"{folder}/upload_files.parquet")
        for slot, run in imports.items():
            assert sorted(map(str, run(spark, folder).collect())) == sorted(map(str, plain[slot](files).collect())), slot
    assert {row.file_id for row in jobs.import_order_files(spark, folder).collect()} == {3, 4, 15}
    # Only one sales file had its second order left out: S1 sold 5 times, S3 never.
    orders = {row.style_id: row.orders for row in jobs.upload_reports(spark, folder).collect()}
    assert orders == {"S1": 5, "S3": 0}
    # A delivery of one file leaves the others.
    _files(spark, ("sales", "2024-06-03", "")).write.mode("overwrite").parquet(f"{folder}/upload_files.parquet")
    assert {row.file_id for row in jobs.import_order_files(spark, folder).collect()} == {3, 4, 15}


def test_uploads_without_a_catalog_list_the_styles_sold(spark, tmp_path):
    folder = _upload_folder(spark, tmp_path, ("sales", "2024-05-31", SALES))
    got = sorted((row.style_id, row.style_key, row.orders) for row in jobs.upload_reports(spark, folder).collect())
    assert got == [("s1", "s1", 2), ("s2", "s2", 1)]


def test_pivot_of_reasons_that_differ_in_case(spark):
    heatmap = spark.createDataFrame([("a", "Late", 2.0), ("a", "late", 1.0), ("b", "Size: S", 3.0)], "style_key string, reason string, units double")
    wide = returns.return_reason_pivot(heatmap, returns.pivot_reasons(heatmap))
    assert wide.columns == ["style_key", "Late", "Size: S", "late_2"]
    assert sorted(tuple(row) for row in wide.collect()) == [("a", 2.0, 0.0, 1.0), ("b", 0.0, 3.0, 0.0)]


def test_report_filters(spark):
    styles = spark.createDataFrame(
        [("STY1", "Active", "0-7d", "", "NEW"), ("sty12", "New", "0-7d", "High Returns", "FLAT"), ("XSTY1", "Active", "91d+", "", "FLAT")],
        "style_id string, status string, newness_bucket string, risk_flag string, tag string",
    )
    ids = lambda df: {row.style_id for row in df.collect()}
    assert ids(master.filter_master(styles)) == {"STY1", "sty12", "XSTY1"}
    assert ids(master.filter_master(styles, statuses=["Active"], search="^sty1")) == {"STY1"}
    assert ids(master.filter_master(styles, buckets=["0-7d"], risks=["High Returns"])) == {"sty12"}
    assert ids(watchlist.filter_watchlist(styles, tags=["FLAT"], search="y1$")) == {"XSTY1"}


def test_table_profile(spark):
    orders = spark.createDataFrame([(1, None), (2, ""), (2, None)], "order_line_id long, order_date string")
    got = sorted((tuple(row) for row in profile.table_profile({"orders": orders}).collect()), key=lambda row: row[2])
    assert got == [("orders", "order_line_id", 1, "bigint", 3, 0, False, True, False), ("orders", "order_date", 2, "string", 3, 2, True, False, False)]
