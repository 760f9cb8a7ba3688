"""Uploaded CSV files: encodings, record splitting, role binding and header rules.

File contents here are made up for the tests.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import functions as F

from stylepulse.functions.keys import style_key
from stylepulse.operators import headers
from stylepulse.plans import uploads as plans
from stylepulse.sources import uploads
from stylepulse.streaming.ingest import UPLOAD_FILES_SCHEMA

WHEN = _dt.datetime(2024, 6, 1)


def files(spark, rows):
    return spark.createDataFrame(
        [(i, slot, f"f{i}.csv", WHEN, content) for i, (slot, content) in enumerate(rows, start=1)], UPLOAD_FILES_SCHEMA
    )


def test_same_text_in_every_encoding(spark):
    text = "Style ID,Brand\r\nSTY1,Café\r\nSTY2,Crème"
    encoded = [
        text.encode("utf-8"),
        b"\xef\xbb\xbf" + text.encode("utf-8"),
        text.encode("latin-1"),
        b"\xff\xfe" + text.encode("utf-16-le"),
        b"\xfe\xff" + text.encode("utf-16-be"),
    ]
    df = files(spark, [("catalog", b) for b in encoded])
    got = {r["file_id"]: (r["encoding"], r["n_chars"], r["n_lines"]) for r in plans.upload_encoding(df).collect()}
    assert [got[i][0] for i in range(1, 6)] == ["utf-8", "utf-8-bom", "latin-1", "utf-16", "utf-16"]
    assert {v[1:] for v in got.values()} == {(len(text), 3)}
    cells = uploads.csv_cells(df).where(F.col("column_no") == 2).select("file_id", "value").collect()
    assert {(r["value"]) for r in cells} == {"Café", "Crème"}


def test_line_counts(spark):
    df = files(spark, [("sales", b""), ("sales", b"a\n"), ("sales", b"a\nb"), ("sales", b"a\r\nb\r\n")])
    got = {r["file_id"]: r["n_lines"] for r in plans.upload_encoding(df).collect()}
    assert got == {1: 0, 2: 1, 3: 2, 4: 2}


def test_csv_cells_quotes_na_and_short_records(spark):
    content = (
        'Style ID,Name,Price\r\n'
        'STY1,"Shirt, blue","1,299"\r\n'
        'STY2,"He said ""hi""\nthen left",NA\r\n'
        'STY3\r\n'
        ',#N/A,-\n'
        'STY4,a,b,extra\n'
        '\n'
    ).encode("utf-8")
    df = files(spark, [("catalog", content), ("catalog", b""), ("catalog", b"only,header\n")])
    rows = {(r["record_no"], r["column_no"]): (r["header"], r["value"]) for r in uploads.csv_cells(df).collect()}
    assert rows[(1, 2)] == ("Name", "Shirt, blue")
    assert rows[(1, 3)] == ("Price", "1,299")
    assert rows[(2, 2)] == ("Name", 'He said "hi"\nthen left')
    assert rows[(2, 3)] == ("Price", None)
    assert rows[(3, 1)] == ("Style ID", "STY3") and rows[(3, 2)] == ("Name", None) and rows[(3, 3)] == ("Price", None)
    assert rows[(4, 1)] == ("Style ID", None) and rows[(4, 2)] == ("Name", None) and rows[(4, 3)] == ("Price", "-")
    assert rows[(5, 4)] == (None, "extra")
    assert max(r for r, _ in rows) == 5  # the final empty line is no record; empty files give nothing


def test_role_binding_and_rejection(spark):
    sales = "Brand ID,Date,Created On,style id,STYLE ID,Final Price\n1,2024-01-02,2024-01-03,a,B,100\n"
    no_style = "Created On,Price\n2024-01-03,5\n"
    returns = "Return Date,Style_ID,Qty,Return Type,Reason\n2024-01-05,x,one,RTO Delivered,Size\n"
    catalog = "Brand ID,Product Name,brand\n7,Tee,Acme\n"
    df = files(spark, [("sales", sales.encode()), ("sales", no_style.encode()), ("returns", returns.encode()),
                       ("catalog", catalog.encode())])
    roles = {(r["file_id"], r["role"]): (r["header"], r["column_no"]) for r in plans.project_roles(df).collect()}
    assert roles[(1, "date")] == ("Created On", 3)  # 'created on' outranks 'date'
    assert roles[(1, "style")] == ("STYLE ID", 5)  # among equal headers the last wins
    assert (2, "style") not in roles and roles[(2, "price")] == ("Price", 2)
    assert roles[(3, "type")] == ("Return Type", 4)
    assert roles[(4, "style")] == ("Brand ID", 1)  # loose match: leftmost header with 'id'
    imported = plans.import_order_files(df).collect()
    assert [(r["file_id"], r["style_key"], float(r["net_gmv"])) for r in imported] == [(1, "b", 100.0)]
    rejected = {r["file_id"]: r["missing_roles"] for r in plans.quarantined_files(df).collect()}
    assert rejected == {2: ["style"]}
    ret = plans.import_return_files(df).collect()[0]
    assert (ret["units_returned"], ret["return_type"], ret["is_rto"], ret["reason"]) == (1.0, "RTO Delivered", True, "Size")


def test_header_cleaning_and_standard_names(spark):
    df = spark.createDataFrame(
        [(1, "sales", 1, "style_id"), (1, "sales", 2, "final price (₹)"), (1, "sales", 3, "Qty Returned"),
         (1, "sales", 4, "Style-ID"), (1, "sales", 5, "order date"), (1, "sales", 6, "Created On"), (1, "sales", 7, "Size")],
        "file_id long, slot string, column_no int, header string",
    )
    cleaned = {r["column_no"]: r["cleaned"] for r in headers.clean_headers(df).collect()}
    assert cleaned[1] == "Styleid" and cleaned[2] == "Final Price" and cleaned[3] == "Qty Returned"
    assert cleaned[4] == "Styleid_4"  # repeated cleaned names become distinct
    named = {r["column_no"]: r["name"] for r in headers.standardize_headers(df).collect()}
    assert named[1] == "StyleID" and named[4] == "Style-ID"  # the alias-equal header keeps the name
    assert named[5] == "OrderDate" and named[6] == "Created On"  # the leftmost keeps it when none is an alias
    assert named[2] == "Price" and named[3] == "Quantity" and named[7] == "Size"


def test_cleaned_headers_keep_digits_alone_of_all_numbers(spark):
    texts = {"Size ½ Ⅳ x²": "Size X", "preis_٣ 4": "Preis٣ 4"}
    rows = spark.createDataFrame([(1, n, text) for n, text in enumerate(texts)], "file_id long, column_no int, header string")
    assert {row.header: row.cleaned for row in headers.clean_headers(rows).collect()} == texts


def test_validation_messages(spark):
    bad_dates = "Order Date,Style ID\nnot a date,A\n2024-01-01,B\n#N/A,C\n13/45/2024,D\n"
    df = files(spark, [("sales", bad_dates.encode()), ("sales", b"Order Date,Style ID\n"),
                       ("returns", b"When,Item\n1,2\n"), ("catalog", b"Style ID\nA\n")])
    got = {r["file_id"]: (r["is_valid"], r["errors"]) for r in plans.validate_upload_files(df).collect()}
    assert got[1] == (False, ["Date column 'Order Date' has 2 unparseable values"])
    assert got[2] == (False, ["CSV file is empty"])
    assert got[3] == (False, ["No date column found", "No style column found",
                              "No quantity column found. Returns data should have quantity column"])
    assert 4 not in got


def test_csv_file_reader_groups_encodings_and_layouts(spark):
    import os
    import tempfile

    from stylepulse.sources.csv_files import FILE_COL, by_name, read_csv_files

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    text_a = "Style ID,Brand\r\nSTY1,Café\r\nSTY2,NA\r\n"
    text_b = 'Created On,Style ID,Final Price\n2024-01-02,"a, b",100\n'
    blobs = {
        "a_utf8.csv": text_a.encode("utf-8"),
        "a_bom.csv": b"\xef\xbb\xbf" + text_a.encode("utf-8"),
        "a_latin1.csv": text_a.encode("latin-1"),
        "a_utf16.csv": b"\xff\xfe" + text_a.encode("utf-16-le"),
        "b.csv": text_b.encode("utf-8"),
        "wide.csv": b"Style ID\nSTY1,more,\"two\nlines\"\nSTY2\n",
        "empty.csv": b"",
    }
    for name, blob in blobs.items():
        with open(os.path.join(folder, name), "wb") as out:
            out.write(blob)
    # Many layouts don't make a longer plan.
    for n in range(40):
        blobs[f"n{n}.csv"] = f"Style ID,Own {n}\nSTY{n},{n}\n".encode()
        with open(os.path.join(folder, f"n{n}.csv"), "wb") as out:
            out.write(blobs[f"n{n}.csv"])
    records = read_csv_files(spark, folder)
    assert records._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 2
    rows = by_name(records, "Style ID", "brand", "Final Price", "Own 7").collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(os.path.basename(r[FILE_COL]), []).append(r.asDict())
    for name in ("a_utf8.csv", "a_bom.csv", "a_latin1.csv", "a_utf16.csv"):
        got = sorted((r["Style ID"], r["brand"]) for r in by_file[name])
        assert got == [("STY1", "Café"), ("STY2", None)], name
    assert [(r["Style ID"], r["Final Price"], r["brand"]) for r in by_file["b.csv"]] == [("a, b", "100", None)]
    assert [(r["Style ID"], r["Own 7"]) for r in by_file["n7.csv"]] == [("STY7", "7")] and by_file["n8.csv"][0]["Own 7"] is None
    wide = [r["cells"] for r in records.where(f"{FILE_COL} like '%/wide.csv'").collect()]
    assert wide == [["STY1", "more", "two\nlines"], ["STY2", None, None]]
    assert "empty.csv" not in by_file


def _cells(spark, *contents: bytes) -> dict[int, list[list[str | None]]]:
    """Cells by file and record of made-up CSV files."""
    uploaded = _dt.datetime(2024, 12, 1)
    rows = [(n, "sales", f"{n}.csv", uploaded, bytearray(content)) for n, content in enumerate(contents)]
    files = spark.createDataFrame(rows, "file_id long, slot string, file_name string, uploaded_at timestamp_ntz, content binary")
    found: dict[int, list[list[str | None]]] = {}
    for row in uploads.csv_cells(files).orderBy("file_id", "record_no", "column_no").collect():
        records = found.setdefault(row.file_id, [])
        if row.column_no == 1:
            records.append([])
        records[-1].append(row.value)
    return found


def test_quotes_count_only_at_the_start_of_a_field(spark):
    found = _cells(
        spark, b'id,note\nA,5" heel\nB,6" heel\n', b'id,note\nA,"two\nlines, one ""field"""\n', b'id,note\nA,"quoted" end\nB,"never closed\nC,x\n',
    )
    assert found[0] == [["A", '5" heel'], ["B", '6" heel']]
    assert found[1] == [["A", 'two\nlines, one "field"']]
    assert found[2] == [["A", "quoted end"], ["B", '"never closed'], ["C", "x"]]


def test_a_cut_utf16_file_is_still_read(spark):
    content = b"\xff\xfe" + "id,note\nA,x\nB,yz".encode("utf-16-le")
    found = _cells(spark, content[:-1], b"id\nC\n")
    assert found[0] == [["A", "x"], ["B", "y�"]] and found[1] == [["C"]]


def test_keys_of_numbers_with_large_exponents(spark):
    texts = {"0e20000": "0", "1e20000": "1" + "0" * 20000, "10e99999999999": "1e100000000000", "1e100000000000": "1e100000000000", "5e-20000": "5e-20000", "0.0e-5": "0"}
    df = spark.createDataFrame([(text,) for text in texts], "text string").select("text", style_key(F.col("text")).alias("key"))
    assert {row.text: row.key for row in df.collect()} == texts
