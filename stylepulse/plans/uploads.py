"""Imports of uploaded CSV files into sales, returns and catalog rows.

Each file is decoded by its own encoding, split into records, and its roles
bound from its own header. Files missing a required role are rejected whole
(quarantined with the missing roles named); the records of accepted files are
conformed with the same rules as the export tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stylepulse.functions import date_number
from stylepulse.functions.dates import month_first, puts_day_first, with_parsed_date
from stylepulse.functions.keys import with_style_key
from stylepulse.operators import headers as hdr
from stylepulse.operators.conform import rto_flag, return_type_label, returned_units, sales_amount
from stylepulse.sources import uploads


def upload_encoding(files: DataFrame) -> DataFrame:
    """Encoding, decoded character count and line count of each uploaded file."""
    decoded = uploads.decode_files(files.select("file_id", "content"))
    return decoded.select(
        "file_id",
        "encoding",
        F.char_length("text").cast("bigint").alias("n_chars"),
        uploads.line_count(F.col("text")).alias("n_lines"),
    )


def file_headers(files: DataFrame) -> DataFrame:
    """One row per uploaded file: ``file_id``, ``slot``, ``header`` (array; null
    for a file without a header line)."""
    return uploads.file_records(files.select("file_id", "slot", "content")).select("file_id", "slot", "header")


def header_rows(files: DataFrame) -> DataFrame:
    """One row per header field: ``file_id``, ``slot``, ``column_no``, ``header``."""
    return uploads.header_fields(files.select("file_id", "slot", "content")).select("file_id", "slot", "column_no", "header")


def project_roles(files: DataFrame) -> DataFrame:
    return hdr.project_roles(file_headers(files))


def _value(position: Column, fields: Column | None = None) -> Column:
    """The cell value at a bound position of the record; null when unbound."""
    fields = F.col("fields") if fields is None else fields
    return F.when(position.isNotNull(), uploads.cell_value(F.try_element_at(fields, position)))


def _bind(files: DataFrame, slot: str, per_records: Callable[[Column], dict[str, Column]] | None = None) -> DataFrame:
    """Records of the slot's files with role positions and the missing required roles."""

    def per_file(header: Column) -> dict[str, Column]:
        positions = hdr.role_positions(slot, header)
        cols = {f"__pos_{r}": p for r, p in positions.items()}
        cols["missing_roles"] = F.filter(
            F.array(*[F.when(positions[r].isNull(), F.lit(r)) for r in hdr.REQUIRED_ROLES[slot]]), lambda m: m.isNotNull()
        )
        return cols

    return uploads.split_records(
        files.where(F.col("slot") == slot).select("file_id", "file_name", "slot", "content"),
        per_file,
        accept=lambda: F.size("missing_roles") == 0,
        per_records=per_records,
    )


def quarantined_files(files: DataFrame) -> DataFrame:
    """Upload files rejected for a missing required role, with the roles named."""
    heads = file_headers(files)
    parts = []
    for slot in hdr.ROLES_BY_SLOT:
        positions = hdr.role_positions(slot, F.col("header"))
        missing = F.filter(
            F.array(*[F.when(positions[r].isNull(), F.lit(r)) for r in hdr.REQUIRED_ROLES[slot]]), lambda m: m.isNotNull()
        )
        # Emitted through a generator, not a filter, so the header split is not repeated.
        rejected = F.when(F.size(missing) > 0, F.array(missing)).otherwise(F.array().cast("array<array<string>>"))
        parts.append(
            heads.where(F.col("slot") == slot).select("file_id", "slot", F.explode(rejected).alias("missing_roles"))
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _cells(bound: DataFrame, roles: dict[str, str], *kept: str) -> DataFrame:
    """Project each bound role's cell value (output name -> role) as a column beside the ``kept`` ones.

    Values are materialized in their own projection so that the parsers
    below read a column instead of re-expanding the extraction."""
    return bound.select(
        "file_id", "record_no", *kept, *[_value(F.col(f"__pos_{role}")).alias(name) for name, role in roles.items()]
    )


_ORDER_CELLS = {"date_text": "date", "style_id": "style", "price_text": "price"}


def import_order_files(files: DataFrame) -> DataFrame:
    """Sales facts from accepted sales uploads, one row per data record."""
    return _sales_facts(_cells(_bind(files, "sales"), _ORDER_CELLS))


def import_regional_orders(files: DataFrame) -> DataFrame:
    """Sales facts as ``import_order_files`` gives, with ``day_first``: whether the file's dates put the day first.

    That is worked out per file from the dates that only one order can read. ``files``
    are all sales files.
    """
    def date_order(records: Column) -> dict[str, Column]:
        dates = F.transform(records, lambda record: _value(F.col("__pos_date"), uploads.fields_of(record)))
        return {"day_first": puts_day_first(dates)}

    bound = _bind(files.withColumn("slot", F.lit("sales")), "sales", date_order)
    cells = _cells(bound, _ORDER_CELLS, "day_first")
    return _sales_facts(cells.withColumn("date_text", month_first(F.col("date_text"), F.col("day_first"))), "day_first")


def _sales_facts(cells: DataFrame, *kept: str) -> DataFrame:
    typed = with_style_key(with_parsed_date(cells, "date_text", "order_ts"), "style_id", "style_key")
    return typed.select(
        "file_id",
        "record_no",
        *kept,
        "order_ts",
        F.to_date("order_ts").alias("order_date"),
        date_number(F.to_date("order_ts")).alias("order_date_num"),
        "style_id",
        "style_key",
        F.lit(1).cast("bigint").alias("net_units"),
        sales_amount(F.col("price_text")).alias("net_gmv"),
    )


def import_return_files(files: DataFrame) -> DataFrame:
    """Return facts from accepted returns uploads, one row per data record."""
    cells = _cells(
        _bind(files, "returns"),
        {"date_text": "date", "style_id": "style", "qty_text": "quantity", "type_text": "type", "reason": "reason"},
    )
    typed = with_style_key(with_parsed_date(cells, "date_text", "return_ts"), "style_id", "style_key")
    typed = typed.withColumn("return_type", return_type_label(F.col("type_text")))
    return typed.select(
        "file_id",
        "record_no",
        "return_ts",
        F.to_date("return_ts").alias("return_date"),
        date_number(F.to_date("return_ts")).alias("return_date_num"),
        "style_id",
        "style_key",
        returned_units(F.col("qty_text")).alias("units_returned"),
        "return_type",
        rto_flag(F.col("return_type")).alias("is_rto"),
        "reason",
    )


def import_catalog_files(files: DataFrame) -> DataFrame:
    """Listings from accepted catalog uploads; records without a style id are dropped."""
    cells = _cells(_bind(files, "catalog"), {"style_id": "style", "brand": "brand", "date_text": "live_date"})
    cells = cells.where(F.col("style_id").isNotNull())
    typed = with_style_key(with_parsed_date(cells, "date_text", "live_ts"), "style_id", "style_key")
    return typed.select(
        "file_id",
        "record_no",
        "style_id",
        "style_key",
        "brand",
        "live_ts",
        F.to_date("live_ts").alias("live_date"),
    )


# Validation messages of the upload checks.
EMPTY_FILE = "CSV file is empty"
SALES_NO_DATE = "No date column found. Expected column containing 'date', 'created', or 'order'"
SALES_NO_STYLE = "No style column found. Expected column containing 'style', 'product', 'code', or 'id'"
RETURNS_NO_DATE = "No date column found"
RETURNS_NO_STYLE = "No style column found"
RETURNS_NO_QTY = "No quantity column found. Returns data should have quantity column"
SALES_DATE_KEYWORDS = ["date", "created", "order", "dispatch"]
SALES_STYLE_KEYWORDS = ["style", "product", "code", "id", "article"]
RETURNS_DATE_KEYWORDS = ["date", "return", "created", "registered"]
RETURNS_STYLE_KEYWORDS = ["style", "product", "code", "id"]
RETURNS_QTY_KEYWORDS = ["qty", "quantity", "units"]


def _any_header(header: Column, keywords: list[str]) -> Column:
    return F.exists(header, lambda h: hdr._contains_any(F.lower(h), keywords))


def validate_upload_files(files: DataFrame) -> DataFrame:
    """Per sales or returns file: ``is_valid`` and the ordered error messages."""
    checked = files.where(F.col("slot").isin("sales", "returns")).select("file_id", "slot", "content")
    decoded = uploads.decode_files(checked)
    recs = decoded.select("file_id", "slot", uploads.records_of(F.col("text")).alias("__records"))
    heads = recs.select(
        "file_id",
        "slot",
        (F.size("__records") > 1).alias("__has_data"),
        F.when(F.size("__records") > 0, F.transform(uploads.fields_of(F.element_at("__records", 1)), uploads.unquote))
        .otherwise(F.array().cast("array<string>"))
        .alias("header"),
    )
    # Unparseable values in each sales file's first header containing 'date'.
    date_pos = F.array_position(F.transform("header", lambda h: F.lower(h).contains("date")), F.lit(True))
    recs_sales = uploads.split_records(
        checked.where(F.col("slot") == "sales"),
        lambda header: {"__date_pos": F.array_position(F.transform(header, lambda h: F.lower(h).contains("date")), F.lit(True))},
        accept=lambda: F.col("__date_pos") > 0,
    )
    values = recs_sales.select(
        "file_id", uploads.cell_value(F.try_element_at("fields", F.col("__date_pos").cast("int"))).alias("value")
    )
    parsed = with_parsed_date(values.where(F.col("value").isNotNull()), "value", "value_ts")
    bad = parsed.groupBy("file_id").agg(F.count_if(F.col("value_ts").isNull()).alias("__bad"))
    joined = heads.join(bad, "file_id", "left")
    date_header = F.element_at("header", date_pos.cast("int"))
    sales_errors = F.array(
        F.when(~_any_header(F.col("header"), SALES_DATE_KEYWORDS), F.lit(SALES_NO_DATE)),
        F.when(~_any_header(F.col("header"), SALES_STYLE_KEYWORDS), F.lit(SALES_NO_STYLE)),
        F.when(
            F.coalesce(F.col("__bad"), F.lit(0)) > 0,
            F.concat(F.lit("Date column '"), date_header, F.lit("' has "), F.col("__bad").cast("string"), F.lit(" unparseable values")),
        ),
    )
    returns_errors = F.array(
        F.when(~_any_header(F.col("header"), RETURNS_DATE_KEYWORDS), F.lit(RETURNS_NO_DATE)),
        F.when(~_any_header(F.col("header"), RETURNS_STYLE_KEYWORDS), F.lit(RETURNS_NO_STYLE)),
        F.when(~_any_header(F.col("header"), RETURNS_QTY_KEYWORDS), F.lit(RETURNS_NO_QTY)),
    )
    errors = (
        F.when(~F.col("__has_data"), F.array(F.lit(EMPTY_FILE)))
        .when(F.col("slot") == "sales", F.filter(sales_errors, lambda e: e.isNotNull()))
        .otherwise(F.filter(returns_errors, lambda e: e.isNotNull()))
    )
    return joined.select("file_id", "slot", errors.alias("errors")).select(
        "file_id", "slot", (F.size("errors") == 0).alias("is_valid"), "errors"
    )
