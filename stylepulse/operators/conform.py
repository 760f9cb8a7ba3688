"""Conforming projections: raw export rows to typed fact and listing tables.

Each function is a single narrow projection (no shuffle) built from native
expressions, so it fuses into the scan's whole-stage codegen and keeps every
input row: a bad date becomes a null date, a bad price becomes 0, and
repeated rows stay, because every export row is one unit sold or returned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stylepulse.functions import date_number, plain_number, utrim_column
from stylepulse.functions.dates import with_parsed_date
from stylepulse.functions.keys import with_style_key

SALES_COLUMNS = [
    "order_line_id", "order_ts", "order_date", "order_date_num", "style_id", "style_key",
    "sku", "brand", "net_units", "net_gmv", "ingested_at",
]
RETURNS_COLUMNS = [
    "return_line_id", "order_line_id", "return_ts", "return_date", "return_date_num", "style_id",
    "style_key", "units_returned", "return_type", "is_rto", "reason", "brand", "ingested_at",
]
CATALOG_COLUMNS = [
    "style_id", "style_key", "brand", "category", "product_name", "live_ts", "live_date", "mrp",
]

UNKNOWN_RETURN_TYPE = "(Unknown)"


def sales_amount(raw: Column) -> Column:
    """Selling price text as decimal(18,4); anything but a plain number is 0."""
    return F.coalesce(plain_number(raw, "decimal(18,4)"), F.lit(0).cast("decimal(18,4)"))


def returned_units(raw: Column) -> Column:
    """Returned quantity text as a double; anything but a plain number is 1."""
    return F.coalesce(plain_number(raw, "double"), F.lit(1.0))


def return_type_label(raw: Column) -> Column:
    """The return type as written, ``(Unknown)`` when null or blank."""
    return F.when(F.coalesce(utrim_column(raw), F.lit("")) == "", F.lit(UNKNOWN_RETURN_TYPE)).otherwise(raw)


def rto_flag(return_type: Column) -> Column:
    """Undelivered parcel (return to origin): the type contains ``rto`` in any case."""
    return F.coalesce(F.lower(return_type).contains("rto"), F.lit(False))


def size_label(raw: Column) -> Column:
    return F.upper(utrim_column(raw))


def conform_orders(orders: DataFrame, day_first: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed sales facts, one unit per export row; the columns ``keep`` are copied."""
    typed = orders.select(
        F.col("order_line_id").cast("bigint").alias("order_line_id"),
        "created_on",
        "style_id",
        "size",
        "brand",
        "final_amount",
        F.col("ingested_at").cast("timestamp_ntz").alias("ingested_at"),
        *keep,
    )
    typed = with_style_key(with_parsed_date(typed, "created_on", "order_ts", day_first), "style_id", "style_key")
    return typed.withColumn("order_date", F.to_date("order_ts")).select(
        "order_line_id",
        "order_ts",
        "order_date",
        date_number(F.col("order_date")).alias("order_date_num"),
        "style_id",
        "style_key",
        size_label(F.col("size")).alias("sku"),
        "brand",
        F.lit(1).cast("bigint").alias("net_units"),
        sales_amount(F.col("final_amount")).alias("net_gmv"),
        "ingested_at",
        *keep,
    )


def conform_returns(returns: DataFrame, day_first: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed return facts with quantity and type defaults; the columns ``keep`` are copied."""
    typed = returns.select(
        F.col("return_line_id").cast("bigint").alias("return_line_id"),
        F.col("order_line_id").cast("bigint").alias("order_line_id"),
        "return_registered_on",
        "style_id",
        "quantity",
        return_type_label(F.col("return_type")).alias("return_type"),
        F.col("return_reason").alias("reason"),
        "brand",
        F.col("ingested_at").cast("timestamp_ntz").alias("ingested_at"),
        *keep,
    )
    typed = with_style_key(with_parsed_date(typed, "return_registered_on", "return_ts", day_first), "style_id", "style_key")
    return typed.withColumn("return_date", F.to_date("return_ts")).select(
        "return_line_id",
        "order_line_id",
        "return_ts",
        "return_date",
        date_number(F.col("return_date")).alias("return_date_num"),
        "style_id",
        "style_key",
        returned_units(F.col("quantity")).alias("units_returned"),
        "return_type",
        rto_flag(F.col("return_type")).alias("is_rto"),
        "reason",
        "brand",
        "ingested_at",
        *keep,
    )


def conform_catalog(catalog: DataFrame, day_first: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed listings; rows without a style id are dropped, and the columns ``keep`` are copied."""
    typed = catalog.where(F.col("style_id").isNotNull())
    typed = with_style_key(with_parsed_date(typed, "first_updated", "live_ts", day_first), "style_id", "style_key")
    return typed.select(
        "style_id",
        "style_key",
        "brand",
        "category",
        "product_name",
        "live_ts",
        F.to_date("live_ts").alias("live_date"),
        plain_number(F.col("mrp"), "decimal(18,4)").alias("mrp"),
        *keep,
    )
