"""Repaired sales and returns: repeats and resends removed, missing styles and misplaced zeros mended.

An export holds lines more than once, lines whose style id is blank, and prices a hundred times too
high because zeros slipped in. The reports count what the export says; the tables made here hold
each line once, with the values it most likely had, beside those it was sent with.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stylepulse.functions.keys import with_style_key
from stylepulse.operators.conform import sales_amount
from stylepulse.params import Params
from stylepulse.plans.master import base_from_activity

#: A price this many times the usual one of its style has misplaced zeros.
UNUSUAL_FACTOR = 100


def _newest(rows: DataFrame, line: str, columns: list[str]) -> DataFrame:
    """One row per ``line``, from its rows received last; of several each column has its smallest value.

    These are minima, so repeats within a task are merged before the shuffle.
    """
    received = F.col("ingested_at")
    last_first = [received.isNull().alias("untimed"), (F.expr("TIMESTAMP_NTZ '1970-01-01'") - received).alias("age")]

    def smallest(column: str) -> Column:
        value = F.col(column)
        return F.min(F.struct(*last_first, value.isNull().alias("missing"), value.alias("value"))).value.alias(column)

    return rows.groupBy(line).agg(*[smallest(column) for column in columns])


def newest_order_lines(orders: DataFrame) -> DataFrame:
    """Each order line of the raw export once, as received last."""
    typed = with_style_key(
        orders.select(
            "order_line_id", "style_id", "seller_sku", sales_amount(F.col("final_amount")).alias("net_gmv"),
            F.col("ingested_at").cast("timestamp_ntz").alias("ingested_at"),
        ),
        "style_id", "style_key",
    )
    return _newest(typed, "order_line_id", ["style_key", "seller_sku", "net_gmv"])


def newest_return_lines(returns: DataFrame) -> DataFrame:
    """Each line of the conformed returns once, as received last."""
    return _newest(returns, "return_line_id", ["style_key", "order_line_id", "units_returned"])


def _with_styles(lines: DataFrame, by: str, styles: DataFrame) -> DataFrame:
    """Lines with a blank style take that of their ``by`` in ``styles``; ``sent_style_key`` keeps the old one.

    Only the lines in question are joined; the others stay where they are.
    """
    lines = lines.withColumn("sent_style_key", F.col("style_key"))
    blank = (F.col("style_key") == "") & F.col(by).isNotNull()
    found = styles.select(by, F.col("style_key").alias("found"))
    filled = lines.where(blank).join(found, by, "left").withColumn("style_key", F.coalesce("found", "style_key"))
    return lines.where(~blank).unionByName(filled.drop("found"))


def with_styles_of_skus(lines: DataFrame) -> DataFrame:
    """Order lines with a blank style take the one that most lines of their SKU have (of equals the smallest)."""
    counts = lines.where("style_key <> ''").groupBy("seller_sku", "style_key").agg(F.count(F.lit(1)).alias("lines"))
    usual = counts.groupBy("seller_sku").agg(F.min(F.struct(-F.col("lines"), "style_key")).style_key.alias("style_key"))
    return _with_styles(lines, "seller_sku", usual)


def with_styles_of_orders(return_lines: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Return lines with a blank style take that of the order line they belong to."""
    return _with_styles(return_lines, "order_line_id", order_lines)


def unusual_prices(lines: DataFrame, factor: int = UNUSUAL_FACTOR) -> DataFrame:
    """Prices at least ``factor`` times the median positive price of their style, with that median.

    Lines are counted by style and price first, so a style's window holds its different prices only.
    """
    prices = lines.where("net_gmv > 0").groupBy("style_key", "net_gmv").agg(F.count(F.lit(1)).alias("lines"))
    style = Window.partitionBy("style_key")
    up_to = 2 * F.sum("lines").over(style.orderBy("net_gmv"))
    ranked = prices.select("style_key", "net_gmv", up_to.alias("twice_up_to"), F.sum("lines").over(style).alias("all"))
    # The middle two lines; they are the same one where the count is odd.
    lower = F.min(F.when(F.col("twice_up_to") >= F.col("all"), F.col("net_gmv"))).over(style)
    upper = F.min(F.when(F.col("twice_up_to") > F.col("all"), F.col("net_gmv"))).over(style)
    median = ((lower + upper) * F.lit(Decimal("0.5"))).cast("decimal(20,5)")
    return ranked.select("style_key", "net_gmv", median.alias("usual")).where(F.col("net_gmv") >= factor * F.col("usual"))


def with_usual_prices(lines: DataFrame, unusual: DataFrame) -> DataFrame:
    """Order lines whose price is in ``unusual`` get the usual one; ``sent_net_gmv`` keeps the old one."""
    priced = lines.join(unusual, ["style_key", "net_gmv"], "left")
    return priced.select(
        "order_line_id", "seller_sku", "style_key", "sent_style_key",
        F.coalesce("usual", "net_gmv").cast("decimal(20,5)").alias("net_gmv"), F.col("net_gmv").alias("sent_net_gmv"),
    )


def changes(order_lines: DataFrame, return_lines: DataFrame) -> DataFrame:
    """Every style and price that was mended: table, line, field, and its old and new value as text."""

    def changed(lines: DataFrame, table: str, line: str, field: str) -> DataFrame:
        old, new = F.col(f"sent_{field}"), F.col(field)
        return lines.where(old != new).select(
            F.lit(table).alias("table"), F.col(line).alias("line_id"), F.lit(field).alias("field"),
            old.cast("string").alias("old_value"), new.cast("string").alias("new_value"),
        )

    return (
        changed(order_lines, "orders", "order_line_id", "style_key")
        .unionByName(changed(order_lines, "orders", "order_line_id", "net_gmv"))
        .unionByName(changed(return_lines, "returns", "return_line_id", "style_key"))
    )


def cleaned_master_table(
    order_lines: DataFrame, return_lines: DataFrame, catalog: DataFrame, sales: DataFrame, params: Params
) -> DataFrame:
    """The master table's figures over the repaired lines, with orders and GMV of the plain ``sales`` beside them."""
    never = F.lit(None).cast("timestamp_ntz")
    totals = lambda rows: rows.groupBy("style_key").agg(F.count(F.lit(1)).alias("orders"), F.sum("net_gmv").alias("gmv"))
    sold = totals(order_lines).withColumns({"first_order_ts": never, "last_order_ts": never})
    returned = return_lines.groupBy("style_key").agg(F.sum("units_returned").alias("units_returned"))
    raw = totals(sales).select("style_key", F.col("orders").alias("raw_orders"), F.col("gmv").cast("double").alias("raw_gmv"))
    report = base_from_activity(catalog, sold, returned, params, use_live_date=False)
    return report.join(raw, "style_key", "left").select(
        "style_id", "style_key", "orders", "gmv", "units_returned", "return_pct", "risk_flag",
        F.coalesce("raw_orders", F.lit(0).cast("bigint")).alias("raw_orders"), F.coalesce("raw_gmv", F.lit(0.0)).alias("raw_gmv"),
    )
