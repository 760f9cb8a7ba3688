"""What each order was sold at, against the list price of its day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def order_discounts(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each sales row with the list price of the newest listing live at its time, and the discount on it.

    Of listings that went live at the same moment the dearest counts. The list price is null where
    no listing with a price was live yet, or the order has no time or no style.

    A style's listings become one row of (live time, price) pairs before the join, so an order meets
    one row however often its style was listed, and repeated listings change nothing. A style
    with much of the orders is divided by Spark's skew handling, as the orders are the outer side.
    """
    listed = catalog.where("mrp > 0 AND live_ts IS NOT NULL AND style_key <> ''").groupBy("style_key", "live_ts").agg(F.max("mrp").alias("mrp"))
    prices = listed.groupBy("style_key").agg(F.sort_array(F.collect_list(F.struct("live_ts", "mrp"))).alias("prices"))
    live = F.filter("prices", lambda listing: listing.live_ts <= F.col("order_ts"))
    priced = sales.join(prices, "style_key", "left").withColumn("list_price", F.try_element_at(live, F.lit(-1)).mrp)
    discount = F.when(F.col("net_gmv") > 0, 1 - F.col("net_gmv").cast("double") / F.col("list_price").cast("double"))
    return priced.select("order_line_id", "order_ts", "style_key", "net_gmv", "list_price", discount.alias("discount"))
