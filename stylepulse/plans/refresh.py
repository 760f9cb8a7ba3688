"""Scheduled refreshes: the daily report run and the incremental master table.

The daily run takes the day's conformed tables, builds the per-style base
once and derives the four reports from it. Each report is
written as the as-of day's partition of its table (dynamic partition
overwrite) plus a CSV export folder for that day, so a rerun or a restart
after a stop leaves exactly one complete copy per report and day.

The incremental master keeps per-key lifetime totals (orders, GMV, first and
last order, units returned), which are sums, minima and maxima and therefore
merge exactly: old totals plus the totals of rows that arrived since the
stored cutoff equal the totals over everything. The cutoff is stored in the
same snapshot as the table, so the two change together.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from stylepulse.functions.dates import ntz_literal
from stylepulse.operators import conform
from stylepulse.params import Params
from stylepulse.plans import forecast, master, returns, watchlist
from stylepulse.runtime import ensure_checkpoint_dir
from stylepulse.sources import csv_export, snapshots
from stylepulse.sources.exports import Exports
from stylepulse.sources.tables import AS_OF, write_day_partition

REFRESH_SCHEMA = StructType(
    [StructField("report", StringType()), StructField("as_of", DateType()), StructField("rows", LongType())]
)


def daily_report_refresh(
    spark: SparkSession, sales: DataFrame, rets: DataFrame, catalog: DataFrame, out_root: str, params: Params
) -> DataFrame:
    """Build and write master, watchlist, returns split and forecast for ``params.as_of``.

    ``sales``, ``rets`` and ``catalog`` are the conformed tables of the day's
    exports, already written (see ``stylepulse.sources.conformed``). Returns
    one row per report with its row count. Layout below ``out_root``:
    ``reports/<report>/as_of=<day>`` and ``exports/<report>/as_of=<day>`` (CSV).
    """
    # The base is one row per catalog style; keeping it lets the four reports
    # share one aggregation. Lost blocks are rebuilt from the conformed tables.
    base = master.style_base(sales, rets, catalog, params).persist(StorageLevel.MEMORY_AND_DISK)
    reports = {
        "master": master.master_from_base(base),
        "watchlist": watchlist.watchlist_from_base(base, params),
        "returns_split": returns.returns_split_from_base(base),
        "forecast": forecast.forecast_from_base(base, params),
    }
    counts = []
    try:
        for name, report in reports.items():
            written = write_day_partition(report, f"{out_root}/reports/{name}", params.as_of)
            csv_export.write_csv(written, f"{out_root}/exports/{name}/{AS_OF}={params.as_of.isoformat()}")
            counts.append((name, params.as_of, written.count()))
    finally:
        base.unpersist()
    return spark.createDataFrame(counts, REFRESH_SCHEMA)


CUTOFF_COL = "refreshed_through"
_GMV = "decimal(28,4)"


def _added(totals: DataFrame) -> DataFrame:
    """One row of lifetime totals per style key from several."""
    return totals.groupBy("style_key").agg(
        F.sum("orders").alias("orders"),
        F.sum("gmv").cast(_GMV).alias("gmv"),
        F.min("first_order_ts").alias("first_order_ts"),
        F.max("last_order_ts").alias("last_order_ts"),
        F.sum("units_returned").alias("units_returned"),
    )


def lifetime_totals(sales: DataFrame, rets: DataFrame, settled: Column) -> DataFrame:
    """Orders, GMV, first and last order and returned units per style key of conformed rows.

    Rows that are ``settled`` and others are totalled apart.
    """
    keys = "style_key", settled.alias("settled")
    sold = sales.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("net_gmv").cast(_GMV).alias("gmv"),
        F.min("order_ts").alias("first_order_ts"), F.max("order_ts").alias("last_order_ts"),
    )
    returned = rets.groupBy(*keys).agg(F.sum("units_returned").alias("units_returned"))
    return sold.unionByName(returned, allowMissingColumns=True)


def incremental_master_refresh(
    spark: SparkSession, state_root: str, exports: Exports, history: Callable[[], tuple[DataFrame, DataFrame]],
    catalog: DataFrame, params: Params, initial_cutoff: _dt.datetime,
) -> DataFrame:
    """The master table from stored totals and the rows that arrived since.

    The state holds the totals of every style key, listed or not, over all rows that
    arrived before its cutoff. A run parses the rows from the cutoff on (a filter on the
    raw ``ingested_at``, pushed to the scan), adds those before the latest arrival to
    the state and makes that the new cutoff. Rows of the latest moment are read again
    next time, since others of the same moment may still come. Only the first run calls
    ``history`` for the conformed sales and returns, to total those before ``initial_cutoff``.
    """
    arrived = F.col("ingested_at")

    def stored(rows: DataFrame, cutoff: _dt.datetime) -> DataFrame:
        return snapshots.commit(_added(rows).withColumn(CUTOFF_COL, ntz_literal(cutoff)), state_root)

    state = snapshots.read_current(spark, state_root)
    if state is None:
        old_sales, old_returns = (facts.where(arrived < ntz_literal(initial_cutoff)) for facts in history())
        state = stored(lifetime_totals(old_sales, old_returns, F.lit(True)).drop("settled"), initial_cutoff)
    marker = state.select(CUTOFF_COL).first()
    cutoff = marker[0] if marker else initial_cutoff
    orders, rets = (export.where(arrived >= ntz_literal(cutoff)) for export in (exports.orders, exports.returns))
    latest = orders.select(arrived).unionByName(rets.select(arrived)).agg(F.max(arrived)).first()[0] or cutoff
    ensure_checkpoint_dir(spark)
    new = lifetime_totals(conform.conform_orders(orders), conform.conform_returns(rets), arrived < ntz_literal(latest)).checkpoint()
    known = state.drop(CUTOFF_COL)
    if latest > cutoff:
        stored(known.unionByName(new.where("settled").drop("settled")), latest)
    totals = _added(known.unionByName(new.drop("settled")))
    sold, returned = totals.drop("units_returned"), totals.select("style_key", "units_returned")
    return master.master_from_base(master.base_from_activity(catalog, sold, returned, params, use_live_date=False))
