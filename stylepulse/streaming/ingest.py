"""Streaming ingest of export rows and running daily totals.

Exports land as Parquet files in a landing folder, in arrival order. The
file source reads the oldest files first, ``files_per_batch`` per
micro-batch, and records in its checkpoint which files each batch took.

* ``start_ingest`` conforms each micro-batch and appends it with the Parquet
  file sink. The sink commits a batch's files in its own log only after the
  checkpoint records the batch, and readers of the folder see only committed
  files, so a stop at any point followed by a restart from the checkpoint
  neither loses nor repeats a row. Late rows are ordinary rows here.
* ``start_daily_totals`` keeps orders and GMV per order day in the state
  store (no watermark: a late row still updates its own day) and publishes
  the complete totals after every micro-batch as a snapshot versioned by the
  batch id, so re-running a batch after a failure rewrites the same version.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType, TimestampNTZType

from stylepulse.operators.conform import conform_orders
from stylepulse.sources import snapshots

ORDER_EXPORT_SCHEMA = StructType(
    [
        StructField("order_line_id", LongType()),
        StructField("created_on", StringType()),
        StructField("style_id", StringType()),
        StructField("seller_sku", StringType()),
        StructField("size", StringType()),
        StructField("brand", StringType()),
        StructField("final_amount", StringType()),
        StructField("ingested_at", TimestampNTZType()),
    ]
)
RETURN_EXPORT_SCHEMA = StructType(
    [
        StructField("return_line_id", LongType()),
        StructField("order_line_id", LongType()),
        StructField("return_registered_on", StringType()),
        StructField("style_id", StringType()),
        StructField("quantity", StringType()),
        StructField("return_type", StringType()),
        StructField("return_reason", StringType()),
        StructField("brand", StringType()),
        StructField("ingested_at", TimestampNTZType()),
    ]
)
UPLOAD_FILES_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("slot", StringType()),
        StructField("file_name", StringType()),
        StructField("uploaded_at", TimestampNTZType()),
        StructField("content", BinaryType()),
    ]
)


# Files per micro-batch: large enough for throughput, small enough that a
# backlog is worked off in bounded batches.
FILES_PER_BATCH = 64


def export_stream(
    spark: SparkSession, landing_dir: str, schema: StructType, files_per_batch: int | None = FILES_PER_BATCH
) -> DataFrame:
    """The landing folder as a stream, oldest files first; without ``files_per_batch`` a batch takes all that are there."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def start_ingest(
    stream: DataFrame,
    conform: Callable[[DataFrame], DataFrame],
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Append conformed rows of ``stream`` to the Parquet table at ``table_dir``.

    With ``available_now`` the query takes everything landed so far, in
    micro-batches, and stops; otherwise it keeps polling the landing folder.
    """
    writer = (
        conform(stream)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(table_dir)


def read_ingested(spark: SparkSession, table_dir: str, schema: StructType) -> DataFrame:
    """The rows committed by the ingest's sink (its log filters out partial writes)."""
    return spark.read.schema(schema).parquet(table_dir)


def daily_totals(sales: DataFrame) -> DataFrame:
    """Orders and GMV per non-null order day of conformed sales."""
    return (
        sales.where(F.col("order_date").isNotNull())
        .groupBy("order_date")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("net_gmv").alias("gmv"))
    )


def start_daily_totals(
    stream: DataFrame, table_root: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Keep per-day order totals of an order export stream in a versioned table."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        snapshots.commit(batch.select("order_date", "orders", "gmv"), table_root, version=batch_id)

    writer = (
        daily_totals(conform_orders(stream))
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
