"""Ranked outputs: top-k lists and full rankings.

``top_k`` keeps only k rows, so Spark plans it as ``TakeOrderedAndProject``
(each task keeps its own k best, the driver merges k per task) and the rank
column is numbered over those k rows alone.

``rank_all`` numbers every row of an ordering of unbounded size without
moving all rows into one task: it range-partitions by the ordering, numbers
rows within each sorted partition, and adds the row count of all earlier
partitions. The offsets table has one row per partition, a size bounded by
the partition count, so broadcasting it is safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stylepulse.runtime import ensure_checkpoint_dir


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``order`` with their 1-based position in ``rank_col``.

    ``order`` must be a total order (end it with a unique key) for the result
    to be repeatable.
    """
    head = df.orderBy(*order).limit(k)
    # The window spans at most k rows.
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def rank_all(df: DataFrame, order: list[Column], rank_col: str = "rank", partitions: int | None = None) -> DataFrame:
    """Every row of ``df`` with its 1-based position in ``order`` (a total order).

    Rows are range-partitioned and sorted within each partition, so a row's
    position inside its partition is the low part of
    ``monotonically_increasing_id`` (partition index in the high bits, row
    index in the low 33 bits); no second shuffle is needed. The per-partition
    row counts, one row per partition, give each partition's offset. The
    numbered rows are checkpointed, so that both come from the same partitioning:
    range boundaries are sampled anew whenever they are computed.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    part, pos = "__rank_part", "__rank_pos"
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    numbered = ranged.withColumns({part: F.spark_partition_id(), "__rank_id": F.monotonically_increasing_id()})
    numbered = numbered.withColumn(pos, F.col("__rank_id") - F.shiftleft(F.col(part).cast("bigint"), 33) + 1)
    ensure_checkpoint_dir(spark)
    numbered = numbered.checkpoint()
    counts = numbered.groupBy(part).agg(F.count(F.lit(1)).alias("__rank_n"))
    offsets = counts.select(
        part,
        F.coalesce(
            F.sum("__rank_n").over(Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("__rank_offset"),
    )
    return (
        numbered.join(F.broadcast(offsets), part)
        .withColumn(rank_col, (F.col(pos) + F.col("__rank_offset")).cast("bigint"))
        .drop(part, pos, "__rank_id", "__rank_offset")
    )
