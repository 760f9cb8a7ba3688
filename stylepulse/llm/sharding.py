"""Sharding by sampled splitters: shards of near equal bytes, each row numbered within its shard.

Rows are ordered by a hash of their text, equal texts by their ids, so copies lie together and
yet a large group of copies can be split. Keys sampled in proportion to size give the
boundaries of many ranges; ranges that turn out overfull are divided at further samples. Each
range is sorted by itself, and the sizes of the ranges before it place its rows in the whole
order. The order alone decides the shards, so the number of ranges doesn't change the result.

Null texts have no bytes and lie with the empty ones. Repeated rows get slots of their own. An
empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from stylepulse.llm.corpus import checkpointed, read

#: Bytes that a record takes in a shard besides its text.
RECORD_OVERHEAD = 16
_SAMPLES = 50
_OVERFULL = 1.5
_ID_BITS = 20


def text_size(text: Column) -> Column:
    """Bytes of a record: its text in UTF-8 and a fixed overhead."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + RECORD_OVERHEAD).cast("long")


def order_key(text: Column, doc_id: Column) -> Column:
    """The place of a row in the order: the text's hash, with its last bits from the id."""
    text_part = F.shiftleft(F.shiftright(F.xxhash64(F.coalesce(text, F.lit(""))), _ID_BITS), _ID_BITS)
    return text_part.bitwiseOR(F.shiftrightunsigned(F.xxhash64(doc_id), 64 - _ID_BITS))


def splitters(keyed: DataFrame, ranges: int, attempts: int = 4) -> np.ndarray:
    """Boundaries of about ``ranges`` ranges of near equal size of ``keyed`` (key, size).

    Some 50 keys per range are sampled, whatever the number of rows. Ranges over one and a half
    times the mean are divided at keys sampled within them, as long as that helps.
    """
    total, = keyed.agg(F.coalesce(F.sum("size"), F.lit(0))).first()
    if not total:
        return np.empty(0, dtype=np.int64)

    def sampled(rows: DataFrame, step: float, seed: int) -> np.ndarray:
        chance = F.shiftrightunsigned(F.xxhash64("key", F.lit(seed)), 12) / float(1 << 52)
        keys = rows.where(chance < F.col("size") / step).select("key").toPandas()["key"]
        return np.unique(keys.to_numpy(dtype=np.int64))

    mean = total / ranges
    keys = sampled(keyed, mean / _SAMPLES, 0)
    bounds = np.unique(keys[_SAMPLES::_SAMPLES])
    for attempt in range(1, attempts):
        loads = keyed.groupBy(range_of(F.col("key"), bounds).alias("range")).agg(F.sum("size").alias("size"))
        overfull = [row["range"] for row in loads.where(F.col("size") > _OVERFULL * mean).collect()]
        if not overfull:
            break
        inside = keyed.where(range_of(F.col("key"), bounds).isin(overfull))
        more = sampled(inside, mean / _SAMPLES, attempt)
        places = np.searchsorted(bounds, more, side="right")
        added = [more[places == place][_SAMPLES // 2 :: _SAMPLES // 2] for place in overfull]
        bounds = np.unique(np.concatenate([bounds, *added]))
    return bounds


def range_of(key: Column, bounds: np.ndarray) -> Column:
    """The number of the range that ``key`` falls in."""
    @F.pandas_udf("int")
    def place(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, keys.to_numpy(), side="right").astype(np.int32))

    return place(key)


def _positions(keyed: DataFrame, bounds: np.ndarray, loads: DataFrame, shards: int) -> DataFrame:
    """``keyed`` (key, doc_id, size, ...) with each row's place in the whole order and its shard."""
    order = Window.partitionBy("range").orderBy("key", "doc_id", "size")
    middle = F.col("bytes_ahead") + F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2
    return (
        keyed.withColumn("range", range_of(F.col("key"), bounds))
        .join(F.broadcast(loads), "range")
        .withColumn("position", F.col("rows_ahead") + F.row_number().over(order) - 1)
        .withColumn("shard", F.least(F.floor(middle * shards / F.col("all_bytes")), F.lit(shards - 1)).cast("int"))
    )


def shard(docs: DataFrame, shards: int, *, key: Column | None = None, size: Column | None = None, ranges: int | None = None) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot`` (from 0 in each shard, without gaps).

    ``key`` orders the rows and ``size`` weighs them; by default both come from ``text`` and
    ``doc_id``. Rows of equal key are ordered by ``doc_id``. Shards differ in size by about one record. Columns of these names that ``docs`` has already
    are replaced. By default the number of ranges follows the session's shuffle partitions; a
    table with one row per range or shard is broadcast.
    """
    spark = docs.sparkSession
    ranges = ranges or max(2 * shards, 2 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    keyed = docs.select(
        (order_key(F.col("text"), F.col("doc_id")) if key is None else key).alias("key"), "doc_id",
        (text_size(F.col("text")) if size is None else size).alias("size"),
        F.struct(*[F.col(name) for name in docs.columns if name not in ("shard", "slot")]).alias("row"),
    )
    keys = checkpointed(keyed.drop("row"))
    bounds = splitters(keys, ranges)
    ahead = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    loads = (
        keys.groupBy(range_of(F.col("key"), bounds).alias("range")).agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
        .select(
            "range", F.coalesce(F.sum("bytes").over(ahead), F.lit(0)).alias("bytes_ahead"),
            F.coalesce(F.sum("rows").over(ahead), F.lit(0)).alias("rows_ahead"),
            F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"),
        )
    )
    firsts = _positions(keys, bounds, loads, shards).groupBy("shard").agg(F.min("position").alias("first"))
    return (
        _positions(keyed, bounds, loads, shards).join(F.broadcast(firsts), "shard")
        .select("row.*", "shard", (F.col("position") - F.col("first")).alias("slot"))
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 40 shards of near equal bytes, with the checksum of its text."""
    docs = read(spark, folder, "documents")
    checksum = F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary"))
    sized = docs.select("doc_id", text_size(F.col("text")).alias("size"), checksum.alias("text_crc32"), order_key(F.col("text"), F.col("doc_id")).alias("key"))
    return shard(sized, 40, key=F.col("key"), size=F.col("size")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
