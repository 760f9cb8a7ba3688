"""Vectors compressed to short codes: each part of a vector becomes the number of its nearest codebook entry.

The codebooks are fitted to all vectors by Lloyd's method with resident members. Every part of
every vector is a member of one entry, and the members of an entry lie with its owners: tasks
that hold the blocks of one (position, entry, salt). In each round the owners add up what they
hold, the entries move to the means, and only members whose nearest entry has changed migrate
in the next shuffle. A block holds members of one chunk of vectors, packed, and the chunk is
the salt, so that an entry with a third of all members is spread over many tasks.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from stylepulse.llm.corpus import checkpointed, read

#: Vectors are compared as integers: this many steps to 1.
STEPS = 256
#: Larger components count as this many steps, which keeps all distances exact.
FARTHEST = 1 << 20
#: A longer series of rounds is stored after this many, so that lost executors cost no more than them.
_STORED_EVERY = 8

#: (position, entry, salt) and the members' chunk and packed rows.
Block = tuple[tuple[int, int, int], tuple[int, bytes]]


def _packed(rows: np.ndarray, cells: np.ndarray) -> bytes:
    return zlib.compress(np.vstack([rows, cells.T]).astype(np.int32).tobytes(), 1)


def _unpacked(members: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows within their chunk, and one line of integer components per member."""
    table = np.frombuffer(zlib.decompress(members), dtype=np.int32).reshape(width + 1, -1)
    return table[0], table[1:].T


def nearest(cells: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each line of ``cells`` the number of its nearest entry, the first among equals, and their squared distance."""
    lines, points = cells.astype(float), entries.astype(float)
    distances = (lines**2).sum(axis=1)[:, None] - 2 * (lines @ points.T) + (points**2).sum(axis=1)
    best = distances.argmin(axis=1)
    return best, distances[np.arange(len(best)), best].astype(np.int64)


def steps_of(values: np.ndarray) -> np.ndarray:
    """Components as whole steps, rounded down."""
    return np.clip(np.floor(values.astype(float) * STEPS), -FARTHEST, FARTHEST).astype(np.int32)


def _chunks(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """One row per batch: the ids, the labels and the packed components of its vectors."""
    for batch in batches:
        vectors = batch.column(2)
        cells = np.zeros((len(vectors), width), dtype=np.int32)
        lengths = vectors.value_lengths().to_numpy()
        cells[np.arange(width) < lengths[:, None]] = steps_of(vectors.flatten().to_numpy(zero_copy_only=False))
        one = [pa.ListArray.from_arrays(pa.array([0, len(vectors)], pa.int32()), batch.column(n)) for n in (0, 1)]
        yield pa.RecordBatch.from_arrays([*one, pa.array([zlib.compress(cells.T.tobytes(), 1)], pa.binary())], ["ids", "labels", "cells"])


def _grouped(position: int, chunk: int, rows: np.ndarray, cells: np.ndarray, entries: np.ndarray) -> Iterator[Block]:
    """Members of one chunk and position as blocks by entry."""
    order = np.argsort(entries, kind="stable")
    found, starts = np.unique(entries[order], return_index=True)
    for entry, members in zip(found.tolist(), np.split(order, starts[1:])):
        yield (position, entry, chunk), (chunk, _packed(rows[members], cells[members]))


def _first_members(chunks: Iterable[tuple[int, bytes]], codebooks: Broadcast) -> Iterator[Block]:
    parts, _, width = codebooks.value.shape
    for chunk, packed in chunks:
        cells = np.frombuffer(zlib.decompress(packed), dtype=np.int32).reshape(parts, width, -1)
        rows = np.arange(cells.shape[2])
        for position, entries in enumerate(codebooks.value):
            part = cells[position].T
            yield from _grouped(position, chunk, rows, part, nearest(part, entries)[0])


def _resident_sums(blocks: Iterable[Block], width: int) -> Iterable[tuple[tuple[int, int], np.ndarray]]:
    """What an owner holds of each entry: the sums of its members' components, and their number."""
    sums: dict[tuple[int, int], np.ndarray] = {}
    for (position, entry, _), (_, members) in blocks:
        cells = _unpacked(members, width)[1]
        sums[position, entry] = sums.get((position, entry), 0) + np.append(cells.sum(axis=0, dtype=np.int64), len(cells))
    return sums.items()


def _after_move(blocks: Iterable[Block], codebooks: Broadcast, changed: bool) -> Iterator[Block]:
    """The members that stay with their entry, or those that have changed it."""
    for (position, entry, _), (chunk, packed) in blocks:
        rows, cells = _unpacked(packed, codebooks.value.shape[2])
        entries = nearest(cells, codebooks.value[position])[0]
        chosen = (entries != entry) == changed
        if chosen.any():
            yield from _grouped(position, chunk, rows[chosen], cells[chosen], entries[chosen])


def _codes(blocks: Iterable[Block], codebooks: Broadcast) -> Iterator[tuple[int, tuple[int, bytes]]]:
    """Each block's final codes and distances, addressed to the chunk of its vectors."""
    for (position, _, _), (chunk, packed) in blocks:
        rows, cells = _unpacked(packed, codebooks.value.shape[2])
        codes, errors = nearest(cells, codebooks.value[position])
        yield chunk, (position, zlib.compress(np.vstack([rows, codes, errors]).tobytes(), 1))


def _coded(home: tuple[Iterable, Iterable], parts: int) -> Iterator[tuple]:
    """``vec_id``, ``label``, ``code`` and ``error`` of the vectors of one chunk."""
    ((ids, labels),), found = home
    codes, errors = np.zeros((len(ids), parts), dtype=np.uint8), np.zeros(len(ids), dtype=np.int64)
    for position, packed in found:
        rows, entries, distances = np.frombuffer(zlib.decompress(packed), dtype=np.int64).reshape(3, -1)
        codes[rows, position] = entries
        errors[rows] += distances
    return zip(ids, labels, map(bytearray, codes), errors.tolist())


def _moved(codebooks: np.ndarray, members: RDD) -> np.ndarray:
    """The codebooks with each entry at the mean of its members, rounded down; those without members stay."""
    moved = codebooks.copy()
    sums = members.mapPartitions(partial(_resident_sums, width=codebooks.shape[2])).reduceByKey(np.add)
    for (position, entry), total in sums.collect():
        moved[position, entry] = total[:-1] // total[-1]
    return moved


def compress(
    vectors: DataFrame, *, parts: int = 16, entries: int = 64, rounds: int = 2,
    vector: str = "embedding", vec_id: str = "vec_id", label: str = "label",
) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``label``, ``code`` and ``error`` of each vector, and the codebooks by position, entry and component.

    ``code`` has one byte per part, the number of its nearest entry (up to 256 ``entries``), and
    ``error`` is the sum of their squared distances in steps. The codebooks start as the vectors
    with the smallest ids. Vectors that are null or hold a null or a non-finite component are
    left out; shorter vectors than the longest count as filled up with zeros. Rows that repeat an
    id are coded one by one. A table without vectors gives no rows and codebooks without entries.
    """
    spark = vectors.sparkSession
    kept = vectors.select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector")).where(
        F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    )
    longest = kept.agg(F.max(F.size("vector"))).first()[0]
    width = -(-max(longest or 0, 1) // parts)
    # The driver holds the codebooks alone: ``entries`` vectors.
    first = [row.vector + [0.0] * (parts * width - len(row.vector)) for row in kept.orderBy("vec_id", "vector").limit(entries).collect()]
    codebooks = steps_of(np.array(first).reshape(-1, parts, width)).astype(np.int64).transpose(1, 0, 2)
    coded = StructType([*kept.select("vec_id", "label").schema, StructField("code", BinaryType()), StructField("error", LongType())])
    if not first:
        return spark.createDataFrame([], coded), codebooks

    packed = StructType([StructField("ids", ArrayType(coded["vec_id"].dataType)), StructField("labels", ArrayType(coded["label"].dataType)), StructField("cells", BinaryType())])
    chunks = checkpointed(kept.mapInArrow(partial(_chunks, width=parts * width), packed)).withColumn("chunk", F.monotonically_increasing_id())
    owners = max(chunks.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism)
    shared: Callable[[np.ndarray], Broadcast] = spark.sparkContext.broadcast
    members = chunks.select("chunk", "cells").rdd.mapPartitions(partial(_first_members, codebooks=shared(codebooks))).partitionBy(owners)
    for number in range(1, rounds + 1):
        codebooks = _moved(codebooks, members)
        if number < rounds:
            step = partial(_after_move, codebooks=shared(codebooks))
            staying = members.mapPartitions(partial(step, changed=False), preservesPartitioning=True)
            members = staying.union(members.mapPartitions(partial(step, changed=True)).partitionBy(owners))
            if number % _STORED_EVERY == 0:
                members.checkpoint()
    codes = members.mapPartitions(partial(_codes, codebooks=shared(codebooks)))
    homes = chunks.select("chunk", "ids", "labels").rdd.map(lambda row: (row.chunk, (row.ids, row.labels)))
    rows = homes.cogroup(codes, owners).values().flatMap(partial(_coded, parts=parts))
    return spark.createDataFrame(rows, coded, verifySchema=False), codebooks


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The code of each embedding in hexadecimal, its error and that of its label, and the codebooks' checksum."""
    codes, codebooks = compress(read(spark, folder, "embeddings"))
    codes = checkpointed(codes)
    of_labels = codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    checksum = hashlib.sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()
    return codes.join(of_labels, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(checksum).alias("codebooks_sha256")
    )
