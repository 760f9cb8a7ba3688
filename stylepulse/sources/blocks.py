"""Block-versioned Parquet tables for keyed upserts.

The table is split into blocks by a range of its numeric key
(``block = floor(key / block_size)``), and each block keeps versioned
snapshots ``block=<b>/v=<n>``. Marketplace line ids grow with time, so a
batch of new lines touches the newest few blocks, plus the odd block of an
older line that was resent; a merge rewrites only those blocks.

A merge writes all touched blocks in one Spark job to a staging folder,
then renames each block's staged folder to its next version. A directory
rename is atomic, so every block a reader sees is complete; readers take the
highest version of every block. If a merge stops between renames, some
blocks hold the merged rows and others the old ones; because merging is
idempotent, running the same batch again completes it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stylepulse.sources.snapshots import discard, file_system

BLOCK_PREFIX = "block="
VERSION_PREFIX = "v="
BLOCK_COL = "__block"


def block_of(key: Column, block_size: int) -> Column:
    return F.floor(key / F.lit(block_size)).cast("bigint")


def current_versions(spark: SparkSession, root: str) -> dict[int, int]:
    """Block id to its highest version (file listing on the driver, one entry per block)."""
    fs, hroot, _ = file_system(spark, root)
    if not fs.exists(hroot):
        return {}
    out: dict[int, int] = {}
    for block_status in fs.listStatus(hroot):
        name = block_status.getPath().getName()
        if not (block_status.isDirectory() and name.startswith(BLOCK_PREFIX)):
            continue
        versions = [
            int(v.getPath().getName()[len(VERSION_PREFIX):])
            for v in fs.listStatus(block_status.getPath())
            if v.isDirectory() and v.getPath().getName().startswith(VERSION_PREFIX)
        ]
        if versions:
            out[int(name[len(BLOCK_PREFIX):])] = max(versions)
    return out


def _block_path(root: str, block: int, version: int) -> str:
    return f"{root.rstrip('/')}/{BLOCK_PREFIX}{block}/{VERSION_PREFIX}{version}"


def read_blocks(spark: SparkSession, root: str, schema: StructType, blocks: list[int] | None = None) -> DataFrame | None:
    """The current rows of ``blocks`` (all blocks when None); None when there are none."""
    versions = current_versions(spark, root)
    chosen = sorted(versions) if blocks is None else sorted(b for b in blocks if b in versions)
    if not chosen:
        return None
    return spark.read.schema(schema).parquet(*[_block_path(root, b, versions[b]) for b in chosen])


def merge_blocks(
    spark: SparkSession,
    root: str,
    batch: DataFrame,
    key: str,
    block_size: int,
    merge: Callable[[DataFrame], DataFrame],
    keys: DataFrame | None = None,
) -> None:
    """Merge ``batch`` into the blocks it touches with ``merge(rows) -> rows``.

    ``keys`` holds all keys of the batch, if they can be had without computing it. A block
    must keep at least one row: an older version would else stay current.
    """
    touched = [r[0] for r in (batch if keys is None else keys).select(block_of(F.col(key), block_size)).distinct().collect()]
    if not touched:
        return
    current = read_blocks(spark, root, batch.schema, touched)
    combined = batch if current is None else current.select(*batch.columns).unionByName(batch)
    merged = merge(combined).withColumn(BLOCK_COL, block_of(F.col(key), block_size))
    staging = f"{root.rstrip('/')}/_staging/{uuid.uuid4().hex}"
    # Rows of a block meet in few tasks, so that each block gets few files.
    merged.hint("rebalance", BLOCK_COL).write.mode("errorifexists").partitionBy(BLOCK_COL).parquet(staging)
    versions = current_versions(spark, root)
    fs, _, jvm = file_system(spark, root)
    for block in touched:
        source = jvm.org.apache.hadoop.fs.Path(f"{staging}/{BLOCK_COL}={block}")
        if not fs.exists(source):
            continue
        target = jvm.org.apache.hadoop.fs.Path(_block_path(root, block, versions.get(block, -1) + 1))
        fs.mkdirs(target.getParent())
        if not fs.rename(source, target):
            raise OSError(f"Could not publish {source.toString()} as {target.toString()}")
    discard(spark, staging)


def unused_folders(spark: SparkSession, root: str) -> list[str]:
    """Folders of older versions, for their owner to delete once no query still reads them."""
    fs, _, jvm = file_system(spark, root)
    old = []
    for block, newest in current_versions(spark, root).items():
        folder = _block_path(root, block, newest).rpartition("/")[0]
        for status in fs.listStatus(jvm.org.apache.hadoop.fs.Path(folder)):
            if status.getPath().getName() != f"{VERSION_PREFIX}{newest}":
                old.append(f"{folder}/{status.getPath().getName()}")
    return sorted(old)
