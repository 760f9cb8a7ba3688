"""Conformed tables: each export file parsed once, then read typed.

Text parsing (dates, keys, amounts) is the costliest step of every report, and its result
depends only on the file. ``current`` keeps a typed table in step with an export: it parses
files that are new or have changed since the last run, leaves out the rows of files that are
gone or replaced, and reads the rest as it is. If nothing has changed it only lists files.

Rows lie in ``rows/batch=<run>/part=<file>``: one batch per run that found changes, one part per
export file. The rows of a file are sorted by date, so that its statistics let a scan for a date
window skip the rest. An export that many tasks read is sorted where it is read; the rows of a
smaller one are brought together by month. A manifest names the export's files with
their size and time, and the parts no longer in use. It is published after its batch is
complete, so readers see the table before or after a run, and a run that stops halfway leaves
nothing behind but an unused folder. ``unused_folders`` lists those for their owner to delete.

The driver holds one manifest entry per export file, as Spark does for any table it reads.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from stylepulse.sources import manifests
from stylepulse.sources.exports import with_scan_parallelism
from stylepulse.sources.snapshots import file_system

BATCH, PART = "batch", "part"
#: What precedes the first folder of a file's address; Spark and Hadoop write it differently.
_SCHEME = r"^[^:/]+:/+"


def export_files(spark: SparkSession, export: str) -> dict[str, tuple[str, str]]:
    """Address to path and state (bytes and time) of every data file at ``export``."""
    fs, location, _ = file_system(spark, export)
    found: dict[str, tuple[str, str]] = {}
    listed = fs.listFiles(location, True)
    while listed.hasNext():
        status = listed.next()
        path = status.getPath()
        if path.getName()[0] not in "._":
            found[re.sub(_SCHEME, "", path.toUri().toString())] = path.toString(), f"{status.getLen()}-{status.getModificationTime()}"
    return found


def _part_of(batch: str, address: str) -> str:
    return "f" + hashlib.md5(f"{batch}/{address}".encode()).hexdigest()


def _part_column(batch: str) -> Column:
    """``_part_of`` of the file that a row is read from."""
    address = F.regexp_replace("_metadata.file_path", _SCHEME, "")
    return F.concat(F.lit("f"), F.md5(F.concat(F.lit(f"{batch}/"), address)))


def _parse(
    spark: SparkSession, root: str, export: str, paths: list[str], batch: str,
    conform: Callable[..., DataFrame], date: str | None,
) -> StructType:
    """Write the conformed rows of the export's files at ``paths`` as ``batch``; returns their schema."""
    fs, location, _ = file_system(spark, export)
    reader = spark.read.option("basePath", export) if fs.getFileStatus(location).isDirectory() else spark.read
    literally = [re.sub(r"([\[\]{}*?\\])", r"\\\1", path) for path in paths]
    scanned = reader.parquet(*(literally or [export])).withColumn(PART, _part_column(batch))
    raw = with_scan_parallelism(scanned)
    rows = conform(raw, keep=(PART,))
    if date and raw is not scanned:
        # Few tasks read the files, so their rows were dealt out; they meet again by file and month.
        rows = rows.withColumn("__month", F.trunc(date, "month")).hint("rebalance", PART, "__month").drop("__month")
    if date:
        rows = rows.sortWithinPartitions(PART, date)
    rows.write.mode("errorifexists").partitionBy(PART).parquet(f"{root}/rows/{BATCH}={batch}")
    return rows.drop(PART).schema


def _batches(content: dict) -> set[str]:
    return {batch for _, batch in content["files"].values()}


def _table(spark: SparkSession, root: str, content: dict, without: set[str] = frozenset()) -> DataFrame:
    schema = StructType.fromJson(content["schema"])
    batches = sorted(_batches(content) - without)
    if not batches:
        return spark.createDataFrame([], schema)
    stored = StructType([*schema, StructField(BATCH, StringType()), StructField(PART, StringType())])
    reader = spark.read.schema(stored).option("basePath", f"{root}/rows")
    rows = reader.parquet(*[f"{root}/rows/{BATCH}={batch}" for batch in batches])
    unused = [part for part, batch in content["unused"].items() if batch in batches]
    # A condition on folders: the scan never lists or reads the parts left out.
    return (rows.where(~F.col(PART).isin(unused)) if unused else rows).select(*schema.names)


def current(spark: SparkSession, root: str, export: str, conform: Callable[..., DataFrame], date: str | None = None) -> DataFrame:
    """The conformed rows of all files now at ``export``, kept below ``root``.

    ``conform(raw, keep=columns)`` gives the typed rows of raw ones and copies the columns named.
    It is called for new and changed files alone.
    """
    number, content = manifests.latest(spark, f"{root}/manifest")
    found = export_files(spark, export)
    known = content["files"] if content else {}
    changed = [address for address, (_, state) in found.items() if known.get(address, [None])[0] != state]
    kept = {address: entry for address, entry in known.items() if address in found and entry[0] == found[address][1]}
    if content and not changed and len(kept) == len(known):
        return _table(spark, root, content)

    batch = uuid.uuid4().hex
    unused = dict(content["unused"]) if content else {}
    unused |= {_part_of(entry[1], address): entry[1] for address, entry in known.items() if address not in kept}
    schema = content["schema"] if content else None
    if changed or not content:
        schema = _parse(spark, root, export, [found[address][0] for address in changed], batch, conform, date).jsonValue()
    files = kept | {address: [found[address][1], batch] for address in changed}
    content = {"schema": schema, "files": files, "unused": unused}
    if manifests.publish_next(spark, f"{root}/manifest", number + 1, content):
        return _table(spark, root, content)
    return current(spark, root, export, conform, date)


def added_since(spark: SparkSession, root: str, seen: set[str]) -> tuple[DataFrame, set[str]]:
    """The rows parsed in other runs than those ``seen``, and all runs that the table's rows are from."""
    content = manifests.latest(spark, f"{root}/manifest")[1]
    return _table(spark, root, content, seen), _batches(content)


def unused_folders(spark: SparkSession, root: str) -> list[str]:
    """Folders below ``root`` that hold rows of replaced or withdrawn files, or of runs that stopped.

    Their owner can delete them once no query or run that started before still needs them.
    """
    content = manifests.latest(spark, f"{root}/manifest")[1] or {"files": {}, "unused": {}}
    live = _batches(content)
    fs, rows, _ = file_system(spark, f"{root}/rows")
    batches = [status.getPath().getName() for status in fs.listStatus(rows)] if fs.exists(rows) else []
    whole = [name for name in batches if name.removeprefix(f"{BATCH}=") not in live]
    parts = [f"{BATCH}={batch}/{PART}={part}" for part, batch in content["unused"].items() if batch in live]
    return sorted(f"{root}/rows/{name}" for name in (*whole, *parts))
