"""Versioned Parquet tables for jobs that update state across runs.

A table is a folder of complete snapshots ``v=<n>``; each commit writes the
next version in full. Spark writes ``_SUCCESS`` last, at job commit, so a
reader takes the highest version that has it: a run that stops mid-write
leaves a version without the marker, which readers ignore and the next run
overwrites. Old versions are kept for the owner to expire.

File listing uses the Hadoop file system of the session, so the same code
works on HDFS, object stores and local disks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

VERSION_PREFIX = "v="
SUCCESS = "_SUCCESS"


def file_system(spark: SparkSession, path: str):
    """The session's Hadoop file system for ``path``, the path object and the JVM view."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def publish(spark: SparkSession, staged: str, target: str) -> bool:
    """Move the folder ``staged`` to ``target`` unless ``target`` already exists.

    Returns whether it moved. A directory rename is atomic on HDFS and local
    file systems, so readers see either no table or a complete one. If another job
    publishes ``target`` meanwhile, the rename puts ``staged`` into that folder, where
    readers skip it if its name starts with an underscore; it is deleted there.
    """
    fs, hstaged, jvm = file_system(spark, staged)
    htarget = jvm.org.apache.hadoop.fs.Path(target)
    if fs.exists(htarget):
        return False
    fs.mkdirs(htarget.getParent())
    moved = fs.rename(hstaged, htarget)
    inside = jvm.org.apache.hadoop.fs.Path(htarget, hstaged.getName())
    if fs.exists(inside):
        fs.delete(inside, True)
        return False
    return bool(moved)


def discard(spark: SparkSession, staged: str) -> None:
    """Delete a staging folder this run created and did not publish."""
    fs, hstaged, _ = file_system(spark, staged)
    fs.delete(hstaged, True)


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Versions under ``root`` whose write completed, ascending."""
    fs, hroot, jvm = file_system(spark, root)
    if not fs.exists(hroot):
        return []
    out = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX) and name[len(VERSION_PREFIX):].isdigit():
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), SUCCESS)
            if fs.exists(marker):
                out.append(int(name[len(VERSION_PREFIX):]))
    return sorted(out)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{VERSION_PREFIX}{version}"


def read_current(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame | None:
    """The latest committed snapshot, or None when the table has none."""
    versions = committed_versions(spark, root)
    if not versions:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(version_path(root, versions[-1]))


def commit(df: DataFrame, root: str, version: int | None = None) -> DataFrame:
    """Write ``df`` as a version and return that snapshot read back.

    Without ``version`` it is the next one. A caller with its own sequence
    (such as a streaming batch id) passes it, so redoing the same step
    rewrites the same version instead of adding one.
    """
    spark = df.sparkSession
    if version is None:
        versions = committed_versions(spark, root)
        version = (versions[-1] + 1) if versions else 0
    target = version_path(root, version)
    df.write.mode("overwrite").parquet(target)
    return spark.read.schema(df.schema).parquet(target)
