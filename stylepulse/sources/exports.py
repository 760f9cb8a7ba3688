"""Readers for the marketplace export tables.

Exports arrive as Parquet tables of text columns (``order_export``,
``return_export``, ``catalog_export``) plus ``upload_files`` and ``regional_order_files``, the raw
CSV files sellers upload. Readers only bind names to paths; all typing and
cleaning happens in ``stylepulse.operators.conform`` so that Catalyst can
prune columns down to what each report reads.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

ORDER_EXPORT = "order_export"
RETURN_EXPORT = "return_export"
CATALOG_EXPORT = "catalog_export"
UPLOAD_FILES = "upload_files"
REGIONAL_ORDER_FILES = "regional_order_files"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_export(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one export table stored as ``<base_dir>/<name>.parquet``."""
    return with_scan_parallelism(spark.read.parquet(table_path(base_dir, name)))


def with_scan_parallelism(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    Conforming is CPU-bound text parsing, so a table stored as a few large row
    groups would otherwise leave most cores idle. A scan of many files already
    has enough partitions and passes through untouched (no shuffle).
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


@dataclass(frozen=True)
class Exports:
    """The three raw export tables of one seller snapshot."""

    orders: DataFrame
    returns: DataFrame
    catalog: DataFrame


def read_exports(spark: SparkSession, base_dir: str) -> Exports:
    return Exports(
        orders=read_export(spark, base_dir, ORDER_EXPORT),
        returns=read_export(spark, base_dir, RETURN_EXPORT),
        catalog=read_export(spark, base_dir, CATALOG_EXPORT),
    )
