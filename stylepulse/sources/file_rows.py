"""Rows of uploaded files, replaced whole when a file is sent again.

The table is kept in blocks by ``file_id``. Besides its records each file has one row without a
record number, also when it is rejected or empty: it stands for the file's latest version and
keeps an older one from coming back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stylepulse.sources import blocks

#: Files per block: a delivery rewrites the blocks of the files it holds.
FILES_PER_BLOCK = 1000
_NEW = "__new"


def _latest_version(rows: DataFrame) -> DataFrame:
    """Of each file the rows of the delivery at hand, if it is in there, else those stored."""
    newest = rows.withColumn("__newest", F.max(_NEW).over(Window.partitionBy("file_id")))
    return newest.where(F.col(_NEW) == F.col("__newest")).drop("__newest").withColumn(_NEW, F.lit(False))


def replace_files(files: DataFrame, rows: DataFrame, root: str) -> DataFrame:
    """Make ``rows`` (file_id, record_no, ...) the only rows of ``files`` in the table at ``root``.

    Returns the table's records: those of files sent before stay. The same delivery again changes nothing.
    """
    spark = rows.sparkSession
    delivered = files.select(F.col("file_id").cast(rows.schema["file_id"].dataType).alias("file_id")).distinct()
    batch = rows.unionByName(delivered, allowMissingColumns=True).withColumn(_NEW, F.lit(True))
    blocks.merge_blocks(spark, root, batch, "file_id", FILES_PER_BLOCK, _latest_version, keys=delivered)
    stored = blocks.read_blocks(spark, root, batch.schema)
    if stored is None:
        return spark.createDataFrame([], rows.schema)
    return stored.where(F.col("record_no").isNotNull()).select(*rows.columns)
