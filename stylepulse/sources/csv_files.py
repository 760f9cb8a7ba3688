"""Reading CSV export files from storage with Spark's CSV reader.

Sellers' files differ in encoding and in header layout, while Spark's CSV reader binds columns by
position and decodes with one charset per read. So every record is read as cells by position, and
each file's own header is joined to its records by the file's path. There is one read per
kind of encoding, however many layouts and files there are: UTF-16 files in one, all others in
another, byte by byte, after which the cells of UTF-8 files are decoded. Encodings and
headers come from the files' bytes (``binaryFile`` source, same detection as uploads).

Records may hold more cells than the header has names; quoted fields may hold line ends. Cells
equal to an NA token become null; leading and trailing spaces are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from stylepulse.runtime import ensure_checkpoint_dir
from stylepulse.sources import uploads

FILE_COL = "source_file"
#: Reads any bytes one to one, and commas, quotes and line ends as in UTF-8.
_BYTES = "ISO-8859-1"


def file_layouts(spark: SparkSession, location: str) -> DataFrame:
    """One row per CSV file below ``location``: path, encoding, header fields and the cells of its widest record."""
    files = spark.read.format("binaryFile").load(location).select(F.col("_metadata.file_path").alias("path"), "content")
    widest = F.array_max(F.transform("__records", lambda record: F.size(uploads.fields_of(record))))
    return uploads.file_records(files).select("path", "encoding", "header", widest.alias("width"))


def _records(spark: SparkSession, location: str, charset: str, width: int) -> DataFrame:
    """Path and cells of every record of the files below ``location``, read with one charset."""
    raw = (
        spark.read.option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", charset)
        .option("multiLine", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("maxColumns", max(20480, 4 * width))
        .option("mode", "PERMISSIVE")
        .schema(StructType([StructField(f"c{n}", StringType()) for n in range(width)]))
        .csv(location)
    )
    return raw.select(F.col("_metadata.file_path").alias("path"), F.array(*raw.columns).alias("cells"))


def read_csv_files(spark: SparkSession, location: str) -> DataFrame:
    """Every record of the CSV files below ``location``: ``source_file``, the file's ``header`` and the record's ``cells``.

    ``column`` and ``by_name`` turn cells into columns. Files with a header line only, and empty
    ones, give no rows.
    """
    ensure_checkpoint_dir(spark)
    layouts = file_layouts(spark, location).where("header is not null").checkpoint()
    wide = F.col("encoding") == uploads.UTF16
    parts = []
    # At most two rows: the widest record of either kind of encoding.
    for utf16, width in layouts.groupBy(wide).agg(F.max("width")).sort(F.first(wide)).collect():
        charset = "UTF-16" if utf16 else _BYTES
        rows = _records(spark, location, charset, width).join(layouts.where(wide == F.lit(utf16)).withColumnRenamed("width", "widest"), "path")
        as_text = lambda cell: F.when(F.col("encoding").isin(uploads.UTF8, uploads.UTF8_BOM), F.decode(F.encode(cell, _BYTES), "UTF-8")).otherwise(cell)
        known = lambda cell: F.when(~cell.isin(*uploads.NA_TOKENS), cell)
        cells = F.transform(F.slice("cells", 1, F.col("widest")), lambda cell: known(cell if utf16 else as_text(cell)))
        parts.append(rows.select(F.col("path").alias(FILE_COL), "header", cells.alias("cells")))
    if not parts:
        return spark.createDataFrame([], f"{FILE_COL} string, header array<string>, cells array<string>")
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def column(name: str) -> Column:
    """The cell of a record below the first header that equals ``name`` in any case; null where a file has none."""
    place = F.array_position(F.transform("header", F.lower), name.lower())
    return F.try_element_at("cells", F.when(place > 0, place).cast("int"))


def by_name(records: DataFrame, *names: str) -> DataFrame:
    """``source_file`` and the columns of these names."""
    return records.select(FILE_COL, *[column(name).alias(name) for name in names])
