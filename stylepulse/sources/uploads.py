"""Uploaded CSV files: encoding detection, decoding and CSV splitting.

Sellers upload spreadsheet exports of unknown origin: UTF-8 with or without
a byte-order mark, UTF-16 with a mark, or latin-1, with LF or CRLF line ends.
Each file is one row of ``upload_files`` holding its bytes; everything here
is a native column expression over that row, and splitting explodes the text
into one row per record (and per field), so downstream work is spread over
the cluster by ordinary shuffles.

Encoding rule: ``utf-16`` when the content starts with FF FE or FE FF (byte
order from that mark); else ``utf-8-bom`` when it starts with EF BB BF and
the rest is valid UTF-8; else ``utf-8`` when all of it is valid UTF-8 (empty
content included); else ``latin-1``, which decodes any bytes. The decoded
text never includes the mark.

CSV rule: records end at LF or CRLF and a final empty line is no record;
fields are separated by commas; a field in double quotes may hold commas,
line ends and quotes written twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_REPLACE_MALFORMED = "spark.sql.legacy.codingErrorAction"
UTF16, UTF8_BOM, UTF8, LATIN1 = "utf-16", "utf-8-bom", "utf-8", "latin-1"

# Cell texts read as missing values (the usual spreadsheet and dataframe NA tokens).
NA_TOKENS = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A", "#N/A N/A", "#NA", "<NA>", "-NaN", "-nan"]

# One record and its terminator. Possessive quantifiers consume runs of plain
# characters at once, so long fields neither backtrack nor deepen the stack.
_QUOTED = r'"(?:[^"]++|"")*+"'
# A quote opens a quoted part only at the start of a field; text may follow its end.
_CELL = "(?:" + _QUOTED + r")?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = _CELL + "(?:," + _CELL + r")*+(?:\r?\n|$)"
# One field, matched after a leading comma so that no empty match trails.
_FIELD = ",((?:" + _QUOTED + ")?+[^,]*+)"
_QUOTED_PART = r'(?s)^"((?:[^"]++|"")*+)"(.*)$'


def _starts_with(content: Column, hex_prefix: str) -> Column:
    n = len(hex_prefix) // 2
    return F.substring(content, 1, n) == F.unhex(F.lit(hex_prefix))


def _rest(content: Column, skip: int) -> Column:
    return F.substring(content, skip + 1, F.length(content))


def encoding_of(content: Column) -> Column:
    """The encoding label of a binary file content (see module doc)."""
    return (
        F.when(_starts_with(content, "FFFE") | _starts_with(content, "FEFF"), F.lit(UTF16))
        .when(_starts_with(content, "EFBBBF") & F.is_valid_utf8(_rest(content, 3).cast("string")), F.lit(UTF8_BOM))
        .when(F.is_valid_utf8(content.cast("string")), F.lit(UTF8))
        .otherwise(F.lit(LATIN1))
    )


def decoded_text(content: Column, encoding: Column) -> Column:
    """The content decoded by its encoding label, without the byte-order mark."""
    return (
        F.when(encoding == UTF16,
               F.when(_starts_with(content, "FFFE"), F.decode(_rest(content, 2), "UTF-16LE"))
               .otherwise(F.decode(_rest(content, 2), "UTF-16BE")))
        .when(encoding == UTF8_BOM, F.decode(_rest(content, 3), "UTF-8"))
        .when(encoding == UTF8, F.decode(content, "UTF-8"))
        .otherwise(F.decode(content, "ISO-8859-1"))
    )


def line_count(text: Column) -> Column:
    """Lines split at LF or CRLF; a last line without an end counts; empty text has 0."""
    newlines = F.length(text) - F.length(F.regexp_replace(text, "\n", ""))
    unterminated = (F.length(text) > 0) & ~text.endswith("\n")
    return (newlines + F.when(unterminated, 1).otherwise(0)).cast("bigint")


def decode_files(files: DataFrame) -> DataFrame:
    """``files`` with ``encoding`` and ``text`` columns added (content dropped).

    Bytes that the encoding can't hold, as at the end of a cut UTF-16 file, become
    replacement characters. Spark fixes this when it resolves the expression.
    """
    conf = files.sparkSession.conf
    before = conf.get(_REPLACE_MALFORMED, "false")
    conf.set(_REPLACE_MALFORMED, "true")
    try:
        enc = files.withColumn("encoding", encoding_of(F.col("content")))
        return enc.withColumn("text", decoded_text(F.col("content"), F.col("encoding"))).drop("content")
    finally:
        conf.set(_REPLACE_MALFORMED, before)


def records_of(text: Column) -> Column:
    """Array of record texts (terminators removed) of a decoded CSV text."""
    matches = F.regexp_extract_all(text, F.lit(_RECORD), 0)
    # The last match is always the zero-length one at the end of the text.
    records = F.slice(matches, 1, F.greatest(F.size(matches) - 1, F.lit(0)))
    records = F.transform(records, lambda r: F.regexp_replace(r, r"\r?\n$", ""))
    # A final empty line is no record.
    last_empty = (F.size(records) > 0) & (F.element_at(records, -1) == "")
    return F.when(last_empty, F.slice(records, 1, F.size(records) - 1)).otherwise(records)


def fields_of(record: Column) -> Column:
    """Array of raw field texts of one record (quotes still in place)."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), 1)


def unquote(field: Column) -> Column:
    """Field text without the quotes around its quoted part, whose doubled quotes become single."""
    inner = F.regexp_replace(F.regexp_extract(field, _QUOTED_PART, 1), '""', '"')
    return F.when(field.rlike(_QUOTED_PART), F.concat(inner, F.regexp_extract(field, _QUOTED_PART, 2))).otherwise(field)


def cell_value(field: Column) -> Column:
    """A field as a cell value: unquoted, NA tokens read as null."""
    v = unquote(field)
    return F.when(v.isin(*NA_TOKENS), F.lit(None).cast("string")).otherwise(v)


def file_records(files: DataFrame) -> DataFrame:
    """Per file: its columns, ``__records`` (record texts) and ``header`` (array).

    Records are projected once; the header (null for an empty file) reads
    that column rather than re-running the split.
    """
    decoded = decode_files(files)
    keep = [c for c in decoded.columns if c != "text"]
    recs = decoded.select(*keep, records_of(F.col("text")).alias("__records"))
    return recs.withColumn("header", F.transform(fields_of(F.try_element_at(F.col("__records"), F.lit(1))), unquote))


def split_records(
    files: DataFrame,
    per_file: Callable[[Column], dict[str, Column]] | None = None,
    accept: Callable[[], Column] | None = None,
    per_records: Callable[[Column], dict[str, Column]] | None = None,
) -> DataFrame:
    """One row per data record: file columns, ``header`` (array of header texts),
    ``record_no`` (1 = first record after the header) and ``fields`` (raw).

    ``per_file`` maps the header array to extra per-file columns (such as
    role positions); they are computed once per file, before the explode.
    ``per_records`` does the same from the array of the file's record texts, the
    header line first, and may use the columns of ``per_file``.
    ``accept`` is a per-file condition over those columns: files failing it
    yield no records. It is applied in the generator's input rather than as
    a filter, because Catalyst would push such a filter below the split and
    repeat the per-file parsing inside it.
    """
    recs = file_records(files)
    if per_file is not None:
        recs = recs.withColumns(per_file(F.col("header")))
    if per_records is not None:
        recs = recs.withColumns(per_records(F.col("__records")))
    out_cols = [c for c in recs.columns if c != "__records"]
    records = F.col("__records")
    if accept is not None:
        records = F.when(accept(), records).otherwise(F.array().cast("array<string>"))
    exploded = recs.select(*out_cols, F.posexplode(records).alias("__pos", "__record"))
    return exploded.select(
        *out_cols,
        F.col("__pos").cast("bigint").alias("record_no"),
        F.when(F.col("__pos") > 0, fields_of(F.col("__record"))).alias("fields"),
    ).where(F.col("record_no") > 0)


def header_fields(files: DataFrame) -> DataFrame:
    """One row per header field: file columns, ``column_no`` and ``header``."""
    recs = file_records(files)
    keep = [c for c in recs.columns if c not in ("__records", "header")]
    return recs.select(*keep, F.posexplode("header").alias("__pos", "header")).select(
        *keep, "header", (F.col("__pos") + 1).cast("int").alias("column_no")
    )


def csv_cells(files: DataFrame) -> DataFrame:
    """The long table of cells of every data record: ``file_id``, ``record_no``,
    ``column_no``, ``header`` (null beyond the header's width) and ``value``."""
    records = split_records(files)
    width = F.greatest(F.size("fields"), F.size("header"))
    cells = records.select(
        "file_id", "record_no", "header", "fields",
        F.explode(F.sequence(F.lit(1), width)).alias("column_no"),
    )
    return cells.select(
        "file_id",
        "record_no",
        F.col("column_no").cast("int").alias("column_no"),
        F.try_element_at("header", F.col("column_no")).alias("header"),
        cell_value(F.try_element_at("fields", F.col("column_no"))).alias("value"),
    )
