"""The shared conforming rules as reports over every raw spelling in the exports.

Both reports read only distinct raw values: the union of the three
exports' columns is de-duplicated (partial distinct per task, then one
shuffle), and the rule runs once per distinct text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stylepulse.functions.dates import with_parsed_date
from stylepulse.functions.keys import with_style_key


def parse_date_text(texts: list[DataFrame]) -> DataFrame:
    """Each distinct non-null date text with its parsed timestamp and date.

    ``texts`` are one-column frames of raw date text (any column name).
    """
    union = texts[0].toDF("raw_text")
    for other in texts[1:]:
        union = union.unionByName(other.toDF("raw_text"))
    distinct = union.where(F.col("raw_text").isNotNull()).distinct()
    parsed = with_parsed_date(distinct, "raw_text", "parsed_ts")
    return parsed.select("raw_text", "parsed_ts", F.to_date("parsed_ts").alias("parsed_date"))


def style_key_normalize(ids: list[DataFrame]) -> DataFrame:
    """Each distinct raw style id (null included) with its style key."""
    union = ids[0].toDF("raw_style_id")
    for other in ids[1:]:
        union = union.unionByName(other.toDF("raw_style_id"))
    return with_style_key(union.distinct(), "raw_style_id", "style_key")
