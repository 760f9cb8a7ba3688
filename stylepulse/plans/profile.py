"""Column profiles of the export tables: type, row and null counts, role hints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DATE_HINTS = ["date"]
STYLE_HINTS = ["style", "product", "code", "id"]
QTY_HINTS = ["qty", "quantity", "units"]


def _hint(name: str, words: list[str]) -> bool:
    lowered = name.lower()
    return any(w in lowered for w in words)


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of each table; one aggregate pass per table.

    Null counts of every column come from a single ``agg`` (partial counts per
    task), then the one-row result is unpivoted to a row per column.
    """
    parts = []
    for table_name, df in tables.items():
        counts = df.agg(
            F.count(F.lit(1)).alias("__rows"),
            *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"__nulls_{i}") for i, c in enumerate(df.columns)],
        )
        entries = [
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(i + 1).alias("column_no"),
                F.lit(t).alias("data_type"),
                F.col(f"__nulls_{i}").alias("nulls"),
                F.lit(_hint(c, DATE_HINTS)).alias("is_date_col"),
                F.lit(_hint(c, STYLE_HINTS)).alias("is_style_col"),
                F.lit(_hint(c, QTY_HINTS)).alias("is_qty_col"),
            )
            for i, (c, t) in enumerate(df.dtypes)
        ]
        parts.append(
            counts.select(F.lit(table_name).alias("table_name"), F.col("__rows").alias("rows"), F.inline(F.array(*entries)))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "table_name", "column_name", F.col("column_no").cast("int").alias("column_no"), "data_type",
        F.col("rows").cast("bigint").alias("rows"), F.col("nulls").cast("bigint").alias("nulls"),
        "is_date_col", "is_style_col", "is_qty_col",
    )
