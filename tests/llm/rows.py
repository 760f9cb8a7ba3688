"""Small made-up documents for the corpus tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, rows: list[tuple], extra: str = "") -> DataFrame:
    """Rows of (doc_id, text[, lang[, source]]) as a documents table."""
    full = [(*row, *[None] * (4 - len(row)), len(row[1] or "")) for row in rows]
    df = spark.createDataFrame(full, SCHEMA)
    return df.selectExpr("*", *(f"'own' AS {name}" for name in extra.split()))


def prose(seed: int, n_words: int) -> str:
    """Invented words, the same for the same seed."""
    chosen = random.Random(seed)
    return " ".join("".join(chosen.choices("abcdefghilmnoprstu", k=chosen.randint(2, 8))) for _ in range(n_words))
