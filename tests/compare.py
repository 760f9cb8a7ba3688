"""Order-insensitive comparison of result rows from Spark and DuckDB."""

from __future__ import annotations

import decimal
import math
from collections import Counter

import pandas as pd


def _norm(value, dtype: str):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None if dtype != "double" else "nan"
    if value is pd.NaT or value is pd.NA:
        return None
    if dtype == "date":
        return pd.Timestamp(value).date()
    if dtype.startswith("timestamp"):
        return pd.Timestamp(value).to_pydatetime().replace(tzinfo=None)
    if dtype.startswith("decimal"):
        return round(float(decimal.Decimal(str(value))), 6)
    if dtype in ("double", "float"):
        return round(float(value), 9)
    if dtype in ("bigint", "int", "smallint", "tinyint"):
        return int(value)
    if dtype == "boolean":
        return bool(value)
    return str(value)


def rows_of(records, dtypes: list[tuple[str, str]]) -> Counter:
    """A multiset of normalized tuples; ``records`` iterate rows as sequences."""
    out = Counter()
    for rec in records:
        out[tuple(_norm(v, t) for v, (_, t) in zip(rec, dtypes))] += 1
    return out


def spark_rows(df) -> Counter:
    return rows_of(df.collect(), df.dtypes)


def duck_rows(relation, dtypes: list[tuple[str, str]]) -> Counter:
    places = [relation.columns.index(c) for c, _ in dtypes]
    return rows_of(([row[place] for place in places] for row in relation.fetchall()), dtypes)


def assert_same(got: Counter, expected: Counter, label: str = "") -> None:
    missing, extra = expected - got, got - expected
    assert not missing and not extra, f"{label}: missing {list(missing)[:3]} extra {list(extra)[:3]}"
