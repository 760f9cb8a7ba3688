"""Text helpers shared by the conforming expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex: (?U) makes \s match every Unicode white-space character,
# including tabs and no-break spaces, which plain ``trim`` leaves in place.
_EDGE_SPACE = r"(?U)^\s+|\s+$"

# A plain decimal number: optional sign, digits with an optional fraction
# (at least one digit overall), optional exponent. No grouping commas,
# currency signs, underscores or words such as NaN and Infinity.
PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def utrim(c: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def utrim_column(c: Column) -> Column:
    """``utrim`` of a plain column, several times as fast; it mentions ``c`` too often for a long expression.

    Most texts begin and end with a visible ASCII character, which is compared and not searched for.
    """
    bare = (c >= "!") & (c < "\x7f") & F.substring(c, -1, 1).between("!", "~")
    return F.when(bare, c).otherwise(utrim(c))


def plain_number(c: Column, data_type: str) -> Column:
    """Trimmed text read as a plain decimal number of ``data_type``, else null.

    The regex guard keeps Spark's lenient casts out: it would otherwise read
    ``12d`` or ``Infinity`` as doubles. ``try_cast`` turns overflow into null.
    """
    t = utrim_column(c)
    return F.when(t.rlike(PLAIN_NUMBER), t.try_cast(data_type))
