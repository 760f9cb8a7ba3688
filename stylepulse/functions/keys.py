"""The style key: the one value that links sales, returns and the catalog.

Sellers and marketplaces spell the same product id many ways: padded with
spaces or tabs, upper or lower case, with a spreadsheet's ``.0`` suffix,
leading zeros or scientific notation. ``style_key`` folds them together.

Rules: null becomes ``""``. Edge white space of any kind is removed. Text that
is a plain decimal number whose value is whole becomes that integer in plain
digits, exactly and without going through a float, so ``020000123``,
``20000123.0`` and ``2.0000123E+07`` all give ``20000123``. A number of more than a
million digits, which only an exponent can write, becomes its significant digits, an
``e`` and the number of zeros, so that all its spellings still agree. Anything else,
fractional numbers included, keeps its characters. The result is lower-cased.
The rule is idempotent: the key of a key is itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stylepulse.functions.text import utrim, utrim_column

# sign, integer digits, fraction digits, exponent
_NUMBER_PARTS = r"^([+-]?)([0-9]*)(?:\.([0-9]*))?(?:[eE]([+-]?[0-9]+))?$"

# Zeros beyond this number are written as an exponent, since a key must fit in memory.
MAX_WRITTEN_ZEROS = 1_000_000


def _number_key(t: Column) -> Column:
    """Plain integer text of a whole decimal number ``t``; null when not whole."""
    sign = F.regexp_extract(t, _NUMBER_PARTS, 1)
    int_part = F.regexp_extract(t, _NUMBER_PARTS, 2)
    frac_part = F.regexp_extract(t, _NUMBER_PARTS, 3)
    exp_text = F.regexp_extract(t, _NUMBER_PARTS, 4)
    exponent = F.when(exp_text == "", F.lit(0)).otherwise(exp_text.try_cast("decimal(38,0)"))

    digits = F.concat(int_part, frac_part)
    n_digits = F.length(digits)
    # Position of the decimal point within ``digits`` after applying the exponent.
    exact_point = F.length(int_part) + exponent
    # Within the digits, or just beyond them, the point is an ordinary number.
    point = F.greatest(F.least(exact_point, n_digits + MAX_WRITTEN_ZEROS), F.lit(0)).cast("int")
    is_zero = F.regexp_replace(digits, "0", "") == ""
    usable = (n_digits > 0) & (is_zero | exponent.isNotNull())
    # Whole when every digit right of the point is zero.
    tail = F.when(point <= 0, digits).otherwise(digits.substr(point + 1, n_digits + 1))
    is_whole = is_zero | (F.regexp_replace(tail, "0", "") == "")
    head = (
        F.when(point <= 0, F.lit(""))
        .when(point >= n_digits, F.concat(digits, F.repeat(F.lit("0"), point - n_digits)))
        .otherwise(digits.substr(F.lit(1), point))
    )
    significant = F.regexp_replace(digits, "^0+|0+$", "")
    zeros = exact_point - F.length(F.regexp_replace(digits, "0+$", ""))
    magnitude = (
        F.when(is_zero, F.lit(""))
        .when(exact_point > n_digits + MAX_WRITTEN_ZEROS, F.concat(significant, F.lit("e"), zeros.cast("string")))
        .otherwise(F.regexp_replace(head, "^0+", ""))
    )
    integer_text = (
        F.when(magnitude == "", F.lit("0"))
        .when(sign == "-", F.concat(F.lit("-"), magnitude))
        .otherwise(magnitude)
    )
    return F.when(usable & is_whole, integer_text)


def _short_number_key(t: Column) -> Column:
    """The key of a number that a decimal holds exactly; null for others.

    A text this short has no more digits than the decimal keeps after the point, unless its exponent is negative.
    """
    number = F.when((F.length(t) <= 18) & ~t.contains("-"), t.try_cast("decimal(38,18)"))
    whole = number.try_cast("decimal(20,0)")
    return F.when(number == whole, whole.cast("string")).when(number.isNotNull(), F.lower(t))


def _key_of_trimmed(t: Column) -> Column:
    # Fast paths first: plain digits (the common numeric id), text that cannot be a
    # number and short numbers skip the general number parse. That one is long, and
    # inside an array function it stays out of the code compiled for every row.
    digits_only = F.regexp_replace(t, "^0+(?=[0-9])", "")
    any_number = F.element_at(F.transform(F.array(t), _number_key), 1)
    key = (
        F.when(t.rlike("^[0-9]+$"), F.when(t.startswith("0"), digits_only).otherwise(t))
        .when(t.rlike(_NUMBER_PARTS), F.coalesce(_short_number_key(t), any_number, F.lower(t)))
        .otherwise(F.lower(t))
    )
    return F.coalesce(key, F.lit(""))


def style_key(raw: Column) -> Column:
    """Normalize a raw style id column into its join key (never null)."""
    return _key_of_trimmed(utrim(raw))


def with_style_key(df: DataFrame, source: str, target: str) -> DataFrame:
    """Add ``target``, the style key of column ``source``, trimming once per row."""
    t = f"__{target}_text"
    return df.withColumn(t, utrim_column(F.col(source))).withColumn(target, _key_of_trimmed(F.col(t))).drop(t)
