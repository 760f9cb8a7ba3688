"""Date text as sellers' exports write it, parsed into timestamps.

One column can mix ISO timestamps, slash and dash dates, month names and
spreadsheet serial numbers. The parser decides per value, never per column,
and is independent of the session time zone: components are extracted with
regular expressions and assembled with ``try_make_timestamp_ntz``, which
rejects impossible dates such as 2024-02-30.

Accepted forms, after trimming edge white space (an empty text is null):

* an unsigned decimal number from 1 to 2958465: a spreadsheet serial, that
  many days after 1899-12-30 00:00, the fraction being the time of day,
  rounded to the microsecond;
* otherwise the first whole-text match among ``yyyy-MM-dd``, ``yyyy/M/d``,
  ``M/d/yyyy``, ``M-d-yyyy``, ``d-MMM-yyyy``, ``d MMM yyyy`` and
  ``MMM d, yyyy``, each optionally followed by a space and ``H:mm`` or
  ``H:mm:ss``. Numeric slash and dash dates are month first (``day_first``
  swaps them). Month names are English three-letter abbreviations in any case.

Anything else is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stylepulse.functions.text import utrim, utrim_column

# Optional time of day: a space, then H:mm or H:mm:ss.
_TIME = r"(?: [0-9]{1,2}:[0-9]{2}(?::[0-9]{2})?)?$"

# English month abbreviations, January first.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

# Date forms in priority order: (regex of the date part, 1-based token
# positions of year, month and day). Every form has three date tokens, so
# the hour, minute and second are always tokens 4, 5 and 6.
_DATE_FORMS = [
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}", (1, 2, 3)),  # yyyy-MM-dd
    (r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}", (1, 2, 3)),  # yyyy/M/d
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", (3, 1, 2)),  # M/d/yyyy
    (r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}", (3, 1, 2)),  # M-d-yyyy
    (r"^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}", (3, 2, 1)),  # d-MMM-yyyy
    (r"^[0-9]{1,2} [A-Za-z]{3} [0-9]{4}", (3, 2, 1)),  # d MMM yyyy
    (r"^[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}", (3, 1, 2)),  # MMM d, yyyy
]
_NUMERIC_MONTH_FIRST = {2, 3}  # indexes of the M/d forms that day_first swaps
_TOKEN = r"[0-9]+|[A-Za-z]+"
# What most exports write. A cast reads it as the general form would, and much faster.
_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(?: [0-9]{2}:[0-9]{2}:[0-9]{2})?$"
# Other dates of digits alone are cast too, once their parts are in that order.
_YEAR_FIRST = r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}" + _TIME
_YEAR_LAST = r"^([0-9]{1,2})([/-])([0-9]{1,2})\2([0-9]{4})"
_ISO_FORM, _YEAR_FIRST_FORM, _YEAR_LAST_FORM = -1, -2, -3

_SERIAL = r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"
_SERIAL_MAX = 2958465  # 9999-12-31
_SERIAL_EPOCH = "1899-12-30 00:00:00"
_MICROS_PER_DAY = 86_400_000_000


def _token(tokens: Column, position: Column | int) -> Column:
    return F.try_element_at(tokens, position if isinstance(position, Column) else F.lit(position))


def _month_number(token: Column) -> Column:
    months = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    by_name = F.array_position(months, F.lower(token)).cast("int")
    return F.when(token.rlike("^[0-9]+$"), token.cast("int")).otherwise(by_name)


def _serial_timestamp(t: Column) -> Column:
    days = t.try_cast("decimal(38,18)")
    micros = F.bround(days * F.lit(_MICROS_PER_DAY), 0).try_cast("bigint")
    # A text literal cast to timestamp_ntz carries no time zone.
    epoch = F.lit(_SERIAL_EPOCH).cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", micros, epoch)


def _forms(day_first: bool) -> list[tuple[str, tuple[int, int, int]]]:
    forms = list(_DATE_FORMS)
    if day_first:
        for i in _NUMERIC_MONTH_FIRST:
            regex, (y, m, d) = forms[i]
            forms[i] = (regex, (y, d, m))
    return forms


def _form_index(t: Column, forms: list[tuple[str, tuple[int, int, int]]]) -> Column:
    """1-based index of the first form matching the whole text, null if none."""
    form = F.when(F.lit(False), F.lit(0))
    for i, (regex, _) in enumerate(forms, start=1):
        form = form.when(t.rlike(regex + _TIME), F.lit(i))
    return form


def _assemble(form: Column, tokens: Column, forms: list[tuple[str, tuple[int, int, int]]]) -> Column:
    def position(k: int) -> Column:
        return F.element_at(F.array(*[F.lit(order[k]) for _, order in forms]), form)

    year = _token(tokens, position(0)).cast("int")
    month = _month_number(_token(tokens, position(1)))
    day = _token(tokens, position(2)).cast("int")
    hour, minute, second = (F.coalesce(_token(tokens, k).cast("int"), F.lit(0)) for k in (4, 5, 6))
    # make_timestamp reads second 60 as the next minute; a clock never shows it.
    return F.when(
        form.isNotNull() & (second < 60),
        F.try_make_timestamp_ntz(year, month, day, hour, minute, second.cast("decimal(8,6)")),
    )


def _is_serial(t: Column) -> Column:
    serial_days = F.when(t.rlike(_SERIAL), t.try_cast("decimal(38,18)"))
    return serial_days.between(1, _SERIAL_MAX)


def parse_date_text(raw: Column, day_first: bool = False) -> Column:
    """Parse a text column into ``timestamp_ntz``; unparseable text is null.

    A single column expression, convenient anywhere. On large tables prefer
    ``with_parsed_date``, which evaluates each intermediate value once.
    """
    t = utrim(raw)
    forms = _forms(day_first)
    tokens = F.regexp_extract_all(t, F.lit(_TOKEN), 0)
    return F.when(_is_serial(t), _serial_timestamp(t)).otherwise(_assemble(_form_index(t, forms), tokens, forms))


def with_parsed_date(df: DataFrame, source: str, target: str, day_first: bool = False) -> DataFrame:
    """Add ``target``: column ``source`` parsed as ``parse_date_text`` does.

    The trimmed text, the matching form and the tokens are projected as
    columns first, so each regex runs once per row; Catalyst does not merge
    projections that would repeat such expressions.

    The result is emitted through a one-element ``inline``. A filter on it
    (a date window) then stays above the parse: Catalyst pushes filters below
    projections by substituting their expressions, which would run the whole
    parse a second time inside the filter, but it cannot push a condition on
    a generator's output below the generator.
    """
    forms = _forms(day_first)
    t, form, tokens, parsed = (f"__{target}_{part}" for part in ("text", "form", "tokens", "parsed"))
    staged = df.withColumn(t, utrim_column(F.col(source)))
    other = F.when(_is_serial(F.col(t)), F.lit(0)).otherwise(_form_index(F.col(t), forms))
    staged = staged.withColumn(
        form,
        F.when(F.col(t).rlike(_ISO), F.lit(_ISO_FORM))
        .when(F.col(t).rlike(_YEAR_LAST + _TIME), F.lit(_YEAR_LAST_FORM))
        .when(F.col(t).rlike(_YEAR_FIRST), F.lit(_YEAR_FIRST_FORM))
        .otherwise(other),
    )
    staged = staged.withColumn(tokens, F.when(F.col(form) > 0, F.regexp_extract_all(F.col(t), F.lit(_TOKEN), 0)))
    value = (
        F.when(F.col(form) == _ISO_FORM, F.col(t).try_cast("timestamp_ntz"))
        .when(F.col(form) == _YEAR_LAST_FORM, F.regexp_replace(t, _YEAR_LAST, "$4-$3-$1" if day_first else "$4-$1-$3").try_cast("timestamp_ntz"))
        .when(F.col(form) == _YEAR_FIRST_FORM, F.translate(t, "/", "-").try_cast("timestamp_ntz"))
        .when(F.col(form) == 0, _serial_timestamp(F.col(t)))
        .otherwise(_assemble(F.col(form), F.col(tokens), forms))
    )
    staged = staged.withColumn(parsed, value).drop(t, form, tokens)
    keep = [c for c in staged.columns if c != parsed]
    return staged.select(*keep, F.inline(F.array(F.struct(F.col(parsed).alias(target)))))


_UP_TO_12, _FROM_13 = "(?:0?[1-9]|1[0-2])", "(?:1[3-9]|2[0-9]|3[01])"


def puts_day_first(texts: Column) -> Column:
    """Whether the numeric dates in an array of texts put the day before the month.

    Only dates that make sense in one of the two orders count; without a majority
    for the day the month comes first.
    """
    def dates(first: str, second: str) -> Column:
        form = rf"^{first}([/-]){second}\1[0-9]{{4}}{_TIME}"
        return F.size(F.filter(texts, lambda text: utrim(text).rlike(form)))

    return dates(_FROM_13, _UP_TO_12) > dates(_UP_TO_12, _FROM_13)


def month_first(text: Column, day_first: Column) -> Column:
    """``text`` with the month of a numeric date put first, where ``day_first`` says that the day is."""
    swapped = F.regexp_replace(utrim(text), r"^([0-9]{1,2})([/-])([0-9]{1,2})(?=\2[0-9]{4})", "$3$2$1")
    return F.when(day_first, swapped).otherwise(text)


# 0001-01-01 is day 1 and 1970-01-01 is day 719163 of the proleptic calendar.
_ORDINAL_OF_EPOCH = 719_163
# Offset added to the day ordinal to form the date number of the sales tables.
DATE_NUMBER_OFFSET = 693_594


def ntz_literal(value) -> Column:
    """A ``timestamp_ntz`` literal of a naive datetime, independent of any time zone.

    ``F.lit`` of a Python datetime makes a session-zone timestamp, whose
    comparison with ``timestamp_ntz`` columns would depend on the zones of the
    Python process and the session.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def date_number(d: Column) -> Column:
    """Day ordinal of a date plus 693594; 0 when the date is null."""
    return F.coalesce(F.unix_date(d).cast("bigint") + (_ORDINAL_OF_EPOCH + DATE_NUMBER_OFFSET), F.lit(0).cast("bigint"))
