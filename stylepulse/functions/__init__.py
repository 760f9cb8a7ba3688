"""Column expressions: native Spark functions only, so they stay in codegen."""

from stylepulse.functions.dates import date_number, parse_date_text
from stylepulse.functions.keys import style_key
from stylepulse.functions.text import plain_number, utrim, utrim_column

__all__ = ["date_number", "parse_date_text", "plain_number", "style_key", "utrim", "utrim_column"]
