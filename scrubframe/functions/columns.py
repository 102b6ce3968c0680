"""Column expressions shared by the operators.

All helpers return native Spark expressions, so they run inside whole-stage code generation and
never move rows into Python.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with an optional exponent: what a SQL cast to double accepts after the
# surrounding spaces are gone, without engine-specific extras such as `3d`, `0x10` or `inf`.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A calendar date written strictly as yyyy-MM-dd.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

MICROS_PER_DAY = 86_400_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c: str | Column) -> Column:
    """Comparison key that ignores case and trailing spaces."""
    return F.lower(F.rtrim(col(c)))


def is_token(c: str | Column, tokens: Iterable[str]) -> Column:
    """True when the text equals one of the tokens, ignoring case and trailing spaces."""
    return fold(c).isin([t.lower().rstrip(" ") for t in tokens])


def null_if_token(c: str | Column, tokens: Iterable[str]) -> Column:
    """NULL for placeholder tokens, the text unchanged otherwise."""
    return F.when(~is_token(c, tokens), col(c))


# Largest finite double; NaN compares above it in Spark, so one comparison rejects NaN and infinities.
MAX_DOUBLE = 1.7976931348623157e308


def read_double(c: str | Column) -> Column:
    """Text read as a finite double after trimming spaces; anything else is NULL.

    Plain decimal numbers with an optional exponent are accepted; engine-specific forms such as a
    `d`/`f` type suffix or hexadecimal are not, and NaN or infinite values become NULL.
    """
    text = F.trim(col(c))
    value = text.try_cast("double")
    last = F.lower(F.substring(text, -1, 1))
    plain = ~last.isin("d", "f") & ~F.lower(text).contains("x")
    return F.when(plain & (F.abs(value) <= F.lit(MAX_DOUBLE)), value)


def read_iso_date(c: str | Column) -> Column:
    """Text read strictly as a yyyy-MM-dd calendar date; other forms and impossible days are NULL."""
    text = col(c)
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def year_month(d: str | Column) -> Column:
    """yyyy-MM text of a date."""
    return F.date_format(col(d), "yyyy-MM")


def round_half_away(x: str | Column, digits: int = 1) -> Column:
    """Round half away from zero, independent of how the engine rounds doubles."""
    scale = float(10**digits)
    v = col(x)
    return F.signum(v) * F.floor(F.abs(v) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def percent_text(x: str | Column) -> Column:
    """A percentage as report text: one decimal at most, no trailing .0, no minus on zero, then ' %'.

    A NULL value gives ' %'.
    """
    rounded = round_half_away(x, 1).cast("decimal(38,1)").cast("string")
    plain = F.regexp_replace(rounded, r"\.0$", "")
    return F.concat(F.coalesce(plain, F.lit("")), F.lit(" %"))


def shortest_text(x: str | Column) -> Column:
    """Double as its shortest decimal text, with a whole number written without '.0'."""
    return F.regexp_replace(col(x).cast("string"), r"\.0$", "")


def empty_to_null(c: str | Column) -> Column:
    return F.nullif(col(c), F.lit(""))


def regex_group(c: str | Column, pattern: str, group: int = 1) -> Column:
    """Group of the first match, NULL when there is no match or the group is empty."""
    return empty_to_null(F.regexp_extract(col(c), pattern, group))


def contains_any(text: Column, needles: Iterable[str]) -> Column:
    """Substring test against several literals; NULL text never matches."""
    cond = F.lit(False)
    for n in needles:
        cond = cond | text.contains(n)
    return F.coalesce(cond, F.lit(False))
