"""Parsers for the text encodings found in the raw tables.

Every parser has two halves: a ``*_ok`` test that says whether a non-NULL
value is well formed, and a converter that returns NULL for anything else.
Stages use the test to fail on bad values and the converter to build output,
so a bad value is never silently turned into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scrubjay.functions.text import col

ASCII_DIGITS = r"\A[0-9]+\z"
DAY_MONTH_YEAR_SHAPE = r"\A[0-9]{2}-[0-9]{2}-[0-9]{4}\z"
# ISO date, optionally 'T' or space and a time with optional fraction, optional Z or +-hh[:mm].
ISO_INSTANT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:[0-9]{2})?)?\z"
SIGNED_INTEGER = r"\A[+-]?[0-9]+\z"
DECIMAL_NUMBER = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

MILLIS_Z_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
MILLIS_Z_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z\z"


def millis_z_timestamp(c: str | Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSSZ`` as a UTC wall-clock ``timestamp_ntz``."""
    x = col(c)
    parsed = F.try_to_timestamp(x, F.lit(MILLIS_Z_FORMAT)).cast("timestamp_ntz")
    return F.when(x.rlike(MILLIS_Z_SHAPE), parsed)


def millis_z_timestamp_ok(c: str | Column) -> Column:
    return millis_z_timestamp(c).isNotNull()


def day_month_year(c: str | Column) -> Column:
    """``dd-MM-yyyy`` text (untrimmed) as a date; NULL for other shapes or impossible dates."""
    x = col(c)
    return F.when(x.rlike(DAY_MONTH_YEAR_SHAPE), F.try_to_date(x, "dd-MM-yyyy"))


def has_day_month_year_shape(c: str | Column) -> Column:
    return col(c).rlike(DAY_MONTH_YEAR_SHAPE)


def digits_to_long(c: str | Column) -> Column:
    """Trimmed all-ASCII-digit text as ``bigint``; NULL when not digits or too large."""
    t = F.trim(col(c))
    return F.when(t.rlike(ASCII_DIGITS), t.try_cast("bigint"))


def is_digits(c: str | Column) -> Column:
    return F.trim(col(c)).rlike(ASCII_DIGITS)


def instant(c: str | Column) -> Column:
    """An ISO instant as ``timestamp``: offsets honoured, none meaning UTC."""
    t = F.trim(col(c))
    return F.when(t.rlike(ISO_INSTANT), t.try_cast("timestamp"))


def instant_ok(c: str | Column) -> Column:
    return instant(c).isNotNull()


def strict_int(c: str | Column) -> Column:
    """Trimmed text as a 32-bit integer; NULL when it is not one."""
    t = F.trim(col(c))
    return F.when(t.rlike(SIGNED_INTEGER), t.try_cast("int"))


def epoch_millis_ntz(c: str | Column) -> Column:
    """Epoch-millisecond text (decimal or scientific) as UTC ``timestamp_ntz``, to the microsecond."""
    t = F.trim(col(c))
    ms = F.when(t.rlike(DECIMAL_NUMBER), t.try_cast("double"))
    micros = F.round(ms * F.lit(1000.0)).try_cast("long")
    return F.timestamp_micros(micros).cast("timestamp_ntz")


def epoch_millis_ok(c: str | Column) -> Column:
    return epoch_millis_ntz(c).isNotNull()
