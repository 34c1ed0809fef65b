"""Text normalisation and missing-value tests, as built-in column expressions.

``trim`` strips the space character only (not tabs or newlines), which is
what every cleaning rule in this library means by trimming.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim(c: str | Column) -> Column:
    """Strip spaces from both ends."""
    return F.trim(col(c))


def ut(c: str | Column) -> Column:
    """Trim, then upper-case."""
    return F.upper(F.trim(col(c)))


def is_null_or_blank(c: str | Column) -> Column:
    x = col(c)
    return x.isNull() | (F.trim(x) == F.lit(""))


def null_or_marker(c: str | Column) -> Column:
    """NULL, or any case of the ``null`` marker after trimming."""
    x = col(c)
    return x.isNull() | (F.lower(F.trim(x)) == F.lit("null"))


def nullif(c: Column, token: str) -> Column:
    return F.when(c != F.lit(token), c)


def key_part(c: str | Column, sep: str = "#", n: int = 2) -> Column:
    """The ``n``-th field of ``c`` split on ``sep``: ``''`` when absent, NULL for NULL."""
    return F.split_part(col(c), F.lit(sep), F.lit(n))


# A word is a maximal run of letters and digits; everything else separates words.
_WORD_OR_GAP = r"([\p{L}\p{N}]+|[^\p{L}\p{N}]+)"


def title_case(c: str | Column) -> Column:
    """Upper-case the first character of every run of letters and digits, lower-case the rest.

    Unlike ``initcap``, which splits words on spaces only, any character that is
    not a letter or digit starts a new word: ``not_delivering`` gives
    ``Not_Delivering`` and ``2023abc`` stays ``2023abc``.
    """
    x = col(c)
    pieces = F.regexp_extract_all(x, F.lit(_WORD_OR_GAP), 1)
    cased = F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))))
    return F.when(x.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(cased, ""))


def length_without_trailing_spaces(c: str | Column) -> Column:
    """Length in code points after dropping trailing spaces."""
    return F.char_length(F.rtrim(col(c)))
