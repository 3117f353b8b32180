"""Comparing and reading the ERP's text codes.

The source database compares text ignoring letter case and trailing spaces, and
reads numeric codes such as ``'04'`` as integers, with a blank reading as 0.
These expressions reproduce that in Spark without ever failing on malformed
text: a code that is not a number reads as NULL and so matches nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def code_key(col: Column | str) -> Column:
    """Comparison form of a text code: trailing spaces removed, upper-cased."""
    return F.upper(F.rtrim(_c(col)))


def code_equals(col: Column | str, literal: str) -> Column:
    """``col = literal`` ignoring case and trailing spaces; NULL is never equal.

    Where the literal starts with a digit or another sign without case, a
    ``startswith`` test lets a Parquet scan skip row groups before the exact test
    runs. Letters get none: several may share one upper-case form (``ı`` and ``i``).
    """
    value = literal.rstrip(" ").upper()
    c = _c(col)
    exact = code_key(c) == F.lit(value)
    if value and not value[0].isalpha():
        return c.startswith(value[0]) & exact
    return exact


def int_code(col: Column | str) -> Column:
    """Read a text code as an integer: trimmed, blank gives 0, malformed gives NULL."""
    trimmed = F.trim(_c(col))
    return (F.when(trimmed == "", F.lit(0))
            .otherwise(trimmed.try_cast("int")))


def blank_to_null_code(col: Column | str) -> Column:
    """A text code with blank or empty values read as NULL (spaces only)."""
    return F.nullif(F.trim(_c(col)), F.lit(""))
