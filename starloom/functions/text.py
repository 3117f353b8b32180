"""Text expressions for labels and for the delimited exchange format.

Cleaning for exchange happens in a fixed order: strip edge white space, turn an
empty result into NULL, then replace each unsafe character by one space.
Nothing is trimmed afterwards, so ``'a,'`` becomes ``'a '`` and ``','`` a
single space. Everything here is a built-in expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# White space stripped from value edges: every character Python's str.isspace
# accepts, i.e. the Unicode White_Space set plus the separators 0x1C-0x1F.
WHITESPACE_CHARS = (
    "\t\n\u000b\u000c\r\u001c\u001d\u001e\u001f \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Characters that may not travel inside a pipe-separated field: pipe, comma,
# backslash, line feed, carriage return, tab, double quote, NUL and SUB.
UNSAFE_CHARS = "|,\\\n\r\t\"\u0000\u001a"


def _regex_class(chars: str) -> str:
    return "[" + "".join(f"\\x{{{ord(c):x}}}" for c in chars) + "]"


_EDGE_WHITESPACE = rf"\A{_regex_class(WHITESPACE_CHARS)}+|{_regex_class(WHITESPACE_CHARS)}+\z"


def strip_whitespace(col: Column | str) -> Column:
    """Remove leading and trailing white space of every Unicode kind."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, _EDGE_WHITESPACE, "")


def blank_to_null(col: Column | str) -> Column:
    """Strip edge white space and map the empty result to NULL."""
    return F.nullif(strip_whitespace(col), F.lit(""))


def sanitize_text(col: Column | str, extra_chars: str = "") -> Column:
    """Replace each unsafe character (and any ``extra_chars``) by one space."""
    chars = UNSAFE_CHARS + "".join(c for c in extra_chars if c not in UNSAFE_CHARS)
    return F.translate(F.col(col) if isinstance(col, str) else col, chars, " " * len(chars))


def clean_text(col: Column | str, extra_chars: str = "") -> Column:
    """Exchange cleaning of one string column: strip, blank to NULL, sanitize."""
    return sanitize_text(blank_to_null(col), extra_chars)


def clean_string_columns(df: DataFrame, extra_chars: str = "") -> DataFrame:
    """Clean every string column of ``df``; other columns pass unchanged.

    Column order, names and types are kept, and the row count never changes.
    """
    return df.select([
        clean_text(F.col(f.name), extra_chars).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in df.schema.fields
    ])


def normalize_label(col: Column | str) -> Column:
    """Upper-case with the full Unicode mapping (``ß`` becomes ``SS``) and trim spaces."""
    return F.upper(F.trim(F.col(col) if isinstance(col, str) else col))


def concat_names(*parts: Column | str, sep: str = " ") -> Column:
    """Join name parts with ``sep``, reading a NULL part as empty text.

    The separator is kept even when a part is missing, so ``('ana', NULL)``
    gives ``'ana '`` before any trimming.
    """
    cols = [F.coalesce(F.col(p) if isinstance(p, str) else p, F.lit("")) for p in parts]
    pieces: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(c)
    return F.concat(*pieces)


def contains_ignoring_case(col: Column | str, text: str) -> Column:
    """True where ``col`` holds ``text`` anywhere, letter case ignored; NULL never matches."""
    escaped = text.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_")
    return (F.col(col) if isinstance(col, str) else col).ilike(f"%{escaped}%")
