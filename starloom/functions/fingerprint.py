"""Row fingerprints that tell NULL from text and cannot be fooled by separators.

Each value is rendered as text, then written as ``N`` when NULL or as
``<character count>:<text>`` otherwise; the pieces are joined with ``|`` and
hashed with SHA-256. Because every piece carries its own length, a separator
inside a value cannot shift the boundaries, and ``(NULL, 'a')`` never equals
``('a', NULL)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (DataType, DateType, DecimalType, StringType, TimestampNTZType,
                               TimestampType)


def render_text(col: Column, data_type: DataType) -> Column:
    """Canonical text of a value: decimals in plain notation at their scale,
    timestamps as ``yyyy-MM-dd HH:mm:ss.SSSSSS``, dates as ``yyyy-MM-dd``."""
    if isinstance(data_type, StringType):
        return col
    if isinstance(data_type, TimestampNTZType):
        # date_format would take it through the session's time zone, where some times don't exist
        text = col.cast("string")
        return F.rpad(F.when(text.contains("."), text).otherwise(F.concat(text, F.lit("."))), 26, "0")
    if isinstance(data_type, TimestampType):
        return F.date_format(col, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    if isinstance(data_type, DateType):
        return F.date_format(col, "yyyy-MM-dd")
    if isinstance(data_type, DecimalType):
        # Casting a decimal to string gives plain notation with exactly its scale.
        return col.cast("string")
    return col.cast("string")


def fingerprint(df: DataFrame, columns: list[str]) -> Column:
    """SHA-256 (64 lower-case hex digits) over the listed columns of ``df``."""
    types = {f.name: f.dataType for f in df.schema.fields}
    pieces = []
    for name in columns:
        text = render_text(F.col(name), types[name])
        pieces.append(F.when(text.isNull(), F.lit("N"))
                      .otherwise(F.concat(F.char_length(text).cast("string"), F.lit(":"), text)))
    return F.sha2(F.concat_ws("|", *pieces), 256)
