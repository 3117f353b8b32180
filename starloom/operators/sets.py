"""Set operations on whole rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_unknown_member(df: DataFrame, member: Sequence[object]) -> DataFrame:
    """Add the "unknown" member row, then drop duplicate whole rows.

    ``member`` gives one value per column, in column order. A real row with
    the same key but another label survives beside the added member.
    """
    if len(member) != len(df.columns):
        raise ValueError("one value per column is needed")
    row = df.sparkSession.range(1).select([
        F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(member, df.schema.fields)])
    return df.unionByName(row).distinct()
