"""Grouped aggregates used by the facts: conditional sums, first and last dates.

Each is a single ``groupBy`` whose partial aggregation runs before the shuffle,
so a hot key costs one partial row per task rather than all of its rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def conditional_sums(df: DataFrame, keys: Sequence[str | Column],
                     sums: Mapping[str, tuple[Column, Column]]) -> DataFrame:
    """Per key, ``sum(value)`` over rows meeting each condition, as NULL when none."""
    return df.groupBy(*keys).agg(*[
        F.sum(F.when(cond, value)).alias(name) for name, (cond, value) in sums.items()])


def milestones(df: DataFrame, keys: Sequence[str | Column],
               firsts: Mapping[str, tuple[Column, Column]] = {},
               lasts: Mapping[str, tuple[Column, Column]] = {}) -> DataFrame:
    """Per key, the earliest and latest value of each column under its own filter."""
    aggs = ([F.min(F.when(cond, value)).alias(name) for name, (cond, value) in firsts.items()]
            + [F.max(F.when(cond, value)).alias(name) for name, (cond, value) in lasts.items()])
    return df.groupBy(*keys).agg(*aggs)


def max_attributes(df: DataFrame, keys: Sequence[str], columns: Mapping[str, str]) -> DataFrame:
    """Per key, the maximum of each column taken independently (not one row's values)."""
    return df.groupBy(*keys).agg(*[F.max(src).alias(dst) for src, dst in columns.items()])


def zero_if_null(col: Column | str) -> Column:
    """A missing sum counts as 0."""
    return F.coalesce(F.col(col) if isinstance(col, str) else col, F.lit(0))
