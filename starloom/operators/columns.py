"""Column-level reshaping: renames, mapped projections, helpers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename mapped columns all at once; unmapped columns keep name and place.

    Renames are simultaneous, so ``{a: b, b: a}`` swaps two names instead of
    colliding. Unknown source names in the mapping are ignored.
    """
    return df.toDF(*[mapping.get(c, c) for c in df.columns])


def project_mapping(df: DataFrame, mapping: Sequence[tuple[str, str]] | Mapping[str, str]) -> DataFrame:
    """Keep only the mapped columns, renamed, in mapping order."""
    pairs = list(mapping.items()) if isinstance(mapping, Mapping) else list(mapping)
    return df.select([F.col(src).alias(dst) for src, dst in pairs])


def drop_helpers(df: DataFrame, helpers: Sequence[str] = ("hash",)) -> DataFrame:
    """Drop helper columns such as a fingerprint, if present."""
    return df.drop(*[h for h in helpers if h in df.columns])
