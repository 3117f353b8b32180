"""Parallel scans of a source query with declared types.

A source query here is a filter and a projection over one table. Against
Parquet the filter and projection are pushed into the scan, which Spark splits
by file and row group; against a database (``sources.jdbc``) the query is read
in the disjoint key ranges that ``range_predicates`` describes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType


def range_predicates(column: str, lower: int, upper: int, partitions: int) -> list[str]:
    """Disjoint SQL predicates that together cover every row exactly once.

    The first range is open below and also takes NULL keys, the last is open
    above, so keys outside ``[lower, upper)`` are never lost.
    """
    if partitions < 1:
        raise ValueError("partitions must be positive")
    if partitions == 1 or upper <= lower:
        return ["1 = 1"]
    step = max(1, -(-(upper - lower) // partitions))
    bounds = [lower + i * step for i in range(1, partitions) if lower + i * step < upper]
    preds = []
    prev = None
    for b in bounds:
        if prev is None:
            preds.append(f"{column} < {b} OR {column} IS NULL")
        else:
            preds.append(f"{column} >= {prev} AND {column} < {b}")
        prev = b
    preds.append(f"{column} >= {prev}" if prev is not None else "1 = 1")
    return preds


def parquet_query_scan(spark: SparkSession, path: str, schema: StructType | str,
                       predicate: Column | None, columns: list[str]) -> DataFrame:
    """Filter and project a Parquet table read with its declared schema.

    The predicate should compare bare columns with literals so that it reaches
    the scan as a pushed filter, and only ``columns`` are read.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    df = spark.read.schema(schema).parquet(path)
    if predicate is not None:
        df = df.where(predicate)
    return df.select(*columns)
