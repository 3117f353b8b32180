"""Join building blocks: code-class lookups.

Joins carry no broadcast hints. The broadcast decision is left to size checks
Spark makes itself: the planner compares its estimate of a side (an upper
bound from file sizes) with ``spark.sql.autoBroadcastJoinThreshold``, and
adaptive execution compares measured shuffle sizes with its own threshold.
A side above both is shuffled for a sort-merge join instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.codes import code_equals


def code_class(codes: DataFrame, clasif: str, active_only: bool = False) -> DataFrame:
    """Rows of the code table in one class (case and trailing spaces ignored)."""
    rows = codes.where(code_equals("clasif", clasif))
    if active_only:
        rows = rows.where(F.col("estado") == 1)
    return rows
