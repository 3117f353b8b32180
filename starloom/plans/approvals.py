"""Approval states of requisition lines over time, from the steps they went through."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def approval_state_by_month(steps: DataFrame) -> DataFrame:
    """Requisition lines at each approval level and status at every month's end, and the oldest of their steps.

    A step holds from its time until the next step of its line; of steps at the same time the one with the highest number
    holds. Steps are first summed by the months in which they begin and end to hold, so only these sums are
    spread over months, not lines.
    """
    known = steps.select("SEQAPRODET", "codnivel", "Nivel", "Estado", "fechaModi").where("fechaModi is not null").distinct()
    following = F.lead("fechaModi").over(Window.partitionBy("SEQAPRODET").orderBy("fechaModi", "codnivel"))
    month = lambda at: F.trunc(at, "month")
    # a month ends with the midnight after its last day, which belongs to the next month
    held = known.withColumn("following", following).groupBy(
        "Nivel", "Estado", month("fechaModi").alias("first"), month("following").alias("until")) \
        .agg(F.count("*").alias("lines"), F.min("fechaModi").alias("oldest_step"))
    last = F.add_months(F.max("first").over(Window.partitionBy()), 1)  # over one row for each state and pair of months
    spans = held.withColumn("last", last).withColumn("until", F.coalesce("until", "last")).where(F.col("until") > F.col("first"))
    ends = F.explode(F.sequence(F.add_months("first", 1), F.col("until"), F.expr("interval 1 month")))
    return spans.withColumn("midnight", ends).groupBy(F.date_sub("midnight", 1).alias("month_end"), "Nivel", "Estado") \
        .agg(F.sum("lines").alias("lines"), F.min("oldest_step").alias("oldest_step"))
