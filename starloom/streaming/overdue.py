"""Requisition lines that stay in the approval inbox for too long, kept current while steps arrive as a stream.

Each micro-batch is reduced to one row per line and merged into a stored table of the lines' dates. Only earliest and latest
times are kept, so the order of arrival doesn't matter, a batch that is replayed after a stop changes nothing, and no step is
too late to count. There is no watermark and no state outside the table. The overdue lines follow from the
stored dates and the latest time of any step, so a line also falls due when only others move on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans.purchasing import APPROVED_STATUS, INBOX_ENTRY_LEVEL, INBOX_EXIT_MIN_LEVEL, SYSTEM_USER
from starloom.sources.erp import erp_schema
from starloom.sources.warehouse import TableStore
from starloom.streaming.append import arriving_rows

DAYS_ALLOWED = 10
DATES, OVERDUE = "inbox_dates", "overdue_approvals"
DATES_SCHEMA = "SEQAPRODET long, entered_at timestamp_ntz, left_at timestamp_ntz, latest timestamp_ntz"


def inbox_dates(steps: DataFrame) -> DataFrame:
    """Per requisition line, when it entered and left the inbox, and its latest step of any kind."""
    counted = F.col("usuario").isNotNull() & (F.col("usuario") != SYSTEM_USER)
    enters = counted & (F.col("Nivel") == INBOX_ENTRY_LEVEL)
    leaves = counted & (F.col("Nivel") >= INBOX_EXIT_MIN_LEVEL) & (F.col("Estado") == APPROVED_STATUS)
    return steps.groupBy("SEQAPRODET").agg(F.min(F.when(enters, F.col("fechaModi"))).alias("entered_at"),
                                           F.max(F.when(leaves, F.col("fechaModi"))).alias("left_at"), F.max("fechaModi").alias("latest"))


def overdue_lines(dates: DataFrame, days: int = DAYS_ALLOWED) -> DataFrame:
    """Lines that left the inbox after so many times 24 hours, or are still there after that time."""
    now = dates.agg(F.max("latest").alias("now")).first().now
    due = F.expr(f"entered_at + interval {24 * days} hours")
    return dates.where("entered_at is not null").withColumn("due_at", due) \
        .where(F.coalesce("left_at", F.lit(now).cast("timestamp_ntz")) > F.col("due_at")).select("SEQAPRODET", "entered_at", "due_at", "left_at")


def run_overdue_stream(spark: SparkSession, incoming: str, store: TableStore, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Work through all steps that have arrived since the last run, and keep the table of overdue lines current."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        dates = inbox_dates(batch)
        if store.exists(DATES):
            dates = dates.unionByName(store.read(DATES, DATES_SCHEMA)).groupBy("SEQAPRODET").agg(
                F.min("entered_at").alias("entered_at"), F.max("left_at").alias("left_at"), F.max("latest").alias("latest"))
        store.replace(DATES, dates)
        store.replace(OVERDUE, overdue_lines(store.read(DATES, DATES_SCHEMA)))

    query = arriving_rows(spark, incoming, erp_schema("niveles"), max_files_per_trigger=max_files_per_trigger).writeStream \
        .foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
