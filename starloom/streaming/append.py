"""Continuous insert-only sync of rows that arrive as files.

New files in a folder are read as a stream with a declared schema. Each
micro-batch is reduced to one row per key and appended to the target for the
keys it does not yet hold. The target's own keys are the state: nothing is
kept in Spark's state store and no watermark is set, so a row is never dropped
for arriving late, however old its timestamps are.

Progress lives in the checkpoint folder. After a stop the query resumes from
the last committed batch; a batch that was written but not committed is
replayed, and the key test then appends nothing twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starloom.plans.sync import insert_new_keys, target_schema
from starloom.sources.warehouse import TableStore


def arriving_rows(spark: SparkSession, folder: str, schema: StructType | str,
                  fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of the rows in files arriving under ``folder``."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def append_new_keys_batch(store: TableStore, table: str, keys: Sequence[str],
                          prefer: Sequence[Column] | None = None, schema: StructType | None = None):
    """The ``foreachBatch`` function: append a batch's rows with unseen keys.

    A row that arrives twice counts once. Different rows with one new key fail the batch,
    unless ``prefer`` orders them. ``schema`` is the target's; without it, every batch reads it
    from the target's files.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        # an ordering already leaves one row of each key; the rows are kept on disk because the key range and the append both need them
        rows = (batch if prefer else batch.distinct()).persist(StorageLevel.DISK_ONLY)
        try:
            insert_new_keys(store, table, rows, keys, prefer=prefer, schema=schema)
        finally:
            rows.unpersist()
    return apply


def start_append_stream(spark: SparkSession, incoming: str, schema: StructType | str,
                        store: TableStore, table: str, keys: Sequence[str], checkpoint: str,
                        fmt: str = "parquet", max_files_per_trigger: int | None = None,
                        available_now: bool = True, processing_time: str | None = None,
                        prefer: Sequence[Column] | None = None) -> StreamingQuery:
    """Start the continuous append of ``incoming`` into ``table``.

    ``available_now`` processes what has arrived and stops (a scheduled run);
    otherwise ``processing_time`` sets the polling interval of a long-running
    query.
    """
    rows = arriving_rows(spark, incoming, schema, fmt, max_files_per_trigger)
    writer = (rows.writeStream
              .foreachBatch(append_new_keys_batch(store, table, keys, prefer, target_schema(store, table, rows)))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_append_stream(spark: SparkSession, incoming: str, schema: StructType | str,
                      store: TableStore, table: str, keys: Sequence[str], checkpoint: str,
                      fmt: str = "parquet", max_files_per_trigger: int | None = None,
                      prefer: Sequence[Column] | None = None) -> None:
    """Process every file that has arrived, then stop."""
    query = start_append_stream(spark, incoming, schema, store, table, keys, checkpoint, fmt,
                                max_files_per_trigger, available_now=True, prefer=prefer)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
