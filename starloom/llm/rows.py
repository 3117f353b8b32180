"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.session import new_scratch_path

#: Rows turned into Python objects at once; texts can be very long.
SLICE_ROWS = 256


def map_rows(frame: DataFrame, schema: str,
             start: Callable[[], Callable[[tuple], Iterable[tuple]]]) -> DataFrame:
    """Apply a Python function to each row, in Arrow batches.

    ``start`` runs once per task and returns the function, which gets a row's
    values as a tuple and returns the output rows. Only one slice of rows is
    held as Python objects at a time.
    """
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = start()
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                out = [row for values in zip(*(c.to_pylist() for c in part.columns))
                       for row in function(values)]
                if out:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, f.type) for c, f in zip(zip(*out), arrow)], schema=arrow)

    return frame.mapInArrow(run, schema)


def materialise(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a frame to a new folder under the shared checkpoint folder and read
    it back, so that later steps do not depend on executors that may be lost."""
    path = new_scratch_path(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def id_remainder(doc_id: str | Column, modulus: int) -> Column:
    """crc32 of an id's decimal text modulo a number; a null id counts as empty text."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % modulus


def row_key() -> Column:
    """One number for each doc_id and text."""
    return F.xxhash64("doc_id", F.col("text").cast("binary"))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, per_class: int,
                    learn: Callable[[Column], Column], longest: int | None = None) -> DataFrame:
    """Texts and labels of at most ``per_class`` documents for each of the classes 0 and 1.

    ``learn`` says from an id whether its label may be seen. The documents with
    the smallest hashed ids are taken, so the sample does not depend on the order
    of rows. It has a fixed size, hence the broadcast. Of an id's texts one is taken, and none
    of more than ``longest`` characters.
    """
    known = labels.select(F.col("doc_id"), F.col(label).cast("int").alias("label")) \
        .where(learn(F.col("doc_id"))).dropDuplicates(["doc_id"])
    picked = [known.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
              for k in (0, 1)]
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    if longest is not None:
        texts = texts.where(F.length("text") <= longest)
    return texts.join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id") \
        .groupBy("doc_id").agg(F.min(F.struct("text", "label")).alias("row")).select("row.text", "row.label")


def beside_documents(documents: DataFrame, schema: str, start: Callable[[], Callable[[str | None], tuple]]) -> DataFrame:
    """All rows of a table as one struct column ``document``, and beside it the values of a function of their text.

    No column of the table can clash with the new ones, and ``select("document.*")`` gives the table back.
    ``start`` runs once per task and returns the function.
    """
    whole = documents.select(F.struct(*documents.columns).alias("document"))
    values = StructType.fromDDL(schema)
    arrow = to_arrow_schema(values)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = start()
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS).column(0)
                found = zip(*map(function, part.field("text").to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [part, *(pa.array(c, f.type) for c, f in zip(found, arrow))], names=["document", *arrow.names])

    return whole.mapInArrow(run, StructType([*whole.schema, *values]))
