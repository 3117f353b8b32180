"""Token ids in Arrow files of equal-length sequences.

The texts' ids, each text closed by an end id, run on in ascending order of doc_id
and are cut into sequences of one length. A file holds record batches of two
fixed-size-list columns, ``ids`` and ``mask``; only a file's last sequence is padded,
and its mask says so. All sequences have the same size, so a reader maps a file
into memory and reaches any sequence without reading or copying the others. A second
small file lists where each document lies.

A task writes under a name of its own and renames at the end, so an attempt that
dies leaves no half file under the final name.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.byte_tokens import byte_encoder
from starloom.llm.rows import SLICE_ROWS, map_rows, materialise

SEQUENCE_LENGTH = 2048
#: Sequences in a record batch: 1 MB of 16-bit ids.
BATCH_SEQUENCES = 256
END_ID = 0


def storage(uri: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system of a path and the path in it; Arrow knows Hadoop's names for S3 as ``s3``."""
    return pa.fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", uri))


class TokenFile:
    """Random access to one file of sequences."""

    def __init__(self, path: str) -> None:
        store, name = storage(path)
        source = pa.memory_map(name) if isinstance(store, pa.fs.LocalFileSystem) else store.open_input_file(name)
        self._reader = pa.ipc.open_file(source)
        self.length = self._reader.schema.field("ids").type.list_size

    def sequence(self, number: int) -> tuple[np.ndarray, pa.Array]:
        """The ids and the mask of one sequence, without a copy."""
        batch = self._reader.get_batch(number // BATCH_SEQUENCES)
        row = number % BATCH_SEQUENCES
        return batch.column("ids")[row].values.to_numpy(), batch.column("mask")[row].values

    def tokens(self, start: int, count: int) -> np.ndarray:
        """``count`` ids from position ``start`` of the file on."""
        parts, size = [], BATCH_SEQUENCES * self.length
        while count:
            values = self._reader.get_batch(start // size).column("ids").flatten().to_numpy()
            parts.append(values[start % size:start % size + count])
            start, count = start + len(parts[-1]), count - len(parts[-1])
        return np.concatenate(parts) if parts else np.empty(0, np.uint16)


class _Writer:
    """Cuts a stream of ids into sequences and writes them in record batches."""

    def __init__(self, sink: pa.NativeFile, dtype: np.dtype, length: int) -> None:
        self._length, self._dtype, self._held, self._count = length, dtype, [], 0
        schema = pa.schema({"ids": pa.list_(pa.from_numpy_dtype(dtype), length), "mask": pa.list_(pa.bool_(), length)})
        self._schema, self._file = schema, pa.ipc.new_file(sink, schema)

    def add(self, ids: np.ndarray) -> None:
        self._held.append(ids)
        self._count += len(ids)
        if self._count >= BATCH_SEQUENCES * self._length:
            self._flush(self._count // (BATCH_SEQUENCES * self._length) * BATCH_SEQUENCES)

    def _flush(self, sequences: int) -> None:
        ids = np.concatenate(self._held)
        for at in range(0, sequences * self._length, BATCH_SEQUENCES * self._length):
            part = ids[at:min(at + BATCH_SEQUENCES * self._length, sequences * self._length)]
            mask = np.ones(-(-len(part) // self._length) * self._length, bool)
            mask[len(part):] = False
            padded = np.zeros(len(mask), self._dtype)
            padded[:len(part)] = part
            self._file.write_batch(pa.record_batch(
                [pa.FixedSizeListArray.from_arrays(pa.array(v), self._length) for v in (padded, mask)], schema=self._schema))
        self._held = [ids[sequences * self._length:]]
        self._count = len(self._held[0])

    def close(self) -> None:
        if self._count:
            self._flush(-(-self._count // self._length))
        self._file.close()


def write_token_files(documents: DataFrame, tokenizer_path: str, folder: str,
                      length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Encode and write all documents under ``folder``, a path that every executor shares.

    Returns one row per file: path, first_doc, n_tokens. Files follow each other in
    ascending doc_id; rows with the same doc_id are ordered by a hash of their text.
    A null text counts as empty. An empty table writes no file.
    """
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id") \
        .sortWithinPartitions("doc_id", F.xxhash64("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = byte_encoder(tokenizer_path), TaskContext.get()
        store, root = storage(folder)
        name = f"{root}/part-{task.partitionId():06d}"
        own = f"{name}-{task.taskAttemptId()}"
        doc_ids: list[int | None] = []
        counts: list[int] = []
        sink = writer = None
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                if writer is None:
                    store.create_dir(root, recursive=True)
                    sink = store.open_output_stream(f"{own}.unfinished")
                    writer = _Writer(sink, encoder.dtype, length)
                part = batch.slice(at, SLICE_ROWS)
                doc_ids += part.column(0).to_pylist()
                for text in part.column(1).to_pylist():
                    ids = encoder.ids(text, END_ID)
                    counts.append(len(ids))
                    writer.add(ids)
        if writer is not None:
            writer.close()
            sink.close()
            listing = pa.table({"doc_id": pa.array(doc_ids, pa.int64()), "n_tokens": pa.array(counts, pa.int64())})
            with store.open_output_stream(f"{own}.documents.unfinished") as out, pa.ipc.new_file(out, listing.schema) as file:
                file.write_table(listing)
            store.move(f"{own}.documents.unfinished", f"{name}.documents.arrow")
            store.move(f"{own}.unfinished", f"{name}.arrow")
            yield pa.RecordBatch.from_pylist([{"name": name.rsplit("/", 1)[1], "first_doc": doc_ids[0], "n_tokens": sum(counts)}])

    written = ordered.mapInArrow(run, "name string, first_doc long, n_tokens long")
    return materialise(written, "token-files").select(
        F.concat(F.lit(folder.rstrip("/") + "/"), "name").alias("path"), "first_doc", "n_tokens")


def read_token_files(files: DataFrame) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids_crc32, read from the files.

    ``ids_crc32`` is taken over the ids as little-endian unsigned 32-bit integers. The running sum goes over
    one row per file.
    """
    before = Window.orderBy("first_doc", "path").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("before", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def start():
        def row(values: tuple) -> Iterator[tuple]:
            path, before = values
            tokens, at = TokenFile(f"{path}.arrow"), 0
            store, name = storage(f"{path}.documents.arrow")
            with store.open_input_file(name) as source:
                listing = pa.ipc.open_file(source).read_all()
            for doc_id, count in zip(listing["doc_id"].to_pylist(), listing["n_tokens"].to_pylist()):
                yield doc_id, before + at, count, zlib.crc32(tokens.tokens(at, count).astype("<u4").tobytes())
                at += count
        return row

    # one task for each file, however few bytes the list of files has
    return map_rows(placed.select("path", "before").repartition(max(1, files.count()), "path"),
                    "doc_id long, start long, n_tokens long, ids_crc32 long", start)
