"""Packing documents into training sequences of a fixed number of tokens.

Pieces longer than a third of a sequence fit at most two to a sequence: they are
matched greedily, the longest one with the longest that still fits beside it. Shorter
pieces then go, longest first, to the fullest sequence that has room for them.

A piece's length is a whole number up to the capacity, so all pieces of a length are
alike and the plan needs only how many there are of each. It is a short list of
runs, "these many pieces of this length go to these sequences at this place", whose
size depends on the capacity and not on the number of documents. Each piece then
finds its place from its rank among those of its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.byte_tokens import byte_encoder
from starloom.llm.rows import map_rows, materialise

CAPACITY = 2048
END_ID = 0
#: Pieces of one length are ranked in so many parts, so that a very common length is not ranked by one task.
RANK_PARTS = 1024


@dataclass(frozen=True)
class Run:
    """Pieces ``first`` to ``last`` of a length: ``each`` of them side by side from ``offset`` on in each sequence from ``sequence`` on."""
    length: int
    first: int
    last: int
    each: int
    sequence: int
    offset: int


def plan_runs(counts: dict[int, int], capacity: int = CAPACITY) -> list[Run]:
    """Places for all pieces, given how many there are of each length."""
    left = {length: n for length, n in counts.items() if n > 0}
    used: defaultdict[int, int] = defaultdict(int)
    runs: list[Run] = []
    gaps: list[tuple[int, int, int]] = []  # room left, first sequence, number of sequences with that room
    sequences = 0

    def place(length: int, pieces: int, each: int, sequence: int, offset: int) -> None:
        runs.append(Run(length, used[length], used[length] + pieces - 1, each, sequence, offset))
        used[length] += pieces
        left[length] -= pieces

    large = sorted(length for length in left if 3 * length > capacity)
    while large:
        longest = large[-1]
        if not left[longest]:
            large.pop()
            continue
        at = bisect_left(large, capacity - longest + 1) - 1
        while at >= 0 and left[large[at]] < 1 + (large[at] == longest):
            at -= 1
        if at < 0:
            pairs, room = left[longest], capacity - longest
            place(longest, pairs, 1, sequences, 0)
        else:
            other = large[at]
            pairs, room = min(left[longest] // (1 + (other == longest)), left[other]), capacity - longest - other
            place(longest, pairs, 1, sequences, 0)
            place(other, pairs, 1, sequences, longest)
        insort(gaps, (room, sequences, pairs))
        sequences += pairs
    for length in sorted((length for length in left if 3 * length <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(gaps, (length,))
            if at == len(gaps):
                new = -(-left[length] // (capacity // length))
                gaps.append((capacity, sequences, new))
                sequences += new
            room, sequence, number = gaps.pop(at)
            each = min(room // length, left[length])
            filled = min(number, left[length] // each)
            place(length, filled * each, each, sequence, capacity - room)
            insort(gaps, (room - each * length, sequence, filled))
            if filled < number:
                insort(gaps, (room, sequence + filled, number - filled))
    return runs


def cut_documents(documents: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of at most ``capacity`` ids: doc_id, piece, start, length and ids_crc32.

    A document is its text's ids and an end id; a null text counts as empty. If it is too
    long, its first piece takes what full pieces leave over.
    """
    def start():
        encoder = byte_encoder(tokenizer_path)

        def row(values: tuple) -> Iterator[tuple]:
            doc_id, text = values
            ids = encoder.ids(text, END_ID).astype("<u4")
            at, end = 0, len(ids) % capacity or capacity
            piece = 0
            while at < len(ids):
                yield doc_id, piece, at, end - at, zlib.crc32(ids[at:end].tobytes())
                at, end, piece = end, end + capacity, piece + 1
        return row

    return map_rows(documents.select("doc_id", "text"),
                    "doc_id long, piece int, start long, length long, ids_crc32 long", start)


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """All pieces of all documents with their sequence_id and offset in it."""
    spark = documents.sparkSession
    pieces = materialise(cut_documents(documents, tokenizer_path, capacity), "pieces") \
        .withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_PARTS)))
    parts = materialise(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "lengths")
    counts = {row.length: row.n for row in parts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = spark.createDataFrame([astuple(r) for r in plan_runs(counts, capacity)],
                                 "length long, first long, last long, each long, sequence long, place long")
    before = parts.withColumn("before", F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")).drop("n")
    in_part = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    ranked = pieces.withColumn("in_part", F.row_number().over(in_part) - 1).join(before, ["length", "part"]) \
        .withColumn("rank", F.col("before") + F.col("in_part"))
    # the runs are few whatever the number of documents
    placed = ranked.join(F.broadcast(runs), (ranked.length == runs.length) & F.col("rank").between(F.col("first"), F.col("last")))
    nth = F.col("rank") - F.col("first")
    return placed.select("doc_id", "piece", "start", ranked.length, "ids_crc32",
                         (F.col("sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
                         (F.col("place") + nth % F.col("each") * ranked.length).alias("offset"))
