"""Merge-type SentencePiece vocabularies: encoding and decoding of whole texts.

Text is split into symbols, one for each character. An agenda holds every adjacent
pair of symbols that makes up a piece, best score first and leftmost first among
equals; the pair at its head is merged and the new neighbours join the agenda, until none is
left. What is no piece then falls back to its bytes.

No piece of a vocabulary crosses from a visible character to a space, so texts are encoded in
parts that begin with their spaces, and the parts are remembered. Each new part is checked against
the sentencepiece library, together with the others of its Arrow slice.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from starloom.llm.rows import SLICE_ROWS

SPACE = "▁"
#: Parts of texts whose ids a worker process remembers.
KNOWN_PARTS = 700_000
#: Longer parts are forgotten with their batch; texts without spaces are made of them.
LONGEST_KNOWN = 40
_PARTS = re.compile(" +[^ ]*")


class PieceCodec:
    """Encodes and decodes with the vocabulary of one model file."""

    def __init__(self, path: str) -> None:
        self.library = SentencePieceProcessor(model_file=path)
        ids = range(self.library.get_piece_size())
        special = {i for i in ids if self.library.is_control(i) or self.library.is_unknown(i)
                   or self.library.is_unused(i) or self.library.is_byte(i)}
        self._pieces = {self.library.id_to_piece(i): i for i in ids if i not in special}
        if any(SPACE in piece.lstrip(SPACE) for piece in self._pieces):
            raise ValueError(f"{path}: pieces run on over spaces; its texts can't be encoded in parts")
        self._costs = {piece: -self.library.get_score(i) for piece, i in self._pieces.items()}
        self._bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self._known: dict[str, tuple[int, ...]] = {}
        self.decimal = [str(i) for i in ids]

    def merge(self, part: str) -> tuple[int, ...]:
        """The ids of one part, by the agenda of adjacent pairs."""
        symbols = list(part.replace(" ", SPACE))
        size, cost = len(symbols), self._costs.get
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        agenda = [(best, at, pair) for at, pair in enumerate(map(str.__add__, symbols, symbols[1:])) if (best := cost(pair)) is not None]
        heapify(agenda)
        while agenda:
            _, at, pair = heappop(agenda)
            right = after[at]
            # a pair whose symbols have been merged meanwhile is out of date
            if right == size or not (own := symbols[at]) or own + symbols[right] != pair:
                continue
            symbols[at], symbols[right] = pair, ""
            after[at] = beyond = after[right]
            if beyond < size:
                before[beyond] = at
                if (best := cost(new := pair + symbols[beyond])) is not None:
                    heappush(agenda, (best, at, new))
            left = before[at]
            if left >= 0 and (best := cost(new := symbols[left] + pair)) is not None:
                heappush(agenda, (best, left, new))
        ids: list[int] = []
        for symbol in filter(None, symbols):
            if (piece := self._pieces.get(symbol)) is not None:
                ids.append(piece)
            else:
                ids += [self._bytes[b] for b in symbol.encode()]
        return tuple(ids)

    def encode(self, texts: list[str | None]) -> list[list[int]]:
        """The ids of texts, a null one having none; fails where the library disagrees."""
        known = self._known
        parts = [_PARTS.findall(" " + text.replace(SPACE, " ")) if text else [] for text in texts]
        new = [part for part in set(chain.from_iterable(parts)) if part not in known]
        if len(known) + len(new) > KNOWN_PARTS:
            known.clear()
            new = list(set(chain.from_iterable(parts)))
        for part, expected in zip(new, self.library.encode([part[1:] for part in new], num_threads=1)):
            # the library puts a space before each text, but adds nothing to an empty one
            merged = known[part] = self.merge(part)
            if part != " " and list(merged) != expected:
                raise ValueError(f"ids {merged} of {part!r} differ from the library's {expected}")
        ids = [list(chain.from_iterable(map(known.__getitem__, own))) for own in parts]
        for part in new:
            if len(part) > LONGEST_KNOWN:
                del known[part]
        return ids


@cache
def piece_codec(path: str) -> PieceCodec:
    """One codec for each worker process, kept from task to task."""
    return PieceCodec(path)


def encode_pieces(documents: DataFrame, model_path: str) -> DataFrame:
    """doc_id, ids and decoded, the text that the ids give, for every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, ids, decoded, _ in _coded(batches, model_path):
            yield pa.record_batch([doc_ids, pa.array(ids, pa.list_(pa.int32())), pa.array(decoded, pa.string())],
                                  names=["doc_id", "ids", "decoded"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>, decoded string")


def digest_pieces(documents: DataFrame, model_path: str) -> DataFrame:
    """doc_id, n_tokens and SHA-256 digests of the decimal ids and of the decoded text.

    For comparing two encodings of a corpus without storing either.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for doc_ids, ids, decoded, codec in _coded(batches, model_path):
            decimal = codec.decimal
            yield pa.record_batch([doc_ids, pa.array([len(i) for i in ids], pa.int64()),
                                   pa.array([sha(",".join([decimal[i] for i in own])) for own in ids]),
                                   pa.array([sha(text) for text in decoded])],
                                  names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _coded(batches: Iterator[pa.RecordBatch], model_path: str) -> Iterator[tuple]:
    """Slices of documents with their ids and the texts that these decode to."""
    codec = piece_codec(model_path)
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(at, SLICE_ROWS)
            ids = codec.encode(part.column(1).to_pylist())
            yield part.column(0), ids, codec.library.decode(ids, num_threads=1), codec
