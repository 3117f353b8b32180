"""Documents that share nearly all of their three-word runs, found exactly by signature trees.

A document's set holds its distinct runs of three words; two documents are linked when their sets'
Jaccard similarity reaches 90 %. No link between different sets is missed.

1. Linked sets of sizes x and y differ in at most (x + y) / 19 elements. A set is cut into two parts more
   than that, by the elements' hashes, so linked sets have two equal parts at least, one of which is not
   empty unless both sets have two empty parts. Documents with an equal part are tied together, and what ties reach is a group.
   Parts hold about eight elements, so only texts with much in common meet.
2. Groups are dealt to tasks, large ones in blocks (``grouped_links``).
3. A task builds a tree over the documents of a group. Each document has a bitmap of its elements, and a node
   the union of the bitmaps below it, their sizes and how many elements may share a bit. Two nodes are compared
   by the largest overlap that any two documents below them could have, and dropped or opened together.
   Pairs of documents that are left, and not linked already by way of others, are compared by their full sets.
4. Links become components by alternating large-star and small-star steps.

Defined cases: a text of one or two words has one element, all its words; a null or empty text has an empty set and is
linked with nothing. Documents with equal sets are linked, whatever their ids. A null doc_id is never a component's name, unless
there is no other. Sets are told apart by 64-bit digests.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.components import connected_components
from starloom.llm.grouped_links import links_in_groups, shared_values
from starloom.llm.rows import map_rows, materialise, row_key
from starloom.llm.shingles import mixed, shingle_set

SHINGLE_WORDS = 3
MIN_SIMILARITY_PERCENT = 90
#: Children of a tree node, and bytes of bitmaps that are compared at once.
CHILDREN = 8
PAIR_BYTES = 1 << 23


def _size_bands() -> np.ndarray:
    """Upper limits of the set sizes that are cut into equally many parts.

    Sets of up to 8 elements are only linked when they are equal."""
    limits = [8]
    while limits[-1] < 2**40:
        limits.append(-(-limits[-1] * 4 // 3))
    return np.array(limits)


_LIMITS = _size_bands()


def part_keys(elements: np.ndarray) -> np.ndarray:
    """One number for each part of a set; linked sets have a number in common.

    ``elements`` are sorted hashes. A set near the upper limit of its band is also cut like those of the next one.
    """
    size, keys = len(elements), []
    if size <= _LIMITS[0]:
        return np.empty(0, np.int64)
    band = int(np.searchsorted(_LIMITS, size))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed(elements))])
    for of in (band, band + 1):
        if of > band and 100 * size < MIN_SIMILARITY_PERCENT * (_LIMITS[band] + 1):
            break
        most = int(2 * _LIMITS[of] * (100 - MIN_SIMILARITY_PERCENT) // (100 + MIN_SIMILARITY_PERCENT))
        parts = most + 2
        bounds = (np.arange(1, parts, dtype=np.float64) * (2.0**64 / parts)).astype(np.uint64)
        cuts = np.concatenate([[0], np.searchsorted(elements, bounds), [size]])
        digests = mixed((sums[cuts[1:]] - sums[cuts[:-1]]) + np.arange(parts, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)
                        + mixed(np.array([of], np.uint64)))
        filled = cuts[1:] > cuts[:-1]
        keys.append(digests if parts - filled.sum() > 1 else digests[filled])
    return np.concatenate(keys).view(np.int64)


class SignatureTree:
    """Bitmaps of sets, joined level by level up to one root."""

    def __init__(self, sets: list[np.ndarray]):
        bits = max(64, 1 << int(4 * max(map(len, sets)) - 1).bit_length())
        leaves = np.zeros((len(sets), bits // 64), np.uint64)
        for row, elements in zip(leaves, sets):
            bit = elements & np.uint64(bits - 1)
            np.bitwise_or.at(row, (bit >> np.uint64(6)).astype(np.int64), np.uint64(1) << (bit & np.uint64(63)))
        self.pairs = max(64, 8 * PAIR_BYTES // bits)
        sizes = np.array([len(s) for s in sets])
        #: Bitmaps, smallest and largest size, and most elements beyond one for each bit, of the nodes of each level.
        self.levels = [(leaves, sizes, sizes, sizes - np.bitwise_count(leaves).sum(axis=1, dtype=np.int64))]
        while len(self.levels[-1][0]) > 1:
            bitmaps, least, most, spare = self.levels[-1]
            first = np.arange(0, len(bitmaps), CHILDREN)
            self.levels.append((np.bitwise_or.reduceat(bitmaps, first), np.minimum.reduceat(least, first),
                                np.maximum.reduceat(most, first), np.maximum.reduceat(spare, first)))

    def _possible(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether documents below two nodes could be linked."""
        bitmaps, least, most, spare = self.levels[level]
        common = np.bitwise_count(bitmaps[a] & bitmaps[b]).sum(axis=1, dtype=np.int64) + np.minimum(spare[a], spare[b])
        common = np.minimum(common, np.minimum(most[a], most[b]))
        return (100 + MIN_SIMILARITY_PERCENT) * common >= MIN_SIMILARITY_PERCENT * (least[a] + least[b])

    def close_pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of different documents, the first before the second, that the bitmaps let pass."""
        open_ = [(len(self.levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        while open_:
            level, a, b = open_.pop()
            if len(a) > self.pairs:
                half = len(a) // 2
                open_ += [(level, a[half:], b[half:]), (level, a[:half], b[:half])]
                continue
            pass_ = self._possible(level, a, b)
            a, b = a[pass_], b[pass_]
            if level == 0:
                yield a, b
            elif len(a):
                below = len(self.levels[level - 1][0])
                child = np.arange(CHILDREN)
                a = np.repeat(a * CHILDREN, CHILDREN**2) + np.tile(np.repeat(child, CHILDREN), len(a))
                b = np.repeat(b * CHILDREN, CHILDREN**2) + np.tile(child, len(b) * CHILDREN)
                # at the bottom a document isn't paired with itself
                keep = (b < below) & (a < below) & ((a < b) if level == 1 else (a <= b))
                open_.append((level - 1, a[keep], b[keep]))


def linking_pairs(sets: list[np.ndarray], component: np.ndarray, asks: np.ndarray) -> list[tuple[int, int]]:
    """Links that join all documents which links connect, without those that add nothing.

    Documents with the same ``component`` are connected already. One document of each pair must be among those that ask.
    """
    if len(sets) < 2:
        return []
    # texts that were copied from each other tend to have the same smallest elements
    order = sorted(range(len(sets)), key=lambda i: sets[i][:4].tolist())
    sets, component, asks = [sets[i] for i in order], np.array(component)[order], np.array(asks)[order]
    links = []
    for a, b in SignatureTree(sets).close_pairs():
        left = (component[a] != component[b]) & (asks[a] | asks[b])
        for i, j in zip(a[left].tolist(), b[left].tolist()):
            if component[i] != component[j]:
                common = np.isin(sets[i], sets[j], assume_unique=True, kind="sort").sum()
                if 100 * common >= MIN_SIMILARITY_PERCENT * (len(sets[i]) + len(sets[j]) - common):
                    links.append((order[i], order[j]))
                    component[component == component[j]] = component[i]
    return links


def _sketches(documents: DataFrame) -> DataFrame:
    """row, doc_id, n_shingles, key of the set (null for an empty one) and parts of every document."""
    def start():
        def row(values: tuple) -> Iterator[tuple]:
            number, doc_id, text = values
            elements = shingle_set(text, SHINGLE_WORDS)
            if len(elements):
                digest = int.from_bytes(blake2b(elements.tobytes(), digest_size=8).digest(), "little", signed=True)
                yield number, doc_id, len(elements), digest, part_keys(elements).tolist()
            else:
                yield number, doc_id, 0, None, None
        return row
    return map_rows(documents.select(row_key().alias("row"), "doc_id", F.col("text").cast("binary")),
                    "row long, doc_id long, n_shingles long, key long, parts array<long>", start)


def similar_documents(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id that links reach, its own included, for every document."""
    sketches = materialise(_sketches(documents), "sketches")
    sets = materialise(sketches.where("key is not null").groupBy("key")
                       .agg(F.min("row").alias("row"), F.min("doc_id").alias("name"), F.max("n_shingles").alias("n_shingles")), "sets")
    ties = shared_values(sketches.select("key", F.explode("parts").alias("part")))
    links = links_in_groups(documents, sets, ties, SHINGLE_WORDS, linking_pairs)
    components = sets.select("key", "name").join(connected_components(links).toDF("key", "component"), "key")
    names = components.groupBy("component").agg(F.min("name").alias("first"))
    linked = components.join(names, "component").select("key", "first")
    named = sets.select("key", "name").join(linked, "key", "left").select("key", F.coalesce("first", "name").alias("name"))
    return sketches.select("doc_id", "n_shingles", "key").join(named, "key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("key").isNull(), F.col("doc_id")).otherwise(F.col("name")).alias("component_id"))
