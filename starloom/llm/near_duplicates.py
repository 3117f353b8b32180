"""Near-duplicate documents by MinHash.

A document's set holds its distinct runs of five words (ASCII letters lower-cased,
words are runs of characters other than ASCII white space). Two documents are
linked when their sets' Jaccard similarity reaches a share given in percent, 85 by
default; a component is all that links reach.

1. One pass computes, per document, 252 universal hash minima and a digest of its set.
   Documents with equal sets form a class, and one of them stands for it from here on.
2. Bands of 7 minima put documents into buckets, and what shared buckets reach is a group.
3. Tasks work on groups, large ones in blocks (``grouped_links``). They compare minima and confirm
   pairs that agree well enough on the full sets, in place. Only true links leave a task, and of
   these only such as connect documents that others have not connected yet.
4. Alternating large-star and small-star steps turn links into components.

A link is missed only if its documents share none of the 36 buckets, with probability 1e-6 at a similarity of 0.85 and
2e-4 at 0.8, or if fewer minima agree than step 3 asks for, with probability 1e-8; and then only if no other links
connect the two.

Defined cases: a text of one to four words has one element, all its words; a null or
empty text has an empty set and is linked with nothing. Rows are told apart by a key of doc_id and text, so
that each text of a repeated or null doc_id is judged by itself; a null doc_id comes after all others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.components import connected_components
from starloom.llm.grouped_links import links_in_groups, shared_values
from starloom.llm.rows import map_rows, materialise, row_key
from starloom.llm.shingles import mixed, shingle_set

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 85
BANDS, ROWS = 36, 7

_RANDOM = np.random.default_rng(20)
_FACTORS, _OFFSETS = (_RANDOM.integers(1, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1) for _ in range(2))
_BAND_PLACES = _RANDOM.integers(1, 2**63, (BANDS, ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set, 16 bits of each."""
    least = np.full(BANDS * ROWS, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 512):
        part = _FACTORS[:, None] * shingles[None, at:at + 512]
        part += _OFFSETS[:, None]
        np.minimum(least, part.min(axis=1), out=least)
    return (least >> np.uint64(48) ^ least >> np.uint64(24)).astype(np.uint16)


def buckets(signature: np.ndarray) -> np.ndarray:
    """One bucket number for each band."""
    keys = (signature.reshape(BANDS, ROWS).astype(np.uint64) * _BAND_PLACES).sum(axis=1)
    return mixed(keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def sketch_documents(documents: DataFrame) -> DataFrame:
    """key, doc_id, n_shingles, set_key (null for an empty set) and buckets per document."""
    def start():
        def row(values: tuple) -> Iterator[tuple]:
            key, doc_id, text = values
            shingles = shingle_set(text, SHINGLE_WORDS)
            if len(shingles):
                yield (key, doc_id, len(shingles), hashlib.blake2b(shingles.tobytes(), digest_size=16).digest(),
                       buckets(minima(shingles)).tolist())
            else:
                yield key, doc_id, 0, None, None
        return row

    return map_rows(documents.select(row_key().alias("key"), "doc_id", F.col("text").cast("binary")),
                    "key long, doc_id long, n_shingles long, set_key binary, buckets array<long>", start)


def least_agreeing(percent: int) -> int:
    """Equal minima from which a pair is confirmed on full sets: what the linking similarity
    gives on average, less six standard deviations."""
    share, number = percent / 100, BANDS * ROWS
    return round(number * share - 6 * (number * share * (1 - share)) ** 0.5)


def linking_pairs(percent: int) -> Callable[[list[np.ndarray], np.ndarray, np.ndarray], list[tuple[int, int]]]:
    """A function that links sets: pairs whose minima agree well enough are confirmed on the full sets.

    It returns only links between documents that earlier ones have not connected.
    """
    enough = least_agreeing(percent)

    def links(sets: list[np.ndarray], component: np.ndarray, asks: np.ndarray) -> list[tuple[int, int]]:
        component, found = component.copy(), []
        signatures = np.array([minima(s) for s in sets])
        elements, codes = np.unique(np.concatenate(sets), return_inverse=True)
        parts = np.split(codes, np.cumsum([len(s) for s in sets])[:-1])
        own = np.zeros(len(elements), bool)
        for i in range(len(sets)):
            others = np.flatnonzero((component[i + 1:] != component[i]) & (asks[i + 1:] | asks[i])) + i + 1
            if not len(others):
                continue
            near = others[np.count_nonzero(signatures[others] == signatures[i], axis=1) >= enough]
            own[parts[i]] = True
            for j in near.tolist():
                if component[i] != component[j]:
                    common = np.count_nonzero(own[parts[j]])
                    if 100 * common >= percent * (len(parts[i]) + len(parts[j]) - common):
                        found.append((i, j))
                        component[component == component[j]] = component[i]
            own[parts[i]] = False
        return found

    return links


def _judged(documents: DataFrame, percent: int) -> DataFrame:
    """key, doc_id, n_shingles, component_id and kept for every document."""
    sketches = materialise(sketch_documents(documents), "sketches")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key", "n_shingles", "buckets"))
    classes = materialise(sketches.where("set_key is not null").groupBy("set_key").agg(first.alias("first"))
                          .select("set_key", "first.*"), "classes")
    ties = shared_values(classes.select("key", F.explode("buckets").alias("bucket")))
    links = links_in_groups(documents, classes.select("key", F.col("key").alias("row"), "n_shingles"), ties, SHINGLE_WORDS,
                            linking_pairs(percent))
    components = connected_components(links)
    # only classes with links need to look for the first document of their component
    linked = materialise(classes.select("no_id", "doc_id", "key").join(components.toDF("key", "component"), "key"), "linked")
    heads = linked.groupBy("component").agg(F.min(F.struct("no_id", "doc_id", "key")).alias("head"))
    by_key = linked.select("key", "component").join(heads, "component").select("key", "head")
    by_set = classes.join(by_key, "key", "left") \
        .select("set_key", F.coalesce("head", F.struct("no_id", "doc_id", "key")).alias("head"))
    return sketches.select("key", "doc_id", "n_shingles", "set_key").join(by_set, "set_key", "left").select(
        "key", "doc_id", "n_shingles", F.when(F.col("head").isNull(), F.col("doc_id")).otherwise(F.col("head.doc_id")).alias("component_id"),
        F.coalesce(F.col("key") == F.col("head.key"), F.lit(True)).alias("kept"))


def near_duplicate_components(documents: DataFrame, percent: int = MIN_SIMILARITY_PERCENT) -> DataFrame:
    """doc_id, n_shingles, component_id (the smallest doc_id reachable, its own included)
    and kept (whether it is that one) for every document.

    ``percent`` is the similarity from which two documents are linked. The bands are laid out for 80 and
    more; below that, more links are missed.
    """
    return _judged(documents, percent).drop("key")


def drop_near_duplicates(documents: DataFrame, percent: int = MIN_SIMILARITY_PERCENT) -> DataFrame:
    """The rows of a table, in its own columns, less those that copy a document with a smaller doc_id.

    Of rows with the same doc_id and text one stays, unless the text is blank.
    """
    copies = _judged(documents, percent).where("not kept").select("key").distinct().hint("merge")
    rows = documents.select(row_key().alias("key"), F.struct(*documents.columns).alias("document"))
    nth = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    blank = ~F.coalesce(F.col("document.text").cast("string").rlike(r"\S"), F.lit(False))
    return rows.join(copies, "key", "left_anti").withColumn("nth", nth).where((F.col("nth") == 1) | blank).select("document.*")
