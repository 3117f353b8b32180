"""Links between documents that may be alike, found inside tasks.

Documents come with ties to others that they could be linked with. What ties reach is a group, so no link
leaves it, and each document's text travels once for its group.

Small groups are dealt several to a task. A large one is cut into blocks of bounded size, which share some of its documents;
these link the blocks of a group of copies. Documents outside the group's largest component are then held against all
its blocks, so no link between components is missed. A task returns only links that join documents not yet
connected, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.components import connected_components
from starloom.llm.rows import materialise, row_key
from starloom.llm.shingles import shingle_set

#: Elements of the sets that one task holds at once; a set counts for 512 at least.
BLOCK_ELEMENTS = 1 << 20
LEAST_WEIGHT = 512
#: Documents of a large group that all its blocks get, about.
SHARED_DOCUMENTS = 32

#: Gets sets, the component that each is known to be in, and whether it asks for links. Returns places of linked sets
#: in different components, of which one asks; those that add nothing may be left out.
Linking = Callable[[list[np.ndarray], np.ndarray, np.ndarray], list[tuple[int, int]]]


def shared_values(rows: DataFrame) -> DataFrame:
    """Ties between the keys that have a value in common, from rows of key and value: each to the smallest of them."""
    key, value = rows.columns
    shared = rows.groupBy(value).agg(F.min(key).alias("head"), F.max(key).alias("last")).where("head != last")
    # values grow with the documents, so they are not broadcast at any size
    return rows.join(shared.select(value, "head").hint("merge"), value).where(F.col(key) != F.col("head")).select(key, "head").distinct()


def _links_of_places(members: DataFrame, words: int, linking: Linking) -> DataFrame:
    """Links within each ``place`` and ``group`` of rows with key, component, asks and text."""
    def links(table: pa.Table) -> pa.Table:
        groups, keys, component, asks = (table[c].to_numpy() for c in ("group", "key", "component", "asks"))
        sets = [shingle_set(text.as_py(), words) for text in table["text"]]
        order = np.argsort(groups, kind="stable")
        found = []
        for rows in np.split(order, np.flatnonzero(np.diff(groups[order])) + 1):
            pairs = linking([sets[i] for i in rows], component[rows], asks[rows])
            found += [(keys[rows[a]], keys[rows[b]]) for a, b in pairs]
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return members.select("place", "group", "key", "component", "asks", "text").groupBy("place") \
        .applyInArrow(links, "a long, b long")


def _blocks(weight: str) -> Column:
    return F.ceil(F.col(weight) / BLOCK_ELEMENTS).cast("int")


def _in_block(blocks: str) -> Column:
    return F.pmod(F.xxhash64("key"), F.col(blocks)).cast("int")


def _every_block(blocks: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))


def _first_rows(members: DataFrame, total: int) -> DataFrame:
    """Groups of one block, several to a place, and each block of larger groups."""
    small = members.where("blocks = 1").withColumn(
        "place", F.struct(F.lit(0).cast("long").alias("of"), F.pmod(F.xxhash64("group"), F.lit(-(-total // BLOCK_ELEMENTS))).cast("int").alias("i")))
    large = members.where("blocks > 1")
    share = F.ceil(F.col("documents") / SHARED_DOCUMENTS)
    shared = F.pmod(F.xxhash64("key", F.lit(1)), share) == 0
    own = large.withColumn("block", _in_block("blocks"))
    guests = large.where(shared).withColumn("block", _every_block("blocks")).where(F.col("block") != _in_block("blocks"))
    large = own.unionByName(guests).withColumn("place", F.struct(F.col("group").alias("of"), F.col("block").alias("i"))).drop("block")
    return small.unionByName(large).withColumns({"component": F.col("key"), "asks": F.lit(True)})


def _last_rows(members: DataFrame, components: DataFrame) -> DataFrame:
    """Documents outside the largest component of a large group, with every block of the group."""
    large = members.where("blocks > 1").drop("component") \
        .join(components.toDF("key", "found"), "key", "left").withColumn("component", F.coalesce("found", "key")).drop("found")
    largest = large.groupBy("group", "component").count().groupBy("group").agg(F.max(F.struct("count", "component")).alias("main"))
    large = large.join(largest, "group").withColumn("asks", F.col("component") != F.col("main.component")).drop("main")
    asking = large.where("asks").groupBy("group").agg(F.sum("weight").alias("asking"))
    large = large.join(asking, "group").withColumn("ask_blocks", _blocks("asking"))
    rows = large.where("asks").withColumns({"i": _in_block("ask_blocks"), "j": _every_block("blocks")}).unionByName(
        large.withColumns({"asks": F.lit(False), "j": _in_block("blocks")}).withColumn("i", _every_block("ask_blocks")))
    return rows.withColumn("place", F.struct(F.col("group").alias("of"), "i", "j"))


def links_in_groups(documents: DataFrame, sets: DataFrame, ties: DataFrame, words: int, linking: Linking) -> DataFrame:
    """Links (a, b) that connect all sets which links connect.

    ``sets`` has key, row (``row_key`` of a document with that set) and n_shingles; ``ties`` are pairs of keys; sets
    hold runs of ``words`` words.
    """
    groups = materialise(connected_components(ties).toDF("key", "group").join(sets.select("key", "row", "n_shingles"), "key")
                         .withColumn("weight", F.greatest("n_shingles", F.lit(LEAST_WEIGHT))), "groups")
    total = groups.agg(F.coalesce(F.sum("weight"), F.lit(1))).first()[0]
    weights = groups.groupBy("group").agg(F.sum("weight").alias("all"), F.count("*").alias("documents")) \
        .withColumn("blocks", _blocks("all"))
    texts = documents.select(row_key().alias("row"), F.col("text").cast("binary").alias("text"))
    members = materialise(texts.join(groups.join(weights, "group").hint("merge"), "row").dropDuplicates(["key"]), "members")
    links = materialise(_links_of_places(_first_rows(members, total), words, linking), "links")
    rest = _links_of_places(_last_rows(members, connected_components(links)), words, linking)
    return links.unionByName(materialise(rest, "links"))
