"""A Merkle manifest of a corpus: one root hash that stands for every document, and for
each document the proof that ties its present content to that root.

A document is a leaf, the hash of its id, source, language, length and text. The leaves
of a language ascend by doc_id and are hashed two by two, level by level, into the
language's root; the languages' roots, in order of their names, give the corpus's root.

1. Ids are kept as bitmaps, 64 ids to a word, and only words with ids are stored. Partial
   aggregation merges the words of all tasks.
2. A directory of population counts says how many ids lie before each word. It has four
   levels with at most 16,384 entries below one entry, so dense ids and ids scattered
   over the whole 64-bit range both stay within bounded groups.
3. A leaf's place is the count before its word plus the lower bits set in the word. No
   leaves are sorted.
4. Leaves gather in arrays of 256 places, keyed by language and place. Each array is
   hashed by one task, and its root is a place of the next array.

Defined cases: a null field counts as the text ``-``. A null doc_id comes first, a null
language is a language of its own and comes first. Rows that agree in lang and doc_id take one
place, which the smallest leaf fills; equal copies get the same proof, and a row with other content
gets no proof and is not verified.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from hashlib import sha256

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.rows import map_rows, materialise

#: Levels that one array of places spans.
ARRAY_LEVELS = 8
ARRAY_PLACES = 1 << ARRAY_LEVELS
#: Bits by which each level of the directory is coarser than the one below.
DIRECTORY_BITS = 14
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
RESULT = ("doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, "
          "verified boolean")


def leaf_hash(values: Mapping[str, Column]) -> Column:
    """Hash of a document's fields; their lengths keep neighbouring fields apart."""
    texts = [values[name].cast("string") for name in FIELDS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _counts_before(entries: DataFrame, levels: int = 3) -> DataFrame:
    """``tree``, ``at`` and ``before``, the ids of the tree that precede the entry, from ``tree``, ``at`` and ``ids``."""
    earlier = Window.orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    if levels == 0:
        here = F.sum("ids").over(earlier.partitionBy("tree"))
        return entries.select("tree", "at", F.coalesce(here, F.lit(0)).alias("before"))
    entries = entries.withColumn("parent", F.shiftright("at", DIRECTORY_BITS))
    parents = _counts_before(entries.groupBy("tree", F.col("parent").alias("at")).agg(F.sum("ids").alias("ids")), levels - 1)
    here = F.sum("ids").over(earlier.partitionBy("tree", "parent"))
    return entries.select("tree", "parent", "at", F.coalesce(here, F.lit(0)).alias("here")) \
        .join(parents.toDF("tree", "parent", "before"), ["tree", "parent"]) \
        .select("tree", "at", (F.col("before") + F.col("here")).alias("before"))


def _word(doc_id: Column) -> Column:
    """The bitmap word of an id; that of a null id precedes all others."""
    return F.coalesce(F.shiftright(doc_id, 6), F.lit(-2**57 - 1))


def _bit(doc_id: Column) -> Column:
    return F.coalesce(doc_id.bitwiseAND(63).cast("int"), F.lit(0))


def _places(leaves: DataFrame, words: DataFrame) -> DataFrame:
    """The leaves with their place in their language's tree and the tree's size."""
    sizes = words.groupBy("tree").agg(F.sum("ids").alias("size"))
    directory = words.join(_counts_before(words.select("tree", "at", "ids")), ["tree", "at"]).join(sizes, "tree") \
        .select("tree", "at", "bits", "before", "size")
    lower = F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("long"), _bit(F.col("doc_id"))))
    return leaves.withColumn("at", _word(F.col("doc_id"))).join(directory, ["tree", "at"]).select(
        "tree", "size", (F.col("before") + F.bit_count(F.col("bits").bitwiseAND(lower))).alias("place"),
        "doc_id", "leaf", "found")


def _hash(*nodes: str) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def _levels(nodes: list[str], size: int) -> list[list[str]]:
    """An array's nodes and what they become, level by level, in a tree whose level has ``size`` nodes."""
    levels = [nodes]
    for _ in range(min(ARRAY_LEVELS, (size - 1).bit_length())):
        last = levels[-1]
        levels.append([_hash(*last[i:i + 2]) for i in range(0, len(last), 2)])
    return levels


def _siblings(levels: list[list[str]], place: int) -> list[str]:
    """The neighbour that a node is hashed with on each level, empty where it has none."""
    found = []
    for nodes in levels[:-1]:
        other = place ^ 1
        found.append(nodes[other] if other < len(nodes) else "")
        place >>= 1
    return found


def fold(node: str, place: int, siblings: list[str]) -> str:
    """The root that a node at a place leads to."""
    for other in siblings:
        node = _hash(other, node) if place & 1 else _hash(node, other)
        place >>= 1
    return node


def _arrays(nodes: DataFrame, *columns: str) -> DataFrame:
    """Nodes gathered in arrays of neighbouring places."""
    return nodes.groupBy("tree", "size", F.shiftright("place", ARRAY_LEVELS).alias("array")) \
        .agg(F.collect_list(F.struct("place", *columns)).alias("nodes"))


def _array_roots(arrays: DataFrame, column: str) -> DataFrame:
    """The root of each array, as a node of the next level of arrays."""
    def start():
        def row(values: tuple) -> Iterator[tuple]:
            tree, size, array, nodes = values
            hashes = [n[column] for n in sorted(nodes, key=lambda n: n["place"])]
            yield tree, -(-size // ARRAY_PLACES), array, _levels(hashes, size)[-1][0]
        return row
    return map_rows(arrays.select("tree", "size", "array", "nodes"), "tree string, size long, place long, node string", start)


def _paths(nodes: DataFrame, largest: int) -> DataFrame:
    """``tree``, ``place``, ``path`` (siblings up to the tree's root) and ``top``, that root, for each node.

    ``largest`` is the size of the largest tree."""
    arrays = materialise(_arrays(nodes, "node"), "manifest")
    if largest > ARRAY_PLACES:
        above = _paths(_array_roots(arrays, "node"), -(-largest // ARRAY_PLACES))
        arrays = arrays.join(above.select("tree", F.col("place").alias("array"), "path", "top"), ["tree", "array"])
    else:
        arrays = arrays.select("*", F.array().cast("array<string>").alias("path"), F.lit(None).cast("string").alias("top"))

    def start():
        def row(values: tuple) -> Iterator[tuple]:
            tree, size, members, path, top = values
            members.sort(key=lambda n: n["place"])
            levels = _levels([n["node"] for n in members], size)
            for at, member in enumerate(members):
                yield tree, member["place"], _siblings(levels, at) + path, top or levels[-1][0]
        return row
    return materialise(map_rows(arrays.select("tree", "size", "nodes", "path", "top"),
                                "tree string, place long, path array<string>, top string", start), "manifest")


def prove_documents(documents: DataFrame, found: Mapping[str, Column] | None = None) -> DataFrame:
    """The manifest of ``documents`` and, for every row, whether its present content belongs to it.

    ``found`` gives the values of fields as they are found now, where they may differ from
    those that the manifest was made of. Returns doc_id, leaf, subroot (the language's root),
    root, proof_sha256 (hash of the siblings on the way to the root), folded_root (where the
    present content leads) and verified (whether that is the root).
    """
    spark = documents.sparkSession
    made = {name: documents[name] for name in FIELDS}
    present = leaf_hash({**made, **found}) if found else F.lit(None).cast("string")
    leaves = materialise(documents.select(
        F.coalesce(F.concat(F.lit("="), documents["lang"]), F.lit("")).alias("tree"), documents["doc_id"].cast("long").alias("doc_id"),
        leaf_hash(made).alias("leaf"), present.alias("found")), "leaves")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), _bit(F.col("doc_id")))
    words = materialise(leaves.groupBy("tree", _word(F.col("doc_id")).alias("at"))
                        .agg(F.bit_or(bit).alias("bits"), F.count("*").alias("rows"))
                        .withColumn("ids", F.bit_count("bits").cast("long")), "bitmaps")
    sizes = words.groupBy("tree").agg(F.sum("ids").alias("size"), F.sum("rows").alias("rows"))
    trees, largest, repeated = sizes.agg(F.count("*"), F.max("size"), F.coalesce(F.max(F.col("rows") > F.col("size")), F.lit(False))).first()
    if not trees:
        return spark.createDataFrame([], RESULT)
    placed = leaves
    if repeated:
        placed = leaves.groupBy("tree", "doc_id").agg(F.min(F.struct("leaf", "found")).alias("first")).select("tree", "doc_id", "first.*")
    arrays = materialise(_arrays(_places(placed, words), "doc_id", "leaf", "found"), "places")
    paths = _paths(_array_roots(arrays, "leaf"), -(-largest // ARRAY_PLACES))
    roots = paths.where("place = 0").select(
        F.lit("").alias("tree"), F.lit(trees).cast("long").alias("size"), F.col("tree").alias("lang"), F.col("top").alias("node"),
        (F.row_number().over(Window.orderBy("tree")) - 1).cast("long").alias("place"))  # one row for each language
    roots = materialise(roots, "roots")
    corpus = roots.select("place", F.col("lang").alias("tree")).join(
        _paths(roots.drop("lang"), trees).toDF("corpus", "place", "last_path", "root"), "place")

    def start():
        def row(values: tuple) -> Iterator[tuple]:
            tree, size, nodes, path, subroot, lang_place, last_path, root = values
            nodes.sort(key=lambda n: n["place"])
            levels = _levels([n["leaf"] for n in nodes], size)
            for at, node in enumerate(nodes):
                siblings = _siblings(levels, at) + path
                reached = fold(fold(node["found"] or node["leaf"], node["place"], siblings), lang_place, last_path)
                yield (node["doc_id"], node["leaf"], subroot, root, _hash(*siblings, *last_path), reached,
                       reached == root, tree)
        return row

    whole = arrays.join(paths.withColumnRenamed("place", "array"), ["tree", "array"]).join(corpus, "tree")
    proofs = map_rows(whole.select("tree", "size", "nodes", "path", "top", "place", "last_path", "root"),
                      RESULT + ", tree string", start)
    return _for_every_row(leaves, proofs) if repeated else proofs.drop("tree")


def _for_every_row(leaves: DataFrame, proofs: DataFrame) -> DataFrame:
    """The proofs, again for each row that shares its id and language with others."""
    own = leaves.select("tree", "doc_id", F.col("leaf").alias("own"))
    both = own.join(proofs, (own["tree"] == proofs["tree"]) & own["doc_id"].eqNullSafe(proofs["doc_id"]))
    same = F.col("own") == F.col("leaf")
    return both.select(own["doc_id"], F.col("own").alias("leaf"), "subroot", "root",
                       F.when(same, F.col("proof_sha256")).alias("proof_sha256"),
                       F.when(same, F.col("folded_root")).alias("folded_root"), (same & F.col("verified")).alias("verified"))
