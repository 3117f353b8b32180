"""Nearest vectors by multiprobe p-stable hashing.

Each of a few tables cuts the unit sphere into cells by random projections of the normal
distribution. A query visits its own cell and those next to it, in the order of
their estimated chance of holding a near vector: a cell is the likelier, the closer
the query's projections lie to the borders that lead to it. What the visited cells
hold, over all tables, is ranked by the exact cosine.

The numbers of tables, projections and visited cells are fitted on a bounded number of queries, whose true
neighbours are first sought among all vectors. The larger the table, the nearer these are, and the smaller the share of
vectors that a query is compared with. Vectors without structure have near neighbours almost
everywhere; in a small table the fit then visits most cells.

A query that finds fewer than five vectors this way is ranked against all of them.

Equal vectors are held once with their smallest ids, which loses no answer. Vectors that are null,
empty or zero, or hold a null or non-finite component, take no part, nor do those whose length differs
from the most common one.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.rows import map_rows, materialise

NEAREST = 5
#: Numbers of tables to choose from, and the width of a cell along a projection.
TABLES, WIDTH = (4, 8), 1.0
LEAST_PROJECTIONS, MOST_PROJECTIONS = 2, 7
#: Vectors and queries that the tables are fitted on, and the share of neighbours to find there.
SAMPLE_VECTORS, SAMPLE_QUERIES, SAMPLE_RECALL = 4000, 200, 0.94
#: Vectors on either side of one block of comparisons.
BLOCK = 4000
#: Cells around vectors, over all tables, that are numbered at once.
PROBED_CELLS = 100_000


@dataclass(frozen=True)
class CellTables:
    """The hash tables: projections (tables, dimensions, k), shifts (tables, k), and cells to visit."""
    projections: np.ndarray
    shifts: np.ndarray
    visits: int = 1

    @property
    def steps(self) -> np.ndarray:
        """All ways to stay or to move to a neighbouring cell, over the projections."""
        return np.array(list(product((0, -1, 1), repeat=self.shifts.shape[1])))

    def _places(self, vectors: np.ndarray) -> np.ndarray:
        units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return (np.einsum("nd,tdk->tnk", units, self.projections) + self.shifts[:, None]) / WIDTH

    def _numbers(self, cells: np.ndarray) -> np.ndarray:
        """One number for each cell, given as (tables, ..., k)."""
        tables = np.arange(len(cells)).reshape(-1, *[1] * (cells.ndim - 2))
        return (np.clip(cells + 32, 0, 63).astype(np.int64) << 6 * np.arange(cells.shape[-1])).sum(axis=-1) * len(cells) + tables

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of each vector in each table: (tables, vectors)."""
        return self._numbers(np.floor(self._places(vectors)))

    def probes(self, vectors: np.ndarray) -> np.ndarray:
        """The cells around each vector, likeliest first: (tables, vectors, cells)."""
        places, steps = self._places(vectors), self.steps
        at_once = max(1, PROBED_CELLS // (len(places) * len(steps)))
        # coordinates of all neighbouring cells take many times the memory of their numbers, so few vectors are taken at a time
        return np.concatenate([self._probes(places[:, i:i + at_once], steps) for i in range(0, max(1, len(vectors)), at_once)], axis=1)

    def _probes(self, places: np.ndarray, steps: np.ndarray) -> np.ndarray:
        within = places - np.floor(places)
        distance = within**2 @ (steps == -1).T + (1 - within)**2 @ (steps == 1).T
        order = np.argsort(distance, axis=2, kind="stable")[:, :, :self.visits]
        return self._numbers(np.floor(places)[:, :, None] + steps[order])


def _microseconds(share: float, tables: CellTables, number: int) -> float:
    """What a query costs, about: vectors that it is compared with, cells that it visits, and its part of the index."""
    return 0.01 * share * number + 2 * len(tables.shifts) * tables.visits + 100 * len(tables.shifts)


def fit_tables(sample: np.ndarray, queries: np.ndarray, near: np.ndarray, number: int, seed: int = 7) -> CellTables:
    """The cheapest tables that find the known neighbours of some queries.

    ``sample`` stands for all ``number`` vectors, ``near`` (queries, neighbours, dimensions) holds the true neighbours
    among them. Nearer neighbours, as in larger tables, allow more projections and fewer visits.
    """
    dimensions, (asked, found) = sample.shape[1], near.shape[:2]
    # should no tables do, there are no projections, and one cell holds all vectors
    best, least = CellTables(np.zeros((1, dimensions, 0)), np.zeros((1, 0))), np.inf
    for count, k in product(TABLES, range(LEAST_PROJECTIONS, MOST_PROJECTIONS + 1)):
        random = np.random.default_rng(seed)
        tables = CellTables(random.normal(size=(count, dimensions, k)), random.uniform(0, WIDTH, (count, k)), 3**k)
        own, probes = tables.cells(near.reshape(-1, dimensions)).reshape(count, asked, found), tables.probes(queries)
        # at which visit each true neighbour turns up, in the table where that is soonest; 3**k: at none
        visit = np.full((asked, found), 3**k)
        for cells, visited in zip(own, probes):
            hit = cells[:, :, None] == visited[:, None, :]
            visit = np.minimum(visit, np.where(hit.any(axis=2), hit.argmax(axis=2), 3**k))
        last = int(np.quantile(visit, SAMPLE_RECALL, method="inverted_cdf"))
        if last == 3**k:
            continue
        tables = CellTables(tables.projections, tables.shifts, last + 1)
        held = tables.cells(sample)
        share = np.mean([np.any([np.isin(h, p[:last + 1]) for h, p in zip(held, probes[:, q])], axis=0).mean()
                         for q in range(min(asked, 40))])
        if (cost := _microseconds(share, tables, number)) < least:
            best, least = tables, cost
    return best


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id and embedding of the vectors that take part."""
    ok = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) \
        & F.exists("embedding", lambda x: x != 0)
    vectors = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(ok)
    size = vectors.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "size").first()
    return vectors.where(F.size("embedding") == (size.size if size else 0))


def _distinct_vectors(vectors: DataFrame) -> DataFrame:
    """Each different vector with its smallest ids: the nearest ones asked for, and one for the query itself.

    The ids are cut in parts first, so that a very common vector is not gathered by one task.
    """
    part = Window.partitionBy("embedding", F.pmod(F.xxhash64("vec_id"), F.lit(16))).orderBy("vec_id")
    return vectors.distinct().withColumn("nth", F.row_number().over(part)).where(F.col("nth") <= NEAREST + 1) \
        .groupBy("embedding").agg(F.slice(F.array_sort(F.collect_list("vec_id")), 1, NEAREST + 1).alias("ids"))


def _in_cells(frame: DataFrame, tables: CellTables, columns: str, probing: bool) -> DataFrame:
    """The frame's rows, whose last column is the vector, once for each cell they lie in or visit."""
    def start():
        def row(values: tuple):
            vector = np.array([values[-1]])
            cells = tables.probes(vector) if probing else tables.cells(vector)
            yield from ((cell, *values) for cell in np.unique(cells).tolist())
        return row

    return map_rows(frame, f"cell long, {columns}, embedding array<double>", start)


def _rank_block(group: pa.Table) -> pa.Table:
    """The nearest candidates of each query in one block, by exact cosine."""
    asks = group["query_id"].is_valid().to_numpy()
    queries, held = group.filter(pa.array(asks)), group.filter(pa.array(~asks))
    out: list[tuple] = []
    if queries.num_rows and held.num_rows:
        matrix = lambda t: t["embedding"].combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1)
        vectors, ids = matrix(held), held["ids"].to_pylist()
        norms = np.linalg.norm(vectors, axis=1)
        for query, vector in zip(queries["query_id"].to_pylist(), matrix(queries)):
            rough = vectors @ vector / norms
            # one more than asked for, since the query's own vector may be among them, and all ties
            least = np.partition(rough, -NEAREST - 1)[-NEAREST - 1] if len(rough) > NEAREST + 1 else -np.inf
            near = np.flatnonzero(rough >= least - 1e-9 * np.linalg.norm(vector))
            exact = (vectors[near] * vector).sum(axis=1) / (norms[near] * np.linalg.norm(vector))
            found = sorted((-score, vec_id) for at, score in zip(near, exact.tolist()) for vec_id in ids[at] if vec_id != query)
            out += [(query, vec_id, -score) for score, vec_id in found[:NEAREST]]
    return pa.table([pa.array(c, t) for c, t in zip(zip(*out) if out else ((), (), ()), (pa.int64(), pa.int64(), pa.float64()))],
                    names=["query_id", "vec_id", "score"])


def _ranked(held: DataFrame, asking: DataFrame) -> DataFrame:
    """The nearest vectors of each query in each block of its cells.

    Both sides have the cell's number of blocks of vectors (parts) and of queries (ask_parts).
    """
    one = lambda key, n: F.pmod(F.xxhash64(key), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    sides = [held.withColumn("i", one("embedding", "parts")).withColumn("j", every("ask_parts")),
             asking.withColumn("j", one("query_id", "ask_parts")).withColumn("i", every("parts"))]
    return sides[0].withColumn("query_id", F.lit(None).cast("long")).unionByName(sides[1], allowMissingColumns=True) \
        .select("cell", "i", "j", "query_id", "ids", "embedding").groupBy("cell", "i", "j") \
        .applyInArrow(_rank_block, "query_id long, vec_id long, score double")


def _best(found: DataFrame) -> DataFrame:
    """The nearest vectors of each query over all that was found."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")) \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= NEAREST) \
        .select("query_id", "rank", "vec_id", "score")


def _ranked_against_all(queries: DataFrame, held: DataFrame, number: int, asks: int) -> DataFrame:
    """The nearest of all vectors for each query, block by block."""
    whole = {"cell": F.lit(0), "parts": F.lit(-(-number // BLOCK)), "ask_parts": F.lit(-(-asks // BLOCK))}
    return _ranked(held.withColumns(whole), queries.withColumns(whole))


def _known_neighbours(vectors: DataFrame, held: DataFrame, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Some vectors, and the nearest of all others for each."""
    asking = vectors.dropDuplicates(["vec_id"]).orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_QUERIES) \
        .select(F.col("vec_id").alias("query_id"), "embedding")
    asking = materialise(asking, "queries")
    found = _best(_ranked_against_all(asking, held, number, SAMPLE_QUERIES))
    rows = vectors.dropDuplicates(["vec_id"]).join(F.broadcast(found.select("query_id", "rank", "vec_id")), "vec_id") \
        .select("query_id", "rank", "embedding").toPandas()  # a few hundred queries with five neighbours each
    near = {query: list(own.sort_values("rank").embedding) for query, own in rows.groupby("query_id")}
    most = max(map(len, near.values()), default=0)
    asked = {row.query_id: row.embedding for row in asking.collect() if len(near.get(row.query_id, ())) == most > 0}
    shape = (-1, most, len(next(iter(asked.values()), ())))
    return np.array(list(asked.values())), np.array([near[query] for query in asked]).reshape(shape) if asked else np.empty((0, 0, 0))


def nearest_vectors(embeddings: DataFrame, is_query: Column) -> DataFrame:
    """query_id, rank, vec_id and score: the five nearest vectors found for each query, or all if there are fewer.

    ``is_query`` selects the rows that ask; every other row than the query's own is a candidate. Score is the
    cosine of the original vectors; among equals the smaller id comes first.
    """
    vectors = materialise(usable_vectors(embeddings), "vectors")
    held = materialise(_distinct_vectors(vectors), "vectors")
    sample = held.orderBy(F.xxhash64("embedding")).limit(SAMPLE_VECTORS).select("embedding").toPandas()
    if sample.empty:  # no vector takes part
        return embeddings.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    number = held.count()
    queries = vectors.where(is_query).distinct().select(F.col("vec_id").alias("query_id"), "embedding")
    asked, near = _known_neighbours(vectors, held, number)
    if not len(asked):  # one vector, or equal ones only
        return _best(_ranked_against_all(queries, held, number, number))
    tables = fit_tables(np.stack(sample.embedding), asked, near, number)
    indexed = _in_cells(held.select("ids", "embedding"), tables, "ids array<long>", probing=False)
    asking = _in_cells(queries, tables, "query_id long", probing=True)
    indexed, asking = materialise(indexed, "cells"), materialise(asking, "cells")
    blocks = lambda frame, name: frame.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    sizes = blocks(indexed, "parts").join(blocks(asking, "ask_parts"), "cell")
    best = materialise(_best(_ranked(indexed.join(sizes, "cell"), asking.join(sizes, "cell"))), "nearest")
    lonely = materialise(queries.join(best.where(F.col("rank") == NEAREST), "query_id", "left_anti"), "queries")
    if asks := lonely.count():
        best = _best(best.drop("rank").unionByName(_ranked_against_all(lonely, held, number, asks)))
    return best
