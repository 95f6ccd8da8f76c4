"""Approximate nearest neighbours over balanced posting lists.

Centres come from a bounded sample, halved again and again at the median, so lists start out
equally long. Every vector joins its nearest centre's list and, when it lies near a boundary, the
lists beyond it too. Centres are found through a neighbour graph held in memory. A query reads every
list whose centre is at most ``reach`` times as far as the nearest one: few lists where vectors
cluster, many where they spread evenly. The true neighbours of some sampled queries show how wide
``reach`` has to be for the table at hand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmenta.llm.tables import stored

DEGREE = 16
BOUNDARY = 1.02
PART_ROWS = 20_000
TRIED = 256
RECALL = 0.95


class CentreGraph:
    """Centres, each linked to its nearest ones, and a few entry points spread over them."""

    def __init__(self, centres: np.ndarray):
        self.centres = centres
        self.square = (centres**2).sum(1)
        n = len(centres)
        self.links = np.zeros((n, min(DEGREE, max(n - 1, 0))), np.int32)
        for a in range(0, n, 1024):
            distance = self.square - 2 * centres[a:a + 1024] @ centres.T
            distance[np.arange(len(distance)), a + np.arange(len(distance))] = np.inf
            self.links[a:a + 1024] = np.argsort(distance, axis=1, kind="stable")[:, :self.links.shape[1]]
        self.entries = np.arange(0, n, max(1, int(np.sqrt(n))))

    def near(self, vectors: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(vector, centre, distance)`` of centres within ``reach`` times the nearest one's distance.

        The search walks the graph from the entry points through every centre inside the bound,
        which tightens as nearer centres turn up.
        """
        norm = (vectors**2).sum(1)
        known = np.full((len(vectors), len(self.centres)), np.inf)
        known[:, self.entries] = norm[:, None] + self.square[self.entries] - 2 * vectors @ self.centres[self.entries].T
        best = known.min(1)
        walked = np.zeros(known.shape, bool)
        while True:
            row, at = np.nonzero((known <= np.maximum(best, 1e-12)[:, None] * reach**2) & ~walked)
            if not len(row):
                break
            walked[row, at] = True
            pair = np.unique(row[:, None] * len(self.centres) + self.links[at])
            row, at = np.divmod(pair, len(self.centres))
            new = np.isinf(known[row, at])
            row, at = row[new], at[new]
            known[row, at] = norm[row] + self.square[at] - 2 * np.einsum("ij,ij->i", vectors[row], self.centres[at])
            np.minimum.at(best, row, known[row, at])
        row, at = np.nonzero(known <= np.maximum(best, 1e-12)[:, None] * reach**2)
        return row, at, np.sqrt(np.maximum(known[row, at], 0))


def balanced_centres(sample: np.ndarray, lists: int) -> np.ndarray:
    """Means of ``lists`` (rounded up to a power of two) equal parts of the sample."""
    parts = [sample]
    while len(parts) < lists and min(map(len, parts)) > 1:
        halves = []
        for part in parts:
            a, b = part[0], part[((part - part[0])**2).sum(1).argmax()]
            for _ in range(4):
                side = np.argsort(part @ (b - a), kind="stable")
                low, high = part[side[:len(part) // 2]], part[side[len(part) // 2:]]
                a, b = low.mean(0), high.mean(0)
            halves += [low, high]
        parts = halves
    return np.array([p.mean(0) for p in parts])


def _usable(vector: str):
    """Neither null, nor zero, nor with null or non-finite components."""
    v = F.col(vector)
    return (v.isNotNull() & F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
            & F.exists(v, lambda x: x != 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _listed(graph: CentreGraph, reach: float, most: int | None):
    """Add ``list``: one row per list that a vector belongs to (``most`` nearest) or reads (all in reach)."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, len(batch), 512):
                piece = batch.slice(a, 512)
                row, at, distance = graph.near(_matrix(piece.column("vector")), reach)
                if most is not None:
                    order = np.lexsort((distance, row))
                    row, at = row[order], at[order]
                    kept = np.arange(len(row)) - np.searchsorted(row, row) < most
                    row, at = row[kept], at[kept]
                piece = piece.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(at.astype(np.int32))],
                                                 [*piece.schema.names, "list"])
    return rows


def _closest(asked: np.ndarray, most: int):
    """The ``most`` nearest list entries of each asked vector in a task, without entries equal to it."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = np.zeros((len(asked), 0))
        entry, at = score.astype(np.int64), score.astype(np.int32)
        for batch in batches:
            if not len(batch):
                continue
            base = _matrix(batch.column("vector"))
            rough = (base**2).sum(1) - 2 * asked @ base.T
            top = np.argpartition(rough, min(most, len(base)) - 1, axis=1)[:, :most]
            exact = np.array([((base[near] - a)**2).sum(1) for near, a in zip(top, asked)])
            score = np.hstack([score, np.where(exact > 0, exact, np.inf)])
            entry = np.hstack([entry, pc.list_element(batch.column("ids"), 0).to_numpy()[top]])
            at = np.hstack([at, batch.column("list").to_numpy()[top]])
            order = np.argsort(score, axis=1, kind="stable")[:, :most]
            score, entry, at = (np.take_along_axis(x, order, 1) for x in (score, entry, at))
        query, place = np.nonzero(np.isfinite(score))
        yield pa.RecordBatch.from_arrays([pa.array(query.astype(np.int32)), *(pa.array(x[query, place]) for x in (score, entry, at))],
                                         ["query", "score", "entry", "list"])
    return rows


def _wide_enough(graph: CentreGraph, posted: DataFrame, asked: np.ndarray, k: int, copies: int, reach: float) -> float:
    """``reach``, widened until the asked vectors find ``RECALL`` of their ``k`` nearest entries in ``posted``."""
    nearest = Window.partitionBy("query").orderBy("score", "entry")
    true = (posted.mapInArrow(_closest(asked, copies * (k + 1)), "query int, score double, entry long, list int")
            .groupBy("query", "score", "entry").agg(F.collect_set("list").alias("lists"))
            .withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= k).select("query", "lists").collect())
    while true:
        read = np.zeros((len(asked), len(graph.centres)), bool)
        row, at, _ = graph.near(asked, reach)
        read[row, at] = True
        if np.mean([read[query, lists].any() for query, lists in true]) >= RECALL:
            break
        reach = 1 + 1.1 * (reach - 1)
    return reach


def _search(k: int):
    """Nearest ``k`` ids of one list part for every query that reads it."""
    def search(queries: pa.Table, entries: pa.Table) -> pa.Table:
        found = []
        if len(queries) and len(entries):
            entries, queries = entries.combine_chunks(), queries.combine_chunks()
            base, asked = (_matrix(t["vector"].combine_chunks()) for t in (entries, queries))
            ids = entries["ids"].to_pylist()
            square = (base**2).sum(1)
            names = queries["query"].to_pylist()
            for a in range(0, len(asked), 256):
                rough = square - 2 * asked[a:a + 256] @ base.T
                top = np.argpartition(rough, min(k + 8, len(base) - 1), axis=1)[:, :k + 8]
                for i, near in enumerate(top, a):
                    exact = np.sqrt(((base[near] - asked[i])**2).sum(1))
                    nearest = sorted((d, v) for d, e in zip(exact.tolist(), near.tolist()) for v in ids[e])[:k]
                    found += [(names[i], v, d) for d, v in nearest]
        query, vec, score = zip(*found) if found else ((), (), ())
        return pa.table({"query": pa.array(query, pa.int64()), "vec_id": pa.array(vec, pa.int64()),
                         "score": pa.array(score, pa.float64())})
    return search


def _found(entries: DataFrame, asked: DataFrame, k: int, reach: float, lists: int, sampled: int, copies: int) -> DataFrame:
    """``query_id, vec_id, score`` of the nearest ``entries`` for ``asked``, all vectors being equally long."""
    sample = entries.orderBy(F.xxhash64("vector"), "vector").limit(sampled)
    graph = CentreGraph(balanced_centres(_matrix(sample.select("vector").toArrow()["vector"].combine_chunks()), lists))
    posted = stored(entries.mapInArrow(_listed(graph, BOUNDARY, copies), "vector array<double>, ids array<long>, list int"), "lists")
    parts = posted.groupBy("list").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts"))
    distinct = asked.groupBy("vector").agg(F.min("vec_id").alias("query"))
    tried = distinct.orderBy(F.xxhash64("vector"), "vector").limit(TRIED).select("vector").toArrow()["vector"]
    reach = _wide_enough(graph, posted, _matrix(tried.combine_chunks()), k, copies, reach)
    reading = (distinct.mapInArrow(_listed(graph, reach, None), "vector array<double>, query long, list int")
               .join(F.broadcast(parts), "list").withColumn("part", F.explode(F.expr("sequence(0, parts - 1)"))).drop("parts"))
    held = (posted.join(F.broadcast(parts), "list")
            .withColumn("part", F.expr("cast(pmod(xxhash64(vector), parts) as int)")).drop("parts"))
    found = (reading.groupBy("list", "part").cogroup(held.groupBy("list", "part"))
             .applyInArrow(_search(k + 1), "query long, vec_id long, score double").distinct())
    nearest = Window.partitionBy("query").orderBy("score", "vec_id")
    best = found.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= k + 1)
    ids = asked.join(distinct, "vector").select(F.col("vec_id").alias("query_id"), "query")
    return ids.join(best, "query").where("query_id != vec_id").select("query_id", "vec_id", "score")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, reach: float = 1.12,
                       list_rows: int = 400, most_lists: int = 8192, copies: int = 2) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest rows of ``vectors`` found for each of ``queries``.

    Both tables have ``vec_id, embedding``. Nearness is Euclidean distance in double precision, ties go
    to the smaller id, and a row never finds its own id. Vectors that are null, zero, or hold null or
    non-finite components take no part. Vectors of different lengths are never near each other.

    Each length has its own index, fitted on at most ``16 * most_lists`` sampled vectors. It holds every
    row, each in up to ``copies`` lists. ``reach`` is the least one: up to ``TRIED`` of the queries are
    compared with every row, and it widens until they find ``RECALL`` of their true neighbours. Equal
    vectors share one entry with their ``k + 1`` smallest ids, which is all that an answer can name, so a
    vector carried by many rows costs no more than others. A list that has outgrown ``PART_ROWS`` is
    split, and its queries read all parts.
    """
    def usable(df: DataFrame) -> DataFrame:
        return (df.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
                .where(F.col("vec_id").isNotNull() & _usable("vector")).distinct())

    same = Window.partitionBy("vector").orderBy("vec_id")
    entries = stored(usable(vectors).withColumn("place", F.row_number().over(same)).where(F.col("place") <= k + 1)
                     .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "vectors")
    asked = usable(queries)
    width = F.size("vector")
    widths = (entries.groupBy(width.alias("width")).agg(F.count("*").alias("n"))
              .join(asked.select(width.alias("width")).distinct(), "width").orderBy("width").collect())
    found = vectors.sparkSession.createDataFrame([], "query_id long, vec_id long, score double")
    for i, w in enumerate(widths):
        lists = min(most_lists, max(1, w.n // list_rows))
        near = _found(entries.where(width == w.width), asked.where(width == w.width), k, reach, lists,
                      min(128 * lists, 16 * most_lists), copies)
        found = found.unionByName(near) if i else near
    rank = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
