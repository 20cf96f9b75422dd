"""Exact nearest vectors by inner product, with cover trees over the queries and over the data.

A cover-tree node stands for all vectors within a radius of its centre.  The radii of a query node
and a data node bound every inner product between their vectors.  If no such product can reach the
worst k-th score among the queries of the node, all those pairs are skipped at once; the others
are split further, and leaves are multiplied out.  The result equals a comparison of all pairs.

The queries are a stated set.  They are taken in blocks of ``QUERY_BLOCK``: the tree of a block is
sent to all tasks, and each task streams its vectors through it, so the data is never shuffled.

Vectors that are null or hold a null or non-finite component take no part, neither as queries nor
as candidates; nor do rows without an id.  Only vectors of equal length are compared.  Equal scores
go to the smaller id.  Rows that repeat an id are one candidate, with the best of their scores; as a
query, the smallest of their vectors counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverflow.llm import shared
from riverflow.sources.tables import read_table

NEIGHBOURS = 5
QUERY_STRIDE = 50
SCALE = 256
QUERY_BLOCK = 20_000
DATA_BLOCK = 2048
LEAF = 64


class CoverTree:
    """Vectors in tree order; ``children`` halve the radius at which they cover the node's vectors."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        self.ids, self.points = ids, points
        self.center = points.mean(axis=0)
        reach = np.sqrt(((points - self.center) ** 2).sum(axis=1))
        self.radius = float(reach.max())
        self.norm = float(np.linalg.norm(self.center))
        self.children = self._cover(self.radius / 2) if len(ids) > LEAF and self.radius > 0 else []

    def _cover(self, radius: float) -> list[CoverTree]:
        """Groups around centres that are more than ``radius`` apart; each vector joins the first that covers it."""
        groups, left = [], np.arange(len(self.ids))
        while len(left):
            near = ((self.points[left] - self.points[left[0]]) ** 2).sum(axis=1) <= radius * radius
            groups.append(left[near])
            left = left[~near]
            if len(groups) > len(self.ids) // LEAF + 8:
                # The vectors do not cluster at this scale: what is left stays one group.
                groups += [left] if len(left) else []
                break
        if len(groups) == 1 or max(map(len, groups)) > 0.9 * len(self.ids):
            half = np.argsort(self.points @ (self.points[groups[-1][0]] - self.center), kind="stable")
            groups = np.array_split(half, 2)
        return [CoverTree(self.ids[g], self.points[g]) for g in groups]


class Best:
    """The best scores so far of a block of queries, and the ids that reached them."""

    def __init__(self, queries: np.ndarray, k: int):
        self.order = np.argsort(queries)
        self.queries = queries[self.order]
        self.scores = np.full((len(queries), k), -np.inf)
        self.ids = np.full((len(queries), k), np.iinfo(np.int64).max)

    def rows(self, queries: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.queries, queries)

    def add(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        k = self.scores.shape[1]
        scores = np.hstack([self.scores[rows], scores])
        ids = np.hstack([self.ids[rows], np.broadcast_to(ids, (len(rows), len(ids)))])
        first = np.lexsort((ids, -scores), axis=1)[:, :k]
        if not np.diff(np.sort(np.take_along_axis(ids, first, axis=1), axis=1), axis=1).all():
            scores = once_per_id(scores, ids)
            first = np.lexsort((ids, -scores), axis=1)[:, :k]
        self.scores[rows] = np.take_along_axis(scores, first, axis=1)
        self.ids[rows] = np.take_along_axis(ids, first, axis=1)


def once_per_id(scores: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The scores of each row, where only the best one of every id is left."""
    order = np.lexsort((-scores, ids), axis=1)
    by_id = np.take_along_axis(ids, order, axis=1)
    again = np.zeros(ids.shape, bool)
    np.put_along_axis(again, order[:, 1:], by_id[:, 1:] == by_id[:, :-1], axis=1)
    return np.where(again, -np.inf, scores)


def search(queries: CoverTree, data: CoverTree, best: Best) -> None:
    """Improve ``best`` by all pairs of the two nodes that could still matter."""
    rows = best.rows(queries.ids)
    reach = float(queries.center @ data.center) + queries.norm * data.radius + data.norm * queries.radius \
        + queries.radius * data.radius
    if reach + abs(reach) * 1e-9 + 1e-6 < best.scores[rows, -1].min():
        return
    if queries.children and (queries.radius >= data.radius or not data.children):
        for child in queries.children:
            search(child, data, best)
    elif data.children:
        for child in sorted(data.children, key=lambda c: -float(queries.center @ c.center)):
            search(queries, child, best)
    else:
        scores = queries.points @ data.points.T
        scores[queries.ids[:, None] == data.ids] = -np.inf
        enters = scores >= best.scores[rows, -1:]
        row, column = enters.any(axis=1), enters.any(axis=0)
        if row.any():
            best.add(rows[row], scores[row][:, column], data.ids[column])


def trees(ids: np.ndarray, vectors: list[np.ndarray]) -> dict[int, CoverTree]:
    """A tree for each vector length."""
    lengths = np.array([len(v) for v in vectors], int)
    return {int(n): CoverTree(ids[lengths == n], np.stack([vectors[i] for i in np.flatnonzero(lengths == n)]))
            for n in np.unique(lengths)}


def whole_vectors(embeddings: DataFrame, vector: Column) -> DataFrame:
    """``(vec_id, vector)`` of the rows that have an id and a complete and finite vector."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return embeddings.where(F.col("vec_id").isNotNull() & vector.isNotNull() & ~F.coalesce(bad, F.lit(True))) \
        .select("vec_id", F.transform(vector, lambda x: x.cast("double")).alias("vector"))


def _blocks(queries: DataFrame) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    rows = queries.toLocalIterator()
    while block := list(islice(rows, QUERY_BLOCK)):
        yield np.array([r["vec_id"] for r in block], np.int64), [np.array(r["vector"], float) for r in block]


def nearest(queries: DataFrame, data: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` rows of ``data`` with the largest inner products.

    Both tables have ``vec_id`` and ``vector``; a row is never its own neighbour.
    """
    spark = data.sparkSession
    schema = "query_id long, vec_id long, score double"
    found = spark.createDataFrame([], schema)
    for query_ids, vectors in _blocks(queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))):
        planted = trees(query_ids, vectors)

        def searched(batches, planted=planted):
            best = {n: Best(tree.ids, k) for n, tree in planted.items()}
            for batch in batches:
                for start in range(0, len(batch), DATA_BLOCK):
                    part = batch.slice(start, DATA_BLOCK)
                    rows = part.column("vector")
                    flat = rows.flatten().to_numpy(zero_copy_only=False)
                    cuts = np.cumsum(rows.value_lengths().to_numpy(zero_copy_only=False))[:-1]
                    for n, tree in trees(part.column("vec_id").to_numpy(), np.split(flat, cuts)).items():
                        if n in planted:
                            search(planted[n], tree, best[n])
            for b in best.values():
                row, rank = np.nonzero(b.scores > -np.inf)
                yield pa.RecordBatch.from_pydict({"query_id": b.queries[row], "vec_id": b.ids[row, rank],
                                                  "score": b.scores[row, rank]})

        found = found.union(shared.stored(data.mapInArrow(searched, schema), "nearest"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")) \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest embeddings of every fiftieth embedding, on components scaled to whole numbers."""
    whole = whole_vectors(read_table(spark, folder, "embeddings"), F.col("embedding")) \
        .withColumn("vector", F.transform("vector", lambda x: F.floor(x * SCALE).cast("double")))
    return nearest(whole.where(F.col("vec_id") % QUERY_STRIDE == 0), whole) \
        .withColumn("score", F.col("score").cast("long"))
