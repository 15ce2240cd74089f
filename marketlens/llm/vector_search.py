"""Nearest vectors by inner product, with vantage-point trees over shards.

Vectors are dealt to shards of a few thousand; queries are dealt to blocks. One task
searches one shard for one block, and the partial results are merged by query. Within a
shard the vectors get one more coordinate that gives all of them the same length, so the
largest inner product is the smallest distance and the triangle inequality can prune
branches of the tree.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.sources.tables import read_table

LEAF = 256
SHARD_ROWS = 8192
BLOCK_QUERIES = 4096
FOUND = "query_id long, vec_id long, score double"


class VantagePointTree:
    """A vantage-point tree searched for many queries at once."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        squares = np.einsum("ij,ij->i", vectors, vectors)
        self.reach = squares.max()
        self.points = np.column_stack([vectors, np.sqrt(self.reach - squares)])
        self.root = self._grow(np.arange(len(ids)))

    def _grow(self, rows: np.ndarray) -> tuple | np.ndarray:
        if len(rows) <= LEAF:
            return rows
        point = self.points[rows[0]]
        away = np.linalg.norm(self.points[rows] - point, axis=1)
        radius = np.median(away)
        inside = away <= radius
        if inside.all():  # mostly copies of one vector
            return rows
        return point, radius, self._grow(rows[inside]), self._grow(rows[~inside])

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best of each query, -inf where there are fewer.

        A branch is left out when the triangle inequality, with its gap multiplied by
        ``factor``, shows nothing nearer in it: 1 gives exact results, more gives fewer visits.
        """
        self.best = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)
        self.query_ids, self.queries, self.factor = query_ids, queries, factor
        self.far = np.einsum("ij,ij->i", queries, queries) + self.reach
        self._visit(self.root, np.arange(len(queries)))
        return self.found, self.best

    def _visit(self, node: tuple | np.ndarray, rows: np.ndarray) -> None:
        if not len(rows):
            return
        if isinstance(node, np.ndarray):
            # unlike a matrix product, this adds up equal vectors alike wherever they stand, so ties are ties
            score = np.einsum("ij,kj->ik", self.queries[rows], self.vectors[node])
            ids = np.broadcast_to(self.ids[node], score.shape)
            score = np.where(ids == self.query_ids[rows, None], -np.inf, score)
            score, ids = np.hstack([self.best[rows], score]), np.hstack([self.found[rows], ids])
            order = np.lexsort((ids, -score), axis=-1)[:, : self.best.shape[1]]
            self.best[rows], self.found[rows] = np.take_along_axis(score, order, 1), np.take_along_axis(ids, order, 1)
            return
        point, radius, inside, outside = node
        away = np.sqrt(np.maximum(self.far[rows] - 2 * self.queries[rows] @ point[:-1], 0))
        near = away <= radius
        for first, second, part in ((inside, outside, near), (outside, inside, ~near)):
            self._visit(first, rows[part])
            limit = np.sqrt(np.maximum(self.far[rows] - 2 * self.best[rows, -1], 0)) * (1 + 1e-9) + 1e-9
            self._visit(second, rows[part & (np.abs(away - radius) * self.factor <= limit)])


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor zero and holds only finite numbers."""
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vector.isNotNull() & ~F.exists(vector, odd) & F.exists(vector, lambda x: x != 0)


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    rows = column.combine_chunks()
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, factor: float = 1.0) -> DataFrame:
    """The ``k`` nearest vectors of each query by largest inner product.

    Both tables have ``vec_id`` and ``embedding``. A query's own ``vec_id`` is no candidate
    of it, ties go to the smaller ``vec_id``, and a query with fewer than ``k`` candidates
    gets all of them. Rows with a null id, and vectors that are null, zero or hold null or
    non-finite numbers, take no part; vectors of another length than the query's are no
    candidates. Returns query_id, rank (from 1), vec_id, score.
    """
    clean = lambda df: df.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector")).where(F.col("vec_id").isNotNull() & usable(F.col("vector")))
    vectors, queries = clean(vectors), clean(queries).dropDuplicates(["vec_id"])
    shards = max(1, math.ceil(vectors.count() / SHARD_ROWS))
    blocks = max(1, math.ceil(queries.count() / BLOCK_QUERIES))
    deal = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = vectors.select("*", F.size("vector").alias("width"), deal("vec_id", shards).alias("shard"), every(blocks).alias("block"))
    right = queries.select("*", F.size("vector").alias("width"), every(shards).alias("shard"), deal("vec_id", blocks).alias("block"))

    def search(candidates: pa.Table, wanted: pa.Table) -> pa.Table:
        query, found, score = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        if candidates.num_rows and wanted.num_rows:
            ids = wanted["vec_id"].to_numpy()
            tree = VantagePointTree(candidates["vec_id"].to_numpy(), matrix(candidates["vector"]))
            found, score = tree.search(ids, matrix(wanted["vector"]), k, factor)
            real = score > -np.inf
            query, found, score = np.repeat(ids, real.sum(1)), found[real], score[real]
        return pa.table({"query_id": query, "vec_id": found, "score": score})

    keys = ["width", "shard", "block"]
    partial = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return partial.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str, every: int = 20, k: int = 20, factor: float = 1.0) -> DataFrame:
    """The nearest neighbours of every ``every``-th vector of ``embeddings`` among all rows."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % every == 0), k, factor)
