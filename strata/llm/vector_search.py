"""Exact search for the vectors with the highest inner product, through an index of pivot distances.

With one more coordinate that gives all vectors the same length, the highest inner product is
the shortest distance. Every vector is filed under its nearest pivot, by its distance to it. The
sorted file is searched in rings (annuli), from the most promising one outwards: the triangle
inequality bounds how near a ring's vectors can be, and the search stops once no ring can hold a
better one than those already found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.common import cut, shared_folder

#: Pivots, taken from the vectors by a hash of their id; vectors of a ring; queries searched for at once.
PIVOTS, RING, QUERIES = 32, 2048, 2048

INDEX = "id bigint, vector binary, pivot int, distance double"


class Queries(NamedTuple):
    ids: np.ndarray
    vectors: np.ndarray
    floor: np.ndarray  # a score that the k-th result reaches at least


def whole_numbers(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", scale: int = 256) -> DataFrame:
    """(id, vector): each component x as floor(scale * x).

    Rows with a NULL id or vector, or with a NULL or non-finite component, are left out, and so
    are vectors of another length than the most frequent one. Of rows with the same id one stays.
    """
    finite = F.forall(vector_column, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    known = vectors.where(F.col(id_column).isNotNull() & F.col(vector_column).isNotNull() & finite & (F.size(vector_column) > 0))
    numbers = F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = cut(known.select(F.col(id_column).cast("long").alias("id"), numbers.alias("vector")).groupBy("id").agg(F.min("vector").alias("vector")))
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (usual["n"] if usual else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    """Lists of equal length as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _file(pivots: np.ndarray, length: float) -> Callable:
    """Files vectors under pivots; `length` is that of the longest vector, squared."""
    rest = np.sqrt(np.maximum(length - (pivots**2).sum(1), 0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch.column("vector"))
            more = np.sqrt(np.maximum(length - (x**2).sum(1), 0))
            squared = np.maximum(2 * length - 2 * (x @ pivots.T + np.outer(more, rest)), 0)
            pivot = squared.argmin(1)
            columns = [batch.column("id"), pa.array([v.tobytes() for v in x]), pa.array(pivot, pa.int32()), pa.array(np.sqrt(squared[np.arange(len(x)), pivot]))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "vector", "pivot", "distance"])

    return run


class PivotIndex(NamedTuple):
    rows: DataFrame
    pivots: np.ndarray
    length: float

    @classmethod
    def build(cls, vectors: DataFrame, pivots: int = PIVOTS) -> PivotIndex:
        """An index of all rows of `vectors` (id, vector), sorted by pivot and distance across files.

        Equal vectors are told apart by their id, so a frequent vector spreads over many partitions.
        """
        chosen = [r["vector"] for r in vectors.orderBy(F.xxhash64("id"), "id").limit(pivots).collect()]
        squared = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
        length = vectors.agg(F.max(squared)).first()[0] or 0.0
        points = np.array(chosen, float).reshape(len(chosen), len(chosen[0]) if chosen else 0)
        filed = vectors.mapInArrow(_file(points, length), INDEX)
        order = ["pivot", "distance", "id"]
        return cls(cut(filed.repartitionByRange(*order).sortWithinPartitions(*order)), points, length)

    def top(self, queries: DataFrame, k: int = 5) -> DataFrame:
        """(query_id, rank, vec_id, score): the k rows with the highest inner product with each query.

        `queries` are rows of the index; a query is no result of its own. Equal scores are ranked
        by smaller id. The queries are taken in blocks of bounded size, and each block is
        searched for in all partitions at once.
        """
        spark, path = self.rows.sparkSession, shared_folder(self.rows.sparkSession)
        schema = T.StructType([T.StructField("query_id", T.LongType()), T.StructField("vec_id", T.LongType()), T.StructField("score", T.LongType())])
        spark.createDataFrame([], schema).write.parquet(path)
        block: list = []
        for row in cut(queries.select("id", "vector")).toLocalIterator():
            block.append(row)
            if len(block) == QUERIES:
                self._search(block, k, schema).write.mode("append").parquet(path)
                block = []
        if block:
            self._search(block, k, schema).write.mode("append").parquet(path)
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        ranked = spark.read.schema(schema).parquet(path).withColumn("rank", F.row_number().over(order))
        return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

    def _search(self, block: list, k: int, schema: T.StructType) -> DataFrame:
        ids = np.array([r["id"] for r in block])
        vectors = np.array([np.frombuffer(r["vector"]) for r in block])
        among = vectors @ vectors.T
        np.fill_diagonal(among, -np.inf)
        floor = np.partition(among, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(ids), -np.inf)
        wanted = self.rows.sparkSession.sparkContext.broadcast(Queries(ids, vectors, floor))
        return self.rows.mapInArrow(_search_rings(wanted, self.pivots, self.length, k), schema)


def _search_rings(wanted, pivots: np.ndarray, length: float, k: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rings = [ring for batch in batches for ring in _rings(batch)]
        ids, vectors, floor = wanted.value
        if not rings:
            return
        lengths = (vectors**2).sum(1)
        to_pivot = np.sqrt(np.maximum(lengths[:, None] + length - 2 * vectors @ pivots.T, 0))
        pivot, low, high = (np.array([r[n] for r in rings]) for n in (2, 3, 4))
        # No vector of a ring is nearer to a query than this; a little less, for rounding.
        nearest = np.maximum(to_pivot[:, pivot] - high, low - to_pivot[:, pivot]) - 1e-6 * (1 + np.sqrt(length))
        best, found = np.full((len(ids), k), -np.inf), np.full((len(ids), k), np.iinfo(np.int64).max)
        home = to_pivot.argmin(1)
        for group in np.unique(home):
            rows = np.flatnonzero(home == group)
            reach = nearest[rows].min(0)
            for ring in np.argsort(reach, kind="stable"):
                least = np.maximum(floor[rows], best[rows, -1])
                far = np.sqrt(np.maximum(lengths[rows] + length - 2 * least, 0))  # infinite while nothing is found
                if reach[ring] > far.max():
                    break
                near = rows[nearest[rows, ring] <= far]
                if len(near):
                    _enter(best, found, near, ids, vectors, *rings[ring][:2])
        query, place = np.nonzero(np.isfinite(best))
        yield pa.RecordBatch.from_arrays([pa.array(ids[query]), pa.array(found[query, place]), pa.array(best[query, place].astype(np.int64))], ["query_id", "vec_id", "score"])

    return run


def _rings(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Runs of rows of one pivot, at most RING long: ids in order, vectors, pivot, least and largest distance."""
    ids, pivot, distance = (batch.column(c).to_numpy() for c in ("id", "pivot", "distance"))
    ends = [*np.flatnonzero(np.diff(pivot)) + 1, len(ids)]
    start = 0
    for end in ends:
        for a in range(start, end, RING):
            b = min(a + RING, end)
            order = np.argsort(ids[a:b])
            vectors = np.array([np.frombuffer(v.as_buffer()) for v in batch.column("vector").slice(a, b - a)])
            yield ids[a:b][order], vectors[order], pivot[a], distance[a:b].min(), distance[a:b].max()
        start = end


def _enter(best: np.ndarray, found: np.ndarray, near: np.ndarray, ids: np.ndarray, vectors: np.ndarray, ring_ids: np.ndarray, ring: np.ndarray) -> None:
    """Enter a ring's best rows into the results of the queries `near`."""
    score = vectors[near] @ ring.T
    score[ids[near][:, None] == ring_ids] = -np.inf
    k, n = best.shape[1], len(ring_ids)
    if n > k:
        # The ids are in order, so this key prefers smaller ones among equal scores.
        chosen = np.argpartition(score * n - np.arange(n), -k, axis=1)[:, -k:]
        score, ring_ids = np.take_along_axis(score, chosen, 1), ring_ids[chosen]
    else:
        ring_ids = np.broadcast_to(ring_ids, score.shape)
    score, names = np.hstack([best[near], score]), np.hstack([found[near], ring_ids])
    order = np.lexsort((names, -score), axis=1)[:, :k]
    best[near], found[near] = np.take_along_axis(score, order, 1), np.take_along_axis(names, order, 1)
