"""Approximate nearest neighbours by inner product with an inverted multi-index.

Each half of the vectors has its own centroids, so a few dozen of them span thousands
of cells (pairs of centroids).  A query visits cells in the order of their summed
distance, taken from a heap, and the vectors in them are ranked by exact inner product.
How far to go is measured on the sample that the centroids are fitted on.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

SAMPLE_ROWS = 10_000
CENTROIDS = 32  # for each half
TARGET_RECALL = 0.95
BLOCK_ROWS = 50_000

_TRIALS = 200
_SLACK = 1e-9


@dataclass
class MultiIndex:
    """Centroids of both halves, and the share of all vectors that a query should see."""

    first: np.ndarray
    second: np.ndarray
    share: float

    @property
    def half(self) -> int:
        return self.first.shape[1]

    def cells(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each half."""
        return _distances(vectors[:, :self.half], self.first).argmin(1), _distances(vectors[:, self.half:], self.second).argmin(1)


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points ** 2).sum(1)[:, None] - 2 * points @ centroids.T + (centroids ** 2).sum(1)


def _centroids(points: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """K-means from evenly spaced distinct points."""
    distinct = np.unique(points, axis=0)
    centroids = distinct[np.random.default_rng(1).permutation(len(distinct))[:count]].copy()
    for _ in range(rounds):
        nearest = _distances(points, centroids).argmin(1)
        for i in np.unique(nearest):
            centroids[i] = points[nearest == i].mean(0)
    return centroids


def visit(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: int) -> list[tuple[int, int]]:
    """Cells by rising summed distance, until they hold ``wanted`` vectors."""
    by_first, by_second = np.argsort(first, kind="stable").tolist(), np.argsort(second, kind="stable").tolist()
    first, second = np.sort(first).tolist(), np.sort(second).tolist()
    heap, out, seen = [(first[0] + second[0], 0, 0)], [], 0
    while heap and seen < wanted:
        _, i, j = heapq.heappop(heap)
        cell = by_first[i], by_second[j]
        if sizes[cell]:
            out.append(cell)
            seen += int(sizes[cell])
        if j + 1 < len(second):
            heapq.heappush(heap, (first[i] + second[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(first):
            heapq.heappush(heap, (first[i + 1] + second[0], i + 1, 0))
    return out


def fit(sample: np.ndarray, k: int, centroids: int = CENTROIDS, target: float = TARGET_RECALL) -> MultiIndex:
    """Fit centroids, and the share of vectors to visit that finds ``target`` of the sample's own neighbours."""
    half = max(1, sample.shape[1] // 2)
    index = MultiIndex(_centroids(sample[:, :half], centroids), _centroids(sample[:, half:], centroids), 1.0)
    queries = sample[:_TRIALS]
    scores = queries @ sample.T
    scores[np.arange(len(queries)), np.arange(len(queries))] = -np.inf
    near = np.argsort(-scores, axis=1)[:, :k]
    i, j = index.cells(sample)
    summed = _distances(queries[:, :half], index.first)[:, i] + _distances(queries[:, half:], index.second)[:, j]
    found = np.take_along_axis(summed, near, axis=1)
    before = np.array([np.searchsorted(np.sort(row), mine, side="right") for row, mine in zip(summed, found, strict=True)])
    index.share = float(np.quantile(before, target) / len(sample))
    return index


def _usable(vector: str) -> Column:
    """Neither null nor zero, and all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def _best(ids: np.ndarray, vectors: np.ndarray, query_id: int, query: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k nearest, scored anew in one order of addition so that equal vectors tie."""
    scores = np.where(ids == query_id, -np.inf, scores)
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        some = np.flatnonzero(scores >= least - _SLACK * max(1.0, abs(least)))
    else:
        some = np.arange(len(scores))
    some = some[np.isfinite(scores[some])]
    exact = (vectors[some] * query).sum(axis=1)
    order = np.lexsort((ids[some], -exact))[:k]
    return ids[some][order], exact[order]


def search(vectors: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For each query its ``k`` nearest other vectors: query_id, rank (from 1), vec_id, score.

    Nearness is the inner product in double precision; ties go to the smaller id.  Vectors
    that are null, zero or hold null or non-finite components take no part, nor do those of
    another length than most of the sample.  Suits vectors of similar norm.
    """
    spark = vectors.sparkSession
    rows = vectors.where(_usable(vector)).select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), is_query.alias("asks"))
    taken = rows.select("vector").orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).toArrow()["vector"].to_pylist()
    schema = "query_id long, rank int, vec_id long, score double"
    if not taken:
        return spark.createDataFrame([], schema)
    lengths = [len(x) for x in taken]
    size = max(sorted(set(lengths)), key=lengths.count)
    rows = rows.where(F.size("vector") == size)
    index = fit(np.array([x for x in taken if len(x) == size], float), k)
    centroids = (index.first, index.second, index.share)

    def placed(batches):
        index = MultiIndex(*centroids)
        for batch in batches:
            i, j = index.cells(_matrix(batch["vector"], size))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(i, pa.int32()), pa.array(j, pa.int32())], names=["id", "vector", "asks", "i", "j"])

    kind = vectors.schema[vector].dataType.simpleString()
    cells = rows.mapInArrow(placed, f"id long, vector {kind}, asks boolean, i int, j int")
    sizes = np.zeros((len(index.first), len(index.second)), np.int64)
    for row in cells.groupBy("i", "j").count().collect():  # at most one row for each pair of centroids
        sizes[row["i"], row["j"]] = row["count"]
    parts = np.maximum(1, -(-sizes.sum(1) // BLOCK_ROWS))
    wanted = max(k + 1, int(np.ceil(index.share * sizes.sum())))

    def visits(batches):
        """One row for each first centroid that a query reaches, with the second ones, and each part of its vectors."""
        index = MultiIndex(*centroids)
        for batch in batches:
            queries = _matrix(batch["vector"], size)
            first, second = _distances(queries[:, :index.half], index.first), _distances(queries[:, index.half:], index.second)
            at, i_of, part_of, seconds = [], [], [], []
            for n in range(len(queries)):
                reached: dict[int, list[int]] = {}
                for i, j in visit(first[n], second[n], sizes, wanted):
                    reached.setdefault(i, []).append(j)
                for i, js in reached.items():
                    for part in range(int(parts[i])):
                        at.append(n), i_of.append(i), part_of.append(part), seconds.append(js)
            at = pa.array(at, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(at), batch["vector"].take(at), pa.array(i_of, pa.int32()), pa.array(part_of, pa.int32()), pa.array(seconds, pa.list_(pa.int32()))],
                names=["id", "vector", "i", "part", "js"])

    def ranked(queries: pa.Table, entries: pa.Table) -> pa.Table:
        out = [[], [], []]
        if queries.num_rows and entries.num_rows:
            ids, points, cell = entries["id"].to_numpy(), _matrix(entries["vector"], size), entries["j"].to_numpy()
            for query_id, query, js in zip(queries["id"].to_pylist(), _matrix(queries["vector"], size), queries["js"].to_pylist(), strict=True):
                some = np.flatnonzero(np.isin(cell, js))
                near, scores = _best(ids[some], points[some], query_id, query, points[some] @ query, k)
                for values, more in zip(out, ([query_id] * len(near), near.tolist(), scores.tolist()), strict=True):
                    values += more
        return pa.table({"query_id": pa.array(out[0], pa.int64()), "vec_id": pa.array(out[1], pa.int64()), "score": pa.array(out[2], pa.float64())})

    part = F.pmod(F.xxhash64("id"), F.element_at(F.array(*(F.lit(int(n)) for n in parts)), F.col("i") + 1)).cast("int")
    entries = cells.select("id", "vector", "i", "j", part.alias("part"))
    queries = rows.where("asks").mapInArrow(visits, f"id long, vector {kind}, i int, part int, js array<int>")
    near = queries.groupBy("i", "part").cogroup(entries.groupBy("i", "part")).applyInArrow(ranked, "query_id long, vec_id long, score double")
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
