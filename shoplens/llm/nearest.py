"""Approximate nearest neighbours by cosine, with few random projections.

Vectors are scaled to length one and projected on a few random directions.
The squared distance of two projected vectors is then their true squared
distance times a chi-square variable.  A kd-tree over the projected vectors
yields candidates in the order of their projected distance, a leaf at a time;
each is compared on its whole vector.  The search of a query ends as soon as
a vector beyond the next leaf's distance could only be nearer than the ones
found with a probability below ``1 - certainty``.

Vectors are dealt into shards with a tree each, queries into blocks, and every
block visits every shard.
"""

from math import exp

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Projected dimensions; even, so that the chi-square distribution has a closed form.
DIMENSIONS = 8
LEAF_VECTORS = 128
#: Vectors in a shard and queries in a block, which bound a task's memory.
SHARD_VECTORS = 8_192
BLOCK_QUERIES = 8_192


def chi_square(value: float, freedom: int = DIMENSIONS) -> float:
    """Distribution function of the chi-square distribution, for an even ``freedom``."""
    half, term, total = value / 2, 1.0, 1.0
    if half > 700:
        return 1.0
    for i in range(1, freedom // 2):
        term *= half / i
        total += term
    return 1 - exp(-half) * total


def kd_leaves(points: np.ndarray, size: int = LEAF_VECTORS) -> list[np.ndarray]:
    """Split points at the median of their widest dimension until every leaf
    has at most ``size`` of them."""
    todo, leaves = [np.arange(len(points))], []
    while todo:
        part = todo.pop()
        if len(part) <= size:
            leaves.append(part)
            continue
        values = points[part, np.argmax(np.ptp(points[part], axis=0))]
        order, half = np.argpartition(values, len(part) // 2), len(part) // 2
        todo += [part[order[:half]], part[order[half:]]]
    return leaves


class ProjectedIndex:
    """A kd-tree over one shard of vectors; of equal vectors only the
    ``copies`` smallest ids are kept, as no more can be among the nearest."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, copies: int):
        order = np.lexsort((ids, *vectors.T[::-1]))
        ids, vectors = ids[order], vectors[order]
        new = np.ones(len(ids), bool)
        new[1:] = (vectors[1:] != vectors[:-1]).any(axis=1)
        first = np.maximum.accumulate(np.where(new, np.arange(len(ids)), 0))
        keep = np.arange(len(ids)) - first < copies
        self.ids, self.vectors = ids[keep], np.ascontiguousarray(vectors[keep], dtype=np.float64)
        self.norms = np.sqrt((self.vectors * self.vectors).sum(axis=1))
        self._directions = np.random.default_rng(7).standard_normal((vectors.shape[1], DIMENSIONS))
        points = (self.vectors / self.norms[:, None]) @ self._directions
        leaves = kd_leaves(points)
        self._low = np.array([points[leaf].min(axis=0) for leaf in leaves])
        self._high = np.array([points[leaf].max(axis=0) for leaf in leaves])
        # the vectors of a leaf stand together
        order, self._starts = np.concatenate(leaves), np.cumsum([0, *map(len, leaves)]).tolist()
        self.ids, self.vectors, self.norms = self.ids[order], self.vectors[order], self.norms[order]
        # more than the rounding error of a cosine
        self._slack = 4 * vectors.shape[1] * np.finfo(np.float64).eps

    def nearest(self, own_id: int, query: np.ndarray, count: int, certainty: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of the nearest vectors found, nearest first."""
        norm = np.sqrt((query * query).sum())
        point = (query / norm) @ self._directions
        gaps = np.maximum(np.maximum(self._low - point, point - self._high), 0)
        gaps = (gaps * gaps).sum(axis=1)
        ids, scores = np.zeros(0, self.ids.dtype), np.zeros(0)
        for leaf in np.argsort(gaps, kind="stable"):
            if len(ids) == count:
                farthest = max(2 - 2 * scores[-1], 1e-12)
                if chi_square(gaps[leaf] / farthest) >= certainty:
                    break
            start, stop = self._starts[leaf], self._starts[leaf + 1]
            rows = np.arange(start, stop)
            if len(ids) == count:
                # most leaves hold nothing nearer than what was found
                worse = self.vectors[start:stop] @ query < self.norms[start:stop] * ((scores[-1] - self._slack) * norm)
                if worse.all():
                    continue
                rows = rows[~worse]
            rows = rows[self.ids[rows] != own_id]
            new = (self.vectors[rows] * query).sum(axis=1) / (self.norms[rows] * norm)
            ids, scores = np.concatenate([ids, self.ids[rows]]), np.concatenate([scores, new])
            best = np.lexsort((ids, -scores))[:count]
            ids, scores = ids[best], scores[best]
        return ids, scores


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = 5, certainty: float = 0.97,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Find the ``count`` vectors with the largest cosine to each query, the
    query's own id excepted; ties go to the smaller id.

    Both tables have an integer id and an array of numbers.  Vectors that are
    null, all zero, or hold a null, infinite or undefined number take no part,
    nor do rows without an id; only vectors of one length are compared.  Of
    repeated rows one is kept.  Returns (query_id, rank from 1, vec_id, score).
    """
    whole = ("vector is not null and id is not null and forall(vector, x -> x is not null and not isnan(x) and "
             "abs(x) < double('infinity')) and exists(vector, x -> x <> 0)")
    ready = [df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
             .filter(whole).withColumn("size", F.size("vector")) for df in (vectors, queries)]
    shards = ready[0].count() // SHARD_VECTORS + 1
    blocks = ready[1].count() // BLOCK_QUERIES + 1
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = ready[0].withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")).withColumn("block", numbers(blocks))
    right = ready[1].withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn("shard", numbers(shards))

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        rows = table.column("vector").combine_chunks()
        return table.column("id").to_numpy(), rows.flatten().to_numpy().reshape(len(rows), -1)

    def search(part: pa.Table, asked: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if part.num_rows and asked.num_rows:
            index = ProjectedIndex(*matrix(part), copies=count + 1)
            for query_id, query in zip(*matrix(asked), strict=True):
                ids, scores = index.nearest(query_id, query, count, certainty)
                out += zip([query_id] * len(ids), ids, scores, strict=True)
        columns = list(zip(*out, strict=True)) or [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    keys = ["shard", "block", "size"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))
