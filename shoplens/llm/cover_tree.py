"""Near-duplicate vectors: all pairs above a cosine, by pairs of cover trees.

On unit vectors a cosine is a distance.  A cover tree has nested levels: the
points of a node lie within its radius around one of them, and its children
cover them with at most half that radius.  Two trees are walked together.  A
pair of nodes is dropped when the distance of their centres exceeds both radii
and the threshold, counted as a whole when even their farthest points are near
enough, and opened otherwise, so that no pair is missed and dense groups are
never listed pair by pair.

Equal vectors are one point with a weight.  The tree's top level is dealt over
the cluster: every point lives in the cell of its nearest centre and visits
those later cells that may hold a partner.  Cells are cut into blocks of
bounded size, and each task walks one pair of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components
from shoplens.llm.storage import in_small_batches, sent_if_small, stored

#: Most points, and bytes of vectors, in one block.
BLOCK_POINTS, BLOCK_BYTES = 8192, 32 << 20
#: Bytes of the top level's centres, which every task holds.
CENTRE_BYTES = 16 << 20
#: Most tasks that the pairs of blocks are dealt to.
MOST_TASKS = 10_000
#: Nodes of at most so many points stay whole; so many point pairs are compared at once.
LEAF_POINTS, DIRECT_PAIRS = 64, 1 << 16
#: So many nodes are compared with as many others at once.
TILE = 512
#: More than the rounding error of a distance between unit vectors.
ROUNDING = 1e-7


class Forest:
    """Cover trees over consecutive runs of unit vectors."""

    def __init__(self, points: np.ndarray, weights: np.ndarray):
        self.points, self.weights = points, weights
        # single precision, at half the cost, rules most partners out; ``slack`` is more than its error
        self.rough, self.slack = points.astype(np.float32), (points.shape[1] + 2) * float(np.finfo(np.float32).eps)
        self.order = np.arange(len(points))
        self.nodes: list[tuple[int, float, int, int]] = []
        self.children: list[range | None] = []

    def plant(self, start: int, stop: int) -> int:
        """Grow the tree of the points ``start:stop`` and return its root."""
        root = todo = len(self.nodes)
        far = self._distances(self.points[start:stop], self.points[start:start + 1]).max()
        self._add(*map(np.atleast_1d, (start, far, start, stop)))
        while todo < len(self.nodes):
            _, radius, first, last = self.nodes[todo]
            if last - first > LEAF_POINTS and radius > ROUNDING:
                self.children[todo] = self._split(radius, first, last)
            todo += 1
        return root

    def _add(self, *columns: np.ndarray) -> None:
        """Append nodes, given as their centres, radii, first and last places."""
        self.nodes += zip(*(column.tolist() for column in columns), strict=True)
        self.children += [None] * len(columns[0])

    @staticmethod
    def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))

    def within(self, some: np.ndarray, others: np.ndarray, reach: float) -> np.ndarray:
        """Which pairs of points may be at most ``reach`` apart; none that is gets lost."""
        return self.rough[some] @ self.rough[others].T >= 1 - reach * reach / 2 - self.slack

    def _split(self, radius: float, first: int, last: int) -> range:
        """Cover a node's points by balls of half its radius."""
        reach = radius / 2
        left, before = self.order[first:last].copy(), len(self.nodes)
        while len(left):
            # among the next points, those that no earlier one covers become centres
            some = left[:256]
            near = self._distances(self.points[some], self.points[some]) <= reach
            open_, chosen = np.ones(len(some), dtype=bool), []
            for i in range(len(some)):
                if open_[i]:
                    chosen.append(i)
                    open_ &= ~near[i]
            centres = some[chosen]
            maybe = np.flatnonzero(self.within(left, centres, reach).any(axis=1))
            away = self._distances(self.points[left[maybe]], self.points[centres])
            away[np.searchsorted(maybe, chosen), range(len(chosen))] = 0
            nearest = away.argmin(axis=1)
            away = away[np.arange(len(maybe)), nearest]
            # a centre comes first among its points, the farthest one last
            sort = np.lexsort((away, nearest))
            sort = sort[away[sort] <= reach]
            sizes = np.bincount(nearest[sort], minlength=len(chosen))
            ends, full = np.cumsum(sizes), sizes > 0
            self.order[first:first + len(sort)] = left[maybe[sort]]
            self._add(centres[full], away[sort[ends[full] - 1]], first + (ends - sizes)[full], first + ends[full])
            first += len(sort)
            left = np.delete(left, maybe[sort])
        return range(before, len(self.nodes))

    def link(self, one: int, other: int, cosine: float) -> tuple[np.ndarray, np.ndarray]:
        """Link the points of two trees, or of one with itself: the weight
        that each point is linked with, and a label shared by linked points."""
        walk = _Walk(self, cosine)
        walk.run(one, other)
        return walk.result()


class _Walk:
    """One walk over pairs of nodes; links are noted on nodes and handed down
    to their points at the end.  Point ``i`` is the place ``i`` of the order."""

    def __init__(self, forest: Forest, cosine: float):
        self.forest, self.cosine, self.near = forest, cosine, np.sqrt(2 - 2 * cosine)
        centre, radius, first, last = zip(*forest.nodes, strict=True)
        self.centre, self.radius, self.first, self.last = map(np.array, (centre, radius, first, last))
        self.points, self.weights = forest.points[forest.order], forest.weights[forest.order]
        total = np.concatenate([[0], np.cumsum(self.weights)])
        self.weight = total[self.last] - total[self.first]
        self.change = np.zeros(len(self.points) + 1, dtype=np.int64)
        self.own = np.zeros(len(self.points), dtype=np.int64)
        # labels of points, then of nodes
        self.label = np.arange(len(self.points) + len(self.centre))

    def run(self, one: int, other: int) -> None:
        todo = [(one, other)]
        while todo:
            a, b = todo.pop()
            if a == b and 2 * self.radius[a] < self.near - ROUNDING:
                self._count_nodes(np.array([a]), np.array([a]))
                self.own[self.first[a]:self.last[a]] -= self.weights[self.first[a]:self.last[a]]
            elif self._direct(a, b) or not (self.forest.children[a] or self.forest.children[b]):
                self._compare(*(np.arange(self.first[node], self.last[node]) for node in (a, b)), a == b)
            else:
                todo += self._open(a, b)

    def _direct(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether two nodes are so small that comparing their points is cheapest."""
        return (self.last[a] - self.first[a]) * (self.last[b] - self.first[b]) <= DIRECT_PAIRS

    def _compare(self, left: np.ndarray, right: np.ndarray, same: bool = False) -> None:
        for start in range(0, len(left), 512):
            rows, columns = np.nonzero(self.points[left[start:start + 512]] @ self.points[right].T >= self.cosine)
            rows, columns = left[rows + start], right[columns]
            if same:
                rows, columns = rows[rows < columns], columns[rows < columns]
            np.add.at(self.own, rows, self.weights[columns])
            np.add.at(self.own, columns, self.weights[rows])
            self._join(rows, columns)

    def _compare_small(self, one: np.ndarray, other: np.ndarray) -> None:
        """Compare each node with all its partners at once, the larger of two first."""
        swap = self.last[one] - self.first[one] < self.last[other] - self.first[other]
        one, other = np.where(swap, other, one), np.where(swap, one, other)
        order = np.argsort(one, kind="stable")
        nodes, starts = np.unique(one[order], return_index=True)
        for node, partners in zip(nodes, np.split(other[order], starts[1:]), strict=False):
            self._compare(np.arange(self.first[node], self.last[node]), self._inside(partners))

    def _inside(self, nodes: np.ndarray) -> np.ndarray:
        """The points of several nodes, one after the other."""
        sizes = self.last[nodes] - self.first[nodes]
        return np.arange(sizes.sum()) + np.repeat(self.first[nodes] - np.cumsum(sizes) + sizes, sizes)

    def _open(self, a: int, b: int) -> Iterator[tuple[int, int]]:
        left, right = (np.array(self.forest.children[node] or [node]) for node in (a, b))
        # nodes of like radius stand together, so that few wide ones do not keep many narrow ones
        left, right = (nodes[np.argsort(self.radius[nodes], kind="stable")] for nodes in (left, right))
        single = self.last - self.first == 1
        for start in range(0, len(left), TILE):
            tiles = [self._meet(left[start:start + TILE], right[other:other + TILE], a == b and start == other)
                     for other in range(start if a == b else 0, len(right), TILE)]
            one, other, cosines = map(np.concatenate, zip(*tiles, strict=True))
            points = single[one] & single[other]
            away = np.sqrt(np.maximum(2 - 2 * cosines, 0)) + self.radius[one] + self.radius[other]
            whole = np.where(points, (cosines >= self.cosine) & (one != other), (away < self.near - ROUNDING) & (one != other))
            self._count_nodes(one[whole], other[whole])
            again = ~whole & ~points
            small = again & (one != other) & self._direct(one, other)
            self._compare_small(one[small], other[small])
            again &= ~small
            yield from zip(one[again].tolist(), other[again].tolist(), strict=True)

    def _meet(self, rows: np.ndarray, columns: np.ndarray, same: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs of nodes that may hold near points, and their centres' cosines.
        Both lists are sorted by radius; of one with itself, each pair comes once."""
        widest = self.radius[rows[-1]] + self.radius[columns[-1]] + (self.near + ROUNDING)
        maybe = self.forest.within(self.centre[rows], self.centre[columns], widest)
        i, j = np.flatnonzero(maybe.any(axis=1)), np.flatnonzero(maybe.any(axis=0))
        cosines = self.forest.points[self.centre[rows[i]]] @ self.forest.points[self.centre[columns[j]]].T
        reach = self.radius[rows[i]][:, None] + self.radius[columns[j]] + (self.near + ROUNDING)
        near = cosines >= 1 - reach * reach / 2
        if same:
            near &= i[:, None] <= j
        x, y = np.nonzero(near)
        return rows[i[x]], columns[j[y]], cosines[x, y]

    def _count_nodes(self, one: np.ndarray, other: np.ndarray) -> None:
        """Every point of a node in ``one`` is near every point of its partner."""
        for node, partner in ((one, other), (other[one != other], one[one != other])):
            np.add.at(self.change, self.first[node], self.weight[partner])
            np.add.at(self.change, self.last[node], -self.weight[partner])
        self._join(one + len(self.points), other + len(self.points))
        used = np.unique(np.concatenate([one, other]))
        self._join(self._inside(used), np.repeat(used + len(self.points), self.last[used] - self.first[used]))

    def _join(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            low, high = np.minimum(self.label[a], self.label[b]), np.maximum(self.label[a], self.label[b])
            a, b = a[low < high], b[low < high]
            np.minimum.at(self.label, high, low)
            while (self.label[self.label] != self.label).any():
                self.label = self.label[self.label]

    def result(self) -> tuple[np.ndarray, np.ndarray]:
        linked, labels = np.empty((2, len(self.points)), dtype=np.int64)
        linked[self.forest.order] = self.own + np.cumsum(self.change)[:-1]
        labels[self.forest.order] = self.forest.order[self.label[:len(self.points)]]
        return linked, labels


class _Cells(NamedTuple):
    """The top level: centres, and by cell its radius and its numbers of home
    and visiting blocks."""

    centres: np.ndarray
    radius: np.ndarray
    homes: np.ndarray
    visits: np.ndarray


def _vectors(column: pa.Array) -> np.ndarray:
    packed = b"".join(value.as_buffer() for value in column)
    return np.frombuffer(packed, dtype=np.float64).reshape(len(column), -1)


def _unit_vectors(classes: DataFrame, width: int) -> DataFrame:
    """Scale vectors to length 1 and fill shorter ones up with zeros."""

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector")
            sizes = np.diff(lists.offsets.to_numpy())
            unit = np.zeros((batch.num_rows, width))
            unit[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
            unit /= np.abs(unit).max(axis=1, keepdims=True)
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("weight"),
                                              pa.array([row.tobytes() for row in unit], pa.binary())], ["key", "weight", "unit"])

    return classes.select("key", "weight", "vector").mapInArrow(scale, "key long, weight long, unit binary")


def _visited(units: np.ndarray, own: np.ndarray, cells: _Cells, near: float) -> np.ndarray:
    """Which later cells each point has to visit: those that reach near
    enough, on whose side of the border a partner could lie."""
    away = 2 - 2 * (units @ cells.centres.T)
    between = np.sqrt(np.maximum(2 - 2 * (cells.centres @ cells.centres.T), 0))[own]
    border = away - away[np.arange(len(own)), own][:, None] <= 2 * (near + ROUNDING) * between + ROUNDING
    reached = np.sqrt(np.maximum(away, 0)) <= cells.radius + near + ROUNDING
    return border & reached & (np.arange(len(cells.centres)) > own[:, None])


def _place(points: DataFrame, block: int, near: float, width: int) -> DataFrame:
    """Send every point to the pairs of blocks it has to be compared in."""
    spark, total = points.sparkSession, points.count()
    wanted = min(-(-total // block), max(1, CENTRE_BYTES // (8 * width)))
    chosen = points.orderBy(F.xxhash64("key"), "key").limit(wanted).select("unit").collect()
    centres = np.frombuffer(b"".join(row.unit for row in chosen)).reshape(len(chosen), width)
    top = spark.sparkContext.broadcast(centres)

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cosines = _vectors(batch.column("unit")) @ top.value.T
            away = np.sqrt(np.maximum(2 - 2 * cosines.max(axis=1), 0))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cosines.argmax(axis=1)), pa.array(away)],
                                             [*batch.schema.names, "cell", "away"])

    settled = stored(points.mapInArrow(settle, "key long, weight long, unit binary, cell long, away double"), "cells")
    radius, homes = np.zeros(len(centres)), np.zeros(len(centres), dtype=np.int64)
    for row in settled.groupBy("cell").agg(F.max("away").alias("radius"), F.count("*").alias("points")).collect():
        radius[row.cell], homes[row.cell] = row.radius, -(-row.points // block)
    first = spark.sparkContext.broadcast(_Cells(centres, radius, homes, homes))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            visits = _visited(_vectors(batch.column("unit")), batch.column("cell").to_numpy(), first.value, near).sum(axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(visits)), pa.array(visits[visits > 0])], ["cell", "points"])

    visits = np.zeros(len(centres), dtype=np.int64)
    for row in settled.mapInArrow(count, "cell long, points long").groupBy("cell").agg(F.sum("points").alias("points")).collect():
        visits[row.cell] = -(-row.points // block)
    cells = spark.sparkContext.broadcast(_Cells(centres, radius, homes, visits))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sent(batch, rows, cell, left, right, second):
            size = len(rows)
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(size, value)) for value in (cell, left, right)] + [pa.array(np.full(size, second))]
                + [batch.column(name).take(pa.array(rows)) for name in ("key", "weight", "unit")],
                ["cell", "left", "right", "second", "key", "weight", "unit"])

        for batch in batches:
            own, keys = batch.column("cell").to_numpy(), batch.column("key").to_numpy()
            visited = _visited(_vectors(batch.column("unit")), own, cells.value, near)
            for cell in np.flatnonzero(visited.any(axis=0) | np.isin(np.arange(len(radius)), own)):
                inside, outside = np.flatnonzero(own == cell), np.flatnonzero(visited[:, cell])
                here, there = cells.value.homes[cell], cells.value.visits[cell]
                for left in range(here):
                    # home blocks meet themselves, later home blocks and all visiting blocks
                    rows = inside[keys[inside] % here == left]
                    for right in range(left, here + there) if len(rows) else ():
                        yield sent(batch, rows, cell, left, right, False)
                    for right in range(left):
                        if len(rows):
                            yield sent(batch, rows, cell, right, left, True)
                    for right in range(there):
                        rows = outside[keys[outside] % there == right]
                        if len(rows):
                            yield sent(batch, rows, cell, left, here + right, True)

    pairs = int((homes * (homes + 1) // 2 + homes * visits).sum())
    sent_points = settled.mapInArrow(send, "cell long, left long, right long, second boolean, key long, weight long, unit binary")
    # few bytes, but much work: a task should not get several pairs where others get none
    return sent_points.repartition(max(1, min(3 * pairs, MOST_TASKS)), "cell", "left", "right")


def near_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.95) -> DataFrame:
    """Link all vectors whose cosine, in double precision, is at least
    ``cosine`` (above 0), and follow the links.

    Returns one row per input row: the id, ``n_links`` (long, other rows
    linked directly), ``component_id``, the smallest id reachable by links,
    and ``kept``, true where that is the row's own id.  Vectors that are null,
    empty, zero or hold null or non-finite components link with nothing; a
    shorter vector counts as if filled up with zeros.  Repeated rows are
    linked with each other.  A row with a null id can carry links, and its
    ``component_id`` is null if no linked row has an id.  Other columns are
    ignored.
    """
    usable = F.expr("size(vector) > 0 and forall(vector, x -> coalesce(abs(x) < double('Infinity'), false)) "
                    "and exists(vector, x -> x <> 0)")
    rows = (vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
            .withColumn("key", F.when(usable, F.xxhash64("vector"))))
    classes = stored(rows.filter("key is not null").groupBy("key")
                     .agg(F.count("*").alias("weight"), F.min("id").alias("lowest"), F.first("vector").alias("vector")), "vectors")
    width = classes.agg(F.max(F.size("vector"))).first()[0] or 1
    near = float(np.sqrt(2 - 2 * cosine))
    block = int(max(1, min(BLOCK_POINTS, BLOCK_BYTES // (8 * width))))
    points = stored(_unit_vectors(in_small_batches(classes), width), "points")

    def compare(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by("second")
        keys, first = batch.column("key").to_numpy(), batch.num_rows - int(batch.column("second").to_numpy().sum())
        forest = Forest(_vectors(batch.column("unit").combine_chunks()), batch.column("weight").to_numpy())
        same = batch.column("left")[0] == batch.column("right")[0]
        linked = labels = np.zeros(len(keys), dtype=np.int64)
        if same or 0 < first < len(keys):
            one = forest.plant(0, first)
            linked, labels = forest.link(one, one if same else forest.plant(first, len(keys)), cosine)
        found = linked > 0
        return pa.table({"a": keys[found], "b": keys[labels[found]], "n_links": linked[found]})

    links = stored(_place(points, block, near, width).groupBy("cell", "left", "right")
                   .applyInArrow(compare, "a long, b long, n_links long"), "links")
    direct = links.groupBy(F.col("a").alias("key")).agg(F.sum("n_links").alias("n_links"))
    groups = connected_components(links.select("a", "b")).withColumnRenamed("node", "key")
    # a vector without copies or partners needs no look-up
    found = stored(classes.select("key", "weight", "lowest").join(direct, "key", "left").join(groups, "key", "left")
                   .filter("weight > 1 or n_links is not null")
                   .select("key", "lowest", F.expr("weight - 1 + coalesce(n_links, 0)").alias("n_links"),
                           F.coalesce("component", "key").alias("component")), "linked")
    lowest = stored(found.groupBy("component").agg(F.min("lowest").alias("component_id")), "lowest")
    named = stored(found.join(sent_if_small(lowest), "component").select("key", "n_links", "component_id"), "named")
    alone = F.col("n_links").isNull()
    component = F.when(alone, F.col("id")).otherwise(F.col("component_id"))
    return rows.select("id", "key").join(sent_if_small(named), "key", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))
