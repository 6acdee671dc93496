"""Nearest neighbours by Euclidean distance, through vantage-point trees.

Rows are indexed where they are read: each task packs its vectors into shards and
builds one tree per shard, so the index needs no shuffle. A node of a tree splits
its vectors at the median distance from one of them, the vantage point. A search
enters the nearer half first; the triangle inequality says how near a vector of
the other half can be at best, and if that is no nearer than what is already
found, the half is left out.

`relax` multiplies that least distance: at 1 the search is exact; above it, halves that
could hold only little nearer vectors are left out too. Queries are searched in
blocks, each against every tree, and the best of all shards are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.llm.storage import stored
from tideline.llm.workers import ship_package

SHARD_BYTES = 4 << 20
"""Bytes of vectors in a shard."""

BLOCK_BYTES = 1 << 18
"""Bytes of vectors in a block of queries."""

LEAF = 128
"""Vectors that a tree doesn't split further."""

PACKED = "width int, ids binary, vectors binary"


def _usable(vector: Column) -> Column:
    """Whether all components are finite numbers, not all of them 0."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _packs(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of equal length in packs of about `size` bytes."""
    held: dict[int, list] = {}

    def pack(width: int) -> tuple[np.ndarray, np.ndarray]:
        ids, vectors = zip(*held.pop(width))
        return np.concatenate(ids), np.concatenate(vectors)

    for batch in batches:
        ids, column = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1)
        lengths = column.value_lengths().to_numpy(zero_copy_only=False)
        for width in np.unique(lengths).tolist():
            mine = lengths == width
            vectors = column.filter(pa.array(mine)).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            rows = max(1, size // (8 * width))
            for i in range(0, len(vectors), rows):
                held.setdefault(width, []).append((ids[mine][i:i + rows], vectors[i:i + rows].astype(np.float64)))
                if sum(len(x) for x, _ in held[width]) >= rows:
                    yield pack(width)
    for width in list(held):
        yield pack(width)


def _without_idle_copies(ids: np.ndarray, vectors: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Of equal vectors the `most` smallest ids: the others always stand behind them."""
    _, group = np.unique(vectors.view(f"V{8 * vectors.shape[1]}").ravel(), return_inverse=True)
    order = np.lexsort((ids, group))
    starts = np.searchsorted(group[order], group[order])
    keep = order[np.arange(len(order)) - starts < most]
    return ids[keep], vectors[keep]


def _row(**values) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(
        {k: pa.array([v.tobytes() if isinstance(v, np.ndarray) else v], pa.int32() if isinstance(v, int) else pa.binary())
         for k, v in values.items()})


def distances(x: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Euclidean distances of all queries (rows) from all vectors, from their differences, so that near ones are exact."""
    out = np.empty((len(queries), len(x)))
    step = max(1, (1 << 20) // max(1, x.size))
    for i in range(0, len(queries), step):
        d = queries[i:i + step, None] - x
        out[i:i + step] = np.sqrt(np.einsum("qvd,qvd->qv", d, d))
    return out


class VantageTree:
    """Vectors in tree order. A node is a stretch of them: its vantage point, the nearer half, the farther half."""

    def __init__(self, vectors: np.ndarray, order: np.ndarray, radii: np.ndarray):
        self.vectors, self.order, self.radii = vectors, order, radii

    @classmethod
    def build(cls, vectors: np.ndarray, leaf: int = LEAF) -> VantageTree:
        order, radii = np.arange(len(vectors)), np.zeros(len(vectors))
        todo = [(0, len(vectors))]
        while todo:
            start, end = todo.pop()
            if end - start <= leaf:
                continue
            # The vector farthest from the middle of the node spreads the others best.
            part = vectors[order[start:end]]
            far = start + int(distances(part, part.mean(axis=0, keepdims=True))[0].argmax())
            order[[start, far]] = order[[far, start]]
            away = distances(vectors[order[start + 1:end]], vectors[order[start]][None])[0]
            half = len(away) // 2
            by_distance = np.argpartition(away, half)
            order[start + 1:end] = order[start + 1:end][by_distance]
            radii[start] = away[by_distance[half]]
            todo += [(start + 1, start + 1 + half), (start + 1 + half, end)]
        return cls(vectors[order], order, radii)

    def search(self, queries: np.ndarray, k: int, relax: float = 1.0, leaf: int = LEAF) -> tuple[np.ndarray, np.ndarray]:
        """Distances and places (in the order given to `build`) of the k nearest vectors of each query.

        Equal distances all count as found while there is room; missing ones are at an infinite distance.
        """
        best = np.full((len(queries), k), np.inf)
        found = np.full((len(queries), k), -1)

        def offer(who: np.ndarray, away: np.ndarray, start: int) -> None:
            place = np.broadcast_to(np.arange(start, start + away.shape[1]), away.shape)
            d, p = np.hstack([best[who], away]), np.hstack([found[who], place])
            nearest = np.argpartition(d, k - 1, axis=1)[:, :k] if d.shape[1] > k else np.tile(np.arange(k), (len(d), 1))
            best[who], found[who] = np.take_along_axis(d, nearest, 1), np.take_along_axis(p, nearest, 1)

        todo = [(0, len(self.vectors), np.arange(len(queries)), np.zeros(len(queries)))]
        while todo:
            start, end, who, least = todo.pop()
            # A hair less, so that rounding never hides a tie.
            near = least * relax * (1 - 1e-12) <= best[who].max(axis=1)
            who = who[near]
            if not len(who) or start == end:
                continue
            if end - start <= leaf:
                offer(who, distances(self.vectors[start:end], queries[who]), start)
                continue
            away = distances(self.vectors[start:start + 1], queries[who])
            offer(who, away, start)
            gap, half = away[:, 0] - self.radii[start], start + 1 + (end - start - 1) // 2
            inside, outside = gap < 0, gap >= 0
            none = np.zeros(len(who))
            # Last in, first out: each query enters its own side first.
            todo += [(half, end, who[inside], -gap[inside]), (start + 1, half, who[outside], gap[outside]),
                     (half, end, who[outside], none[outside]), (start + 1, half, who[inside], none[inside])]
        return best, np.where(found < 0, -1, self.order[found])


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, relax: float = 1.0,
                       vector: str = "embedding", vec_id: str = "vec_id") -> DataFrame:
    """The k nearest vectors of each query: query_id, rank (from 1), vec_id, score (the distance).

    Both tables have an integer id and an array of numbers. A query's own id is no
    neighbour of it. Equal distances go to the smaller id. Vectors that are null, empty or zero or hold
    a null or a number that isn't finite take no part, nor do rows without an id; vectors of
    different lengths are never neighbours. Repeated rows of `vectors` count once each;
    repeated queries are answered once.
    """
    ship_package(vectors.sparkSession)

    def usable(df: DataFrame) -> DataFrame:
        chosen = df.where(F.col(vec_id).isNotNull() & _usable(F.col(vector)))
        return chosen.select(F.col(vec_id).cast("long"), F.col(vector).cast("array<double>"))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, x in _packs(batches, SHARD_BYTES):
            ids, x = _without_idle_copies(ids, x, k + 1)
            tree = VantageTree.build(x)
            yield _row(width=x.shape[1], ids=ids[tree.order], vectors=tree.vectors, radii=tree.radii)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, x in _packs(batches, BLOCK_BYTES):
            yield _row(width=x.shape[1], ids=ids, vectors=x)

    trees = stored(usable(vectors).mapInArrow(index, PACKED + ", radii binary"), "neighbour-trees")
    asked = stored(usable(queries).dropDuplicates([vec_id]).mapInArrow(blocks, PACKED), "neighbour-queries")
    asked = asked.select(F.col("width").alias("query_width"), F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                width, query_width = batch["width"][row].as_py(), batch["query_width"][row].as_py()
                if width != query_width:
                    continue
                ids, query_ids = (np.frombuffer(batch[c][row].as_buffer(), np.int64) for c in ("ids", "query_ids"))
                x, radii, q = (np.frombuffer(batch[c][row].as_buffer()) for c in ("vectors", "radii", "query_vectors"))
                tree = VantageTree(x.reshape(-1, width), np.arange(len(ids)), radii)
                yield from _found(tree, ids, q.reshape(-1, width), query_ids, k, relax)

    # Each block of queries meets each tree: the given queries against all vectors, a few MB at a time.
    found = trees.crossJoin(asked).mapInArrow(search, "query_id long, vec_id long, score double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _found(tree: VantageTree, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int,
           relax: float) -> Iterator[pa.RecordBatch]:
    """The k nearest per query in one tree, without the query itself."""
    more = k + 2
    todo = np.arange(len(queries))
    while len(todo):
        best, found = tree.search(queries[todo], min(more, len(ids)), relax)
        own = (ids[found] == query_ids[todo][:, None]) | (found < 0)
        # Ties at the edge (or many rows with the query's own id) may hide a smaller id: look further there.
        edge = np.where(np.isfinite(best), best, -1).max(axis=1, keepdims=True)
        settled = ((best < edge) & ~own).sum(axis=1) >= k
        done = settled | (more >= len(ids))
        best, found, own = best[done], found[done], own[done]
        score = np.where(own, np.inf, best)
        order = np.lexsort((ids[found], score), axis=1)[:, :k]
        score = np.take_along_axis(score, order, 1)
        keep = np.isfinite(score)
        yield pa.RecordBatch.from_pydict({
            "query_id": np.broadcast_to(query_ids[todo[done]][:, None], score.shape)[keep],
            "vec_id": np.take_along_axis(ids[found], order, 1)[keep], "score": score[keep]})
        todo, more = todo[~done], more * 4
