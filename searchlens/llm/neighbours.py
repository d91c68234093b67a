"""Nearest vectors by counting hash collisions.

Each block of vectors is projected on ``PROJECTIONS`` random directions, and
every projection is kept as one sorted array.  A query opens a window around
its own value in each array.  All windows widen together (which is hashing
anew with wider buckets, without building anything) until enough vectors lie
in the windows of most projections.  Only these are compared with the query.

Vectors and queries are dealt into blocks of bounded size and every block of
queries meets every block of vectors, so no task holds more than one of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchlens.session import materialize, ship_by_value

ship_by_value(__name__)

PROJECTIONS = 128
#: A vector collides when it shares this part of the windows.
COLLIDING = 0.9
#: Windows widen by this much (in standard deviations) to either side.
WIDEN = 0.2
#: Share of a block's vectors to find before windows stop widening.
VERIFIED = 0.03
BLOCK_VECTORS = 1 << 13
BLOCK_QUERIES = 1 << 15
#: Queries whose windows widen in step.
TOGETHER = 256


def directions(dim: int) -> np.ndarray:
    """Random orthogonal directions (as many sets as needed), scaled so that
    projections of unit vectors have unit variance."""
    rng = np.random.default_rng(5)
    sets = [np.linalg.qr(rng.normal(size=(dim, dim)))[0] for _ in range(-(-PROJECTIONS // dim))]
    return np.hstack(sets)[:, :PROJECTIONS] * np.sqrt(dim)


class CollisionIndex:
    """Sorted projections of one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.norms = np.sqrt((vectors * vectors).sum(axis=1))
        self.axes = directions(vectors.shape[1])
        projected = (vectors / self.norms[:, None]) @ self.axes
        self.order = np.argsort(projected, axis=0, kind="stable").T.copy()
        self.sorted = np.take_along_axis(projected, self.order.T, axis=0).T.copy()

    def colliding(self, queries: np.ndarray, wanted: int, half: float
                  ) -> Iterator[tuple[np.ndarray, float]]:
        """For each query, the rows in at least ``COLLIDING`` of its windows,
        once these are wide enough to hold ``wanted`` of them, and that width.
        Windows begin with ``half`` to either side.

        Windows that hold enough are wide, so the rows outside are counted."""
        centres = (queries / np.sqrt((queries * queries).sum(axis=1))[:, None]) @ self.axes
        n, wanted = len(self.ids), min(wanted, len(self.ids))
        found: dict[int, tuple[np.ndarray, float]] = {}
        asks = np.arange(len(queries))
        while len(asks):
            columns = list(zip(self.sorted, centres[asks].T))
            left = np.array([np.searchsorted(a, c - half) for a, c in columns]).T.tolist()
            right = np.array([np.searchsorted(a, c + half, "right") for a, c in columns]).T.tolist()
            for ask, starts, ends in zip(asks.tolist(), left, right):
                outside = [o[:i] for o, i in zip(self.order, starts)]
                outside += [o[i:] for o, i in zip(self.order, ends)]
                missed = np.bincount(np.concatenate(outside), minlength=n)
                rows = np.flatnonzero(missed <= (1 - COLLIDING) * PROJECTIONS)
                if len(rows) >= wanted:
                    found[ask] = rows, half
            asks = np.array([ask for ask in asks.tolist() if ask not in found], int)
            half += WIDEN
        return (found[ask] for ask in range(len(queries)))

    def nearest(self, own: np.ndarray, queries: np.ndarray, k: int
                ) -> Iterator[tuple[int, int, float]]:
        """The ``k`` best rows of each query as (query, row, cosine)."""
        wanted = int(VERIFIED * len(self.ids)) + 10 * k
        # The first few queries show how wide windows must be at least.
        half, start, stop = WIDEN, 0, 8
        while start < len(own):
            widths = []
            for me, query, (rows, width) in zip(own[start:stop].tolist(), queries[start:stop],
                                                self.colliding(queries[start:stop], wanted, half)):
                widths.append(width)
                rows = rows[self.ids[rows] != me]
                score = (self.vectors[rows] * query).sum(axis=1) / (
                    self.norms[rows] * np.sqrt((query * query).sum()))
                best = np.lexsort((self.ids[rows], -score))[:k]
                for i, s in zip(self.ids[rows][best].tolist(), score[best].tolist()):
                    yield me, i, s
            half, start, stop = min(widths), stop, stop + TOGETHER


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: finite components, not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest cosine for each query among the rows.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the
    cosine in double precision; ties go to the smaller id.  A query does not
    find rows with its own id.  Rows without id and vectors that are null, all zero,
    or hold a null or a non-finite component take no part; vectors of another
    length than the query's are not compared with it.
    """
    rows = materialize(vectors.select(
        vectors[key].cast("long").alias("id"), vectors[vector].cast("array<double>").alias("v"),
        F.coalesce(is_query, F.lit(False)).alias("asks"))
        .where(F.col("id").isNotNull() & usable(F.col("v"))), "vectors")
    sizes = rows.agg(F.count("*").alias("n"), F.count_if("asks").alias("q")).first()
    blocks, chunks = -(-sizes["n"] // BLOCK_VECTORS) or 1, -(-sizes["q"] // BLOCK_QUERIES) or 1
    place = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>"))
    width = F.size("v").alias("width")
    sides = rows.select("id", "v", width, F.lit(False).alias("asks"),
                        place(blocks, 1).alias("block"), each(chunks).alias("chunk")).union(
        rows.where("asks").select("id", "v", width, F.lit(True), each(blocks), place(chunks, 2)))

    def search(table: pa.Table) -> pa.Table:
        asks = table.column("asks").to_numpy()
        ids = table.column("id").to_numpy()
        values = np.ascontiguousarray(table.column("v").combine_chunks().flatten().to_numpy(
            zero_copy_only=False).reshape(len(ids), -1))
        found = []
        if asks.any() and not asks.all():
            index = CollisionIndex(ids[~asks], values[~asks])
            found += index.nearest(ids[asks], values[asks], k)
        columns = list(zip(*found)) or [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()),
                         "vec_id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    found = sides.groupBy("width", "block", "chunk").applyInArrow(
        search, "query_id long, vec_id long, score double").distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
