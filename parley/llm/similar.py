"""Approximate nearest neighbours by cosine, with collision-counting hashing.

A segment of vectors has one sorted array for each of its random projections.
A query looks at a window around its own value in every array; widening the
windows in step stands for hashing anew with coarser buckets.  Vectors that
fall into enough of a query's windows are verified on their full components.
Windows for a radius R catch a vector at that distance with a known chance, so
a search ends once its k-th neighbour lies within the radius looked at.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parley.llm import vector_blocks

PROJECTIONS = 64
#: Half a window, in radii.  A vector at the radius falls into a window with the chance CATCH.
WIDTH = 1.4
CATCH = math.erf(WIDTH / math.sqrt(2))
#: Windows that must hold a vector before it is verified: 1.5 standard deviations fewer than expected at the radius.
COLLISIONS = math.floor(PROJECTIONS * CATCH - 1.5 * math.sqrt(PROJECTIONS * CATCH * (1 - CATCH)))
#: Distances between vectors of length 1 that windows are widened to; the last windows hold everything.
RADII = np.array([*(0.1 * 1.2 ** np.arange(17)), np.inf])
#: Queries whose window borders are held at a time.
QUERIES = 256
RESULT = "query_id long, vec_id long, score double"


def directions(length: int, seed: int = 11) -> np.ndarray:
    """Random directions in columns, at right angles as far as the length allows."""
    rng = np.random.default_rng(seed)
    bases = [np.linalg.qr(rng.normal(size=(length, length)))[0] for _ in range(-(-PROJECTIONS // length))]
    return np.concatenate(bases, axis=1)[:, :PROJECTIONS] * math.sqrt(length)


class Projected:
    """A segment of vectors with a sorted array for each projection."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, ways: np.ndarray):
        self.ids, self.rows, self.norms = ids, rows, np.sqrt((rows**2).sum(axis=1))
        values = np.ascontiguousarray(((rows / self.norms[:, None]) @ ways).T)
        self.order = np.argsort(values, axis=1).astype(np.int32)
        self.values = np.take_along_axis(values, self.order, axis=1)

    def borders(self, queries: np.ndarray) -> np.ndarray:
        """First and last place of every window: side x query x radius x projection."""
        out = np.empty((2, len(queries), len(RADII), PROJECTIONS), dtype=np.int32)
        for p, (values, own) in enumerate(zip(self.values, queries.T, strict=True)):
            reach = own[:, None] - WIDTH * RADII, own[:, None] + WIDTH * RADII
            out[0, :, :, p] = np.searchsorted(values, reach[0], "left")
            out[1, :, :, p] = np.searchsorted(values, reach[1], "right")
        return out


class Neighbours:
    """Queries of one length with the nearest vectors that each has seen so far."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, k: int):
        self.ids, self.rows, self.k, self.norms = ids, rows, k, np.sqrt((rows**2).sum(axis=1))
        self.ways = directions(rows.shape[1])
        self.values = (rows / self.norms[:, None]) @ self.ways
        self.best = [(np.empty(0), np.empty(0, np.int64))] * len(ids)

    def see(self, ids: np.ndarray, rows: np.ndarray) -> None:
        segment = Projected(ids, rows, self.ways)
        for at in range(0, len(self.ids), QUERIES):
            first, last = segment.borders(self.values[at : at + QUERIES])
            for q in range(first.shape[0]):
                self._widen(at + q, segment, first[q], last[q])

    def _reached(self, q: int) -> float:
        """Distance of the k-th neighbour so far."""
        scores = self.best[q][0]
        return math.sqrt(max(2 - 2 * scores[-1], 0)) if len(scores) == self.k else math.inf

    def _widen(self, q: int, segment: Projected, first: np.ndarray, last: np.ndarray) -> None:
        hits = np.zeros(len(segment.ids), dtype=np.int64)
        new = segment.ids != self.ids[q]
        # Neighbours from earlier segments tell how far to look; narrower windows would add nothing.
        step = min(int(np.searchsorted(RADII, self._reached(q))), len(RADII) - 1) if math.isfinite(self._reached(q)) else 0
        before = None
        while True:
            spans = [(first[step], last[step])] if before is None else [(first[step], first[before]), (last[before], last[step])]
            found = [segment.order[p, a:b] for lo, hi in spans for p, (a, b) in enumerate(zip(lo.tolist(), hi.tolist(), strict=True)) if a < b]
            if found:
                hits += np.bincount(np.concatenate(found), minlength=len(hits))
                self._verify(q, segment, np.flatnonzero(new & (hits >= COLLISIONS)))
                new &= hits < COLLISIONS
            if step == len(RADII) - 1 or self._reached(q) <= RADII[step]:
                return
            before, step = step, step + 1

    def _verify(self, q: int, segment: Projected, at: np.ndarray) -> None:
        if not len(at):
            return
        score = (segment.rows[at] * self.rows[q]).sum(axis=1) / (segment.norms[at] * self.norms[q])
        score, ids = np.concatenate([self.best[q][0], score]), np.concatenate([self.best[q][1], segment.ids[at]])
        if len(score) > 4 * self.k:  # only scores that reach the k-th largest need sorting
            top = score >= np.partition(score, -self.k)[-self.k]
            score, ids = score[top], ids[top]
        order = np.lexsort((ids, -score))[: self.k]
        self.best[q] = score[order], ids[order]


def _search(k: int, block: pa.Table, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known = {v.rows.shape[1]: Neighbours(v.ids, v.rows, k) for v in vector_blocks.by_length(block)}
    for part in vector_blocks.segments(batches):
        if part.rows.shape[1] in known:
            known[part.rows.shape[1]].see(part.ids, part.rows)
    for group in known.values():
        scores, ids = zip(*group.best, strict=True)
        columns = [np.repeat(group.ids, [len(s) for s in scores]), np.concatenate(ids), np.concatenate(scores)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])


def nearest_by_cosine(queries: DataFrame, rows: DataFrame, k: int, block_bytes: int = vector_blocks.BLOCK_BYTES) -> DataFrame:
    """Each query's k nearest rows found: query_id, rank, vec_id, score (the exact cosine).

    Both sides have a ``vec_id`` and a ``vector`` of numbers.  All rows are
    indexed and searched.  The search is approximate: a true neighbour can be
    missed, but every score is exact, and with k or fewer candidates all are
    found.  Ties go to the smaller id; a row with the query's own id is never
    its neighbour, and vectors meet only vectors of their own length.

    Rows without id or vector, with a null or non-finite component, or of
    length zero take no part.  A query id that repeats counts once, with its
    smallest vector; repeated rows each count.  Empty tables give no rows, and
    other columns are ignored.
    """
    given = finite_vectors(rows)
    asked = finite_vectors(queries).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    found = vector_blocks.search_in_blocks(asked, given, lambda block, batches: _search(k, block, batches), RESULT, block_bytes)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def finite_vectors(rows: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of the rows whose vector has a direction."""
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<double>").alias("vector"))
    size = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    # Null and non-finite components make the sum null, NaN or infinite.
    return rows.where(F.col("vec_id").isNotNull() & (size > 0) & ~F.isnan(size) & (size < float("inf")))
