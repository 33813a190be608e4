"""Hard negatives: rows of another label that score just below an anchor's positives.

Every segment of vectors has an inverted multi-index: one codebook for each
half of the components, and a cell for every pair of codes.  The centre and
radius of a code bound the score of its half, so the sum of two bounds caps
all scores in a cell.  A heap visits cells in falling order of that sum and
stops once no cell left could change any of the score windows asked for.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parley.llm import vector_blocks
from parley.llm.storage import Workspace

#: Codes for each half of the components, and rounds in which they are fitted to a segment.
CODES, FITS = 16, 4
#: Rows that are scored together once their cells are visited.
SCORED = 1024
RESULT = "query_id long, slot long, vec_id long, score long"
_ALL = 1 << 62


class Half:
    """A codebook of one half of a segment's components."""

    def __init__(self, rows: np.ndarray):
        self.centres = rows[np.linspace(0, len(rows) - 1, min(CODES, len(rows))).astype(int)].copy()
        for _ in range(FITS):
            self.codes = self._closest(rows)
            for c in np.unique(self.codes):
                self.centres[c] = rows[self.codes == c].mean(axis=0)
        self.codes = self._closest(rows)
        apart = np.sqrt(((rows - self.centres[self.codes]) ** 2).sum(axis=1))
        self.radii = np.zeros(len(self.centres))
        np.maximum.at(self.radii, self.codes, apart)

    def _closest(self, rows: np.ndarray) -> np.ndarray:
        return np.argmin((self.centres**2).sum(axis=1) - 2 * (rows @ self.centres.T), axis=1)

    def bounds(self, query: np.ndarray) -> tuple[list[float], list[int]]:
        """The highest score of every code's rows, at most, in falling order with the codes."""
        most = self.centres @ query + np.sqrt(query @ query) * self.radii
        most += 1e-9 * (np.abs(most) + np.sqrt(query @ query) * np.sqrt((self.centres**2).sum(axis=1))) + 1e-6
        order = np.argsort(-most)
        return most[order].tolist(), order.tolist()


class MultiIndex:
    """A segment's vectors in the order of their cells."""

    def __init__(self, part: vector_blocks.Vectors):
        real, cut = part.rows.astype(np.float64), part.rows.shape[1] // 2
        self.halves = Half(real[:, :cut]), Half(real[:, cut:])
        cell = self.halves[0].codes * CODES + self.halves[1].codes
        order = np.argsort(cell, kind="stable")
        self.first = np.searchsorted(cell[order], np.arange(CODES * CODES + 1)).tolist()
        self.ids, self.labels, self.rows = part.ids[order], part.more["label"][order], part.rows[order]
        self.largest, self.real = float(np.abs(real).max(initial=0)), real[order]

    def visit(self, query: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """Cells that hold rows, by falling bound of their scores: bound, first row, end."""
        cut = self.rows.shape[1] // 2
        (left, left_codes), (right, right_codes) = self.halves[0].bounds(query[:cut]), self.halves[1].bounds(query[cut:])
        heap = [(-left[0] - right[0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            cell = left_codes[i] * CODES + right_codes[j]
            if self.first[cell] < self.first[cell + 1]:
                yield -bound, self.first[cell], self.first[cell + 1]
            if j + 1 < len(right):
                heapq.heappush(heap, (-left[i] - right[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(left):
                heapq.heappush(heap, (-left[i + 1] - right[0], i + 1, 0))

    def scores(self, query: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Exact integer inner products; floats add integers below 2**53 without error."""
        if self.largest * float(np.abs(query).max(initial=0)) * len(query) < 2.0**53:
            return (self.real[at] @ query.astype(np.float64)).astype(np.int64)
        return self.rows[at] @ query


class Request:
    """A query with windows of scores (slot, lowest, highest) and the best k rows seen in each."""

    def __init__(self, vec_id: int, query: np.ndarray, label: int, windows: list[dict[str, int]], k: int, same: bool):
        self.vec_id, self.query, self.label, self.k, self.same = vec_id, query, label, k, same
        self.windows = [(w["slot"], w["low"], w["high"]) for w in windows if w["low"] <= w["high"]]
        self.scores, self.ids = np.empty(0, np.int64), np.empty(0, np.int64)

    def spans(self) -> Iterator[tuple[int, int, int, int]]:
        """Each window's slot, its rows among the best, and the score that a new row must reach."""
        for slot, low, high in self.windows:
            a, b = np.searchsorted(-self.scores, [-high, -low + 1])
            full = b - a >= self.k
            yield slot, a, min(b, a + self.k), self.scores[a + self.k - 1] if full else low

    def see(self, index: MultiIndex) -> None:
        if not self.windows:
            return
        needed, waiting, size = min(s[3] for s in self.spans()), [], 0
        for bound, first, end in index.visit(self.query.astype(np.float64)):
            if bound < needed:
                break
            waiting.append(np.arange(first, end))
            size += end - first
            if size >= SCORED:
                self._score(index, np.concatenate(waiting))
                needed, waiting, size = min(s[3] for s in self.spans()), [], 0
        if waiting:
            self._score(index, np.concatenate(waiting))

    def _score(self, index: MultiIndex, at: np.ndarray) -> None:
        at = at[((index.labels[at] == self.label) == self.same) & (index.ids[at] != self.vec_id)]
        new = index.scores(self.query, at)
        spans = [*self.spans()]
        may = (new >= min(s[3] for s in spans)) & (new <= max(w[2] for w in self.windows))
        scores, ids = np.concatenate([self.scores, new[may]]), np.concatenate([self.ids, index.ids[at[may]]])
        order = np.lexsort((ids, -scores))
        self.scores, self.ids = scores[order], ids[order]
        kept = np.unique(np.concatenate([np.arange(a, b) for _, a, b, _ in self.spans()]))
        self.scores, self.ids = self.scores[kept], self.ids[kept]


def _search(k: int, same: bool, block: pa.Table, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known: dict[int, list[Request]] = {}
    windows = dict(zip(block.column("vec_id").to_pylist(), block.column("windows").to_pylist(), strict=True))
    for v in vector_blocks.by_length(block, "label"):
        known[v.rows.shape[1]] = [Request(i, row, label, windows[i], k, same) for i, row, label in zip(v.ids.tolist(), v.rows, v.more["label"], strict=True)]
    for part in vector_blocks.segments(batches, "label"):
        if part.rows.shape[1] in known:
            index = MultiIndex(part)
            for request in known[part.rows.shape[1]]:
                request.see(index)
    for group in known.values():
        out = [(r.vec_id, slot, i, s) for r in group for slot, a, b, _ in r.spans() for i, s in zip(r.ids[a:b].tolist(), r.scores[a:b].tolist(), strict=True)]
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out, strict=True)], names=["query_id", "slot", "vec_id", "score"])


def best_in_windows(asked: DataFrame, rows: DataFrame, k: int, same_label: bool, block_bytes: int = vector_blocks.BLOCK_BYTES) -> DataFrame:
    """The k highest-scoring rows in every window of scores: query_id, slot, rank, vec_id, score.

    ``asked`` has ``vec_id``, ``label``, ``vector`` and ``windows``, an array
    of (slot, low, high).  Rows must have the query's label, or another one.
    """
    found = vector_blocks.search_in_blocks(asked, rows, lambda block, batches: _search(k, same_label, block, batches), RESULT, block_bytes)
    order = Window.partitionBy("query_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    anchors: DataFrame,
    rows: DataFrame,
    positives: int = 5,
    negatives: int = 3,
    lowest: int = 50,
    highest: int = 95,
    block_bytes: int = vector_blocks.BLOCK_BYTES,
) -> DataFrame:
    """For each anchor and each of its best positives, the hardest rows of other labels.

    Both tables have ``vec_id``, ``label`` and an integer ``vector``; scores
    are inner products.  Positives are the highest-scoring other rows of the
    anchor's label.  Their negatives score between ``lowest`` and ``highest``
    percent of the positive's score; closer ones may be unlabelled positives.
    Higher scores come first, ties by smaller id.  Results are exact.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score.  Rows without id, label or vector, or with a null
    component, take no part; vectors meet only vectors of their own length.
    An anchor id that repeats counts once, with its smallest label and vector;
    repeated rows each count, except that a repeated positive counts once.
    Empty tables give no rows, and other columns are ignored.
    """
    whole = lambda df: df.select(*(F.col(c).cast(t).alias(c) for c, t in (("vec_id", "long"), ("label", "long"), ("vector", "array<long>")))).where(
        "vec_id is not null and label is not null and size(vector) > 0 and not exists(vector, x -> x is null)"
    )
    given = whole(rows)
    asked = whole(anchors).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    window = lambda slot, low, high: F.struct(slot.cast("long").alias("slot"), low.cast("long").alias("low"), high.cast("long").alias("high"))
    everything = F.array(window(F.lit(0), F.lit(-_ALL), F.lit(_ALL)))
    best = best_in_windows(asked.withColumn("windows", everything), given, positives, True, block_bytes)
    best = best.select("query_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).distinct()
    best = Workspace(rows.sparkSession, "hard-negatives").keep(best)
    # Whole-number bounds of lowest * positive <= 100 * negative <= highest * positive.
    share = lambda percent: F.expr(f"cast(positive_score as decimal(20,0)) * {percent}")
    low = F.ceil(share(lowest) / 100)
    high = F.floor(share(highest) / 100)
    slots = best.groupBy("query_id").agg(F.collect_list(window(F.col("positive_id"), low, high)).alias("windows"))
    asked = asked.join(slots, asked["vec_id"] == slots["query_id"]).drop("query_id")
    found = best_in_windows(asked, given, negatives, False, block_bytes).withColumnRenamed("slot", "positive_id")
    return found.join(best, ["query_id", "positive_id"]).select(
        F.col("query_id").alias("anchor_id"),
        "positive_id",
        "rank",
        F.col("vec_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
