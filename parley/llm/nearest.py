"""Exact nearest neighbours by inner product, with branch and bound over columns.

Candidates lie in vertical layout, one row of memory per dimension.  Scores
accumulate block by block of dimensions; after every block, the mass that the
remaining dimensions hold (the product of the two remaining norms) bounds
what a candidate can still reach, and candidates that can't enter a query's
best list any more are dropped, so that later blocks see a compact few.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parley.plans.workspace import new_run_folder

#: Dimensions that are added before the bound is looked at again.
BLOCK_DIMENSIONS = 16
#: Bytes of query vectors that one pass over the candidates handles.
QUERY_BYTES = 16 << 20
RESULT = "query_id long, vec_id long, score long"


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors (vectors x dimensions), for each length of vector."""
    ids, vectors = batch.column("vec_id").to_numpy(zero_copy_only=False), batch.column("vector")
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    for n in np.unique(lengths):
        own = np.flatnonzero(lengths == n)
        yield ids[own], vectors.take(pa.array(own)).flatten().to_numpy().reshape(len(own), n)


class Queries:
    """Queries of one length and the best scores that each has seen so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.best: list[tuple[np.ndarray, np.ndarray]] = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(ids)

    def see(self, ids: np.ndarray, candidates: np.ndarray) -> None:
        """Update every query's best list with a batch of candidates."""
        dims = candidates.shape[1]
        largest = float(np.abs(self.vectors).max(initial=0)) * float(np.abs(candidates).max(initial=0)) * dims
        number = np.float64 if largest < 2.0**53 else np.int64  # floats add such integers without error
        columns = np.ascontiguousarray(candidates.T, dtype=number)
        queries = self.vectors.astype(number)
        cuts = list(range(0, dims, BLOCK_DIMENSIONS))
        rest = lambda x: [np.sqrt((x[:, c:].astype(np.float64) ** 2).sum(axis=1)) * (1 + 1e-9) for c in cuts[1:]]
        query_rest, candidate_rest = rest(queries), rest(candidates)
        first = queries[:, :BLOCK_DIMENSIONS] @ columns[:BLOCK_DIMENSIONS] if dims else np.zeros((len(queries), len(ids)))
        for q, query in enumerate(queries):
            best_scores, best_ids = self.best[q]
            full = len(best_scores) == self.k
            alive, score = np.flatnonzero(ids != self.ids[q]), first[q]
            score = score[alive]
            for b, cut in enumerate(cuts[1:]):
                if full:
                    may = score + query_rest[b][q] * candidate_rest[b][alive] + 1e-6 >= best_scores[-1]
                    alive, score = alive[may], score[may]
                score = score + query[cut : cut + BLOCK_DIMENSIONS] @ columns[cut : cut + BLOCK_DIMENSIONS, alive]
            scores = np.concatenate([best_scores, score.astype(np.int64)])
            found = np.concatenate([best_ids, ids[alive]])
            if len(scores) > 4 * self.k:  # only scores that reach the k-th largest need sorting
                top = scores >= np.partition(scores, -self.k)[-self.k]
                scores, found = scores[top], found[top]
            order = np.lexsort((found, -scores))[: self.k]
            self.best[q] = scores[order], found[order]


def _pass(queries: pa.Table, candidates: DataFrame, k: int) -> DataFrame:
    """Best candidates of every task for a bounded set of queries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = queries.combine_chunks().to_batches()
        known = {v.shape[1]: Queries(ids, v, k) for ids, v in (_by_length(whole[0]) if whole else ())}
        for batch in batches:
            for ids, vectors in _by_length(batch):
                if vectors.shape[1] in known:
                    known[vectors.shape[1]].see(ids, vectors)
        for group in known.values():
            sizes = [len(scores) for scores, _ in group.best]
            scores, ids = zip(*group.best, strict=True)
            columns = [np.repeat(group.ids, sizes), np.concatenate(ids), np.concatenate(scores)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])

    return candidates.mapInArrow(run, RESULT)


def top_k(queries: DataFrame, candidates: DataFrame, k: int, query_bytes: int = QUERY_BYTES) -> DataFrame:
    """Each query's k candidates with the highest inner product: query_id, rank, vec_id, score.

    Both sides have a ``vec_id`` and an integer ``vector``.  Ties go to the
    smaller id; a row with the query's own id is never its candidate, and
    vectors meet only vectors of their own length.  Rows without id or vector,
    or with a null component, take no part.  A query id that repeats counts
    once, with its smallest vector; repeated candidate rows each count.  Empty
    tables give no rows, and other columns are ignored.

    Queries are handled in blocks of bounded size, each against all
    candidates; results of several blocks are kept on shared storage.
    """
    whole = lambda df: df.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector")).where(
        "vec_id is not null and vector is not null and not exists(vector, x -> x is null)"
    )
    asked, given = whole(queries).groupBy("vec_id").agg(F.min("vector").alias("vector")), whole(candidates)
    size = asked.agg(F.sum(F.size("vector") * 8 + 16)).first()[0] or 0
    blocks = max(1, math.ceil(size / query_bytes))
    if blocks == 1:
        found = _pass(asked.toArrow(), given, k)
    else:
        folder = new_run_folder(queries.sparkSession, "nearest")
        for block in range(blocks):
            part = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
            _pass(part, given, k).write.mode("append").parquet(f"{folder}/found")
        found = queries.sparkSession.read.parquet(f"{folder}/found")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def scaled(embedding: F.Column, scale: int = 1024) -> F.Column:
    """Components times ``scale``, rounded down to integers; null if any isn't a finite number."""
    values = F.transform(embedding, lambda x: x.cast("double"))
    odd = F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~odd, F.transform(values, lambda x: F.floor(x * scale)))
