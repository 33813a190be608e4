"""Search every row of a table of vectors for a stated set of queries.

Queries go to all tasks in blocks of bounded size.  Each task gathers its own
rows into segments, indexes a segment in memory, answers the whole block from
it and keeps only the best rows, so that no row of the table moves.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.llm.storage import Workspace

#: Vectors that a task indexes together.
SEGMENT_ROWS = 1 << 14
#: Bytes of queries that one pass over the table handles.
BLOCK_BYTES = 16 << 20


@dataclass
class Vectors:
    """Vectors of one length, a row each, with their ids and further columns."""

    ids: np.ndarray
    rows: np.ndarray
    more: dict[str, np.ndarray]


def by_length(batch: pa.RecordBatch | pa.Table, *more: str) -> Iterator[Vectors]:
    """Vectors grouped by their length, each group in the order of the rows."""
    held = batch.column("vector")
    held = held.combine_chunks() if isinstance(held, pa.ChunkedArray) else held
    lengths = held.value_lengths().to_numpy(zero_copy_only=False)
    columns = {c: np.asarray(batch.column(c)) for c in ("vec_id", *more)}
    for n in np.unique(lengths):
        own = np.flatnonzero(lengths == n)
        rows = held.take(pa.array(own)).flatten().to_numpy(zero_copy_only=False).reshape(len(own), n)
        yield Vectors(columns["vec_id"][own], rows, {c: columns[c][own] for c in more})


def segments(batches: Iterator[pa.RecordBatch], *more: str, rows: int = SEGMENT_ROWS) -> Iterator[Vectors]:
    """All vectors of a task, in segments of about ``rows`` rows."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= rows:
            yield from by_length(pa.Table.from_batches(held), *more)
            held, size = [], 0
    if size:
        yield from by_length(pa.Table.from_batches(held), *more)


def search_in_blocks(
    queries: DataFrame,
    table: DataFrame,
    search: Callable[[pa.Table, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    result: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """What ``search`` finds for every block of queries in every task's part of ``table``.

    ``queries`` has columns ``vec_id`` and ``vector``.  Results of several
    blocks are kept on shared storage.
    """
    size = queries.agg(F.sum(F.size("vector") * 8 + 64)).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))

    def one(part: DataFrame) -> DataFrame:
        block = part.toArrow()
        return table.mapInArrow(lambda batches: search(block, batches), result)

    if blocks == 1:
        return one(queries)
    work = Workspace(queries.sparkSession, "vector-search")
    slot = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    return work.keep_all(one(queries.where(slot == block)) for block in range(blocks))
