"""Find benchmark passages in documents with a prefix-filtered set join.

Every benchmark item is cut into windows of consecutive words (an item with
fewer words is one window).  A window is a set of short word shingles, and a
document that holds the window must hold all of them, so it is enough to join
on one: the necessary prefix is the window's rarest shingle, counted over all
documents.  A shared prefix shingle says where the window would have to begin;
candidates that would reach beyond the text are dropped by that bound, and the
rest are verified on the whole window.

Documents are only scanned, never shuffled.  The benchmark side is sent to
the tasks in blocks of bounded size, one pass over the documents a block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.llm.batches import add_columns
from parley.llm.words import ALPHANUMERIC_LOWER, Words, chunks, find_words, mix, sequence_fingerprints, starts_within_text

WINDOW_WORDS = 13
SHINGLE_WORDS = 3
#: Benchmark text that is searched for in one pass; bounds what a task holds of it.
BLOCK_BYTES = 4 << 20
#: A document counts as contaminated when matches cover at least this part of its words.
CONTAMINATED_PERCENT = 5

OVERLAP = "n_words long, overlap_spans array<struct<start:long,stop:long>>, overlap_items array<string>"


class Lookup:
    """Positions of 64-bit values in a sorted array, behind a small table that rejects most misses."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.mask = np.uint64((1 << max(16, (16 * len(values)).bit_length())) - 1)
        self.maybe = np.zeros(int(self.mask) + 1, dtype=bool)
        self.maybe[values & self.mask] = True

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """Indexes of the wanted values that are in the array."""
        at = np.flatnonzero(self.maybe[wanted & self.mask])
        if not len(at) or not len(self.values):
            return at[:0]
        place = np.searchsorted(self.values, wanted[at])
        return at[self.values[np.minimum(place, len(self.values) - 1)] == wanted[at]]


def _window_rows(items: DataFrame, window_words: int) -> DataFrame:
    """A row for every shingle of every window of every item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                ids, words = part.column("item_id"), find_words(part.column("text"), ALPHANUMERIC_LOWER)
                prints = words.fingerprints()
                for i, (a, b) in enumerate(zip(words.first, words.first[1:], strict=False)):
                    size = min(window_words, int(b - a))
                    if not size or not ids[i].is_valid:
                        continue
                    short = min(SHINGLE_WORDS, size)
                    windows = sequence_fingerprints(prints[a:b], size)
                    each = size - short + 1
                    offsets = np.tile(np.arange(each), len(windows))
                    shingles = sequence_fingerprints(prints[a:b], short)[np.repeat(np.arange(len(windows)), each) + offsets]
                    n = len(offsets)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([ids[i].as_py()] * n, pa.string()),
                            pa.array(np.repeat(windows, each).view(np.int64)),
                            pa.array(np.full(n, size, dtype=np.int32)),
                            pa.array(offsets.astype(np.int32)),
                            pa.array(shingles.view(np.int64)),
                        ],
                        names=["item_id", "window", "size", "offset", "shingle"],
                    )

    named = items.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    return named.mapInArrow(run, "item_id string, window long, size int, offset int, shingle long")


def _document_counts(docs: DataFrame, shingles: np.ndarray, sizes: list[int]) -> DataFrame:
    """In how many documents each of the given shingles occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup, seen = Lookup(shingles), np.zeros(len(shingles), dtype=np.int64)
        for batch in batches:
            for part in chunks(batch, "text"):
                words = find_words(part.column("text"), ALPHANUMERIC_LOWER)
                prints, text = words.fingerprints(), words.text_of_word()
                for size in sizes:
                    found = sequence_fingerprints(prints, size)
                    at = lookup.find(found)
                    at = at[text[at] == text[at + size - 1]]
                    pairs = np.unique(np.stack([text[at], np.searchsorted(shingles, found[at])]), axis=1)
                    np.add.at(seen, pairs[1], 1)
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(shingles[used].view(np.int64)), pa.array(seen[used])], names=["shingle", "docs"])

    counted = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(run, "shingle long, docs long")
    return counted.groupBy("shingle").agg(F.sum("docs").alias("docs"))


@dataclass(frozen=True)
class WindowIndex:
    """One block of benchmark windows, sorted by their prefix shingle."""

    shingle: np.ndarray
    offset: np.ndarray
    size: np.ndarray
    window: np.ndarray
    items: list[list[str]]

    def hits(self, words: Words, lookup: Lookup) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence of a window: the word where it starts, and the window's row."""
        prints, text = words.fingerprints(), words.text_of_word()
        starts, rows = [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.int64)]
        for short in np.unique(np.minimum(self.size, SHINGLE_WORDS)):
            found = sequence_fingerprints(prints, int(short))
            at = lookup.find(found)
            low = np.searchsorted(self.shingle, found[at], "left")
            many = np.searchsorted(self.shingle, found[at], "right") - low
            row = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
            start = np.repeat(at, many) - self.offset[row]
            stop = start + self.size[row]
            fits = (np.minimum(self.size[row], SHINGLE_WORDS) == short) & (start >= 0) & (stop <= len(prints))
            start, row = start[fits], row[fits]
            fits = text[start] == text[start + self.size[row] - 1]
            start, row = start[fits], row[fits]
            for size in np.unique(self.size[row]):
                own = self.size[row] == size
                runs = np.full(own.sum(), size, dtype=np.uint64)
                for k in range(size):
                    runs = runs * np.uint64(0xD6E8FEB86659FD93) + prints[start[own] + k]
                same = mix(runs) == self.window[row[own]]
                starts.append(start[own][same])
                rows.append(row[own][same])
        return np.concatenate(starts), np.concatenate(rows)


def _index(windows: DataFrame, docs: DataFrame) -> WindowIndex:
    """Choose every window's rarest shingle and bring the block to the driver."""
    distinct = windows.groupBy("shingle").agg(F.min(F.least("size", F.lit(SHINGLE_WORDS))).alias("words")).toArrow()
    shingles = np.sort(distinct.column("shingle").to_numpy().view(np.uint64))
    counts = _document_counts(docs, shingles, sorted(set(distinct.column("words").to_pylist())))
    rare = F.min(F.struct(F.coalesce("docs", F.lit(0)).alias("docs"), "offset", "shingle")).alias("rare")
    chosen = (
        windows.join(counts, "shingle", "left")
        .groupBy("window", "size")
        .agg(rare, F.array_sort(F.collect_set("item_id")).alias("items"))
        .select("window", "size", "rare.offset", "rare.shingle", "items")
        .toArrow()
    )
    column = {name: chosen.column(name).to_numpy() for name in ("window", "size", "offset", "shingle")}
    order = np.argsort(column["shingle"].view(np.uint64), kind="stable")
    return WindowIndex(
        column["shingle"].view(np.uint64)[order],
        column["offset"][order].astype(np.int64),
        column["size"][order].astype(np.int64),
        column["window"].view(np.uint64)[order],
        chosen.column("items").take(pa.array(order)).to_pylist(),
    )


def _spans(covered: np.ndarray, first: np.ndarray) -> pa.Array:
    """Runs of covered words as spans counted from each text's first word."""
    if not len(covered):
        return pa.array([[]] * (len(first) - 1), pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))
    opens, closes = covered.copy(), covered.copy()
    opens[1:] &= ~covered[:-1]
    closes[:-1] &= ~covered[1:]
    edges = first[1:-1]
    edges = edges[(edges > 0) & (edges < len(covered))]
    opens[edges] = covered[edges]
    closes[edges - 1] = covered[edges - 1]
    start, stop = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    text = np.searchsorted(first, start, "right") - 1
    values = pa.StructArray.from_arrays([pa.array(start - first[text]), pa.array(stop - first[text])], names=["start", "stop"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(start, first).astype(np.int32)), values)


def _search(docs: DataFrame, index: WindowIndex, more: bool) -> DataFrame:
    """Add a block's matches; ``more`` keeps those that earlier blocks found."""
    tables: list[Lookup] = []

    def compute(batch: pa.RecordBatch) -> dict[str, object]:
        if not tables:
            tables.append(Lookup(index.shingle))
        words = find_words(batch.column("text"), ALPHANUMERIC_LOWER)
        start, row = index.hits(words, tables[0])
        edges = np.zeros(len(words) + 1, dtype=np.int32)
        np.add.at(edges, start, 1)
        np.add.at(edges, start + index.size[row], -1)
        text = np.searchsorted(words.first, start, "right") - 1
        names: dict[int, set[str]] = {}
        for i, k in np.unique(np.stack([text, row]), axis=1).T.tolist():
            names.setdefault(i, set()).update(index.items[k])
        if more:
            for i, (spans, items) in enumerate(zip(batch.column("overlap_spans").to_pylist(), batch.column("overlap_items").to_pylist(), strict=True)):
                if items:
                    names.setdefault(i, set()).update(items)
                for span in spans:
                    edges[words.first[i] + span["start"]] += 1
                    edges[words.first[i] + span["stop"]] -= 1
        return {
            "n_words": words.counts,
            "overlap_spans": _spans(np.cumsum(edges[:-1]) > 0, words.first),
            "overlap_items": [sorted(names.get(i, ())) for i in range(len(batch))],
        }

    return add_columns(docs, OVERLAP, compute)


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Add to every document the words it shares with benchmark items, and those items.

    ``n_words`` counts the text's words (letters, digits and non-ASCII
    characters, A-Z in lower case), ``overlap_spans`` are the runs of words
    inside an occurrence of a window, ``overlap_items`` the sorted ids of the
    items with an occurring window.  A null or empty text has no words.
    Items without an id or without words take no part; repeated items count
    once.  Very long texts are searched in full, and repeated documents each get
    a row.  Without documents there are no rows, without items no overlaps.
    Other columns pass through; those named like a new one are replaced.
    """
    size = benchmark.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    windows, found = _window_rows(benchmark, window_words), docs
    for block in range(blocks):
        part = windows.where(F.pmod("window", F.lit(blocks)) == block) if blocks > 1 else windows
        found = _search(found, _index(part, docs), more=block > 0)
    return found


def hit_words() -> F.Column:
    """Number of words inside overlap spans."""
    return F.aggregate("overlap_spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])


def is_contaminated(percent: int = CONTAMINATED_PERCENT) -> F.Column:
    """Whether benchmark matches cover at least ``percent`` of the document's words."""
    return (hit_words() > 0) & (hit_words() * 100 >= F.col("n_words") * percent)
