"""Near-duplicate documents by bottom-k sketches and exact Jaccard similarity.

One hash function maps a document's word shingles to numbers, and the k
smallest are its sketch.  Two similar documents share most of their sketch,
so they also share one of each other's rarest sketch values; inverted lists
of those values yield the candidates.  The sketch of a pair's union estimates
the similarity and filters candidates, and full shingle sets confirm links.

Lists are never expanded into all their pairs.  First each member meets only
the list's smallest document, which already joins groups of copies; then only
members that are still in different groups meet.  No link between groups is
lost, and a group of n copies costs about n comparisons.  Before that second
step, documents are left out that share too few shingles with all other groups
together to be linked with any one of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parley.llm.components import smallest_reachable
from parley.llm.storage import Workspace
from parley.llm.words import SPACED_LOWER, chunks, find_words, mix, sequence_fingerprints

SHINGLE_WORDS = 5
#: Smallest share, in percent, of common shingles that links two documents.
LINK_PERCENT = 80
SKETCH = 32
#: Sketch values that linked documents share at least.  At a similarity of 0.8
#: 25.6 of 32 are expected, and fewer than 11 come up less than once in 10 million pairs.
SHARED = 11
#: How far below the link threshold an estimate may be for a pair to be verified, in percent.
SLACK = 35
#: Most documents and bytes of shingle sets that are compared with each other at once.
CELL_DOCUMENTS = 1000
CELL_BYTES = 16 << 20
#: Bytes of shingle sets in a part whose shingles are reported once, on average.
PART_BYTES = 1 << 20


def _sets(batch: pa.RecordBatch, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle fingerprints of every text; a shorter text is one shingle."""
    words = find_words(batch.column("text"), SPACED_LOWER)
    prints = words.fingerprints()
    runs = sequence_fingerprints(prints, size)
    for a, b in zip(words.first.tolist(), words.first[1:].tolist(), strict=False):
        yield np.unique(runs[a : b - size + 1] if b - a >= size else sequence_fingerprints(prints[a:b], b - a))[: b - a]


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """Per document: number of shingles, a 128-bit digest of the set, and its smallest values."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                sets = list(_sets(part, size))
                digests = [
                    [int(np.bitwise_xor.reduce(s)) if len(s) else 0 for s in sets],
                    [int(np.add.reduce(mix(s))) if len(s) else 0 for s in sets],
                ]
                columns = [
                    part.column("doc_id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    *(pa.array(np.array(d, dtype=np.uint64).view(np.int64)) for d in digests),
                    pa.array([s[:SKETCH].view(np.int64) for s in sets], pa.list_(pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "set_a", "set_b", "sketch"])

    wanted = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return wanted.mapInArrow(run, "doc_id long, n_shingles long, set_a long, set_b long, sketch array<long>")


def _lists(distinct: DataFrame) -> DataFrame:
    """(value, doc_id) for the sketch values on which a document can meet a similar one.

    With at least SHARED values in common, the rarest common one is among
    each side's rarest k - SHARED + 1.  Values of a single document are the
    rarest and meet nothing, so they only take up places.
    """
    values = distinct.select("doc_id", F.size("sketch").alias("k"), F.explode("sketch").alias("value"))
    common = values.groupBy("value").agg(F.count("*").alias("docs")).where("docs > 1")
    shared = values.join(common, "value")
    own = Window.partitionBy("doc_id")
    places = F.col("k") - F.floor(F.col("k") * SHARED / SKETCH) + 1 - (F.col("k") - F.count("*").over(own))
    ranked = shared.select("*", F.row_number().over(own.orderBy("docs", "value")).alias("rank"), places.alias("places"))
    return ranked.where("rank <= places").select("value", "doc_id")


def _promising(pairs: DataFrame, distinct: DataFrame, percent: int) -> DataFrame:
    """Pairs whose sizes allow a link and whose union sketch estimates one, with some slack."""
    side = lambda name: distinct.select(F.col("doc_id").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("sketch").alias(f"s_{name}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    both = both.where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
    union = F.slice(F.array_sort(_unsigned(F.array_union("s_a", "s_b"))), 1, SKETCH)
    common = F.array_intersect(union, _unsigned(F.array_intersect("s_a", "s_b")))
    return both.where(100 * F.size(common) >= (percent - SLACK) * F.size(union)).select("a", "b")


def _unsigned(values: F.Column) -> F.Column:
    """Shift 64-bit values so that signed order is the order of the unsigned hashes."""
    return F.transform(values, lambda v: v.bitwiseXOR(F.lit(-(1 << 63))))


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full shingle sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for a, b in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
                x, y = (np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (a, b))
                common = len(np.intersect1d(x, y, assume_unique=True))
                good.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"set_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(run, "a long, b long")


def _full_sets(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """Full shingle sets of the documents with the given ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                packed = pa.array([s.tobytes() for s in _sets(part, size)], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), packed], names=["doc_id", "shingles"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.join(ids, "doc_id", "left_semi").mapInArrow(run, "doc_id long, shingles binary")


def _flat(part: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All shingles of a part's documents, the row of each, and the number of shingles a row."""
    sets = [np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in part.column("shingles")]
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    return np.concatenate([np.empty(0, dtype=np.uint64), *sets]), np.repeat(np.arange(len(sets)), sizes), sizes


def _may_link(members: DataFrame, work: Workspace, percent: int) -> DataFrame:
    """Ids of the members (doc_id, component, shingles) that a member of another group could be linked with.

    Linked sets x and y have at least percent / (100 + percent) of their
    summed sizes in common, and y is no smaller than the smallest set that has
    any one of these shingles.  So x goes if, for every possible size of y, too
    few of its shingles occur in sets of other groups that are this small.  No
    link is lost.  Parts of the members report each shingle once, which keeps
    shingles of very many documents small.
    """
    size = members.agg(F.sum(F.octet_length("shingles"))).first()[0] or 0
    dealt = members.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(size // PART_BYTES + 1)).cast("int"))

    def report(part: pa.Table) -> pa.Table:
        shingles, row, sizes = _flat(part)
        order = np.argsort(shingles, kind="stable")
        shingles, row = shingles[order], row[order]
        first = np.flatnonzero(np.concatenate([[True], shingles[1:] != shingles[:-1]]))
        component = part.column("component").to_numpy()[row]
        return pa.table(
            {
                "part": pa.array([part.column("part")[0].as_py()] * len(first), pa.int32()),
                "shingle": shingles[first].view(np.int64),
                "low": np.minimum.reduceat(component, first),
                "high": np.maximum.reduceat(component, first),
                "least": np.minimum.reduceat(sizes[row], first),
            }
        )

    def judge(part: pa.Table, shared: pa.Table) -> pa.Table:
        shingles, row, sizes = _flat(part)
        shared = shared.sort_by("shingle")
        known, least = shared.column("shingle").to_numpy(), shared.column("least").to_numpy()
        at = np.searchsorted(known, shingles.view(np.int64))
        met = np.append(known, 0)[at] == shingles.view(np.int64)
        met &= at < len(known)
        row, least = row[met], least[at[met]]
        least = np.maximum(least, -(-percent * sizes[row] // 100))
        order = np.lexsort((least, row))
        row, least = row[order], least[order]
        common = np.arange(1, len(row) + 1) - np.searchsorted(row, row)
        enough = (100 + percent) * common >= percent * (sizes[row] + least)
        return pa.table({"doc_id": part.column("doc_id").to_numpy()[np.unique(row[enough])]})

    found = work.keep(dealt.groupBy("part").applyInArrow(report, "part int, shingle long, low long, high long, least long"))
    several = found.groupBy("shingle").agg(F.min("low").alias("low"), F.max("high").alias("high"), F.min("least").alias("least"))
    shared = found.select("part", "shingle").join(several.where("low != high").select("shingle", "least"), "shingle")
    return dealt.groupBy("part").cogroup(shared.groupBy("part")).applyInArrow(judge, "doc_id long")


def _cells(members: DataFrame) -> DataFrame:
    """Deal the members of long lists into blocks, and every pair of blocks into a cell of bounded size."""
    sizes = members.groupBy("value").agg(F.greatest(F.count("*") / CELL_DOCUMENTS, F.sum(F.octet_length("shingles")) / CELL_BYTES).alias("load"))
    blocks = F.ceil(2 * F.col("load")).cast("int")
    dealt = members.join(sizes, "value").withColumn("block", F.pmod(F.xxhash64("doc_id"), blocks).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    return dealt.select(
        "value", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "doc_id", "component", "places", "shingles"
    )


def _links_in_cell(value: int, cell: pa.Table, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between members of different groups that first meet in this list."""
    ids, groups = cell.column("doc_id").to_numpy(), cell.column("component").to_numpy()
    open_pairs = groups[:, None] != groups
    earlier = [np.array(p, dtype=np.int64) for p in cell.column("places").to_pylist()]
    open_pairs &= _common([p[p < value] for p in earlier]) == 0
    use = np.flatnonzero(open_pairs.any(axis=1))
    if not len(use):
        return ids[:0], ids[:0]
    sets = [np.frombuffer(cell.column("shingles")[int(i)].as_buffer(), dtype=np.uint64) for i in use]
    common, size = _common(sets), np.array([len(s) for s in sets])
    alike = (100 * common >= percent * (size[:, None] + size - common)) & open_pairs[np.ix_(use, use)]
    a, b = np.nonzero(np.triu(alike, 1))
    return ids[use[a]], ids[use[b]]


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common values of every two sets, as products of membership columns."""
    values, row = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(values, return_inverse=True, return_counts=True)
    shared = count > 1
    place = np.cumsum(shared) - 1
    row, column = row[shared[column]], place[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((len(sets), len(sets)), dtype=np.int64)
    for start in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        member = np.zeros((len(sets), 4096), dtype=np.float32)
        member[row[a:b], column[a:b] - start] = 1
        total += (member @ member.T).astype(np.int64)
    return total


def _compare_lists(still_open: DataFrame, lists: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between members of one list that are in different groups, without a row for each pair.

    A pair that shares several lists is compared in the one with the smallest
    value.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, cell in _groups(batches, ["value", "low", "high"]):
            a, b = _links_in_cell(key[0], cell, percent)
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])

    places = lists.groupBy("doc_id").agg(F.collect_list("value").alias("places"))
    cells = _cells(still_open.join(places, "doc_id").join(sets, "doc_id"))
    key = ["value", "low", "high"]
    return cells.repartition(*key).sortWithinPartitions(*key).mapInArrow(run, "a long, b long")


def _groups(batches: Iterator[pa.RecordBatch], key: list[str]) -> Iterator[tuple[tuple[int, ...], pa.Table]]:
    """Runs of rows with equal keys in sorted batches."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not len(batch):
            continue
        keys = np.stack([batch.column(k).to_numpy().astype(np.int64) for k in key])
        edges = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), len(batch)]
        for a, b in zip(edges, edges[1:], strict=False):
            this = tuple(keys[:, a].tolist())
            if held and this != last:
                yield last, pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = this
    if held:
        yield last, pa.Table.from_batches(held)


def find_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, link_percent: int = LINK_PERCENT) -> DataFrame:
    """Group of every document: doc_id, n_shingles, component_id, kept.

    Documents are linked if their shingle sets (words between white space,
    A-Z in lower case) have at least ``link_percent`` of their union in
    common.  ``component_id`` is the smallest id reachable over links, and
    ``kept`` marks the document that has it.  Texts that are null or without
    words are linked with nothing.  A document without id is linked with
    nothing either and is kept, with a null component.  Rows that repeat an id
    belong to one group, and each gets a row.  Very long texts count in full, an
    empty table gives no rows, and other columns are ignored.
    """
    work = Workspace(docs.sparkSession, "near-duplicates")
    found = work.keep(sketches(docs, shingle_words))
    named = found.where("doc_id is not null and n_shingles > 0")
    distinct = work.keep(
        named.groupBy("set_a", "set_b", "n_shingles")
        .agg(F.min(F.struct("doc_id", "sketch")).alias("first"))
        .select("set_a", "set_b", "n_shingles", "first.*")
    )
    lists = work.keep(_lists(distinct))
    heads = lists.groupBy("value").agg(F.min("doc_id").alias("head"), F.count("*").alias("members")).where("members > 1")
    lists = work.keep(lists.join(heads.select("value", "head"), "value"))
    sets = work.keep(_full_sets(docs, lists.select("doc_id").distinct(), shingle_words))
    stars = lists.where("doc_id != head").select(F.col("head").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = work.keep(_confirm(_promising(stars, distinct, link_percent), sets, link_percent))
    group = smallest_reachable(links, work)
    placed = lists.join(group.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "value", "doc_id", "head", F.coalesce("component", "doc_id").alias("component")
    )
    torn = placed.groupBy("value").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    still_open = placed.where("doc_id != head").join(torn.select("value"), "value").select("value", "doc_id", "component")
    still_open = work.keep(still_open)
    members = work.keep(still_open.select("doc_id", "component").distinct().join(sets, "doc_id"))
    likely = still_open.join(work.keep(_may_link(members, work, link_percent)), "doc_id", "left_semi")
    more = work.keep(_compare_lists(likely, lists, sets, link_percent).distinct())
    if more.limit(1).count():
        group = smallest_reachable(links.unionAll(more), work)
    groups = distinct.join(group.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "set_a", "set_b", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )
    out = found.drop("sketch").join(groups, ["set_a", "set_b", "n_shingles"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return out.select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), component).alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def drop_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, link_percent: int = LINK_PERCENT) -> DataFrame:
    """The documents without all but one of each group; columns stay as they are."""
    gone = find_groups(docs, shingle_words, link_percent).where(~F.col("kept")).select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
