"""Remove passages that an earlier document already has, with sharded phrase automata.

A window of consecutive words is removed from every document but the first
that has it.  Documents are dealt into groups of bounded size, and only short
fingerprints travel between them:

1. Every window is represented by the smallest hash among its short phrases.
   Equal windows have equal representatives, and few windows differ in theirs,
   so each group reports a fifth as many phrases as it has words.
2. Windows whose phrase also occurs in another document may recur.  Each
   group reports those once, which confirms recurring passages and their first
   document.
3. Each group joins its recurring windows into passages, compiles those into
   an Aho-Corasick automaton over words, and streams its documents through it
   to locate every occurrence.

A passage in very many documents is one row a group, not one a document.
"""

from __future__ import annotations

import math

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parley.llm.words import SPACED, Words, find_words, sequence_fingerprints, starts_within_text

WINDOW_WORDS = 13
PHRASE_WORDS = 5
#: Bytes of text in a group of documents, on average.
GROUP_BYTES = 2 << 20

CLEANED = "doc_id long, n_words long, n_removed long, kept string"


class _Windows:
    """The windows of a group's documents: start, text, hash and representative phrase."""

    def __init__(self, words: Words, size: int):
        prints = words.fingerprints()
        phrase = min(PHRASE_WORDS, size)
        hashes, phrases = sequence_fingerprints(prints, size), sequence_fingerprints(prints, phrase)
        least = phrases[: len(hashes)].copy()
        for k in range(1, size - phrase + 1):
            np.minimum(least, phrases[k : k + len(hashes)], out=least)
        self.start = np.flatnonzero(starts_within_text(words.first, size, len(hashes)))
        self.hash = hashes[self.start]
        self.phrase = (least[self.start] >> np.uint64(16)).view(np.int64)
        self.text = words.text_of_word()[self.start]


def _documents(group: pa.Table) -> tuple[pa.Table, Words, np.ndarray]:
    """A group's documents in order of their ids, their words and ids; no id comes last."""
    group = group.sort_by([("doc_id", "ascending")]).combine_chunks()
    text = group.column("text").combine_chunks() if len(group) else pa.array([], pa.string())
    ids = group.column("doc_id").fill_null(np.iinfo(np.int64).max).to_numpy()
    return group, find_words(text, SPACED), ids


def _once(values: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct values with their smallest and largest owner."""
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else order
    if not len(first):
        return values, owner, owner
    return values[first], np.minimum.reduceat(owner, first), np.maximum.reduceat(owner, first)


def remove_repeats(docs: DataFrame, window_words: int = WINDOW_WORDS, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Documents without passages that start in a document with a smaller id.

    Returns doc_id, n_words, n_removed and ``kept``, the words that stay, joined
    by one space.  Words stand between ASCII white space, as written.  A word
    goes if any window of ``window_words`` words that covers it also occurs in a
    document with a smaller id; windows are judged on the input.  Null and
    empty texts have no words.  Rows that repeat an id don't count as earlier
    than each other; a document without an id is later than all others.  Very
    long texts count in full, an empty table gives no rows, and other columns are
    ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(1, math.ceil(size / group_bytes))
    texts = texts.withColumn("group", F.pmod(F.xxhash64("doc_id"), F.lit(groups)).cast("int"))

    def phrases(group: pa.Table) -> pa.Table:
        _, words, ids = _documents(group)
        windows = _Windows(words, window_words)
        values, low, high = _once(windows.phrase, ids[windows.text])
        number = group.column("group")[0].as_py()
        return pa.table({"group": pa.array([number] * len(values), pa.int32()), "phrase": values, "several": low != high})

    same = Window.partitionBy("phrase")
    found = texts.groupBy("group").applyInArrow(phrases, "group int, phrase long, several boolean")
    shared = found.withColumn("shared", (F.count("*").over(same) > 1) | F.max("several").over(same))
    shared = shared.where("shared").select("group", "phrase")

    def candidates(group: pa.Table, shared: pa.Table) -> pa.Table:
        _, words, ids = _documents(group)
        windows = _Windows(words, window_words)
        may = np.isin(windows.phrase, shared.column("phrase").to_numpy())
        values, low, high = _once(windows.hash[may], ids[windows.text[may]])
        number = (group if len(group) else shared).column("group")[0].as_py()
        return pa.table({"group": pa.array([number] * len(values), pa.int32()), "window": values.view(np.int64), "low": low, "high": high})

    reported = (
        texts.groupBy("group").cogroup(shared.groupBy("group")).applyInArrow(candidates, "group int, window long, low long, high long")
    )
    first = F.min("low").over(Window.partitionBy("window"))
    passages = reported.withColumn("first", first).where("first < high").select("group", "window", "first")

    def clean(group: pa.Table, passages: pa.Table) -> pa.Table:
        group, words, ids = _documents(group)
        gone = _locate(words, ids, _Windows(words, window_words), passages, window_words)
        kept = [
            b" ".join(words.data[words.starts[w] : words.ends[w]].tobytes() for w in (np.flatnonzero(~gone[a:b]) + a).tolist())
            for a, b in zip(words.first.tolist(), words.first[1:].tolist(), strict=False)
        ]
        removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first])
        return pa.table({"doc_id": group.column("doc_id"), "n_words": words.counts, "n_removed": removed, "kept": pa.array(kept, pa.binary()).cast(pa.string())})

    return texts.groupBy("group").cogroup(passages.groupBy("group")).applyInArrow(clean, CLEANED)


def _locate(words: Words, ids: np.ndarray, windows: _Windows, passages: pa.Table, size: int) -> np.ndarray:
    """Which words lie in a passage that earlier documents have.

    A passage is a longest run of recurring windows in some document, kept
    with the latest first document of its windows.  Documents after that one
    lose every occurrence; a document's own runs are all among the passages.
    """
    gone = np.zeros(len(words), dtype=bool)
    if not len(passages):
        return gone
    order = np.argsort(passages.column("window").to_numpy().view(np.uint64))
    known = passages.column("window").to_numpy().view(np.uint64)[order]
    at = np.minimum(np.searchsorted(known, windows.hash), len(known) - 1)
    first = passages.column("first").to_numpy()[order][at]
    repeats = np.flatnonzero((known[at] == windows.hash) & (first < ids[windows.text]))
    if not len(repeats):
        return gone
    start, text = windows.start[repeats], windows.text[repeats]
    run = np.flatnonzero(np.concatenate([[True], (np.diff(start) > 1) | (np.diff(text) > 0)]))
    latest = np.maximum.reduceat(first[repeats], run)
    stops = start[np.append(run[1:], len(start)) - 1] + size
    _, letters = np.unique(words.fingerprints(), return_inverse=True)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for a, b, newest in zip(start[run].tolist(), stops.tolist(), latest.tolist(), strict=True):
        automaton.add_word(tuple(letters[a:b].tolist()), (b - a, newest))
    automaton.make_automaton()
    for doc, a, b in zip(ids.tolist(), words.first.tolist(), words.first[1:].tolist(), strict=False):
        edges = np.zeros(b - a + 1, dtype=np.int32)
        for end, (length, newest) in automaton.iter(tuple(letters[a:b].tolist())):
            if newest < doc:
                edges[end - length + 1] += 1
                edges[end + 1] -= 1
        gone[a:b] = np.cumsum(edges[:-1]) > 0
    return gone
