"""Collocations: phrases whose words occur together more often than apart.

Phrases are counted in a weighted de Bruijn graph.  Its nodes are runs of three
words and its edges runs of four, the longest phrases; an edge joins the two
nodes that overlap in it.  Only edges are counted in the texts.  A shorter
phrase is followed by some word or ends its piece, so its count is what flows
out of it plus the pieces that end with it.

Passes before that find phrases of up to three words that are too rare to be
part of any result.  Edges are cut short where such a phrase would begin, which
leaves all results as they are and keeps the graph small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parley.llm import words as w
from parley.llm.storage import Workspace

#: Words in the longest phrases.
LONGEST = 4
#: Buckets that shorter phrases are counted in, a power of 2.  Phrases that share one are only taken for more frequent
#: than they are; with far more text than ten words a bucket, few are left out and the graph grows.
BUCKETS = 1 << 29
#: Phrases that a task counts before it passes them on.
HELD = 1 << 21
#: Bits of a phrase's first place that number the word; the others come from the document.
WORD_BITS = 25
#: Language of documents without one.
UNKNOWN = "und"
_END_OF_PIECE = np.zeros(256, dtype=np.int64)
_END_OF_PIECE[[*b".,;:!?", *range(0x0A, 0x0E)]] = 1
_WORDS = w._rule([0x20, 0x09, *np.flatnonzero(_END_OF_PIECE).tolist()], lower=True)
GRAMS = "lang string, phrase string, size int, n long, place long"


def _phrases(part: pa.RecordBatch, filters: list[np.ndarray], longest: int) -> tuple[w.Words, list[np.ndarray], list[np.ndarray]]:
    """Words; and by length, the key of the phrase that begins at each word and whether it may be frequent.

    A phrase lies within one piece, and all phrases in it may be frequent.
    ``filters`` holds a bit for every bucket of keys, by length of phrase.
    """
    words = w.find_words(part.column("text"), _WORDS)
    marks = np.concatenate([[0], np.cumsum(_END_OF_PIECE[words.data])])
    text = words.text_of_word()
    joined = np.append((text[1:] == text[:-1]) & (marks[words.starts[1:]] == marks[words.ends[:-1]]), False)[: len(words)]
    langs = part.column("lang").dictionary_encode()
    named = w.find_words(langs.dictionary.cast(pa.string()), w.WordRule(w._KEEP, np.ones(256, dtype=bool)))
    salts = np.zeros(len(langs.dictionary), dtype=np.uint64)
    salts[named.text_of_word()] = w.mix(named.fingerprints())  # not the fingerprint itself, which a word of that name has
    prints = words.fingerprints()
    keys, may = [w.mix(prints + salts[langs.indices.to_numpy()][text])], [np.ones(len(words), dtype=bool)]
    ahead = lambda x, by: np.append(x[by:], np.zeros(min(by, len(x)), x.dtype))
    for size in range(1, longest + 1):
        if size > 1:
            keys.append(w.mix(keys[-1] * np.uint64(w._STEP) + ahead(prints, size - 1)))
            may.append(may[-1] & ahead(may[-1], 1) & joined)
        if size <= len(filters):
            bits = filters[size - 1]
            bucket = keys[-1] & np.uint64(64 * len(bits) - 1)
            may[-1] &= (bits[bucket >> np.uint64(6)] >> (bucket & np.uint64(63))) & np.uint64(1) == 1
    return words, keys, may


def frequent_phrases(docs: DataFrame, filters: list[np.ndarray], sizes: range, least: int, buckets: int, work: Workspace) -> np.ndarray:
    """One bit for each bucket: whether its phrases of these lengths occur ``least`` times together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def counted() -> pa.RecordBatch:
            bucket, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(bucket), pa.array(n.astype(np.int32))], names=["bucket", "n"])

        for batch in batches:
            for part in w.chunks(batch, "text"):
                _, keys, may = _phrases(part, filters, sizes[-1])
                for k in sizes:
                    held.append((keys[k - 1][may[k - 1]] & np.uint64(buckets - 1)).astype(np.int32))
                    size += len(held[-1])
                if size >= HELD:
                    yield counted()
                    held, size = [], 0
        if held:
            yield counted()

    found = work.keep(docs.mapInArrow(run, "bucket int, n int").groupBy("bucket").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("bucket"))
    # As many bits as keep wrong hits to a few in a hundred; 64 of them are a row, so the driver receives a bounded table.
    size = min(buckets, max(64, 1 << (32 * found.count()).bit_length()))
    bit = F.col("bucket").bitwiseAND(size - 1)
    rows = found.groupBy(F.shiftright(bit, 6).alias("slot")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(63))).alias("bits")).toArrow()
    out = np.zeros(size // 64, dtype=np.int64)
    out[rows.column("slot").to_numpy()] = rows.column("bits").to_numpy()
    return out.view(np.uint64)


def count_edges(docs: DataFrame, least: int, work: Workspace, buckets: int = BUCKETS) -> DataFrame:
    """(lang, phrase, size, n, place): for every word, the phrase of up to four words that begins there.

    Phrases of fewer words end with their piece, or before a phrase that occurs
    fewer than ``least`` times.  Words that rare are counted together as an
    empty phrase.  ``place`` tells the document and word of one occurrence, the
    first one in an order that all phrases share.
    """
    short = frequent_phrases(docs, [], range(1, 3), least, buckets, work)
    filters = [short, short, frequent_phrases(docs, [short, short], range(3, 4), least, buckets, work)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in w.chunks(batch, "text"):
                words, keys, may = _phrases(part, filters, LONGEST)
                size, text = sum(m.astype(np.int32) for m in may), words.text_of_word()
                langs = part.column("lang").dictionary_encode()
                spoken = langs.indices.to_numpy()[text]
                key = np.choose(size, [spoken.astype(np.uint64), *keys])
                doc = w.mix(pc.fill_null(part.column("doc_id"), 0).to_numpy().view(np.uint64)) >> np.uint64(WORD_BITS + 1)
                place = (doc[text] << np.uint64(WORD_BITS)).view(np.int64) + np.minimum(np.arange(len(words)) - words.first[text], (1 << WORD_BITS) - 1)
                order = np.lexsort((place, key))
                first = np.flatnonzero(np.append(True, key[order][1:] != key[order][:-1]))[: len(words)]
                n, at = np.diff(np.append(first, len(words))), order[first]
                # Words as an Arrow array over the folded bytes, and phrases joined from it.
                used = np.unique(np.concatenate([at[size[at] > k] + k for k in range(LONGEST)]))
                known = pa.array([words.data[a:b].tobytes().decode() for a, b in zip(words.starts[used], words.ends[used], strict=True)], pa.string())
                columns = [known.take(pa.array(np.searchsorted(used, at + k), mask=size[at] <= k)) for k in range(LONGEST)]
                phrase = pc.binary_join_element_wise(columns[0].fill_null(""), *columns[1:], " ", null_handling="skip")
                lang = langs.dictionary.take(pa.array(spoken[at]))
                yield pa.RecordBatch.from_arrays([lang, phrase, pa.array(size[at]), pa.array(n), pa.array(place[at])], names=["lang", "phrase", "size", "n", "place"])

    return docs.mapInArrow(run, GRAMS).groupBy("lang", "phrase").agg(F.max("size").alias("size"), F.sum("n").alias("n"), F.min("place").alias("place"))


def _head(phrase: Column | str, size: Column | int) -> Column:
    return F.call_function("substring_index", F.col(phrase) if isinstance(phrase, str) else phrase, F.lit(" "), F.lit(size) if isinstance(size, int) else size)


def _tail(phrase: str, size: int | Column) -> Column:
    return _head(phrase, -size)


def shorter_counts(edges: DataFrame, work: Workspace) -> list[DataFrame]:
    """Counts of phrases with four to one words: what flows out of a phrase, and the pieces that end with it."""
    columns = ["lang", "phrase", "n"]
    levels = [edges.where(F.col("size") == LONGEST).select(*columns)]
    for size in range(LONGEST - 1, 0, -1):
        flow = levels[-1].select("lang", _head("phrase", size).alias("phrase"), "n")
        ends = edges.where(F.col("size") == size).select(*columns)
        levels.append(work.keep(flow.unionAll(ends).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))))
    return levels


def compact_paths(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Edges in unary paths: ``path`` numbers the paths of a document, ``inner`` tells that an edge goes on from the one before.

    A node with one way in and one way out, which no piece begins or ends with,
    has the count of both.  Its two edges then always follow each other, also
    where they occur first, so paths are found by first place and in one step.
    """
    nodes = nodes.select("lang", F.col("phrase").alias("node"), F.col("n").alias("flow"))
    found = edges.withColumn("node", _head("phrase", LONGEST - 1)).join(nodes, ["lang", "node"])
    order = Window.partitionBy("lang", F.shiftright("place", WORD_BITS)).orderBy("place")
    before = F.lag(F.struct("phrase", "n", (F.col("place") + 1).alias("next"), _tail("phrase", LONGEST - 1).alias("node"))).over(order)
    found = found.withColumn("before", before)
    follows = (F.col("before.next") == F.col("place")) & (F.col("before.node") == F.col("node")) & (F.col("before.n") == F.col("n")) & (F.col("flow") == F.col("n"))
    found = found.withColumn("inner", F.coalesce(follows, F.lit(False)))
    return found.withColumn("path", F.count_if(~F.col("inner")).over(order)).drop("before", "flow")


def fixed_passages(paths: DataFrame) -> DataFrame:
    """The words of every unary path as one phrase: lang, phrase, n."""
    last = F.array_sort(F.collect_list(F.struct("place", _tail("phrase", 1).alias("last"))))
    found = paths.groupBy("lang", F.shiftright("place", WORD_BITS).alias("doc"), "path").agg(F.min_by("phrase", "place").alias("first"), last.alias("last"), F.first("n").alias("n"))
    more = F.transform(F.slice("last", 2, F.greatest(F.size("last") - 1, F.lit(0))), lambda x: x["last"])
    return found.select("lang", F.concat_ws(" ", "first", more).alias("phrase"), "n")


def _counted_texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"))


def find_collocations(docs: DataFrame, least: int = 30, scale: int = 2_000_000, inside_percent: int = 80, most: int = 2000, buckets: int = BUCKETS) -> DataFrame:
    """Each language's best phrases of two to four words: lang, rank, phrase, a, l, r, n, score.

    Texts (A-Z in lower case) are cut into pieces at ``.,;:!?`` and line ends,
    and into words at spaces and tabs.  ``a`` counts the phrase, ``l`` and ``r``
    the two parts at the cut where ``score = floor(scale * a / (l + r))`` is
    lowest (ties: the first cut), ``n`` all words of the language.  Phrases that
    occur fewer than ``least`` times have no row, nor do those that lie within a
    longer phrase with ``inside_percent`` of their count.  The first ``most``
    stay, by score, count and phrase (in byte order).

    Null texts are empty, a null language is "und", and very long texts count
    in full.  Repeated rows each count.  Without words there are no rows; other
    columns of ``docs`` are ignored.
    """
    work, docs = Workspace(docs.sparkSession, "phrases"), _counted_texts(docs)
    edges = work.keep(count_edges(docs, least, work, buckets))
    counts = shorter_counts(edges, work)
    often = F.col("n") >= least
    paths = work.keep(compact_paths(edges.where((F.col("size") == LONGEST) & often), counts[1].where(often)))
    known = work.keep(counts[0].unionAll(counts[1]).unionAll(counts[2]).unionAll(counts[3]).where(often).withColumn("size", F.size(F.split("phrase", " "))))
    # A node inside a path always lies within an edge of the same count, which also stands for it towards shorter phrases.
    inner = paths.where("inner").select("lang", F.col("node").alias("phrase"))
    phrases = known.where("size > 1").join(inner, ["lang", "phrase"], "left_anti").withColumnRenamed("n", "a")

    spans = F.array([F.struct(F.lit(i).alias("i"), F.lit(k).alias("k")) for k in range(2, LONGEST) for i in range(LONGEST - k + 1)])
    within = phrases.where("size > 2").select("lang", "a", "size", F.split("phrase", " ").alias("words"), F.explode(spans).alias("span"))
    within = within.where("span.k < size and span.i + span.k <= size")
    within = within.groupBy("lang", F.array_join(F.expr("slice(words, span.i + 1, span.k)"), " ").alias("phrase")).agg(F.max("a").alias("longer"))
    whole = F.coalesce(F.expr(f"cast(longer as decimal(20,0)) * 100 >= cast(a as decimal(20,0)) * {inside_percent}"), F.lit(False))
    phrases = phrases.join(within, ["lang", "phrase"], "left").where(~whole).drop("longer")

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumns({"left": _head("phrase", F.col("k")), "right": _head("phrase", F.col("k") - F.col("size"))})
    part = lambda side, n: known.select("lang", F.col("phrase").alias(side), F.col("n").alias(n))
    cuts = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
    score = F.expr(f"cast(a as decimal(20,0)) * {scale} div (cast(l as decimal(20,0)) + r)")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    # A language's phrases are ranked in parts first, of which only the best meet in one task.
    part_of = F.pmod(F.xxhash64("phrase"), F.lit(64))
    rank = lambda *keys: F.row_number().over(Window.partitionBy("lang", *keys).orderBy(F.desc("score"), F.desc("a"), "phrase"))
    top = scored.withColumn("rank", rank(part_of)).where(F.col("rank") <= most)
    top = top.withColumn("rank", rank()).where(F.col("rank") <= most)
    total = edges.groupBy("lang").agg(F.sum("n").alias("n"))
    return top.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
