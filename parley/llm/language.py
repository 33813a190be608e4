"""Language identification: averaged hashed subword embeddings and a linear softmax.

A text is the mean of the embeddings of its 2-, 3- and 4-byte pieces, hashed
into a fixed number of buckets; a linear layer and a softmax turn that mean
into language probabilities.  Training is stochastic gradient descent in
numpy over a bounded sample of labelled documents.  A temperature fitted on
documents kept out of training calibrates the probabilities, so "reject below
one half" means "more likely wrong than right".
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parley.llm.batches import add_columns
from parley.llm.words import find_bounds

UNKNOWN = "und"
BUCKETS = 1 << 15
SIZES = (2, 3, 4)
DIMENSIONS = 16
EPOCHS = 4
RATE = 0.5
#: Labelled documents a language that training reads at most.
SAMPLE_PER_LANGUAGE = 600
#: Documents whose best language has a lower probability are rejected.
REJECT_BELOW = 0.5

_SPACE = 0x20
_FOLD = np.full(256, _SPACE, dtype=np.uint8)
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


@dataclass(frozen=True)
class LanguageModel:
    """``weights[bucket]`` holds a piece's vote for each language."""

    languages: tuple[str, ...]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float


def _letters(data: np.ndarray) -> np.ndarray:
    """Lower-case letters (ASCII and Latin-1) and other non-ASCII bytes; all else is space."""
    out = _FOLD[data]
    capital = (out[:-1] == 0xC3) & (out[1:] >= 0x80) & (out[1:] <= 0x9E) & (out[1:] != 0x97)
    out[1:][capital] += 0x20
    return out


def _pieces(letters: np.ndarray, size: int) -> np.ndarray:
    """Bucket of the piece of ``size`` bytes that starts at each byte; bucket 0 for blanks."""
    n = len(letters) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.int32)
    key = np.full(n, size, dtype=np.uint32)
    for k in range(size):
        key *= np.uint32(0x01000193)
        key ^= letters[k : k + n]
    key *= np.uint32(0x9E3779B1)
    key >>= np.uint32(32 - 15)
    blank = (letters[:n] == _SPACE) & (letters[1 : n + 1] == _SPACE)
    key[blank] = 0
    return key.view(np.int32)


def _features(text: str) -> tuple[np.ndarray, np.ndarray]:
    letters = _letters(np.frombuffer(f" {text} ".encode(), dtype=np.uint8))
    found = np.concatenate([_pieces(letters, s) for s in SIZES])
    buckets, counts = np.unique(found[found > 0], return_counts=True)
    return buckets, (counts / max(counts.sum(), 1)).astype(np.float32)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


def fit(texts: list[str], labels: list[str], seed: int = 7) -> LanguageModel:
    """Train on labelled texts.  Every text counts twice: whole, and as one short passage of it."""
    languages = tuple(sorted(set(labels)))
    rng = np.random.default_rng(seed)
    rows = []
    for text, label in zip(texts, labels, strict=True):
        words = text.split()
        at, length = int(rng.integers(0, len(words) + 1)), int(rng.integers(1, 40))
        for sample in (text, " ".join(words[at : at + length])):
            buckets, shares = _features(sample)
            if len(buckets):
                rows.append((buckets, shares, languages.index(label)))
    order = rng.permutation(len(rows))
    kept_out, train = order[: len(rows) // 8], order[len(rows) // 8 :]
    embedding = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    output = np.zeros((DIMENSIONS, len(languages)), dtype=np.float32)
    bias = np.zeros(len(languages), dtype=np.float32)
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        for i in rng.permutation(train):
            buckets, shares, label = rows[i]
            hidden = shares @ embedding[buckets]
            error = _softmax(hidden @ output + bias)
            error[label] -= 1
            back = output @ error
            output -= rate * np.outer(hidden, error)
            bias -= 0.1 * rate * error
            embedding[buckets] -= (10 * rate) * shares[:, None] * back
    weights = np.asfortranarray(embedding @ output)
    weights[0] = 0
    checks = [(rows[i][1] @ weights[rows[i][0]] + bias, rows[i][2]) for i in kept_out]
    return LanguageModel(languages, weights, bias, _temperature(checks))


def _temperature(checks: list[tuple[np.ndarray, int]]) -> float:
    """The temperature under which texts kept out of training are most likely."""
    if not checks:
        return 1.0
    scores, labels = np.array([c[0] for c in checks]), np.array([c[1] for c in checks])
    loss = lambda t: -np.log(_softmax(scores / t)[np.arange(len(labels)), labels] + 1e-9).mean()
    return float(min(np.geomspace(0.2, 8, 40), key=loss))


def labelled_sample(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> DataFrame:
    """At most ``per_language`` documents of each language (doc_id, text, lang), the same on every run.

    Documents are picked by id and language alone; texts are read only for
    those picked.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & F.col("doc_id").isNotNull())
    draws = usable.select("doc_id", "lang", (F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / (1 << 40)).alias("draw"))
    # The picked rows are those with the smallest draws, so most others need not be ranked.
    sizes = draws.groupBy("lang").agg(F.count("*").alias("docs"))
    low = draws.join(sizes, "lang").where(F.col("draw") * F.col("docs") < 2 * per_language + 100)
    rank = Window.partitionBy("lang").orderBy("draw", "doc_id")
    ids = low.withColumn("rank", F.row_number().over(rank))
    ids = ids.where(F.col("rank") <= per_language).select("doc_id").distinct()
    return usable.select("doc_id", "text", "lang").join(ids, "doc_id", "left_semi")


def train(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit a model on a bounded sample of the labelled documents (columns doc_id, text, lang).

    Rows without id, text or language teach nothing; without any labelled
    row the model knows no language and answers ``und``.
    """
    rows = labelled_sample(labelled, per_language).toArrow().sort_by([("doc_id", "ascending"), ("lang", "ascending")])
    return fit(rows.column("text").to_pylist(), rows.column("lang").to_pylist())


def predict(texts: pa.Array, model: LanguageModel) -> tuple[list[str], np.ndarray]:
    """Language and probability of every whole text; ``und`` and 0 without any letter."""
    data, bounds = find_bounds(texts)
    names, scores = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
    filled = np.flatnonzero(np.diff(bounds))
    if not len(filled) or not model.languages:
        return names.tolist(), scores
    letters = _letters(np.append(data, np.uint8(_SPACE)))
    starts = bounds[:-1][filled]
    total = np.zeros((len(filled), len(model.languages)))
    count = np.zeros(len(filled))
    for size in SIZES:
        found = _pieces(letters, size)
        for back in range(1, size):  # pieces must not reach into the next text
            at = bounds[1:] - back
            found[at[(at >= 0) & (at < len(found))]] = 0
        found = np.append(found, np.zeros(max(0, len(data) - len(found)), dtype=found.dtype))[: len(data)]
        for k, weights in enumerate(model.weights.T):
            total[:, k] += np.add.reduceat(weights[found], starts)
        count += np.add.reduceat(found > 0, starts, dtype=np.int32)
    chance = _softmax((total / np.maximum(count, 1)[:, None] + model.bias) / model.temperature)
    spelt = np.add.reduceat((letters[:-1] > _SPACE) & (letters[:-1] < 0x80), starts, dtype=np.int32) > 0
    for i in np.flatnonzero(~spelt):  # no ASCII letter: look at the characters themselves
        spelt[i] = any(c.isalpha() for c in texts[int(filled[i])].as_py())
    best = chance.argmax(axis=1)
    names[filled[spelt]] = np.array(model.languages, dtype=object)[best[spelt]]
    scores[filled[spelt]] = chance[np.arange(len(best)), best][spelt]
    return names.tolist(), scores


def identify(docs: DataFrame, model: LanguageModel, reject_below: float = REJECT_BELOW) -> DataFrame:
    """Add lang_pred, score (0 to 1) and rejected to every document, from its whole ``text`` alone.

    A text that is null or has no letter gets ``und``, score 0 and is
    rejected.  Other columns pass through; those named like a new one are
    replaced.
    """

    def compute(batch: pa.RecordBatch) -> dict[str, object]:
        names, scores = predict(batch.column("text"), model)
        return {"lang_pred": names, "score": scores, "rejected": scores < reject_below}

    return add_columns(docs, "lang_pred string, score double, rejected boolean", compute)
