"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

Texts come as one Arrow string array.  A word is a maximal run of the bytes
that a rule allows; every rule here separates words at ASCII bytes only, so
runs of bytes are runs of whole characters.  Words get 64-bit fingerprints,
and runs of words get fingerprints made from those, so that sets and joins
handle fixed-size integers in place of strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at a time; a longer single text is handled alone.
CHUNK_BYTES = 1 << 18

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_KEEP = np.arange(256, dtype=np.uint8)


@dataclass(frozen=True)
class WordRule:
    """Which bytes belong to words, and how bytes are folded before that."""

    fold: np.ndarray
    inside: np.ndarray


def _rule(separators: list[int], lower: bool) -> WordRule:
    inside = np.ones(256, dtype=bool)
    inside[separators] = False
    return WordRule(_LOWER if lower else _KEEP, inside)


_SPACES = [0x20, *range(0x09, 0x0E)]
#: Runs of anything but ASCII white space, as written.
SPACED = _rule(_SPACES, lower=False)
#: The same with A-Z in lower case.
SPACED_LOWER = _rule(_SPACES, lower=True)
#: Runs of ASCII letters, digits and all non-ASCII characters, A-Z in lower case.
ALPHANUMERIC_LOWER = _rule([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)], lower=True)

_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_BASE = 0x9E3779B97F4A7C15
_STEP = 0xD6E8FEB86659FD93


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (one-to-one)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next call."""
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, CHUNK_BYTES + 1), base, dtype=np.uint64)
        have[0] = 1
        _POWERS[base] = have = np.multiply.accumulate(have)
    return have[:n]


@dataclass
class Words:
    """Words of several texts: byte spans in ``data``, and where each text's words begin."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # first[i]:first[i + 1] are the words of text i

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def fingerprints(self) -> np.ndarray:
        """One 64-bit value a word; equal words have equal values."""
        if not len(self):
            return np.empty(0, dtype=np.uint64)
        n = len(self.data)
        total = np.empty(n + 1, dtype=np.uint64)
        total[0] = 0
        np.cumsum(_BYTE_VALUES[self.data] * _powers(_BASE, n), out=total[1:])
        inverse = pow(_BASE, -1, 1 << 64)
        return mix((total[self.ends] - total[self.starts]) * _powers(inverse, n)[self.starts])

    def bytes_of(self, i: int, j: int) -> bytes:
        """Words i to j - 1, joined by one space."""
        return b" ".join(self.data[a:b].tobytes() for a, b in zip(self.starts[i:j], self.ends[i:j], strict=True))


def sequence_fingerprints(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit value for every run of ``size`` consecutive fingerprints, in order."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.full(n, size, dtype=np.uint64)
    for k in range(size):
        total *= np.uint64(_STEP)
        total += words[k : k + n]
    return mix(total)


def starts_within_text(first: np.ndarray, size: int, n: int) -> np.ndarray:
    """For each of n run starts, whether a run of ``size`` words stays in one text."""
    inside = np.ones(max(n, 0), dtype=bool)
    for back in range(1, size):
        at = first[1:-1] - back
        inside[at[(at >= 0) & (at < n)]] = False
    return inside


def find_bounds(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes end to end, and the position where each begins; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.empty(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    raw = np.frombuffer(held, dtype=np.uint8)[bounds[0] : bounds[-1]] if held else np.empty(0, dtype=np.uint8)
    return raw, bounds - bounds[0]


def find_words(texts: pa.Array, rule: WordRule) -> Words:
    """Words of every text; a null text has none."""
    raw, bounds = find_bounds(texts)
    data = rule.fold[raw]
    inside = rule.inside[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    opens[cuts] = inside[cuts]
    closes[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(opens)
    return Words(data, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, bounds))


def chunks(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices with about CHUNK_BYTES of text each, at least a row."""
    texts = batch.column(column)
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    slot = np.cumsum(sizes, dtype=np.int64) // CHUNK_BYTES
    edges = [0, *(np.flatnonzero(np.diff(slot)) + 1).tolist(), len(batch)]
    for a, b in zip(edges, edges[1:], strict=False):
        if b > a:
            yield batch.slice(a, b - a)
