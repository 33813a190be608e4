"""A small causal self-attention model over subword ids, trained and run in numpy.

One attention head looks back over a window of ids with learned queries, keys
and a weight for each distance.  What it gathers, plus a bias for the latest
id, chooses a mixture of distributions over the next id.  The distributions
are re-estimated from soft counts while the attention is trained by gradient
descent, so every probability is a sum over a few experts and no pass over the
vocabulary is needed to score.

Training on a sample gives a starting point.  ``gather`` then sums, over any
number of texts in any order, what ``learn`` needs to fit the distributions to them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

WINDOW = 32
#: New positions that a window scores; the rest of it is context from before.
STRIDE = 24
KEY, EXPERTS = 8, 32
STEPS, BATCH, RATE = 2000, 64, 0.3
#: Steps after which experts are estimated anew.
REFRESH = 8
#: Windows that are scored at once.
BLOCK = 512


@dataclass
class AttentionModel:
    """Tables by compact id; ``experts`` holds a distribution over ids in each column."""

    query: np.ndarray
    key: np.ndarray
    value: np.ndarray
    bias: np.ndarray
    distance: np.ndarray
    experts: np.ndarray

    def spread(self, row: np.ndarray) -> AttentionModel:
        """The model over more ids, of which several may share a row of this one."""
        tables = {name: getattr(self, name)[row] for name in ("query", "key", "value", "bias")}
        experts = self.experts[row] / np.bincount(row, minlength=len(self.experts))[row][:, None].astype(np.float32)
        return AttentionModel(**tables, distance=self.distance, experts=experts)

    @cached_property
    def _rows(self) -> np.ndarray:
        """All that an id brings into a window, side by side."""
        return np.concatenate([self.query, self.key, self.value, self.bias], axis=1)

    def _blocks(self, ids: np.ndarray, text: np.ndarray) -> Iterator[np.ndarray]:
        """Expert weights after every id, a block of windows at a time.

        Windows overlap, so that every position is scored once with at least
        WINDOW - STRIDE positions of context where its text has them.
        """
        before = WINDOW - STRIDE
        reach = _reach(self.distance)[before:]
        ids, text = np.append(np.zeros(before, ids.dtype), ids), np.append(np.full(before, -1), text)
        for at in range(0, len(ids) - before, BLOCK * STRIDE):
            own, n = ids[at : at + BLOCK * STRIDE + before], min(BLOCK * STRIDE, len(ids) - before - at)
            rest = -n % STRIDE
            spread = lambda x: sliding_window_view(x, WINDOW, axis=0)[::STRIDE]
            rows = spread(self._rows[np.pad(own, (0, rest))]).transpose(0, 2, 1)
            texts = spread(np.pad(text[at : at + len(own)], (0, rest), mode="edge"))
            query, key, value, bias = np.split(rows, [KEY, 2 * KEY, 2 * KEY + EXPERTS], axis=2)
            mixed = texts[:, 0] != texts[:, -1]
            same = texts[mixed, before:, None] == texts[mixed, None, :]
            weight = _weigh(query[:, before:], key, reach, (mixed, same))
            chosen = (weight @ value).reshape(-1, EXPERTS)
            chosen /= _sums(weight.reshape(-1, WINDOW)) + np.float32(1e-20)
            chosen += bias[:, before:].reshape(-1, EXPERTS)
            np.exp(np.clip(chosen, -60, 60, out=chosen), out=chosen)
            chosen /= _sums(chosen)
            yield chosen[:n]

    def mixture(self, ids: np.ndarray, text: np.ndarray) -> np.ndarray:
        """Expert weights after every id, from ids of the same text alone."""
        return np.concatenate([*self._blocks(ids, text)])

    def no_sums(self) -> np.ndarray:
        return np.zeros(self.experts.shape)

    def gather(self, ids: np.ndarray, targets: np.ndarray, text: np.ndarray, sums: np.ndarray) -> None:
        """Add every expert's share in the ids of these texts to ``sums``."""
        at = 0
        for chosen in self._blocks(ids, text):
            now = slice(at, at := at + len(chosen))
            part = chosen * self.experts[targets[now]]
            part /= _sums(part) + np.float32(1e-30)
            rows, total = _total(targets[now], part)
            sums[rows] += total

    def learn(self, sums: np.ndarray) -> AttentionModel:
        """The model with its experts re-estimated from their shares in all gathered texts.

        What chooses between experts stays as the sample taught it.  Fitting that
        to all texts as well doubled the work, and changed held-out scores by
        about 0.005 a word.
        """
        soft = np.maximum(sums, 0)
        return replace(self, experts=_smooth(soft, soft.sum(axis=1) + 0.5))


def _reach(distance: np.ndarray) -> np.ndarray:
    """Weight of every earlier position of a window for each position; later ones are out of reach."""
    back = np.arange(WINDOW)[:, None] - np.arange(WINDOW)
    return np.where(back >= 0, distance[np.maximum(back, 0)], np.float32(-np.inf))


def _sums(rows: np.ndarray) -> np.ndarray:
    """The sum of each row, as a column; for short rows a product is much faster than ``sum``."""
    return rows @ np.ones((rows.shape[1], 1), rows.dtype)


def _weigh(query: np.ndarray, key: np.ndarray, reach: np.ndarray, shared: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Attention of windows, not yet divided by its sum; ``shared`` picks those of several texts and says who may see whom."""
    weight = query @ key.transpose(0, 2, 1)
    weight += reach
    np.exp(np.minimum(weight, 60, out=weight), out=weight)
    mixed, same = shared
    weight[mixed] *= same
    return weight


def _attend(
    query: np.ndarray, key: np.ndarray, value: np.ndarray, bias: np.ndarray, reach: np.ndarray, shared: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Attention and expert weights of windows, for training."""
    weight = _weigh(query, key, reach, shared)
    weight /= weight.sum(axis=2, keepdims=True) + np.float32(1e-20)
    chosen = weight @ value
    chosen += bias
    np.exp(np.clip(chosen, -60, 60, out=chosen), out=chosen)
    chosen /= chosen.sum(axis=2, keepdims=True)
    return weight, chosen


def _total(ids: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ids, and the sum of the rows of values that each has."""
    order = np.argsort(ids, axis=None)
    ids = ids.ravel()[order]
    first = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
    return ids[first], np.add.reduceat(values.reshape(len(ids), -1)[order], first, axis=0)


def _smooth(soft: np.ndarray, usual: np.ndarray) -> np.ndarray:
    """Distributions from soft counts, with a little of the usual one in each."""
    smooth = soft + 0.02 * usual[:, None] / usual.sum() * (soft.sum(axis=0) + 1e-9)
    return (smooth / smooth.sum(axis=0)).astype(np.float32)


def train(ids: np.ndarray, targets: np.ndarray, text: np.ndarray, size: int, seed: int = 3) -> AttentionModel:
    """Fit a model to a stream of ids, the id that follows each, and the text each belongs to."""
    rng = np.random.default_rng(seed)
    table = lambda width, scale: rng.normal(0, scale, (size, width)).astype(np.float32)
    usual = np.bincount(targets, minlength=size) + 0.5
    soft = usual[:, None] * np.exp(rng.normal(0, 0.5, (size, EXPERTS)))
    model = AttentionModel(table(KEY, 0.3), table(KEY, 0.3), table(EXPERTS, 0.1), table(EXPERTS, 0.1), np.zeros(WINDOW, np.float32), (soft / soft.sum(axis=0)).astype(np.float32))
    seen = {name: np.full(getattr(model, name).shape, 1e-3, np.float32) for name in ("query", "key", "value", "bias", "distance")}
    every = np.ones(BATCH, dtype=bool)
    back = np.clip(np.arange(WINDOW)[:, None] - np.arange(WINDOW), 0, WINDOW - 1)
    soft = soft * (BATCH * WINDOW * 20 / soft.sum())

    def update(name: str, rows: np.ndarray, slope: np.ndarray) -> None:
        rows, total = _total(rows, slope)
        seen[name][rows] += total**2
        getattr(model, name)[rows] -= RATE * total / np.sqrt(seen[name][rows])

    for step in range(STEPS if len(ids) > WINDOW else 0):
        at = rng.integers(0, len(ids) - WINDOW, BATCH)[:, None] + np.arange(WINDOW)
        x, y, own = ids[at], targets[at], text[at]
        weight, chosen = _attend(
            model.query[x], model.key[x], model.value[x], model.bias[x], _reach(model.distance), (every, own[:, :, None] == own[:, None, :])
        )
        part = chosen * model.experts[y]
        part /= part.sum(axis=2, keepdims=True) + 1e-30
        slope = (chosen - part) / BATCH
        gathered = slope @ model.value[x].transpose(0, 2, 1)
        pull = weight * (gathered - (weight * gathered).sum(axis=2, keepdims=True))
        query, key = pull @ model.key[x], pull.transpose(0, 2, 1) @ model.query[x]
        update("value", x, weight.transpose(0, 2, 1) @ slope)
        update("bias", x, slope)
        update("query", x, query)
        update("key", x, key)
        slope = np.bincount(back.ravel(), weights=pull.sum(axis=0).ravel(), minlength=WINDOW)
        seen["distance"] += slope**2
        model.distance -= (RATE * slope / np.sqrt(seen["distance"])).astype(np.float32)
        rows, total = _total(y, part)
        soft[rows] += total
        if step % REFRESH == REFRESH - 1:
            model.experts = _smooth(soft, usual)
            soft *= 0.98**REFRESH
    return model
