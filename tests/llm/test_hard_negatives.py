"""Hard negatives against comparing all pairs.  All vectors are made up."""

import random

import numpy as np
import pytest
from reference import hard_negatives

from parley.llm import hard_negatives as h
from parley.llm import vector_blocks

ROWS = "vec_id long, label int, vector array<long>, rank string, score string"


@pytest.mark.parametrize(("spread", "block_bytes"), [(40, vector_blocks.BLOCK_BYTES), (2, 3000), (2**28, vector_blocks.BLOCK_BYTES)])
def test_matches_all_pairs(spark, spread, block_bytes):
    rng = random.Random(spread)
    centre = [[rng.randint(-spread, spread) for _ in range(12)] for _ in range(5)]
    near = lambda: [x + rng.randint(-spread // 2, spread // 2) for x in rng.choice(centre)]
    rows = [(i, rng.randrange(3), near() if i % 11 else near()[:3]) for i in range(500)]
    rows += [(1000 + i, label, v) for i, (_, label, v) in enumerate(rows[:60])]
    odd = [(2000, None, [1] * 12), (2005, 1, None), (None, 1, [1] * 12), (2010, 1, [1, None] * 6), (2015, 1, [])]
    given = spark.createDataFrame([(*r, "x", "y") for r in rows + odd], ROWS).repartition(3)
    out = h.mine_hard_negatives(given.where("vec_id % 5 = 0"), given, block_bytes=block_bytes)
    assert sorted(map(tuple, out.collect())) == sorted(hard_negatives([r for r in rows if r[0] % 5 == 0], rows))


def test_few_or_no_rows(spark):
    one = spark.createDataFrame([(0, 1, [1, 2], "", "")], ROWS)
    assert h.mine_hard_negatives(one, one).collect() == []
    assert h.mine_hard_negatives(one.limit(0), one).collect() == []
    assert h.mine_hard_negatives(one, one.limit(0)).collect() == []


def test_windows_stay_exact_over_several_segments():
    rng = np.random.default_rng(4)
    centres = rng.integers(-60, 60, (9, 8))
    rows, labels = centres[rng.integers(0, 9, 4000)] + rng.integers(-9, 9, (4000, 8)), rng.integers(0, 3, 4000)
    windows = [{"slot": 0, "low": 0, "high": 9000}, {"slot": 1, "low": 5000, "high": 5100}, {"slot": 2, "low": 5, "high": 4}]
    for query in range(0, 4000, 400):
        request = h.Request(query, rows[query], int(labels[query]), windows, 4, False)
        for at in range(0, 4000, 1000):
            part = slice(at, at + 1000)
            index = h.MultiIndex(vector_blocks.Vectors(np.arange(4000)[part], rows[part], {"label": labels[part]}))
            bounds = [*index.visit(rows[query].astype(float))]
            assert all((index.rows[a:b] @ rows[query]).max() <= bound for bound, a, b in bounds)
            assert sum(b - a for _, a, b in bounds) == 1000
            request.see(index)
        found = {slot: list(zip(request.scores[a:b].tolist(), request.ids[a:b].tolist(), strict=True)) for slot, a, b, _ in request.spans()}
        every = sorted((-int(s), i) for i, s in enumerate(rows @ rows[query]) if labels[i] != labels[query])
        for w in windows[:2]:
            assert found[w["slot"]] == [(-s, i) for s, i in every if w["low"] <= -s <= w["high"]][:4]
