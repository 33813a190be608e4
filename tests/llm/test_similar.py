"""Approximate neighbours against all cosines.  All vectors are made up."""

import numpy as np
import pytest

from parley.llm import similar

ROWS = "vec_id long, vector array<float>, rank string, query_id string"


def table(spark, ids, vectors):
    return spark.createDataFrame([(int(i), None if v is None else [None if x is None else float(x) for x in v], "x", "y") for i, v in zip(ids, vectors, strict=True)], ROWS)


@pytest.mark.parametrize(("length", "block_bytes"), [(64, 16 << 20), (20, 6000), (200, 16 << 20)])
def test_recall_and_exact_scores(spark, length, block_bytes):
    rng = np.random.default_rng(length)
    vectors = rng.normal(size=(3000, length)).astype(np.float32)  # without any structure, the hardest case
    vectors[1000:1400] = vectors[0] + 0.01 * rng.normal(size=(400, length))
    vectors[2000:2010] = vectors[50]
    rows = table(spark, range(3000), vectors).repartition(3)
    found = similar.nearest_by_cosine(rows.where("vec_id % 50 = 0"), rows, 5, block_bytes).collect()
    real = vectors.astype(np.float64)
    real /= np.linalg.norm(real, axis=1)[:, None]
    right = 0
    for q in range(0, 3000, 50):
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
        scores = real @ real[q]
        assert np.allclose([r.score for r in own], scores[[r.vec_id for r in own]], atol=1e-12)
        scores[q] = -2
        right += len({r.vec_id for r in own} & set(np.lexsort((np.arange(3000), -scores.round(12)))[:5].tolist()))
    assert right >= 0.95 * 5 * 60
    assert [r.vec_id for r in found if r.query_id == 50] == [2000, 2001, 2002, 2003, 2004]


def test_few_candidates_and_odd_vectors(spark):
    ids = [0, 1, 2, 3, 4, 5, 6, 7]
    rows = table(spark, ids, [[1, 0], [-1, 0], [0, 2], None, [0, 0], [float("nan"), 1], [None, 1], [1, 2, 3]])
    found = similar.nearest_by_cosine(rows, rows, 5).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in found) == [(0, 1, 2, 0.0), (0, 2, 1, -1.0), (1, 1, 2, 0.0), (1, 2, 0, -1.0), (2, 1, 0, 0.0), (2, 2, 1, 0.0)]
    assert similar.nearest_by_cosine(rows.limit(0), rows, 5).collect() == []
    assert similar.nearest_by_cosine(rows, rows.limit(0), 5).collect() == []
