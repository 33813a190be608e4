import random

import pytest
from pyspark.sql import functions as F
from reference import nearest

from parley.llm import nearest as n

VECTORS = "vec_id long, vector array<long>"


@pytest.mark.parametrize(("spread", "query_bytes"), [(300, n.QUERY_BYTES), (2, 500), (2**28, n.QUERY_BYTES)])
def test_top_k_matches_plain_search(spark, spread, query_bytes):
    rng = random.Random(spread)
    rows = [(i, [rng.randint(-spread, spread) for _ in range(40 if i % 9 else 3)]) for i in range(300)]
    rows += [(1000 + i, v) for i, v in rows[:40]]
    odd = [(2000, None), (None, [1] * 40), (2001, [1, None] * 20), (2002, [])]
    queries = [r for r in rows if r[0] % 20 == 0]
    given = spark.createDataFrame(rows + odd, VECTORS).repartition(3)
    found = n.top_k(given.where("vec_id % 20 = 0"), given, 5, query_bytes)
    assert sorted(map(tuple, found.collect())) == sorted(nearest(queries, rows, 5))


def test_few_or_no_candidates(spark):
    one = spark.createDataFrame([(0, [1, 2])], VECTORS)
    assert n.top_k(one, one, 10).collect() == []
    assert n.top_k(one.limit(0), one, 10).collect() == []


def test_scaling_rounds_down_and_drops_odd_vectors(spark):
    rows = [([0.5, -0.0001],), ([float("nan")],), ([float("inf")],), ([None],), (None,)]
    df = spark.createDataFrame(rows, "e array<float>").select(n.scaled(F.col("e")).alias("v"))
    assert [r.v for r in df.collect()] == [[512, -1], None, None, None, None]
