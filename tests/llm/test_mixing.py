from pyspark.sql import functions as F

from parley.llm import mixing as m
from parley.llm.storage import Workspace

SCHEMA = "doc_id long, text string, lang string, source string, _chance string"


def _corpus(spark):
    """2,000 made-up documents, of which one source has most."""
    rows = []
    for i in range(2000):
        source = "big" if i % 3 else f"s{i % 4}"
        rows.append((i, "word " * (20 + i % 50) + ("license" if i % 5 == 0 else ""), ["en", "de", None][i % 7 % 3], source, "x"))
    return spark.createDataFrame([*rows, (5000, None, "en", None, None), (5001, "", "en", "big", None)], SCHEMA)


def _shares(df, margin):
    rows = df.groupBy(margin).agg(F.sum(m.token_count(F.col("text"))).alias("n")).collect()
    total = sum(r.n for r in rows)
    return {r[0]: r.n / total for r in rows}


def test_kept_tokens_follow_the_targets(spark):
    docs = _corpus(spark)
    wanted = {"source": {"big": 0.4, "s0": 0.2, "s1": 0.15, "s2": 0.15, "s3": 0.1}, "lang": {"en": 2, "de": 1, None: 1}}
    kept = m.mix(docs, wanted, keep=0.3)
    assert kept.columns == [*docs.columns, "keep_probability"]
    for margin, targets in wanted.items():
        got, total = _shares(kept, margin), sum(targets.values())
        assert all(abs(got[v] - w / total) < 0.05 for v, w in targets.items())
    tokens = lambda df: df.agg(F.sum(m.token_count(F.col("text")))).first()[0]
    assert abs(tokens(kept) / tokens(docs) - 0.3) < 0.04
    assert kept.where("_chance is null").count() == 0, "documents without text are dropped"


def test_raked_weights_match_every_margin(spark):
    cells = spark.createDataFrame([(a, b, float(1 + a * b * b)) for a in range(4) for b in range(3)], "a int, b int, tokens double").selectExpr("concat('=', a) a", "concat('=', b) b", "tokens")
    out = m.rake(cells, ["a", "b"], Workspace(spark, "rake"), {"a": {"0": 1, "1": 1, "2": 1, "3": 1}, "b": {"0": 5, "1": 3, "2": 2}}).toPandas()
    assert (out.groupby("a").weight.sum() - 0.25).abs().max() < 0.01
    assert (out.groupby("b").weight.sum() - [0.5, 0.3, 0.2]).abs().max() < 0.01


def test_cells_are_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(m, "MAX_CYCLES", 1)
    cells = spark.range(0, 400, 1, 4).selectExpr("string(id) as a", "string(id % 3) as b", "double(id + 1) as tokens")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = m.rake(cells, ["a", "b"], Workspace(spark, "test"))
        assert found.select(F.input_file_name()).distinct().count() > 1
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_same_seed_same_choice_and_empty_table(spark, documents):
    docs = _corpus(spark)
    ids = lambda df: sorted(r.doc_id for r in df.select("doc_id").collect())
    assert ids(m.mix(docs)) == ids(m.mix(docs.union(docs).distinct()))
    assert ids(m.mix(docs)) != ids(m.mix(docs, seed=1))
    assert m.mix(documents([])).count() == 0
    assert m.mix(documents([(1, None)])).count() == 0
