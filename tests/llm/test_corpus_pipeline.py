import corpus_pipeline


def _corpus(rng):
    """Made-up documents in two languages."""
    words = {"en": "the house and that with there water people world".split(), "fr": "être maison où très eau dans été avec leur".split()}
    for i in range(120):
        lang = "en" if i % 3 else "fr"
        yield i, " ".join(rng.choices(words[lang], k=80)) + f" mail a{i}@mail.example", lang, f"s{i % 3}"


def test_every_stage_takes_effect(spark, scratch):
    import random

    rows = list(_corpus(random.Random(1)))
    passage = " ".join(f"item{i}" for i in range(20))
    rows += [(500, rows[0][1] + " end", "en", "s0"), (501, passage + " the house", "en", "s0"), (502, "12 34", "en", "s1"), (503, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").selectExpr("*", "cast(length(text) as long) n_chars")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    gone = [{502, 503}, {500}, {501}, set()]
    for (name, stage), lost in zip(corpus_pipeline.STAGES, gone, strict=False):
        out = stage(spark, docs, scratch)
        assert out.columns == docs.columns, name
        before, after = ({r.doc_id for r in d.collect()} for d in (docs, out))
        assert before - after == lost, name
        docs = out
    assert docs.where("text like '%a1@mail.example%'").count() == 0
    kept = corpus_pipeline.run(spark, scratch)
    assert 20 < kept.count() < 110


def test_empty_table(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
