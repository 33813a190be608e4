import random

from parley.llm import language as g

WORDS = {"en": "the of and that with there house water", "de": "der und nicht über straße wasser häuser", "fr": "le été être avec maison où très eau"}


def _texts(seed, n):
    """Made-up texts of common words."""
    rng = random.Random(seed)
    return [(i, " ".join(rng.choices(WORDS[lang].split(), k=rng.randint(4, 60))), lang) for i, lang in enumerate(rng.choices(list(WORDS), k=n))]


def test_held_out_texts_are_recognised(spark):
    labelled = spark.createDataFrame([*_texts(1, 300), (900, None, "en"), (901, "words", None), (None, "x", "en")], "doc_id long, text string, lang string")
    model = g.train(labelled, per_language=80)
    assert model.languages == ("de", "en", "fr")
    new = spark.createDataFrame(_texts(2, 200), labelled.schema)
    rows = g.identify(new, model).collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 196
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts(documents):
    model = g.fit([t for _, t, _ in _texts(1, 200)], [lang for *_, lang in _texts(1, 200)])
    rows = [(1, None), (2, ""), (3, "123 .. !"), (4, "€ ☃ ́"), (5, "日本"), (6, "the water " * 40_000), (7, "The"), (8, "a")]
    out = {r.doc_id: r for r in g.identify(documents(rows, ["score", "lang_pred"]), model).collect()}
    assert [out[i].lang_pred for i in (1, 2, 3, 4)] == ["und"] * 4 and all(out[i].rejected and out[i].score == 0 for i in (1, 2, 3, 4))
    assert out[5].lang_pred in WORDS and out[8].lang_pred in WORDS
    assert out[6].lang_pred == out[7].lang_pred == "en"


def test_prediction_does_not_depend_on_neighbours():
    import pyarrow as pa

    model = g.fit([t for _, t, _ in _texts(1, 200)], [lang for *_, lang in _texts(1, 200)])
    texts = [t for _, t, _ in _texts(3, 50)] + ["x", None, "été"]
    together = g.predict(pa.array(texts), model)
    alone = [g.predict(pa.array([t], pa.string()), model) for t in texts]
    assert together[0] == [a[0][0] for a in alone]
    assert max(abs(s - a[1][0]) for s, a in zip(together[1], alone, strict=True)) < 1e-4


def test_no_labelled_rows(documents):
    model = g.train(documents([]))
    assert [r.lang_pred for r in g.identify(documents([(1, "text")]), model).collect()] == ["und"]
