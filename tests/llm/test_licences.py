from parley.llm import licences as c


def _found(df):
    return sorted((r.doc_id, r.line, r.license_id) for r in df.collect())


def test_dress_does_not_matter_but_wording_does(documents):
    mit = dict(c.KNOWN)["MIT"]
    full = next(text for name, text in c.KNOWN if name == "MIT")
    rows = [
        (1, "Copyright (c) 2020 A. Writer\n\n" + full.upper()),
        (2, "some text\nRELEASED under the 'MIT' Licence\nmore text"),
        (3, "Released under the MIT License, mostly."),
        (4, full.replace("free of charge", "for a fee")),
        (5, None), (6, ""), (7, "..."), (8, mit), (8, mit),
        (9, "word " * 100_000),
    ]
    assert _found(c.find_licences(documents(rows, ["line", "digest"]))) == [(1, 0, "MIT"), (2, 2, "MIT"), (8, 0, "MIT"), (8, 0, "MIT")]


def test_whole_long_licences_are_found(documents):
    names = ["Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC-BY-SA-4.0", "CC0-1.0", "GPL-1.0-only", "GPL-2.0-only", "GPL-3.0-only"]
    names += ["LGPL-2.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-1.1", "MPL-2.0"]
    texts = c.long_texts()
    assert sorted({name for name, _ in texts}) == sorted(names)
    rows = [(i, "Copyright 2020 A. Writer\n\n" + text.replace("[yyyy] [name of copyright owner]", "2020 A. Writer")) for i, (_, text) in enumerate(texts)]
    found = {i: name for i, line, name in _found(c.find_licences(documents(rows))) if line == 0}
    assert found == {i: name for i, (name, _) in enumerate(texts)}
    assert not [r for r in _found(c.find_licences(documents([(1, texts[0][1] + " Not so.")]))) if r[1] == 0]


def test_own_list_and_empty_tables(spark, documents):
    own = c.known_digests(spark, spark.createDataFrame([("own", "Use it, favour nobody."), ("none", None)], "license_id string, text string"))
    assert _found(c.find_licences(documents([(1, "use it -- favor nobody")]), own)) == [(1, 0, "own")]
    assert _found(c.find_licences(documents([]), own)) == []
    assert _found(c.find_licences(documents([(1, "a")]), own.limit(0))) == []
