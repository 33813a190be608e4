import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from parley.llm import token_counts as t

RANKS = t.read_ranks()
ENCODING = t._encoding(RANKS)
TEXT = st.text(alphabet="ab'sre 1.\n\t \x1cé日", max_size=80)


def _size(text):
    return len(ENCODING.encode_ordinary(text))


@settings(deadline=None, max_examples=300)
@given(TEXT, st.lists(st.tuples(st.integers(0, 80), st.integers(0, 9), TEXT), max_size=6))
def test_counts_after_edits_equal_full_counts(text, edits):
    size, t.RUN_CHARS = t.RUN_CHARS, 4
    try:
        tree = t.count(text, ENCODING)
        assert tree.total == _size(text)
        for start, length, insert in edits:
            start = min(start, len(text))
            text, tree, _ = t.edit(text, tree, start, min(start + length, len(text)), insert, ENCODING)
            assert tree.total == _size(text) and sum(tree.chars) == len(text)
    finally:
        t.RUN_CHARS = size


def test_only_touched_runs_are_encoded_again():
    text = " ".join(random.Random(1).choices(["some", "words", "here,", "été"], k=20_000))
    new, tree, encoded = t.edit(text, t.count(text, ENCODING), 50_000, 50_007, "edit", ENCODING)
    assert tree.total == _size(new) and encoded < 3 * t.RUN_CHARS


@pytest.mark.parametrize("text", ["a" * 200_000, " " * 200_000, "\n" * 3000 + "x"])
def test_long_texts_without_cuts(text):
    assert t.count(text, ENCODING).total == _size(text)


def test_tables(documents):
    rows = [(1, "some text " * 300), (2, None), (3, ""), (3, ""), (4, "x")]
    counted = t.count_tokens(documents(rows, ["n_tokens", "run_chars"]), RANKS)
    assert sorted((r.doc_id, r.n_tokens) for r in counted.collect()) == sorted((i, _size(x or "")) for i, x in rows)
    entry = t.replace_at(F.lit(2), F.lit(900), F.lit("new\n"))
    edited = t.recount_edited(counted.withColumn("edits", F.when(F.col("doc_id") != 4, F.array(entry, F.lit(None)))), RANKS)
    for r in edited.collect():
        old = dict(rows)[r.doc_id]
        assert r.text == (old if r.doc_id == 4 else (old or "")[:2] + "new\n" + (old or "")[900:])
        assert r.n_tokens == _size(r.text)
