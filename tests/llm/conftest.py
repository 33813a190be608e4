"""Small document tables for the tests of this folder.  All texts are made up."""

from __future__ import annotations

import os
import random
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def make_documents(spark, rows, extra=None):
    """(doc_id, text) pairs as a table of documents; ``extra`` adds columns with clashing names."""
    full = [(i, t, "en", "s", None if t is None else len(t)) for i, t in rows]
    df = spark.createDataFrame(full, DOCUMENT)
    return df.selectExpr("*", *(f"'x' as {name}" for name in extra or ()))


@pytest.fixture()
def documents(spark):
    return lambda rows, extra=None: make_documents(spark, rows, extra)


@pytest.fixture()
def passages():
    """Texts of random words that share passages, with odd ones between them."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)] + ["Été", "Die", "x-1", "日本"]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared = [text(n) for n in (14, 30, 80, 13)]
    rows = []
    for i in range(60):
        parts = [text(rng.randrange(0, 40)), rng.choice([*shared, ""]), text(rng.randrange(0, 20)), rng.choice(shared)[: rng.randrange(300)]]
        rows.append((i * 3, rng.choice([" ", "\n", "  "]).join(parts)))
    near = text(200).split()
    for i in range(12):
        near[rng.randrange(len(near))] = f"edit{i}"
        rows.append((500 + i, " ".join(near)))
    long = " ".join(text(3000).split())
    return [*rows, (900, None), (901, ""), (902, " \n\t"), (903, "one"), (904, "One"), (905, "one two"), (906, long), (907, long + " end"), (908, shared[2])]
