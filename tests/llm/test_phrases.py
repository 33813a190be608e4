"""Collocations against counts of all phrases in memory.  All texts are made up."""

import random

import pytest
from reference import collocations

from parley.llm import phrases
from parley.llm.storage import Workspace

DOCUMENTS = "doc_id long, text string, lang string, rank string, n string"


@pytest.fixture()
def texts():
    rng = random.Random(8)
    words = [*"abcdefgh", "New", "YORK", "Éa", "日本", "x\x1fy", "'", "en", "fr", "und"]
    fixed = ["in the middle of the night we saw", "a a a a a a", "New York City", "one, two"]
    rows = []
    for i in range(300):
        parts = [rng.choice([rng.choice(words), rng.choice(words), rng.choice(fixed)]) for _ in range(rng.randrange(60))]
        rows.append((i, "".join(p + rng.choice([" ", " ", " ", "\t ", ", ", ".", "\r\n", "\v"]) for p in parts), rng.choice(["en", "en", "fr", None, "und", ""])))
    odd = [(None, "a b c d " * 9, "en"), (7, "a b c d e", "en"), (7, "b c d e f", "en"), (400, None, "en"), (401, "", "de"), (402, " .\n", "de")]
    return [*rows, *odd, *rows[:20], (500, "so it goes on and on " * 4000, "fr")]


def found(spark, rows, **options):
    df = spark.createDataFrame([(*row, "x", "y") for row in rows], DOCUMENTS).repartition(5)
    return sorted(map(tuple, phrases.find_collocations(df, **options).collect()))


@pytest.mark.parametrize("least", [2, 30])
def test_matches_counting_in_memory(spark, texts, least):
    assert found(spark, texts, least=least) == sorted(collocations([(lang, text) for _, text, lang in texts], least))


def test_phrases_that_share_a_bucket_change_nothing(spark, texts):
    assert found(spark, texts, least=5, most=7, buckets=64) == sorted(collocations([(lang, text) for _, text, lang in texts], 5, 7))


def test_no_words(spark):
    assert found(spark, []) == found(spark, [(1, None, None), (2, "...", "en")]) == []


def test_passages_that_always_stay_together_become_one_path(spark):
    rows = [(i, f"x{i} we hold these truths to be self evident y{i}. these truths hurt", "en") for i in range(4)]
    docs = phrases._counted_texts(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    work = Workspace(spark, "test")
    edges = phrases.count_edges(docs, 4, work)
    nodes = phrases.shorter_counts(edges, work)[1]
    paths = phrases.compact_paths(edges.where("size = 4 and n >= 4"), nodes)
    assert [tuple(r) for r in phrases.fixed_passages(paths).collect()] == [("en", "we hold these truths to be self evident", 4)]
