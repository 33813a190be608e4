import random

import pytest
from reference import linked_groups

from parley.llm import near_duplicates as n
from parley.llm.components import smallest_reachable
from parley.llm.storage import Workspace


def _chain(seed, copies, words=120, edits=3):
    """Made-up drafts, each a little different from the one before, so that only neighbours are alike."""
    rng = random.Random(seed)
    text = [f"w{rng.randrange(900)}" for _ in range(words)]
    for _ in range(copies):
        for _ in range(edits):
            text[rng.randrange(words)] = f"n{rng.randrange(10**6)}"
        yield " ".join(text)


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_groups_match_all_pairs(spark, documents, passages, size, percent):
    rows = [*passages, *((2000 - i, t) for i, t in enumerate(_chain(1, 60))), *((3000 + i, t) for i, t in enumerate(_chain(2, 40, 400, 1)))]
    rows += [(5000, rows[0][1].upper()), (5001, "a b"), (5002, "A  b"), (5003, "b a")]
    found = n.find_groups(documents(rows, ["component_id", "sketch"]).repartition(5), size, percent).collect()
    expected = linked_groups(rows, size, percent)
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == sorted(expected)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    assert len({e[2] for e in expected}) < len(expected) - 30


def test_odd_rows_and_empty_table(documents):
    text = "one two three four five six seven"
    rows = [(1, text), (1, text), (None, text), (None, None), (2, None), (3, ""), (4, text)]
    out = n.find_groups(documents(rows)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in out) == [(0, 0, True), (0, 0, True), (1, 1, True), (1, 1, True), (2, 2, True), (3, 3, True), (4, 1, False)]
    left = n.drop_copies(documents(rows, ["kept"]))
    assert left.columns[-1] == "kept" and sorted(r.doc_id or 0 for r in left.collect()) == [0, 0, 1, 1, 2, 3]
    assert n.find_groups(documents([])).count() == 0


def test_long_chains_are_one_component(spark):
    order = list(range(300))
    random.Random(3).shuffle(order)
    links = [(order[i], order[i + 1]) for i in range(299) if i != 150] + [(500, 500), (7, 7)]
    found = smallest_reachable(spark.createDataFrame(links, "a long, b long"), Workspace(spark, "test"))
    low = {frozenset(order[:151]): min(order[:151]), frozenset(order[151:]): min(order[151:])}
    assert {r.node: r.component for r in found.collect()} == {v: m for part, m in low.items() for v in part}
