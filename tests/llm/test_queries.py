"""Ready-made jobs over whole tables, against plain Python over the same rows."""

from __future__ import annotations

import hashlib
import math

import pytest
import reference

from parley.llm import queries


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def documents(spark, folder):
    return [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang").collect()]


@pytest.fixture(scope="module")
def vectors(spark, folder):
    """(vec_id, components, label) of vectors with finite components only."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding", "label").collect()
    return [tuple(r) for r in rows if r.embedding and all(x is not None and math.isfinite(x) for x in r.embedding)]


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()))


def test_benchmark_overlap(spark, folder, documents):
    items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()]
    expected = [
        (i, n, hit, len(found), hashlib.sha256(",".join(found).encode()).hexdigest(), hit > 0 and 20 * hit >= n)
        for i, n, hit, found in reference.overlaps([d[:2] for d in documents], items)
    ]
    found = rows(queries.benchmark_overlap(spark, folder), "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert found == sorted(expected) and any(r[-1] for r in found)


def test_near_duplicate_groups(spark, folder, documents):
    expected = [(i, n, group, i == group) for i, n, group in reference.linked_groups([d[:2] for d in documents])]
    assert rows(queries.near_duplicate_groups(spark, folder), "doc_id", "n_shingles", "component_id", "kept") == sorted(expected)


def test_documents_without_repeats(spark, folder, documents):
    expected = sorted(reference.without_repeats([d[:2] for d in documents]))
    assert rows(queries.documents_without_repeats(spark, folder), "doc_id", "n_words", "n_removed", "kept_sha256") == expected


def test_collocations(spark, folder, documents):
    expected = sorted(reference.collocations([(lang, text) for _, text, lang in documents], 30))
    assert rows(queries.collocations(spark, folder), "lang", "rank", "phrase", "a", "l", "r", "n", "score") == expected != []


def test_nearest_vectors(spark, folder, vectors):
    scaled = [(i, [math.floor(1024 * x) for x in v]) for i, v, _ in vectors]
    expected = reference.nearest([r for r in scaled if r[0] % 100 == 0], scaled, 10)
    assert rows(queries.nearest_vectors(spark, folder), "query_id", "rank", "vec_id", "score") == sorted(expected)


def test_hard_negatives(spark, folder, vectors):
    scaled = [(i, (label + 1) % 10 if i % 7 == 0 else label, [math.floor(256 * x) for x in v]) for i, v, label in vectors if label is not None]
    expected = sorted(reference.hard_negatives([r for r in scaled if r[0] % 50 == 0], scaled))
    columns = "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    assert rows(queries.hard_negatives_of_anchors(spark, folder), *columns) == expected != []


def test_similar_vectors(spark, folder, vectors):
    size = {i: math.sqrt(sum(x * x for x in v)) for i, v, _ in vectors}
    found, right = queries.similar_vectors(spark, folder).collect(), 0
    asked = [(i, v) for i, v, _ in vectors if i % 50 == 0 and size[i]]
    for q, a in asked:
        cosine = {i: math.fsum(x * y for x, y in zip(a, v, strict=True)) / (size[q] * size[i]) for i, v, _ in vectors if i != q and size[i]}
        own = {r.vec_id: r.score for r in found if r.query_id == q}
        assert len(own) == 5 and all(abs(cosine[i] - s) < 1e-12 for i, s in own.items())
        right += len(own.keys() & sorted(cosine, key=lambda i: (-cosine[i], i))[:5])
    assert right >= 0.9 * 5 * len(asked) > 0
