import pytest
from reference import overlaps

from parley.llm import decontamination as d

ITEMS = "item_id long, text string"


def _found(df):
    rows = df.withColumn("hit", d.hit_words()).select("doc_id", "n_words", "hit", "overlap_items").collect()
    return sorted(tuple(r) for r in rows)


@pytest.mark.parametrize("block_bytes", [d.BLOCK_BYTES, 900])
def test_overlaps_match_plain_search(spark, documents, passages, block_bytes):
    texts = dict(passages)
    items = [(1, texts[908]), (2, texts[0]), (10, "ONE"), (11, "one, two!"), (12, None), (13, ""), (14, "..."), (None, texts[3]), (1, texts[908]), (15, texts[906][:500])]
    found = _found(d.find_overlaps(documents(passages, ["n_words", "Overlap_Items"]), spark.createDataFrame(items, ITEMS), block_bytes=block_bytes))
    assert found == sorted(overlaps(passages, items))
    assert sum(1 for r in found if r[2]) > 5


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], ITEMS)
    assert _found(d.find_overlaps(documents([(1, "a b")]), none)) == [(1, 2, 0, [])]
    assert _found(d.find_overlaps(documents([]), none)) == []


def test_share_of_words_decides(spark, documents):
    passage = " ".join(f"p{i}" for i in range(13))
    rows = [(n, passage + " x" * n) for n in (0, 247, 248)]
    found = d.find_overlaps(documents(rows), spark.createDataFrame([(1, passage)], ITEMS)).select("doc_id", d.is_contaminated().alias("c"))
    assert dict(map(tuple, found.collect())) == {0: True, 247: True, 248: False}
