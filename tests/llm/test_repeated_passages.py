import hashlib

import pytest
from reference import without_repeats

from parley.llm import repeated_passages as r


def _digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("group_bytes", [r.GROUP_BYTES, 3000])
def test_removed_words_match_plain_search(documents, passages, group_bytes):
    found = r.remove_repeats(documents(passages, ["group", "kept"]), group_bytes=group_bytes).collect()
    rows = sorted((x.doc_id, x.n_words, x.n_removed, _digest(x.kept)) for x in found)
    assert rows == sorted(without_repeats(passages))
    assert sum(x[2] > 0 for x in rows) > 20


def test_rows_without_or_with_equal_ids(documents):
    text = " ".join(f"w{i}" for i in range(13))
    found = r.remove_repeats(documents([(1, text), (1, text), (None, text + " end"), (0, "short"), (None, None)])).collect()
    assert sorted((x.doc_id or 0, x.n_removed, x.kept) for x in found) == [(0, 0, ""), (0, 0, "short"), (0, 13, "end"), (1, 0, text), (1, 0, text)]
    assert r.remove_repeats(documents([])).count() == 0
