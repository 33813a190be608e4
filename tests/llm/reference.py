"""Plain Python versions of what the operators compute, for small inputs."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def overlaps(docs, items, size=13):
    """Per document: id, words, words in an occurrence of an item window, item ids."""
    windows = defaultdict(set)
    for item, text in items:
        words = ALPHANUMERIC.findall(lower(text))
        n = min(size, len(words))
        if item is None or not n:
            continue
        for i in range(len(words) - n + 1):
            windows[tuple(words[i : i + n])].add(str(item))
    lengths = {len(w) for w in windows}
    for doc_id, text in docs:
        words, hit, found = ALPHANUMERIC.findall(lower(text)), set(), set()
        for n in lengths:
            for i in range(len(words) - n + 1):
                if (w := tuple(words[i : i + n])) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[w]
        yield doc_id, len(words), len(hit), sorted(found)


def linked_groups(docs, size=3, percent=85):
    """Per document: id, distinct shingles, smallest id reachable over links."""
    sets = []
    for doc_id, text in docs:
        words = SPACED.findall(lower(text))
        n = min(size, len(words))
        sets.append((doc_id, {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if n else set()))
    root = list(range(len(sets)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                root[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(sets):
        least[find(i)] = min(doc_id, least.get(find(i), doc_id))
    return [(doc_id, len(s), least[find(i)]) for i, (doc_id, s) in enumerate(sets)]


def without_repeats(docs, size=13):
    """Per document: id, words, removed words, digest of the words that stay."""
    first = {}
    words = {doc_id: SPACED.findall(text or "") for doc_id, text in docs}
    for doc_id in sorted(words):
        for i in range(len(words[doc_id]) - size + 1):
            first.setdefault(tuple(words[doc_id][i : i + size]), doc_id)
    for doc_id, own in words.items():
        gone = set()
        for i in range(len(own) - size + 1):
            if first[tuple(own[i : i + size])] < doc_id:
                gone.update(range(i, i + size))
        kept = " ".join(w for i, w in enumerate(own) if i not in gone)
        yield doc_id, len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest()


def nearest(queries, rows, k):
    """Per query, its k best (query, rank, candidate, score)."""
    for q, a in queries:
        scored = sorted((-sum(x * y for x, y in zip(a, b, strict=True)), v) for v, b in rows if v != q and len(a) == len(b))
        yield from ((q, i + 1, v, -s) for i, (s, v) in enumerate(scored[:k]))


def hard_negatives(anchors, rows, positives=5, negatives=3):
    """(anchor, positive, rank, negative, positive score, negative score) by comparing all pairs."""
    for a, own, v in anchors:
        scored = sorted((-sum(x * y for x, y in zip(v, u, strict=True)), i, label) for i, label, u in rows if i != a and len(u) == len(v))
        for score, p, _ in [s for s in scored if s[2] == own][:positives]:
            fit = [(i, -s) for s, i, label in scored if label != own and 50 * -score <= 100 * -s <= 95 * -score]
            yield from ((a, p, rank + 1, i, -score, s) for rank, (i, s) in enumerate(fit[:negatives]))


def collocations(docs, least, most=2000):
    """(lang, rank, phrase, a, l, r, n, score) with counts of all phrases in memory."""
    counts = defaultdict(lambda: defaultdict(int))
    for lang, text in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for k in range(1, 5):
                for i in range(len(words) - k + 1):
                    counts["und" if lang is None else lang][tuple(words[i : i + k])] += 1
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        longer = defaultdict(int)
        for p, a in found.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    longer[p[i : i + k]] = max(longer[p[i : i + k]], a)
        out = []
        for p, a in found.items():
            if 100 * longer[p] < 80 * a:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                out.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        total = sum(n for p, n in f.items() if len(p) == 1)
        for rank, (score, a, phrase, left, right) in enumerate(sorted(out)[:most]):
            yield lang, rank + 1, phrase.decode(), -a, left, right, total, -score
