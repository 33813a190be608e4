"""Token counts that stay right under edits without encoding whole texts again.

A text is cut into runs of whole pre-tokens, and a segment tree over the runs
holds their token counts: the root is the text's count.  An edit re-encodes
only the runs it touches and one character of context on either side, and
then updates the sums above them.

The cuts are exact.  A pre-token of the tokenizer's pattern can begin with
white space that follows other text, but can't hold it inside, so a boundary
always lies there and runs can be encoded apart.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Sequence
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.llm.batches import add_columns

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: How the rank files' tokenizers cut a text into pre-tokens.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters after which a run ends at the next possible cut.
RUN_CHARS = 512

_CUT = re.compile(r"(?<=\S)[ \n]")


def read_ranks(path: str | None = None) -> bytes:
    """The tokenizer's rank file; by default the multilingual one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as f:
        return f.read()


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=pairs, special_tokens={})


def runs(text: str) -> list[str]:
    """Cut a text into runs of whole pre-tokens."""
    out, at = [], 0
    while cut := _CUT.search(text, at + RUN_CHARS):
        out.append(text[at : cut.start()])
        at = cut.start()
    return [*out, text[at:]] if at < len(text) else out


class TokenTree:
    """Runs of one text: their lengths in characters, and a segment tree of their token counts.

    ``sums[1]`` is the total; node i has the children 2i and 2i + 1, and the
    runs' own counts fill the second half.
    """

    def __init__(self, chars: Sequence[int], sums: Sequence[int]):
        self.chars, self.sums = list(chars), list(sums)

    @classmethod
    def of_counts(cls, chars: Sequence[int], counts: Sequence[int]) -> TokenTree:
        leaves = 1 << max(0, len(counts) - 1).bit_length()
        sums = [0] * leaves + [*counts] + [0] * (leaves - len(counts))
        for i in range(leaves - 1, 0, -1):
            sums[i] = sums[2 * i] + sums[2 * i + 1]
        return cls(chars, sums)

    @property
    def total(self) -> int:
        return self.sums[1]

    def put(self, run: int, chars: int, tokens: int) -> None:
        """Change one run and the sums above it."""
        self.chars[run] = chars
        node = len(self.sums) // 2 + run
        change = tokens - self.sums[node]
        while node and change:
            self.sums[node] += change
            node //= 2

    def touched(self, start: int, stop: int) -> tuple[int, int, int]:
        """First run, run after the last, and first character of the runs around an edit.

        The character before the edit and the one after it decide whether
        the cuts next to them still hold, so their runs belong to it.
        """
        low, high, at = max(0, start - 1), stop, 0
        first = last = None
        for i, n in enumerate(self.chars):
            if first is None and (low < at + n or i == len(self.chars) - 1):
                first, begin = i, at
            at += n
            if first is not None and high < at:
                last = i + 1
                break
        return first, last or len(self.chars), begin


def count(text: str, encoding: tiktoken.Encoding) -> TokenTree:
    parts = runs(text) or [""]
    return TokenTree.of_counts([len(p) for p in parts], [len(encoding.encode_ordinary(p)) for p in parts])


def edit(text: str, tree: TokenTree, start: int, stop: int, insert: str, encoding: tiktoken.Encoding) -> tuple[str, TokenTree, int]:
    """Replace text[start:stop]; returns the text, its tree and how many characters were encoded again."""
    first, last, begin = tree.touched(start, stop)
    end = begin + sum(tree.chars[first:last])
    region = text[begin:start] + insert + text[stop:end]
    text = text[:start] + insert + text[stop:]
    parts = runs(region)
    counts = [len(encoding.encode_ordinary(p)) for p in parts]
    if len(parts) <= last - first:  # runs that are not needed stay, empty
        for i in range(last - first):
            tree.put(first + i, *((len(parts[i]), counts[i]) if i < len(parts) else (0, 0)))
        return text, tree, len(region)
    leaves = len(tree.sums) // 2
    old = tree.sums[leaves : leaves + len(tree.chars)]
    chars = tree.chars[:first] + [len(p) for p in parts] + tree.chars[last:]
    return text, TokenTree.of_counts(chars, old[:first] + counts + old[last:]), len(region)


COUNTED = "n_tokens long, run_chars array<int>, token_sums array<int>"


def count_tokens(docs: DataFrame, ranks: bytes | None = None) -> DataFrame:
    """Add the whole text's token count and its tree; null and empty texts have no tokens.

    Other columns pass through; those named like a new one are replaced.
    """
    ranks = ranks or read_ranks()

    def compute(batch: pa.RecordBatch) -> dict[str, object]:
        trees = [count(text or "", _encoding(ranks)) for text in batch.column("text").to_pylist()]
        return {
            "n_tokens": [t.total for t in trees],
            "run_chars": [t.chars for t in trees],
            "token_sums": [t.sums for t in trees],
        }

    return add_columns(docs, COUNTED, compute)


def recount_edited(counted: DataFrame, ranks: bytes | None = None) -> DataFrame:
    """Apply the column ``edits`` to counted documents and bring text, count and tree up to date.

    ``edits`` is an array of (start, stop, insert): characters start to stop - 1
    of the original text give way to ``insert``.  Edits apply from the last to
    the first, so none may overlap another; bounds beyond the text are cut to
    it, and null edits do nothing.  ``encoded_chars`` says how much text was
    encoded again.
    """
    ranks = ranks or read_ranks()

    def compute(batch: pa.RecordBatch) -> dict[str, object]:
        out: dict[str, list] = {"text": [], "n_tokens": [], "run_chars": [], "token_sums": [], "encoded_chars": []}
        columns = [batch.column(c).to_pylist() for c in ("text", "edits", "run_chars", "token_sums")]
        for text, edits, chars, sums in zip(*columns, strict=True):
            tree, encoded = TokenTree(chars, sums), 0
            usable = [e for e in edits or () if e and e["start"] is not None and e["stop"] is not None]
            for e in sorted(usable, key=lambda e: (e["start"], e["stop"]), reverse=True):
                text = text or ""
                start = min(max(e["start"], 0), len(text))
                stop = min(max(e["stop"], start), len(text))
                text, tree, n = edit(text, tree, start, stop, e["insert"] or "", _encoding(ranks))
                encoded += n
            for name, value in zip(out, (text, tree.total, tree.chars, tree.sums, encoded), strict=True):
                out[name].append(value)
        return out

    return add_columns(counted, f"text string, {COUNTED}, encoded_chars long", compute)


def replace_at(start: F.Column, stop: F.Column, insert: F.Column) -> F.Column:
    """One entry for ``edits``."""
    return F.struct(start.cast("int").alias("start"), stop.cast("int").alias("stop"), insert.alias("insert"))
