"""Replace personal data by keyed pseudonyms of the same format.

Card, phone, account and social security numbers, IP addresses and dates are
recognised by pattern and then validated (check digits, ranges, calendar), so
ordinary numbers stay.  A valid value is a number within its format, and a
Feistel network permutes the numbers of that format under a secret key: the
result is valid too, and equal values get equal pseudonyms in every document
and task, without any table of values.  E-mail names and credentials are
permuted in the same way, letter by letter class.
"""

from __future__ import annotations

import datetime
import hashlib
import re
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from parley.llm.batches import add_columns
from parley.llm.words import find_bounds

ROUNDS = 10
FOUND = "array<struct<kind:string,start:int,pseudonym:string>>"


def permute(value: int, size: int, key: bytes, valid: Callable[[int], bool] = lambda _: True) -> int:
    """A keyed one-to-one map of 0 .. size - 1 onto itself, and of its valid numbers onto each other.

    Two halves take turns at being shifted by a keyed digest of the other.
    A result outside the range or not valid is permuted again, which ends at
    the latest when the walk comes back to the value itself.
    """
    left = isqrt(size - 1) + 1
    right = -(-size // left)
    while True:
        a, b = divmod(value, right)
        for turn in range(ROUNDS):
            part = b if turn % 2 == 0 else a
            digest = hashlib.blake2b(b"%d:%d:%d" % (size, turn, part), key=key, digest_size=16).digest()
            shift = int.from_bytes(digest)
            if turn % 2 == 0:
                a = (a + shift) % left
            else:
                b = (b + shift) % right
        value = a * right + b
        if value < size and valid(value):
            return value


def _fill(layout: str, digits: str) -> str:
    """Put new digits where the layout has digits."""
    new = iter(digits)
    return "".join(next(new) if c.isdigit() else c for c in layout)


def _digits(text: str) -> str:
    return re.sub(r"\D", "", text)


def luhn_digit(payload: str) -> str:
    """The check digit that makes ``payload`` a valid card number."""
    total = sum(int(d) if i % 2 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(payload)))
    return str(-total % 10)


def _card(found: str, key: bytes) -> str | None:
    digits = _digits(found)
    if not 13 <= len(digits) <= 19 or luhn_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
        return None
    n = len(digits) - 2  # the first digit names the card network and stays
    new = digits[0] + str(permute(int(digits[1:-1]), 10**n, key)).zfill(n)
    return _fill(found, new + luhn_digit(new))


def _phone(found: str, key: bytes) -> str | None:
    digits = _digits(found)
    if not 9 <= len(digits) <= 15:
        return None
    country = re.match(r"\+(\d{1,3})(?=\D)", found)
    keep = len(country[1]) if country else max(0, len(digits) - 10)  # the country code stays
    n = len(digits) - keep
    real = lambda v: v >= 2 * 10 ** (n - 1) if n == 10 else True  # area codes begin with 2 to 9
    start = int(digits[keep:])
    return _fill(found, digits[:keep] + str(permute(start, 10**n, key, real if real(start) else lambda _: True)).zfill(n))


def _social(found: str, key: bytes) -> str | None:
    def real(v: int) -> bool:
        area, group, serial = v // 10**6, v // 10**4 % 100, v % 10**4
        return 0 < area < 900 and area != 666 and group > 0 and serial > 0

    value = int(_digits(found))
    return _fill(found, str(permute(value, 10**9, key, real)).zfill(9)) if real(value) else None


def _address(found: str, key: bytes) -> str | None:
    parts = [int(p) for p in found.split(".")]
    host = lambda v: 0 < v >> 24 < 224
    value = int.from_bytes(bytes(parts)) if max(parts) < 256 else 0
    return ".".join(map(str, permute(value, 1 << 32, key, host).to_bytes(4))) if host(value) else None


def _account(found: str, key: bytes) -> str | None:
    """International bank account number: country and length stay, check digits are made anew."""
    country, check, rest = found[:2], found[2:4], found[4:]
    number = lambda text: int("".join(str(int(c, 36)) for c in text if c != " "))
    if not 15 <= len(found.replace(" ", "")) <= 34 or number(rest + country + check) % 97 != 1:
        return None
    new = _classes(rest, key)
    return country + str(98 - number(new + country + "00") % 97).zfill(2) + new


_FIRST_DAY, _LAST_DAY = datetime.date(1900, 1, 1).toordinal(), datetime.date(2099, 12, 31).toordinal()


def _date(found: str, key: bytes) -> str | None:
    parts = re.split(r"(\D)", found)
    order = [0, 2, 4] if len(parts[0]) == 4 else [4, 2, 0]
    values = [int(parts[i]) for i in order]
    if order[0] == 4 and parts[1] == "/" and values[1] > 12:  # month before day
        order = [4, 0, 2]
        values = [int(parts[i]) for i in order]
    try:
        day = datetime.date(*values).toordinal()
    except ValueError:
        return None
    if not _FIRST_DAY <= day <= _LAST_DAY:
        return None
    # Widths differ between formats ("3/4" and "03/04"), so a date keeps two digits where it had two.
    new = datetime.date.fromordinal(_FIRST_DAY + permute(day - _FIRST_DAY, _LAST_DAY - _FIRST_DAY + 1, key))
    for i, v in zip(order, (new.year, new.month, new.day), strict=True):
        parts[i] = str(v).zfill(len(parts[i]))
    return "".join(parts)


_CLASSES = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_HEX = "0123456789abcdef"
#: Characters that are permuted as one number.  Half of such a number is smaller than the digests that shift it.
BLOCK = 32


def _classes(found: str, key: bytes) -> str:
    """Permute a string among all with the same kinds of characters in the same places.

    A long string is permuted in blocks.  The key of a block depends on all
    blocks before it, so strings that differ early share nothing after that.
    """
    kinds = [_HEX] if re.fullmatch(r"(?=\d*[a-f])[0-9a-f]{8,}", found) else _CLASSES
    out, before = [], hashlib.blake2b(key=key, digest_size=32)
    for at in range(0, len(found), BLOCK):
        block = found[at : at + BLOCK]
        out.append(_block(block, kinds, before.digest() if at else key))
        before.update(block.encode())
    return "".join(out)


def _block(found: str, kinds: Sequence[str], key: bytes) -> str:
    sets = [next((k for k in kinds if c in k), "") for c in found]
    value, size = 0, 1
    for c, kind in zip(found, sets, strict=True):
        if kind:
            value, size = value * len(kind) + kind.index(c), size * len(kind)
    if size == 1:
        return found
    value, out = permute(value, size, key), []
    for c, kind in zip(reversed(found), reversed(sets), strict=True):
        if kind:
            value, k = divmod(value, len(kind))
            c = kind[k]
        out.append(c)
    return "".join(reversed(out))


def _email(found: str, key: bytes) -> str:
    name, _, host = found.partition("@")
    return f"{_classes(name, key)}@{host}"


def _credential(found: str, key: bytes) -> str:
    head = re.match(r"(?i)AKIA|ASIA|gh[pousr]_|sk-|[\w-]+\s*[:=]\s*[\"']?", found)
    at = head.end() if head else 0
    return found[:at] + _classes(found[at:], key)


#: Kind, pattern and pseudonym; the first pattern with a match that validates at a place wins.
KINDS: tuple[tuple[str, str, Callable[[str, bytes], str | None]], ...] = (
    ("email", r"[A-Za-z0-9][\w.%+-]{0,63}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", _email),
    ("credential", r"(?:AKIA|ASIA)[A-Z0-9]{16}\b|gh[pousr]_[A-Za-z0-9]{20,}|sk-[A-Za-z0-9]{20,}", _credential),
    (
        "credential",
        r"(?i:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key)\s*[:=]\s*[\"']?[^\s\"',;]{6,}",
        _credential,
    ),
    ("account", r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b", _account),
    ("address", r"\d{1,3}(?:\.\d{1,3}){3}(?![\d.]*\d)", _address),
    ("date", r"(?:\d{4}([-/.])\d{1,2}\1\d{1,2}|\d{1,2}([-/.])\d{1,2}\2\d{4})(?!\d)", _date),
    ("social", r"\d{3}-\d{2}-\d{4}(?![\d-]*\d)", _social),
    ("card", r"\d(?:[ -]?\d){12,18}(?!\d)", _card),
    ("phone", r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\d)", _phone),
    ("phone", r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)", _phone),
)
_PATTERNS = tuple((kind, re.compile(r"(?<![\w])" + pattern), make) for kind, pattern, make in KINDS)
#: Every pattern needs one of these characters, so texts without them are not searched.
_TRIGGERS = np.zeros(256, dtype=bool)
_TRIGGERS[[*b"0123456789@=:"]] = True
_BEGIN = re.compile(r"(?<!\w)(?:[A-Za-z0-9][\w.%+-]{0,63}@|AKIA|ASIA|gh[pousr]_|sk-|(?i:password|passwd|pwd|secret|token|api|access)|[A-Z]{2}\d\d|\d|\+\d|\(\d)")


_GROUP_END = re.compile(r"(?<=\w)\W")


def _matches(pattern: re.Pattern[str], text: str, begin: int) -> Iterator[re.Match[str]]:
    """The longest match at a place, then shorter ones that end with a whole word or group of digits."""
    if longest := pattern.match(text, begin):
        yield longest
        for end in reversed([*_GROUP_END.finditer(text, begin, longest.end())]):
            if shorter := pattern.fullmatch(text, begin, end.start()):
                yield shorter


def pseudonymise(
    text: str, key: bytes, make: Callable[[Callable[[str, bytes], str | None], str], str | None] | None = None
) -> tuple[str, list[dict[str, object]]]:
    """The text with every valid private value replaced, and what was put where.

    ``make`` may stand in for calling a rule, to reuse results.
    """
    make = make or (lambda rule, value: rule(value, key))
    out, found, at, length, search = [], [], 0, 0, 0
    while begin := _BEGIN.search(text, search):
        search = begin.start() + 1
        for kind, pattern, rule in _PATTERNS:
            tried = ((match, make(rule, match[0])) for match in _matches(pattern, text, begin.start()))
            match, new = next((pair for pair in tried if pair[1]), (None, None))
            if new:
                length += match.start() - at
                found.append({"kind": kind, "start": length, "pseudonym": new})
                out += [text[at : match.start()], new]
                length += len(new)
                at = search = match.end()
                break
    return "".join([*out, text[at:]]), found


def hide_private_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace private values in ``text``; ``private_data`` lists kind, place and pseudonym.

    ``key`` is a secret of up to 64 bytes.  Runs with the same key give the
    same pseudonyms; without the key they can't be turned back.  ``start``
    counts characters of the new text.  Null and empty texts stay as they
    are, with an empty list.  All other columns pass through, except that
    ``private_data`` is replaced.
    """

    def compute(batch: pa.RecordBatch) -> dict[str, object]:
        keep = lru_cache(maxsize=4096)(lambda rule, value: rule(value, key))
        column = batch.column("text")
        data, bounds = find_bounds(column)
        marks = np.concatenate([[0], np.cumsum(_TRIGGERS[data])])
        texts, listed = column.to_pylist(), [[] for _ in range(len(batch))]
        for i in np.flatnonzero(marks[bounds[1:]] > marks[bounds[:-1]]):
            texts[i], listed[i] = pseudonymise(texts[i], key, keep)
        return {"text": texts, "private_data": listed}

    order = [c if c.lower() != "text" else "text" for c in docs.columns if c.lower() != "private_data"]
    return add_columns(docs, f"text string, private_data {FOUND}", compute).select(*order, "private_data")
