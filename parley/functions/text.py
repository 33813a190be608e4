"""Index-based text cutting, as used for the text-format agent responses.

Positions are 1-based character positions, as in Spark's ``instr``; all
helpers return JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with optional point, optional
# exponent, surrounded by optional white space.
_NUMBER = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*\z"

# Stands for dotless i while other letters change case (a private-use character).
_DOTLESS = "\ue000"


def find_after(text: Column, needle: str, start: Column) -> Column:
    """1-based position of ``needle`` at or after ``start``; 0 when absent."""
    return F.call_function("locate", F.lit(needle), text, start)


def cut_between(text: Column, opening: str, closing: str) -> tuple[Column, Column]:
    """Text after the first ``opening`` up to the next ``closing``.

    Returns ``(found, value)``: ``found`` is true only when both markers are
    present; ``value`` is null otherwise.
    """
    open_at = F.instr(text, opening)
    start = open_at + F.lit(len(opening))
    close_at = F.when(open_at > 0, find_after(text, closing, start))
    found = F.coalesce((open_at > 0) & (close_at > 0), F.lit(False))
    value = F.when(found, F.substring(text, start, close_at - start))
    return found, value


def decimal_or_null(text: Column) -> Column:
    """Read text as a decimal number (sign, digits, point, exponent, padding)."""
    number = F.regexp_extract(text, _NUMBER, 1)
    return F.when(number != "", number.try_cast("double"))


def digit_or_null(ch: Column) -> Column:
    """Read a single ASCII digit as a long, else null."""
    return F.when(ch.rlike(r"^[0-9]\z"), ch.cast("long"))


def first_occurs_after_start(text: Column, needle: str) -> Column:
    """True when ``needle`` first occurs in ``text`` after its first character."""
    return F.coalesce(F.instr(text, needle) > 1, F.lit(False))


def message_key(text: Column) -> Column:
    """Text under which equal messages are found: case folded, without outer Unicode white space.

    Lower, upper and lower case in turn fold all but a few letters ('ß' gives
    'ss').  Dotless i keeps its place in between, and final sigma becomes an
    ordinary one; both steps also keep the optimizer from merging the three.
    """
    trimmed = F.regexp_replace(text, r"(?U)^\s+|\s+\z", "")
    upper = F.upper(F.translate(F.lower(trimmed), "ı", _DOTLESS))
    return F.translate(F.lower(F.translate(upper, _DOTLESS, _DOTLESS)), "ς" + _DOTLESS, "σı")
