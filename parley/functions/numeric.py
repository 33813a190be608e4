"""Rounding that matches decimal printing of a double.

``round(x, 3)`` must round the exact binary value half-to-even, as decimal
printing does (0.0625 gives 0.062 and 0.0005 gives 0.001).  Spark's ``round``
and ``bround`` round the shortest decimal representation instead, so the two
disagree on values that print as ties.  Here ``y = x * 1000`` is computed
together with its exact rounding error ``e`` (Dekker's two-product), which
tells on which side of a printed tie the exact product lies.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLITTER = 134217729.0  # 2**27 + 1


def round_half_even_exact(x: Column, digits: int = 3) -> Column:
    """Round a double to ``digits`` decimals on its exact binary value."""
    scale = float(10**digits)
    y = x * F.lit(scale)
    c = x * F.lit(_SPLITTER)
    hi = c - (c - x)
    err = (hi * F.lit(scale) - y) + (x - hi) * F.lit(scale)
    tie = (y - F.floor(y)) == F.lit(0.5)
    rounded = F.when(tie & (err != 0), y + F.signum(err) * F.lit(0.5)).otherwise(F.rint(y))
    # Adding 0.0 turns a negative zero into 0.0.
    return F.when(x.isNotNull(), rounded / F.lit(scale) + F.lit(0.0))
