"""Log timestamp handling, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parley import rules


def has_timestamp_shape(ts: Column) -> Column:
    """True for YYYY-MM-DDTHH:MM:SS with an optional 1-9 digit fraction and Z."""
    return F.coalesce(ts.rlike(rules.TIMESTAMP_PATTERN), F.lit(False))


def whole_second_instant(ts: Column) -> Column:
    """The raw timestamp as a UTC instant with the fraction dropped (not rounded).

    The zone designator in the pattern makes the result the same whatever the
    session time zone is.
    """
    return F.try_to_timestamp(
        F.concat(F.substring(ts, 1, 19), F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mm:ssX")
    )


def micro_instant(ts: Column) -> Column:
    """The raw timestamp as a UTC instant, truncated to microseconds."""
    fraction = F.regexp_extract(ts, r"\.([0-9]+)Z\z", 1)
    micros = F.rpad(F.substring(fraction, 1, 6), 6, "0").cast("long")
    return F.timestamp_micros(F.unix_micros(whole_second_instant(ts)) + micros)


def utc_date(instant: Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone is."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / F.lit(86400)).cast("int"))
