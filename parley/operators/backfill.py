"""Backfills: re-run a time range in batch and reconcile it with the stream.

A backfill keeps only rows inside a half-open event-time range and withholds
gap sessions that may still continue past the end of the range (their last
row is less than one gap before the end).  Reconciliation replaces streamed
records that a backfilled gap session covers, so each conversation is
counted once even when the stream started in the middle of it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley import rules
from parley.functions.time import utc_date, whole_second_instant
from parley.operators.gaps import gap_sessions, label_gap_sessions
from parley.operators.sessions import session_aggregates
from parley.schemas import SESSION_RECORD_COLUMNS


def instant(value: str | datetime):
    """A UTC instant literal, independent of the session time zone."""
    if isinstance(value, datetime):
        value = value.strftime("%Y-%m-%dT%H:%M:%S") + "Z"
    return F.to_timestamp(F.lit(value), "yyyy-MM-dd'T'HH:mm:ssX")


def lines_in_range(lines: DataFrame, start, end) -> DataFrame:
    """Raw lines stamped in [start, end), to parse in place of the whole history.

    Only the envelope's timestamp is decoded here.  Every line that parsing
    would accept with an event time in the range is kept.  ``start`` may be None.
    """
    stamp = F.from_json("value", "timestamp string")["timestamp"]
    at = whole_second_instant(stamp)
    return lines.where(at < instant(end) if start is None else (at >= instant(start)) & (at < instant(end)))


def in_range(logs: DataFrame, start, end) -> DataFrame:
    """Rows with start <= event_time < end."""
    t = F.col("event_time")
    return logs.where((t >= instant(start)) & (t < instant(end)))


def backfill_range(logs: DataFrame, start, end) -> DataFrame:
    return in_range(logs, start, end).select("source_file", "line_no", "session", "timestamp", "event_time")


def complete_sessions(logs: DataFrame, cutoff, gap_seconds: int = rules.SESSION_GAP_SECONDS) -> DataFrame:
    """Gap sessions of rows before the cutoff, flagged complete when their
    last row is at least one gap before the cutoff."""
    before = logs.where(F.col("event_time") < instant(cutoff))
    g = gap_sessions(before, gap_seconds)
    last = F.col("window_end") - F.make_interval(secs=F.lit(gap_seconds))
    return g.select(
        "session",
        "window_start",
        last.alias("last_event_time"),
        (F.col("window_end") <= instant(cutoff)).alias("complete"),
    )


def complete_gap_rows(logs: DataFrame, start, end, gap_seconds: int = rules.SESSION_GAP_SECONDS) -> DataFrame:
    """Rows in [start, end) labelled with ``window_start`` and ``window_last``,
    keeping only gap sessions that end at least one gap before ``end``."""
    labelled = label_gap_sessions(in_range(logs, start, end), gap_seconds)
    closed = F.col("window_last") + F.make_interval(secs=F.lit(gap_seconds)) <= instant(end)
    return labelled.where(closed)


def backfill_sessions(logs: DataFrame, start, end, gap_seconds: int = rules.SESSION_GAP_SECONDS) -> DataFrame:
    """Records of the complete gap sessions inside the range, with
    ``window_start`` and ``window_last`` (last event time)."""
    kept = complete_gap_rows(logs, start, end, gap_seconds)
    return session_aggregates(kept, ["session", "window_start", "window_last"])


def reconcile_backfill(streamed: DataFrame, backfilled: DataFrame, gap_seconds: int = rules.SESSION_GAP_SECONDS) -> DataFrame:
    """Backfilled records plus the streamed records no backfilled gap session covers.

    A streamed record is covered when a backfilled record of the same session
    id has window_start <= its timestamp < window_last + gap.  The join is on
    session id and UTC day (each backfilled window is listed once per day it
    touches), so only records of the same session and day are compared.
    """
    window_end = F.col("window_last") + F.make_interval(secs=F.lit(gap_seconds))
    days = F.sequence(utc_date(F.col("window_start")), utc_date(window_end))
    cover = backfilled.select(
        F.col("session_id").alias("_sid"),
        F.col("window_start").alias("_ws"),
        window_end.alias("_we"),
        F.explode(days).alias("_day"),
    )
    s = streamed.withColumn("_day", utc_date(F.col("timestamp")))
    cond = (
        (s["session_id"] == cover["_sid"])
        & (s["_day"] == cover["_day"])
        & (s["timestamp"] >= cover["_ws"])
        & (s["timestamp"] < cover["_we"])
    )
    surviving = s.join(cover, cond, "left_anti").select(*SESSION_RECORD_COLUMNS)
    return backfilled.select(*SESSION_RECORD_COLUMNS, F.lit("backfill").alias("source")).unionByName(
        surviving.withColumn("source", F.lit("stream"))
    )
