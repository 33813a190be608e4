"""Ordered transcripts: one row per log row, in session order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley import rules
from parley.functions.time import micro_instant
from parley.operators.ordering import sequence_within_groups
from parley.operators.predicates import speaker_columns, with_flags
from parley.operators.sessions import SESSION_ORDER
from parley.schemas import TRANSCRIPT_COLUMNS


def sequenced_logs(logs: DataFrame, keys: Sequence[str] = ("session",), bucket_chars: int = rules.ORDER_BUCKET_CHARS) -> DataFrame:
    """Log rows with flags, ``turn_no``, ``next_flag`` (next row is a fallback)
    and ``group_first`` (first row of the session or gap session).

    Rows are split into hourly timestamp buckets so one large session is
    spread over many tasks (see ``sequence_within_groups``).
    """
    flagged = with_flags(logs)
    bucket = F.substring(F.col("timestamp"), 1, bucket_chars)
    return sequence_within_groups(flagged, list(keys), SESSION_ORDER, bucket, "is_fallback")


def transcript_rows(sequenced: DataFrame, *more: str) -> DataFrame:
    """Transcript columns plus ``turn_no``, the line key and ``more`` columns, from ``sequenced_logs``."""
    customer, agent = speaker_columns(F.col("is_customer"), F.col("message"))
    return sequenced.select(
        F.concat(F.col("session"), F.lit("_"), F.col("group_first.timestamp")).alias("record_lookup_key"),
        micro_instant(F.col("timestamp")).alias("timestamp"),
        customer.alias("customer"),
        agent.alias("agent"),
        "intent",
        "event",
        "sentiment_score",
        "sentiment_magnitude",
        F.col("next_flag").alias("fallback_trigger"),
        "match_confidence",
        "turn_no",
        "source_file",
        "line_no",
        F.col("timestamp").alias("raw_timestamp"),
        *more,
    )


def transcripts(logs: DataFrame, keys: Sequence[str] = ("session",)) -> DataFrame:
    """One transcript row per log row; ``turn_no`` fixes the order."""
    return transcript_rows(sequenced_logs(logs, keys)).select(*TRANSCRIPT_COLUMNS, "turn_no")


def ordered_turns(logs: DataFrame) -> DataFrame:
    """Each log row's 1-based position in its session's order."""
    return sequenced_logs(logs).select("source_file", "line_no", "session", "timestamp", "turn_no")


def transcript_keys(logs: DataFrame) -> DataFrame:
    """Each log row stamped with its session's record key."""
    return sequenced_logs(logs).select(
        "source_file",
        "line_no",
        F.concat(F.col("session"), F.lit("_"), F.col("group_first.timestamp")).alias("record_lookup_key"),
    )


def fallback_triggers(logs: DataFrame) -> DataFrame:
    """True on the row just before each fallback row (wrapping around)."""
    return sequenced_logs(logs).select("source_file", "line_no", F.col("next_flag").alias("fallback_trigger"))
