"""Inactivity-gap sessions ("bursts") within one session id.

Within a session id, rows sorted by event time (whole UTC seconds) start a
new gap session where the pause since the previous row is at least the gap
(900 s: 899 s merges, 900 s splits).

A plain ``lag`` over a window partitioned by session would put a whole
session on one task.  Instead rows are first cut into fixed event-time
buckets (an hour by default) and split into local bursts per
``(session, bucket)``.  Local bursts are few (at most bucket/gap + 1 per
bucket), so merging them across buckets is a window over a small table.
Each bucket's local-to-global mapping is a short array, joined back on
``(session, bucket)``, which is how the rows are already partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parley import rules
from parley.operators.sessions import session_aggregates
from parley.operators.transcripts import transcript_rows, sequenced_logs
from parley.schemas import SESSION_RECORD_COLUMNS, TRANSCRIPT_COLUMNS

_T = "_t"
_B = "_gap_bucket"
_L = "_local_burst"


def _local_bursts(logs: DataFrame, gap_seconds: int, bucket_seconds: int) -> DataFrame:
    t = F.unix_seconds(F.col("event_time"))
    # One explicit shuffle by (session, bucket), read by the burst window, the
    # burst summary and the join back, so upstream work (parsing) runs once.
    rows = logs.withColumns({_T: t, _B: F.floor(t / F.lit(bucket_seconds))}).repartition("session", _B)
    w = Window.partitionBy("session", _B).orderBy(_T)
    prev = F.lag(_T).over(w)
    starts = F.when(prev.isNull() | (F.col(_T) - prev >= gap_seconds), 1).otherwise(0)
    rows = rows.withColumn("_starts", starts)
    return rows.withColumn(_L, F.sum("_starts").over(w.rowsBetween(Window.unboundedPreceding, 0))).drop("_starts")


def _burst_summary(rows: DataFrame, gap_seconds: int) -> DataFrame:
    """One row per (session, bucket, local burst) with its global gap-session start."""
    local = rows.groupBy("session", _B, _L).agg(
        F.min(_T).alias("_start"), F.max(_T).alias("_end"), F.count(F.lit(1)).alias("_n")
    )
    w = Window.partitionBy("session").orderBy("_start")
    prev_end = F.lag("_end").over(w)
    local = local.withColumn("_new", F.when(prev_end.isNull() | (F.col("_start") - prev_end >= gap_seconds), 1).otherwise(0))
    local = local.withColumn("_gid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    whole = Window.partitionBy("session", "_gid")
    return local.withColumns({"_window_start": F.min("_start").over(whole), "_window_last": F.max("_end").over(whole)})


def gap_sessions(logs: DataFrame, gap_seconds: int = rules.SESSION_GAP_SECONDS, bucket_seconds: int = 3600) -> DataFrame:
    """One row per gap session: session, window_start, window_end (last event
    time + gap), n_rows."""
    summary = _burst_summary(_local_bursts(logs, gap_seconds, bucket_seconds), gap_seconds)
    return summary.groupBy("session", "_window_start").agg(
        F.max("_end").alias("_last"), F.sum("_n").alias("n_rows")
    ).select(
        "session",
        F.timestamp_seconds("_window_start").alias("window_start"),
        F.timestamp_seconds(F.col("_last") + F.lit(gap_seconds)).alias("window_end"),
        F.col("n_rows").cast("long").alias("n_rows"),
    )


def label_gap_sessions(
    logs: DataFrame, gap_seconds: int = rules.SESSION_GAP_SECONDS, bucket_seconds: int = 3600
) -> DataFrame:
    """Add ``window_start`` and ``window_last`` (first and last event time of
    the row's gap session) to log rows."""
    rows = _local_bursts(logs, gap_seconds, bucket_seconds)
    summary = _burst_summary(rows, gap_seconds)
    # Per (session, bucket): local burst number -> gap-session bounds.  At most
    # bucket_seconds / gap_seconds + 1 entries, so the arrays stay tiny.
    mapping = summary.groupBy("session", _B).agg(
        F.array_sort(F.collect_list(F.struct(F.col(_L), F.col("_window_start"), F.col("_window_last")))).alias(
            "_bursts"
        )
    )
    labelled = rows.join(mapping, on=["session", _B], how="inner")
    burst = F.element_at(F.col("_bursts"), F.col(_L).cast("int"))
    return labelled.withColumns(
        {
            "window_start": F.timestamp_seconds(burst["_window_start"]),
            "window_last": F.timestamp_seconds(burst["_window_last"]),
        }
    ).drop(_T, _B, _L, "_bursts")


def gap_session_records(logs: DataFrame, gap_seconds: int = rules.SESSION_GAP_SECONDS) -> DataFrame:
    """One session record per gap session, plus its ``window_start``."""
    labelled = label_gap_sessions(logs, gap_seconds).drop("window_last")
    return session_aggregates(labelled, ["session", "window_start"]).select(*SESSION_RECORD_COLUMNS, "window_start")


def gap_session_transcripts(logs: DataFrame, gap_seconds: int = rules.SESSION_GAP_SECONDS) -> DataFrame:
    """Transcripts with order, key and fallback wrap-around taken per gap session."""
    labelled = label_gap_sessions(logs, gap_seconds).drop("window_last")
    return transcript_rows(sequenced_logs(labelled, ["session", "window_start"])).select(*TRANSCRIPT_COLUMNS, "turn_no")
