"""Maintenance of the session-record and transcript tables.

Appends without row ids duplicate rows when a run is repeated, and a stream
started mid-session writes a second key for the same conversation.  These
operators find and repair such rows with set operations and anti joins; all
of them shuffle on the record key only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parley.schemas import SESSION_RECORD_COLUMNS, TRANSCRIPT_COLUMNS

# Reference SQL (DuckDB) over the history tables, used to test the operators.
DISTINCT_RECORD_ROWS_SQL = """
SELECT record_key, timestamp, session_id, num_fallback_triggered, escalated, origin,
       conversation_depth, csat, sentiment_score, ext_shopper_id, count(*) AS copies
FROM record_history
GROUP BY ALL
"""

CONFLICTING_RECORD_KEYS_SQL = """
WITH versions AS (
  SELECT record_key, conversation_depth, count(*) AS copies
  FROM record_history
  WHERE record_key IS NOT NULL
  GROUP BY record_key, timestamp, session_id, num_fallback_triggered, escalated, origin,
           conversation_depth, csat, sentiment_score, ext_shopper_id
)
SELECT record_key, sum(copies)::BIGINT AS n_rows, count(*) AS n_versions, max(conversation_depth) AS max_depth
FROM versions
GROUP BY record_key
HAVING count(*) >= 2
"""

ORPHAN_KEYS_SQL = """
WITH r AS (SELECT record_key AS key, count(*) AS n FROM record_history WHERE record_key IS NOT NULL GROUP BY 1),
     t AS (SELECT record_lookup_key AS key, count(*) AS n FROM transcript_history
           WHERE record_lookup_key IS NOT NULL GROUP BY 1)
SELECT coalesce(r.key, t.key) AS key,
       CASE WHEN r.key IS NULL THEN 'no_record' ELSE 'no_transcript' END AS side,
       coalesce(r.n, t.n) AS n_rows
FROM r FULL OUTER JOIN t ON r.key = t.key
WHERE r.key IS NULL OR t.key IS NULL
"""


def dedupe_session_table(history: DataFrame) -> DataFrame:
    """One row per distinct full record row, with the number of copies."""
    return history.groupBy(*SESSION_RECORD_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def conflicting_record_keys(history: DataFrame) -> DataFrame:
    """Record keys that carry two or more distinct full rows."""
    versions = (
        history.where(F.col("record_key").isNotNull())
        .groupBy(*SESSION_RECORD_COLUMNS)
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    return (
        versions.groupBy("record_key")
        .agg(
            F.sum("_copies").cast("long").alias("n_rows"),
            F.count(F.lit(1)).alias("n_versions"),
            F.max("conversation_depth").alias("max_depth"),
        )
        .where(F.col("n_versions") >= 2)
    )


def orphan_transcript_rows(history: DataFrame, transcript_history: DataFrame) -> DataFrame:
    """Keys present in only one of the two tables, with their row counts there."""
    rec = (
        history.where(F.col("record_key").isNotNull())
        .groupBy(F.col("record_key").alias("key"))
        .agg(F.count(F.lit(1)).alias("_rec_rows"))
    )
    tr = (
        transcript_history.where(F.col("record_lookup_key").isNotNull())
        .groupBy(F.col("record_lookup_key").alias("key"))
        .agg(F.count(F.lit(1)).alias("_tr_rows"))
    )
    both = rec.join(tr, on="key", how="full_outer")
    return both.where(F.col("_rec_rows").isNull() | F.col("_tr_rows").isNull()).select(
        "key",
        F.when(F.col("_rec_rows").isNull(), F.lit("no_record")).otherwise(F.lit("no_transcript")).alias("side"),
        F.coalesce(F.col("_rec_rows"), F.col("_tr_rows")).alias("n_rows"),
    )


def _same(a: Column, b: Column, is_double: bool) -> Column:
    if is_double:
        return (a.isNull() & b.isNull()) | F.coalesce(F.abs(a - b) <= F.lit(1e-9), F.lit(False)) | (a == b)
    return a.eqNullSafe(b)


def audit_session_table(recomputed: DataFrame, history: DataFrame) -> DataFrame:
    """Compare recomputed records with the table: missing, extra, same or different."""
    doubles = {"sentiment_score"}
    fresh = recomputed.select(*[F.col(c).alias(f"n_{c}") for c in SESSION_RECORD_COLUMNS])
    old = history.where(F.col("record_key").isNotNull()).select(
        *[F.col(c).alias(f"o_{c}") for c in SESSION_RECORD_COLUMNS]
    )
    joined = fresh.join(old, F.col("n_record_key") == F.col("o_record_key"), "full_outer")
    equal = F.lit(True)
    for c in SESSION_RECORD_COLUMNS:
        equal = equal & _same(F.col(f"n_{c}"), F.col(f"o_{c}"), c in doubles)
    per_pair = joined.select(
        F.coalesce(F.col("n_record_key"), F.col("o_record_key")).alias("record_key"),
        F.col("n_record_key").isNotNull().alias("_in_new"),
        F.col("o_record_key").isNotNull().alias("_in_old"),
        (F.col("n_record_key").isNotNull() & F.col("o_record_key").isNotNull() & equal).alias("_same"),
    )
    summary = per_pair.groupBy("record_key").agg(
        F.bool_or("_in_new").alias("_in_new"), F.bool_or("_in_old").alias("_in_old"), F.bool_or("_same").alias("_same")
    )
    status = (
        F.when(~F.col("_in_old"), F.lit("missing"))
        .when(~F.col("_in_new"), F.lit("extra"))
        .when(F.col("_same"), F.lit("same"))
        .otherwise(F.lit("different"))
    )
    return summary.select("record_key", status.alias("status"))


def upsert_session_table(fresh: DataFrame, history: DataFrame) -> DataFrame:
    """New records replace table rows by record key; other rows are kept once."""
    kept = history.join(fresh.select("record_key"), on="record_key", how="left_anti").dropDuplicates()
    return fresh.select(*SESSION_RECORD_COLUMNS).unionByName(kept.select(*SESSION_RECORD_COLUMNS))


def upsert_transcript_table(fresh: DataFrame, history: DataFrame) -> DataFrame:
    """New transcripts replace all rows of their keys; other rows are kept once."""
    keys = fresh.select("record_lookup_key").distinct()
    kept = history.join(keys, on="record_lookup_key", how="left_anti").dropDuplicates()
    return fresh.select(*TRANSCRIPT_COLUMNS).unionByName(kept.select(*TRANSCRIPT_COLUMNS))
