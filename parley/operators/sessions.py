"""Per-session analytics records.

All record fields are aggregates that Spark computes partially on the map
side (counts, boolean ors and ``max`` over an ordering struct), so a session
holding a large share of the rows still reaches the final aggregation as one
small partial row per input partition.  "Last value in session order" is the
``max`` of a struct whose leading fields are the order columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parley import rules
from parley.functions.numeric import round_half_even_exact
from parley.functions.time import micro_instant
from parley.operators.predicates import with_flags
from parley.schemas import SESSION_RECORD_COLUMNS

# Order of rows within a session: raw timestamp string, then tie-breakers.
SESSION_ORDER = ["timestamp", "request_id", "log_type", "source_file", "line_no"]


def _last_where(condition: Column, value: Column) -> Column:
    """Value of the last row (in session order) where ``condition`` holds."""
    order = [F.col(c) for c in SESSION_ORDER]
    return F.max(F.when(condition, F.struct(*order, value.alias("_v"))))["_v"]


def record_aggregations() -> list[Column]:
    """Aggregate expressions of a session record over flagged log rows.

    All are mergeable (partial aggregation in batch, session-window state in
    streaming); ``finish_records`` turns them into record columns.
    """
    fb = F.col("feedback_score")
    shopper = F.col("ext_shopper_id")
    return [
        F.min("timestamp").alias("_first_ts"),
        F.count_if(F.col("is_fallback")).alias("num_fallback_triggered"),
        F.coalesce(F.bool_or(F.col("intent") == rules.ESCALATION_INTENT), F.lit(False)).alias("escalated"),
        F.coalesce(F.bool_or(F.col("origin") == rules.ORIGIN_BUSINESS_MESSAGES), F.lit(False)).alias("_bm"),
        F.count_if(F.col("is_customer")).alias("conversation_depth"),
        _last_where(fb > 0, fb).alias("_csat"),
        F.sum(F.col("sentiment_score") * F.col("sentiment_magnitude")).alias("_sentiment_sum"),
        _last_where(shopper != rules.UNDEFINED_SHOPPER, shopper).alias("_shopper"),
    ]


def finish_records(agg: DataFrame, session: str, extra: Sequence[Column | str] = ()) -> DataFrame:
    """Record columns from ``record_aggregations`` output, then ``extra``
    columns and ``first_ts`` (raw timestamp string of the first row)."""
    depth = F.col("conversation_depth")
    sentiment = F.when(
        depth > 0, F.coalesce(round_half_even_exact(F.try_divide(F.col("_sentiment_sum"), depth)), F.lit(0.0))
    ).otherwise(F.lit(0.0))
    sid = F.col(session)
    return agg.select(
        F.concat(sid, F.lit("_"), F.col("_first_ts")).alias("record_key"),
        micro_instant(F.col("_first_ts")).alias("timestamp"),
        sid.alias("session_id"),
        "num_fallback_triggered",
        "escalated",
        F.when(F.col("_bm"), F.lit(rules.ORIGIN_BUSINESS_MESSAGES)).otherwise(F.lit(rules.ORIGIN_WEB)).alias("origin"),
        "conversation_depth",
        F.coalesce(F.col("_csat"), F.lit(rules.NO_CSAT)).cast("long").alias("csat"),
        sentiment.alias("sentiment_score"),
        F.coalesce(F.col("_shopper"), F.lit(rules.UNDEFINED_SHOPPER)).alias("ext_shopper_id"),
        *extra,
        F.col("_first_ts").alias("first_ts"),
    )


def session_aggregates(logs: DataFrame, keys: Sequence[str] = ("session",)) -> DataFrame:
    """One row per group of ``keys`` with every session-record column.

    The first key is the session id; further keys (such as a gap-session
    start) are kept as extra columns after the ten record columns, followed
    by ``first_ts``, the raw timestamp string of the first row.
    """
    keys = list(keys)
    agg = with_flags(logs).groupBy(*keys).agg(*record_aggregations())
    return finish_records(agg, keys[0], keys[1:])


def session_records(logs: DataFrame) -> DataFrame:
    """The per-session analytics record, one row per session id over all time."""
    return session_aggregates(logs).select(*SESSION_RECORD_COLUMNS)


def session_keys(logs: DataFrame) -> DataFrame:
    return session_aggregates(logs).select("session_id", "record_key", "timestamp")


def session_origin(logs: DataFrame) -> DataFrame:
    return session_aggregates(logs).select("session_id", "origin")


def session_escalation(logs: DataFrame) -> DataFrame:
    return session_aggregates(logs).select("session_id", "escalated")


def session_shopper(logs: DataFrame) -> DataFrame:
    return session_aggregates(logs).select("session_id", "ext_shopper_id")


def session_fallbacks(logs: DataFrame) -> DataFrame:
    return session_aggregates(logs).select("session_id", "num_fallback_triggered")


def session_depth(logs: DataFrame) -> DataFrame:
    return session_aggregates(logs).select("session_id", "conversation_depth")


def session_csat(logs: DataFrame) -> DataFrame:
    return session_aggregates(logs).select("session_id", "csat")


def session_sentiment(logs: DataFrame) -> DataFrame:
    return session_aggregates(logs).select("session_id", "sentiment_score")


def valid_sessions(parsed: DataFrame) -> DataFrame:
    """Sessions with at least one accepted row, with accepted and rejected counts.

    ``parsed`` is the output of ``parse_log_lines``; rejected lines count for
    the session their envelope still names.
    """
    accepted = F.col("reject_reason").isNull()
    return (
        parsed.where(F.col("env_session").isNotNull())
        .groupBy(F.col("env_session").alias("session"))
        .agg(F.count_if(accepted).alias("n_rows"), F.count_if(~accepted).alias("n_rejected"))
        .where(F.col("n_rows") > 0)
    )
