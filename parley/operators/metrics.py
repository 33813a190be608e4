"""Dashboard and data-quality reports over session records, transcripts and logs.

All are single aggregations with map-side partial aggregation; the only
global ordering is the top-k of ``fallback_trigger_messages``, which ranks
the already aggregated message groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parley import rules
from parley.functions.text import message_key
from parley.functions.time import utc_date
from parley.operators.predicates import is_fallback

# Reference SQL (DuckDB) over log_lines, used to test duplicate_log_lines.
DUPLICATE_SINK_LINES_SQL = """
SELECT value, count(*) AS copies,
       min({'f': source_file, 'l': line_no}).f AS first_file,
       min({'f': source_file, 'l': line_no}).l AS first_line_no
FROM log_lines
WHERE regexp_full_match(source_file, 'dialogflow_agent/[^/]+/[^/]+/[^/]+/[^/]+\\.json') AND value <> ''
GROUP BY value
HAVING count(*) > 1
"""


def daily_session_metrics(records: DataFrame) -> DataFrame:
    """Per UTC day and channel: sessions, depth, fallbacks, escalations, ratings."""
    rated = F.col("csat") > 0
    return records.groupBy(utc_date(F.col("timestamp")).alias("day"), "origin").agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.sum("conversation_depth").cast("long").alias("total_depth"),
        F.sum("num_fallback_triggered").cast("long").alias("total_fallbacks"),
        F.count_if(F.col("escalated")).alias("n_escalated"),
        F.count_if(rated).alias("n_rated"),
        F.avg(F.when(rated, F.col("csat"))).alias("avg_csat"),
    )


def csat_distribution(records: DataFrame) -> DataFrame:
    """Sessions per satisfaction score (-1 = none) and channel."""
    return records.groupBy("origin", "csat").agg(
        F.count(F.lit(1)).alias("n_sessions"), F.count_if(F.col("escalated")).alias("n_escalated")
    )


def shopper_sessions(records: DataFrame) -> DataFrame:
    """Per known shopper: sessions, first and last seen, escalations, depth."""
    known = ~F.col("ext_shopper_id").isin(rules.UNDEFINED_SHOPPER, "")
    return (
        records.where(known)
        .groupBy("ext_shopper_id")
        .agg(
            F.count(F.lit(1)).alias("n_sessions"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
            F.count_if(F.col("escalated")).alias("n_escalated"),
            F.sum("conversation_depth").cast("long").alias("total_depth"),
        )
    )


def fallback_trigger_messages(transcript: DataFrame, k: int = 50) -> DataFrame:
    """The k customer messages that most often preceded a bot fallback.

    Messages are grouped whatever their case and outer white space;
    ranks are by row count, ties by message text.
    """
    customer = F.col("customer")
    candidates = transcript.where(F.col("fallback_trigger") & customer.isNotNull() & (customer != ""))
    grouped = candidates.groupBy(message_key(customer).alias("message")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("record_lookup_key").alias("n_sessions")
    )
    # Ranking a global top-k needs one ordering over the aggregated groups;
    # each task keeps its own top k first, so only k rows per task move.
    top = grouped.orderBy(F.col("n_rows").desc(), F.col("message").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("n_rows").desc(), F.col("message").asc()))
    return top.select("message", "n_rows", "n_sessions", rank.cast("int").alias("rank"))


def intent_confidence_stats(logs: DataFrame) -> DataFrame:
    """Per matched intent of agent responses: count, mean confidence, sessions."""
    responses = logs.where(F.col("log_type") == rules.DIALOGFLOW_RESPONSE)
    return responses.groupBy("intent").agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.avg("match_confidence").alias("avg_confidence"),
        F.count_distinct("session").alias("n_sessions"),
    ).withColumn("is_fallback", is_fallback(F.col("intent")))


def approx_daily_shoppers(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct known shoppers per UTC day (HyperLogLog++)."""
    known = ~F.col("ext_shopper_id").isin(rules.UNDEFINED_SHOPPER, "")
    return records.groupBy(utc_date(F.col("timestamp")).alias("day")).agg(
        F.approx_count_distinct(F.when(known, F.col("ext_shopper_id")), rsd).alias("approx_shoppers"),
        F.count(F.lit(1)).alias("n_sessions"),
    )


def approx_depth_percentiles(records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90, p99 conversation depth per channel."""
    pct = F.percentile_approx("conversation_depth", [0.5, 0.9, 0.99], accuracy)
    return (
        records.groupBy("origin")
        .agg(F.count(F.lit(1)).alias("n_sessions"), pct.alias("_p"))
        .select(
            "origin",
            "n_sessions",
            F.col("_p")[0].cast("long").alias("p50"),
            F.col("_p")[1].cast("long").alias("p90"),
            F.col("_p")[2].cast("long").alias("p99"),
        )
    )


def quarantine_summary(rejected: DataFrame) -> DataFrame:
    """Rejected lines per sink-file date (from the YYYY/MM/DD folders) and reason."""
    parts = F.split(F.col("source_file"), "/")
    file_date = F.try_to_date(F.concat_ws("-", F.get(parts, 1), F.get(parts, 2), F.get(parts, 3)), "yyyy-MM-dd")
    return rejected.groupBy(file_date.alias("file_date"), "reject_reason").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_distinct("source_file").alias("n_files")
    )


def duplicate_log_lines(lines: DataFrame) -> DataFrame:
    """Non-blank raw lines that occur more than once, with their first location."""
    first = F.min(F.struct("source_file", "line_no"))
    return (
        lines.where(F.col("value") != "")
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("copies"), first.alias("_first"))
        .where(F.col("copies") > 1)
        .select("value", "copies", F.col("_first.source_file").alias("first_file"), F.col("_first.line_no").alias("first_line_no"))
    )


def log_type_daily_counts(logs: DataFrame) -> DataFrame:
    """Accepted log rows and distinct sessions per UTC day and log type."""
    return logs.groupBy(utc_date(F.col("event_time")).alias("day"), "log_type").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("session").alias("n_sessions")
    )
