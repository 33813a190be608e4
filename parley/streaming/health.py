"""Live health of the bot per quarter hour, from the message topic.

Every micro-batch adds its rows, cut down to a few flags, to a table that is
partitioned by event hour, and then counts anew the hours that it touched.
Windows are therefore right whatever the order of arrival, redelivered messages
count once, and an hour's rows are all that a late message makes Spark read.
Progress is in the query's checkpoint; a replayed batch replaces its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parley import rules
from parley.operators.predicates import is_fallback
from parley.streaming.sessions import overwrite_batch, parsed_messages

WINDOW_SECONDS = 900
HEALTH = (
    "window_start timestamp, n_rows long, n_sessions long, n_replies long, n_fallbacks long, "
    "n_escalations long, n_webhook_calls long, n_webhook_errors long"
)
_HOUR = "event_hour"


def health_rows(messages: DataFrame) -> DataFrame:
    """Accepted messages with their window, unless published over 300 s after its end."""
    rows = parsed_messages(messages).where(F.col("reject_reason").isNull() & (F.col("session") != rules.HEARTBEAT_SESSION))
    seconds = F.unix_seconds("event_time")
    start = seconds - F.pmod(seconds, F.lit(WINDOW_SECONDS))
    last = (start + WINDOW_SECONDS + rules.ALLOWED_LATENESS_SECONDS) * 1_000_000
    is_type = lambda name: F.col("log_type") == name
    return rows.where(F.unix_micros("publish_time") <= last).select(
        F.timestamp_seconds(start).alias("window_start"),
        "message_id",
        "session",
        is_type(rules.DIALOGFLOW_RESPONSE).alias("reply"),
        is_fallback(F.col("intent")).alias("fallback"),
        (F.col("intent") == rules.ESCALATION_INTENT).alias("escalation"),
        is_type(rules.CONVERSATION_REQUEST).alias("webhook_call"),
        is_type(rules.FULFILLMENT_ERROR).alias("webhook_error"),
        F.floor(seconds / 3600).cast("long").alias(_HOUR),
    )


def bot_health(rows: DataFrame) -> DataFrame:
    """One row per window with its counts; each message id counts once.

    Sessions are counted after rows are added up per session, so a window with
    one very busy session is still shared out.
    """
    flags = {"reply": "n_replies", "fallback": "n_fallbacks", "escalation": "n_escalations", "webhook_call": "n_webhook_calls", "webhook_error": "n_webhook_errors"}
    sessions = rows.dropDuplicates(["message_id"]).groupBy(_HOUR, "window_start", "session")
    sessions = sessions.agg(F.count("*").alias("n_rows"), *(F.count_if(F.col(flag)).alias(name) for flag, name in flags.items()))
    sums = [F.sum(name).alias(name) for name in flags.values()]
    return sessions.groupBy(_HOUR, "window_start").agg(F.sum("n_rows").alias("n_rows"), F.count("*").alias("n_sessions"), *sums)


def start_bot_health(spark: SparkSession, messages: DataFrame, folder: str, trigger: dict) -> StreamingQuery:
    """Keep ``<folder>/health`` up to date with the topic, by hour."""

    def refresh(batch: DataFrame, batch_id: int) -> None:
        overwrite_batch(batch, f"{folder}/rows", batch_id, (_HOUR,))
        rows = spark.read.schema(f"{batch_schema}, batch_id long").parquet(f"{folder}/rows")
        touched = rows.where(F.col("batch_id") == batch_id).select(_HOUR).distinct()
        counted = bot_health(rows.join(F.broadcast(touched), _HOUR, "left_semi"))  # hours of one micro-batch, a few rows
        counted.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(_HOUR).parquet(f"{folder}/health")

    found = health_rows(messages)
    batch_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in found.schema)
    return found.writeStream.foreachBatch(refresh).option("checkpointLocation", f"{folder}/checkpoint").trigger(**trigger).start()


def read_bot_health(spark: SparkSession, folder: str) -> DataFrame:
    """All windows so far, each once."""
    return spark.read.schema(f"{HEALTH}, {_HOUR} long").parquet(f"{folder}/health").drop(_HOUR)
