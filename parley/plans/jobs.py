"""Ready-made jobs over a folder of warehouse tables.

Every function takes ``(spark, tables_dir)``, reads the tables it needs from
``tables_dir`` and returns a DataFrame without collecting it.  They are thin
compositions of the operators in ``parley.operators``; parameters that a
real run would pass (ranges, patterns, output folders) are keyword arguments
with documented defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.operators import backfill as backfill_ops
from parley.operators import compaction, delivery, exchanges, gaps, metrics, normalize, predicates, sessions, table_maintenance, transcripts
from parley.plans.workspace import new_run_folder
from parley.sources import exports, tables
from parley.streaming.topic import as_log_lines


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize.parse_log_lines(normalize.sink_lines(tables.log_lines(spark, tables_dir)))


def _logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize.accepted_rows(_parsed(spark, tables_dir))


def _stored_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted rows, parsed once and stored, for jobs whose plans read them in several branches."""
    return stored(_logs(spark, tables_dir), "logs")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """A DataFrame written to a new shared folder and read back."""
    folder = new_run_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _logs_between(spark: SparkSession, tables_dir: str, start: str | None, end: str) -> DataFrame:
    """Accepted rows of a time range; payloads of other lines are not decoded."""
    lines = normalize.sink_lines(tables.log_lines(spark, tables_dir))
    return normalize.accepted_rows(normalize.parse_log_lines(backfill_ops.lines_in_range(lines, start, end)))


# --- raw lines and parsing -------------------------------------------------


def read_log_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines of files in the sink layout, blank lines included."""
    return normalize.sink_lines(tables.log_lines(spark, tables_dir))


def log_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five envelope fields of every line that is exactly one JSON object."""
    p = _parsed(spark, tables_dir)
    return p.where(F.col("reject_reason").isNull() | (F.col("reject_reason") != "invalid_json")).select(
        "source_file",
        "line_no",
        F.col("env_timestamp").alias("timestamp"),
        F.col("env_session").alias("session"),
        F.col("env_log_type").alias("log_type"),
        F.col("env_request_id").alias("request_id"),
        "text_payload",
    )


def payload_body(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload body (text from the first '{') of every JSON line with a string textPayload."""
    return normalize.payload_bodies(read_log_files(spark, tables_dir))


def _type_rows(spark: SparkSession, tables_dir: str, log_type: str) -> DataFrame:
    """Lines of one log type with a readable payload; a malformed timestamp does not matter here."""
    reason = F.col("reject_reason")
    readable = reason.isNull() | (reason == "invalid_timestamp")
    return _parsed(spark, tables_dir).where(readable & (F.col("log_type") == log_type))


def user_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer text and event of accepted user request logs."""
    return _type_rows(spark, tables_dir, "dialogflow_request").select(
        "source_file", "line_no", "session", "message", "event"
    )


def webhook_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intent name, sentiment score and origin of accepted webhook requests."""
    return _type_rows(spark, tables_dir, "conversation_request").select(
        "source_file", "line_no", "message", "event", "sentiment_score", "sentiment_magnitude", "origin"
    )


def shopper_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """External shopper id of accepted webhook requests."""
    return _type_rows(spark, tables_dir, "conversation_request").select("source_file", "line_no", "ext_shopper_id")


def agent_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched intent and spoken reply of accepted agent responses."""
    return _type_rows(spark, tables_dir, "dialogflow_response").select("source_file", "line_no", "intent", "message")


def match_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intent detection confidence of accepted agent responses."""
    return _type_rows(spark, tables_dir, "dialogflow_response").select("source_file", "line_no", "match_confidence")


def feedback_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer rating carried by accepted agent responses (0 when none)."""
    return _type_rows(spark, tables_dir, "dialogflow_response").select("source_file", "line_no", "feedback_score")


def webhook_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fulfilment reply and follow-up event of accepted webhook responses."""
    return _type_rows(spark, tables_dir, "conversation_response").select("source_file", "line_no", "event", "message")


def normalize_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every accepted line as one typed 14-field log row."""
    from parley.schemas import LOG_FIELDS

    return _logs(spark, tables_dir).select("source_file", "line_no", *LOG_FIELDS)


def rejected_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined lines with the first reason that applies."""
    return normalize.rejected_rows(_parsed(spark, tables_dir)).drop("session")


def event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event time (whole UTC seconds) of every accepted log row."""
    return _logs(spark, tables_dir).select("source_file", "line_no", "timestamp", "event_time")


# --- row flags --------------------------------------------------------------


def customer_turns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return predicates.customer_turns(_logs(spark, tables_dir))


def fallback_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return predicates.fallback_rows(_logs(spark, tables_dir))


def speaker_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return predicates.speaker_split(_logs(spark, tables_dir))


def valid_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.valid_sessions(_parsed(spark, tables_dir))


# --- session records ----------------------------------------------------------


def session_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-session analytics record, one row per session id."""
    return sessions.session_records(_logs(spark, tables_dir))


def session_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.session_keys(_logs(spark, tables_dir))


def session_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.session_origin(_logs(spark, tables_dir))


def session_escalation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.session_escalation(_logs(spark, tables_dir))


def session_shopper(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.session_shopper(_logs(spark, tables_dir))


def session_fallbacks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.session_fallbacks(_logs(spark, tables_dir))


def session_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.session_depth(_logs(spark, tables_dir))


def session_csat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.session_csat(_logs(spark, tables_dir))


def session_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.session_sentiment(_logs(spark, tables_dir))


# --- transcripts ----------------------------------------------------------------


def ordered_turns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transcripts.ordered_turns(_stored_logs(spark, tables_dir))


def transcript_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transcripts.transcript_keys(_stored_logs(spark, tables_dir))


def fallback_triggers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transcripts.fallback_triggers(_stored_logs(spark, tables_dir))


def transcripts_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ordered transcript of every session."""
    return transcripts.transcripts(_stored_logs(spark, tables_dir))


# --- gap sessions ---------------------------------------------------------------


def gap_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gaps.gap_sessions(_logs(spark, tables_dir))


def gap_session_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gaps.gap_session_records(_stored_logs(spark, tables_dir))


def gap_session_transcripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gaps.gap_session_transcripts(_stored_logs(spark, tables_dir))

# --- reports --------------------------------------------------------------------


# Default parameters of the parameterised jobs (one week of traffic; a day pattern).
DEFAULT_RANGE_START = "2026-03-09T00:00:00Z"
DEFAULT_RANGE_END = "2026-03-16T00:00:00Z"
DEFAULT_EXPORT_PATTERN = "2026-03-14"
# The message topic holds entries from here on.
DEFAULT_TOPIC_START = "2026-03-23T00:00:00Z"


def daily_session_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.daily_session_metrics(session_records(spark, tables_dir))


def csat_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.csat_distribution(session_records(spark, tables_dir))


def shopper_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.shopper_sessions(session_records(spark, tables_dir))


def fallback_trigger_messages(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    return metrics.fallback_trigger_messages(transcripts_table(spark, tables_dir), k)


def intent_confidence_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.intent_confidence_stats(_logs(spark, tables_dir))


def approx_daily_shoppers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.approx_daily_shoppers(session_records(spark, tables_dir))


def approx_depth_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.approx_depth_percentiles(session_records(spark, tables_dir))


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.quarantine_summary(rejected_logs(spark, tables_dir))


def duplicate_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.duplicate_log_lines(read_log_files(spark, tables_dir))


def turn_exchanges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer request, bot answer, webhook outcome and response time of every exchange."""
    return exchanges.turn_exchanges(_logs(spark, tables_dir))


def intent_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often one intent follows another within a visit."""
    return exchanges.intent_flow(_stored_logs(spark, tables_dir))


def log_type_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.log_type_daily_counts(_logs(spark, tables_dir))


def audit_log_delivery(spark: SparkSession, tables_dir: str, start: str = DEFAULT_TOPIC_START) -> DataFrame:
    """Hours in which entries reached only the topic or only the sink files."""
    topic = as_log_lines(tables.read_table(spark, tables_dir, tables.LOG_MESSAGES))
    return delivery.audit_delivery(read_log_files(spark, tables_dir), topic, start)


# --- table maintenance ------------------------------------------------------------


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, tables.RECORD_HISTORY)


def _transcript_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, tables.TRANSCRIPT_HISTORY)


def dedupe_session_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_maintenance.dedupe_session_table(_history(spark, tables_dir))


def conflicting_record_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_maintenance.conflicting_record_keys(_history(spark, tables_dir))


def orphan_transcript_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_maintenance.orphan_transcript_rows(_history(spark, tables_dir), _transcript_history(spark, tables_dir))


def audit_session_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_maintenance.audit_session_table(session_records(spark, tables_dir), _history(spark, tables_dir))


def upsert_session_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_maintenance.upsert_session_table(stored(session_records(spark, tables_dir), "records"), _history(spark, tables_dir))


def upsert_transcript_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_maintenance.upsert_transcript_table(stored(transcripts_table(spark, tables_dir), "transcripts"), _transcript_history(spark, tables_dir))


# --- export bucket ------------------------------------------------------------------


def _objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, tables.EXPORT_OBJECTS)


def load_export_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.load_export_records(_objects(spark, tables_dir))


def load_export_transcripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.load_export_transcripts(_objects(spark, tables_dir))


def select_exports(spark: SparkSession, tables_dir: str, pattern: str = DEFAULT_EXPORT_PATTERN) -> DataFrame:
    return compaction.select_exports(_objects(spark, tables_dir), pattern).select("object_name", "kind", "size_bytes")


# --- backfills ------------------------------------------------------------------------


def backfill_range(
    spark: SparkSession, tables_dir: str, start: str = DEFAULT_RANGE_START, end: str = DEFAULT_RANGE_END
) -> DataFrame:
    return backfill_ops.backfill_range(_logs_between(spark, tables_dir, start, end), start, end)


def complete_sessions(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_RANGE_END) -> DataFrame:
    return backfill_ops.complete_sessions(_logs_between(spark, tables_dir, None, cutoff), cutoff)
