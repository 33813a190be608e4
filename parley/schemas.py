"""Fixed schemas of the log rows and the two output tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Envelope keys the jobs read from each raw JSON line.
ENVELOPE_DDL = (
    "timestamp string, trace string, "
    "labels struct<type: string, request_id: string>, textPayload string"
)

# One typed log row (14 fields, in source order).
LOG_FIELDS = [
    "session",
    "message",
    "intent",
    "origin",
    "timestamp",
    "event",
    "log_type",
    "request_id",
    "sentiment_score",
    "sentiment_magnitude",
    "match_confidence",
    "feedback_score",
    "ext_shopper_id",
    "raw_payload",
]


# Session record table (analytic records), in column order.
SESSION_RECORD = T.StructType(
    [
        T.StructField("record_key", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("num_fallback_triggered", T.LongType()),
        T.StructField("escalated", T.BooleanType()),
        T.StructField("origin", T.StringType()),
        T.StructField("conversation_depth", T.LongType()),
        T.StructField("csat", T.LongType()),
        T.StructField("sentiment_score", T.DoubleType()),
        T.StructField("ext_shopper_id", T.StringType()),
    ]
)
SESSION_RECORD_COLUMNS = SESSION_RECORD.fieldNames()

# Transcript table (conversation records), in column order.
TRANSCRIPT_ROW = T.StructType(
    [
        T.StructField("record_lookup_key", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("customer", T.StringType()),
        T.StructField("agent", T.StringType()),
        T.StructField("intent", T.StringType()),
        T.StructField("event", T.StringType()),
        T.StructField("sentiment_score", T.DoubleType()),
        T.StructField("sentiment_magnitude", T.DoubleType()),
        T.StructField("fallback_trigger", T.BooleanType()),
        T.StructField("match_confidence", T.DoubleType()),
    ]
)
TRANSCRIPT_COLUMNS = TRANSCRIPT_ROW.fieldNames()


# Topic messages as stored in the log_messages table.
LOG_MESSAGE = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("data", T.BinaryType()),
    ]
)


def ddl(schema: T.StructType) -> str:
    """A schema as text, to which further columns can be added."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)


# Stored log rows: the raw line's key, then the 14 fields.
_NUMBERS = {"feedback_score": "long", "sentiment_score": "double", "sentiment_magnitude": "double", "match_confidence": "double"}
LOG_ROW_DDL = "source_file string, line_no long, " + ", ".join(f"{c} {_NUMBERS.get(c, 'string')}" for c in LOG_FIELDS)
