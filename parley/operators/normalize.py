"""Raw log lines to typed log rows, with a quarantine reason for bad lines.

A single projection parses every line once: the envelope is decoded into a
typed struct, the payload body into a variant (only for the JSON log types),
and every log-type branch is a CASE expression over those two columns.  The
result carries both the 14 typed log fields and ``reject_reason``, so the
accepted rows and the quarantine come from one scan; callers that need both
should write or persist the parsed frame once.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parley import rules
from parley.functions.json import (
    with_strict_json_struct,
    with_strict_json_variant,
    variant_field,
    variant_is_object,
    variant_is_string,
)
from parley.functions.text import cut_between, decimal_or_null, digit_or_null, find_after
from parley.functions.time import has_timestamp_shape, whole_second_instant
from parley.schemas import ENVELOPE_DDL, LOG_FIELDS

# Columns that identify one raw line.
LINE_KEY = ["source_file", "line_no"]

# Reference SQL (DuckDB): the raw lines of files in the sink layout.
SINK_LINES_SQL = """
SELECT source_file, line_no, value
FROM log_lines
WHERE regexp_full_match(source_file, 'dialogflow_agent/[^/]+/[^/]+/[^/]+/[^/]+\\.json')
"""


@dataclass(frozen=True)
class ParseOptions:
    """Optional corrections to the source semantics; all off by default.

    read_magnitude: read queryTextSentiment.magnitude of webhook requests
        (the source never does, so session sentiment is 0.0 on raw logs).
    read_query_text: give webhook requests queryResult.queryText as message
        (the source reads an empty key, so the message is null).
    """

    read_magnitude: bool = False
    read_query_text: bool = False


def in_sink_layout(source_file: Column) -> Column:
    """True for dialogflow_agent/<a>/<b>/<c>/<name>.json paths."""
    return F.coalesce(source_file.rlike(rules.SINK_FILE_PATTERN), F.lit(False))


def sink_lines(lines: DataFrame) -> DataFrame:
    """Keep the lines of files in the sink layout (drops temporary files)."""
    return lines.where(in_sink_layout(F.col("source_file")))


def payload_bodies(lines: DataFrame) -> DataFrame:
    """Text of every string ``textPayload`` from its first '{' on ('' without one)."""
    text = F.col("_env.textPayload")
    df = with_strict_json_struct(lines, "_env", F.col("value"), "textPayload variant").where(variant_is_string(text))
    df = df.select(*LINE_KEY, variant_field(text, "$").alias("_text"))
    brace = F.instr("_text", "{")
    body = F.when(brace > 0, F.substring(F.col("_text"), brace, F.length("_text"))).otherwise(F.lit(""))
    return df.select(*LINE_KEY, body.alias("raw_payload"))


def _envelope(df: DataFrame) -> DataFrame:
    df = with_strict_json_struct(df, "_env", F.col("value"), ENVELOPE_DDL)
    tp = F.col("_env.textPayload")
    brace = F.instr(tp, "{")
    return df.withColumns(
        {
            "env_timestamp": F.col("_env.timestamp"),
            "env_session": F.col("_env.trace"),
            "env_log_type": F.col("_env.labels.type"),
            "env_request_id": F.col("_env.labels.request_id"),
            "text_payload": tp,
            "raw_payload": F.when(brace > 0, F.expr("substr(_env.textPayload, instr(_env.textPayload, '{'))"))
            .when(tp.isNotNull(), F.lit("")),
        }
    )


def parse_log_lines(lines: DataFrame, options: ParseOptions = ParseOptions()) -> DataFrame:
    """Parse raw lines (``source_file``, ``line_no``, ``value``) in one pass.

    Output columns: the line key and ``value``, the envelope fields
    (``env_*``, ``text_payload``), the 14 log fields, ``reject_reason`` (null
    for accepted lines) and ``event_time`` (whole UTC seconds).
    """
    # A key that a payload repeats is no fault: its last value counts.
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    df = _envelope(lines)
    log_type = F.col("env_log_type")
    P = F.col("raw_payload")

    json_types = [rules.DIALOGFLOW_REQUEST, rules.CONVERSATION_REQUEST, rules.CONVERSATION_RESPONSE]
    df = with_strict_json_variant(df, "_pv", F.when(log_type.isin(json_types), P))
    pv = F.col("_pv")

    # User request: query_input must be a JSON string that itself holds JSON.
    df = df.withColumn(
        "_qi",
        F.when(log_type == rules.DIALOGFLOW_REQUEST, variant_field(pv, "$.query_input", "variant")),
    )
    qi_is_string = variant_is_string(F.col("_qi"))
    df = with_strict_json_variant(df, "_qv", F.when(qi_is_string, variant_field(F.col("_qi"), "$", "string")))
    qv = F.col("_qv")
    text_inputs = variant_field(qv, "$.text.textInputs", "array<variant>")
    ureq_empty = F.coalesce(F.size(text_inputs) == 0, F.lit(False))
    ureq_missing = pv.isNotNull() & ~qi_is_string
    ureq_message = F.coalesce(variant_field(qv, "$.text.textInputs[0].text"), F.lit(""))
    ureq_event = F.coalesce(variant_field(qv, "$.event.name"), F.lit(""))

    # Webhook request: queryResult and originalDetectIntentRequest.payload are objects.
    query_result = variant_field(pv, "$.queryResult", "variant")
    origin_payload = variant_field(pv, "$.originalDetectIntentRequest.payload", "variant")
    wreq_missing = pv.isNotNull() & ~(variant_is_object(query_result) & variant_is_object(origin_payload))
    wreq_event = F.coalesce(variant_field(pv, "$.queryResult.intent.displayName"), F.lit(""))
    wreq_score = F.coalesce(
        variant_field(pv, "$.queryResult.sentimentAnalysisResult.queryTextSentiment.score", "double"),
        F.lit(0.0),
    )
    wreq_magnitude = (
        F.coalesce(
            variant_field(pv, "$.queryResult.sentimentAnalysisResult.queryTextSentiment.magnitude", "double"),
            F.lit(0.0),
        )
        if options.read_magnitude
        else F.lit(0.0)
    )
    wreq_message = (
        variant_field(pv, "$.queryResult.queryText") if options.read_query_text else F.lit(None).cast("string")
    )
    wreq_origin = F.coalesce(variant_field(pv, "$.originalDetectIntentRequest.payload.origin"), F.lit(rules.ORIGIN_WEB))
    user_id = variant_field(pv, "$.originalDetectIntentRequest.payload.userId")
    shopper = F.substring(F.substring_index(user_id, "&", 1), rules.SHOPPER_PREFIX_LEN + 1, 1 << 30)
    wreq_shopper = F.when(user_id.isNull() | (shopper == "null"), F.lit(rules.UNDEFINED_SHOPPER)).otherwise(shopper)

    # Agent response: text format, cut by markers.
    intent_found, intent = cut_between(P, rules.INTENT_MARKER, '"')
    speech_found, speech = cut_between(P, rules.SPEECH_MARKER, '"')
    score_at = F.instr(P, rules.SCORE_MARKER)
    score_start = score_at + F.lit(len(rules.SCORE_MARKER))
    score_end = F.when(score_at > 0, find_after(P, "\n", score_start))
    score_text = F.when(score_end > 0, F.substring(P, score_start, score_end - score_start))
    confidence = F.coalesce(decimal_or_null(score_text), F.lit(0.0))
    fb_at = F.instr(P, rules.FEEDBACK_MARKER)
    fb_char = F.when(fb_at > 0, F.substring(P, fb_at + F.lit(len(rules.FEEDBACK_MARKER)), 1))
    feedback = F.when(intent == rules.FEEDBACK_INTENT, F.coalesce(digit_or_null(fb_char), F.lit(0))).otherwise(
        F.lit(0)
    )

    # Webhook response: must be JSON; first fulfilment message text.
    messages = variant_field(pv, "$.fulfillmentMessages", "array<variant>")
    first_texts = variant_field(F.get(messages, 0), "$.text.text", "array<variant>")
    wresp_empty = F.coalesce(F.size(messages) == 0, F.lit(False)) | F.coalesce(F.size(first_texts) == 0, F.lit(False))
    wresp_message = F.coalesce(variant_field(pv, "$.fulfillmentMessages[0].text.text[0]"), F.lit(""))
    wresp_event = F.coalesce(variant_field(pv, "$.followupEventInput.name"), F.lit(""))

    is_ureq = log_type == rules.DIALOGFLOW_REQUEST
    is_wreq = log_type == rules.CONVERSATION_REQUEST
    is_aresp = log_type == rules.DIALOGFLOW_RESPONSE
    is_wresp = log_type == rules.CONVERSATION_RESPONSE

    envelope_missing = (
        F.col("env_timestamp").isNull()
        | F.col("env_session").isNull()
        | log_type.isNull()
        | F.col("env_request_id").isNull()
        | F.col("text_payload").isNull()
    )
    reject = (
        F.when(F.col("_env").isNull(), F.lit("invalid_json"))
        .when(envelope_missing, F.lit("missing_envelope_field"))
        .when((is_ureq & ureq_missing) | (is_wreq & wreq_missing), F.lit("missing_payload_field"))
        .when(is_aresp & ~intent_found, F.lit("missing_intent"))
        .when(is_wresp & pv.isNull(), F.lit("invalid_payload"))
        .when((is_ureq & ureq_empty) | (is_wresp & wresp_empty), F.lit("empty_array"))
        .when(
            ~has_timestamp_shape(F.col("env_timestamp")) | whole_second_instant(F.col("env_timestamp")).isNull(),
            F.lit("invalid_timestamp"),
        )
    )

    wreq_json = is_wreq & pv.isNotNull()
    fields = {
        "session": F.col("env_session"),
        "message": F.when(is_ureq, ureq_message)
        .when(wreq_json, wreq_message)
        .when(is_aresp, F.coalesce(F.when(speech_found, speech), F.lit("")))
        .when(is_wresp, wresp_message)
        .otherwise(F.lit("")),
        "intent": F.when(is_aresp, intent).otherwise(F.lit("")),
        "origin": F.when(wreq_json, wreq_origin).otherwise(F.lit(rules.ORIGIN_WEB)),
        "timestamp": F.col("env_timestamp"),
        "event": F.when(is_ureq, ureq_event)
        .when(wreq_json, wreq_event)
        .when(is_wresp, wresp_event)
        .otherwise(F.lit("")),
        "log_type": log_type,
        "request_id": F.col("env_request_id"),
        "sentiment_score": F.when(wreq_json, wreq_score).otherwise(F.lit(0.0)),
        "sentiment_magnitude": F.when(wreq_json, wreq_magnitude).otherwise(F.lit(0.0)),
        "match_confidence": F.when(is_aresp, confidence).otherwise(F.lit(0.0)),
        "feedback_score": F.when(is_aresp, feedback).otherwise(F.lit(0)).cast("long"),
        "ext_shopper_id": F.when(wreq_json, wreq_shopper).otherwise(F.lit(rules.UNDEFINED_SHOPPER)),
        "raw_payload": F.coalesce(P, F.lit("")),
    }
    base = [c for c in lines.columns]
    env_cols = ["env_timestamp", "env_session", "env_log_type", "env_request_id", "text_payload"]
    parsed = df.select(
        *base,
        *env_cols,
        *[fields[name].alias(name) for name in LOG_FIELDS],
        reject.alias("reject_reason"),
        whole_second_instant(F.col("env_timestamp")).alias("event_time"),
    )
    # Line counts are observed as job metrics.  The observation also keeps
    # later filters on reject_reason above the parser: without it Catalyst
    # pushes them down and inlines every JSON decode into the filter.
    return parsed.observe(
        f"parse_lines_{uuid.uuid4().hex[:12]}",
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"),
    )


def normalize_logs(lines: DataFrame, options: ParseOptions = ParseOptions()) -> DataFrame:
    """Accepted lines as typed 14-field log rows, keyed by ``source_file``, ``line_no``."""
    parsed = parse_log_lines(sink_lines(lines), options)
    return accepted_rows(parsed)


def accepted_rows(parsed: DataFrame) -> DataFrame:
    """Accepted rows of ``parse_log_lines`` output: line key, 14 fields, ``event_time``."""
    return parsed.where(F.col("reject_reason").isNull()).select(*LINE_KEY, *LOG_FIELDS, "event_time")


def rejected_rows(parsed: DataFrame) -> DataFrame:
    """Quarantined rows of ``parse_log_lines`` output with their reason."""
    return parsed.where(F.col("reject_reason").isNotNull()).select(
        *LINE_KEY, "value", "reject_reason", F.col("env_session").alias("session")
    )


def rejected_logs(lines: DataFrame, options: ParseOptions = ParseOptions()) -> DataFrame:
    """Lines the parser cannot accept, each with the first reason that applies."""
    return rejected_rows(parse_log_lines(sink_lines(lines), options)).drop("session")


def assert_no_rejects(parsed: DataFrame) -> DataFrame:
    """Strict mode: fail the job when any line is rejected, else pass rows through."""
    return parsed.withColumn(
        "reject_reason",
        F.when(
            F.col("reject_reason").isNotNull(),
            F.raise_error(
                F.concat(
                    F.lit("rejected log line "),
                    F.col("source_file"),
                    F.lit(":"),
                    F.col("line_no").cast("string"),
                    F.lit(" ("),
                    F.col("reject_reason"),
                    F.lit(")"),
                )
            ),
        ).cast("string"),
    )
