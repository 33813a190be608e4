"""Exchanges between customer and bot, and the paths that visits take through intents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parley import rules
from parley.functions.time import micro_instant
from parley.operators.gaps import label_gap_sessions
from parley.operators.ordering import sequence_within_groups

START, END = "(start)", "(end)"


def _first_of(log_type: str, *fields: str) -> Column:
    """First row of a log type, by raw timestamp string, then raw payload."""
    return F.min(F.when(F.col("log_type") == log_type, F.struct("timestamp", "raw_payload", *fields)))


def turn_exchanges(logs: DataFrame) -> DataFrame:
    """One row per (session, request_id): what was asked, answered, by which intent and how fast.

    All fields are minima and flags, so rows combine before the shuffle and
    repeated lines change nothing.
    """
    has = lambda log_type: F.bool_or(F.col("log_type") == log_type)
    found = logs.groupBy("session", "request_id").agg(
        _first_of(rules.DIALOGFLOW_REQUEST, "message", "event").alias("asked"),
        _first_of(rules.DIALOGFLOW_RESPONSE, "message", "intent", "match_confidence").alias("answer"),
        F.min(micro_instant(F.col("timestamp"))).alias("started_at"),
        F.when(has(rules.FULFILLMENT_ERROR), "error")
        .when(has(rules.CONVERSATION_RESPONSE), "answered")
        .when(has(rules.CONVERSATION_REQUEST), "unanswered")
        .otherwise("none")
        .alias("webhook"),
    )
    micros = lambda row: F.unix_micros(micro_instant(F.col(f"{row}.timestamp")))
    return found.select(
        "session",
        "request_id",
        "started_at",
        F.col("asked.message").alias("customer"),
        F.col("asked.event").alias("request_event"),
        F.col("answer.message").alias("agent"),
        "answer.intent",
        "answer.match_confidence",
        ((micros("answer") - micros("asked")) / 1000.0).cast("double").alias("latency_ms"),
        "webhook",
    )


def intent_flow(logs: DataFrame) -> DataFrame:
    """Transitions between the intents of a visit (a gap session), with its start and end.

    A step is a visit's first agent response to a request.  Steps are put in
    order per visit and hour, so a visit that never pauses is spread out too.
    """
    visit = ["session", "window_start"]
    responses = label_gap_sessions(logs).where(F.col("log_type") == rules.DIALOGFLOW_RESPONSE)
    first = F.min(F.struct("timestamp", "raw_payload", "intent")).alias("first")
    steps = responses.groupBy(*visit, "request_id").agg(first).select(*visit, "request_id", "first.timestamp", "first.intent")
    place = F.struct("timestamp", "request_id")
    steps = steps.withColumn("step", F.struct(place.alias("place"), "intent"))
    hour = F.substring("timestamp", 1, rules.ORDER_BUCKET_CHARS)
    steps = sequence_within_groups(steps, visit, ["timestamp", "request_id"], hour, "step")
    # The last step is followed by the first one, which is not later.
    after = F.when(F.col("next_flag.place") > F.col("step.place"), F.col("next_flag.intent")).otherwise(F.lit(END))
    onward = F.struct(F.col("intent").alias("from_intent"), after.alias("to_intent"))
    entry = F.when(F.col("turn_no") == 1, F.struct(F.lit(START).alias("from_intent"), F.col("intent").alias("to_intent")))
    moves = steps.select(*visit, F.explode(F.array_compact(F.array(onward, entry))).alias("move")).select(*visit, "move.*")
    pair = ["from_intent", "to_intent"]
    flow = moves.groupBy(*pair, *visit).agg(F.count("*").alias("n")).groupBy(*pair)
    flow = flow.agg(F.sum("n").alias("n_transitions"), F.count("*").alias("n_visits"))
    total = F.sum("n_transitions").over(Window.partitionBy("from_intent"))
    return flow.withColumn("share", F.col("n_transitions") / total)
