"""Builders of small log lines for tests.  All content is made up for the tests."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from parley import rules
from parley.functions.time import whole_second_instant
from parley.schemas import LOG_ROW_DDL


def envelope(ts, trace, log_type, request_id, payload_prefix, payload, extra=None):
    env = {
        "insertId": "x",
        "labels": {"request_id": request_id, "type": log_type},
        "textPayload": payload_prefix + payload,
        "timestamp": ts,
        "trace": trace,
    }
    if extra:
        env.update(extra)
    return json.dumps(env)


def user_request(ts, trace, text=None, event=None, rid="r"):
    qi = {}
    if text is not None:
        qi["text"] = {"textInputs": [{"text": text}]}
    if event is not None:
        qi["event"] = {"name": event}
    return envelope(ts, trace, "dialogflow_request", rid, "agent request: ", json.dumps({"query_input": json.dumps(qi)}))


def agent_response(ts, trace, intent, speech, score="1.0", rid="r", query="q"):
    body = f'{{\n  resolved_query: "{query}"\n  score: {score}\n  intent_name: "{intent}"\n  speech: "{speech}"\n}}'
    return envelope(ts, trace, "dialogflow_response", rid, "agent response: ", body)


def webhook_request(ts, trace, display="i", score=None, magnitude=None, origin=None, user_id=None, rid="r"):
    qr = {"queryText": "t", "intent": {"displayName": display}}
    if score is not None:
        qr["sentimentAnalysisResult"] = {"queryTextSentiment": {"score": score, "magnitude": magnitude or 0.0}}
    payload = {}
    if origin is not None:
        payload["origin"] = origin
    if user_id is not None:
        payload["userId"] = user_id
    body = {"queryResult": qr, "originalDetectIntentRequest": {"payload": payload}}
    return envelope(ts, trace, "conversation_request", rid, "webhook request: ", json.dumps(body))


def webhook_response(ts, trace, text="ok", event=None, rid="r"):
    body = {"fulfillmentMessages": [{"text": {"text": [text]}}]}
    if event:
        body["followupEventInput"] = {"name": event}
    return envelope(ts, trace, "conversation_response", rid, "webhook response: ", json.dumps(body))


def lines_df(spark, values, folder="dialogflow_agent/2026/03/02/10:00:00_10:59:59_S0.json"):
    rows = [(folder, i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "source_file string, line_no bigint, value string")


def typed_logs(spark, rows):
    """Log rows of one session, "visit", from the fields that matter; numbers are 0 and texts empty elsewhere."""
    blank = {name: 0 if kind == "long" else 0.0 if kind == "double" else "" for name, kind in (c.split() for c in LOG_ROW_DDL.split(", "))}
    usual = {"session": "visit", "log_type": "other", "origin": rules.ORIGIN_WEB, "ext_shopper_id": rules.UNDEFINED_SHOPPER}
    full = [tuple((blank | usual | {"line_no": i} | r).values()) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, LOG_ROW_DDL).withColumn("event_time", whole_second_instant(F.col("timestamp")))
