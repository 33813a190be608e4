"""Log parsing against the plain-Python model, plus one case per quarantine reason."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

import model
from helpers import agent_response, envelope, lines_df, user_request, webhook_request, webhook_response
from parley.operators import normalize
from parley.schemas import LOG_FIELDS


def _collect(parsed):
    return {(r.source_file, r.line_no): r for r in parsed.collect()}


@pytest.mark.parametrize("table", ["odd", "sf0.001"])
def test_parser_matches_model(spark, data_dir, table):
    lines = spark.read.parquet(f"{data_dir}/{table}/log_lines.parquet")
    got = _collect(normalize.parse_log_lines(normalize.sink_lines(lines)))
    accepted, rejected = model.parse_table(lines.toPandas().itertuples(index=False))
    assert len(got) == len(accepted) + len(rejected)
    for sf, ln, _, reason in rejected:
        assert got[(sf, ln)].reject_reason == reason
    for row in accepted:
        g = got[(row["source_file"], row["line_no"])]
        assert g.reject_reason is None
        for f in LOG_FIELDS:
            assert getattr(g, f) == row[f], f


def _reason(spark, value):
    return normalize.parse_log_lines(lines_df(spark, [value])).first().reject_reason


def test_reject_reasons(spark):
    ts = "2026-03-02T10:00:00Z"
    good = user_request(ts, "s", text="hello")
    assert _reason(spark, good) is None
    assert _reason(spark, "") == "invalid_json"
    assert _reason(spark, "   ") == "invalid_json"
    assert _reason(spark, good + "}") == "invalid_json"
    assert _reason(spark, good[:40]) == "invalid_json"
    assert _reason(spark, json.dumps([1, 2])) == "invalid_json"
    no_trace = json.loads(good)
    del no_trace["trace"]
    assert _reason(spark, json.dumps(no_trace)) == "missing_envelope_field"
    null_labels = json.loads(good)
    null_labels["labels"] = None
    assert _reason(spark, json.dumps(null_labels)) == "missing_envelope_field"
    obj_qi = envelope(ts, "s", "dialogflow_request", "r", "p: ", json.dumps({"query_input": {"text": {}}}))
    assert _reason(spark, obj_qi) == "missing_payload_field"
    no_qr = envelope(ts, "s", "conversation_request", "r", "p: ", json.dumps({"originalDetectIntentRequest": {"payload": {}}}))
    assert _reason(spark, no_qr) == "missing_payload_field"
    no_intent = envelope(ts, "s", "dialogflow_response", "r", "p: ", '{\n speech: "x"\n}')
    assert _reason(spark, no_intent) == "missing_intent"
    bad_hook = envelope(ts, "s", "conversation_response", "r", "p: ", '{"fulfillmentMessages": [')
    assert _reason(spark, bad_hook) == "invalid_payload"
    empty_inputs = envelope(ts, "s", "dialogflow_request", "r", "p: ", json.dumps({"query_input": json.dumps({"text": {"textInputs": []}})}))
    assert _reason(spark, empty_inputs) == "empty_array"
    empty_texts = envelope(ts, "s", "conversation_response", "r", "p: ", json.dumps({"fulfillmentMessages": [{"text": {"text": []}}]}))
    assert _reason(spark, empty_texts) == "empty_array"
    for bad_ts in ["2026-03-02 10:00:00Z", "1772457438", "2026-03-02", "", "2026-03-02T10:00:00.1234567890Z"]:
        assert _reason(spark, user_request(bad_ts, "s", text="x")) == "invalid_timestamp"
    assert _reason(spark, user_request("2026-03-02T10:00:00.123456789Z", "s", text="x")) is None


def _row(spark, value):
    return normalize.parse_log_lines(lines_df(spark, [value])).first()


def test_agent_response_cuts(spark):
    ts = "2026-03-02T10:00:00Z"
    r = _row(spark, agent_response(ts, "s", "User Feedback", 'Say \\"hi\\" now', query="user feedback 10"))
    assert r.intent == "User Feedback" and r.message == "Say \\" and r.feedback_score == 1
    r = _row(spark, agent_response(ts, "s", "User Feedback", "ok", query="user feedback x"))
    assert r.feedback_score == 0
    body = '{\n sentiment_score: -0.4\n score: 0.9\n intent_name: "a"\n}'
    assert _row(spark, envelope(ts, "s", "dialogflow_response", "r", "p: ", body)).match_confidence == -0.4
    tail = '{ intent_name: "a" score: 0.9'
    assert _row(spark, envelope(ts, "s", "dialogflow_response", "r", "p: ", tail)).match_confidence == 0.0
    nan = '{\n score: NaN?\n intent_name: "a"\n}'
    assert _row(spark, envelope(ts, "s", "dialogflow_response", "r", "p: ", nan)).match_confidence == 0.0


def test_webhook_request_fields(spark):
    ts = "2026-03-02T10:00:00Z"
    r = _row(spark, webhook_request(ts, "s", "order.status", -0.4, 0.5, "BM", "extShopperId=42&storeId=7"))
    assert (r.message, r.event, r.sentiment_score, r.sentiment_magnitude, r.origin, r.ext_shopper_id) == (
        None, "order.status", -0.4, 0.0, "BM", "42")
    assert _row(spark, webhook_request(ts, "s", user_id="extShopperId=null&storeId=1")).ext_shopper_id == "undefined"
    assert _row(spark, webhook_request(ts, "s", user_id="abc")).ext_shopper_id == ""
    assert _row(spark, webhook_request(ts, "s")).ext_shopper_id == "undefined"
    assert _row(spark, webhook_request(ts, "s")).origin == "SITE"
    opts = normalize.ParseOptions(read_magnitude=True, read_query_text=True)
    r = normalize.parse_log_lines(lines_df(spark, [webhook_request(ts, "s", score=-0.4, magnitude=0.5)]), opts).first()
    assert (r.sentiment_magnitude, r.message) == (0.5, "t")


def test_webhook_response_and_other_types(spark):
    ts = "2026-03-02T10:00:00Z"
    r = _row(spark, webhook_response(ts, "s", "It ships today", "FOLLOWUP"))
    assert (r.message, r.event) == ("It ships today", "FOLLOWUP")
    r = _row(spark, envelope(ts, "s", "dialogflow_fulfillment_error_response", "r", "err ", "{}"))
    assert r.reject_reason is None and r.message == "" and r.origin == "SITE" and r.ext_shopper_id == "undefined"


def test_event_time_ignores_session_time_zone(spark):
    value = user_request("2026-03-02T09:12:33.999Z", "s", text="x")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = set()
        for tz in ["UTC", "America/New_York", "Asia/Kolkata"]:
            spark.conf.set("spark.sql.session.timeZone", tz)
            r = normalize.parse_log_lines(lines_df(spark, [value])).select(F.unix_seconds("event_time").alias("s")).first()
            results.add(r.s)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results == {1772442753}


def test_strict_mode_fails(spark):
    parsed = normalize.assert_no_rejects(normalize.parse_log_lines(lines_df(spark, ["not json"])))
    with pytest.raises(Exception):
        parsed.collect()


def test_sink_layout_filter(spark):
    lines = spark.createDataFrame(
        [
            ("dialogflow_agent/2026/03/02/10:00:00_10:59:59_S0.json", 1, "x"),
            ("dialogflow_agent/_tmp/2026/03/02/10:00:00_10:59:59_S0.json.partial", 1, "x"),
            ("dialogflow_agent/2026/03/x.json", 1, "x"),
        ],
        "source_file string, line_no bigint, value string",
    )
    assert normalize.sink_lines(lines).count() == 1


def test_parse_plan_has_no_python_and_parses_once(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/sf0.001/log_lines.parquet")
    logs = normalize.normalize_logs(lines)
    plan = logs._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    optimized = logs._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("from_json") == 3
