"""Jobs that write tables, exchanges and intent paths, on small made-up logs."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.errors import PySparkException

from helpers import agent_response, envelope, user_request, webhook_request
from parley.operators import exchanges, normalize
from parley.plans import jobs, sink_jobs
from parley.schemas import SESSION_RECORD, TRANSCRIPT_ROW

DAY = "dialogflow_agent/2026/03/02/10.json"
T = "2026-03-02T10:{}Z"


def _lines(spark, values, file=DAY):
    return spark.createDataFrame([(file, i + 1, v) for i, v in enumerate(values)], "source_file string, line_no long, value string")


@pytest.fixture()
def folder(spark, scratch):
    values = [
        user_request(T.format("00:00"), "s", "shoes?", rid="1"),
        agent_response(T.format("00:01"), "s", "find", "which?", rid="1"),
        "not json",
        user_request("yesterday", "s", "when", rid="2"),
    ]
    _lines(spark, values).write.parquet(f"{scratch}/log_lines.parquet")
    old = spark.createDataFrame([("s_" + T.format("00:00"),) + (None,) * 9, ("x",) + (None,) * 9, ("x",) + (None,) * 9], SESSION_RECORD)
    old.write.parquet(f"{scratch}/record_history.parquet")
    spark.createDataFrame([("x",) + (None,) * 9], TRANSCRIPT_ROW).write.parquet(f"{scratch}/transcript_history.parquet")
    return scratch


def test_repeated_payload_keys_are_accepted(spark):
    body = '{"fulfillmentMessages": [{"text": {"text": ["old"]}}], "fulfillmentMessages": [{"text": {"text": ["new"]}}]}'
    line = envelope(T.format("00:00"), "s", "conversation_response", "1", "webhook response: ", body)
    rows = normalize.normalize_logs(_lines(spark, [line])).collect()
    assert [r.message for r in rows] == ["new"]


def test_payload_body_needs_a_string(spark):
    values = [json.dumps({"textPayload": v}) for v in (5, 'a {"b": "é {"}', "plain", None, {"c": 1})]
    assert [r.raw_payload for r in normalize.payload_bodies(_lines(spark, values)).orderBy("line_no").collect()] == ['{"b": "é {"}', ""]


def test_type_rows_keep_lines_with_a_malformed_timestamp(spark, folder):
    assert {r.message for r in jobs.user_requests(spark, folder).collect()} == {"shoes?", "when"}


def test_quarantine_is_written_and_strict_mode_fails(spark, folder):
    target = f"{folder}/quarantine"
    sink_jobs.rejected_logs(spark, folder, target)
    reasons = {r.line_no: r.reject_reason for r in spark.read.parquet(target).collect()}
    assert reasons == {3: "invalid_json", 4: "invalid_timestamp"}
    with pytest.raises(PySparkException, match="rejected log line"):
        sink_jobs.rejected_logs(spark, folder, f"{folder}/strict", strict=True)


def test_upserts_write_new_tables(spark, folder):
    sink_jobs.upsert_session_table(spark, folder, f"{folder}/new/records")
    rows = {r.record_key: r.conversation_depth for r in spark.read.parquet(f"{folder}/new/records").collect()}
    assert rows == {"s_" + T.format("00:00"): 1, "x": None}
    sink_jobs.upsert_transcript_table(spark, folder, f"{folder}/new/rows")
    assert sorted(r.record_lookup_key for r in spark.read.parquet(f"{folder}/new/rows").collect()) == ["s_" + T.format("00:00")] * 2 + ["x"]


def test_log_table_keeps_rows_of_other_folders(spark, scratch):
    table = f"{scratch}/logs"
    for day, texts in (("02", ["a", "b"]), ("03", ["late"]), ("03", ["late"])):
        run = f"{scratch}/{day}-{len(os.listdir(scratch))}"
        values = [user_request(T.format("00:00"), "s", t) for t in texts]
        _lines(spark, values, f"dialogflow_agent/2026/03/{day}/10.json").write.parquet(f"{run}/log_lines.parquet")
        sink_jobs.normalized_log_table(spark, run, table, f"{run}/quarantine")
    assert sorted(r.message for r in spark.read.parquet(table).collect()) == ["a", "b", "late"]


def test_exchanges_and_intent_flow(spark):
    values = [
        user_request(T.format("00:00"), "s", "shoes?", rid="1"),
        webhook_request(T.format("00:00.5"), "s", rid="1"),
        agent_response(T.format("00:01.25"), "s", "find", "which?", rid="1", score="0.5"),
        agent_response(T.format("00:09"), "s", "find", "again", rid="2"),
        agent_response(T.format("59:00"), "s", "bye", "bye", rid="3"),
    ]
    logs = normalize.normalize_logs(_lines(spark, values + values))
    got = {r.request_id: r for r in exchanges.turn_exchanges(logs).collect()}
    one = got["1"]
    assert (one.customer, one.agent, one.intent, one.match_confidence, one.latency_ms, one.webhook) == ("shoes?", "which?", "find", 0.5, 1250.0, "unanswered")
    assert got["2"].customer is None and got["2"].latency_ms is None and got["2"].webhook == "none"
    flow = {(r.from_intent, r.to_intent): (r.n_transitions, r.n_visits, r.share) for r in exchanges.intent_flow(logs).collect()}
    assert flow == {
        ("(start)", "find"): (1, 1, 0.5),
        ("(start)", "bye"): (1, 1, 0.5),
        ("find", "find"): (1, 1, 0.5),
        ("find", "(end)"): (1, 1, 0.5),
        ("bye", "(end)"): (1, 1, 1.0),
    }
