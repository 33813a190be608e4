"""Erasure of shoppers and the audit of log delivery, on small made-up tables."""

from __future__ import annotations

from datetime import datetime

from helpers import user_request
from parley.plans import jobs, sink_jobs
from parley.schemas import LOG_MESSAGE, SESSION_RECORD, TRANSCRIPT_ROW

HEADER = "record_key,timestamp,session_id,num_fallback_triggered,escalated,origin,conversation_depth,csat,sentiment_score,ext_shopper_id\n"
OBJECT = "object_name string, size_bytes long, updated timestamp, body string"
A, C = "analytic_records/analytic_record_", "conversation_records/conversation_record_"


def _stores(spark, folder):
    record = lambda key, session, shopper: (key, None, session, None, None, None, None, None, None, shopper)
    records = [
        record("s_1_t1", "s_1", "42"), record("s_1_t1", "s_1", "42"), record("s_1_t2", "s_1", "undefined"),
        record("nosession_t", None, "8"), record(None, None, "6"), record("odd_t", "odd", "43"), record("S_1_t", "S_1", None), record("x_t", "x", "4a"),
    ]
    turns = [(key, *[None] * 9) for key in ("s_1_t1", "s_1_t1", "nosession_t9", "odd_t", None, "s_1", "e_t", "plain")]
    objects = [
        (A + "e_t", 1, None, HEADER + "e_t,t,e,0,False,SITE,1,-1,0.0,10\n"), (C + "e_t", 0, None, ""), (A + "s_1_t1", 0, None, ""),
        (C + "odd_t", 3, None, "a\nb"), ("conversation_records/", 0, None, ""), ("stray/e_t", 0, None, ""),
    ]
    spark.createDataFrame(records, SESSION_RECORD).write.parquet(f"{folder}/record_history.parquet")
    spark.createDataFrame(turns, TRANSCRIPT_ROW).write.parquet(f"{folder}/transcript_history.parquet")
    spark.createDataFrame(objects, OBJECT).write.parquet(f"{folder}/export_objects.parquet")


def test_erasure_removes_listed_shoppers_from_all_stores(spark, scratch):
    _stores(spark, f"{scratch}/old")
    removed = sink_jobs.erase_shoppers(spark, f"{scratch}/old", target=f"{scratch}/new")
    assert sorted(map(tuple, removed.collect())) == [
        ("exports", "e", 2), ("exports", "s_1", 1),
        ("records", "", 1), ("records", "nosession", 1), ("records", "s_1", 3),
        ("transcripts", "e", 1), ("transcripts", "nosession", 1), ("transcripts", "s_1", 2),
    ]
    left = lambda name, column: sorted(str(r[0]) for r in spark.read.parquet(f"{scratch}/new/{name}.parquet").select(column).collect())
    assert left("record_history", "record_key") == ["S_1_t", "odd_t", "x_t"]
    # The key "s_1" is that of a session "s".
    assert left("transcript_history", "record_lookup_key") == ["None", "odd_t", "plain", "s_1"]
    assert left("export_objects", "object_name") == ["conversation_records/", C + "odd_t", "stray/e_t"]
    again = sink_jobs.erase_shoppers(spark, f"{scratch}/new", target=f"{scratch}/again")
    assert again.collect() == []
    assert spark.read.parquet(f"{scratch}/again/record_history.parquet").count() == 3
    some = sink_jobs.erase_shoppers(spark, f"{scratch}/old", ["43"])
    assert sorted(map(tuple, some.collect())) == [("exports", "odd", 1), ("records", "odd", 1), ("transcripts", "odd", 1)]


def test_delivery_audit_counts_distinct_entries_per_hour(spark, scratch):
    line = lambda hour, text: user_request(f"2026-03-23T{hour}:00:00.5Z", "s", text)
    both, topic, files, late = line("10", "both"), line("10", "topic"), line("10", "files"), line("11", "late")
    old = user_request("2026-03-22T23:59:59.9Z", "s", "before the topic began")
    name = "dialogflow_agent/2026/03/23/10.json"
    lines = [(name, 1, both), (name, 2, both), (name, 3, files), (name, 4, old), (name, 5, late + "}"), ("_tmp/10.json.partial", 1, topic)]
    spark.createDataFrame(lines, "source_file string, line_no long, value string").write.parquet(f"{scratch}/log_lines.parquet")
    at = datetime(2026, 3, 24)
    messages = [(1, at, both), (1, at, both), (2, at, both), (3, at, topic), (4, at, late), (5, at, "made-up broken line")]
    spark.createDataFrame([(i, t, bytearray(v.encode())) for i, t, v in messages], LOG_MESSAGE).write.parquet(f"{scratch}/log_messages.parquet")
    found = sorted(map(tuple, jobs.audit_log_delivery(spark, scratch).collect()))
    assert found == [(datetime(2026, 3, 23, 10), 1, 1, 1), (datetime(2026, 3, 23, 11), 0, 1, 0)]
