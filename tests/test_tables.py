"""Table maintenance and reports on small built tables."""

from __future__ import annotations

from datetime import datetime

from parley.operators import metrics, table_maintenance as tm

REC = ("record_key string, timestamp timestamp, session_id string, num_fallback_triggered bigint, escalated boolean, "
       "origin string, conversation_depth bigint, csat bigint, sentiment_score double, ext_shopper_id string")
T0 = datetime(2026, 3, 2, 10, 0, 0)


def rec(key, depth=1, csat=-1, shopper="undefined", origin="SITE", escalated=False):
    return (key, T0, key.split("_")[0] if key else None, 0, escalated, origin, depth, csat, 0.0, shopper)


def test_dedupe_and_conflicts(spark):
    hist = spark.createDataFrame([rec("a_1"), rec("a_1"), rec("b_1", 2), rec("b_1", 3), rec(None), rec(None)], REC)
    d = {(r.record_key, r.conversation_depth): r.copies for r in tm.dedupe_session_table(hist).collect()}
    assert d == {("a_1", 1): 2, ("b_1", 2): 1, ("b_1", 3): 1, (None, 1): 2}
    c = tm.conflicting_record_keys(hist).collect()
    assert [(r.record_key, r.n_rows, r.n_versions, r.max_depth) for r in c] == [("b_1", 2, 2, 3)]


def test_orphans(spark):
    hist = spark.createDataFrame([rec("a_1"), rec("b_1"), rec("b_1")], REC)
    tr = spark.createDataFrame([("a_1",), ("c_1",), ("c_1",), (None,)], "record_lookup_key string")
    got = {(r.key, r.side, r.n_rows) for r in tm.orphan_transcript_rows(hist, tr).collect()}
    assert got == {("b_1", "no_transcript", 2), ("c_1", "no_record", 2)}


def test_audit_and_upsert(spark):
    fresh = spark.createDataFrame([rec("a_1"), rec("b_1", 5), rec("n_1")], REC)
    hist = spark.createDataFrame([rec("a_1"), rec("b_1", 4), rec("x_1"), rec("x_1"), rec(None)], REC)
    status = {r.record_key: r.status for r in tm.audit_session_table(fresh, hist).collect()}
    assert status == {"a_1": "same", "b_1": "different", "n_1": "missing", "x_1": "extra"}
    up = tm.upsert_session_table(fresh, hist).collect()
    assert sorted((r.record_key or "", r.conversation_depth) for r in up) == [("", 1), ("a_1", 1), ("b_1", 5), ("n_1", 1), ("x_1", 1)]


def test_reports(spark):
    recs = spark.createDataFrame(
        [rec("a_1", 2, 5, "7", "BM", True), rec("b_1", 4, -1, "7"), rec("c_1", 0, 3, "", "BM")], REC
    )
    daily = {r.origin: r for r in metrics.daily_session_metrics(recs).collect()}
    assert daily["BM"].n_sessions == 2 and daily["BM"].n_rated == 2 and daily["BM"].avg_csat == 4.0
    assert daily["SITE"].avg_csat is None
    shoppers = metrics.shopper_sessions(recs).collect()
    assert [(r.ext_shopper_id, r.n_sessions, r.total_depth) for r in shoppers] == [("7", 2, 6)]
    dist = {(r.origin, r.csat): r.n_sessions for r in metrics.csat_distribution(recs).collect()}
    assert dist == {("BM", 5): 1, ("SITE", -1): 1, ("BM", 3): 1}
    pct = {r.origin: (r.p50, r.p99) for r in metrics.approx_depth_percentiles(recs).collect()}
    assert pct["SITE"] == (4, 4)
