"""Session records and transcripts: one small made-up session for each rule, and model checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import model
from parley.functions.time import whole_second_instant
from parley.operators import normalize, sessions, transcripts

ASK, REPLY, HOOK = "dialogflow_request", "dialogflow_response", "conversation_request"
LOG_ROW = (
    "session string, line_no long, timestamp string, log_type string, message string, intent string, event string, origin string, "
    "sentiment_score double, sentiment_magnitude double, feedback_score long, ext_shopper_id string"
)


def row(at, log_type=REPLY, message="", intent="", event="", origin="SITE", score=0.0, magnitude=0.0, rating=0, shopper="undefined"):
    return f"2031-02-{at}Z", log_type, message, intent, event, origin, score, magnitude, rating, shopper


# Session id, which names the rule; its rows as they arrive; and what its record must say.
RULES = {
    "key is the smallest stamp as text": ([row("03T07:00:09"), row("03T07:00:09.25")], {"record_key": "2031-02-03T07:00:09.25Z"}),
    "bare greeting is no turn": ([row("03T07:00:00", ASK, "hi"), row("03T07:00:01", ASK, "hi there")], {"conversation_depth": 1}),
    "greeting counts in another case": ([row("03T07:00:00", ASK, "HI")], {"conversation_depth": 1}),
    "welcome event is no turn": ([row("03T07:00:00", ASK, "open", event="WELCOME")], {"conversation_depth": 0}),
    "webhook request is a turn": ([row("03T07:00:00", HOOK, None)], {"conversation_depth": 1}),
    "repeated rows count each time": ([row("03T07:00:00", ASK, "size?")] * 3, {"conversation_depth": 3}),
    "fallback needs a name before it": ([row("03T07:00:00", intent="Fallback"), row("03T07:00:01", intent="No Fallback")], {"num_fallback_triggered": 1}),
    "fallback is case-sensitive": ([row("03T07:00:00", intent="order - fallback")], {"num_fallback_triggered": 0}),
    "handover by exact intent": ([row("03T07:00:00", intent="customer.support")], {"escalated": True}),
    "handover not by a longer intent": ([row("03T07:00:00", intent="customer.support.hours")], {"escalated": False}),
    "one messaging row sets the channel": ([row("03T07:00:00", origin="BM"), row("03T07:00:01", origin="APP")], {"origin": "BM"}),
    "other channels are the web": ([row("03T07:00:00", origin="bm")], {"origin": "SITE"}),
    "last rating counts": ([row("03T07:00:02", rating=3), row("03T07:00:01", rating=9), row("03T07:00:03")], {"csat": 3}),
    "no rating": ([row("03T07:00:00")], {"csat": -1, "ext_shopper_id": "undefined"}),
    "last known shopper counts": ([row("03T07:00:02", shopper=""), row("03T07:00:01", shopper="77"), row("03T07:00:03")], {"ext_shopper_id": ""}),
    "mood is shared among turns": ([row("03T07:00:00", ASK, "a", score=0.5, magnitude=0.5), row("03T07:00:01", ASK, "b")], {"sentiment_score": 0.125}),
    "mood without turns": ([row("03T07:00:00", score=0.5, magnitude=1.0)], {"sentiment_score": 0.0}),
    "mood rounds a half to even": ([row("03T07:00:00", ASK, "a", score=0.0625, magnitude=1.0)], {"sentiment_score": 0.062}),
    "mood rounds by the exact value": ([row("03T07:00:00", ASK, "a", score=-0.0005, magnitude=1.0)], {"sentiment_score": -0.001}),
    "mood is never minus zero": ([row("03T07:00:00", ASK, "a", score=-0.0001, magnitude=1.0)], {"sentiment_score": 0.0}),
}


def log_rows(spark, by_session):
    rows = [(name, i, *r) for name, own in by_session.items() for i, r in enumerate(own)]
    more = {c: F.lit("") for c in ("request_id", "source_file", "raw_payload")}
    return spark.createDataFrame(rows, LOG_ROW).withColumns({**more, "match_confidence": F.lit(1.0), "event_time": whole_second_instant(F.col("timestamp"))})


def test_each_rule_of_session_records(spark):
    found = {r.session_id: r for r in sessions.session_records(log_rows(spark, {name: rows for name, (rows, _) in RULES.items()})).collect()}
    assert found.keys() == RULES.keys()
    for name, (_, expected) in RULES.items():
        for column, value in expected.items():
            got = found[name][column].removeprefix(f"{name}_") if column == "record_key" else found[name][column]
            assert repr(got) == repr(value), name


def turns(spark, rows):
    found = transcripts.transcripts(log_rows(spark, {"x": rows})).orderBy("turn_no").collect()
    assert [r.turn_no for r in found] == list(range(1, len(rows) + 1))
    return found


def test_turns_follow_the_stamps_as_text_and_split_by_speaker(spark):
    found = turns(spark, [row("04T11:30:00", message="which one?"), row("04T11:30:00.5", ASK, "lamp"), row("04T11:30:00", ASK, "hi")])
    # Of equal stamps, the smaller log type comes first.
    assert [(r.customer, r.agent) for r in found] == [("lamp", ""), ("", "hi"), ("", "which one?")]


def test_the_turn_before_a_fallback_triggers_it_also_around_the_end(spark):
    lost = "Lost - Fallback"
    assert [r.fallback_trigger for r in turns(spark, [row("04T11:00:00"), row("04T11:59:59"), row("04T12:00:00", intent=lost)])] == [False, True, False]
    assert [r.fallback_trigger for r in turns(spark, [row("04T11:00:00", intent=lost), row("05T11:00:00")])] == [False, True]
    assert [r.fallback_trigger for r in turns(spark, [row("04T11:00:00", intent=lost)])] == [True]


def test_triggers_of_a_session_over_many_hours(spark):
    minutes = range(0, 2880, 35)
    lost = [m % 4 == 0 for m in minutes]
    rows = [row(f"{5 + m // 1440:02d}T{m // 60 % 24:02d}:{m % 60:02d}:00", intent="Lost - Fallback" if f else "x") for m, f in zip(minutes, lost, strict=True)]
    assert [r.fallback_trigger for r in turns(spark, rows[::-1])] == [*lost[1:], lost[0]]


@pytest.mark.parametrize("table", ["odd", "sf0.001"])
def test_records_and_transcripts_match_model(spark, data_dir, table):
    lines = spark.read.parquet(f"{data_dir}/{table}/log_lines.parquet")
    logs = normalize.normalize_logs(lines)
    accepted, _ = model.parse_table(lines.toPandas().itertuples(index=False))
    expected = model.sessions(accepted)
    got = {r.session_id: r.asDict() for r in sessions.session_records(logs).collect()}
    assert set(got) == set(expected)
    for s, (rec, _) in expected.items():
        assert got[s] == rec
    rows = {(r.record_lookup_key, r.turn_no): r.asDict() for r in transcripts.transcripts(logs).collect()}
    n = 0
    for rec, tr in expected.values():
        for e in tr:
            g = rows[(e["record_lookup_key"], e["turn_no"])]
            for k in ("timestamp", "customer", "agent", "intent", "event", "fallback_trigger", "match_confidence"):
                assert g[k] == e[k]
            n += 1
    assert n == len(rows)


def test_records_survive_repartitioning(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/odd/log_lines.parquet")
    a = sessions.session_records(normalize.normalize_logs(lines))
    b = sessions.session_records(normalize.normalize_logs(lines.repartition(5, F.rand(7)).orderBy(F.rand(3))))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
