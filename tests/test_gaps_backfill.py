"""Gap sessions, backfill ranges and reconciliation."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

import model
from parley.operators import backfill, gaps, normalize
from parley.plans import jobs
from helpers import typed_logs


def _at(seconds):
    return (datetime(2026, 3, 2, 10, 0, 0) + timedelta(seconds=seconds)).strftime("%Y-%m-%dT%H:%M:%SZ")


def test_gap_boundary(spark):
    # Pauses of 899 s merge; a pause of exactly 900 s starts a new gap session.
    rows = [dict(timestamp=_at(s)) for s in (0, 899, 1798, 2698)]
    got = gaps.gap_sessions(typed_logs(spark, rows)).orderBy("window_start").collect()
    assert [r.n_rows for r in got] == [3, 1]
    assert got[0].window_end == datetime(2026, 3, 2, 10, 0, 0) + timedelta(seconds=1798 + 900)


def test_gap_sessions_across_hour_buckets(spark):
    # A burst every 10 minutes for 30 hours is one gap session spanning many buckets.
    rows = [dict(timestamp=_at(600 * i)) for i in range(180)] + [dict(timestamp=_at(600 * 179 + 900))]
    got = gaps.gap_sessions(typed_logs(spark, rows)).collect()
    assert sorted(r.n_rows for r in got) == [1, 180]
    labelled = gaps.label_gap_sessions(typed_logs(spark, rows)).groupBy("window_start").count().collect()
    assert sorted(r["count"] for r in labelled) == [1, 180]


@pytest.mark.parametrize("table", ["odd", "sf0.001"])
def test_gap_records_match_model(spark, data_dir, table):
    lines = spark.read.parquet(f"{data_dir}/{table}/log_lines.parquet")
    logs = normalize.normalize_logs(lines)
    accepted, _ = model.parse_table(lines.toPandas().itertuples(index=False))
    groups = model.gap_groups(accepted)
    got = {(r.session_id, r.window_start): r.asDict() for r in gaps.gap_session_records(logs).collect()}
    assert len(got) == len(groups)
    for key, rows in groups.items():
        rec = model.session_record(rows)
        g = dict(got[key])
        g.pop("window_start")
        assert g == rec
    tr = gaps.gap_session_transcripts(logs)
    assert tr.count() == len(accepted)
    assert tr.groupBy("record_lookup_key", "turn_no").count().where("count > 1").count() == 0


def test_backfill_range_and_complete_sessions(spark):
    rows = [dict(timestamp=_at(s)) for s in (0, 100, 5000, 7000, 7100)]
    df = typed_logs(spark, rows)
    start, end = _at(0), _at(7050)
    assert backfill.backfill_range(df, start, end).count() == 4
    cs = {r.window_start: r.complete for r in backfill.complete_sessions(df, end).collect()}
    assert sorted(cs.values()) == [False, True, True]
    kept = backfill.backfill_sessions(df, start, end).collect()
    assert len(kept) == 2


@pytest.mark.parametrize("table", ["odd", "sf0.01"])
def test_lines_of_a_range_parse_to_the_same_rows(spark, data_dir, table):
    lines = spark.read.parquet(f"{data_dir}/{table}/log_lines.parquet")
    start, end = "2026-03-09T00:00:00Z", "2026-03-16T00:00:00Z"
    whole = backfill.in_range(normalize.normalize_logs(lines), start, end)
    part = normalize.normalize_logs(backfill.lines_in_range(lines, start, end))
    assert part.count() > 0
    assert part.exceptAll(whole).isEmpty() and whole.exceptAll(part).isEmpty()
    before = normalize.normalize_logs(backfill.lines_in_range(lines, None, end))
    assert before.count() == normalize.normalize_logs(lines).where(F.col("event_time") < F.to_timestamp(F.lit(end))).count()


def test_backfills_filter_lines_before_decoding_payloads(spark, data_dir):
    plan = jobs.backfill_range(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    lowest = [line for line in plan.splitlines() if "Filter" in line][-1]
    assert "try_to_timestamp" in lowest.lower() or "gettimestamp" in lowest.lower()
    assert "variant" not in lowest


def test_reconcile_backfill_replaces_covered_stream_rows(spark):
    rows = [dict(timestamp=_at(s)) for s in (0, 100, 5000)]
    df = typed_logs(spark, rows)
    backfilled = backfill.backfill_sessions(df, _at(0), _at(9000))
    streamed = backfilled.select(
        F.concat(F.col("session_id"), F.lit("_mid")).alias("record_key"),
        (F.col("timestamp") + F.expr("INTERVAL 50 SECONDS")).alias("timestamp"),
        *[c for c in backfilled.columns if c in ("session_id", "num_fallback_triggered", "escalated", "origin",
                                                  "conversation_depth", "csat", "sentiment_score", "ext_shopper_id")],
    )
    extra = streamed.limit(1).withColumn("timestamp", F.col("timestamp") + F.expr("INTERVAL 3 HOURS"))
    out = backfill.reconcile_backfill(streamed.unionByName(extra), backfilled)
    counts = {r.source: r["count"] for r in out.groupBy("source").count().collect()}
    assert counts == {"backfill": 2, "stream": 1}
    again = backfill.reconcile_backfill(streamed.unionByName(extra), backfilled)
    assert again.exceptAll(out).count() == 0
