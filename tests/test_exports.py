"""CSV export round trips, export-bucket loading and compaction."""

from __future__ import annotations

import os

import pytest

from parley.operators import compaction, sessions, transcripts
from parley.schemas import SESSION_RECORD_COLUMNS, TRANSCRIPT_COLUMNS


def _objects(spark, items):
    return spark.createDataFrame(
        [(n, len(b), None, b) for n, b in items], "object_name string, size_bytes bigint, updated timestamp, body string"
    )


HEADER = ",".join(TRANSCRIPT_COLUMNS)


def test_select_exports_fails_without_matches(spark):
    objs = _objects(spark, [("analytic_records/analytic_record_s_2026-03-14", "h\n"), ("conversation_records/x", "h\n")])
    with pytest.raises(compaction.NoExportsError):
        compaction.select_exports(objs, "2026-03-14")
    with pytest.raises(compaction.NoExportsError):
        compaction.select_exports(_objects(spark, [("conversation_records/x", "h\n")]), "x")
    # A match at position 0 of the name does not count.
    with pytest.raises(compaction.NoExportsError):
        compaction.select_exports(objs, "analytic")


def test_batch_file_has_one_header_and_keeps_order(spark, scratch):
    rec_header = ",".join(SESSION_RECORD_COLUMNS)
    objs = _objects(spark, [
        ("analytic_records/analytic_record_a_2026-03-14", rec_header + "\na_2026-03-14,t,a,0,False,SITE,1,-1,0.0,undefined\n"),
        ("conversation_records/conversation_record_a_2026-03-14", HEADER + "\nk,t1,c1,,,,0,0,False,0\nk,t2,c2,,,,0,0,False,0\n"),
        ("conversation_records/conversation_record_b_2026-03-14", HEADER + "\nk,t3,c3,,,,0,0,False,0\n"),
    ])
    selected = compaction.select_exports(objs, "2026-03-14")
    rows = compaction.batch_rows(selected, "conversation")
    target = f"{scratch}/conversations_batch_2026-03-14"
    compaction.write_batch_file(rows, TRANSCRIPT_COLUMNS, target, partitions=2)
    parts = sorted(f for f in os.listdir(target) if f.endswith(".csv"))
    text = "".join(open(os.path.join(target, p), encoding="utf-8").read() for p in parts)
    lines = text.strip("\n").split("\n")
    assert lines[0] == HEADER and lines.count(HEADER) == 1
    assert [line.split(",")[2] for line in lines[1:]] == ["c1", "c2", "c3"]
    counts = {r.object_name: r.n_data_lines for r in compaction.data_line_counts(selected, "2026-03-14").collect()}
    assert sorted(counts.values()) == [1, 1, 2]
