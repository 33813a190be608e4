"""Per-session export objects and their merged batch files.  All chat lines are made up."""

from __future__ import annotations

import os

import pytest

from helpers import agent_response, lines_df, user_request
from parley.operators.compaction import NoExportsError
from parley.plans import sink_jobs

ODD = ' padded, "quoted"\nsecond line\r\n日本 🙂 '


def _tree(folder):
    found = {}
    for path, _, names in os.walk(folder):
        for name in names:
            full = os.path.join(path, name)
            found[os.path.relpath(full, folder)] = open(full, "rb").read()
    return found


def test_objects_have_exact_names_and_merge_by_pattern(spark, scratch):
    day = "2026-03-{}T10:00:0{}.5Z"
    values = [
        user_request(day.format("02", 1), "a b/1", ODD, rid="1"),
        agent_response(day.format("02", 2), "a b/1", "customer.support", "one, two", rid="1"),
        user_request(day.format("03", 1), "b", "later"),
    ]
    lines_df(spark, values).write.parquet(f"{scratch}/log_lines.parquet")
    found = sink_jobs.merge_exported_sessions(spark, scratch, "2026-03-02", f"{scratch}/out").collect()
    key = "a b/1_2026-03-02T10:00:01.5Z"
    assert [(r.object_name, r.record_key, r.timestamp, r.session_id, r.escalated, r.conversation_depth, r.n_turns) for r in found] == [
        (f"analytic_records/analytic_record_{key}", key, day.format("02", 1), "a b/1", True, 1, 2)
    ]
    written = _tree(f"{scratch}/out/export")
    names = [f"{kind}_{k}" for k in (key, "b_2026-03-03T10:00:01.5Z") for kind in ("analytic_records/analytic_record", "conversation_records/conversation_record")]
    assert sorted(written) == sorted(names)
    quoted = ODD.replace('"', '""')
    transcript = written[f"conversation_records/conversation_record_{key}"].decode()
    assert transcript.startswith("record_lookup_key,timestamp,customer,") and f'{key},{day.format("02", 1)},"{quoted}",' in transcript
    merged = b"".join(v for k, v in sorted(_tree(f"{scratch}/out/conversations_batch_2026-03-02").items()) if "/." not in f"/{k}")
    assert merged.decode().count("record_lookup_key") == 1 and quoted in merged.decode() and merged.count(key.encode()) == 2
    sink_jobs.merge_exported_sessions(spark, scratch, "2026-03-02", f"{scratch}/out")
    assert _tree(f"{scratch}/out/export") == written
    with pytest.raises(NoExportsError):
        sink_jobs.merge_exported_sessions(spark, scratch, "2027", f"{scratch}/out")
