"""Refreshes of session records as files arrive.  All chat lines are made up."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from helpers import user_request
from parley.operators import normalize, sessions, transcripts
from parley.plans import jobs, refresh
from parley.schemas import SESSION_RECORD_COLUMNS

LINE = "source_file string, line_no long, value string"


def _file(day, *values):
    return [(f"dialogflow_agent/2026/03/{day}/10.json", i + 1, v) for i, v in enumerate(values)]


def test_each_run_reports_new_and_changed_sessions(spark, scratch):
    at = "2026-03-{}T10:00:00Z"
    first = _file("02", user_request(at.format("02"), "a", "x"), user_request(at.format("02"), "b", "x"), "made-up broken line")
    second = _file("03", user_request(at.format("01"), "a", "hi"), user_request(at.format("03"), "c", "x"), "{")
    lines = lambda rows: spark.createDataFrame(rows, LINE)
    assert refresh.refresh(spark, lines(first), scratch) == 1
    assert refresh.refresh(spark, lines(first), scratch) is None
    # A run that fails midway leaves nothing that counts, and is repeated in full.
    bad = lines(second).withColumn("value", F.when(F.col("line_no") == 2, F.raise_error(F.lit("lost"))).otherwise(F.col("value")))
    with pytest.raises(PySparkException):
        refresh.refresh(spark, bad, scratch)
    assert refresh.refresh(spark, lines(first + second), scratch) == 2
    found = refresh._committed(spark, scratch, "records", refresh._RECORDS).collect()
    assert sorted((r.run, r.session_id, r.replaced_key, r.record_key, r.conversation_depth) for r in found) == [
        (1, "a", None, "a_" + at.format("02"), 1),
        (1, "b", None, "b_" + at.format("02"), 1),
        (2, "a", "a_" + at.format("02"), "a_" + at.format("01"), 1),
        (2, "c", None, "c_" + at.format("03"), 1),
    ]
    assert sorted((r.run, r.line_no) for r in refresh.quarantine(spark, scratch).collect()) == [(1, 3), (2, 3)]


def test_many_tasks_parse_new_files_that_lie_close_together(spark, scratch, monkeypatch):
    seen, parse = [], normalize.parse_log_lines
    monkeypatch.setattr(normalize, "parse_log_lines", lambda lines: (seen.append(lines.rdd.getNumPartitions()), parse(lines))[1])
    rows = _file("02", *(user_request("2026-03-02T10:00:00Z", f"s{i}", "x") for i in range(20)))
    assert refresh.refresh(spark, spark.createDataFrame(rows, LINE).coalesce(1), scratch) == 1
    assert seen == [int(spark.conf.get("spark.sql.shuffle.partitions"))]


def test_final_tables_equal_a_full_run(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    refresh.refresh_sessions(spark, folder, ("2026/03/16",), scratch)
    logs = jobs.stored(normalize.normalize_logs(spark.read.parquet(f"{folder}/log_lines.parquet")), "test")
    whole, found = sessions.session_records(logs), refresh.session_table(spark, scratch)
    assert found.select(*SESSION_RECORD_COLUMNS).exceptAll(whole).isEmpty() and whole.exceptAll(found).isEmpty()
    whole, found = transcripts.transcripts(logs), refresh.transcript_table(spark, scratch)
    assert found.exceptAll(whole).isEmpty() and whole.exceptAll(found).isEmpty()
