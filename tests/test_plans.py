"""Physical plans of jobs that read the logs in several branches."""

from __future__ import annotations

import pytest

from parley.plans import jobs


@pytest.mark.parametrize("job", [jobs.transcripts_table, jobs.gap_session_records, jobs.gap_session_transcripts, jobs.intent_flow, jobs.upsert_transcript_table])
def test_raw_lines_are_not_parsed_again_by_each_branch(spark, data_dir, job):
    plan = job(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "from_json" not in plan and "log_lines.parquet" not in plan
