"""Queries compared with their reference SQL run in DuckDB on the same tables."""

from __future__ import annotations

import math

import duckdb
import pytest

from parley.operators import metrics, normalize, table_maintenance
from parley.plans import jobs

CASES = [
    ("read_log_files", jobs.read_log_files, normalize.SINK_LINES_SQL),
    ("duplicate_log_lines", jobs.duplicate_log_lines, metrics.DUPLICATE_SINK_LINES_SQL),
    ("dedupe_session_table", jobs.dedupe_session_table, table_maintenance.DISTINCT_RECORD_ROWS_SQL),
    ("conflicting_record_keys", jobs.conflicting_record_keys, table_maintenance.CONFLICTING_RECORD_KEYS_SQL),
    ("orphan_transcript_rows", jobs.orphan_transcript_rows, table_maintenance.ORPHAN_KEYS_SQL),
]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("log_lines", "record_history", "transcript_history"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("table", ["odd", "sf0.01"])
def test_matches_reference_sql(spark, data_dir, table, name, query, sql):
    folder = f"{data_dir}/{table}"
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    got = sorted((tuple(_norm(v) for v in r) for r in query(spark, folder).collect()), key=repr)
    want = sorted((tuple(_norm(v) for v in r) for r in _duck(folder, sql)), key=repr)
    assert got == want
