"""Batch jobs: sink files to session records and transcripts.

The batch job parses every raw line once and writes the accepted rows and the
quarantine as one staged table (partitioned by status).  Records and
transcripts are computed once from that table and staged as well; the CSV
exports and table appends then read the staged results.  Every stage is a
written table in shared storage, so a lost executor re-runs only the stage it
was in, and no sink recomputes the sessions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.operators import normalize, sessions, transcripts
from parley.schemas import LOG_FIELDS, SESSION_RECORD_COLUMNS
from parley.sinks import csv_export
from parley.sinks import tables as table_sink


@dataclass(frozen=True)
class BatchOutputs:
    """Where the batch job writes."""

    stage: str
    export_root: str
    record_table: str | None = None
    transcript_table: str | None = None


def stage_parsed_lines(lines: DataFrame, stage: str, strict: bool = False, options=normalize.ParseOptions()) -> None:
    """Parse raw lines once and write accepted rows and rejected lines.

    Layout: ``<stage>/lines/status=accepted`` and ``status=rejected``.  With
    ``strict`` the run fails on the first rejected line instead.
    """
    parsed = normalize.parse_log_lines(normalize.sink_lines(lines), options)
    if strict:
        parsed = normalize.assert_no_rejects(parsed)
    status = F.when(F.col("reject_reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
    out = parsed.select(
        *normalize.LINE_KEY,
        *LOG_FIELDS,
        "event_time",
        F.col("value"),
        F.col("env_session"),
        "reject_reason",
        status.alias("status"),
    )
    out.write.mode("overwrite").partitionBy("status").parquet(f"{stage}/lines")


def staged_logs(spark: SparkSession, stage: str) -> DataFrame:
    """Accepted log rows of a staged run."""
    return (
        spark.read.parquet(f"{stage}/lines")
        .where(F.col("status") == "accepted")
        .select(*normalize.LINE_KEY, *LOG_FIELDS, "event_time")
    )


def staged_rejects(spark: SparkSession, stage: str) -> DataFrame:
    """Quarantined lines of a staged run, with reasons."""
    return (
        spark.read.parquet(f"{stage}/lines")
        .where(F.col("status") == "rejected")
        .select(*normalize.LINE_KEY, "value", "reject_reason")
    )


def stage_sessions(logs: DataFrame, stage: str) -> None:
    """Compute records and transcripts once and stage them."""
    records = sessions.session_aggregates(logs).select(*SESSION_RECORD_COLUMNS, "first_ts")
    records.write.mode("overwrite").parquet(f"{stage}/records")
    rows = transcripts.transcript_rows(transcripts.sequenced_logs(logs))
    rows.write.mode("overwrite").parquet(f"{stage}/transcripts")


def run_batch(spark: SparkSession, lines: DataFrame, outputs: BatchOutputs, strict: bool = False) -> DataFrame:
    """The batch job: parse, sessionise, export per-session CSVs, append tables.

    Returns the session records (read from the staged table).  With no table
    targets set, only the CSV files are written (local debug runs).
    """
    stage_parsed_lines(lines, outputs.stage, strict=strict)
    stage_sessions(staged_logs(spark, outputs.stage), outputs.stage)
    records = spark.read.parquet(f"{outputs.stage}/records")
    rows = spark.read.parquet(f"{outputs.stage}/transcripts")
    csv_export.write_session_csv(records, outputs.export_root)
    csv_export.write_transcript_csv(rows, outputs.export_root)
    if outputs.record_table:
        table_sink.append_session_records(records, outputs.record_table)
    if outputs.transcript_table:
        table_sink.append_transcripts(rows, outputs.transcript_table)
    return records.select(*SESSION_RECORD_COLUMNS)
