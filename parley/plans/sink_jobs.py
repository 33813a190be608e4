"""Jobs that write outputs: CSV exports, the batch job, the log table,
backfills and export compaction.

Each takes ``(spark, tables_dir)`` and optional output locations; without
them, outputs go to a new folder under the shared checkpoint root.  Each
returns what it wrote, read back from storage.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley import rules
from parley.functions.time import utc_date
from parley.operators import backfill as backfill_ops
from parley.operators import compaction, erasure, intents, normalize, sessions, transcripts
from parley.plans import batch, jobs, workspace
from parley.schemas import SESSION_RECORD_COLUMNS, TRANSCRIPT_COLUMNS
from parley.sinks import csv_export
from parley.sinks import objects as object_sink
from parley.sinks import tables as table_sink
from parley.sources import exports, tables

LOG = logging.getLogger(__name__)


def export_session_csv(spark: SparkSession, tables_dir: str, export_root: str | None = None) -> DataFrame:
    """Write one CSV per session record and return the files read back."""
    root = export_root or workspace.new_run_folder(spark, "export")
    logs = jobs._logs(spark, tables_dir)
    records = sessions.session_aggregates(logs).select(*SESSION_RECORD_COLUMNS, "first_ts")
    csv_export.write_session_csv(records, root)
    return csv_export.read_session_csv(spark, root)


def export_transcript_csv(spark: SparkSession, tables_dir: str, export_root: str | None = None) -> DataFrame:
    """Write one ordered transcript CSV per session and return the files read back."""
    root = export_root or workspace.new_run_folder(spark, "export")
    rows = transcripts.transcript_rows(transcripts.sequenced_logs(jobs._stored_logs(spark, tables_dir)))
    csv_export.write_transcript_csv(rows, root)
    return csv_export.read_transcript_csv(spark, root)


def batch_session_analytics(spark: SparkSession, tables_dir: str, outputs: batch.BatchOutputs | None = None) -> DataFrame:
    """The batch job over all sink lines: CSV exports and both table appends."""
    if outputs is None:
        run = workspace.new_run_folder(spark, "batch")
        outputs = batch.BatchOutputs(
            stage=f"{run}/stage",
            export_root=f"{run}/export",
            record_table=f"{run}/tables/analytic_records",
            transcript_table=f"{run}/tables/conversation_records",
        )
    return batch.run_batch(spark, tables.log_lines(spark, tables_dir), outputs)


def batch_local_export(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Debug run of the batch job: per-session CSV files only, no tables."""
    run = folder or workspace.new_run_folder(spark, "local-export")
    outputs = batch.BatchOutputs(stage=f"{run}/stage", export_root=f"{run}/output")
    return batch.run_batch(spark, tables.log_lines(spark, tables_dir), outputs)


# What readers of the log table get; the table also holds scores, ratings and the raw payload.
LOG_TABLE_VIEW = [
    "source_file",
    "line_no",
    "session",
    "timestamp",
    "log_type",
    "request_id",
    "message",
    "intent",
    "event",
    "origin",
    "ext_shopper_id",
    "event_time",
    "event_date",
]


def normalized_log_table(
    spark: SparkSession, tables_dir: str, table: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """Ingest sink lines into a log table partitioned by event date and source folder.

    A rerun over the files of a folder replaces only rows that came from that
    folder, so late lines of an earlier date leave that date's other rows
    alone.  Ingest all files of a folder together.  Rejected lines go to the
    quarantine, which is partitioned by source folder in the same way and keeps
    the lines of other folders.
    """
    run = None if (table and quarantine) else workspace.new_run_folder(spark, "log-table")
    table = table or f"{run}/logs"
    quarantine = quarantine or f"{run}/quarantine"
    stage = workspace.new_run_folder(spark, "log-stage")
    batch.stage_parsed_lines(tables.log_lines(spark, tables_dir), stage)
    logs = batch.staged_logs(spark, stage).withColumn("event_date", utc_date(F.col("event_time")))
    folder = F.translate(F.regexp_extract("source_file", "^(.*)/", 1), "/", "-").alias("source_folder")
    rows = logs.select("*", folder)
    table_sink.overwrite_partitions(rows, table, ["event_date", "source_folder"])
    table_sink.overwrite_partitions(batch.staged_rejects(spark, stage).select("*", folder), f"{quarantine}/lines", ["source_folder"])
    return spark.read.schema(rows.schema).parquet(table).select(*LOG_TABLE_VIEW)


def rejected_logs(
    spark: SparkSession, tables_dir: str, quarantine: str | None = None, strict: bool = False
) -> DataFrame:
    """Write rejected lines with their reasons to a new quarantine folder and return them.

    With ``strict`` the job fails on the first rejected line instead.
    """
    parsed = jobs._parsed(spark, tables_dir)
    if strict:
        parsed = normalize.assert_no_rejects(parsed)
    folder = quarantine or f"{workspace.new_run_folder(spark, 'quarantine')}/lines"
    normalize.rejected_rows(parsed).drop("session").write.parquet(folder)
    return spark.read.parquet(folder)


def upsert_session_table(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write the session table with fresh records in place of rows with their keys.

    ``target`` must be a new folder: readers keep the old table until they
    are pointed to the new one, and a failed run harms neither.
    """
    target = target or f"{workspace.new_run_folder(spark, 'upsert')}/analytic_records"
    jobs.upsert_session_table(spark, tables_dir).write.parquet(target)
    return spark.read.parquet(target)


def upsert_transcript_table(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write the transcript table with fresh transcripts in place of rows with their keys, to a new folder."""
    target = target or f"{workspace.new_run_folder(spark, 'upsert')}/conversation_records"
    jobs.upsert_transcript_table(spark, tables_dir).write.parquet(target)
    return spark.read.parquet(target)


def backfill_folder(root: str, start: str, end: str) -> str:
    """Folder of one range's backfill, which holds ``records`` and ``transcripts``."""
    return f"{root}/" + f"range={start}_{end}".replace(":", "-")


def reconcile_backfill(
    spark: SparkSession, streamed: DataFrame, streamed_transcripts: DataFrame, backfill: str, target: str
) -> DataFrame:
    """Write streamed and backfilled sessions as one, each conversation once.

    ``backfill`` is a ``backfill_folder``.  Records go to ``<target>/records``
    and the transcripts of exactly those records to ``<target>/transcripts``;
    ``target`` must be new.  The inputs stay as they are, so a repeated run
    gives the same tables.
    """
    backfilled = spark.read.parquet(f"{backfill}/records")
    backfill_ops.reconcile_backfill(streamed, backfilled).write.parquet(f"{target}/records")
    records = spark.read.parquet(f"{target}/records")
    surviving = records.where("source = 'stream'").select(F.col("record_key").alias("record_lookup_key"))
    kept = streamed_transcripts.join(surviving, "record_lookup_key", "left_semi")
    columns = [*TRANSCRIPT_COLUMNS, "turn_no"]
    rows = spark.read.parquet(f"{backfill}/transcripts").select(*columns).unionByName(kept.select(*columns))
    rows.write.parquet(f"{target}/transcripts")
    return records


def backfill_sessions(
    spark: SparkSession,
    tables_dir: str,
    start: str = jobs.DEFAULT_RANGE_START,
    end: str = jobs.DEFAULT_RANGE_END,
    out: str | None = None,
) -> DataFrame:
    """Records (and transcripts) of the complete gap sessions in [start, end).

    Outputs go to a folder named by the range and are overwritten, so
    rerunning a range changes nothing.
    """
    folder = backfill_folder(out or workspace.new_run_folder(spark, "backfill"), start, end)
    logs = jobs.stored(jobs._logs_between(spark, tables_dir, start, end), "logs")
    kept = backfill_ops.backfill_sessions(logs, start, end)
    kept.write.mode("overwrite").parquet(f"{folder}/records")
    closed = backfill_ops.complete_gap_rows(logs, start, end)
    rows = transcripts.transcript_rows(transcripts.sequenced_logs(closed, ["session", "window_start"]))
    rows.write.mode("overwrite").parquet(f"{folder}/transcripts")
    return spark.read.parquet(f"{folder}/records").select(*SESSION_RECORD_COLUMNS, "window_start")


def _batch_files(spark: SparkSession, tables_dir: str, pattern: str, out: str | None) -> tuple[DataFrame, str]:
    root = out or workspace.new_run_folder(spark, "batch-files")
    objects = tables.read_table(spark, tables_dir, tables.EXPORT_OBJECTS)
    selected = compaction.select_exports(objects, pattern)
    analytic = compaction.batch_rows(selected, "analytic")
    conversation = compaction.batch_rows(selected, "conversation")
    compaction.write_batch_file(analytic, SESSION_RECORD_COLUMNS, f"{root}/{compaction.batch_target('analytic', pattern)}")
    compaction.write_batch_file(
        conversation, TRANSCRIPT_COLUMNS, f"{root}/{compaction.batch_target('conversation', pattern)}"
    )
    return selected, root


def compact_exports(
    spark: SparkSession, tables_dir: str, pattern: str = jobs.DEFAULT_EXPORT_PATTERN, out: str | None = None
) -> DataFrame:
    """Write both batch files for a pattern; return the conversation records."""
    selected, _ = _batch_files(spark, tables_dir, pattern, out)
    return compaction.batch_rows(selected, "conversation")


def export_batch_files(
    spark: SparkSession, tables_dir: str, pattern: str = jobs.DEFAULT_EXPORT_PATTERN, out: str | None = None
) -> DataFrame:
    """Write both batch files for a pattern; return per-object record counts."""
    selected, _ = _batch_files(spark, tables_dir, pattern, out)
    return compaction.data_line_counts(selected, pattern)


def append_session_table(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Append freshly computed session records to ``table`` and return its contents."""
    table_sink.append_session_records(jobs.session_records(spark, tables_dir), table)
    return table_sink.read(spark, table)


def append_transcript_table(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Append freshly computed transcript rows to ``table`` and return its contents."""
    table_sink.append_transcripts(jobs.transcripts_table(spark, tables_dir), table)
    return table_sink.read(spark, table)


def suggest_intents(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write a suggested intent for every customer message and log how many held-out ones are right."""
    out = out or f"{workspace.new_run_folder(spark, 'intents')}/suggestions"
    messages = intents.customer_messages(jobs.turn_exchanges(spark, tables_dir))
    stage = f"{workspace.new_run_folder(spark, 'intents')}/messages"
    # Messages are short, but learning from one is work: many files let as many tasks share it.
    messages.repartition(int(spark.conf.get("spark.sql.shuffle.partitions"))).write.parquet(stage)
    intents.suggest_intents(spark.read.parquet(stage)).write.parquet(out)
    found = spark.read.parquet(out)
    checked, right = intents.held_out_accuracy(found)
    LOG.info("suggested intents: %d of %d held-out messages are right", right, checked)
    return found


def merge_exported_sessions(spark: SparkSession, tables_dir: str, pattern: str = "2026-03", out: str | None = None) -> DataFrame:
    """Export every session to its own two objects, then merge those whose name has ``pattern``.

    Objects go to ``<out>/export`` under their exact names, batch files to
    ``out``.  A rerun writes the same again.  Returns the merged records, each
    with its object and the number of its turns in the merged transcripts.
    """
    out = out or workspace.new_run_folder(spark, "merged-exports")
    logs, export = jobs._stored_logs(spark, tables_dir), f"{out}/export"
    records = sessions.session_aggregates(logs).select(*SESSION_RECORD_COLUMNS, "first_ts")
    turns = transcripts.transcript_rows(transcripts.sequenced_logs(logs))
    record_name, turn_name = rules.RECORD_EXPORT_PREFIX + rules.RECORD_FILE_PREFIX, rules.TRANSCRIPT_EXPORT_PREFIX + rules.TRANSCRIPT_FILE_PREFIX
    lines = csv_export.object_lines(records, SESSION_RECORD_COLUMNS, record_name, "first_ts")
    lines = lines.unionAll(csv_export.object_lines(turns, TRANSCRIPT_COLUMNS, turn_name, "raw_timestamp", "turn_no"))
    object_sink.write_objects(lines, export).write.mode("overwrite").parquet(f"{out}/written")

    selected = compaction.select_exports(spark.read.parquet(f"{out}/written"), pattern)
    merged = {}
    for kind, columns in (("analytic", SESSION_RECORD_COLUMNS), ("conversation", TRANSCRIPT_COLUMNS)):
        path = f"{out}/{compaction.batch_target(kind, pattern)}"
        rows = exports.object_records(selected.where(F.col("kind") == kind), export, columns)
        compaction.write_batch_file(rows, columns, path)
        merged[kind] = compaction.read_batch_file(spark, path, columns)
    counts = merged["conversation"].groupBy(F.col("record_lookup_key").alias("record_key")).agg(F.count("*").alias("n_turns"))
    found = merged["analytic"].withColumn("object_name", F.concat(F.lit(record_name), "record_key"))
    found = exports.typed_records(found, "object_name").join(counts, "record_key", "left")
    return found.select("object_name", *SESSION_RECORD_COLUMNS, F.coalesce("n_turns", F.lit(0)).cast("long").alias("n_turns"))


# Stands in for a list of requests: numeric shopper ids that end in an even digit.
DEFAULT_ERASED_SHOPPERS = r"^[0-9]*[02468]\z"


def erase_shoppers(spark: SparkSession, tables_dir: str, ids: list[str] | None = None, target: str | None = None) -> DataFrame:
    """Write the three stores without everything about the listed shoppers, and return what was removed.

    ``target`` must be a new folder.  It gets the session table, the transcript
    table and the export objects under their usual names, so that it can take
    the place of ``tables_dir`` for readers, and for another erasure.  The list
    of removals is written last: a folder without it is incomplete, and readers
    that wait for it see all three deletions at once.
    """
    target = target or workspace.new_run_folder(spark, "erasure")
    names = {erasure.RECORDS: tables.RECORD_HISTORY, erasure.TRANSCRIPTS: tables.TRANSCRIPT_HISTORY, erasure.EXPORTS: tables.EXPORT_OBJECTS}
    records, turns, objects = (tables.read_table(spark, tables_dir, name) for name in names.values())
    shopper = F.col("ext_shopper_id")
    listed = shopper.rlike(DEFAULT_ERASED_SHOPPERS) if ids is None else shopper.isin(ids)
    erased = jobs.stored(erasure.sessions_to_erase(records, objects, listed), "erased-sessions")
    stores = erasure.with_sessions(records, turns, objects)
    for store, name in names.items():
        erasure.kept(stores[store], erased).write.parquet(tables.table_path(target, name))
    removed = tables.table_path(target, "removals")
    erasure.removals(stores, erased).write.parquet(removed)
    return spark.read.parquet(removed)
