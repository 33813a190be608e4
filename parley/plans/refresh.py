"""Scheduled refresh of session records: each run takes in only the files that are new.

Everything lies under one folder, in a part for each run:

- ``lines``: typed rows and rejected lines, in buckets by session and sorted by
  it, so that a session is found without reading the others;
- ``records``: the session records that the run added or changed;
- ``transcripts``: the transcripts of all sessions with new rows;
- ``files``: the files that the run took in.

The files are written last and make the run count.  A run that fails before
that is repeated under the same number and replaces what it left.  The current
record or transcript of a session is that of the last run that wrote it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.operators import normalize, sessions, transcripts
from parley.plans import workspace
from parley.schemas import LOG_FIELDS, LOG_ROW_DDL, SESSION_RECORD, SESSION_RECORD_COLUMNS, TRANSCRIPT_COLUMNS, TRANSCRIPT_ROW, ddl
from parley.sources import tables
from parley.sources.tables import read_written

#: Buckets that sessions are dealt into, and tasks that write one bucket, however large a session in it is.
BUCKETS, WRITERS = 32, 4
#: Where the default runs end: files whose path after the sink's folder sorts before a border belong to its run.
DEFAULT_BORDERS = ("2026/03/09", "2026/03/16", "2026/03/23")

_LINES = f"{LOG_ROW_DDL}, value string, reject_reason string, bucket int, run int"
_RECORDS = f"replaced_key string, {ddl(SESSION_RECORD)}, run int"
_TRANSCRIPTS = f"session_id string, {ddl(TRANSCRIPT_ROW)}, turn_no long, run int"


def _bucket(session: str) -> F.Column:
    return F.pmod(F.xxhash64(session), F.lit(BUCKETS)).cast("int").alias("bucket")


def _latest(rows: DataFrame) -> DataFrame:
    """Rows that the last run wrote for their session."""
    last = rows.groupBy("session_id").agg(F.max("run").alias("run"))
    return rows.join(last, ["session_id", "run"], "left_semi")


def session_table(spark: SparkSession, root: str) -> DataFrame:
    """The current session records, one a session."""
    return _latest(_committed(spark, root, "records", _RECORDS)).select(*SESSION_RECORD_COLUMNS)


def transcript_table(spark: SparkSession, root: str) -> DataFrame:
    """The current transcripts, with ``turn_no``."""
    return _latest(_committed(spark, root, "transcripts", _TRANSCRIPTS)).select(*TRANSCRIPT_COLUMNS, "turn_no")


def quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rejected lines of all runs, with reasons."""
    lines = _committed(spark, root, "lines", _LINES).where("reject_reason is not null")
    return lines.select(*normalize.LINE_KEY, "value", "reject_reason", "run")


def _runs(spark: SparkSession, root: str) -> int:
    """Number of runs that count."""
    return read_written(spark, f"{root}/files", "source_file string, run int").agg(F.max("run")).first()[0] or 0


def _committed(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    return read_written(spark, f"{root}/{name}", schema).where(F.col("run") <= _runs(spark, root))


def refresh(spark: SparkSession, lines: DataFrame, root: str) -> int | None:
    """Take in the files of ``lines`` that no earlier run has, and update their sessions; gives the run's number.

    Only these files' lines are parsed, and only sessions with new rows are
    computed, from the stored rows.  Without new files nothing is written.
    """
    known = read_written(spark, f"{root}/files", "source_file string, run int")
    run = _runs(spark, root) + 1
    write = lambda df, name, *parts: df.write.mode("overwrite").partitionBy(*parts).parquet(f"{root}/{name}/run={run}")
    lines = normalize.sink_lines(lines).join(known.select("source_file"), "source_file", "left_anti")
    files = lines.select("source_file").distinct()
    if files.isEmpty():
        return None

    # New files may lie close together in a table of lines, where few tasks would read and parse them.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parsed = normalize.parse_log_lines(lines.repartition(tasks, *normalize.LINE_KEY))
    rejected = F.col("reject_reason").isNotNull()
    kept = parsed.select(*normalize.LINE_KEY, *LOG_FIELDS, F.when(rejected, F.col("value")).alias("value"), "reject_reason", _bucket("session"))
    writer = F.pmod(F.xxhash64("source_file", "line_no"), F.lit(WRITERS))
    write(kept.repartition(F.col("bucket"), writer).sortWithinPartitions("bucket", "session"), "lines", "bucket")

    # The new rows count here although the run does not yet.
    stored = read_written(spark, f"{root}/lines", _LINES).where((F.col("run") <= run) & F.col("reject_reason").isNull())
    touched = stored.where(F.col("run") == run).select("bucket", "session").distinct()
    rows = stored.join(touched, ["bucket", "session"], "left_semi")
    turns = transcripts.transcript_rows(transcripts.sequenced_logs(rows), "session").withColumnRenamed("session", "session_id")
    write(turns.select("session_id", *TRANSCRIPT_COLUMNS, "turn_no"), "transcripts")
    before = session_table(spark, root).select(F.col("session_id").alias("_sid"), F.struct(*SESSION_RECORD_COLUMNS).alias("_before"))
    now = sessions.session_records(rows).join(before, F.col("session_id") == F.col("_sid"), "left")
    changed = now.where(~F.struct(*SESSION_RECORD_COLUMNS).eqNullSafe(F.col("_before")))
    write(changed.select(F.col("_before.record_key").alias("replaced_key"), *SESSION_RECORD_COLUMNS), "records")
    write(files, "files")
    return run


def refresh_sessions(spark: SparkSession, tables_dir: str, borders: tuple[str, ...] = DEFAULT_BORDERS, root: str | None = None) -> DataFrame:
    """Refresh as files arrive up to each border, then with all files; return the records that each run added or changed."""
    root = root or workspace.new_run_folder(spark, "refresh")
    lines = tables.log_lines(spark, tables_dir)
    path = F.substring_index("source_file", "dialogflow_agent/", -1)
    for border in borders:
        refresh(spark, lines.where(path < border), root)
    refresh(spark, lines, root)
    return _committed(spark, root, "records", _RECORDS).select("run", "replaced_key", *SESSION_RECORD_COLUMNS)
