"""Table sinks for session records and transcripts.

A target is either a storage path (Parquet files) or a catalog table name.
Appends are plain appends, as the tables are defined; replay-safe writers
put each micro-batch in its own partition and overwrite that partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parley.schemas import SESSION_RECORD, TRANSCRIPT_ROW


def _is_path(target: str) -> bool:
    return "/" in target or ":" in target


def conform(df: DataFrame, schema) -> DataFrame:
    """Cast to a table schema, in its column order."""
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def append(df: DataFrame, target: str) -> None:
    """Append rows to a table; errors of the write raise."""
    if _is_path(target):
        df.write.mode("append").parquet(target)
    else:
        df.write.mode("append").format("parquet").saveAsTable(target)


def append_session_records(records: DataFrame, target: str) -> None:
    append(conform(records, SESSION_RECORD), target)


def append_transcripts(rows: DataFrame, target: str) -> None:
    append(conform(rows, TRANSCRIPT_ROW), target)


def overwrite_partitions(df: DataFrame, target: str, partition_cols: list[str]) -> None:
    """Replace only the partitions present in ``df`` (idempotent reruns)."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(target)
    )


def read(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target) if _is_path(target) else spark.table(target)
