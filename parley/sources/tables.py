"""Warehouse tables stored as Parquet under one folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

LOG_LINES = "log_lines"
LOG_MESSAGES = "log_messages"
RECORD_HISTORY = "record_history"
TRANSCRIPT_HISTORY = "transcript_history"
EXPORT_OBJECTS = "export_objects"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes its columns and pushes filters to the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw sink lines: source_file, line_no, value."""
    return read_table(spark, tables_dir, LOG_LINES).select("source_file", "line_no", "value")


def read_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table that a job writes to, empty as long as nothing is written."""
    none = spark.createDataFrame([], schema)
    try:
        return spark.read.schema(schema).parquet(path).select(*none.columns)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return none
