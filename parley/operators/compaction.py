"""Selection and compaction of export objects into batch files.

Objects are selected by a name pattern that must first occur after the first
character of the object name (so a pattern matching at position 0 does not
select).  Compaction concatenates the selected bodies in object order, keeps
duplicates and each object's record order, and writes one header per target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley import rules
from parley.schemas import SESSION_RECORD_COLUMNS, TRANSCRIPT_COLUMNS
from parley.sources.exports import csv_records


class NoExportsError(RuntimeError):
    """Raised when a prefix has no objects, or none match the pattern."""


def _kind():
    name = F.col("object_name")
    return (
        F.when(name.startswith(rules.RECORD_EXPORT_PREFIX), F.lit("analytic"))
        .when(name.startswith(rules.TRANSCRIPT_EXPORT_PREFIX), F.lit("conversation"))
    )


def select_exports(objects: DataFrame, pattern: str) -> DataFrame:
    """Selected objects (``object_name``, ``kind``, ``size_bytes``, and ``body`` if given).

    Fails with ``NoExportsError`` when either prefix holds no object, or no
    object of a prefix matches.  The check is one small aggregate.
    """
    listed = objects.withColumn("kind", _kind()).where(F.col("kind").isNotNull())
    selected_flag = F.instr(F.col("object_name"), pattern) > 1
    counts = listed.agg(
        F.count_if(F.col("kind") == "analytic").alias("analytic"),
        F.count_if(F.col("kind") == "conversation").alias("conversation"),
        F.count_if((F.col("kind") == "analytic") & selected_flag).alias("analytic_selected"),
        F.count_if((F.col("kind") == "conversation") & selected_flag).alias("conversation_selected"),
    ).first()
    for kind in ("analytic", "conversation"):
        if counts[kind] == 0:
            raise NoExportsError(f"no {kind} export objects found")
        if counts[f"{kind}_selected"] == 0:
            raise NoExportsError(f'no {kind} export objects match the pattern "{pattern}"')
    return listed.where(selected_flag).select("object_name", "kind", "size_bytes", *({"body"} & set(objects.columns)))


def batch_rows(selected: DataFrame, kind: str) -> DataFrame:
    """Data records of the selected objects of one kind, as verbatim text."""
    columns = SESSION_RECORD_COLUMNS if kind == "analytic" else TRANSCRIPT_COLUMNS
    return csv_records(selected.where(F.col("kind") == kind), columns)


def batch_target(kind: str, pattern: str) -> str:
    prefix = rules.RECORD_BATCH_PREFIX if kind == "analytic" else rules.TRANSCRIPT_BATCH_PREFIX
    return f"{prefix}{pattern}"


def write_batch_file(rows: DataFrame, columns: list[str], path: str, partitions: int | None = None) -> None:
    """Write rows as one logical CSV file: part files in name order, ordered by
    (object_name, file_row), with the header only at the start of the first part.

    The header travels as a data row that sorts first, so the write stays
    distributed (range partitioned) and still yields exactly one header.
    """
    spark = rows.sparkSession
    header = spark.createDataFrame([tuple(["", 0] + columns)], ["object_name", "file_row", *columns])
    data = rows.select("object_name", "file_row", *columns)
    ordered = header.unionByName(data)
    n = partitions or max(1, spark.sparkContext.defaultParallelism)
    (
        ordered.repartitionByRange(n, "object_name", "file_row")
        .sortWithinPartitions("object_name", "file_row")
        .select(*columns)
        .write.mode("overwrite")
        .option("header", "false")
        .option("escape", '"')
        .option("emptyValue", "")
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_batch_file(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Records of a batch file as verbatim text, without its header."""
    options = {"escape": '"', "quote": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    rows = spark.read.options(**options).schema(", ".join(f"`{c}` string" for c in columns)).csv(path)
    rows = rows.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns))
    return rows.where(F.struct(*columns) != F.struct(*map(F.lit, columns)))


def data_line_counts(selected: DataFrame, pattern: str) -> DataFrame:
    """Per selected object: its batch target and the number of data records."""
    both = csv_records(selected, ["first_column"])
    counts = both.groupBy("object_name").agg(F.count(F.lit(1)).alias("n_data_lines"))
    target = (
        F.when(F.col("kind") == "analytic", F.lit(batch_target("analytic", pattern)))
        .otherwise(F.lit(batch_target("conversation", pattern)))
    )
    return (
        selected.select("object_name", target.alias("target"))
        .join(counts, on="object_name", how="left")
        .select("object_name", "target", F.coalesce(F.col("n_data_lines"), F.lit(0)).cast("long").alias("n_data_lines"))
    )
