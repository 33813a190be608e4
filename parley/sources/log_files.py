"""Raw sink files as (source_file, line_no, value) rows.

Spark's text source yields lines but no line numbers.  Each file split is
read in order by one task, so a scan-time id orders the lines of a split;
the line count of every split, summed over the earlier splits of the same
file, gives the split's first line number.  That per-split table has one row
per split, so numbering costs one small aggregate and no shuffle of the
lines themselves beyond the join with it.

File names in the sink hold colons, which Hadoop globs reject: files are
listed recursively under the root and filtered by their relative path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parley.operators.normalize import sink_lines


def read_sink_files(spark: SparkSession, root: str) -> DataFrame:
    """Every line (blank ones included) of the files under ``root`` whose
    relative path fits the sink layout, with its 1-based line number."""
    raw = spark.read.option("recursiveFileLookup", "true").text(root)
    path = F.url_decode(F.col("_metadata.file_path"))
    lines = raw.select(
        F.col("value"),
        path.alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    blocks = lines.groupBy("_path", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    folder = root.rstrip("/").removeprefix("file:").lstrip("/")
    relative = F.regexp_extract(F.col("_path"), r"\Q" + folder + r"\E/+(.*)$", 1)
    numbered = lines.join(blocks, on=["_path", "_block"]).select(
        relative.alias("source_file"),
        (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).alias("line_no"),
        "value",
    )
    return sink_lines(numbered)
