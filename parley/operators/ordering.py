"""Ordered positions within groups that may be very large.

A session is ordered by its raw timestamp string with ties broken by
request id, log type, source file and line number.  A window partitioned by
session alone sends every row of a session to one task, and one monitoring
session can hold a large share of all rows.  Here each group is cut into
buckets that respect the order (a bucket is a prefix of the first order
column, e.g. the hour of the timestamp): buckets are summarised with a
partially aggregated ``groupBy`` (one small row per group and bucket), a
window over that summary gives each bucket its row offset and the first flag
of the following bucket, and the rows themselves are windowed per
``(group, bucket)``.  The data crosses the network once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_order_bucket"


def sequence_within_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    flag: str,
) -> DataFrame:
    """Number rows within each group and look one row ahead.

    Adds ``turn_no`` (1-based, dense, unique within the group), ``next_flag``
    (``flag`` of the next row in order; the last row takes the first row's
    flag, so a group of one row takes its own) and ``group_first`` (a struct
    of the order columns of the group's first row).

    ``bucket`` must never decrease along ``order`` within a group.
    """
    keys, order = list(keys), list(order)
    # One explicit shuffle by (group, bucket): the bucket summary, the join and
    # the window all read this exchange, so upstream work (parsing) runs once.
    rows = df.withColumn(BUCKET, bucket).repartition(*keys, BUCKET)
    first_row = F.min(F.struct(*[F.col(c) for c in order], F.col(flag).alias("_flag")))
    summary = rows.groupBy(*keys, BUCKET).agg(F.count(F.lit(1)).alias("_n"), first_row.alias("_first"))
    by_bucket = Window.partitionBy(*keys).orderBy(BUCKET)
    whole = by_bucket.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    summary = summary.select(
        *keys,
        BUCKET,
        F.coalesce(F.sum("_n").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(
            "_offset"
        ),
        F.lead(F.col("_first._flag")).over(by_bucket).alias("_next_bucket_flag"),
        F.first(F.col("_first")).over(whole).alias("_group_first"),
    )
    in_bucket = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    joined = rows.join(summary, on=[*keys, BUCKET], how="inner")
    return joined.select(
        *df.columns,
        (F.col("_offset") + F.row_number().over(in_bucket)).alias("turn_no"),
        F.coalesce(
            F.lead(F.col(flag)).over(in_bucket), F.col("_next_bucket_flag"), F.col("_group_first._flag")
        ).alias("next_flag"),
        F.col("_group_first").dropFields("_flag").alias("group_first"),
    )
