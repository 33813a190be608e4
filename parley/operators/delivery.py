"""Compare the log entries that reached the sink files with those that reached the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.operators import normalize
from parley.operators.backfill import instant


def audit_delivery(files: DataFrame, topic: DataFrame, start: str) -> DataFrame:
    """Distinct entries per UTC hour: hour, n_both, n_topic_only, n_files_only.

    Both sides have the columns of raw lines.  An entry is one accepted text
    with an event time from ``start`` on.  Texts meet as SHA-256 digests in a
    single shuffle, in which repeats and redeliveries are merged beforehand.
    """
    side = lambda lines, name: lines.select(*normalize.LINE_KEY, "value", F.lit(name).alias("side"))
    parsed = normalize.parse_log_lines(side(files, "files").unionAll(side(topic, "topic")))
    rows = parsed.where(F.col("reject_reason").isNull() & (F.col("event_time") >= instant(start)))
    seconds = F.unix_seconds("event_time")
    hour = F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600))).alias("hour")
    has = lambda name: F.bool_or(F.col("side") == name).alias(name)
    entries = rows.groupBy(hour, F.unhex(F.sha2("value", 256)).alias("entry")).agg(has("files"), has("topic"))
    return entries.groupBy("hour").agg(
        F.count_if(F.expr("files and topic")).alias("n_both"),
        F.count_if(~F.col("files")).alias("n_topic_only"),
        F.count_if(~F.col("topic")).alias("n_files_only"),
    )
