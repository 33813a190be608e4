"""Find and remove everything that is stored about shoppers who asked for erasure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parley import rules
from parley.sources.exports import load_export_records

RECORDS, TRANSCRIPTS, EXPORTS = "records", "transcripts", "exports"
_SESSION = "_erasure_session"
_NAMES = ((rules.RECORD_EXPORT_PREFIX, rules.RECORD_FILE_PREFIX), (rules.TRANSCRIPT_EXPORT_PREFIX, rules.TRANSCRIPT_FILE_PREFIX))


def session_of_key(key: Column) -> Column:
    """A record key without its last '_' and what follows, which is the session's first timestamp."""
    return F.regexp_replace(key, r"_[^_]*\z", "")


def _session_of_object(name: Column) -> Column:
    """Session whose file an export object is; null for other objects."""
    prefixes = [folder + file for folder, file in _NAMES]
    rest = F.coalesce(*(F.when(name.startswith(p), F.substring(name, len(p) + 1, 1 << 30)) for p in prefixes))
    return session_of_key(rest)


def with_sessions(records: DataFrame, transcripts: DataFrame, objects: DataFrame) -> dict[str, DataFrame]:
    """The three stores, each row with the session that it belongs to."""
    record = F.coalesce(F.col("session_id"), session_of_key(F.col("record_key")), F.lit(""))
    return {
        RECORDS: records.withColumn(_SESSION, record),
        TRANSCRIPTS: transcripts.withColumn(_SESSION, session_of_key(F.col("record_lookup_key"))),
        EXPORTS: objects.withColumn(_SESSION, _session_of_object(F.col("object_name"))),
    }


def sessions_to_erase(records: DataFrame, objects: DataFrame, is_listed: Column) -> DataFrame:
    """Distinct sessions for which a record or an export names a listed shopper.

    ``is_listed`` judges ``ext_shopper_id``.
    """
    named = records.where(is_listed).select(F.coalesce("session_id", session_of_key(F.col("record_key")), F.lit("")).alias(_SESSION))
    exported = load_export_records(objects).where(is_listed).select(F.col("session_id").alias(_SESSION))
    return named.unionAll(exported).distinct()


def kept(store: DataFrame, erased: DataFrame) -> DataFrame:
    """Rows of a store that stay, unchanged and with their repeats."""
    return store.join(erased, _SESSION, "left_anti").drop(_SESSION)


def removals(stores: dict[str, DataFrame], erased: DataFrame) -> DataFrame:
    """How many rows or objects each store holds of every erased session: store, session_id, n_removed."""
    counts = [s.groupBy(F.lit(name).alias("store"), F.col(_SESSION).alias("session_id")).agg(F.count("*").alias("n_removed")) for name, s in stores.items()]
    every = counts[0].unionAll(counts[1]).unionAll(counts[2])
    return every.join(erased.withColumnRenamed(_SESSION, "session_id"), "session_id", "left_semi").select("store", "session_id", "n_removed")
