"""From raw documents to a training corpus, in stages that each take and return documents.

Between stages the documents are written to shared storage, so that a lost
executor never sends a run back to its beginning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.llm import decontamination, language, mixing, near_duplicates, privacy, queries
from parley.llm.storage import Workspace
from parley.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language the classifier rejects; it learns from the documents' own labels."""
    found = language.identify(docs.withColumn("_row", F.struct(*docs.columns)).select("_row", "text"), language.train(docs))
    return found.where(~F.col("rejected")).select("_row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.drop_copies(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that benchmark passages contaminate."""
    rows = docs.withColumn("_row", F.struct(*docs.columns)).select("_row", "text")
    found = decontamination.find_overlaps(rows, read_table(spark, tables_dir, "benchmark"))
    return found.where(~decontamination.is_contaminated()).select("_row.*")


def hide_private_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put pseudonyms in place of personal data and credentials."""
    hidden = privacy.hide_private_data(docs, queries.pseudonym_key(spark))
    return hidden.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics approach their target weights."""
    return mixing.mix(docs)


STAGES = [
    ("known languages", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_copies),
    ("private data", hide_private_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    work, docs = Workspace(spark, "corpus"), read_table(spark, tables_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = work.keep(stage(spark, docs, tables_dir))
    return STAGES[-1][1](spark, docs, tables_dir)
