"""Ready-made jobs of this subpackage over a folder of tables.

Every function takes ``(spark, tables_dir)``, runs its operator over the
whole table and returns one row a document (or query) without the texts.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.llm import (
    decontamination,
    hard_negatives,
    language,
    licences,
    mixing,
    near_duplicates,
    nearest,
    phrases,
    privacy,
    repeated_passages,
    similar,
)
from parley.sources.tables import read_table

#: Session setting with the secret key of pseudonyms; without it, every run draws its own.
PSEUDONYM_KEY = "spark.parley.pseudonymKey"


def _texts(spark: SparkSession, tables_dir: str, *more: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents").select("doc_id", "text", *more)


def _fold(folds: int) -> F.Column:
    """Documents dealt into folds by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that benchmark items share, and whether they contaminate it."""
    found = decontamination.find_overlaps(_texts(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        decontamination.hit_words().alias("n_hit"),
        F.size("overlap_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap_items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"),
    )


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents sampled so that sources, languages and topics approach their target token weights."""
    return mixing.mix(read_table(spark, tables_dir, "documents"))


def licence_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and lines that are a known licence text."""
    return licences.find_licences(_texts(spark, tables_dir))


def pseudonym_key(spark: SparkSession) -> bytes:
    """The session's key, or a new random one, so that no key is ever stored in code."""
    given = spark.conf.get(PSEUDONYM_KEY, None)
    return given.encode() if given else secrets.token_bytes(32)


def private_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with private values replaced by pseudonyms, and where those stand."""
    return privacy.hide_private_data(read_table(spark, tables_dir, "documents"), pseudonym_key(spark))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of every document whose 3-word shingles agree to 85 percent, and the one to keep."""
    return near_duplicates.find_groups(_texts(spark, tables_dir), shingle_words=3, link_percent=85)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document without passages of 13 words that an earlier one has."""
    cleaned = repeated_passages.remove_repeats(_texts(spark, tables_dir))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector, by integer inner product."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", nearest.scaled(F.col("embedding")).alias("vector"))
    return nearest.top_k(vectors.where(F.col("vec_id") % 100 == 0), vectors, 10)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter is held out from training."""
    docs = _texts(spark, tables_dir)
    labelled = _texts(spark, tables_dir, "lang").where(_fold(4) != 2)
    found = language.identify(docs, language.train(labelled))
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score", "rejected")


def hard_negatives_of_anchors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every fiftieth vector and its five best positives, three rows of other labels that come close.

    A seventh of the labels is moved on by one, as if mislabelled.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vector = nearest.scaled(F.col("embedding"), 256)
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", label.alias("label"), vector.alias("vector"))
    return hard_negatives.mine_hard_negatives(vectors.where(F.col("vec_id") % 50 == 0), vectors)


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best phrases of two to four words in every language."""
    return phrases.find_collocations(_texts(spark, tables_dir, "lang"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors closest in direction to every fiftieth one."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return similar.nearest_by_cosine(vectors.where(F.col("vec_id") % 50 == 0), vectors, 5)
