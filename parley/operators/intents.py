"""Which existing intent a customer message means, learned from the messages that the bot matched.

Messages become hashed counts of their words and runs of three characters, with
all digits alike, so that order numbers don't hide what is asked and texts
without spaces are covered.  Spark's multinomial logistic regression learns
from one row per distinct message.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.functions.text import message_key
from parley.operators.predicates import is_fallback

#: Buckets of hashed features.  The model holds a weight for each bucket and intent.
FEATURES = 1 << 14
#: One in so many matched messages is held out from learning, to measure how many suggestions are right.
HELD_OUT = 10


def customer_messages(exchanges: DataFrame) -> DataFrame:
    """One row per distinct message: n_exchanges, n_missed and matched_intent.

    Case and outer white space don't matter, and empty messages are left out.
    ``matched_intent`` is what the bot matched most often, fallbacks aside
    (ties: the smallest name); null if it never matched any.
    """
    asked = exchanges.where("customer is not null and intent is not null")
    asked = asked.select(message_key(F.col("customer")).alias("message"), "intent").where("message != ''")
    counts = asked.groupBy("message", "intent").agg(F.count("*").alias("n"))
    missed = is_fallback(F.col("intent"))
    return counts.groupBy("message").agg(
        F.sum("n").alias("n_exchanges"),
        F.coalesce(F.sum(F.when(missed, F.col("n"))), F.lit(0)).alias("n_missed"),
        F.min(F.when(~missed, F.struct((-F.col("n")).alias("n"), "intent")))["intent"].alias("matched_intent"),
    )


def _with_features(messages: DataFrame) -> DataFrame:
    """Add ``features``, the hashed words and character triples of each message."""
    # A column of its own, or the text would be made anew for each of its triples.
    spaced = messages.withColumn("_text", F.concat(F.lit(" "), F.regexp_replace("message", r"\p{Nd}", "0"), F.lit(" ")))
    text = F.col("_text")
    words = F.filter(F.split(text, r"[^\p{L}\p{M}\p{N}]+"), lambda w: w != "")
    triples = F.transform(F.sequence(F.lit(1), F.length(text) - 2), lambda i: F.substring(text, i, F.lit(3)))
    terms = spaced.withColumn("_terms", F.concat(words, triples)).drop("_text")
    return HashingTF(inputCol="_terms", outputCol="features", numFeatures=FEATURES, binary=True).transform(terms).drop("_terms")


def suggest_intents(messages: DataFrame) -> DataFrame:
    """The likeliest intent of every message: message, n_missed, matched_intent, held_out, suggested_intent, score.

    ``messages`` is a stored table of ``customer_messages``, as it is read
    several times.  Only matched messages that are not held out teach the
    model, and only their intents are suggested; without any, suggestions are
    null.  ``score`` is the model's probability.
    """
    held_out = F.col("matched_intent").isNotNull() & (F.pmod(F.xxhash64("message"), F.lit(HELD_OUT)) == 0)
    rows = messages.select("message", "n_missed", "matched_intent", held_out.alias("held_out"))
    learned = rows.where("matched_intent is not null and not held_out")
    names = [r[0] for r in learned.select("matched_intent").distinct().orderBy("matched_intent").collect()]
    columns = ["message", "n_missed", "matched_intent", "held_out"]
    if len(names) < 2:  # nothing to choose from
        only = F.lit(names[0] if names else None).cast("string")
        return rows.select(*columns, only.alias("suggested_intent"), F.lit(1.0 if names else 0.0).alias("score"))
    known = F.array(*map(F.lit, names))
    learned = _with_features(learned).withColumn("label", (F.array_position(known, F.col("matched_intent")) - 1).cast("double"))
    model = LogisticRegression(regParam=1e-3, maxIter=30, standardization=False).fit(learned)
    scored = model.transform(_with_features(rows))
    return scored.select(
        *columns,
        F.element_at(known, F.col("prediction").cast("int") + 1).alias("suggested_intent"),
        F.array_max(vector_to_array("probability")).alias("score"),
    )


def held_out_accuracy(suggested: DataFrame) -> tuple[int, int]:
    """Held-out messages, and how many of them have the right suggestion."""
    right = F.count_if(F.col("suggested_intent") == F.col("matched_intent"))
    return tuple(suggested.where("held_out").agg(F.count("*"), right).first())
