"""Mix documents to target token weights for sources, languages and topics.

Iterative proportional fitting rakes the token weights of the (source,
language, topic) cells until every margin has its target share; each
document is then kept with the probability that its cell's weight calls for.
Only the cells, never the documents, take part in the fitting.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parley.llm.storage import Workspace

#: Words that place a text in a topic; the first topic with a word in the text wins.
TOPIC_WORDS: dict[str, tuple[str, ...]] = {
    "law": ("license", "licence", "copyright", "contract", "attorney"),
    "computing": ("password", "token =", "software", "source code", "import ", "http"),
    "contact": ("@", "phone", "+1 ("),
}
OTHER_TOPIC = "general"
#: Targets are the margins' own shares to this power: below 1 lifts small sources and languages.
SMOOTHING = 0.7
#: Share of all tokens to keep.
KEEP = 0.5
MAX_CYCLES = 12
TOLERANCE = 0.002


def topic(text: Column, words: Mapping[str, Sequence[str]] = TOPIC_WORDS) -> Column:
    """Topic of a text by the words it contains; a null text is general."""
    low, out = F.lower(text), F.lit(OTHER_TOPIC)
    for name in reversed(words):
        found = F.lit(False)
        for word in words[name]:
            found = found | F.contains(low, F.lit(word))
        out = F.when(found, F.lit(name)).otherwise(out)
    return out


def token_count(text: Column) -> Column:
    """Words between white space, as a cheap measure of tokens; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("double")


def _key(value: Column) -> Column:
    """A margin's value as a join key that is never null."""
    return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit("null"))


def _targets(cells: DataFrame, margin: str, wanted: Mapping[str | None, float] | None, smoothing: float) -> DataFrame:
    """Target share of every value of a margin, adding up to 1."""
    shares = cells.groupBy(margin).agg(F.sum("tokens").alias("have"))
    if wanted is None:
        share = F.when(F.col("have") > 0, F.pow("have", F.lit(smoothing))).otherwise(0.0)
    else:
        share = F.lit(0.0)
        for value, weight in wanted.items():
            share = F.when(F.col(margin) == ("null" if value is None else f"={value}"), float(weight)).otherwise(share)
    total = shares.agg(F.sum(share)).first()[0] or 1.0
    return shares.select(margin, (share / total).alias(f"{margin}_target"))


def rake(
    cells: DataFrame,
    margins: Sequence[str],
    work: Workspace,
    wanted: Mapping[str, Mapping[str | None, float]] | None = None,
    smoothing: float = SMOOTHING,
) -> DataFrame:
    """Add ``weight`` to cells (margins, tokens) so that each margin's weights have its target shares.

    A cycle scales the weights margin by margin; fitting ends when no margin
    value is off by more than the tolerance, or after a set number of cycles
    if the targets contradict each other.
    """
    for margin in margins:
        cells = cells.join(_targets(cells, margin, (wanted or {}).get(margin), smoothing), margin)
    total = cells.agg(F.sum("tokens")).first()[0] or 1.0
    cells = work.keep(cells.withColumn("weight", F.col("tokens") / total))
    for _ in range(MAX_CYCLES):
        cells = cells.withColumn("off", F.lit(0.0))
        for margin in margins:
            target, sums = F.col(f"{margin}_target"), cells.groupBy(margin).agg(F.sum("weight").alias("total"))
            cells = (
                cells.join(sums, margin)
                .withColumn("off", F.greatest("off", F.abs(F.col("total") - target)))
                .withColumn("weight", F.coalesce(F.col("weight") * F.try_divide(target, F.col("total")), F.lit(0.0)))
                .drop("total")
            )
        cells = work.keep(cells)
        if (cells.agg(F.max("off")).first()[0] or 0.0) <= TOLERANCE:
            break
    return cells.select(*margins, "tokens", "weight")


def _rate(cells: DataFrame, keep: float) -> float:
    """Factor on weight per token that keeps the wanted share of all tokens, with no probability over 1."""
    lift, rate = F.try_divide("weight", "tokens"), None
    for _ in range(20):
        full = F.lit(False) if rate is None else lift * rate >= 1
        all_tokens, kept, open_weight = cells.agg(
            F.sum("tokens"), F.sum(F.when(full, F.col("tokens"))), F.sum(F.when(~full, F.col("weight")))
        ).first()
        if not open_weight:
            break
        new = max(0.0, keep * all_tokens - (kept or 0.0)) / open_weight
        if rate is not None and abs(new - rate) <= 1e-9 * new:
            break
        rate = new
    return rate or 0.0


def mix(
    docs: DataFrame,
    wanted: Mapping[str, Mapping[str | None, float]] | None = None,
    keep: float = KEEP,
    smoothing: float = SMOOTHING,
    seed: int = 0,
) -> DataFrame:
    """Sample documents so that kept tokens approach the target shares of source, lang and topic.

    ``wanted`` gives target weights by margin and value, such as
    ``{"lang": {"en": 3, "de": 1}}``; values left out get none, and margins
    left out are smoothed versions of what is there.  Cells that would need
    more text than exists are kept whole.  Null sources and languages are
    values of their own.  Documents without text carry no tokens and are
    dropped.  The choice depends on id and seed alone, so repeated rows stay or
    go together.  All columns pass through, with ``keep_probability`` added (or
    replaced).
    """
    docs = docs.where(F.col("text").rlike(r"\S"))
    margins = {"_source": _key(F.col("source")), "_lang": _key(F.col("lang")), "_topic": _key(topic(F.col("text")))}
    cells = (
        docs.select(*(c.alias(n) for n, c in margins.items()), token_count(F.col("text")).alias("tokens"))
        .groupBy(*margins)
        .agg(F.sum("tokens").alias("tokens"))
        .where("tokens > 0")
    )
    work = Workspace(docs.sparkSession, "mixing")
    targets = {f"_{name}": values for name, values in (wanted or {}).items()}
    cells = rake(work.keep(cells), list(margins), work, targets, smoothing)
    chance = F.least(F.lit(1.0), F.coalesce(F.try_divide("weight", "tokens") * _rate(cells, keep), F.lit(0.0)))
    chances = work.keep(cells.select(*margins, chance.alias("_chance")))
    draw = F.pmod(F.xxhash64("row.doc_id", F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)
    kept = [c for c in docs.columns if c.lower() != "keep_probability"]
    rows = docs.select(F.struct(*kept).alias("row"), *(c.alias(n) for n, c in margins.items()))
    sampled = rows.join(chances, list(margins)).where(draw < F.col("_chance"))
    return sampled.select("row.*", F.col("_chance").alias("keep_probability"))
