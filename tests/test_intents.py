"""Suggested intents.  All chat lines are made up for the tests."""

from __future__ import annotations

from parley.functions.text import message_key
from parley.operators import intents
from parley.plans import sink_jobs

EXCHANGE = "customer string, intent string"


def test_message_key_folds_case_and_trims_unicode_space(spark):
    texts = ["Straße", "STRASSE", "  ΟΔΟΣ \n", "οδος", "ı I", "İ", " a  b ", "ẞ", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = [r.k for r in df.select("i", message_key(df.t).alias("k")).orderBy("i").collect()]
    assert found == [None if t is None else t.strip().casefold() for t in texts]


def test_messages_count_misses_and_take_the_commonest_match(spark):
    rows = [
        ("Where is it", "order"), (" where IS it\n", "order"), ("where is it", "Default Fallback Intent"), ("where is it", "a.first"),
        ("tie", "b"), ("tie", "a"), ("lost", "x - Fallback"), ("Fallback?", "Fallback Help"), (" ", "a"), (None, "a"), ("no answer", None),
    ]
    found = {tuple(r) for r in intents.customer_messages(spark.createDataFrame(rows, EXCHANGE)).collect()}
    # A name that begins with the marker is no fallback.
    assert found == {("where is it", 4, 1, "order"), ("tie", 2, 0, "a"), ("lost", 1, 1, None), ("fallback?", 1, 0, "Fallback Help")}


def test_few_intents(spark):
    of = lambda rows: [tuple(r)[2:] for r in intents.suggest_intents(intents.customer_messages(spark.createDataFrame(rows, EXCHANGE))).collect()]
    assert of([]) == []
    assert of([("a", "x Fallback")]) == [(None, False, None, 0.0)]
    assert {r[2] for r in of([(f"m{i}", "only") for i in range(30)] + [("a", "x Fallback")])} == {"only"}


def test_most_held_out_messages_get_the_right_intent(spark, data_dir):
    found = sink_jobs.suggest_intents(spark, f"{data_dir}/sf0.1").persist()
    checked, right = intents.held_out_accuracy(found)
    assert checked >= 100 and right >= 0.9 * checked
    assert found.where("suggested_intent is null or score not between 0 and 1").isEmpty()
    missed = [r.suggested_intent for r in found.where("matched_intent is null").collect()]
    assert missed and all(missed)


def test_many_tasks_share_the_learning(spark, data_dir, monkeypatch):
    read = []
    suggest = intents.suggest_intents
    monkeypatch.setattr(intents, "suggest_intents", lambda messages: (read.append(len(messages.inputFiles())), suggest(messages))[1])
    sink_jobs.suggest_intents(spark, f"{data_dir}/sf0.001")
    assert read[0] > 1


def test_log_table_keeps_quarantined_lines_of_other_folders(spark, scratch):
    days = ["2026/03/02", "2026/03/03"]
    for day in days:
        row = (f"dialogflow_agent/{day}/10.json", 1, "made-up broken line")
        spark.createDataFrame([row], "source_file string, line_no long, value string").write.parquet(f"{scratch}/{day[-2:]}/log_lines.parquet")
        for _ in range(2):  # a rerun replaces its own lines only
            sink_jobs.normalized_log_table(spark, f"{scratch}/{day[-2:]}", f"{scratch}/table", f"{scratch}/quarantine")
    kept = spark.read.parquet(f"{scratch}/quarantine/lines")
    assert sorted(r.source_file[17:27] for r in kept.collect()) == days
