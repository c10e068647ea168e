"""Quality and toxicity: held-out accuracy, odd texts, and the parts that can be stated exactly."""

import pytest
from pyspark.sql import functions as F

from adlens.llm.quality import quality_scores, tree_rules
from adlens.llm.toxicity import clause_matches, toxicity_scores, word_reader
from adlens.tables import read_table
from tests.conftest import tables_dir


@pytest.mark.parametrize("scores, label, least", [(quality_scores, "quality", 0.95), (toxicity_scores, "toxic", 0.9)])
def test_held_out_accuracy_and_odd_texts(spark, scores, label, least):
    folder = tables_dir("sf0.01")
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, " \n"), (-4, "word " * 20_000)], "doc_id long, text string")
    docs = docs.select("doc_id", "text").unionByName(odd).withColumn("label", F.lit("x"))
    held_out = F.col("doc_id") % 4 == 0
    got = scores(docs, labels, ~held_out).collect()
    assert len(got) == docs.count() and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in got)
    known = {r["doc_id"]: r[label] for r in labels.where(held_out).collect()}
    right = [r["predicted"] == known[r["doc_id"]] for r in got if r["doc_id"] in known]
    assert sum(right) >= least * len(right)
    assert scores(docs.limit(0), labels, ~held_out).collect() == []


def test_equal_texts_get_the_share_of_their_labels(spark):
    docs = spark.createDataFrame([(i, "the same text") for i in range(20)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 15)) for i in range(20)], "doc_id long, quality int")
    got = quality_scores(docs, labels, F.lit(True)).collect()
    assert len(got) == 20 and all(abs(r["score"] - 0.75) < 1e-6 for r in got)


def test_clauses_decide_what_an_insult_means():
    # made-up sentences
    read = word_reader({})
    kinds = {t: set(clause_matches(t, read)[0]) for t in (
        "you are an idiot", "what an idiot", "he is not an idiot", "she said what an idiot", "i will hurt you", "a red house")}
    assert list(kinds.values()) == [{"insult_aimed"}, {"insult"}, {"denied"}, {"quoted"}, {"threat", "threat_aimed"}, set()]


def test_denied_and_quoted_insults_in_four_languages():
    # made-up sentences around words that count as insults
    read = word_reader({"dummkopf": 2.0, "crétin": 2.0, "imbécil": 2.0})
    kinds = {"er ist kein dummkopf": "denied", "sie sagte er ist ein dummkopf": "quoted", "du bist ein dummkopf": "insult_aimed",
             "il n'est pas un crétin": "denied", "elle a dit quel crétin": "quoted", "tu es un crétin": "insult_aimed",
             "no es un imbécil": "denied", "ella dijo qué imbécil": "quoted", "usted es un imbécil": "insult_aimed",
             "he is not an idiot": "denied", "they said what an idiot": "quoted"}
    assert {t: list(clause_matches(t, read)[0]) for t in kinds} == {t: [k] for t, k in kinds.items()}


def test_rules_are_the_paths_of_a_tree():
    text = "Tree 0\n If (feature 0 <= 1.5)\n  Predict: 0.0\n Else (feature 0 > 1.5)\n  If (feature 1 <= 2.0)\n   Predict: 1.0"
    assert tree_rules(text, ("a", "b")) == [(("a", "<=", 1.5),), (("a", ">", 1.5),), (("a", ">", 1.5), ("b", "<=", 2.0))]
