"""Lattice scores against plain sums over all segmentations, and exact counts."""

import math
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from adlens.llm.lattice_lm import Lattice, _last_class_outside, _size_class, lattice_scores
from adlens.llm.piece_codec import read_vocabulary
from adlens.tables import read_table
from tests.conftest import tables_dir


def _all_ways(lattice, word):
    if not word:
        return 1.0
    return sum(math.exp(w) * _all_ways(lattice, word[len(p):]) for p, w in lattice.arcs.items() if word.startswith(p))


def _ways(lattice, word):
    if not word:
        yield 1.0, ()
    for piece, weight in lattice.arcs.items():
        if word.startswith(piece):
            yield from ((math.exp(weight) * p, (piece, *rest)) for p, rest in _ways(lattice, word[len(piece):]))


def test_forward_sum_and_expected_pieces():
    lattice = Lattice({"▁": 3, "▁a": 2, "a": 5, "b": 2, "ab": 4, "ba": 1, "aba": 2})
    words = sorted(["▁ab", "▁aba", "▁abab", "▁b", "▁bababa"])
    for word, found in zip(words, lattice.log_likelihoods(words)):
        assert found == pytest.approx(math.log(_all_ways(lattice, word)))
    expected = Counter()
    for word in words:
        for p, pieces in _ways(lattice, word):
            for piece in pieces:
                expected[piece] += p / _all_ways(lattice, word)
    assert lattice.expected_pieces(words) == pytest.approx(expected)


def test_probabilities_of_all_words_add_up_to_one():
    lattice = Lattice({"▁": 3, "▁a": 4, "a": 1, "b": 1, "ab": 1})
    words = sorted("▁" + "".join(w) for n in range(13) for w in product("ab", repeat=n))
    assert 0.99 < sum(map(math.exp, lattice.log_likelihoods(words))) < 1


def _words(text):
    return (text or "").encode().lower().split()


@pytest.mark.parametrize("hot_words", [1, 5000])
def test_counts_and_base_score(spark, hot_words):
    docs = read_table(spark, tables_dir("odd"), "documents").withColumn("word", F.lit(1))
    got = {r["doc_id"]: r for r in lattice_scores(docs, read_vocabulary(), F.col("doc_id") % 5 != 2, hot_words=hot_words).collect()}
    rows = docs.select("doc_id", "text").collect()
    assert len(got) == len(rows)
    seen = Counter(w for i, t in rows if i % 5 != 2 for w in [*_words(t), None])
    total = sum(seen.values())
    for i, t in rows:
        tokens = [*_words(t), None]
        base = sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in tokens)
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (
            len(tokens), sum(seen[w] > 0 for w in tokens), total)
        assert got[i]["base_score"] == pytest.approx(base, rel=1e-9)
        assert math.isfinite(got[i]["score"]) and got[i]["score"] < 0


def test_prefers_texts_like_the_learned_ones(spark):
    docs = spark.createDataFrame([(i, "the red house stands by the river", "en") for i in range(20)]
                                 + [(20, "the river stands", "en"), (21, "qzx vvk jjq", "en"), (22, None, None), (23, " ", "")],
                                 "doc_id long, text string, lang string")
    got = {r["doc_id"]: r["score"] for r in lattice_scores(docs, read_vocabulary(), F.col("doc_id") < 20).collect()}
    assert got[22] == got[23] > got[20] > got[21]
    assert lattice_scores(docs.limit(0), read_vocabulary(), F.lit(True)).collect() == []
    assert lattice_scores(docs, read_vocabulary(), F.lit(False)).count() == 24


def test_rows_with_shared_or_missing_ids_are_scored_one_by_one(spark):
    rows = [(1, "the red house"), (1, "a boat"), (None, "the river"), (None, "the river " * 30_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = lattice_scores(docs, read_vocabulary(), F.lit(True), class_col=None).collect()
    assert sorted((r["doc_id"] or 0, r["n_tokens"]) for r in got) == [(0, 3), (0, 60_001), (1, 3), (1, 4)]


def test_hot_words_stay_within_their_number(spark):
    words = spark.createDataFrame([(n,) for n in [1] * 50 + [2] * 20 + [900, 1000, 5000]], "n long")
    for most, taken in ((0, 0), (1, 1), (3, 3), (22, 3), (23, 23), (73, 73)):
        assert words.where(_size_class("n") > _last_class_outside(words, most)).count() == taken
