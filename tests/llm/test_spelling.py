"""Spelling variants against all pairs of small made-up vocabularies."""

import random
import re

import pytest

from adlens.llm.spelling import count_words, near_words, spelling_variants

SCHEMA = "word string, n long, extra string"


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[start + (len(a) == len(b)):] == b[start + 1:]


def _expected(counts, ratio):
    form, out = {}, set()
    near = {w: [v for v in counts if _one_edit(w, v)] for w in counts}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best is not None and counts[best] >= ratio * counts[w] else None
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n, len(near[w]), counts.get(form[w])))
    return out


def _run(spark, counts, ratio=10):
    rows = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], SCHEMA)
    got = spelling_variants(rows, ratio).collect()
    assert len(got) == len(counts)
    return {tuple(r) for r in got}


@pytest.mark.parametrize("letters", ["ab", "abé", "abcdefghijklmnopqrstuvwxyzàéèñß"])
def test_matches_all_pairs(spark, letters):
    rng = random.Random(len(letters))
    words = {"".join(rng.choices(letters, k=rng.randint(1, 7))) for _ in range(250)}
    words |= {w[:i] + rng.choice(letters) + w[i + rng.randint(0, 1):] for w in sorted(words) for i in [rng.randrange(len(w))]}
    counts = {w: rng.choice([2, 3, 20, 30, 400, 5000, 70000]) for w in sorted(words)}
    assert _run(spark, counts) == _expected(counts, 10)


def test_forms_are_followed_to_the_last_and_ties_go_to_the_first_word(spark):
    counts = {"aaaa": 2, "aaab": 20, "aabb": 200, "abbb": 2000, "bbbb": 20000, "abbc": 2000, "zz": 1}
    assert _run(spark, counts) == _expected(counts, 10)
    assert _run(spark, {}) == set()
    assert _run(spark, {"alone": 5}) == {("alone", None, "alone", 5, 0, None)}
    with pytest.raises(ValueError):
        spelling_variants(spark.createDataFrame([], SCHEMA), ratio=1)


def test_very_long_words_pair_once(spark):
    word = "ab" * 40_000
    counts = {word: 2, word + "c": 30, word[:500] + "x" + word[501:]: 40}
    pairs = near_words(spark.createDataFrame([(w, n, "") for w, n in counts.items()], SCHEMA)).collect()
    assert {frozenset((r["word"], r["near"])) for r in pairs} == {frozenset((word, w)) for w in counts if w != word}
    assert len(pairs) == 2


def test_counts_maximal_runs_of_whole_texts(spark):
    texts = ["Ärzte ÄRZTE ärzteÉ1ärzte", None, "", "x" * 300_000 + " y-ab×c÷d", "ab " * 50_000, "日本abc"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    for least in (1, 3):
        expected = {}
        for t in texts:
            for w in re.findall("[a-zÀ-ÿ]+", "".join(c.lower() if c < "\x80" else c for c in t or "")):
                if len(w) >= least:
                    expected[w] = expected.get(w, 0) + 1
        assert {tuple(r) for r in count_words(docs, least).collect()} == set(expected.items())
