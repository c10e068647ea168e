"""Hard negatives against all products of small made-up vectors."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from adlens.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, score int"


def _expected(rows, scale=256):
    ok = [(i, [math.floor(scale * x) for x in v], label) for i, v, label, _ in rows
          if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for n, (anchor, q, own) in enumerate(ok):
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(q, v)), i, label) for m, (i, v, label) in enumerate(ok) if m != n)
        for p, positive, _ in [s for s in scored if s[2] == own][:5]:
            fit = [s for s in scored if s[2] != own and 30 * -p <= 100 * -s[0] <= 90 * -p][:10]
            out += [(anchor, positive, r, i, -p, -s) for r, (s, i, _) in enumerate(fit, 1)]
    return sorted(out)


def _run(spark, rows):
    got = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    return sorted(tuple(r) for r in got.collect())


def _vectors(spark, n, width, seed):
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(5)]
    rows = [(i, [c / 4 + rng.gauss(0, 0.2) for c in centres[i % 5]], rng.choice([i % 5, 7]), 0) for i in range(n)]
    return [(r[0], list(r[1]), r[2], r[3]) for r in spark.createDataFrame(rows, SCHEMA).collect()]


def test_search_over_several_trees_matches_all_products(monkeypatch):
    for name, value in (("LEAF", 8), ("FANOUT", 3), ("HELD", 50)):
        monkeypatch.setattr(hn, name, value)
    rng = np.random.default_rng(3)
    vectors, labels = rng.integers(-9, 10, (700, 5)).astype(float), rng.integers(0, 3, 700)
    keys, ids = np.arange(700), np.arange(700) // 2
    of = np.repeat(np.arange(20), 2)
    low = rng.integers(-50, 50, 40)
    search = hn.WindowSearch(vectors[:20], keys[:20], labels[:20], of, low, low + 60, 4, False)
    for start in range(0, 700, 90):
        part = slice(start, start + 90)
        search.add(vectors[part], keys[part], ids[part], labels[part])
    expected = []
    for w, a in enumerate(of):
        fit = sorted((-int(vectors[a] @ vectors[v]), ids[v], v) for v in range(700)
                     if labels[v] != labels[a] and low[w] <= vectors[a] @ vectors[v] <= low[w] + 60)[:4]
        expected += [(w, i, v, -s) for s, i, v in fit]
    assert list(zip(*(x.tolist() for x in search.result()))) == expected


def test_matches_all_products_over_several_shards_and_blocks(spark, monkeypatch):
    for name, value in (("ANCHOR_BLOCK", 40), ("SHARDS", 3)):
        monkeypatch.setattr(hn, name, value)
    rows = _vectors(spark, 900, 12, 1)
    expected = _expected(rows)
    assert len(expected) > 1000
    assert _run(spark, rows) == expected


def test_odd_vectors_ties_and_repeated_ids(spark):
    rows = _vectors(spark, 150, 6, 2)
    rows += [(i, rows[3][1], 7, 0) for i in range(200, 240)] + [(10, rows[10][1], 0, 0), (10, rows[11][1], 7, 0)]
    rows += [(300, None, 1, 0), (310, [None] * 6, 1, 0), (320, [math.nan] * 6, 1, 0), (330, [1.0] * 6, None, 0), (None, [1.0] * 6, 1, 0),
             (340, [math.inf] * 6, 1, 0), (350, [0.0] * 6, 1, 0), (360, [1.0, 2.0], 1, 0), (370, [], 1, 0)]
    assert _run(spark, rows) == _expected(rows)
    assert _run(spark, []) == [] == _run(spark, rows[:1])


def test_large_components_stay_exact(spark):
    rows = [(i, [3e6 + i, 1e6 * (i % 3)], i % 2, 0) for i in range(60)]
    assert _run(spark, rows) == _expected(rows)
