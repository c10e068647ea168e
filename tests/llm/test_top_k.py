"""Top-k search against all products."""

import math
import random

from pyspark.sql import functions as F

from adlens.llm.top_k import exact_top_k

SCHEMA = "vec_id long, embedding array<float>, rank int"


def _expected(rows, k, scale=64):
    ok = [(i, [math.floor(scale * x) for x in v]) for i, v, _ in rows
          if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for q, x in ok:
        if q % 20 == 0:
            best = sorted((-sum(a * b for a, b in zip(x, y)), i) for i, y in ok if i != q)[:k]
            out |= {(q, r, i, -s) for r, (s, i) in enumerate(best, 1)}
    return out


def _run(spark, rows, k):
    got = exact_top_k(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, k).collect()
    assert len(got) == len(set(got))
    return {tuple(r) for r in got}


def test_matches_all_products(spark):
    # made-up vectors of very different lengths around a few directions, with copies and odd ones
    rng = random.Random(2)
    centres = [[rng.gauss(0, 1) for _ in range(32)] for _ in range(4)]
    rows = [(i, [math.exp(rng.gauss(0, 1)) * (c + rng.gauss(0, 0.1)) / 8 for c in centres[i % 4]], 0) for i in range(3000)]
    f32 = spark.createDataFrame(rows, SCHEMA).collect()
    rows = [(r[0], list(r[1]), 0) for r in f32] + [(3000 + i, list(f32[7][1]), 0) for i in range(60)]
    rows += [(4000, None, 0), (4020, [None] * 32, 0), (4040, [math.nan] * 32, 0), (4060, [math.inf] * 32, 0),
             (4080, [0.0] * 32, 0), (4100, [1.0, 2.0], 0), (4120, [], 0)]
    assert _run(spark, rows, 20) == _expected(rows, 20)


def test_few_rows(spark):
    rows = [(0, [1.0, 0.5], 0), (1, [1.0, 0.5], 0), (20, [-1.0, 0.25], 0)]
    assert _run(spark, rows, 20) == _expected(rows, 20)
    assert _run(spark, rows[:1], 20) == set() == _run(spark, [], 20)


def test_large_components_and_repeated_rows(spark):
    rows = [(i, [1e6 * (i % 7), 3.0 * i], 0) for i in range(50)]
    assert _run(spark, rows, 5) == _expected(rows, 5)
    small = [(i, [float(i % 5), 1.0], 0) for i in range(45)]
    assert _run(spark, small + small, 5) == _expected(small, 5)
    both = exact_top_k(spark.createDataFrame([*small, (20, [9.0, 9.0], 0)], SCHEMA), F.col("vec_id") % 20 == 0, 5)
    assert sorted(r["rank"] for r in both.where("query_id = 20").collect()) == [1, 1, 2, 2, 3, 3, 4, 4, 5, 5]
