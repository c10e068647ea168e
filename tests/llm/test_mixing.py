"""Source mixing: every document once, every source within one block of its target."""

import random
from collections import Counter

import numpy as np
import pytest

from adlens.llm import mixing
from adlens.llm.mixing import BLOCK_ROWS, earliest_deadline_first, mix_sources, mixing_plan


@pytest.mark.parametrize("seed", range(20))
def test_less_than_one_block_from_target(seed):
    rng = random.Random(seed)
    blocks = {f"s{i}": int(rng.random() ** 3 * 300) + 1 for i in range(rng.randrange(1, 25))}
    frame = earliest_deadline_first(blocks)
    assert Counter(frame) == blocks
    placed = Counter()
    for slot, s in enumerate(frame, 1):
        placed[s] += 1
        assert all(abs(placed[x] - n * slot / len(frame)) < 1 for x, n in blocks.items())


@pytest.mark.parametrize("sources", [12, 150])
def test_targets_that_fit_no_frame_hold_over_millions_of_blocks(sources):
    rng = random.Random(sources)
    weights = {f"s{i:03}": rng.random() ** 2 + 0.003 for i in range(sources)}
    counts = {s: int(w * (1 + i / 10) * 2e9 / sources) for i, (s, w) in enumerate(weights.items())}
    plan = mixing_plan(counts, weights)
    assert sum(len(part.frame) for part in plan) < 1.2 * 2**18
    assert sum(len(part.frame) * part.times for part in plan) > 5_000_000
    assert {s: max(part.documents.get(s, (0, 0))[1] for part in plan) for s in counts} == counts
    first = plan[0]  # before any source runs out
    target = np.array(list(weights.values())) / sum(weights.values())
    column = {s: i for i, s in enumerate(weights)}
    whole = np.array([first.documents[s][1] for s in weights])
    in_frame = np.zeros((len(first.frame) + 1, sources))
    in_frame[np.arange(1, len(first.frame) + 1), [column[s] for s in first.frame]] = 1
    blocks = in_frame.cumsum(axis=0)
    for frame in {0, 1, first.times // 3, first.times - 1}:
        start, end = -(-whole * frame // first.times), -(-whole * (frame + 1) // first.times)
        placed = start + np.ceil(blocks * (end - start) / blocks[-1])
        off = placed - target * placed.sum(axis=1, keepdims=True)
        assert np.abs(off).max() < BLOCK_ROWS + 2  # one block, and rounding to documents


def test_documents_are_placed_once(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice(["a"] * 6 + ["b", "c", None, ""]), "x") for i in range(3000)] + [(5, "a", "x"), (None, "b", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, slot string")
    weights = {"a": 1, "b": 2, None: 1}
    got = mix_sources(docs, weights, block_rows=11).collect()
    assert Counter((r[0], r[1]) for r in got) == Counter((r[0], r[1]) for r in rows)
    assert len({(r[2], r[3]) for r in got}) == len(rows)
    assert len({r[2]: None for r in got}) == max(r[2] for r in got) + 1
    # until one of them runs out, the listed sources keep their shares; the others come last
    early = Counter(r[1] for r in got if r[2] < 40)
    assert abs(early["a"] - 110) < 23 and abs(early["b"] - 220) < 23 and early["c"] == early[""] == 0
    assert {r[1] for r in got if r[2] >= 300 * 0.97} <= {"c", ""}
    assert mix_sources(docs).count() == len(rows)
    assert mix_sources(docs.limit(0)).collect() == []


def test_blocks_do_not_grow_with_the_corpus(spark, monkeypatch):
    monkeypatch.setattr(mixing, "PLAN_SLOTS", 240)  # frames of 80 slots
    docs = spark.range(100_000).selectExpr("id as doc_id", "case when id % 10 < 7 then 'a' when id % 10 < 9 then 'b' else 'c' end as source")
    got = sorted((r["slot"], r["place"], r["source"]) for r in mix_sources(docs, {"a": 2, "b": 1, "c": 1}).collect())
    assert len({r[:2] for r in got}) == 100_000 and {r[0] for r in got} == set(range(6250))
    placed = Counter()
    for n, (_, _, source) in enumerate(got[:40_000], 1):  # c runs out after these
        placed[source] += 1
        assert abs(placed["a"] - n / 2) <= 17 and abs(placed["b"] - n / 4) <= 17
    later = Counter(r[2] for r in got[40_000:64_000])  # then two to one
    assert later["c"] == 0 and abs(later["b"] - 8_000) <= 17


def test_long_plan_is_short_and_whole(monkeypatch):
    monkeypatch.setattr(mixing, "PLAN_SLOTS", 8000)
    counts = {"a": 80_000_000, "b": 14_400_000, "c": 1_120_001, "d": 3}
    plan = mixing_plan(counts, {s: n ** 0.5 for s, n in counts.items()})
    assert sum(len(part.frame) for part in plan) < 8100
    done = dict.fromkeys(counts, 0)
    for part in plan:
        for s, (first, end) in part.documents.items():
            assert first == done[s]
            assert end - first <= part.frame.count(s) * part.times * BLOCK_ROWS
            done[s] = end
    assert done == counts
