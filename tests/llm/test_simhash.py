"""SimHash fingerprints and links against plain loops over all pairs."""

import random

import pytest
import xxhash

from adlens.llm.simhash import near_duplicates, near_links, simhash
from tests.test_components import _union_find


def _plain(text, k=3):
    words = text.encode().lower().split()
    grams = [b" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _signed(x):
    return x - (1 << 64) if x >> 63 else x


def test_fingerprint_of_odd_texts(spark):
    rng = random.Random(3)
    texts = ["", " \n", "One", "one TWO", "É é É", "a b c d", "x y z", " ".join(rng.choice("abcdefg") for _ in range(2000))]
    for t in texts:
        assert simhash(t.encode(), 3) == _signed(_plain(t))
    one = spark.createDataFrame([("x y z",)], "t string").selectExpr("xxhash64(t)").first()[0]
    assert simhash(b"x y z", 3) == one


@pytest.mark.parametrize("block", [1 << 16, 16])
def test_links_join_all_close_pairs(spark, block):
    # made-up fingerprints: dense clusters, chains at exactly 3 bits, and far values
    rng = random.Random(block)
    values = {0}
    for _ in range(12):
        centre = rng.getrandbits(64)
        for _ in range(60):
            values.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(6))))
    for _ in range(20):
        x = rng.getrandbits(64)
        for _ in range(5):
            values.add(x)
            x ^= sum(1 << b for b in rng.sample(range(64), 3 + rng.randrange(2)))
    values = [_signed(v) for v in values]
    close = [(u, v) for u in values for v in values if u < v and ((u ^ v) & (1 << 64) - 1).bit_count() <= 3]
    links = [tuple(r) for r in near_links(spark.createDataFrame([(v,) for v in values], "simhash long"), 3, block).collect()]
    assert all(((u ^ v) & (1 << 64) - 1).bit_count() <= 3 for u, v in links)
    assert _union_find(links) == _union_find(close)


def test_groups_of_documents(spark):
    rng = random.Random(9)
    base = [" ".join(rng.choice(["red", "blue", "tall", "old", "car", "tree"]) + str(rng.randrange(50)) for _ in range(400))
            for _ in range(6)]
    rows = [(i, base[i % 6] + (" end" if i % 4 else ""), 1) for i in range(40)] + [(90, None, 1), (91, "", 1), (92, " ", 1)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, simhash int")).collect()
    prints = {i: _plain(t or "") for i, t, _ in rows}
    pairs = [(i, j) for i in prints for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3]
    names = {i: i for i in prints} | dict(_union_find(pairs))
    assert {tuple(r) for r in got} == {(i, f"{p:016x}", names[i]) for i, p in prints.items()}
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
