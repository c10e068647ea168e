"""Exact duplicates against a comparison of whole texts."""

import hashlib
import random
import re

import pytest

from adlens.llm.exact_dedup import CHUNK, Fingerprinter, exact_duplicates

SCHEMA = "doc_id long, text string, hash string, keep_id int"  # two columns named like the operator's own


def _expected(rows):
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    return {(i, min(ids), len(ids), i == min(ids), hashlib.sha256(t.encode()).hexdigest())
            for t, ids in groups.items() for i in ids}


def _rows():
    # made-up texts: white space variants, NULL and empty texts, long texts that differ in one place
    rng = random.Random(5)
    long = "".join(rng.choice("abc é\n") for _ in range(3 * CHUNK))
    texts = [None, "", " ", "\t\n ", "a b", "a \n\x0b b", "a b", "A b", " a b", "a b ", long, long,
             long[:-1] + "x", "y" + long[1:], long + " ", *["copy of  a text"] * 40, *(f"t{i}" for i in range(30))]
    return [(i, t, None, 7) for i, t in enumerate(texts)]


@pytest.mark.parametrize("primes", [None, (3, 2)])
def test_matches_whole_texts(spark, primes):
    # with tiny primes many unequal texts of one length share a fingerprint
    rows = _rows()
    more = {"primes": primes} if primes else {}
    got = exact_duplicates(spark.createDataFrame(rows, SCHEMA), **more)
    assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(rows) and set(found) == _expected(rows)


def test_fingerprints_compose():
    prints, data = Fingerprinter(), random.Random(1).randbytes(200_000)
    for cut in (0, 1, 17, 65_536, 199_999, 200_000):
        assert prints.join(prints.text(data[:cut]), prints.text(data[cut:])) == prints.text(data)


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
