"""Pseudonyms keep formats, links and everything else; all values are made up for the test."""

import datetime as dt
import ipaddress
import re

import pytest
from pyspark.sql import functions as F

from adlens.llm.pii import feistel, pseudonymise

PRIVATE = ["4111111111111111", "4111 1111 1111 1111", "378282246310005", "10.0.200.7", "2024-02-29", "31/12/1999", "01.02.2003",
           "+1 (017) 555-7713", "(212) 555-0147", "212-555-0147", "078-05-1120", "ann.lee+x@mail.example.com", "und.34@mail7.example.com"]
PLAIN = ["4111111111111112", "1.2.3", "256.1.1.1", "2024-02-30", "version 3.14", "12345", "a@b", "x" * 200, "", " \n", "é漢 @ . -", "99" * 12]


def _valid_card(digits):
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(digits[::-1])) % 10 == 0


def _run(spark, texts, key="k1"):
    rows = [(i, t, "keep") for i, t in enumerate(texts)]
    got = pseudonymise(spark.createDataFrame(rows, "doc_id int, text string, _found string"), key).collect()
    assert [r[0] for r in got] == list(range(len(texts)))
    return [(r[1], r[2]) for r in got]


def test_each_format_is_kept(spark):
    for old, (new, n) in zip(PRIVATE, _run(spark, PRIVATE), strict=True):
        assert n == 1 and new != old and (len(new) == len(old) or old == "10.0.200.7")
        if "@" in old:
            assert new.split("@")[1] == old.split("@")[1]
        else:
            assert re.sub(r"\d", "0", new) == re.sub(r"\d", "0", old) or old == "10.0.200.7"
    got = dict(zip(PRIVATE, (t for t, _ in _run(spark, PRIVATE))))
    assert _valid_card(got["378282246310005"]) and _valid_card(got["4111111111111111"])
    assert got["4111 1111 1111 1111"].replace(" ", "") == got["4111111111111111"]
    dt.date.fromisoformat(got["2024-02-29"])
    dt.datetime.strptime(got["31/12/1999"], "%d/%m/%Y")
    assert got["+1 (017) 555-7713"].startswith("+1 (")


def test_ipv4_stays_valid(spark):
    ips = [f"10.{i}.3.255" for i in range(60)]
    new = [t for t, _ in _run(spark, ips)]
    assert len({ipaddress.ip_address(x) for x in new}) == 60


def test_only_private_values_change(spark):
    assert _run(spark, PLAIN) == [(t, 0) for t in PLAIN]
    text = "|".join(f" {a} {b}" for a, b in zip(PLAIN, PRIVATE)) + "\n" + " ".join(PRIVATE)
    (new, n), (again, _), (other, _) = _run(spark, [text, text, text.upper()])
    assert n == len(PLAIN) + len(PRIVATE) and new == again and not any(p in new for p in PRIVATE)
    alone = dict(zip(PRIVATE, (t for t, _ in _run(spark, PRIVATE))))
    assert new.split("\n")[-1] == " ".join(alone[p] for p in PRIVATE)
    assert _run(spark, [text], "k2")[0][0] != new


def test_null_empty_table_and_key(spark):
    assert _run(spark, [None, "x"]) == [(None, 0), ("x", 0)]
    docs = spark.createDataFrame([], "doc_id int, text string")
    assert pseudonymise(docs, "k").collect() == []
    with pytest.raises(ValueError):
        pseudonymise(docs, "")


def test_permutation(spark):
    pairs = spark.range(70).select(feistel(F.floor(F.col("id") / 10), F.col("id") % 10, F.lit(7), F.lit(10), "k", "t").alias("p"))
    assert {tuple(r.p) for r in pairs.collect()} == {(a, b) for a in range(7) for b in range(10)}


def test_month_first_dates(spark):
    days = [dt.date(1984, 1, 1) + dt.timedelta(i) for i in range(366)]
    old = [f"{d:%m/%d/%Y}" for d in days if d.day > 12] + [f"{d:%d/%m/%Y}" for d in days] + ["12.25.1984"]
    new = [t for t, n in _run(spark, old) if n == 1]
    assert len(set(new)) == len(old)
    for text in new[:-367]:
        assert dt.datetime.strptime(text, "%m/%d/%Y").day > 12
    assert dt.datetime.strptime(new[-1], "%m.%d.%Y").day > 12


def test_phone_groupings(spark):
    phones = ["+33 6 12 34 56 78", "+33 (0)6 12 34 56 78", "+34 612 34 56 78", "+41 79 123 45 67", "06 12 34 56 78", "06.12.34.56.78", "555 123 4567"]
    for old, (new, n) in zip(phones, _run(spark, [f"call {p}, now" for p in phones]), strict=True):
        assert n == 1 and old not in new and re.sub(r"\d", "0", new) == re.sub(r"\d", "0", f"call {old}, now")
        assert not old.startswith("+") or new[5:8] == old[:3]


def test_no_two_addresses_share_a_pseudonym(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    names = [a + b for a in letters for b in letters] + list(letters) + [f"{a}.{b}-x" for a in letters[:9] for b in letters[:9]]
    names += ["x" * 300 + str(i) for i in range(20)]
    new = [t for t, _ in _run(spark, [f"{n}@mail.example.com" for n in names])]
    assert len(set(new)) == len(names) and all(re.sub("[a-z0-9]", "a", t) == re.sub("[a-z0-9]", "a", f"{n}@mail.example.com")
                                               for n, t in zip(names, new, strict=True))
    assert len({t for t, _ in _run(spark, ["Ann.Lee@mail.example.com", "ann.lee@mail.example.com"])}) == 1


def test_a_number_keeps_its_pseudonym_in_other_spellings(spark):
    new = [re.sub(r"\D", "", t)[-10:] for t, _ in _run(spark, ["+12125550147", "+1 212 555 0147", "(212) 555-0147"])]
    assert len(set(new)) == 1
