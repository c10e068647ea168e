"""The secret scan on made-up findings; no string here is a real credential."""

import hashlib
import random

from pyspark.sql import functions as F

from adlens.llm.secret_scan import candidates, scan_secrets, train_filter

FORMS = [('token = "{}"', 1), ("api_key={}", 1), ("password: {}", 1), ("commit {}", 0), ("md5 {}", 0), ("uuid {}", 0)]


def _findings(seed, n):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        form, label = rng.choice(FORMS)
        secret = hashlib.sha256(f"{seed}{i}".encode()).hexdigest()[:rng.choice((32, 40))]
        around = [rng.choice(["this", "runs", "see", "now", "house"]) for _ in range(6)]
        out.append((" ".join([*around[:3], form.format(secret), *around[3:]]), rng.choice(["src/a.py", "b.txt", None]), secret, label))
    return out


def test_held_out_findings(spark):
    model = train_filter(spark.createDataFrame(_findings(1, 600), "text string, path string, secret string, is_secret int"))
    held = _findings(2, 300)
    docs = spark.createDataFrame([(i, t, p, 0.0) for i, (t, p, _, _) in enumerate(held)], "doc_id int, text string, path string, score double")
    got = {r["doc_id"]: r for r in scan_secrets(docs, model, path_col="path").collect()}
    assert len(got) == 300 and all(got[i]["secret"] == s for i, (_, _, s, _) in enumerate(held))
    assert sum(got[i]["is_secret"] == bool(y) for i, (*_, y) in enumerate(held)) >= 285
    # two findings side by side, odd texts, and none
    a, b = held[0][2], held[1][2]
    odd = spark.createDataFrame([(1, f"token = {a} {b}\n\n{a}"), (2, None), (3, ""), (4, "long" * 3000), (None, f"secret={a}")], "doc_id int, text string")
    found = [(r["doc_id"], r["word_no"], r["secret"]) for r in scan_secrets(odd, model).collect()]
    assert sorted(found, key=str) == sorted([(1, 3, a), (1, 4, b), (1, 5, a), (None, 1, a)], key=str)
    assert scan_secrets(odd.limit(0), model).collect() == []


def test_findings_of_one_kind_or_none(spark):
    schema = "text string, path string, secret string, is_secret int"
    docs = spark.createDataFrame([(1, f"token={'a1' * 20}")], "doc_id int, text string")
    only = [f for f in _findings(3, 40) if f[3]]
    for findings, score in ((only, 1.0), ([], 0.5)):
        got = scan_secrets(docs, train_filter(spark.createDataFrame(findings, schema))).collect()
        assert [r["score"] for r in got] == [score]


def test_every_candidate_of_a_word(spark):
    a, b = (hashlib.sha256(x).hexdigest()[:40] for x in (b"a", b"b"))  # made up for the test
    texts = [f"export AWS_SECRET_ACCESS_KEY={a}", f'{{"token":"{a}","commit":"{b}","again":"{a}"}}',
             f"see https://host.example.com/v1/data?token={a}", "no_digit_in_this_name=short"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {}
    for r in candidates(docs, "doc_id", "text", F.lit("")).collect():
        got.setdefault(r["doc_id"], []).append((r["word_no"], r["secret"], r["before"]))
    assert got == {
        0: [(2, a, "export AWS_SECRET_ACCESS_KEY=")],
        1: [(1, a, ' {"token":"'), (1, b, f' {a}","commit":"'), (1, a, f' {b}","again":"')],
        2: [(2, "host.example.com/v1/data", "see https://"), (2, a, "see host.example.com/v1/data?token=")]}
