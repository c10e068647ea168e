"""Row digests and digest-based de-duplication against plain distinct."""

import math

from pyspark.sql import functions as F

from adlens.operators.dedup import distinct_rows, distinct_rows_projected, row_digest, session_duplicates


def test_digest_equality_matches_sql_equality(spark):
    rows = [("a", None, 0.0), ("a", "", 0.0), ("a", None, -0.0), ("a,b", "c", 1.0),
            ("a", "b,c", 1.0), ("x", "y", math.nan), ("x", "y", float("nan"))]
    df = spark.createDataFrame(rows, "k string, v string, d double")
    digests = df.select(row_digest(df).alias("h")).distinct().count()
    assert digests == df.distinct().count() == 5


def test_only_rows_with_a_copy_are_moved(spark):
    # made-up rows: every tenth one comes again at the end, and one comes very often
    ids = spark.range(0, 1_400, 1, 7)
    log = ids.selectExpr("CASE WHEN id < 1000 THEN id WHEN id < 1100 THEN 10 * (id - 1000) ELSE -1 END AS k", "'text' AS v")
    got = distinct_rows(log).select("k", F.spark_partition_id().alias("part")).collect()
    assert sorted(r.k for r in got) == list(range(-1, 1_000))
    assert all(r.part == r.k // 200 for r in got if r.k % 10 and r.k > 0)


def test_distinct_rows_equal_sql_distinct(spark):
    rows = [("a", None, 0.0, 1), ("a", None, -0.0, 1), ("a", "", 0.0, 1), (None, "a", 0.0, 1), (None, None, None, None), (None, None, None, None),
            ("n", "x", math.nan, 2), ("n", "x", float("nan"), 2), ("n", "x ", math.nan, 2), ("z", "alone", -0.0, 3)]
    df = spark.createDataFrame(rows, "k string, v string, d double, `n.n` int")
    want = sorted(map(str, df.distinct().collect()))
    assert len(want) == 7
    assert sorted(map(str, distinct_rows(df).collect())) == want
    assert distinct_rows(df.limit(0)).collect() == []
    spark.conf.set("spark.adlens.maxBroadcastRows", "1")
    try:
        assert sorted(map(str, distinct_rows(df).collect())) == want
    finally:
        spark.conf.unset("spark.adlens.maxBroadcastRows")


def test_projected_distinct_equals_distinct(spark):
    rows = [("s1", "P", 1.0), ("s1", "P", 1.0), ("s2", "P", 1.0), ("s3", None, None),
            ("s3", None, None)]
    df = spark.createDataFrame(rows, "sessionid string, provincename string, winprice double")
    got = sorted(map(tuple, distinct_rows_projected(df, ["provincename", "winprice"]).collect()),
                 key=repr)
    want = sorted(map(tuple, df.distinct().select("provincename", "winprice").collect()), key=repr)
    assert got == want


def test_session_duplicates_with_a_hot_session(spark):
    # a made-up session id repeated on a third of the rows, half of them different
    hot = [("hot", str(i % 2)) for i in range(300)]
    rest = [(f"s{i}", "x") for i in range(600)] + [("s1", "x"), ("s2", "y")]
    df = spark.createDataFrame(hot + rest, "sessionid string, v string").repartition(5)
    got = {r.sessionid: (r.rows, r.distinct_rows, r.conflicting)
           for r in session_duplicates(df).collect()}
    assert got == {"hot": (300, 2, True), "s1": (2, 1, False), "s2": (2, 2, True)}
    assert session_duplicates(df.where(F.col("sessionid") != "hot")).count() == 2
