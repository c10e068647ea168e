"""Approximate reports against exact brute-force answers."""

import math
from collections import Counter

import pytest

from adlens import tables
from adlens.operators.heavy_hitters import heavy_hitters
from adlens.plans import insights
from tests.conftest import tables_dir

FOLDERS = ["sf0.01", "odd"]


# sf0.1 holds an app whose device ids share sketch registers under the
# sketch's own fixed-seed hash; the salted input must still meet the bound.
@pytest.mark.parametrize("folder", FOLDERS + ["sf0.1"])
@pytest.mark.parametrize("approx,exact", [
    (insights.approx_distinct_devices_per_app, insights.distinct_devices_per_app),
    (insights.approx_distinct_devices_per_region, insights.distinct_devices_per_region),
])
def test_approx_distinct_within_tolerance(spark, folder, approx, exact):
    path = tables_dir(folder)
    a = approx(spark, path)
    e = exact(spark, path)
    keys = [c for c in a.columns if c != "devices"]
    est = {tuple(r[k] for k in keys): r.devices for r in a.collect()}
    true = {tuple(r[k] for k in keys): r.devices for r in e.collect()}
    assert est.keys() == true.keys()
    for k, v in true.items():
        assert abs(est[k] - v) <= max(2, 0.05 * v), k


@pytest.mark.parametrize("folder", FOLDERS + ["sf0.1"])
def test_approx_quantiles_rank_error(spark, folder):
    path = tables_dir(folder)
    from adlens.operators.quantiles import winning_prices
    prices = {}
    for r in winning_prices(tables.ad_log(spark, path)).select("provincename", "winprice").collect():
        prices.setdefault(r.provincename, []).append(r.winprice)
    got = insights.approx_winprice_quantiles(spark, path).collect()
    assert {r.provincename for r in got} == set(prices)
    for r in got:
        values = sorted(prices[r.provincename])
        n = len(values)
        assert r.n == n
        for (num, den), v in (((1, 2), r.p50), ((9, 10), r.p90), ((99, 100), r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (r.provincename, num / den, v)
            # Distance from the exact discrete quantile rank ceil(q * n); for
            # n < 100 a window of 0.01 * n around q * n holds no whole rank.
            target = -(-num * n // den)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n


@pytest.mark.parametrize("folder", FOLDERS + ["sf0.1"])
def test_heavy_hitters_against_exact_counts(spark, folder):
    path = tables_dir(folder)
    log = tables.ad_log(spark, path)
    ids = [r.appid for r in log.select("appid").collect()]
    n = len(ids)
    exact = Counter(i for i in ids if i is not None)
    got = {r.appid: r.est_rows for r in insights.approx_heavy_hitter_apps(spark, path).collect()}
    for app, c in exact.items():
        if c > 0.011 * n:
            assert app in got
        if c < 0.009 * n:
            assert app not in got
    for app, est in got.items():
        assert abs(est - exact[app]) <= 0.001 * n


def test_heavy_hitters_bounded_counters_on_skewed_input(spark):
    # one key holds a third of the rows, many keys appear once
    rows = [("hot",)] * 3000 + [(f"k{i}",) for i in range(5000)] + [("warm",)] * 150 + [(None,)] * 50
    df = spark.createDataFrame(rows, "appid string").repartition(7)
    n = len(rows)
    got = {r.appid: r.est_rows for r in heavy_hitters(df, "appid", 0.01, counters=50).collect()}
    assert set(got) == {"hot", "warm"}
    assert abs(got["hot"] - 3000) <= n / 51 * 1.0 + 1
    assert math.isclose(got["warm"], 150, abs_tol=n / 51 + 1)


def test_exact_quantiles_across_many_slices(spark):
    from adlens.operators.quantiles import exact_quantiles
    # one group holds most rows and spans several range slices
    rows = [("big", float(v % 997)) for v in range(20000)] + [("small", 5.0), ("small", 1.0)]
    rows += [(None, 3.0)]
    df = spark.createDataFrame(rows, "g string, winprice double")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        got = {r.g: (r.n, r.p50, r.p90, r.p99) for r in exact_quantiles(df, ["g"]).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    expected = {}
    for g in ("big", "small", None):
        vals = sorted(v for k, v in rows if k == g)
        n = len(vals)
        expected[g] = (n, vals[-(-n // 2) - 1], vals[-(-9 * n // 10) - 1], vals[-(-99 * n // 100) - 1])
    assert got == expected


def test_heavy_hitters_at_a_small_share(spark):
    # made-up keys: ten hold 0.2% of the rows each, all others appear once
    rows = [(f"h{i % 10}",) for i in range(600)] + [(f"k{i}",) for i in range(29_400)]
    df = spark.createDataFrame(rows, "appid string").repartition(3)
    assert {r.appid for r in heavy_hitters(df, "appid", 0.001).collect()} == {f"h{i}" for i in range(10)}
