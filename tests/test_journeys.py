"""Sessions, funnels and multi-touch credit against plain scans of made-up device histories."""

import datetime as dt
import random

import numpy as np
import pytest

from adlens.functions.times import epoch_seconds, from_epoch_seconds
from adlens.operators.journeys import conversion_funnel, device_sessions, multi_touch_credit
from tests.fixtures import log_rows

START = dt.datetime(2026, 3, 28, 22, 0)


def _history(seed, devices, n, spread_hours):
    """Rows of few devices, one of which has most of them."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        at = START + dt.timedelta(seconds=rng.randrange(spread_hours * 360) * 10)
        rows.append({"sessionid": f"s{rng.randrange(50)}", "uuid": rng.choice(["hot"] * 5 + devices), "appid": rng.choice("ab"),
                     "requestdate": at.strftime("%Y-%m-%d %H:%M:%S"), "requestmode": rng.choice([1, 2, 3]), "processnode": rng.choice([0, 1, 3]),
                     "iseffective": rng.choice([1, 1, 1, 0]), "adplatformproviderid": rng.choice([1, 2, 3, None])})
    return rows + rows[:20]


def _time(row):
    return dt.datetime.fromisoformat(row["requestdate"])


def test_seconds_do_not_depend_on_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        times = [dt.datetime(2026, 3, 29, 2, 30, 5), dt.datetime(1969, 12, 31, 23, 59, 59), dt.datetime(2026, 10, 25, 2, 0)]
        df = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
        got = df.select(epoch_seconds(df.t), from_epoch_seconds(epoch_seconds(df.t))).collect()
        assert [tuple(r) for r in got] == [((t - dt.datetime(1970, 1, 1)) // dt.timedelta(seconds=1), t) for t in times]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_sessions_equal_a_sorted_scan(spark):
    rows = _history(1, ["a", "b", "", None], 400, 60)
    expected, by_device = [], {}
    for r in rows:
        if r["uuid"]:
            by_device.setdefault(r["uuid"], []).append(r)
    for uuid, own in by_device.items():
        own.sort(key=_time)
        for before, r in zip([None, *own], own):
            if before is None or _time(r) - _time(before) > dt.timedelta(minutes=30):
                expected.append([uuid, _time(r), None, 0, 0, 0])
            last = expected[-1]
            last[2] = _time(r)
            last[3] += 1
            last[4] += r["iseffective"] == 1 and r["requestmode"] == 2
            last[5] += r["iseffective"] == 1 and r["requestmode"] == 3
    assert sorted(tuple(r) for r in device_sessions(log_rows(spark, rows)).collect()) == sorted(map(tuple, expected))
    assert device_sessions(log_rows(spark, [])).collect() == []


def test_gap_of_exactly_half_an_hour_belongs_to_the_session(spark):
    rows = [{"uuid": "a", "requestdate": f"2026-01-01 {t}"} for t in ("23:30:00", "23:59:59", "22:59:59")]
    rows += [{"uuid": "a", "requestdate": "2026-01-02 00:29:59"}, {"uuid": "a", "requestdate": "2026-01-02 01:00:00"}]
    got = sorted((r["session_start"].strftime("%d %H:%M:%S"), r["rows"]) for r in device_sessions(log_rows(spark, rows)).collect())
    assert got == [("01 22:59:59", 1), ("01 23:30:00", 3), ("02 01:00:00", 1)]


def test_funnel_equals_a_look_at_every_combination(spark):
    rows = _history(2, ["a", "b", "c", "", None], 250, 100)
    day, counts = dt.timedelta(hours=24), {}

    def later(first, mode, start, end):
        return [r for r in rows if r["uuid"] == first["uuid"] and r["appid"] == first["appid"] and r["iseffective"] == 1
                and r["requestmode"] == mode and start <= _time(r) <= end]

    for r in rows:
        if r["uuid"] and r["requestmode"] == 1 and r["processnode"] >= 1:
            end = _time(r) + day
            shown = later(r, 2, _time(r), end)
            clicked = any(later(r, 3, _time(i), end) for i in shown)
            old = counts.get(r["appid"], (0, 0, 0))
            counts[r["appid"]] = (old[0] + 1, old[1] + bool(shown), old[2] + clicked)
    assert {r[0]: tuple(r)[1:] for r in conversion_funnel(log_rows(spark, rows)).collect()} == counts


def _credit(rows):
    """Removal effects by solving the chain once for each missing platform."""
    steps, touches = {}, {}
    for uuid in {r["uuid"] for r in rows if r["uuid"]}:
        own = [r for r in rows if r["uuid"] == uuid and r["iseffective"] == 1
               and (r["requestmode"] == 3 or (r["requestmode"] == 2 and r["adplatformproviderid"] is not None))]
        own.sort(key=lambda r: (_time(r), r["requestmode"], r["sessionid"], r["adplatformproviderid"] or 0))
        path = []
        for r in [*own, None]:
            if r and r["requestmode"] == 2:
                path.append(r["adplatformproviderid"])
                touches[path[-1]] = touches.get(path[-1], 0) + 1
                continue
            if path:
                for step in zip(["start", *path], [*path, "click" if r else "lost"]):
                    steps[step] = steps.get(step, 0) + 1
            path = []
    names = ["start", *sorted(touches)]

    def chance(missing):
        a, b = np.eye(len(names)), np.zeros(len(names))
        for (i, j), n in steps.items():
            share = n / sum(m for (k, _), m in steps.items() if k == i)
            if j == "click":
                b[names.index(i)] += share
            elif j != "lost" and j != missing:
                a[names.index(i), names.index(j)] -= share
        return np.linalg.solve(a, b)[0]

    effect = {p: chance(None) - chance(p) for p in touches}
    clicks = sum(n for (_, j), n in steps.items() if j == "click")
    return {p: (n, clicks * effect[p] / (sum(effect.values()) or 1)) for p, n in touches.items()}, clicks


def test_credit_equals_solving_the_chain_without_each_platform(spark):
    rows = _history(3, [f"d{i}" for i in range(30)] + ["", None], 600, 40)
    expected, clicks = _credit(rows)
    got = {r[0]: (r[1], r[2]) for r in multi_touch_credit(log_rows(spark, rows)).collect()}
    assert got.keys() == expected.keys()
    for platform, (touches, credit) in expected.items():
        assert got[platform] == (touches, pytest.approx(credit))
    assert sum(c for _, c in got.values()) == pytest.approx(clicks)


def test_no_clicks_give_no_credit(spark):
    shown = {"uuid": "a", "requestmode": 2, "iseffective": 1, "adplatformproviderid": 4, "requestdate": "2026-01-01 00:00:00"}
    assert [tuple(r) for r in multi_touch_credit(log_rows(spark, [shown, shown])).collect()] == [(4, 2, 0.0)]
    assert multi_touch_credit(log_rows(spark, [])).collect() == []
