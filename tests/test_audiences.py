"""Audience overlap, look-alikes, shared networks, places and corrected reports on made-up rows."""

import itertools
import math
import random

from pyspark.sql import functions as F
from adlens.operators.maintained import current_report, merge_portions, region_figures, write_figures
from adlens.operators.places import CELLS, _nearby_centres, distance_km, misplaced_rows
from tests.fixtures import log_rows
from tests.helpers import multiset


def test_nearest_city_over_the_date_line_and_the_pole(spark):
    places = [("west", "-179.9", "0"), ("east", "179.0", "0"), ("pole", "0", "89.9"), ("far", "90", "-45"), ("east", "179.0", "0.0")]
    stray = [("east", "-179.95", "0"), ("far", "180", "89.8"), (" far ", "90", "-45.0"), ("far", "1e2", "0"), ("", "0", "0"), ("far", "181", "0")]
    rows = [{"sessionid": str(i), "cityname": c, "long": x, "lat": y} for i, (c, x, y) in enumerate(places * 3 + stray)]
    got = {r["sessionid"]: (r["city"], r["nearest_city"], r["misplaced"]) for r in misplaced_rows(log_rows(spark, rows)).collect()}
    assert [got.get(str(15 + i)) for i in range(6)] == [("east", "west", True), ("far", "pole", True), ("far", "far", False), None, None, None]
    assert all(not got[str(i)][2] for i in range(15))


def test_few_centres_come_into_question_and_the_nearest_is_among_them(spark):
    rng = random.Random(3)
    centres = spark.createDataFrame([(f"c{i}", rng.uniform(80, 120), rng.uniform(20, 50)) for i in range(300)], "city string, centre_long double, centre_lat double")
    points = spark.createDataFrame([(i, rng.uniform(80, 120), rng.uniform(20, 50)) for i in range(200)], "id int, long double, lat double")
    for axis, text in {"x": "cos(radians(lat)) * cos(radians(long))", "y": "cos(radians(lat)) * sin(radians(long))", "z": "sin(radians(lat))"}.items():
        points = points.withColumn(axis, F.expr(f"int(floor({text} * {CELLS}))"))
    km = distance_km(F.col("long"), F.col("lat"), F.col("centre_long"), F.col("centre_lat"))
    nearest = {r["id"]: r["city"] for r in points.crossJoin(centres).groupBy("id").agg(F.min_by("city", km).alias("city")).collect()}
    near = {r["id"]: {c["city"] for c in r["centres"]} for r in points.join(_nearby_centres(points.select(*"xyz").distinct(), centres), list("xyz")).collect()}
    assert near.keys() == nearest.keys()
    assert all(nearest[i] in near[i] for i in near)
    assert max(map(len, near.values())) < 30


def test_far_from_all_cities_only_the_centres_on_the_near_side_come_into_question(spark):
    rng = random.Random(4)
    town = [(f"c{i}", rng.uniform(20, 20.8), rng.uniform(0, 0.8)) for i in range(100)]
    cell = spark.createDataFrame([(CELLS - 1, 0, 0)], "x int, y int, z int")
    near = _nearby_centres(cell, spark.createDataFrame(town, "city string, centre_long double, centre_lat double")).first()["centres"]
    degree = 180 / math.pi / CELLS
    for long, lat in [(rng.uniform(0, degree), rng.uniform(0, degree)) for _ in range(100)]:
        assert min(town, key=lambda c: (c[1] - long) ** 2 + (c[2] - lat) ** 2)[0] in {c["city"] for c in near}
    assert len(near) < 10


def test_of_equally_near_centres_the_own_city_goes_first_then_the_smallest_name(spark):
    places = [("b", "9", "0"), ("a", "11", "0"), ("far", "60", "0")]
    stray = [("b", "10", "0"), ("far", "10", "0"), ("far", "10", "0"), ("far", None, "0"), (None, "10", "0")]
    rows = [{"sessionid": str(i), "cityname": c, "long": x, "lat": y} for i, (c, x, y) in enumerate(places * 5 + stray)]
    got = {r["sessionid"]: (r["city"], r["nearest_city"], r["misplaced"]) for r in misplaced_rows(log_rows(spark, rows)).collect()}
    assert [got.get(str(15 + i)) for i in range(5)] == [("b", "b", False), ("far", "a", True), ("far", "a", True), None, None]


def test_corrections_in_any_order_equal_a_fresh_report(spark, tmp_path):
    rng = random.Random(7)
    odd = [float("nan"), float("inf")]
    rows = [{"provincename": rng.choice(["p", "q", "", None]), "cityname": rng.choice(["c", None]), "uuid": rng.choice(["a", "b", "c", "", None]),
             "iseffective": 1, "isbilling": 1, "iswin": rng.choice([0, 1, None]), "winprice": rng.choice([100.0, 7.0, None, *odd]),
             "adpayment": 3.0} for _ in range(60)]
    log, gone, late = log_rows(spark, rows[:40]), log_rows(spark, rows[5:30]), log_rows(spark, rows[40:])
    parts = {"log": region_figures(log), "gone": region_figures(gone, -1), "late": region_figures(late)}
    fresh = str(tmp_path / "fresh")
    write_figures(region_figures(log_rows(spark, rows[:5] + rows[30:])), fresh, "all")
    expected = multiset(current_report(spark, fresh).collect())
    for i, order in enumerate(itertools.permutations(parts)):
        path = str(tmp_path / str(i))
        for name in [*order, order[0]]:  # the first portion arrives again
            write_figures(parts[name], path, name)
        assert multiset(current_report(spark, path).collect()) == expected
    short = str(tmp_path / "short")
    write_figures(merge_portions(spark, path), short, "merged")
    assert multiset(current_report(spark, short).collect()) == expected
