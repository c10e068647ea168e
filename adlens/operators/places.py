"""Rows whose coordinates lie nearer to another city than to the one they name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.operators.joins import bounded_broadcast
from adlens.operators.quantiles import exact_quantiles
from adlens.session import stage_table

EARTH_KM = 6371.0
PLAIN_DECIMAL = r"\A-?[0-9]+(\.[0-9]+)?\z"
# Cells to an earth's radius: their edges are about 50 km long.
CELLS = 128


def distance_km(long_a: Column, lat_a: Column, long_b: Column, lat_b: Column) -> Column:
    """Great-circle distance by the haversine formula."""
    half = [F.sin(F.radians(b - a) / 2) for a, b in ((lat_a, lat_b), (long_a, long_b))]
    h = half[0] * half[0] + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half[1] * half[1]
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _on_unit_sphere(long: Column, lat: Column) -> list[Column]:
    flat = F.cos(F.radians(lat))
    return [flat * F.cos(F.radians(long)), flat * F.sin(F.radians(long)), F.sin(F.radians(lat))]


def _nearby_centres(cells: DataFrame, centres: DataFrame) -> DataFrame:
    """Per cell, all centres that can be the nearest one to some point in it.

    Points as near to one centre as to another lie on a plane through the earth's middle.  A centre
    is left out if the whole cell lies on the other side of the plane between it and the
    centre nearest to the cell's middle.
    """
    places = centres
    for axis, coordinate in zip("xyz", _on_unit_sphere(F.col("centre_long"), F.col("centre_lat")), strict=True):
        places = places.withColumn(f"at_{axis}", coordinate)
    places = bounded_broadcast(places)
    middle = {axis: (F.col(axis) + 0.5) / CELLS for axis in "xyz"}
    away = sum((F.pow(F.col(f"at_{axis}") - middle[axis], 2) for axis in "xyz"), F.lit(0.0))
    # Of equally near centres, all three coordinates come from the same one, as they are picked by the same comparisons.
    nearest = cells.crossJoin(places).groupBy(*"xyz").agg(*(F.min_by(f"at_{axis}", away).alias(f"nearest_{axis}") for axis in "xyz"))
    # How far the cell reaches beyond the plane: from its middle, and from there to its furthest corner.
    beyond = F.lit(0.0)
    for axis in "xyz":
        step = F.col(f"at_{axis}") - F.col(f"nearest_{axis}")
        beyond += step * middle[axis] + F.abs(step) / (2 * CELLS)
    # Slightly less than zero, against rounding.
    return (nearest.crossJoin(places).where(beyond >= -1e-9)
            .groupBy(*"xyz").agg(F.collect_list(F.struct("city", "centre_long", "centre_lat")).alias("centres")))


def misplaced_rows(log: DataFrame) -> DataFrame:
    """Every row with usable coordinates and a city, its distance to the city's centre, and the nearest centre.

    A centre is the median longitude and latitude of the city's rows.  The few centres that can be
    the nearest are found once for every cell that has rows, so a row looks only at those of
    its cell.  Cells are cut from space, not from the map, so poles and the date line need no care.
    """
    def degrees(name: str, most: int) -> Column:
        value = F.when(F.col(name).rlike(PLAIN_DECIMAL), F.col(name).cast("double"))
        return F.when(F.abs(value) <= most, value)

    points = log.select("sessionid", F.nullif(F.trim("cityname"), F.lit("")).alias("city"), degrees("long", 180).alias("long"),
                        degrees("lat", 90).alias("lat")).where("city IS NOT NULL AND long IS NOT NULL AND lat IS NOT NULL")
    centres = stage_table(
        exact_quantiles(points, ["city"], "long").select("city", F.col("p50").alias("centre_long"))
        .join(exact_quantiles(points, ["city"], "lat").select("city", F.col("p50").alias("centre_lat")), "city"), "centres")

    for axis, coordinate in zip("xyz", _on_unit_sphere(F.col("long"), F.col("lat")), strict=True):
        points = points.withColumn(axis, F.floor(coordinate * CELLS).cast("int"))
    cells = stage_table(_nearby_centres(stage_table(points.select(*"xyz").distinct(), "cells"), centres), "cells")
    city_km = distance_km(F.col("long"), F.col("lat"), F.col("centre_long"), F.col("centre_lat"))
    own = points.join(bounded_broadcast(centres), "city").withColumn("city_km", city_km)

    best = F.array_min(F.transform("centres", lambda c: F.struct(
        distance_km(F.col("long"), F.col("lat"), c["centre_long"], c["centre_lat"]).alias("km"),
        (c["city"] != F.col("city")).alias("other"), c["city"].alias("city"))))
    return own.join(cells, list("xyz")).withColumn("best", best).select(
        "sessionid", "city", "city_km", F.col("best.city").alias("nearest_city"), F.col("best.km").alias("nearest_km"),
        F.col("best.other").alias("misplaced"))
