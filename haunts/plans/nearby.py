"""Places within walking distance of each other.

Positions are points on a sphere in space, cut into cubes as wide as the
distance. Two places that are near enough lie in the same cube or in
neighbouring ones, at the poles and across the 180th meridian too, so an
equi-join on the cube finds all pairs without comparing far places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haunts.operators.dedup import latest_per_key
from haunts.operators.joins import skew_safe_join
from haunts.sources.tables import scan_table

EARTH_RADIUS = 6_371_000.0
WALKING_DISTANCE = 1000.0

_AXES = ("x", "y", "z")
_CUBE = ["cube_x", "cube_y", "cube_z"]
#: Neighbouring cubes in one direction only, so that each pair of cubes meets once; the first is the cube itself.
_STEPS = [(i, j, k) for i in (0, 1, -1) for j in (0, 1, -1) for k in (0, 1, -1) if (i, j, k) >= (0, 0, 0)]


def great_circle(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Metres between two positions in degrees, by the haversine formula."""
    half = lambda a, b: F.pow(F.sin(F.radians(a - b) / 2), 2)
    h = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _located(places: DataFrame, width: float) -> DataFrame:
    """(id, lat, lon), the point in space and its cube, for each place with a valid latest position."""
    latest = latest_per_key(places.select("id", "latitude", "longitude", "updated_at"), ["id"])
    valid = latest.where("id IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180").select(
        "id", F.col("latitude").cast("double").alias("lat"), F.col("longitude").cast("double").alias("lon"))
    lat, lon = F.radians("lat"), F.radians("lon")
    points = valid.withColumns({"x": EARTH_RADIUS * F.cos(lat) * F.cos(lon), "y": EARTH_RADIUS * F.cos(lat) * F.sin(lon),
                                "z": EARTH_RADIUS * F.sin(lat)})
    return points.withColumns({c: F.floor(F.col(a) / width) for c, a in zip(_CUBE, _AXES, strict=True)})


def nearby_places(places: DataFrame, metres: float = WALKING_DISTANCE) -> DataFrame:
    """Every pair of places at most ``metres`` apart: place_a_id < place_b_id and distance_m.

    A place lies where its latest version says; places without a valid
    position are left out. ``metres`` must be well below the earth's radius.
    """
    points = _located(places, metres)
    gaps = []  # how far the neighbouring cube is along each axis; most are too far away to hold a near place
    for steps in _STEPS:
        far = [F.lit(0.0) if s == 0 else (F.col(c) + 1) * metres - F.col(a) if s > 0 else F.col(a) - F.col(c) * metres
               for s, c, a in zip(steps, _CUBE, _AXES, strict=True)]
        gaps.append(F.struct(*[(F.col(c) + s).alias(c) for s, c in zip(steps, _CUBE, strict=True)],
                             F.lit(any(steps)).alias("other_cube"), sum((f * f for f in far), F.lit(0.0)).alias("gap")))
    reach = (points.withColumn("step", F.explode(F.array(*gaps))).where(F.col("step.gap") <= metres * metres)
             .select(F.col("id").alias("near_id"), F.col("lat").alias("near_lat"), F.col("lon").alias("near_lon"),
                     *[F.col(f"step.{c}").alias(c) for c in _CUBE], "step.other_cube"))
    # Places crowd in city centres, so the rows of full cubes are salted.
    pairs = skew_safe_join(points.select("id", "lat", "lon", *_CUBE), reach, _CUBE).where(
        F.col("other_cube") | (F.col("id") < F.col("near_id")))
    distance = great_circle(F.col("lat"), F.col("lon"), F.col("near_lat"), F.col("near_lon"))
    return pairs.select(F.least("id", "near_id").alias("place_a_id"), F.greatest("id", "near_id").alias("place_b_id"),
                        distance.alias("distance_m")).where(F.col("distance_m") <= metres)


def nearby_places_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of places within walking distance, from the places table alone."""
    return nearby_places(scan_table(spark, source_dir, "places"))


# Reference SQL (DuckDB): every pair of places is compared.
NEARBY_PLACES_SQL = """
WITH p AS (SELECT id, latitude::DOUBLE AS lat, longitude::DOUBLE AS lon
  FROM (FROM places QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1)
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
pairs AS (SELECT a.id AS place_a_id, b.id AS place_b_id, 2 * 6371000 * asin(least(1, sqrt(
    pow(sin(radians(a.lat - b.lat) / 2), 2)
    + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(a.lon - b.lon) / 2), 2)))) AS distance_m
  FROM p a JOIN p b ON a.id < b.id)
FROM pairs WHERE distance_m <= 1000"""
