"""What saved places carried when they were saved, and whether that drew saves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haunts.functions.columns import utc_wall_clock
from haunts.operators.dedup import latest_per_key
from haunts.operators.intervals import counts_before, points_in_periods
from haunts.operators.joins import skew_safe_join
from haunts.session import Workspace
from haunts.sources.tables import scan_sources


def distinct_saves(user_contents: DataFrame, users: DataFrame, contents: DataFrame) -> DataFrame:
    """Distinct (user_id, content_id, created_at) of known users and contents."""
    saves = user_contents.select("user_id", "content_id", "created_at").distinct()
    # One account owns a large share of the saves; its rows are salted.
    saves = skew_safe_join(saves, users.select(F.col("id").alias("user_id")).distinct(), "user_id")
    return saves.join(contents.select(F.col("id").alias("content_id")), "content_id", "left_semi")


def saved_places(saves: DataFrame, content_places: DataFrame, places: DataFrame, of: DataFrame) -> DataFrame:
    """Every place that a save's content mentions, if it is known and among ``of`` (column place_id)."""
    wanted = of.select("place_id").distinct().join(places.select(F.col("id").alias("place_id")), "place_id", "left_semi")
    links = content_places.select("content_id", "place_id").distinct()
    # A few landmark places hold a large share of the links.
    return saves.join(skew_safe_join(links, wanted, "place_id"), "content_id").select(
        "user_id", "content_id", "place_id", "created_at")


def latest_properties(place_properties: DataFrame, property_mapping: DataFrame) -> DataFrame:
    """The latest row of each place's property, with the property's category; unknown properties are left out."""
    latest = latest_per_key(place_properties.select("place_id", "property_id", "is_active", "start_at", "end_at", "updated_at"),
                            ["place_id", "property_id"]).drop("updated_at")
    return latest.join(property_mapping.select(F.col("id").alias("property_id"), "category_type"), "property_id")


def properties_at_save(users: DataFrame, contents: DataFrame, places: DataFrame, property_mapping: DataFrame,
                       user_contents: DataFrame, content_places: DataFrame, place_properties: DataFrame) -> DataFrame:
    """The properties that each saved place carried at the moment of the save.

    The latest row of a place's property decides: it must be active and its
    period hold the time of the save, ends included; a missing end is open.
    Returns user_id, content_id, place_id, property_id and saved_at (UTC wall
    clock). Places that carried nothing have no row.
    """
    carried = latest_properties(place_properties, property_mapping).where("is_active").drop("is_active", "category_type")
    # Written once, as the join below looks for hot keys and for the span of time first.
    saved = Workspace(users.sparkSession, "properties_at_save").write(
        saved_places(distinct_saves(user_contents, users, contents), content_places, places, carried), "saved")
    return points_in_periods(saved, carried, "place_id", "created_at", "start_at", "end_at").select(
        "user_id", "content_id", "place_id", "property_id", utc_wall_clock("created_at").alias("saved_at"))


def property_effect(users: DataFrame, contents: DataFrame, places: DataFrame, property_mapping: DataFrame,
                    user_contents: DataFrame, content_places: DataFrame, place_properties: DataFrame) -> DataFrame:
    """Saves of a place while it carried a property, against the equally long time before.

    One row per property of a known place whose latest row has a start before
    its end. ``all_before`` and ``all_during`` count all saves in the same
    times, and ``lift`` is how much more the place gained than saves in general;
    it is NULL where one of the divisors is 0.
    """
    work = Workspace(users.sparkSession, "property_effect")
    periods = (latest_properties(place_properties, property_mapping).where("start_at < end_at")
               .join(places.select(F.col("id").alias("place_id")), "place_id", "left_semi"))
    start, end = F.unix_micros("start_at"), F.unix_micros("end_at")
    periods = work.write(periods.select("place_id", "property_id", "category_type", (2 * start - end).alias("before"),
                                        start.alias("start"), (end + 1).alias("after")), "periods")
    saves = work.write(distinct_saves(user_contents, users, contents), "saves")
    of_place = saved_places(saves, content_places, places, periods).select("place_id", F.unix_micros("created_at").alias("at"))
    of_all = saves.select(F.lit("").alias("place_id"), F.unix_micros("created_at").alias("at"))
    marks = periods.select("place_id", F.explode(F.array("before", "start", "after")).alias("at"))
    counts = work.write(counts_before(of_place.unionByName(of_all), marks.unionByName(marks.withColumn("place_id", F.lit(""))),
                                      ["place_id"], "at", work), "counts")

    def counted(rows: DataFrame, edge: str, who: str) -> DataFrame:
        """Add how many saves lie before the ``edge`` of each period, of the place itself or of all."""
        here = counts.where("place_id <> ''") if who == "place" else counts.where("place_id = ''").drop("place_id")
        here = here.withColumnsRenamed({"at": edge, "n": f"{who}_{edge}"})
        return rows.join(here, ["place_id", edge] if who == "place" else [edge])

    for who in ("place", "all"):
        for edge in ("before", "start", "after"):
            periods = counted(periods, edge, who)
    found = periods.select("place_id", "property_id", "category_type",
                           (F.col("place_start") - F.col("place_before")).alias("saves_before"),
                           (F.col("place_after") - F.col("place_start")).alias("saves_during"),
                           (F.col("all_start") - F.col("all_before")).alias("all_before"),
                           (F.col("all_after") - F.col("all_start")).alias("all_during"))
    share = lambda a, b: F.try_divide(F.col(a).cast("double"), F.col(b).cast("double"))
    return found.withColumn("lift", F.try_divide(share("saves_during", "saves_before"), share("all_during", "all_before")))


# Jobs over a folder of source tables.

def properties_at_save_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return properties_at_save(**scan_sources(spark, source_dir))


def property_effect_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return property_effect(**scan_sources(spark, source_dir))


# Reference SQL (DuckDB) over the source tables.

_SAVES = """
WITH saves AS (SELECT DISTINCT user_id, content_id, created_at FROM user_contents
  WHERE user_id IN (SELECT id FROM users) AND content_id IN (SELECT id FROM contents)),
saved AS (SELECT DISTINCT s.*, place_id FROM saves s JOIN content_places USING (content_id)
  WHERE place_id IN (SELECT id FROM places)),
latest AS (SELECT * FROM place_properties
  QUALIFY row_number() OVER (PARTITION BY place_id, property_id ORDER BY updated_at DESC) = 1)"""

PROPERTIES_AT_SAVE_SQL = _SAVES + """
SELECT user_id, content_id, place_id, property_id, timezone('UTC', s.created_at) AS saved_at
FROM saved s JOIN latest l USING (place_id)
WHERE l.is_active AND property_id IN (SELECT id FROM property_mapping)
  AND (start_at IS NULL OR start_at <= s.created_at) AND (end_at IS NULL OR end_at >= s.created_at)
  AND (start_at IS NULL OR end_at IS NULL OR start_at <= end_at)"""

PROPERTY_EFFECT_SQL = _SAVES + """,
periods AS (SELECT place_id, property_id, m.category_type, epoch_us(start_at) AS s, epoch_us(end_at) AS e
  FROM latest l JOIN property_mapping m ON m.id = property_id
  WHERE start_at < end_at AND place_id IN (SELECT id FROM places)),
own AS (SELECT place_id, property_id, count(*) FILTER (epoch_us(created_at) < s) AS saves_before,
    count(*) FILTER (epoch_us(created_at) >= s) AS saves_during
  FROM periods JOIN saved USING (place_id) WHERE epoch_us(created_at) BETWEEN 2 * s - e AND e GROUP BY ALL),
whole AS (SELECT s, e, count(*) FILTER (epoch_us(created_at) < s) AS all_before,
    count(*) FILTER (epoch_us(created_at) >= s) AS all_during
  FROM (SELECT DISTINCT s, e FROM periods) JOIN saves ON epoch_us(created_at) BETWEEN 2 * s - e AND e GROUP BY ALL)
SELECT place_id, property_id, category_type, coalesce(saves_before, 0) AS saves_before,
  coalesce(saves_during, 0) AS saves_during, coalesce(all_before, 0) AS all_before, coalesce(all_during, 0) AS all_during,
  (saves_during / nullif(saves_before, 0)) / nullif(all_during / nullif(all_before, 0), 0) AS lift
FROM periods LEFT JOIN own USING (place_id, property_id) LEFT JOIN whole USING (s, e)"""
