"""The orders in which many users save places."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haunts.operators.joins import skew_safe_join
from haunts.plans.star import STAR_SQL, Star, load_star
from haunts.session import Workspace

MIN_USERS = 5
MIN_PERCENT = 1


def place_sequences(star: Star, min_users: int = MIN_USERS, min_percent: float = MIN_PERCENT) -> DataFrame:
    """Every ordered list of two or more places that enough users saved one strictly after the other.

    A place counts when a user first saved it; other saves may lie between.
    Returns place_ids and support (the number of users), at least ``min_users``
    and ``min_percent`` of all users who saved a place. Sequences grow by one
    place at a time, and only those that enough users follow grow on.
    """
    work = Workspace(star.users.sparkSession, "place_sequences")
    visits = work.write(star.interactions.where("place_id IS NOT NULL AND created_at IS NOT NULL").groupBy("user_id", "place_id").agg(
        F.min("created_at").alias("at")), "visits")
    savers = visits.select("user_id").distinct().count()
    often = lambda n: (F.col(n) >= min_users) & (F.col(n) * 100 >= min_percent * savers)

    counts = visits.groupBy("place_id").agg(F.count(F.lit(1)).alias("support")).where(often("support"))
    names = star.places.select(F.col("id").alias("place_id"), "source_place_id")
    counts = work.write(counts.join(names, "place_id"), "places")
    # A place that too few users save is in no sequence, so even a user who saves everything keeps few visits.
    visits = work.write(skew_safe_join(visits, counts.select("place_id"), "place_id"), "frequent-visits")
    # How far each user has followed each sequence; ``sequence`` is its number among those of the same length.
    followed = visits.select("user_id", F.col("place_id").alias("sequence"), "at")
    known = counts.select(F.col("place_id").alias("sequence"), F.array("source_place_id").alias("place_ids"))
    found: list[DataFrame] = []
    while True:
        level = f"{len(found) + 2}"
        nexts = visits.withColumnsRenamed({"at": "next_at"})
        longer = skew_safe_join(followed, nexts, "user_id").where("next_at > at").select(
            "user_id", "sequence", "place_id", F.col("next_at").alias("at"))
        longer = work.write(longer, f"followed-{level}")
        supports = longer.groupBy("sequence", "place_id").agg(F.count(F.lit(1)).alias("support")).where(often("support"))
        supports = supports.join(known, "sequence").join(counts.select("place_id", "source_place_id"), "place_id")
        supports = work.write(supports.select(
            "sequence", "place_id", "support", F.concat("place_ids", F.array("source_place_id")).alias("place_ids"),
            F.monotonically_increasing_id().alias("number")), f"sequences-{level}")
        found.append(supports.select("place_ids", "support"))
        if supports.isEmpty():
            break
        followed = skew_safe_join(longer, supports.select("sequence", "place_id", "number"), ["sequence", "place_id"]).select(
            "user_id", F.col("number").alias("sequence"), "at")
        known = supports.select(F.col("number").alias("sequence"), "place_ids")
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out


def place_sequences_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return place_sequences(load_star(spark, source_dir))


# Reference SQL (DuckDB) over the source tables, growing sequences user by user.
PLACE_SEQUENCES_SQL = STAR_SQL.replace("WITH", "WITH RECURSIVE", 1) + """,
visits AS (SELECT source_user_id AS u, source_place_id AS p, min(created_at) AS t FROM fact
  WHERE source_place_id IS NOT NULL GROUP BY ALL),
least AS (SELECT greatest(5, count(DISTINCT u) / 100) AS n FROM visits),
kept AS (SELECT * FROM visits WHERE p IN (SELECT p FROM visits GROUP BY p HAVING count(*) >= (SELECT n FROM least))),
paths AS (SELECT u, [p] AS place_ids, t FROM kept
  UNION ALL
  SELECT k.u, list_append(x.place_ids, k.p), k.t FROM (SELECT *, count(*) OVER (PARTITION BY place_ids) AS support FROM paths) x
    JOIN kept k ON k.u = x.u AND k.t > x.t WHERE support >= (SELECT n FROM least))
SELECT place_ids, count(*) AS support FROM paths WHERE len(place_ids) > 1
GROUP BY 1 HAVING count(*) >= (SELECT n FROM least)"""
