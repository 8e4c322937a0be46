"""The history of users, content and places, and of the markets as they stood in past months."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haunts.functions.columns import month_index
from haunts.operators.dedup import latest_per_key
from haunts.operators.joins import skew_safe_join
from haunts.plans.star import STAR_SQL, Star, content_rows, fact_hot_keys, load_star, place_rows, user_rows
from haunts.session import Workspace
from haunts.sources.sinks import latest_version, publish, read_version
from haunts.sources.tables import scan_table

#: Dimension with a history -> source table, its rows, and the source id.
HISTORIES = {"users": ("users", user_rows, "source_user_id"), "content": ("contents", content_rows, "source_content_id"),
             "places": ("places", place_rows, "source_place_id")}
_KEPT = ["version", "valid_from", "valid_to", "is_version"]


def versioned(rows: DataFrame, key: str) -> DataFrame:
    """Number the stored states of each ``key`` and give each the period in which it was in force.

    A state that equals the one before it is no new version; it stays in the
    table with ``is_version`` false, since a late state may come between them
    and make it one.
    """
    values = F.struct(*[c for c in rows.columns if c not in (key, "updated_at")])
    by_time = Window.partitionBy(key).orderBy("updated_at")
    rows = rows.withColumn("is_version", ~values.eqNullSafe(F.lag(values).over(by_time)))
    later = by_time.rowsBetween(1, Window.unboundedFollowing)
    return rows.select(
        "*", F.count_if("is_version").over(by_time).cast("int").alias("version"), F.col("updated_at").alias("valid_from"),
        F.min(F.when(F.col("is_version"), F.col("updated_at"))).over(later).alias("valid_to"))


def merge_history(stored: DataFrame | None, rows: DataFrame, key: str) -> DataFrame:
    """``stored`` history with further states, early or late; only ids with a state not seen before are worked out again."""
    if stored is None:
        return versioned(rows, key)
    new = rows.join(stored.select(key, "updated_at"), [key, "updated_at"], "left_anti")
    changed = new.select(key).distinct()
    again = stored.drop(*_KEPT).join(changed, key, "left_semi").unionByName(new)
    return stored.join(changed, key, "left_anti").unionByName(versioned(again, key))


def record_history(spark: SparkSession, root: str, sources: Mapping[str, DataFrame], first: bool = False) -> str:
    """Add the states in ``sources`` to the histories under ``root`` and publish them together.

    ``first`` starts new histories. Repeating a run changes nothing.
    """
    stored = {} if first else read_version(spark, latest_version(spark, root))
    tables = {f"{name}_history": merge_history(stored.get(f"{name}_history"), rows(sources[source], every_version=True), key)
              for name, (source, rows, key) in HISTORIES.items()}
    return publish(spark, root, tables, expected=tuple(tables))


def dimension_history(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every version in published histories: its dimension, id, number and period; the newest has no end."""
    parts = [tables[f"{name}_history"].where("is_version").select(
        F.lit(name).alias("table_name"), F.col(key).alias("source_id"), "version", "valid_from", "valid_to",
        F.col("valid_to").isNull().alias("is_current")) for name, (_, _, key) in HISTORIES.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _month_text(index: F.Column) -> F.Column:
    year = F.floor((index - 1) / 12)
    return F.format_string("%04d-%02d", year, index - year * 12)


def market_history(star: Star, places: DataFrame) -> DataFrame:
    """Users, places and mean rating per country at the end of every month, with places as recorded by then.

    A user or place adds 1 where it comes into a country's market and takes 1
    away where it leaves, as when a place's country is corrected. Markets are
    the running sums, so no month goes through the saves again.
    """
    work = Workspace(star.users.sparkSession, "market_history")
    facts = star.interactions.where("created_at IS NOT NULL")
    saved = work.write(facts.where("place_id IS NOT NULL").groupBy("user_id", "place_id").agg(
        month_index(F.min("created_at")).alias("since")), "saved")
    span = facts.agg(F.struct(month_index(F.min("created_at")).alias("lo"), month_index(F.max("created_at")).alias("hi"))
                     .alias("s")).scalar()

    states = place_rows(places, every_version=True).select(
        "source_place_id", "country_code", "rating", "updated_at", month_index("updated_at").alias("begin"))
    states = latest_per_key(states, ["source_place_id", "begin"])  # the last one counts at the end of its month
    following = F.lead("begin").over(Window.partitionBy("source_place_id").orderBy("begin"))
    states = (states.withColumn("end", F.coalesce(following, span["hi"] + 1)).where("country_code IS NOT NULL")
              .join(star.places.select(F.col("id").alias("place_id"), "source_place_id"), "source_place_id")
              .select("place_id", F.col("country_code").alias("country"), "rating", "begin", "end"))
    states = work.write(states, "states")

    begin = F.greatest("begin", "since")
    there = skew_safe_join(saved, states, "place_id", hot=fact_hot_keys(star, "place_id")).select(
        "user_id", "country", begin.alias("begin"), "end").where("begin < end").distinct()
    # Of overlapping stays in a country, each counts from where the earlier ones end.
    before = F.max("end").over(Window.partitionBy("user_id", "country").orderBy("begin", "end").rowsBetween(
        Window.unboundedPreceding, -1))
    stays = there.withColumn("begin", F.greatest("begin", F.coalesce(before, "begin"))).where("begin < end").select(
        "country", "begin", "end", F.lit(1).alias("users"), F.lit(0).alias("places"), F.lit(0).cast("decimal(2,1)").alias("rating"),
        F.lit(0).alias("rated"))
    since = saved.groupBy("place_id").agg(F.min("since").alias("since"))
    held = states.join(since, "place_id").withColumn("begin", begin).where("begin < end").select(
        "country", "begin", "end", F.lit(0).alias("users"), F.lit(1).alias("places"),
        F.coalesce("rating", F.lit(0)).cast("decimal(2,1)").alias("rating"), F.col("rating").isNotNull().cast("int").alias("rated"))
    counts = ["users", "places", "rating", "rated"]
    moves = stays.unionByName(held).groupBy("country", "begin", "end").agg(*[F.sum(c).alias(c) for c in counts])
    changes = moves.select("country", F.col("begin").alias("at"), *counts).unionByName(
        moves.select("country", F.col("end").alias("at"), *[(-F.col(c)).alias(c) for c in counts]))
    changes = changes.groupBy("country", "at").agg(*[F.sum(c).alias(c) for c in counts])
    # From here on there is at most one row per country and month.
    months = changes.groupBy("country").agg(F.min("at").alias("first")).select(
        "country", F.explode(F.sequence("first", span["hi"])).alias("at"))
    so_far = Window.partitionBy("country").orderBy("at")
    totals = months.join(changes, ["country", "at"], "left").select(
        "country", "at", *[F.sum(F.coalesce(c, F.lit(0))).over(so_far).alias(c) for c in counts])
    return totals.where("places > 0").select(
        _month_text(F.col("at")).alias("month"), "country", F.col("users").cast("long"), F.col("places").cast("long"),
        F.try_divide(F.col("rating").cast("double"), F.col("rated")).alias("mean_rating"))


def market_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return market_history(load_star(spark, source_dir), scan_table(spark, source_dir, "places"))


# Reference SQL (DuckDB) over the source tables: every month looks at all saves and place rows before its end.
MARKET_HISTORY_SQL = STAR_SQL + """,
ends AS (SELECT unnest(generate_series(date_trunc('month', min(created_at)), date_trunc('month', max(created_at)),
  INTERVAL 1 MONTH)) + INTERVAL 1 MONTH AS t FROM fact),
saved AS (SELECT source_user_id AS u, source_place_id AS p, min(created_at) AS since FROM fact
  WHERE source_place_id IS NOT NULL GROUP BY ALL),
known AS (SELECT t, id AS p, arg_max(coalesce(CASE WHEN length(country_code) <= 2 THEN country_code END, '?'), updated_at) AS c,
    arg_max({'r': TRY_CAST(rating AS DECIMAL(2, 1))}, updated_at).r AS r
  FROM ends JOIN places ON timezone('UTC', updated_at) < t GROUP BY ALL),
per_place AS (SELECT t, c, p, r, count(*) AS n FROM known JOIN saved USING (p) WHERE since < t AND c <> '?' GROUP BY ALL),
per_user AS (SELECT t, c, count(DISTINCT u) AS users FROM known JOIN saved USING (p) WHERE since < t AND c <> '?' GROUP BY ALL)
SELECT strftime(t - INTERVAL 1 MONTH, '%Y-%m') AS month, c AS country, users, count(*) AS places, avg(r::DOUBLE) AS mean_rating
FROM per_place JOIN per_user USING (t, c) GROUP BY ALL"""
