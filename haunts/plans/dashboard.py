"""Dashboard metrics over the star: activity, segments, markets, growth, cohorts.

"Saves" are fact rows throughout: one save fans out to one row per place
and property of its content, and repeated source rows count again. Every
metric aggregates the fact first (partial aggregation runs before any
shuffle) and joins dimensions only to the aggregated rows it reports.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haunts.functions.columns import month_index, month_label, percent_half_even
from haunts.operators.joins import skew_safe_join
from haunts.plans.star import STAR_SQL, Star, fact_hot_keys, load_star

POWER_SAVES = 100
CASUAL_SAVES = 20
# Reference instant of the trailing-window segmentations (UTC).
AS_OF = dt.datetime(2026, 1, 1)


def _user_ids(star: Star) -> DataFrame:
    return star.users.select(F.col("id").alias("user_key"), F.col("source_user_id").alias("user_id"))


def _user_and_place_totals(star: Star) -> tuple[DataFrame, Column]:
    """Per-user save counts folded to (users, saves, first, last), and distinct known places as a scalar.

    Two plain aggregations instead of one with several DISTINCT columns,
    which Spark would run by copying every fact row once per column.
    """
    f = star.interactions
    per_user = f.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.min("created_at").alias("lo"),
                                        F.max("created_at").alias("hi"))
    totals = per_user.agg(F.count(F.lit(1)).alias("users"), F.coalesce(F.sum("n"), F.lit(0)).cast("long")
                          .alias("saves"), F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    places = f.where(F.col("place_id").isNotNull()).select("place_id").distinct().agg(F.count(F.lit(1))).scalar()
    return totals, places


def overview_kpis(star: Star) -> DataFrame:
    """Distinct users, saves, distinct known places and saves per user."""
    totals, places = _user_and_place_totals(star)
    return totals.select(
        F.col("users").alias("total_users"), F.col("saves").alias("total_saves"),
        places.alias("unique_places"),
        F.try_divide(F.col("saves").cast("double"), F.col("users").cast("double")).alias("avg_saves_per_user"))


def data_summary(star: Star) -> DataFrame:
    """Saves, users, places and the first and last UTC date with a save."""
    totals, places = _user_and_place_totals(star)
    return totals.select(F.col("saves").alias("total_saves"), "users", places.alias("places"),
                         F.to_date("lo").alias("first_date"), F.to_date("hi").alias("last_date"))


def daily_activity(star: Star) -> DataFrame:
    """Saves per UTC date; days without saves are absent."""
    f = star.interactions.where(F.col("created_at").isNotNull())
    return f.groupBy(F.to_date("created_at").alias("date")).agg(F.count(F.lit(1)).alias("saves"))


def monthly_activity(star: Star) -> DataFrame:
    """Saves per UTC calendar month as ``yyyy-MM``."""
    f = star.interactions.where(F.col("created_at").isNotNull())
    return f.groupBy(month_label("created_at").alias("month")).agg(F.count(F.lit(1)).alias("saves"))


def platform_distribution(star: Star) -> DataFrame:
    """Saves per non-NULL platform of the saved content."""
    per_content = star.interactions.groupBy("content_id").agg(F.count(F.lit(1)).alias("n"))
    content = star.content.select(F.col("id").alias("content_id"), "platform").where(F.col("platform").isNotNull())
    return (per_content.join(content, "content_id")
            .groupBy("platform").agg(F.sum("n").cast("long").alias("saves")))


def content_engagement(star: Star) -> DataFrame:
    """Fact rows per saved content item; unsaved content is absent."""
    per_content = star.interactions.groupBy("content_id").agg(F.count(F.lit(1)).alias("interaction_count"))
    content = star.content.select(F.col("id").alias("content_key"), "source_content_id")
    return (per_content.join(content, per_content.content_id == content.content_key)
            .select(F.col("source_content_id").alias("content_id"), "interaction_count"))


def segment_of(saves: Column, casual: int = CASUAL_SAVES, power: int = POWER_SAVES) -> Column:
    return (F.when(saves >= power, F.lit("Power User"))
            .when(saves >= casual, F.lit("Casual User"))
            .otherwise(F.lit("New User")))


def trailing_window(df: DataFrame, days: int, as_of: dt.datetime, column: str = "created_at") -> DataFrame:
    """Rows at or after ``as_of`` minus ``days`` (UTC wall clock); later rows are kept too.

    The bound is a literal, so it reaches the Parquet scan as a pushed filter.
    """
    cutoff = (as_of - dt.timedelta(days=days)).strftime("%Y-%m-%d %H:%M:%S.%f")
    return df.where(F.col(column) >= F.lit(cutoff).cast("timestamp_ntz"))


def user_segments(star: Star, days: int | None = None, as_of: dt.datetime = AS_OF,
                  casual: int = CASUAL_SAVES, power: int = POWER_SAVES) -> DataFrame:
    """Saves and segment per user with a save (in the trailing ``days`` before ``as_of`` if given).

    The window has no upper bound: saves after ``as_of`` count too.
    """
    f = star.interactions if days is None else trailing_window(star.interactions, days, as_of)
    per_user = f.groupBy(F.col("user_id").alias("user_key")).agg(F.count(F.lit(1)).alias("saves"))
    return (per_user.join(_user_ids(star), "user_key")
            .select("user_id", "saves", segment_of(F.col("saves"), casual, power).alias("segment")))


SEGMENT_RANGES = {"Power User": ("100+ saves", 1), "Casual User": ("20-99 saves", 2), "New User": ("0-19 saves", 3)}


def segment_summary(segments: DataFrame) -> DataFrame:
    """Users, percent of segmented users (half-even, 1 decimal), range label and order per segment."""
    counts = segments.groupBy("segment").agg(F.count(F.lit(1)).alias("users"))
    # At most three rows reach this window.
    total = F.sum("users").over(Window.partitionBy())
    label = F.create_map(*[x for k, (r, _) in SEGMENT_RANGES.items() for x in (F.lit(k), F.lit(r))])
    order = F.create_map(*[x for k, (_, o) in SEGMENT_RANGES.items() for x in (F.lit(k), F.lit(o))])
    return counts.select("segment", "users", percent_half_even(F.col("users"), total).alias("percent_of_users"),
                         label[F.col("segment")].alias("saves_range"),
                         order[F.col("segment")].cast("int").alias("segment_order"))


def _ranked(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """First ``k`` rows by ``order`` with a 1-based ``rank`` column.

    ``orderBy().limit()`` plans as a per-partition top-k and a final merge;
    the numbering window only sees those ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_users(star: Star, k: int = 10) -> DataFrame:
    """The ``k`` named users with most saves; ties by source id."""
    per_user = star.interactions.groupBy(F.col("user_id").alias("id")).agg(F.count(F.lit(1)).alias("saves"))
    named = (per_user.join(star.users.where(F.col("display_name").isNotNull())
                           .select("id", F.col("source_user_id").alias("user_id"),
                                   F.col("display_name").alias("username")), "id"))
    ranked = _ranked(named, k, F.col("saves").desc(), F.col("user_id").asc())
    return ranked.select(F.col("rank").cast("int"), "user_id", "username", "saves")


def country_markets(star: Star) -> DataFrame:
    """Per non-NULL place country: distinct users, distinct places and saves.

    The fact is first reduced to one row per (user, place) with its save
    count, so the join to places and the distinct counts see each pair once.
    """
    pairs = (star.interactions.where(F.col("place_id").isNotNull())
             .groupBy("user_id", "place_id").agg(F.count(F.lit(1)).alias("n")))
    places = star.places.select(F.col("id").alias("place_id"), F.col("country_code").alias("country"))
    return (skew_safe_join(pairs, places.where(F.col("country").isNotNull()), "place_id",
                           hot=fact_hot_keys(star, "place_id"))
            .groupBy("country").agg(F.count_distinct("user_id").alias("active_users"),
                                    F.count_distinct("place_id").alias("unique_places"),
                                    F.sum("n").cast("long").alias("total_saves")))


def top_markets(star: Star, k: int = 15) -> DataFrame:
    """The ``k`` countries with most active users and their share of all active users."""
    all_users = star.interactions.agg(F.count_distinct("user_id")).scalar()
    ranked = _ranked(country_markets(star), k, F.col("active_users").desc(), F.col("country").asc())
    return ranked.select(F.col("rank").cast("int"), "country", "active_users", "unique_places", "total_saves",
                         percent_half_even(F.col("active_users"), all_users).alias("percent_of_users"))


def _saving_users(star: Star) -> DataFrame:
    """Dimension rows of users with at least one fact row."""
    savers = star.interactions.select(F.col("user_id").alias("id")).distinct()
    return star.users.join(savers, "id", "left_semi")


def new_users_by_month(star: Star) -> DataFrame:
    """Users with a save per UTC signup month."""
    u = _saving_users(star).where(F.col("created_at").isNotNull())
    return u.groupBy(month_label("created_at").alias("month")).agg(F.count(F.lit(1)).alias("new_users"))


def monthly_growth(star: Star) -> DataFrame:
    """Per signup month: new users, running total, all saves that month and growth rate.

    Months come only from signups; the windows see one row per month.
    """
    months = new_users_by_month(star)
    saves = monthly_activity(star).withColumnRenamed("saves", "total_interactions")
    w = Window.orderBy("month")
    g = months.join(saves, "month", "left")
    prev = F.lag("new_users").over(w)
    return g.select(
        "month", "new_users",
        F.sum("new_users").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("long")
        .alias("cumulative_users"),
        F.coalesce(F.col("total_interactions"), F.lit(0)).cast("long").alias("total_interactions"),
        F.coalesce(F.bround((F.try_divide(F.col("new_users").cast("double"), prev.cast("double")) - 1) * 100, 1),
                   F.lit(0.0)).alias("growth_rate"))


def growth_summary(growth: DataFrame) -> DataFrame:
    """Totals, the peak signup month (earliest on a tie) and the latest growth rate."""
    return growth.agg(
        F.sum("new_users").cast("long").alias("total_new_users"),
        F.sum("total_interactions").cast("long").alias("total_interactions"),
        F.min_by("month", F.struct((-F.col("new_users")).alias("n"), F.col("month").alias("m"))).alias("peak_month"),
        F.max("new_users").cast("long").alias("peak_new_users"),
        F.max_by("growth_rate", "month").alias("latest_growth_rate"))


def user_cohorts(star: Star) -> DataFrame:
    """Signup month of every user with a save and a known signup time."""
    u = _saving_users(star).where(F.col("created_at").isNotNull())
    return u.select(F.col("source_user_id").alias("user_id"), month_label("created_at").alias("cohort_month"))


def cohort_activity(star: Star) -> DataFrame:
    """Saves per user and activity month, with calendar months since signup."""
    per_month = (star.interactions.where(F.col("created_at").isNotNull())
                 .groupBy(F.col("user_id").alias("id"), F.trunc(F.to_date("created_at"), "month").alias("am"))
                 .agg(F.count(F.lit(1)).alias("saves")))
    users = star.users.where(F.col("created_at").isNotNull()).select("id", "source_user_id", "created_at")
    return per_month.join(users, "id").select(
        F.col("source_user_id").alias("user_id"), month_label("created_at").alias("cohort_month"),
        month_label("am").alias("activity_month"), "saves",
        (month_index("am") - month_index("created_at")).cast("int").alias("months_since_signup"))


RETENTION_OFFSETS = (0, 1, 3, 6)


def cohort_retention(cohorts: DataFrame, activity: DataFrame,
                     offsets: tuple[int, ...] = RETENTION_OFFSETS) -> DataFrame:
    """Per cohort: its size and the percent of its users active exactly ``k`` months after signup.

    First one row per user with a flag per offset, then one row per cohort,
    so no distinct count is needed. Users whose saves carry no time count in
    the cohort's size only.
    """
    per_user = activity.groupBy("cohort_month", "user_id").agg(
        *[F.max((F.col("months_since_signup") == k).cast("int")).alias(f"a{k}") for k in offsets])
    active = per_user.groupBy("cohort_month").agg(*[F.sum(f"a{k}").alias(f"s{k}") for k in offsets])
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return sizes.join(active, "cohort_month", "left").select(
        F.col("cohort_month").alias("cohort"), "cohort_size",
        *[(F.coalesce(f"s{k}", F.lit(0)).cast("double") * 100.0 / F.col("cohort_size")).alias(f"m{k}") for k in offsets])


def retention_summary(retention: DataFrame) -> DataFrame:
    """Unweighted mean retention per offset and the step changes; NULL where a later mean is 0."""
    a = retention.agg(F.count(F.lit(1)).alias("n"), F.avg("m0").alias("a"), F.avg("m1").alias("b"),
                      F.avg("m3").alias("c"), F.avg("m6").alias("d"))
    c_ok = F.col("c") != 0
    d_ok = F.col("d") != 0
    return a.where(F.col("n") > 0).select(
        F.col("a").alias("avg_m0"), F.col("b").alias("avg_m1"), (F.col("b") - F.col("a")).alias("delta_m1"),
        F.when(c_ok, F.col("c")).alias("avg_m3"), F.when(c_ok, F.col("c") - F.col("b")).alias("delta_m3"),
        F.when(d_ok, F.col("d")).alias("avg_m6"), F.when(d_ok, F.col("d") - F.col("c")).alias("delta_m6"))


# Jobs over a folder of source tables.

def overview_kpis_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return overview_kpis(load_star(spark, source_dir))


def data_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return data_summary(load_star(spark, source_dir))


def daily_activity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_activity(load_star(spark, source_dir))


def monthly_activity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_activity(load_star(spark, source_dir))


def platform_distribution_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return platform_distribution(load_star(spark, source_dir))


def content_engagement_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return content_engagement(load_star(spark, source_dir))


def user_segments_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return user_segments(load_star(spark, source_dir))


def user_segments_last_90_days_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return user_segments(load_star(spark, source_dir), days=90)


def user_segments_last_30_days_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return user_segments(load_star(spark, source_dir), days=30)


def segment_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return segment_summary(user_segments(load_star(spark, source_dir)))


def top_users_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_users(load_star(spark, source_dir))


def country_markets_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return country_markets(load_star(spark, source_dir))


def top_markets_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_markets(load_star(spark, source_dir))


def new_users_by_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return new_users_by_month(load_star(spark, source_dir))


def monthly_growth_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_growth(load_star(spark, source_dir))


def growth_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return growth_summary(monthly_growth(load_star(spark, source_dir)))


def user_cohorts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return user_cohorts(load_star(spark, source_dir))


def cohort_activity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohort_activity(load_star(spark, source_dir))


def cohort_retention_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = load_star(spark, source_dir)
    return cohort_retention(user_cohorts(s), cohort_activity(s))


def retention_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return retention_summary(cohort_retention_job(spark, source_dir))


# Reference SQL (DuckDB) over the seven source tables, built on the star's
# common table expressions. Shares round half to even like ``bround``.

OVERVIEW_KPIS_SQL = STAR_SQL + """
SELECT count(DISTINCT source_user_id) AS total_users, count(*) AS total_saves,
       count(DISTINCT source_place_id) AS unique_places,
       count(*)::DOUBLE / nullif(count(DISTINCT source_user_id), 0) AS avg_saves_per_user
FROM fact"""

DATA_SUMMARY_SQL = STAR_SQL + """
SELECT count(*) AS total_saves, count(DISTINCT source_user_id) AS users, count(DISTINCT source_place_id) AS places,
       min(created_at)::DATE AS first_date, max(created_at)::DATE AS last_date
FROM fact"""

DAILY_ACTIVITY_SQL = STAR_SQL + """
SELECT created_at::DATE AS date, count(*) AS saves FROM fact WHERE created_at IS NOT NULL GROUP BY 1"""

MONTHLY_ACTIVITY_SQL = STAR_SQL + """
SELECT strftime(created_at, '%Y-%m') AS month, count(*) AS saves FROM fact WHERE created_at IS NOT NULL GROUP BY 1"""

PLATFORM_DISTRIBUTION_SQL = STAR_SQL + """
SELECT c.platform, count(*) AS saves FROM fact f JOIN dim_content c ON c.id = f.content_key
WHERE c.platform IS NOT NULL GROUP BY 1"""

CONTENT_ENGAGEMENT_SQL = STAR_SQL + """
SELECT source_content_id AS content_id, count(*) AS interaction_count FROM fact GROUP BY 1"""

_SEGMENTS = """
SELECT source_user_id AS user_id, count(*) AS saves,
       CASE WHEN count(*) >= 100 THEN 'Power User' WHEN count(*) >= 20 THEN 'Casual User' ELSE 'New User' END AS segment
FROM fact {where} GROUP BY 1"""

USER_SEGMENTS_SQL = STAR_SQL + _SEGMENTS.format(where="")
USER_SEGMENTS_LAST_90_DAYS_SQL = STAR_SQL + _SEGMENTS.format(
    where="WHERE created_at >= TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 90 DAY")
USER_SEGMENTS_LAST_30_DAYS_SQL = STAR_SQL + _SEGMENTS.format(
    where="WHERE created_at >= TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 30 DAY")

SEGMENT_SUMMARY_SQL = STAR_SQL + ", seg AS (" + _SEGMENTS.format(where="") + """)
SELECT segment, count(*) AS users,
       round_even(count(*)::DOUBLE / sum(count(*)) OVER () * 100, 1) AS percent_of_users,
       CASE segment WHEN 'Power User' THEN '100+ saves' WHEN 'Casual User' THEN '20-99 saves' ELSE '0-19 saves' END
         AS saves_range,
       CASE segment WHEN 'Power User' THEN 1 WHEN 'Casual User' THEN 2 ELSE 3 END::INTEGER AS segment_order
FROM seg GROUP BY segment"""

TOP_USERS_SQL = STAR_SQL + """
SELECT row_number() OVER (ORDER BY count(*) DESC, f.source_user_id)::INTEGER AS rank, f.source_user_id AS user_id,
       u.display_name AS username, count(*) AS saves
FROM fact f JOIN dim_users u ON u.id = f.user_key
WHERE u.display_name IS NOT NULL
GROUP BY f.source_user_id, u.display_name
ORDER BY rank LIMIT 10"""

_MARKETS = """
SELECT p.country_code AS country, count(DISTINCT f.user_key) AS active_users,
       count(DISTINCT f.place_key) AS unique_places, count(*) AS total_saves
FROM fact f JOIN dim_places p ON p.id = f.place_key
WHERE p.country_code IS NOT NULL GROUP BY 1"""

COUNTRY_MARKETS_SQL = STAR_SQL + _MARKETS

TOP_MARKETS_SQL = STAR_SQL + ", m AS (" + _MARKETS + """)
SELECT row_number() OVER (ORDER BY active_users DESC, country)::INTEGER AS rank, country, active_users,
       unique_places, total_saves,
       round_even(active_users::DOUBLE / (SELECT count(DISTINCT user_key) FROM fact) * 100, 1) AS percent_of_users
FROM m ORDER BY rank LIMIT 15"""

_NEW_USERS = """
SELECT strftime(created_at, '%Y-%m') AS month, count(*) AS new_users
FROM dim_users WHERE created_at IS NOT NULL AND id IN (SELECT user_key FROM fact) GROUP BY 1"""

NEW_USERS_BY_MONTH_SQL = STAR_SQL + _NEW_USERS

_GROWTH = ", nu AS (" + _NEW_USERS + """),
ma AS (SELECT strftime(created_at, '%Y-%m') AS month, count(*) AS saves FROM fact
       WHERE created_at IS NOT NULL GROUP BY 1),
growth AS (
  SELECT nu.month, nu.new_users,
         sum(nu.new_users) OVER (ORDER BY nu.month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT
           AS cumulative_users,
         coalesce(ma.saves, 0)::BIGINT AS total_interactions,
         coalesce(round_even((nu.new_users::DOUBLE / lag(nu.new_users) OVER (ORDER BY nu.month) - 1) * 100, 1), 0.0)
           AS growth_rate
  FROM nu LEFT JOIN ma ON ma.month = nu.month
)"""

MONTHLY_GROWTH_SQL = STAR_SQL + _GROWTH + " SELECT * FROM growth"

GROWTH_SUMMARY_SQL = STAR_SQL + _GROWTH + """
SELECT sum(new_users)::BIGINT AS total_new_users, sum(total_interactions)::BIGINT AS total_interactions,
       arg_min(month, (-new_users, month)) AS peak_month, max(new_users)::BIGINT AS peak_new_users,
       arg_max(growth_rate, month) AS latest_growth_rate
FROM growth"""

USER_COHORTS_SQL = STAR_SQL + """
SELECT source_user_id AS user_id, strftime(created_at, '%Y-%m') AS cohort_month
FROM dim_users WHERE created_at IS NOT NULL AND id IN (SELECT user_key FROM fact)"""

_ACTIVITY = """, act AS (
  SELECT u.source_user_id AS user_id, strftime(u.created_at, '%Y-%m') AS cohort_month,
         strftime(f.created_at, '%Y-%m') AS activity_month, count(*) AS saves,
         ((year(f.created_at) * 12 + month(f.created_at)) - (year(u.created_at) * 12 + month(u.created_at)))::INTEGER
           AS months_since_signup
  FROM fact f JOIN dim_users u ON u.id = f.user_key
  WHERE u.created_at IS NOT NULL AND f.created_at IS NOT NULL
  GROUP BY 1, 2, 3, 5
)"""

COHORT_ACTIVITY_SQL = STAR_SQL + _ACTIVITY + " SELECT * FROM act"

_RETENTION = _ACTIVITY + """, sizes AS (
  SELECT strftime(created_at, '%Y-%m') AS cohort_month, count(*) AS n FROM dim_users
  WHERE created_at IS NOT NULL AND id IN (SELECT user_key FROM fact) GROUP BY 1
), ret AS (
  SELECT cohort_month AS cohort, n AS cohort_size,
         count(DISTINCT user_id) FILTER (WHERE months_since_signup = 0) * 100.0 / n AS m0,
         count(DISTINCT user_id) FILTER (WHERE months_since_signup = 1) * 100.0 / n AS m1,
         count(DISTINCT user_id) FILTER (WHERE months_since_signup = 3) * 100.0 / n AS m3,
         count(DISTINCT user_id) FILTER (WHERE months_since_signup = 6) * 100.0 / n AS m6
  FROM sizes LEFT JOIN act USING (cohort_month) GROUP BY cohort_month, n
)"""

COHORT_RETENTION_SQL = STAR_SQL + _RETENTION + """
SELECT cohort, cohort_size, m0::DOUBLE AS m0, m1::DOUBLE AS m1, m3::DOUBLE AS m3, m6::DOUBLE AS m6 FROM ret"""

RETENTION_SUMMARY_SQL = STAR_SQL + _RETENTION + """
SELECT a AS avg_m0, b AS avg_m1, b - a AS delta_m1,
       CASE WHEN c <> 0 THEN c END AS avg_m3, CASE WHEN c <> 0 THEN c - b END AS delta_m3,
       CASE WHEN d <> 0 THEN d END AS avg_m6, CASE WHEN d <> 0 THEN d - c END AS delta_m6
FROM (SELECT count(*) AS n, avg(m0::DOUBLE) AS a, avg(m1::DOUBLE) AS b, avg(m3::DOUBLE) AS c, avg(m6::DOUBLE) AS d
      FROM ret) WHERE n > 0"""
