"""How users come in and how long they stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haunts.functions.columns import month_index, month_label
from haunts.plans.dashboard import POWER_SAVES
from haunts.plans.star import STAR_SQL, Star, load_star
from haunts.sources.schemas import FOUND_US_SOURCES

#: A user has left once they saved nothing in this many calendar months after the one of their last save.
QUIET_MONTHS = 3


def _user_totals(star: Star) -> DataFrame:
    """Per user with a save: fact rows, and the first and last time."""
    return star.interactions.groupBy(F.col("user_id").alias("id")).agg(
        F.count(F.lit(1)).alias("n"), F.min("created_at").alias("first"), F.max("created_at").alias("last"))


def acquisition_funnel(star: Star, power: int = POWER_SAVES) -> DataFrame:
    """Per acquisition channel: users who signed up, saved, saved in the first week, came back and save a lot.

    Channels are compared without white space around them and in lower case;
    what the app doesn't allow counts as unknown. A user came back with saves
    in two calendar months.
    """
    channel = F.lower(F.regexp_replace("found_us_source", r"(?U)^\s+|\s+$", ""))
    channel = F.when(channel.isin(*FOUND_US_SOURCES), channel).otherwise("unknown")
    users = star.users.select("id", channel.alias("channel"), "created_at").join(_user_totals(star), "id", "left")
    week = F.expr("INTERVAL '7' DAY")
    return users.groupBy("channel").agg(
        F.count(F.lit(1)).alias("signed_up"), F.count("n").alias("saved"),
        F.count_if(F.col("first") < F.col("created_at") + week).alias("saved_first_week"),
        F.count_if(month_index("first") < month_index("last")).alias("returned"),
        F.count_if(F.col("n") >= power).alias("power_users"))


def user_survival(star: Star, quiet_months: int = QUIET_MONTHS) -> DataFrame:
    """Per signup cohort and month: users still followed, users who left then, and the share that stays (Kaplan-Meier).

    A user leaves in the month of the last save, if more than ``quiet_months``
    lie between it and the end of the data. Others may still be active, so
    they count up to their last month and not as lost.
    """
    totals = _user_totals(star)
    end = star.interactions.agg(F.max("created_at").alias("t")).select(month_index("t")).scalar()
    last = F.greatest(F.coalesce(month_index("last") - month_index("created_at"), F.lit(0)), F.lit(0)).cast("int")
    users = star.users.where("created_at IS NOT NULL").join(totals, "id").select(
        month_label("created_at").alias("cohort"), last.alias("month"), (end - month_index("last") > quiet_months).alias("left"))
    ends = users.groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("n"), F.count_if("left").alias("left_users"))
    # From here on there is one row per cohort and month.
    months = ends.groupBy("cohort").agg(F.max("month").alias("last")).select(
        "cohort", F.explode(F.sequence(F.lit(0), "last")).alias("month"))
    by_month = Window.partitionBy("cohort").orderBy("month")
    onward = by_month.rowsBetween(0, Window.unboundedFollowing)
    rows = months.join(ends, ["cohort", "month"], "left").select(
        "cohort", "month", F.sum(F.coalesce("n", F.lit(0))).over(onward).alias("at_risk"),
        F.coalesce("left_users", F.lit(0)).cast("long").alias("left_users"))
    stay = 1 - F.col("left_users") / F.col("at_risk")
    return rows.withColumn("survival", F.product(stay).over(by_month))


# Jobs over a folder of source tables.

def acquisition_funnel_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return acquisition_funnel(load_star(spark, source_dir))


def user_survival_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return user_survival(load_star(spark, source_dir))


# Reference SQL (DuckDB) over the source tables.

ACQUISITION_FUNNEL_SQL = STAR_SQL + f""",
per_user AS (SELECT user_key AS id, count(*) AS n, min(created_at) AS first,
  count(DISTINCT date_trunc('month', created_at)) AS months FROM fact GROUP BY 1),
named AS (SELECT *, lower(regexp_replace(found_us_source, '^\\s+|\\s+$', '', 'g')) AS c FROM dim_users)
SELECT CASE WHEN c IN {FOUND_US_SOURCES} THEN c ELSE 'unknown' END AS channel, count(*) AS signed_up, count(n) AS saved,
  count(*) FILTER (first < created_at + INTERVAL 7 DAY) AS saved_first_week, count(*) FILTER (months > 1) AS returned,
  count(*) FILTER (n >= 100) AS power_users
FROM named LEFT JOIN per_user USING (id) GROUP BY 1"""

USER_SURVIVAL_SQL = STAR_SQL + """,
last AS (SELECT user_key AS id, max(created_at) AS t FROM fact GROUP BY 1),
users AS (SELECT strftime(created_at, '%Y-%m') AS cohort,
    greatest(date_diff('month', created_at, t), 0)::INT AS month, date_diff('month', t, (SELECT max(t) FROM last)) > 3 AS gone
  FROM dim_users JOIN last USING (id)),
months AS (SELECT cohort, unnest(range(max(month) + 1))::INT AS month FROM users GROUP BY 1),
rows AS (SELECT m.cohort, m.month, count(*) AS at_risk, count(*) FILTER (gone AND u.month = m.month) AS left_users
  FROM months m JOIN users u ON u.cohort = m.cohort AND u.month >= m.month GROUP BY ALL)
SELECT *, product(1 - left_users / at_risk) OVER (PARTITION BY cohort ORDER BY month) AS survival FROM rows"""
