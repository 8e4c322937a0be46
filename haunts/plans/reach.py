"""How many people a market reaches in any period, from small daily summaries.

A summary is a HyperLogLog sketch of the users of one day, country and platform.
Sketches of the same size combine into that of their union, so distinct users of
any range are estimated without the fact. Size 13 (8 KB at most) has a standard
error of about 1.2 percent; small numbers are almost exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haunts.operators.joins import skew_safe_join
from haunts.plans.star import STAR_SQL, Star, fact_hot_keys, load_star
from haunts.session import fresh_dir

SKETCH_SIZE = 13
_MARKET = ["country", "platform"]


def daily_reach(star: Star, size: int = SKETCH_SIZE) -> DataFrame:
    """A sketch of the users per day, country and platform; either may be NULL where the save has none."""
    days = star.interactions.where("created_at IS NOT NULL").select(
        "user_id", "content_id", "place_id", F.to_date("created_at").alias("day")).distinct()
    places = star.places.where("country_code IS NOT NULL").select(F.col("id").alias("place_id"), F.col("country_code").alias("country"))
    content = star.content.select(F.col("id").alias("content_id"), "platform")
    days = skew_safe_join(days, places, "place_id", "left", hot=fact_hot_keys(star, "place_id")).join(content, "content_id")
    return days.groupBy("day", *_MARKET).agg(F.hll_sketch_agg("user_id", size).alias("users"))


def _union(sketches: DataFrame, *keys: str) -> DataFrame:
    return sketches.groupBy(*keys).agg(F.hll_union_agg("users").alias("users"))


def market_reach(summaries: DataFrame) -> DataFrame:
    """Estimated distinct users per month, quarter, year and in all, by country and platform and over all of them.

    A NULL country or platform stands for all. ``summaries`` come from
    :func:`daily_reach`. Longer periods combine the months.
    """
    months = _union(summaries.withColumn("month", F.trunc("day", "month")), "month", *_MARKET)
    # Each summary also counts for all countries and for all platforms; one without a country counts there only.
    of = lambda c: F.array_distinct(F.array(F.col(c), F.lit(None)))
    months = months.withColumn("country", F.explode(of("country"))).withColumn("platform", F.explode(of("platform")))
    months = _union(months, "month", *_MARKET)
    first = summaries.agg(F.min("day")).scalar()
    periods = F.array(*[F.struct(F.lit(t).alias("period_type"), F.trunc("month", t).alias("period_start"))
                        for t in ("month", "quarter", "year")],
                      F.struct(F.lit("all").alias("period_type"), first.alias("period_start")))
    rows = months.withColumn("p", F.explode(periods)).select("p.*", *_MARKET, "users")
    return _union(rows, "period_type", "period_start", *_MARKET).select(
        "period_type", "period_start", *_MARKET, F.hll_sketch_estimate("users").alias("users"))


def market_reach_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the daily summaries and answer every period from them."""
    path = fresh_dir(spark, "daily_reach")
    daily_reach(load_star(spark, source_dir)).write.parquet(path)
    return market_reach(spark.read.parquet(path))


# Exact numbers (DuckDB) for the same rows, to measure the error against.
EXACT_REACH_SQL = STAR_SQL + """,
saves AS (SELECT source_user_id AS u, fact.created_at::DATE AS d, country_code AS c, platform AS p
  FROM fact LEFT JOIN dim_places pl ON pl.id = place_key JOIN dim_content co ON co.id = content_key),
periods AS (SELECT u, c, p, unnest([{'t': 'month', 's': date_trunc('month', d)::DATE}, {'t': 'quarter', 's': date_trunc('quarter', d)::DATE},
  {'t': 'year', 's': date_trunc('year', d)::DATE}, {'t': 'all', 's': (SELECT min(d) FROM saves)}]) AS x FROM saves)
SELECT x.t AS period_type, x.s AS period_start, c AS country, p AS platform, count(DISTINCT u) AS users
FROM periods GROUP BY GROUPING SETS ((x.t, x.s, c, p), (x.t, x.s, c), (x.t, x.s, p), (x.t, x.s))
HAVING (c IS NOT NULL OR grouping(c) = 1) AND (p IS NOT NULL OR grouping(p) = 1)"""
