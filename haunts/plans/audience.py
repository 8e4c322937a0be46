"""Who the users are and who comes back: clusters by what they save, and next month's savers."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haunts.operators.joins import skew_safe_join, task_count
from haunts.plans.star import FACTS_PER_TASK, Star, fact_hot_keys, load_star
from haunts.session import Workspace

CLUSTERS = 5
TASTE = ["platform", "country_code", "category_type"]
#: First day of the month to predict.
PREDICTED_MONTH = dt.date(2025, 12, 1)
#: Months of activity that a prediction looks back on.
MONTHS_BACK = 6
#: Weight of the prior that keeps the model close to the overall share when users are few.
PRIOR_ROWS = 5.0


def saved_kinds(star: Star) -> DataFrame:
    """Fact rows per user, platform, country and category."""
    content = star.content.select(F.col("id").alias("content_id"), "platform")
    places = star.places.select(F.col("id").alias("place_id"), "country_code")
    properties = star.property.select(F.col("id").alias("property_id"), "category_type")
    tasks = task_count(star.interactions, FACTS_PER_TASK)
    facts = star.interactions.select("user_id", "content_id", "place_id", "property_id")
    facts = facts.repartition(tasks, "content_id").join(content, "content_id")
    facts = skew_safe_join(facts, places, "place_id", "left", hot=fact_hot_keys(star, "place_id"), partitions=tasks)
    return facts.join(properties, "property_id", "left").groupBy("user_id", *TASTE).agg(
        F.count(F.lit(1)).cast("double").alias("n"))


def fit_encoder(kinds: DataFrame) -> PipelineModel:
    """One place in a vector for each platform, country and category; a NULL has none."""
    known = [c for c in TASTE if kinds.where(F.col(c).isNotNull()).limit(1).count()]
    index, flags = [f"{c}_index" for c in known], [f"{c}_flags" for c in known]
    indexer = StringIndexer(inputCols=known, outputCols=index, handleInvalid="keep", stringOrderType="alphabetAsc").fit(kinds)
    indexed = indexer.transform(kinds)
    encoder = OneHotEncoder(inputCols=index, outputCols=flags).fit(indexed)  # drops the last place, that of NULL
    return PipelineModel([indexer, encoder, VectorAssembler(inputCols=flags, outputCol="flags")])


def user_tastes(kinds: DataFrame, encoder: PipelineModel) -> DataFrame:
    """(user_id, taste): the share of the user's fact rows that carry each platform, country and category."""
    return encoder.transform(kinds).groupBy("user_id").agg(Summarizer.mean(F.col("flags"), F.col("n")).alias("taste"))


def user_clusters(star: Star, k: int = CLUSTERS) -> DataFrame:
    """Split all users with saves into at most ``k`` clusters of similar tastes: user_id and cluster.

    The encoder and the clusters are saved in the work folder as ``encoder``
    and ``clusters``, so that new users can be assigned with
    :func:`user_tastes` and the loaded models.
    """
    spark = star.users.sparkSession
    work = Workspace(spark, "user_clusters")
    kinds = work.write(saved_kinds(star), "kinds")
    users = star.users.select(F.col("id").alias("user_id"), "source_user_id")
    if not kinds.where(" OR ".join(f"{c} IS NOT NULL" for c in TASTE)).limit(1).count():
        return kinds.select("user_id").distinct().join(users, "user_id").select(
            F.col("source_user_id").alias("user_id"), F.lit(0).alias("cluster"))
    fit_encoder(kinds).write().save(f"{work.path}/encoder")
    tastes = work.write(user_tastes(kinds, PipelineModel.load(f"{work.path}/encoder")), "tastes")
    KMeans(featuresCol="taste", predictionCol="cluster", k=k, seed=1, maxIter=100, tol=1e-6).fit(tastes).write().save(
        f"{work.path}/clusters")
    return KMeansModel.load(f"{work.path}/clusters").transform(tastes).join(users, "user_id").select(
        F.col("source_user_id").alias("user_id"), F.col("cluster").cast("int").alias("cluster"))


ACTIVITY = ["last_month", "active_months", "recency", "volume"]


def activity(star: Star, month: dt.date) -> DataFrame:
    """Per user with a fact row before ``month``: activity up to then, and whether the user saved in that month.

    Returns user_id, the ``ACTIVITY`` columns, which look at earlier rows only, and saved.
    """
    start, at = F.lit(month).cast("timestamp_ntz"), F.col("created_at")
    back = lambda n: F.add_months(F.lit(month), -n).cast("timestamp_ntz")
    flag = lambda low, high: F.max(F.when((at >= low) & (at < high), 1.0).otherwise(0.0))
    per = star.interactions.where(at < back(-1)).groupBy("user_id").agg(
        F.max(F.when(at < start, at)).alias("last"), F.count_if((at < start) & (at >= back(MONTHS_BACK))).alias("rows"),
        *[flag(back(n), back(n - 1)).alias(f"active_{n}") for n in range(1, MONTHS_BACK + 1)],
        flag(start, back(-1)).alias("saved"))
    months = sum((F.col(f"active_{n}") for n in range(2, MONTHS_BACK + 1)), F.col("active_1"))
    return per.where("last IS NOT NULL").select(
        "user_id", F.col("active_1").alias("last_month"), months.alias("active_months"),
        F.log1p(F.datediff(F.lit(month), F.to_date("last"))).alias("recency"), F.log1p("rows").alias("volume"), "saved")


def predict_savers(star: Star, month: dt.date = PREDICTED_MONTH) -> DataFrame:
    """Chance that each user saves in ``month``, learned from the month before: user_id, saved, probability.

    Only fact rows before ``month`` shape the model and the chances; ``saved``
    tells what then happened. The model is saved in the work folder as
    ``model`` and loaded for scoring. Without an earlier month to learn from
    every chance is one half.
    """
    spark = star.users.sparkSession
    work = Workspace(spark, "predict_savers")
    earlier = (month - dt.timedelta(days=1)).replace(day=1)
    seen = work.write(activity(star, earlier), "seen")
    users = star.users.select(F.col("id").alias("user_id"), "source_user_id")
    scored, n = activity(star, month), seen.count()
    if n:
        assembler = VectorAssembler(inputCols=ACTIVITY, outputCol="features")
        model = LogisticRegression(labelCol="saved", family="binomial", regParam=PRIOR_ROWS / n, tol=1e-9, maxIter=200)
        PipelineModel([assembler, model.fit(assembler.transform(seen))]).write().save(f"{work.path}/model")
        scored = PipelineModel.load(f"{work.path}/model").transform(scored)
        chance = vector_to_array("probability")[1]
    else:
        chance = F.lit(0.5)
    # A month in which all or none saved gives a chance of exactly 1 or 0.
    chance = F.least(F.greatest(chance, F.lit(1e-6)), F.lit(1 - 1e-6))
    return scored.select("user_id", (F.col("saved") > 0).alias("saved"), chance.alias("chance")).join(users, "user_id").select(
        F.col("source_user_id").alias("user_id"), "saved", F.col("chance").alias("probability"))


def user_clusters_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return user_clusters(load_star(spark, source_dir))


def predict_savers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return predict_savers(load_star(spark, source_dir))
