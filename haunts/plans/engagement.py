"""Engagement features, levels and the engagement classifier.

Features are per user and place country. Levels cut ``total_interactions``
at two approximate quantiles, and a multinomial logistic regression learns
the level from the features. The label is cut from one of the features and
accuracy is measured on the training rows, so the score describes how well
the model reproduces the cut, not predictive power.
"""

from __future__ import annotations


from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haunts.operators.joins import skew_safe_join, task_count
from haunts.plans.star import FACTS_PER_TASK, STAR_SQL, Star, fact_hot_keys, load_star
from haunts.session import fresh_dir, materialize

PROBABILITIES = (0.33, 0.66)
RELATIVE_ERROR = 0.01
MAX_ITER = 50
LEVELS = 3
FEATURES = ["total_interactions", "distinct_content", "distinct_property", "distinct_places", "country_index"]


def engagement_features(star: Star) -> DataFrame:
    """Per user and place country: saves, distinct contents, properties and places.

    A NULL country (no place, unknown place or NULL code) is a group of its
    own, and a user without saves gets one row of zeros with NULL country.
    """
    places = star.places.select(F.col("id").alias("place_id"), "country_code")
    tasks = task_count(star.interactions, FACTS_PER_TASK)
    group, zero = [F.col("user_id").alias("id"), "country_code"], F.lit(0).cast("long")

    def by_country(kind: str) -> DataFrame:
        # Rows are shuffled by place before they are grouped, so a task's groups are bounded by its share of the shuffle.
        rows = skew_safe_join(star.interactions.select("user_id", *{"place_id", kind}), places, "place_id", "left",
                              hot=fact_hot_keys(star, "place_id"), partitions=tasks)
        return rows.groupBy(*group, kind).agg(F.count(F.lit(1)).alias("n")).groupBy("id", "country_code")

    def distinct(kind: str) -> DataFrame:
        return by_country(kind).agg(F.count(kind).alias(f"distinct_{kind.removesuffix('_id')}"))

    # One plain grouping per count: several distinct counts at once would copy every fact row for each of them.
    per = by_country("place_id").agg(F.sum("n").alias("total_interactions"), F.count("place_id").alias("distinct_places"))
    for part in (distinct("content_id"), distinct("property_id")):
        per = per.unionByName(part, allowMissingColumns=True)
    per = per.groupBy("id", "country_code").agg(*[F.sum(c).alias(c) for c in FEATURES[:-1]])
    users = star.users.select("id", F.col("source_user_id").alias("user_id"))
    out = users.join(per, "id", "left")
    return out.select("user_id", "country_code",
                      *[F.coalesce(F.col(c), zero).alias(c) for c in
                        ("total_interactions", "distinct_content", "distinct_property", "distinct_places")])


def engagement_cutpoints(features: DataFrame, probs: tuple[float, float] = PROBABILITIES,
                         rel_error: float = RELATIVE_ERROR) -> DataFrame:
    """Cut points ``q1 <= q2`` of ``total_interactions`` at ``probs``.

    With ``rel_error > 0`` a mergeable quantile sketch is built per task and
    merged (``percentile_approx`` with accuracy ``1 / rel_error``); with 0
    the exact lower quantile is taken.
    """
    x = F.col("total_interactions")
    if rel_error > 0:
        q = F.percentile_approx(x, list(probs), int(round(1 / rel_error)))
    else:
        q = F.array(*[F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY total_interactions)") for p in probs])
    return features.agg(q.alias("q")).select(F.col("q")[0].cast("double").alias("q1"),
                                              F.col("q")[1].cast("double").alias("q2"))


def engagement_levels(features: DataFrame, cuts: DataFrame) -> DataFrame:
    """Level 0 up to ``q1``, 1 up to ``q2``, else 2; equal totals share a level."""
    c = cuts.select(F.struct("q1", "q2").alias("c")).scalar()
    x = F.col("total_interactions")
    level = F.when(x <= c["q1"], 0).when(x <= c["q2"], 1).otherwise(2).cast("int")
    return features.withColumn("engagement_level", level)


def class_balance(levels: DataFrame) -> DataFrame:
    """Feature rows per engagement level."""
    return levels.groupBy("engagement_level").agg(F.count(F.lit(1)).alias("rows"))


def encode_features(features: DataFrame) -> DataFrame:
    """The four counts plus ``country_index``: countries by descending row count, ties by code.

    NULL gets the index after the last country. The ranking window sees one
    row per distinct country code.
    """
    counts = features.where(F.col("country_code").isNotNull()).groupBy("country_code").agg(
        F.count(F.lit(1)).alias("_n"))
    ranked = counts.select("country_code", (F.row_number().over(
        Window.orderBy(F.col("_n").desc(), F.col("country_code").asc())) - 1).cast("int").alias("_idx"))
    n_codes = counts.agg(F.count(F.lit(1))).scalar()
    out = features.join(ranked, "country_code", "left")
    return out.select(*features.columns, F.coalesce(F.col("_idx"), n_codes.cast("int")).alias("country_index"))


def training_rows(features: DataFrame, cuts: DataFrame) -> DataFrame:
    """Encoded features with their level, the classifier's input."""
    levels = engagement_levels(encode_features(features), cuts)
    label = F.col("engagement_level").cast("double").alias(
        "label", metadata={"ml_attr": {"type": "nominal", "num_vals": LEVELS, "name": "label"}})
    return levels.select("*", label)


def train_engagement_model(rows: DataFrame, max_iter: int = MAX_ITER) -> PipelineModel:
    """Multinomial logistic regression on standardised features, no regularisation."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", family="multinomial", maxIter=max_iter,
                            regParam=0.0, elasticNetParam=0.0, standardization=True, fitIntercept=True)
    return PipelineModel(stages=[assembler, lr.fit(assembler.transform(rows))])


def predict_engagement(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Predicted level and class probabilities per feature row."""
    scored = model.transform(rows)
    p = vector_to_array("probability")
    return scored.select("user_id", "country_code", "engagement_level",
                         F.col("prediction").cast("int").alias("prediction"),
                         *[p[k].alias(f"probability_{k}") for k in range(LEVELS)])


def model_accuracy(pred: DataFrame) -> DataFrame:
    """Scored rows, correct rows and their ratio (NULL without rows)."""
    hit = (F.col("prediction") == F.col("engagement_level")).cast("long")
    return pred.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(hit), F.lit(0)).cast("long").alias("correct")
                    ).select("rows", "correct", F.try_divide(F.col("correct").cast("double"),
                                                             F.col("rows").cast("double")).alias("accuracy"))


def confusion_counts(pred: DataFrame) -> DataFrame:
    """Rows per (true level, predicted level)."""
    return pred.groupBy("engagement_level", "prediction").agg(F.count(F.lit(1)).alias("rows"))


def level_distribution(confusion: DataFrame) -> DataFrame:
    """True and predicted totals per level, 0 where a level never occurs on one side."""
    true = confusion.groupBy(F.col("engagement_level").alias("level")).agg(F.sum("rows").alias("t"))
    pred = confusion.groupBy(F.col("prediction").alias("level")).agg(F.sum("rows").alias("p"))
    return true.join(pred, "level", "full").select(
        "level", F.coalesce(F.col("t"), F.lit(0)).cast("long").alias("true_count"),
        F.coalesce(F.col("p"), F.lit(0)).cast("long").alias("pred_count"))


def features_of(star: Star) -> DataFrame:
    """The star's engagement features, written once per star."""
    return star.once("engagement_features", lambda: materialize(engagement_features(star), "engagement_features"))


def cuts_of(star: Star) -> DataFrame:
    """The star's cut points, computed once per star.

    Approximate quantiles depend on the order in which per-task sketches
    merge, so every level-based job reads this one stored pair.
    """
    return star.once("engagement_cutpoints", lambda: materialize(
        engagement_cutpoints(features_of(star)), "engagement_cutpoints"))


def fitted(star: Star) -> tuple[DataFrame, PipelineModel, int]:
    """Training rows, the fitted model and its iteration count, once per star.

    The training rows are written out first so that the optimizer's passes
    read a stored table, and the model is saved to the shared work folder
    for scoring.
    """
    def fit() -> tuple[DataFrame, str, int]:
        rows = materialize(training_rows(features_of(star), cuts_of(star)), "engagement_rows")
        model = train_engagement_model(rows)
        path = fresh_dir(rows.sparkSession, "engagement_model")
        model.write().save(path)
        return rows, path, model.stages[-1].summary.totalIterations

    rows, path, iterations = star.once("engagement_model", fit)
    return rows, PipelineModel.load(path), iterations


def training_summary(rows: DataFrame, model: PipelineModel, iterations: int) -> DataFrame:
    """Iterations used, training rows and training accuracy."""
    acc = model_accuracy(predict_engagement(model, rows))
    return acc.select(F.lit(iterations).cast("int").alias("iterations"), F.col("rows").alias("training_rows"),
                      F.col("accuracy").alias("training_accuracy"))


# Jobs over a folder of source tables.

def engagement_features_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return features_of(load_star(spark, source_dir))


def engagement_cutpoints_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return cuts_of(load_star(spark, source_dir))


def engagement_levels_job(spark: SparkSession, source_dir: str) -> DataFrame:
    star = load_star(spark, source_dir)
    return engagement_levels(features_of(star), cuts_of(star)).select(
        "user_id", "country_code", "total_interactions", "engagement_level")


def class_balance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    star = load_star(spark, source_dir)
    return class_balance(engagement_levels(features_of(star), cuts_of(star)))


def encode_features_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return encode_features(features_of(load_star(spark, source_dir)))


def train_engagement_model_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return training_summary(*fitted(load_star(spark, source_dir)))


def predict_engagement_job(spark: SparkSession, source_dir: str) -> DataFrame:
    rows, model, _ = fitted(load_star(spark, source_dir))
    return predict_engagement(model, rows)


def model_accuracy_job(spark: SparkSession, source_dir: str) -> DataFrame:
    rows, model, _ = fitted(load_star(spark, source_dir))
    return model_accuracy(predict_engagement(model, rows))


def confusion_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    rows, model, _ = fitted(load_star(spark, source_dir))
    return confusion_counts(predict_engagement(model, rows))


def level_distribution_job(spark: SparkSession, source_dir: str) -> DataFrame:
    rows, model, _ = fitted(load_star(spark, source_dir))
    return level_distribution(confusion_counts(predict_engagement(model, rows)))


# Reference SQL (DuckDB). Cut points use the exact lower quantile, which the
# approximate ones may differ from within their error bound; the level and
# model queries are checked by their laws instead.

_FEATURES = """, feat AS (
  SELECT u.source_user_id AS user_id, x.country_code,
         coalesce(x.total_interactions, 0) AS total_interactions, coalesce(x.distinct_content, 0) AS distinct_content,
         coalesce(x.distinct_property, 0) AS distinct_property, coalesce(x.distinct_places, 0) AS distinct_places
  FROM dim_users u LEFT JOIN (
    SELECT f.user_key, p.country_code, count(*) AS total_interactions,
           count(DISTINCT f.content_key) AS distinct_content, count(DISTINCT f.property_key) AS distinct_property,
           count(DISTINCT f.place_key) AS distinct_places
    FROM fact f LEFT JOIN dim_places p ON p.id = f.place_key GROUP BY 1, 2
  ) x ON x.user_key = u.id
)"""

ENGAGEMENT_FEATURES_SQL = STAR_SQL + _FEATURES + " SELECT * FROM feat"

ENCODE_FEATURES_SQL = STAR_SQL + _FEATURES + """,
cc AS (SELECT country_code, (row_number() OVER (ORDER BY count(*) DESC, country_code) - 1)::INTEGER AS idx
       FROM feat WHERE country_code IS NOT NULL GROUP BY 1)
SELECT feat.*, coalesce(cc.idx, (SELECT count(*) FROM cc))::INTEGER AS country_index
FROM feat LEFT JOIN cc ON cc.country_code = feat.country_code"""
