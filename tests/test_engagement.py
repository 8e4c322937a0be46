"""Engagement features, cut points and the classifier, checked by their laws."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from haunts.plans import engagement as E
from haunts.plans.star import load_star
from tests.conftest import data_dir, rows_of, sql_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(E.engagement_features_job, E.ENGAGEMENT_FEATURES_SQL),
                                     (E.encode_features_job, E.ENCODE_FEATURES_SQL)])
def test_matches_reference_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert rows_of(job(spark, d)) == sql_rows(d, sql)


def test_cut_points_within_error_bound(spark):
    d = data_dir("sf0.01")
    totals = sorted(r.total_interactions for r in E.engagement_features_job(spark, d).collect())
    n = len(totals)
    cuts = E.engagement_cutpoints_job(spark, d).first()
    assert cuts.q1 <= cuts.q2
    for p, q in ((0.33, cuts.q1), (0.66, cuts.q2)):
        ranks = [i + 1 for i, v in enumerate(totals) if v == q]
        lo, hi = math.floor((p - 0.01) * n), math.ceil((p + 0.01) * n)
        assert any(lo <= r <= hi for r in ranks), (p, q)


def test_exact_cut_points_and_equal_totals(spark):
    f = spark.createDataFrame([(f"u{i}", None, 7, 1, 1, 1) for i in range(9)],
                              "user_id string, country_code string, total_interactions long, "
                              "distinct_content long, distinct_property long, distinct_places long")
    cuts = E.engagement_cutpoints(f, rel_error=0)
    assert tuple(cuts.first()) == (7.0, 7.0)
    assert {r.engagement_level for r in E.engagement_levels(f, cuts).collect()} == {0}


def test_model_laws(spark):
    d = data_dir("sf0.01")
    balance = {r.engagement_level: r.rows for r in E.class_balance_job(spark, d).collect()}
    n = sum(balance.values())
    majority = max(balance.values()) / n
    pred = E.predict_engagement_job(spark, d)
    total = F.col("probability_0") + F.col("probability_1") + F.col("probability_2")
    assert pred.where(F.abs(total - 1) > 1e-6).count() == 0
    acc = E.model_accuracy_job(spark, d).first()
    assert acc.rows == n and acc.accuracy >= majority
    confusion = E.confusion_counts_job(spark, d).collect()
    per_level = {}
    for r in confusion:
        per_level[r.engagement_level] = per_level.get(r.engagement_level, 0) + r.rows
    assert per_level == balance
    summary = E.train_engagement_model_job(spark, d).first()
    assert 1 <= summary.iterations <= 50 and summary.training_rows == n


def test_level_distribution_arithmetic(spark):
    confusion = spark.createDataFrame([(0, 0, 5), (0, 1, 2), (1, 1, 3), (2, 1, 1)],
                                      "engagement_level int, prediction int, rows long")
    got = {tuple(r) for r in E.level_distribution(confusion).collect()}
    assert got == {(0, 7, 5), (1, 3, 6), (2, 1, 0)}


def test_features_copy_no_fact_rows(spark):
    star = load_star(spark, data_dir("sf0.001"))
    assert "Expand" not in E.engagement_features(star)._jdf.queryExecution().executedPlan().toString()
