"""User clusters and the prediction of next month's savers, by their laws."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from haunts.plans import audience as A
from haunts.plans.star import build_star, load_star
from haunts.sources.tables import scan_sources
from tests.conftest import data_dir, write_sources
from tests.fixtures import content, place, save, tables, ts, user


def test_users_lie_with_their_nearest_centre(spark):
    star = load_star(spark, data_dir("sf0.01"))
    clusters = {r.user_id: r.cluster for r in A.user_clusters(star).collect()}
    kinds = A.saved_kinds(star)
    tastes = A.user_tastes(kinds, A.fit_encoder(kinds)).join(
        star.users.select(F.col("id").alias("user_id"), "source_user_id"), "user_id").collect()
    assert len(clusters) == len(tastes) and set(clusters.values()) <= set(range(A.CLUSTERS))
    x, own = np.array([r.taste.toArray() for r in tastes]), np.array([clusters[r.source_user_id] for r in tastes])
    names = sorted(set(own))
    far = ((x[:, None] - np.array([x[own == c].mean(axis=0) for c in names])) ** 2).sum(axis=2)
    mine = far[np.arange(len(x)), np.searchsorted(names, own)]
    assert (mine <= far.min(axis=1) + 1e-9).mean() >= 0.95
    assert mine.sum() <= 0.7 * ((x - x.mean(axis=0)) ** 2).sum()


def test_tastes_are_shares_of_all_rows(spark, scratch):
    d = write_sources(spark, scratch, tables(
        users=[user("a")], contents=[content("c"), content("e")], places=[place("p", "TW")],
        saves=[save("a", "c"), save("a", "e"), save("a", "e"), save("a", "e")], links=[{"content_id": "c", "place_id": "p"}]))
    star = build_star(scan_sources(spark, d))
    kinds = A.saved_kinds(star)
    assert A.user_tastes(kinds, A.fit_encoder(kinds)).first().taste.toArray().tolist() == [0.25]
    assert [tuple(r) for r in A.user_clusters(star).collect()] == [("a", 0)]


def test_users_without_any_kind_share_a_cluster(spark, scratch):
    d = write_sources(spark, scratch, tables(users=[user("a"), user("b")], contents=[content("c")],
                                             saves=[save("a", "c"), save("b", "c")]))
    assert sorted(map(tuple, A.user_clusters_job(spark, d).collect())) == [("a", 0), ("b", 0)]


def test_prediction_beats_or_nears_the_last_share_and_ignores_the_future(spark):
    star = load_star(spark, data_dir("sf0.01"))
    rows = A.predict_savers(star).collect()
    assert all(0 < r.probability < 1 for r in rows)
    before = A.activity(star, A.PREDICTED_MONTH.replace(month=11))
    share = before.agg(F.avg("saved")).first()[0]
    loss = lambda p: sum(-math.log(p(r) if r.saved else 1 - p(r)) for r in rows) / len(rows)
    assert loss(lambda r: r.probability) <= 1.1 * loss(lambda r: share)
    past = build_star({**{n: t for n, t in scan_sources(spark, data_dir("sf0.01")).items() if n != "user_contents"},
                       "user_contents": scan_sources(spark, data_dir("sf0.01"))["user_contents"].where(
                           F.col("created_at") < F.lit("2025-12-01T00:00:00Z").cast("timestamp"))})
    again = {r.user_id: r for r in A.predict_savers(past).collect()}
    assert set(again) == {r.user_id for r in rows} and not any(r.saved for r in again.values())
    assert all(abs(again[r.user_id].probability - r.probability) < 1e-6 for r in rows)


def test_nothing_to_learn_from(spark, scratch):
    d = write_sources(spark, scratch, tables(users=[user("a"), user("b")], contents=[content("c")],
                                             saves=[save("a", "c", ts(2025, 11, 5)), save("b", "c", ts(2025, 12, 5))]))
    assert [tuple(r) for r in A.predict_savers_job(spark, d).collect()] == [("a", False, 0.5)]
