"""Properties at the time of a save, and joins and counts of points against periods."""

from __future__ import annotations

import random

import pytest

from haunts.operators.intervals import counts_before, points_in_periods
from haunts.plans import properties as P
from haunts.session import Workspace
from haunts.sources.tables import scan_sources
from tests import fixtures as fx
from tests.conftest import data_dir, rows_of, sql_rows, write_sources


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(("job", "sql"), [(P.properties_at_save_job, P.PROPERTIES_AT_SAVE_SQL),
                                          (P.property_effect_job, P.PROPERTY_EFFECT_SQL)])
def test_jobs_equal_sql(spark, folder, job, sql):
    assert rows_of(job(spark, data_dir(folder))) == sql_rows(data_dir(folder), sql)


@pytest.mark.parametrize("days", [1, 30, 4000])
def test_points_in_periods_equal_brute_force(spark, days):
    rng = random.Random(days)
    time = lambda: fx.ts(rng.randint(2018, 2025), rng.randint(1, 12), rng.randint(1, 28), rng.randint(0, 23))
    maybe = lambda x: None if rng.random() < 0.2 else x
    points = [(rng.choice("aaab"), i, maybe(time())) for i in range(200)] + [(None, 200, time())]
    periods = [(rng.choice("abc"), i, maybe(time()), maybe(time())) for i in range(60)]
    periods += [("a", 60, points[0][2], points[0][2]), ("a", 61, None, None)]
    got = points_in_periods(spark.createDataFrame(points, "k string, p int, at timestamp"),
                            spark.createDataFrame(periods, "k string, q int, s timestamp, e timestamp"), "k", "at", "s", "e", days)
    want = {(p, q) for k, p, at in points for key, q, s, e in periods if k == key and at and (s is None or s <= at)
            and (e is None or at <= e) and (s is None or e is None or s <= e)}
    found = [(r.p, r.q) for r in got.collect()]
    assert len(found) == len(want) and set(found) == want


def test_counts_before_marks_equal_brute_force(spark, scratch):
    rng = random.Random(2)
    points = [(rng.choice("aaaaaaab"), rng.randint(-50, 50)) for _ in range(500)]
    marks = [(k, at) for k in "abz" for at in range(-52, 53, 5)] * 2
    got = counts_before(spark.createDataFrame(points, "k string, at long"), spark.createDataFrame(marks, "k string, at long"),
                        ["k"], "at", Workspace(spark, "counts"))
    assert sorted(map(tuple, got.collect())) == sorted(
        (k, at, sum(p == k and t < at for p, t in points)) for k, at in set(marks))


def test_a_later_row_of_a_property_replaces_a_valid_one(spark, scratch):
    rows = [fx.carries("p", 1), fx.carries("p", 1, updated_at=fx.ts(2024, 6, 1), is_active=False),
            fx.carries("p", 2, start_at=fx.ts(2024, 2, 1), end_at=fx.ts(2024, 2, 1)), fx.carries("p", 3, end_at=fx.ts(2024, 1, 31)),
            fx.carries("p", 9)]
    d = write_sources(spark, scratch, fx.tables(
        users=[fx.user("u")], contents=[fx.content("c")], places=[fx.place("p")], props=[fx.prop(i) for i in (1, 2, 3)],
        saves=[fx.save("u", "c")] * 2, links=[fx.link("c", "p")] * 2, carried=rows))
    assert [r.property_id for r in P.properties_at_save(**scan_sources(spark, d)).collect()] == [2]
