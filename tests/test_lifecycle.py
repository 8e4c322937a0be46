"""Acquisition, survival and reach against SQL and hand-worked cases."""

from __future__ import annotations

import pytest

from haunts.plans import lifecycle as L
from haunts.plans import reach
from haunts.plans.star import build_star
from haunts.sources.tables import scan_sources
from tests import fixtures as fx
from tests.conftest import data_dir, rows_of, sql_rows, write_sources


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(("job", "sql"), [(L.acquisition_funnel_job, L.ACQUISITION_FUNNEL_SQL),
                                          (L.user_survival_job, L.USER_SURVIVAL_SQL)])
def test_jobs_equal_sql(spark, folder, job, sql):
    assert rows_of(job(spark, data_dir(folder))) == sql_rows(data_dir(folder), sql)


def test_survival_of_a_small_cohort(spark, scratch):
    """Of four users one leaves in month 0 and one in month 2; the others may still come back."""
    last = {"a": (1, 5), "b": (3, 1), "c": (9, 9), "d": (12, 1)}
    d = write_sources(spark, scratch, fx.tables(
        users=[fx.user(u) for u in last], contents=[fx.content("c")], saves=[fx.save(u, "c", fx.ts(2024, m, d)) for u, (m, d) in last.items()]))
    rows = [tuple(r)[1:] for r in L.user_survival(build_star(scan_sources(spark, d))).orderBy("month").collect()]
    assert rows[:3] == [(0, 4, 1, 0.75), (1, 3, 0, 0.75), (2, 3, 1, 0.5)]
    assert rows[3:] == [(m, 2 if m < 9 else 1, 0, 0.5) for m in range(3, 12)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reach_is_near_the_exact_numbers(spark, folder):
    exact = {r[:4]: r[4] for r in sql_rows(data_dir(folder), reach.EXACT_REACH_SQL)}
    got = {tuple(r)[:4]: r.users for r in reach.market_reach_job(spark, data_dir(folder)).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - n) <= max(1, 0.05 * n) for k, n in exact.items())


def test_error_of_combined_sketches(spark):
    """A user in every month counts once in the year; 60,000 users are far beyond what a sketch holds exactly."""
    rows = spark.range(120_000).selectExpr(
        "id % 60000 AS u", "date_add(date'2024-01-01', cast(id % 360 AS int)) AS day", "'TW' AS country", "'web' AS platform")
    summaries = rows.groupBy("day", "country", "platform").agg(reach.F.hll_sketch_agg("u", reach.SKETCH_SIZE).alias("users"))
    year = reach.market_reach(summaries).where("period_type = 'year' AND country IS NULL AND platform IS NULL").first()
    assert abs(year.users - 60_000) < 0.05 * 60_000
