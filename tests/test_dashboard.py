"""Dashboard metrics: hand-worked cases and the reference SQL on the test tables."""

from __future__ import annotations

import pytest

from haunts.plans import dashboard as D
from haunts.plans.star import build_star
from haunts.sources.tables import scan_sources
from tests import fixtures as fx
from tests.conftest import data_dir, rows_of, sql_rows, write_sources

CASES = [
    (D.overview_kpis_job, D.OVERVIEW_KPIS_SQL), (D.data_summary_job, D.DATA_SUMMARY_SQL),
    (D.daily_activity_job, D.DAILY_ACTIVITY_SQL), (D.monthly_activity_job, D.MONTHLY_ACTIVITY_SQL),
    (D.platform_distribution_job, D.PLATFORM_DISTRIBUTION_SQL),
    (D.content_engagement_job, D.CONTENT_ENGAGEMENT_SQL), (D.user_segments_job, D.USER_SEGMENTS_SQL),
    (D.user_segments_last_90_days_job, D.USER_SEGMENTS_LAST_90_DAYS_SQL),
    (D.user_segments_last_30_days_job, D.USER_SEGMENTS_LAST_30_DAYS_SQL),
    (D.segment_summary_job, D.SEGMENT_SUMMARY_SQL), (D.top_users_job, D.TOP_USERS_SQL),
    (D.country_markets_job, D.COUNTRY_MARKETS_SQL), (D.top_markets_job, D.TOP_MARKETS_SQL),
    (D.new_users_by_month_job, D.NEW_USERS_BY_MONTH_SQL), (D.monthly_growth_job, D.MONTHLY_GROWTH_SQL),
    (D.growth_summary_job, D.GROWTH_SUMMARY_SQL), (D.user_cohorts_job, D.USER_COHORTS_SQL),
    (D.cohort_activity_job, D.COHORT_ACTIVITY_SQL), (D.cohort_retention_job, D.COHORT_RETENTION_SQL),
    (D.retention_summary_job, D.RETENTION_SUMMARY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert rows_of(job(spark, d)) == sql_rows(d, sql)


def star_of(spark, folder, **kw):
    write_sources(spark, folder, fx.tables(**kw))
    return build_star(scan_sources(spark, folder))


def test_segment_thresholds(spark, scratch):
    # Users with 19, 20, 99 and 100 saves: New, Casual, Casual, Power.
    counts = {"a": 19, "b": 20, "c": 99, "d": 100}
    saves = [fx.save(u, f"{u}-{i}") for u, n in counts.items() for i in range(n)]
    contents = [fx.content(s["content_id"]) for s in saves]
    star = star_of(spark, scratch, users=[fx.user(u) for u in counts], contents=contents, saves=saves)
    got = {r.user_id: (r.saves, r.segment) for r in D.user_segments(star).collect()}
    assert got == {"a": (19, "New User"), "b": (20, "Casual User"), "c": (99, "Casual User"),
                   "d": (100, "Power User")}
    summary = {r.segment: (r.users, r.percent_of_users, r.segment_order)
               for r in D.segment_summary(D.user_segments(star)).collect()}
    assert summary == {"New User": (1, 25.0, 3), "Casual User": (2, 50.0, 2), "Power User": (1, 25.0, 1)}


def test_growth_skips_months_without_signups(spark, scratch):
    # 2 signups in January, 3 in March; saves in February count nowhere.
    users = [fx.user(f"j{i}", created=fx.ts(2024, 1, 5)) for i in range(2)]
    users += [fx.user(f"m{i}", created=fx.ts(2024, 3, 5)) for i in range(3)]
    saves = [fx.save(u["id"], f"c-{u['id']}", created=fx.ts(2024, 2, 10)) for u in users]
    star = star_of(spark, scratch, users=users, contents=[fx.content(s["content_id"]) for s in saves],
                   saves=saves)
    got = [tuple(r) for r in D.monthly_growth(star).orderBy("month").collect()]
    assert got == [("2024-01", 2, 2, 0, 0.0), ("2024-03", 3, 5, 0, 50.0)]
    summary = D.growth_summary(D.monthly_growth(star)).first()
    assert (summary.total_new_users, summary.total_interactions, summary.peak_month) == (5, 0, "2024-03")


def test_calendar_month_offsets(spark, scratch):
    # Signup on 31 January, only save on 1 February: M0 = 0, M1 = 100.
    star = star_of(spark, scratch, users=[fx.user("u", created=fx.ts(2024, 1, 31, 23))],
                   contents=[fx.content("c")], saves=[fx.save("u", "c", created=fx.ts(2024, 2, 1, 1))])
    r = D.cohort_retention(D.user_cohorts(star), D.cohort_activity(star)).first()
    assert (r.cohort, r.cohort_size, r.m0, r.m1, r.m3, r.m6) == ("2024-01", 1, 0.0, 100.0, 0.0, 0.0)
    s = D.retention_summary(D.cohort_retention(D.user_cohorts(star), D.cohort_activity(star))).first()
    assert s.avg_m3 is None and s.delta_m3 is None and s.delta_m1 == 100.0


def test_half_even_share_and_unnamed_top_user(spark, scratch):
    # 16 users, one of them unnamed and busiest: shares of 1/16 round to 6.2.
    users = [fx.user(f"u{i:02d}") for i in range(16)]
    users[0]["display_name"] = None
    saves = [fx.save("u00", f"x{i}") for i in range(5)] + [fx.save(u["id"], f"c{u['id']}") for u in users[1:]]
    star = star_of(spark, scratch, users=users, contents=[fx.content(s["content_id"]) for s in saves],
                   saves=saves, places=[fx.place("p", country="JP")],
                   links=[fx.link("cu01", "p")])
    top = D.top_users(star, k=2).collect()
    assert [r.user_id for r in top] == ["u01", "u02"]
    assert D.overview_kpis(star).first().total_users == 16
    assert D.top_markets(star).first().percent_of_users == 6.2


def test_trailing_window_has_no_upper_bound(spark, scratch):
    saves = [fx.save("u", "c1", created=fx.ts(2025, 10, 3)), fx.save("u", "c2", created=fx.ts(2026, 3, 1)),
             fx.save("u", "c3", created=fx.ts(2025, 10, 2, 23))]
    star = star_of(spark, scratch, users=[fx.user("u")], contents=[fx.content(f"c{i}") for i in (1, 2, 3)],
                   saves=saves)
    assert D.user_segments(star, days=90).first().saves == 2
