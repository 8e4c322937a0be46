"""Star build: hand-worked cases and the reference SQL on the test tables."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from haunts.plans import star as S
from haunts.sources.tables import SourceError, scan_sources, scan_sources_job
from tests import fixtures as fx
from tests.conftest import data_dir, rows_of, sql_rows, write_sources


def build(spark, folder, **kw):
    write_sources(spark, folder, fx.tables(**kw))
    return S.build_star(scan_sources(spark, folder))


def test_fan_out_over_places_and_properties(spark, scratch):
    # One save; its content mentions 2 places, with 3 and 0 properties: 4 fact rows.
    star = build(spark, scratch, users=[fx.user("u1")], contents=[fx.content("c1")],
                 places=[fx.place("p1"), fx.place("p2")], props=[fx.prop(1), fx.prop(2), fx.prop(3)],
                 saves=[fx.save("u1", "c1")], links=[fx.link("c1", "p1"), fx.link("c1", "p2")],
                 carried=[fx.carries("p1", 1), fx.carries("p1", 2), fx.carries("p1", 3)])
    fact = S.fact_with_source_ids(star)
    assert fact.count() == 4
    assert fact.where(F.col("source_property_id").isNull()).count() == 1
    assert sorted(r.id for r in fact.collect()) == [1, 2, 3, 4]


def test_save_without_place_soft_deleted_and_orphans(spark, scratch):
    star = build(spark, scratch, users=[fx.user("u1"), fx.user("u2")],
                 contents=[fx.content("c1"), fx.content("c2")], places=[fx.place("p1")], props=[fx.prop(1)],
                 saves=[fx.save("u1", "c1", is_deleted=True), fx.save("u2", "c2"), fx.save("ghost", "c1"),
                        fx.save("u1", "nothing")],
                 links=[fx.link("c2", "p1"), fx.link("c2", "gone-place")],
                 carried=[fx.carries("p1", 1), fx.carries("gone-place", 1), fx.carries("p1", 777)])
    rows = {(r.source_user_id, r.source_content_id, r.source_place_id, r.source_property_id)
            for r in S.fact_with_source_ids(star).collect()}
    assert rows == {
        ("u1", "c1", None, None),  # soft-deleted save with no place stays
        ("u2", "c2", "p1", 1),
        ("u2", "c2", "p1", None),  # unknown property becomes NULL, row stays
        ("u2", "c2", None, 1),  # unknown place becomes NULL but keeps its known property
    }


def test_dimension_keeps_latest_version_and_numbers_by_source_id(spark, scratch):
    star = build(spark, scratch,
                 users=[fx.user("B"), fx.user("A", name="old", updated=fx.ts(2024, 1, 2)),
                        fx.user("A", name="new", updated=fx.ts(2024, 3, 1)), fx.user("B")],
                 contents=[fx.content("c")], places=[], props=[], saves=[], links=[], carried=[])
    got = {(r.source_user_id, r.id, r.display_name) for r in star.users.collect()}
    assert got == {("A", 1, "new"), ("B", 2, "name-B")}


def test_places_narrowing(spark, scratch):
    from decimal import Decimal

    star = build(spark, scratch, users=[], contents=[],
                 places=[fx.place("p1", country="TW ", rating=Decimal("4.25"), latitude=Decimal("100.1"),
                                  longitude=Decimal("121.123456789")),
                         fx.place("p2", country="tw", rating=Decimal("12.5"))], props=[])
    got = {r.source_place_id: r for r in star.places.collect()}
    assert got["p1"].country_code is None and got["p2"].country_code == "tw"
    assert got["p1"].rating == Decimal("4.3") and got["p2"].rating is None
    assert got["p1"].latitude is None and got["p1"].longitude == Decimal("121.12345679")


def test_missing_column_and_table_fail_with_names(spark, scratch):
    import tempfile

    write_sources(spark, scratch, fx.tables(users=[fx.user("u")]))
    other = tempfile.mkdtemp(prefix="haunts-case-")
    for name in fx.tables():
        df = spark.read.parquet(f"{scratch}/{name}.parquet")
        (df.drop("email") if name == "users" else df).write.parquet(f"{other}/{name}.parquet")
    with pytest.raises(SourceError, match="email"):
        scan_sources(spark, other)
    with pytest.raises(SourceError, match="users"):
        scan_sources(spark, f"{scratch}/nowhere")


def test_empty_sources_give_empty_star_and_scan_fails(spark, scratch):
    star = build(spark, scratch)
    assert star.users.count() == 0 and star.interactions.count() == 0
    with pytest.raises(SourceError, match="holds no rows"):
        scan_sources_job(spark, scratch).collect()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", [
    (S.dim_users_job, S.DIM_USERS_SQL), (S.dim_content_job, S.DIM_CONTENT_SQL),
    (S.dim_places_job, S.DIM_PLACES_SQL), (S.dim_property_job, S.DIM_PROPERTY_SQL),
    (S.fact_interactions_job, S.FACT_INTERACTIONS_SQL), (S.wide_interactions_job, S.WIDE_INTERACTIONS_SQL),
])
def test_star_matches_reference_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert rows_of(job(spark, d)) == sql_rows(d, sql)


def test_fact_is_gap_free_and_stable_under_repartition(spark):
    d = data_dir("sf0.01")
    star = S.load_star(spark, d)
    ids = star.interactions.agg(F.min("id"), F.max("id"), F.count("*"), F.count_distinct("id")).first()
    assert ids[0] == 1 and ids[1] == ids[2] == ids[3]
    again = S.build_star({k: v.repartition(3) for k, v in scan_sources(spark, d).items()})
    assert rows_of(again.interactions) == rows_of(star.interactions)


def test_query_star_and_calendar_columns(spark):
    from haunts.plans.dashboard import overview_kpis

    star = S.load_star(spark, data_dir("sf0.001"))
    got = S.query_star(star, "SELECT count(DISTINCT user_id) AS u, count(*) AS n FROM interactions").first()
    kpi = overview_kpis(star).first()
    assert (got.u, got.n) == (kpi.total_users, kpi.total_saves)
    wide = S.calendar_columns(S.wide_interactions(star))
    row = wide.where("interaction_date IS NOT NULL").first()
    assert row.interaction_month == row.interaction_date.strftime("%Y-%m")
    assert row.date == row.interaction_date.date()


def test_normalize_nulls(spark):
    df = spark.createDataFrame([(float("nan"), 1), (2.0, 2)], "x double, k int")
    assert [r.x for r in S.normalize_nulls(df).orderBy("k").collect()] == [None, 2.0]


def test_key_range_predicates_cover_every_value(spark):
    from haunts.sources.tables import key_range_predicates

    # Made-up ids, including dirty ones in upper case and with spaces.
    ids = ["00a", "0f", "10", "7fff", "80", "a1", "ff", "ZZ", "AB", " x", "", None, "~"]
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    for parts in (1, 4, 16, 256):
        preds = key_range_predicates("id", parts)
        assert len(preds) == parts
        hits = [df.where(p).count() for p in preds]
        assert sum(hits) == len(ids), parts


def test_saves_without_created_at_name_the_column(spark):
    from haunts.sources.tables import SourceError as Err

    saves = spark.createDataFrame([("u", "c")], "user_id string, content_id string")
    empty = spark.createDataFrame([], "x string")
    with pytest.raises(Err, match="created_at"):
        S.fact_rows(saves, empty, empty, empty, empty, empty, empty)


def test_fact_rows_are_numbered_in_order_and_not_shuffled(spark, scratch):
    # Repeated saves, links and properties, an unknown place and a content without places.
    write_sources(spark, scratch, fx.tables(
        users=[fx.user("u1"), fx.user("u2")], contents=[fx.content("c1"), fx.content("c2")],
        places=[fx.place("p1"), fx.place("p2")], props=[fx.prop(1), fx.prop(2)],
        saves=[fx.save("u2", "c1"), fx.save("u1", "c2"), fx.save("u1", "c1"), fx.save("u1", "c1"),
               {**fx.save("u1", "c1"), "created_at": fx.ts(2025, 9, 1)}],
        links=[fx.link("c1", "p2"), fx.link("c1", "p1"), fx.link("c1", "p1"), fx.link("c1", "gone-place")],
        carried=[fx.carries("p1", 2), fx.carries("p1", 1)]))
    t = scan_sources(spark, scratch)
    dims = S.build_dimensions(t)
    facts = S.fact_rows(t["user_contents"], t["content_places"], t["place_properties"], dims["users"], dims["content"],
                        dims["places"], dims["property"])
    rows = [tuple(r) for r in facts.collect()]
    key = lambda r: [(v is not None, v) if v is not None else (False,) for v in r[1:]]
    assert [r[0] for r in sorted(rows)] == list(range(1, 4 * 6 + 2))
    assert [r[1:] for r in sorted(rows)] == [r[1:] for r in sorted(rows, key=key)]
    plan = facts._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan.partition("Generate")[0]


def test_source_ids_are_joined_before_the_fan_out(spark):
    star = S.load_star(spark, data_dir("sf0.001"))
    stored = S.Star(star.users, star.content, star.places, star.property, star.interactions)
    for described in (S.fact_with_source_ids, S.wide_interactions):
        rows = described(star)
        assert not any("/interactions/" in f for f in rows.inputFiles())
        assert Counter(map(str, rows.collect())) == Counter(map(str, described(stored).collect()))
