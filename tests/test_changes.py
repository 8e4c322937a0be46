"""What changes between runs: sources, sessions' time zones, merged dimensions and skewed keys."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from haunts.functions.columns import utc_wall_clock
from haunts.operators.joins import skew_safe_join
from haunts.plans import network, star, validation, warehouse
from haunts.sources.sinks import SinkError, latest_version, publish, read_version, version_paths
from haunts.sources.tables import scan_sources
from tests.conftest import data_dir, rows_of, write_sources
from tests.fixtures import content, link, place, save, tables, ts, user


def small(n):
    """``n`` users who each saved the same content, which mentions one place."""
    users = [f"u{i}" for i in range(n)]
    return tables(users=[user(u) for u in users], contents=[content("c")], places=[place("p")],
                  saves=[save(u, "c") for u in users], links=[link("c", "p")])


def test_refresh_follows_changed_sources(spark, scratch):
    for n in (2, 5):
        write_sources(spark, scratch, small(n))
        counts = {r.table_name: r.row_count for r in warehouse.refresh_warehouse_job(spark, scratch).collect()}
        assert counts["users"] == n and counts["interactions"] == n
        assert star.load_star(spark, scratch).users.count() == n


def test_each_star_has_its_own_edges(spark, scratch):
    for n in (1, 3, 2, 4):
        d = write_sources(spark, f"{scratch}/{n}", small(n))
        assert network.user_place_edges(star.build_star(scan_sources(spark, d))).count() == n


def test_clean_and_violating_rows_make_up_the_sources(spark, scratch):
    sources = scan_sources(spark, data_dir("sf0.001"))
    validation.validate_sources(sources, scratch)
    for name, df in sources.items():
        clean = spark.read.parquet(f"{scratch}/clean/{name}")
        assert clean.schema.simpleString() == df.schema.simpleString()
        aside = spark.read.parquet(f"{scratch}/quarantine/table_name={name}").select("row").distinct()
        back = aside.select(F.from_json("row", df.schema, {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}).alias("r"))
        assert rows_of(clean.union(back.select("r.*")).distinct().select(F.to_json(F.struct("*")))) == rows_of(
            df.distinct().select(F.to_json(F.struct("*"))))
        for r in aside.limit(1).collect():
            assert set(json.loads(r.row)) == set(df.columns)


@pytest.mark.parametrize("job,table", [(star.dim_users_job, "users"), (star.dim_content_job, "contents"),
                                       (star.dim_places_job, "places"), (star.dim_property_job, "property_mapping")])
def test_a_dimension_needs_only_its_own_table(spark, scratch, job, table):
    spark.read.parquet(f"{data_dir('sf0.001')}/{table}.parquet").write.parquet(f"{scratch}/{table}.parquet")
    assert job(spark, scratch).count() > 0


def test_wall_clock_is_the_same_in_every_time_zone(spark):
    # 05:30 and 06:30 UTC are both 01:30 in New York on the day its clocks go back.
    instants = spark.range(0, 24).select(F.timestamp_seconds(F.col("id") * 1800 + 1_730_678_400).alias("t"))
    rows = {}
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            rows[zone] = [r[0] for r in instants.select(utc_wall_clock("t").cast("string")).collect()]
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert rows["UTC"] == rows["America/New_York"] and len(set(rows["UTC"])) == 24


def test_pairs_are_in_order_of_source_ids_after_a_merge(spark, scratch):
    places = [f"p{i}" for i in range(6)]
    t = tables(users=[user("b"), user("c")], contents=[content("c")], places=[place(p) for p in places],
               saves=[save("b", "c"), save("c", "c"), save("a", "c")], links=[link("c", p) for p in places])
    first = star.build_star(scan_sources(spark, write_sources(spark, f"{scratch}/1", t)))
    t["users"].append(user("a", updated=ts(2025, 1, 1)))
    sources = scan_sources(spark, write_sources(spark, f"{scratch}/2", t))
    users = warehouse.merge_users_dimension(first.users, sources["users"])
    ids = {r.source_user_id: r.id for r in users.collect()}
    assert ids["a"] > ids["c"]
    facts = sources["user_contents"].crossJoin(first.places.select(F.col("id").alias("place_id"))).join(
        users.select(F.col("source_user_id").alias("user_id"), F.col("id").alias("key")), "user_id").select(
        F.monotonically_increasing_id().alias("id"), F.col("key").alias("user_id"), F.lit(1).cast("long").alias("content_id"),
        "place_id", F.lit(None).cast("long").alias("property_id"), "created_at", "updated_at")
    merged = star.Star(users, first.content, first.places, first.property, facts)
    assert {(r.user_a_id, r.user_b_id) for r in network.user_similarity(merged).collect()} == {
        ("a", "b"), ("a", "c"), ("b", "c")}


def test_copies_of_a_hot_key_are_spread(spark):
    rows = spark.createDataFrame([("hot", 1)] * 4000 + [(f"k{i}", i) for i in range(50)], "k string, v int").repartition(16)
    right = spark.createDataFrame([("hot", "x"), ("k1", "y")], "k string, w string")
    joined = skew_safe_join(rows, right, "k", "left")
    assert rows_of(joined.select("k", "v", "w")) == rows_of(rows.join(right, "k", "left").select("k", "v", "w"))
    salts = rows.select(F.pmod(F.xxhash64(F.spark_partition_id(), "k", "v"), F.lit(32)).alias("s")).distinct().count()
    assert salts > 8


def test_a_delete_must_start_from_the_newest_version(spark, scratch):
    s = star.build_star(scan_sources(spark, write_sources(spark, f"{scratch}/in", small(3))))
    v1 = publish(spark, f"{scratch}/out", s.tables())
    gone = warehouse.delete_users_cascade(s.tables(), s.users.where("id = 1"))
    warehouse.apply_delete(spark, f"{scratch}/out", v1, gone)
    with pytest.raises(SinkError, match="newest"):
        warehouse.apply_delete(spark, f"{scratch}/out", v1, gone)


def test_update_keeps_ids_and_equals_a_full_refresh(spark, scratch):
    old = tables(users=[user("b"), user("d")], contents=[content("c")], places=[place("p")],
                 saves=[save("b", "c"), save("b", "c"), save("x", "c")], links=[link("c", "p"), link("c", "q")])
    new = tables(users=[user("a"), user("b", name="new", updated=ts(2025, 1, 1)), user("d"), user("x")], contents=[content("c")],
                 places=[place("p"), place("q")], saves=old["user_contents"], links=old["content_places"])
    before = star.build_star(scan_sources(spark, write_sources(spark, f"{scratch}/old", old)))
    sources = scan_sources(spark, write_sources(spark, f"{scratch}/new", new))
    first, _ = warehouse.refresh_warehouse(before, f"{scratch}/root")
    for _ in range(2):  # the second update finds nothing new
        version = warehouse.update_star(spark, f"{scratch}/root", sources)
        assert version == latest_version(spark, f"{scratch}/root")
        after = read_version(spark, version)
        assert {r.source_user_id: r.id for r in after["users"].collect()} == {"b": 1, "d": 2, "a": 3, "x": 4}
    full = star.build_star(sources).tables()
    assert all(r.rows_removed == r.rows_added == 0 for r in warehouse.star_changes(full, after).collect())
    changes = {r.table_name: tuple(r)[1:] for r in warehouse.star_changes(read_version(spark, first), after).collect()}
    # Two saves of two links each, of which q was unknown; then those of x come in.
    assert changes == {"users": (2, 4, 1, 3), "content": (1, 1, 0, 0), "places": (1, 2, 0, 1), "property": (0, 0, 0, 0),
                       "interactions": (4, 6, 2, 4)}


def test_stars_numbered_alike_are_compared_by_their_own_ids(spark, scratch, monkeypatch):
    built = star.build_star(scan_sources(spark, write_sources(spark, scratch, small(3)))).tables()
    fewer = {**built, "interactions": built["interactions"].where("id > 1")}
    renumbered = {**built, "users": built["users"].withColumn("id", 4 - F.col("id")),
                  "interactions": built["interactions"].withColumn("user_id", 4 - F.col("user_id"))}
    facts = lambda old, new: warehouse.star_changes(old, new).where("table_name = 'interactions'").first()[3:]
    assert facts(built, renumbered) == (0, 0)
    monkeypatch.setattr(warehouse, "fact_with_source_ids", None)  # not needed where ids agree
    assert facts(built, fewer) == (1, 0)


def test_updates_derive_only_changed_facts(spark, scratch, monkeypatch):
    """Each round leaves other rows of the sources out; after the last one the changes are merged into the fact."""
    sources = scan_sources(spark, data_dir("sf0.001"))
    keys = {"user_contents": ["user_id", "content_id"], "content_places": ["content_id", "place_id"],
            "place_properties": ["place_id", "property_id"]}

    def without(number, one_in):
        return {t: df.where(F.pmod(F.xxhash64(*keys[t]), F.lit(one_in)) != number) if t in keys else df for t, df in sources.items()}

    root = f"{scratch}/root"
    warehouse.publish_updatable(spark, root, without(0, 50))
    first = version_paths(spark, latest_version(spark, root))["interactions"]
    for number, one_in in ((1, 50), (1, 2)):
        monkeypatch.setattr(warehouse, "MERGE_FROM", 10 if one_in == 50 else 0)
        now = without(number, one_in)
        version = warehouse.update_star(spark, root, now)
        after = read_version(spark, version)
        same = {**after, "interactions": star.build_star(now, after).interactions}
        assert all(r.rows_removed == r.rows_added == 0 for r in warehouse.star_changes(same, after).collect())
        assert after["interactions"].select("id").distinct().count() == after["interactions"].count()
        assert (version_paths(spark, version)["interactions"] == first) == (one_in == 50)
        counts = {r.table_name: r.row_count for r in warehouse.table_counts(spark, version).collect()}
        assert counts["interactions"] == after["interactions"].count()
