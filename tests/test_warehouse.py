"""Publishing, copies, deletes, merges and defaults."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from haunts.operators.joins import flag_listed
from haunts.plans import warehouse as W
from haunts.plans.star import build_star, dim_users, load_star
from haunts.sources.sinks import SinkError, latest_version, publish, read_version, version_paths
from haunts.sources.tables import scan_sources
from tests.conftest import data_dir, rows_of, sql_rows


def test_refresh_publishes_complete_versions(spark, scratch):
    star = load_star(spark, data_dir("sf0.01"))
    v1, rules = W.refresh_warehouse(star, scratch)
    assert rules.where("violations > 0").count() == 0 and rules.count() == 17
    assert latest_version(spark, scratch) == v1
    counts = {r.table_name: r.row_count for r in W.table_counts(spark, v1).collect()}
    assert counts == {"users": star.users.count(), "content": star.content.count(), "places": star.places.count(),
                      "property": star.property.count(), "interactions": star.interactions.count()}

    def refuse(_tables):
        raise RuntimeError("stop before commit")

    with pytest.raises(RuntimeError):
        publish(spark, scratch, star.tables(), check=refuse)
    assert latest_version(spark, scratch) == v1
    with pytest.raises(SinkError, match="interactions"):
        publish(spark, scratch, {k: v for k, v in star.tables().items() if k != "interactions"})
    v2, _ = W.refresh_warehouse(star, scratch)
    assert latest_version(spark, scratch) == v2 and v2 > v1
    assert rows_of(read_version(spark, v2)["users"]) == rows_of(read_version(spark, v1)["users"])


def test_a_star_built_for_a_warehouse_is_written_once(spark, scratch):
    star = build_star(scan_sources(spark, data_dir("sf0.001")), root=scratch)
    version, _ = W.refresh_warehouse(star, scratch)
    built = {f.rpartition("/")[0].removeprefix("file://") for df in star.tables().values() for f in df.inputFiles()}
    assert set(version_paths(spark, version).values()) == built
    other, _ = W.refresh_warehouse(star, f"{scratch}/other")
    assert all(path.startswith(other) for path in version_paths(spark, other).values())
    assert rows_of(W.table_counts(spark, version)) == rows_of(W.table_counts(spark, other))


@pytest.mark.parametrize("job,sql", [
    (W.refresh_warehouse_job, W.REFRESH_WAREHOUSE_SQL), (W.import_star_tables_job, W.IMPORT_STAR_TABLES_SQL),
    (W.delete_users_cascade_job, W.DELETE_USERS_CASCADE_SQL),
    (W.delete_places_set_null_job, W.DELETE_PLACES_SET_NULL_SQL),
])
def test_jobs_match_reference_sql(spark, job, sql):
    d = data_dir("sf0.01")
    assert rows_of(job(spark, d)) == sql_rows(d, sql)


def test_import_twice_leaves_same_tables(spark):
    d = data_dir("sf0.001")
    first = rows_of(W.import_star_tables_job(spark, d, database="haunts_twice"))
    second = rows_of(W.import_star_tables_job(spark, d, database="haunts_twice"))
    assert first == second


def test_deletes_keep_other_rows(spark):
    star = load_star(spark, data_dir("sf0.01"))
    tables = star.tables()
    doomed = star.users.where("id <= 3")
    out = W.delete_users_cascade(tables, doomed)
    assert out["interactions"].where("user_id <= 3").count() == 0
    assert out["interactions"].count() == star.interactions.where("user_id > 3").count()
    gone = star.places.where("id <= 2")
    out = W.delete_places_set_null(tables, gone)
    assert out["interactions"].count() == star.interactions.count()
    assert out["interactions"].where("place_id <= 2").count() == 0
    kept = out["interactions"].where(F.col("place_id").isNull() & F.col("property_id").isNotNull()).count()
    assert kept >= star.interactions.where("place_id <= 2 AND property_id IS NOT NULL").count()


def test_deletes_leave_the_stored_rows_where_they_are(spark):
    star = load_star(spark, data_dir("sf0.001"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        changed = [W.delete_users_cascade(star.tables(), star.users.where("id <= 70")),
                   W.delete_places_set_null(star.tables(), star.places.where("id <= 70")),
                   W.delete_content_and_properties(star.tables(), star.content.where("id <= 70"), star.property.where("id <= 70"))]
        plans = [df._jdf.queryExecution().executedPlan().toString() for tables in changed for df in tables.values()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert not any("SortMergeJoin" in p or "ShuffledHashJoin" in p for p in plans)


def test_listed_ids_are_found_whatever_their_gaps(spark):
    rows = spark.createDataFrame([(i,) for i in (None, -65, -64, -1, 0, 1, 63, 64, 65, 128, 2**62)], "k long")
    ids = spark.createDataFrame([(i,) for i in (None, -65, -1, 0, 63, 63, 64, 2**62)], "id long")
    found = {r.k for r in flag_listed(rows, ids, "k", "f").where("f").collect()}
    assert found == {-65, -1, 0, 63, 64, 2**62}


def test_merge_dimension_keeps_ids(spark):
    users = spark.read.parquet(f"{data_dir('sf0.01')}/users.parquet")
    old = dim_users(users.where("id < '8'"))
    merged = W.merge_users_dimension(old, users)
    before = {r.source_user_id: r.id for r in old.collect()}
    after = {r.source_user_id: r.id for r in merged.collect()}
    assert all(after[k] == v for k, v in before.items())
    assert sorted(after.values()) == list(range(1, len(after) + 1))
    assert min(v for k, v in after.items() if k not in before) == len(before) + 1


def test_defaults_fill_only_omitted_columns(spark):
    df = spark.createDataFrame([("u", "c", None), ("u", "c", "done")], "user_id string, content_id string, "
                               "status string")
    out = W.fill_save_defaults(df, dt.datetime(2026, 1, 1)).collect()
    assert [r.status for r in out] == [None, "done"]
    assert all(r.is_deleted is False for r in out)
    assert out[0].created_at == dt.datetime(2026, 1, 1) and out[0].updated_at == out[0].created_at
    with pytest.raises(ValueError, match="user_id"):
        W.fill_save_defaults(df.drop("user_id"), dt.datetime(2026, 1, 1))


def test_overwrite_table_checks_columns_and_skips_empty(spark, scratch):
    from haunts.sources.sinks import overwrite_table

    path = f"{scratch}/t"
    df = spark.createDataFrame([(1, "a")], "id long, email string")
    assert overwrite_table(df, path, "users", ["email", "id"])
    assert spark.read.parquet(path).columns == ["email", "id"]
    with pytest.raises(SinkError, match=r"missing columns \['id'\], unexpected columns \['wrong_column'\]"):
        overwrite_table(spark.createDataFrame([("a", "x")], "email string, wrong_column string"), path, "users",
                        ["email", "id"])
    empty = spark.createDataFrame([], "id long, email string")
    assert not overwrite_table(empty, path, "users", ["email", "id"], skip_empty=True)
    assert spark.read.parquet(path).count() == 1


def test_publishing_empty_tables_empties_the_star(spark, scratch):
    star = load_star(spark, data_dir("sf0.001"))
    publish(spark, scratch, star.tables())
    empty = {name: df.limit(0) for name, df in star.tables().items()}
    v2 = publish(spark, scratch, empty)
    assert latest_version(spark, scratch) == v2
    assert all(df.count() == 0 for df in read_version(spark, v2).values())


def test_catalog_copies_are_bucketed(spark):
    import contextlib
    import io

    W.import_star_tables_job(spark, data_dir("sf0.001"), database="haunts_bucketed").collect()
    per_content = spark.table("haunts_bucketed.interactions").groupBy("content_id").count()
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        per_content.explain()
    assert "Exchange" not in out.getvalue()
