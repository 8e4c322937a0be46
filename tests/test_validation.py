"""Schema rules over sources and the star."""

from __future__ import annotations

import pytest

from haunts.operators.checks import coordinates_rule, fails, whole_match
from haunts.plans import validation as V
from haunts.sources.schemas import EMAIL_PATTERN
from tests.conftest import data_dir, rows_of, sql_rows

CASES = [
    (V.null_violations_job, V.NULL_VIOLATIONS_SQL), (V.duplicate_key_violations_job, V.DUPLICATE_KEY_VIOLATIONS_SQL),
    (V.orphan_reference_violations_job, V.ORPHAN_REFERENCE_VIOLATIONS_SQL),
    (V.coordinate_violations_job, V.COORDINATE_VIOLATIONS_SQL), (V.range_violations_job, V.RANGE_VIOLATIONS_SQL),
    (V.allowed_value_violations_job, V.ALLOWED_VALUE_VIOLATIONS_SQL),
    (V.length_violations_job, V.LENGTH_VIOLATIONS_SQL),
    (V.email_format_violations_job, V.EMAIL_FORMAT_VIOLATIONS_SQL),
    (V.time_order_violations_job, V.TIME_ORDER_VIOLATIONS_SQL),
    (V.validate_sources_job, V.VALIDATE_SOURCES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert rows_of(job(spark, d)) == sql_rows(d, sql)


def test_three_valued_coordinates(spark):
    df = spark.createDataFrame([(None, None), (10.0, None), (100.0, None), (90.0, 180.0), (None, 200.0)],
                               "latitude double, longitude double")
    bad = [tuple(r) for r in df.where(fails(coordinates_rule())).collect()]
    assert sorted(bad, key=str) == sorted([(100.0, None), (None, 200.0)], key=str)


def test_email_must_match_whole_value(spark):
    # Made-up addresses for the test.
    emails = ["a@b.io", "A.B@EXAMPLE.COM", "a@b.io\n", " a@b.io", "a@@b.io", "a at b.io", "a@b.c", None]
    df = spark.createDataFrame([(e,) for e in emails], "email string")
    ok = {r.email for r in df.where(whole_match("email", EMAIL_PATTERN)).collect()}
    assert ok == {"a@b.io", "A.B@EXAMPLE.COM"}


def test_star_rules_hold_and_catch_planted_defects(spark):
    from pyspark.sql import functions as F

    from haunts.plans.star import load_star

    star = load_star(spark, data_dir("sf0.01"))
    clean = V.validate_star(star.tables())
    assert clean.where("violations > 0").count() == 0
    assert clean.count() == 17
    planted = dict(star.tables())
    planted["users"] = star.users.unionByName(star.users.where("id = 1"))
    planted["interactions"] = star.interactions.withColumn(
        "place_id", F.when(F.col("id") == 5, F.lit(10**9)).otherwise(F.col("place_id")))
    got = {(r.table_name, r.rule): r.violations for r in V.validate_star(planted).collect()}
    assert got[("users", "unique")] == 2 and got[("users", "gap_free")] == 2
    assert got[("interactions", "foreign_key")] == 1


def test_rows_are_flagged_where_they_are_read(spark):
    from haunts.plans.validation import _row_rules
    from haunts.sources.tables import scan_sources

    flagged, _ = _row_rules(scan_sources(spark, data_dir("sf0.001")), "user_contents")
    assert "Exchange hashpartitioning" not in flagged._jdf.queryExecution().executedPlan().toString()
