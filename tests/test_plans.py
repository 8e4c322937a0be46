"""Physical plans: no Python in the hot path, no Cartesian products, pruned scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from haunts.plans import dashboard as D
from haunts.plans import network as N
from haunts.plans import validation as V
from tests.conftest import data_dir
from haunts.sources import tables as T


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_scans_read_only_needed_columns(spark):
    plan = plan_of(V.email_format_violations_job(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<id:string,email:string>" in plan
    plan = plan_of(D.user_segments_job(spark, data_dir("sf0.001")))
    assert "html" not in plan


def test_time_window_filter_reaches_the_scan(spark):
    plan = plan_of(D.user_segments_last_30_days_job(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in plan


@pytest.mark.parametrize("job", [N.top_place_pairs_job, N.similarity_matrix_job, N.top_places_job, N.network_edges_job])
def test_hinted_broadcasts_are_limited(spark, job):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            job(spark, data_dir("sf0.001")).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    lines = out.getvalue().splitlines()
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    for i, line in enumerate(lines):
        if "BroadcastExchange" in line:
            below = []
            for other in lines[i + 1:]:
                if depth(other) <= depth(line):
                    break
                below.append(other)
            assert any(x in "\n".join(below) for x in ("TakeOrdered", "Limit", "top_place_pairs")), line
