"""Stored versions of dimensions, and markets as they stood."""

from __future__ import annotations

import itertools

import pytest

from haunts.plans import history as H
from haunts.plans.star import user_rows
from haunts.session import materialize
from haunts.sources.sinks import read_version
from tests import fixtures as fx
from tests.conftest import data_dir, rows_of, sql_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_market_history_equals_sql(spark, folder):
    assert rows_of(H.market_history_job(spark, data_dir(folder))) == sql_rows(data_dir(folder), H.MARKET_HISTORY_SQL)


def sources(spark, users):
    from haunts.sources.schemas import SOURCES

    rows = {"users": users, "contents": [], "places": []}
    return {t: spark.createDataFrame([{c: r.get(c) for c in SOURCES[t].columns} for r in own], SOURCES[t].schema)
            for t, own in rows.items()}


def test_versions_don_t_depend_on_the_order_of_arrival(spark, scratch):
    """The second and fourth state are equal: one version if nothing lies between them, two if the third comes later."""
    states = [fx.user("u", name=n, created=fx.ts(2023, 1, 1), updated=fx.ts(2023, 1 + i, 1)) for i, n in enumerate("abcb")]
    want = [("a", 1), ("b", 2), ("c", 3), ("b", 4)]
    for number, order in enumerate(itertools.permutations(range(4))):
        if number % 5:
            continue
        stored = None
        for i in order:
            rows = user_rows(sources(spark, [states[i]] * 2)["users"], every_version=True)
            stored = materialize(H.merge_history(stored, rows, "source_user_id"), "history")
        found = stored.where("is_version").orderBy("version").collect()
        assert [(r.display_name, r.version) for r in found] == want
        assert [r.valid_to for r in found] == [*[r.valid_from for r in found[1:]], None]


def test_recording_again_changes_nothing(spark, scratch):
    old, late = [fx.user("u"), fx.user("v")], [fx.user("u", name="x", updated=fx.ts(2023, 5, 1), created=fx.ts(2024, 1, 1))]
    H.record_history(spark, scratch, sources(spark, old), first=True)
    tables = [read_version(spark, H.record_history(spark, scratch, sources(spark, late))) for _ in range(2)]
    assert rows_of(tables[0]["users_history"]) == rows_of(tables[1]["users_history"])
    got = {tuple(r)[1:3] + (r.is_current,) for r in H.dimension_history(tables[1]).collect()}
    assert got == {("u", 1, False), ("u", 2, True), ("v", 1, True)}
