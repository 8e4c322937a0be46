"""Places within walking distance."""

from __future__ import annotations

import decimal
import itertools
import math

import pytest

from haunts.plans import nearby as P
from tests.conftest import data_dir, sql_rows, write_sources
from tests.fixtures import place, ts


def rounded(rows):
    return sorted((a, b, round(d, 4)) for a, b, d in rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, folder):
    d = data_dir(folder)
    assert rounded(P.nearby_places_job(spark, d).collect()) == rounded(sql_rows(d, P.NEARBY_PLACES_SQL))


def at(pid, lat, lon, **kw):
    exact = lambda x: None if x is None else decimal.Decimal(str(x))
    return place(pid, latitude=exact(lat), longitude=exact(lon), **kw)


def metres(a, b):
    """Great-circle distance from the angle between two points in space."""
    xyz = [(math.cos(p) * math.cos(q), math.cos(p) * math.sin(q), math.sin(p))
           for p, q in ([math.radians(float(x)) for x in (r["latitude"], r["longitude"])] for r in (a, b))]
    return 2 * P.EARTH_RADIUS * math.asin(math.dist(*xyz) / 2)


def test_poles_meridian_and_crowds_match_brute_force(spark, scratch):
    rows = [at(f"n{i}", 89.995 + i / 2000, lon) for i, lon in enumerate((0, 90, -90, 180))]
    rows += [at(f"m{i}", i / 300, lon) for i, lon in enumerate((179.998, -179.998, 180, -180))]
    rows += [at(f"c{i}{j}", 25 + i / 250, 121.5 + j / 250) for i in range(7) for j in range(7)]
    d = write_sources(spark, scratch, {"places": rows + rows[:3]})
    want = {(a["id"], b["id"]) if a["id"] < b["id"] else (b["id"], a["id"])
            for a, b in itertools.combinations(rows, 2) if metres(a, b) <= 1000}
    found = P.nearby_places_job(spark, d).collect()
    assert {(r.place_a_id, r.place_b_id) for r in found} == want and len(found) == len(want) > 50


def test_latest_valid_position_counts(spark, scratch):
    rows = [at("a", 10, 10), at("b", 50, 50), at("b", 10, 10, updated_at=ts(2024, 1, 1)), at("c", None, 10), at("d", 95, 10),
            at("e", 10, 10), at("e", None, None, updated_at=ts(2024, 1, 1))]
    d = write_sources(spark, scratch, {"places": rows})
    assert [tuple(r) for r in P.nearby_places_job(spark, d).collect()] == [("a", "b", 0.0)]
    d = write_sources(spark, scratch, {"places": []})
    assert P.nearby_places_job(spark, d).count() == 0
