"""Site popularity, valid properties, recommendations and rolling active users."""

from __future__ import annotations

import datetime as dt

import pytest
from haunts.plans import network as N
from haunts.plans import warehouse as W
from haunts.plans.star import build_star, load_star
from tests.conftest import data_dir, rows_of, sql_rows
from tests.fixtures import content, place, save, tables, ts, user


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (N.place_groups_job, N.PLACE_GROUPS_SQL),
    (W.delete_content_and_properties_job, W.DELETE_CONTENT_AND_PROPERTIES_SQL),
])
def test_matches_reference_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert rows_of(job(spark, d)) == sql_rows(d, sql)
