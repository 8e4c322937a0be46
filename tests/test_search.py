"""Search in content against SQL and small made-up texts."""

from __future__ import annotations

import pytest

from haunts.plans import search
from haunts.sources.schemas import SOURCES
from tests import fixtures as fx
from tests.conftest import data_dir, rows_of, sql_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_content_for_properties_equals_sql(spark, folder):
    assert rows_of(search.content_for_properties_job(spark, data_dir(folder))) == sql_rows(
        data_dir(folder), search.CONTENT_FOR_PROPERTIES_SQL)


def test_terms_of_mixed_text(spark):
    text = "Best 2024餐廳, l'été-ABC!"
    assert spark.range(1).select(search.terms(search.F.lit(text)).alias("t")).first().t == [
        "best", "2024", "餐", "廳", "l", "été", "abc"]


def test_rare_terms_and_short_texts_come_first(spark, scratch):
    texts = {"a": "noodles noodles and more", "b": "noodles 茶", "c": "noodles", "d": None, "e": "茶館 with a very long description of it"}
    rows = [{c: r.get(c) for c in SOURCES["contents"].columns} for r in (fx.content(i, title=t) for i, t in texts.items())]
    search.write_index(spark.createDataFrame(rows, SOURCES["contents"].schema), f"{scratch}/index")
    index = search.read_index(spark, f"{scratch}/index")
    assert index.n_texts == 4
    queries = spark.createDataFrame([(1, ["noodles", "茶", "茶"]), (2, ["nothing"]), (3, [])], "q int, terms array<string>")
    found = search.search(index, queries, "q", results=2).orderBy("rank").collect()
    # By hand: 1.31, 0.52 and 0.45 for b, c and e. The rare term of e doesn't make up for its length.
    assert [(r.q, r.content_id, r["rank"]) for r in found] == [(1, "b", 1), (1, "c", 2)]
    assert found[1].score == pytest.approx(0.52, abs=0.01)
