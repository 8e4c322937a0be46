"""Similarity and network jobs: reference SQL and hand-worked cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from haunts.plans import network as N
from haunts.plans.star import load_star
from tests.conftest import data_dir, rows_of, sql_rows

CASES = [
    (N.user_place_edges_job, N.USER_PLACE_EDGES_SQL), (N.active_users_job, N.ACTIVE_USERS_SQL),
    (N.user_similarity_job, N.USER_SIMILARITY_SQL), (N.similarity_histogram_job, N.SIMILARITY_HISTOGRAM_SQL),
    (N.place_cooccurrence_job, N.PLACE_COOCCURRENCE_SQL), (N.top_places_job, N.TOP_PLACES_SQL),
    (N.top_place_pairs_job, N.TOP_PLACE_PAIRS_SQL), (N.similarity_matrix_job, N.SIMILARITY_MATRIX_SQL),
    (N.top_place_similarity_job, N.TOP_PLACE_SIMILARITY_SQL), (N.network_nodes_job, N.NETWORK_NODES_SQL),
    (N.network_edges_job, N.NETWORK_EDGES_SQL), (N.prominent_nodes_job, N.PROMINENT_NODES_SQL),
    (N.network_summary_job, N.NETWORK_SUMMARY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert rows_of(job(spark, d)) == sql_rows(d, sql)


def test_histogram_bounds(spark):
    sims = spark.createDataFrame([(0.0,), (1.0,), (0.5,)], "jaccard_similarity double")
    got = {r.bin: r.pairs for r in N.similarity_histogram(sims).collect()}
    assert got[0] == 1 and got[24] == 1 and got[12] == 1 and sum(got.values()) == 3 and len(got) == 25
    same = spark.createDataFrame([(0.25,), (0.25,)], "jaccard_similarity double")
    rows = {r.bin: (r.pairs, r.bin_start) for r in N.similarity_histogram(same).collect()}
    assert rows[12][0] == 2 and rows[0][1] == pytest.approx(0.25 - 0.5)
    empty = spark.createDataFrame([], "jaccard_similarity double")
    assert N.similarity_histogram(empty).count() == 0


def test_prominent_threshold_interpolates(spark):
    nodes = spark.createDataFrame([(f"p{i}", f"n{i}", i) for i in range(1, 11)],
                                  "place_id string, place_name string, savers long")
    got = N.prominent_nodes(nodes).collect()
    assert {r.savers for r in got} == {8, 9, 10} and got[0].threshold == pytest.approx(7.3)


def test_matrix_keeps_places_with_the_same_name_apart(spark):
    pairs = spark.createDataFrame([("a", "b", 0.5, "Same", "Same")],
                                  "place_a_id string, place_b_id string, similarity double, "
                                  "place_a_name string, place_b_name string")
    cells = {(r.row_place_id, r.col_place_id): r.similarity for r in N.similarity_matrix(pairs).collect()}
    assert cells == {("a", "a"): 0.0, ("a", "b"): 0.5, ("b", "a"): 0.5, ("b", "b"): 0.0}


def test_similarities_are_in_range(spark):
    d = data_dir("sf0.01")
    sims = N.user_similarity_job(spark, d)
    bad = sims.where((F.col("jaccard_similarity") <= 0) | (F.col("jaccard_similarity") > 1)
                     | (F.col("user_a_id") >= F.col("user_b_id")) | (F.col("common_places") < 3))
    assert bad.count() == 0


def test_top_places_break_ties_by_lowest_id(spark, scratch):
    from haunts.plans.star import build_star
    from haunts.sources.tables import scan_sources
    from tests import fixtures as fx
    from tests.conftest import write_sources

    # Three places saved by one user each: a three-way tie; k = 2 keeps the two lowest ids.
    users = [fx.user(f"u{i}") for i in range(3)]
    contents = [fx.content(f"c{i}") for i in range(3)]
    places = [fx.place(p) for p in ("p3", "p1", "p2")]
    saves = [fx.save(f"u{i}", f"c{i}") for i in range(3)]
    links = [fx.link("c0", "p3"), fx.link("c1", "p1"), fx.link("c2", "p2")]
    write_sources(spark, scratch, fx.tables(users=users, contents=contents, places=places, saves=saves,
                                            links=links))
    star = build_star(scan_sources(spark, scratch))
    assert [r.place_id for r in N.top_places(star, k=2).orderBy("rank").collect()] == ["p1", "p2"]


def test_jaccard_rounds_half_up(spark):
    from haunts.functions.columns import jaccard

    df = spark.createDataFrame([(1, 16, 17)], "c long, a long, b long")
    assert df.select(jaccard(F.col("c"), F.col("a"), F.col("b"))).first()[0] == 0.0313


@pytest.mark.parametrize("pairs", [N.user_similarity, N.place_cooccurrence])
def test_pairs_are_not_shuffled(spark, pairs):
    found = pairs(load_star(spark, data_dir("sf0.001")))
    plan = found._jdf.queryExecution().executedPlan().toString()
    after, counting, _ = plan.partition("FlatMapGroupsInArrow")
    assert counting and "Exchange" not in after and "Join" not in after


def test_histogram_reads_the_pairs_once(spark):
    sims = spark.range(100).select((F.col("id") / 100).alias("jaccard_similarity"))
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    found = N.similarity_histogram(sims.mapInArrow(counted, sims.schema))
    assert sum(r.pairs for r in found.collect()) == 100 and read.value == 100


def test_place_groups_store_no_pairs(spark):
    from haunts.plans.star import build_star
    from haunts.sources.tables import scan_sources

    star = build_star(scan_sources(spark, data_dir("sf0.001")))
    N.place_groups(star)
    assert not [name for name in star._derived if name.startswith("place_pairs")]
