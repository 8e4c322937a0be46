"""User similarity, place co-occurrence and the place network.

All pair work runs on surrogate keys. Source ids order the found pairs:
surrogate keys don't follow source ids once a dimension has taken in newer rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haunts.functions.columns import jaccard
from haunts.operators.components import connected_components
from haunts.operators.joins import skew_safe_join
from haunts.operators.pairs import overlap_pairs
from haunts.plans.star import STAR_SQL, Star, load_star
from haunts.session import Workspace, materialize

MIN_PLACES = 5
MIN_COMMON = 3
TOP_PLACES = 50
TOP_PAIRS = 50
HISTOGRAM_BINS = 25
EDGE_THRESHOLD = 0.30
PROMINENT_QUANTILE = 0.7


def _shared(star: Star, name: str, build) -> DataFrame:
    """``build(star)`` written once per star and read back by every later job."""
    return star.once(name, lambda: materialize(build(star), name))


def place_edges(star: Star) -> DataFrame:
    """Distinct (user key, place key) pairs of the fact, materialized once per star.

    ``distinct`` runs as a partial aggregation, so the fan-out over
    properties and repeated saves collapses inside each map task.
    """
    return _shared(star, "place_edges", lambda s: s.interactions.where(F.col("place_id").isNotNull())
                   .select("user_id", "place_id").distinct())


def _user_src(star: Star, key: str, out: str) -> DataFrame:
    return star.users.select(F.col("id").alias(key), F.col("source_user_id").alias(out))


def _place_src(star: Star, key: str, out: str, name: str | None = None, country: str | None = None) -> DataFrame:
    cols = [F.col("id").alias(key), F.col("source_place_id").alias(out)]
    if name:
        cols.append(F.col("english_display_name").alias(name))
    if country:
        cols.append(F.col("country_code").alias(country))
    return star.places.select(*cols)


def user_place_edges(star: Star) -> DataFrame:
    """Which places each user has saved, as source ids."""
    e = place_edges(star)
    return (e.join(_user_src(star, "user_id", "u"), "user_id").join(_place_src(star, "place_id", "p"), "place_id")
            .select(F.col("u").alias("user_id"), F.col("p").alias("place_id")))


def active_users(star: Star, min_places: int = MIN_PLACES) -> DataFrame:
    """Users with at least ``min_places`` distinct places, with their count."""
    counts = place_edges(star).groupBy("user_id").agg(F.count(F.lit(1)).alias("place_count"))
    return (counts.where(F.col("place_count") >= min_places).join(_user_src(star, "user_id", "u"), "user_id")
            .select(F.col("u").alias("user_id"), "place_count"))


def _in_order(a: str, b: str, first: str, second: str) -> list[Column]:
    """The two source ids of a pair, the smaller one first."""
    return [F.least(a, b).alias(first), F.greatest(a, b).alias(second)]


def similar_users(star: Star, min_places: int = MIN_PLACES, min_common: int = MIN_COMMON, named: bool = False) -> DataFrame:
    """Pairs of :func:`user_similarity` by surrogate key: a, b, common_places and jaccard_similarity.

    ``named`` adds source ids as name_a and name_b. The number of pairs grows
    with the square of the users, so they are passed on and never stored.
    """
    pairs = overlap_pairs(place_edges(star), "user_id", "place_id", min_common, min_size=min_places,
                          names=_user_src(star, "user_id", "name") if named else None)
    return pairs.select("a", "b", F.col("common").alias("common_places"),
                        jaccard(F.col("common"), F.col("size_a"), F.col("size_b")).alias("jaccard_similarity"),
                        *(["name_a", "name_b"] if named else []))


def user_similarity(star: Star, min_places: int = MIN_PLACES, min_common: int = MIN_COMMON) -> DataFrame:
    """Active user pairs with ``min_common`` shared places, scored by Jaccard (4 decimals, half up)."""
    return similar_users(star, min_places, min_common, named=True).select(
        *_in_order("name_a", "name_b", "user_a_id", "user_b_id"), "common_places", "jaccard_similarity")


def similarity_histogram(similarity: DataFrame, bins: int = HISTOGRAM_BINS,
                         value: str = "jaccard_similarity") -> DataFrame:
    """Pairs per equal-width bin between the observed minimum and maximum.

    Values are binned as integer ten-thousandths; the maximum falls in the
    last bin and a constant column in the middle one. Empty bins are 0; no
    rows when there are no pairs.
    """
    # The pairs are read once; what they leave is a row per value, at most 10,001 of them.
    v = materialize(similarity.groupBy(F.round(F.col(value) * 10000).cast("long").alias("v")).agg(
        F.count(F.lit(1)).alias("n")), "similarity_values")
    # One scalar subquery; Spark reuses it wherever a field is referenced.
    stats = v.agg(F.struct(F.min("v").alias("lo"), F.max("v").alias("hi"),
                           F.coalesce(F.sum("n"), F.lit(0)).alias("n")).alias("s")).scalar()
    lo, hi, n = stats["lo"], stats["hi"], stats["n"]
    span = hi - lo
    b = (F.when(span > 0, F.least(F.lit(bins - 1), F.floor((F.col("v") - lo) * bins / span)).cast("int"))
         .otherwise(F.lit(bins // 2)))
    counts = v.select(b.cast("int").alias("bin"), "n").groupBy("bin").agg(F.sum("n").alias("pairs"))
    spark = similarity.sparkSession
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin")).where(n > 0)
    lo_d, span_d = lo.cast("double"), span.cast("double")
    start = F.when(span > 0, lo_d / 10000 + F.col("bin") * span_d / (bins * 10000)).otherwise(
        lo_d / 10000 - 0.5 + F.col("bin") / F.lit(float(bins)))
    width = F.when(span > 0, span_d / (bins * 10000)).otherwise(F.lit(1.0 / bins))
    return (all_bins.join(counts, "bin", "left")
            .select("bin", start.alias("bin_start"), (start + width).alias("bin_end"),
                    F.coalesce(F.col("pairs"), F.lit(0)).cast("long").alias("pairs")))


def place_pair_counts(star: Star, min_common: int = MIN_COMMON) -> DataFrame:
    """Places ``a`` and ``b`` with ``min_common`` shared savers: ``common``, and the savers of each."""
    return _shared(star, f"place_pairs_{min_common}", lambda s: overlap_pairs(
        place_edges(s), "place_id", "user_id", min_common, min_size=min_common))


def place_cooccurrence(star: Star, min_common: int = MIN_COMMON) -> DataFrame:
    """Place pairs with ``min_common`` shared savers, scored by Jaccard of their saver sets."""
    pairs = overlap_pairs(place_edges(star), "place_id", "user_id", min_common, min_size=min_common,
                          names=_place_src(star, "place_id", "name"))
    return pairs.select(*_in_order("name_a", "name_b", "place_a_id", "place_b_id"), F.col("common").alias("co_savers"),
                        jaccard(F.col("common"), F.col("size_a"), F.col("size_b")).alias("similarity"))


def place_groups(star: Star, threshold: float = EDGE_THRESHOLD, min_common: int = MIN_COMMON) -> DataFrame:
    """Groups of places that the same people save: place_id, group_id and group_size.

    Co-occurring places of similarity ``threshold`` or more are linked, and a
    group is all that can be reached over links. It is named by its smallest
    place id. Places without a link are in no group.
    """
    # Pairs may grow much faster than places, so only those that are linked are stored.
    pairs = overlap_pairs(place_edges(star), "place_id", "user_id", min_common, min_size=min_common)
    links = pairs.where(jaccard(F.col("common"), F.col("size_a"), F.col("size_b")) >= threshold).select("a", "b")
    work = Workspace(star.users.sparkSession, "place_groups")
    found = connected_components(links, work)
    members = found.union(found.select("component", "component").distinct())
    members = work.write(members.join(_place_src(star, "node", "place_id"), "node").select("place_id", "component"), "members")
    groups = members.groupBy("component").agg(
        F.min("place_id").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
    # Most places may end up in one group.
    return skew_safe_join(members, groups, "component").select("place_id", "group_id", "group_size")


def _ranked(df: DataFrame, k: int, *order: Column) -> DataFrame:
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def _top_place_keys(star: Star, k: int = TOP_PLACES) -> DataFrame:
    savers = place_edges(star).groupBy("place_id").agg(F.count(F.lit(1)).alias("savers_cnt"))
    savers = savers.join(_place_src(star, "place_id", "source"), "place_id")
    return _ranked(savers, k, F.col("savers_cnt").desc(), F.col("source").asc()).drop("source")


def top_places(star: Star, k: int = TOP_PLACES) -> DataFrame:
    """The ``k`` places with most distinct savers; ties by source id."""
    top = F.broadcast(_top_place_keys(star, k))  # k rows
    return (top.join(_place_src(star, "place_id", "p", "place_name", "country_code"), "place_id")
            .select("rank", F.col("p").alias("place_id"), "place_name", "country_code", "savers_cnt"))


def top_place_pairs(star: Star, k: int = TOP_PAIRS, min_common: int = MIN_COMMON) -> DataFrame:
    """The ``k`` most similar co-occurring place pairs, with names and place a's country."""
    top = _ranked(place_cooccurrence(star, min_common), k, F.col("similarity").desc(), F.col("place_a_id").asc(),
                  F.col("place_b_id").asc())
    names = star.places.select(F.col("source_place_id").alias("place_a_id"),
                               F.col("english_display_name").alias("place_a_name"), F.col("country_code").alias("country"))
    others = names.select(F.col("place_a_id").alias("place_b_id"), F.col("place_a_name").alias("place_b_name"))
    # The list of k pairs is the small side of both joins.
    named = F.broadcast(top).join(names, "place_a_id")
    return (F.broadcast(named).join(others, "place_b_id")
            .select("rank", "place_a_id", "place_b_id", "co_savers", "similarity", "place_a_name",
                    "place_b_name", "country"))


def similarity_matrix(pairs: DataFrame) -> DataFrame:
    """Dense symmetric matrix over the places of ``pairs``, long form, diagonal 0.

    ``pairs`` is a top-k list, so the node set holds at most ``2k`` places.
    Each node gets an index; every row node enumerates the column indices
    and looks the column node up by index, which yields the n * n cells.
    """
    nodes = (pairs.select(F.col("place_a_id").alias("id"), F.col("place_a_name").alias("name"))
             .unionByName(pairs.select(F.col("place_b_id").alias("id"), F.col("place_b_name").alias("name")))
             .distinct())
    # At most 2k rows reach these windows.
    nodes = nodes.select("id", "name", (F.row_number().over(Window.orderBy("id")) - 1).alias("idx"),
                         F.count(F.lit(1)).over(Window.partitionBy()).alias("n"))
    cells = nodes.select(F.col("id").alias("row_place_id"), F.col("name").alias("row_place_name"),
                         F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("idx"))
    cells = cells.join(nodes.select(F.col("idx"), F.col("id").alias("col_place_id"),
                                    F.col("name").alias("col_place_name")), "idx")
    both = (pairs.select(F.col("place_a_id").alias("r"), F.col("place_b_id").alias("c"), "similarity")
            .unionByName(pairs.select(F.col("place_b_id").alias("r"), F.col("place_a_id").alias("c"), "similarity")))
    out = cells.join(both, (F.col("row_place_id") == F.col("r")) & (F.col("col_place_id") == F.col("c")), "left")
    return out.select("row_place_id", "col_place_id", "row_place_name", "col_place_name",
                      F.when(F.col("row_place_id") == F.col("col_place_id"), F.lit(0.0))
                      .otherwise(F.coalesce(F.col("similarity"), F.lit(0.0))).alias("similarity"))


def _top_similarity_keys(star: Star, k: int = TOP_PLACES) -> DataFrame:
    def build(s: Star) -> DataFrame:
        top = _top_place_keys(s, k).select("place_id")
        # The top list has at most k rows, which bounds the broadcast.
        edges = place_edges(s).join(F.broadcast(top), "place_id", "left_semi")
        return overlap_pairs(edges, "place_id", "user_id", 1)

    pairs = _shared(star, f"top_place_pairs_{k}", build)
    return pairs.select("a", "b", F.col("common").alias("co_savers"),
                        jaccard(F.col("common"), F.col("size_a"), F.col("size_b")).alias("similarity"))


def top_place_similarity(star: Star, k: int = TOP_PLACES) -> DataFrame:
    """Similarity of every pair of the ``k`` most-saved places sharing a saver."""
    return (_top_similarity_keys(star, k).join(_place_src(star, "a", "name_a"), "a").join(_place_src(star, "b", "name_b"), "b")
            .select(*_in_order("name_a", "name_b", "place_a_id", "place_b_id"), "co_savers", "similarity"))


def network_nodes(star: Star, k: int = TOP_PLACES) -> DataFrame:
    """Every top place with savers, country (NULL as ``UNKNOWN``) and a 0-based country index."""
    top = top_places(star, k)
    country = F.coalesce(F.col("country_code"), F.lit("UNKNOWN"))
    nodes = top.select("place_id", "place_name", F.col("savers_cnt").alias("savers"), country.alias("country"))
    # At most k rows reach this window.
    return nodes.withColumn("country_index", (F.dense_rank().over(Window.orderBy("country")) - 1).cast("int"))


def network_edges(star: Star, threshold: float = EDGE_THRESHOLD, k: int = TOP_PLACES) -> DataFrame:
    """Top-place pairs whose rounded similarity reaches ``threshold``; each pair once, a < b."""
    sims = top_place_similarity(star, k).where(F.col("similarity") >= threshold)
    nodes = F.broadcast(network_nodes(star, k).select("place_id"))
    return (sims.join(nodes.withColumnRenamed("place_id", "place_a_id"), "place_a_id", "left_semi")
            .join(nodes.withColumnRenamed("place_id", "place_b_id"), "place_b_id", "left_semi")
            .select("place_a_id", "place_b_id", F.col("similarity").alias("weight")))


def prominent_nodes(nodes: DataFrame, q: float = PROMINENT_QUANTILE) -> DataFrame:
    """Nodes whose saver count reaches the linearly interpolated ``q`` quantile."""
    threshold = nodes.agg(F.percentile(F.col("savers").cast("double"), q)).scalar()
    return (nodes.select("place_id", "place_name", "savers", threshold.alias("threshold"))
            .where(F.col("savers") >= F.col("threshold")))


def network_summary(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Node and edge counts of the network."""
    return nodes.agg(F.count(F.lit(1)).alias("nodes")).select(
        "nodes", edges.agg(F.count(F.lit(1))).scalar().alias("edges"))


# Jobs over a folder of source tables.

def user_place_edges_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return user_place_edges(load_star(spark, source_dir))


def active_users_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return active_users(load_star(spark, source_dir))


def user_similarity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return user_similarity(load_star(spark, source_dir))


def similarity_histogram_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return similarity_histogram(similar_users(load_star(spark, source_dir), MIN_PLACES, MIN_COMMON))


def place_cooccurrence_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return place_cooccurrence(load_star(spark, source_dir))


def place_groups_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return place_groups(load_star(spark, source_dir))


def top_places_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_places(load_star(spark, source_dir))


def top_place_pairs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_place_pairs(load_star(spark, source_dir))


def similarity_matrix_job(spark: SparkSession, source_dir: str) -> DataFrame:
    # The matrix reads its (at most 50-row) pair list three times; write it once.
    return similarity_matrix(materialize(top_place_pairs(load_star(spark, source_dir)), "top_place_pairs"))


def top_place_similarity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_place_similarity(load_star(spark, source_dir))


def network_nodes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return network_nodes(load_star(spark, source_dir))


def network_edges_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return network_edges(load_star(spark, source_dir))


def prominent_nodes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return prominent_nodes(network_nodes(load_star(spark, source_dir)))


def network_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    star = load_star(spark, source_dir)
    return network_summary(network_nodes(star), network_edges(star))


# Reference SQL (DuckDB) over the seven source tables. These use the naive
# self-join on the shared element, which is fine at test sizes. Jaccard is
# rounded half up with integer arithmetic, which matches Spark's ``round``.

_EDGES_SQL = """, edges AS (
  SELECT DISTINCT source_user_id AS u, source_place_id AS p FROM fact WHERE source_place_id IS NOT NULL
)"""

_JACCARD = "((20000 * {c} + ({na} + {nb} - {c})) // (2 * ({na} + {nb} - {c}))) / 10000.0"

USER_PLACE_EDGES_SQL = STAR_SQL + _EDGES_SQL + " SELECT u AS user_id, p AS place_id FROM edges"

ACTIVE_USERS_SQL = STAR_SQL + _EDGES_SQL + """
SELECT u AS user_id, count(*) AS place_count FROM edges GROUP BY u HAVING count(*) >= 5"""

_USER_SIM = _EDGES_SQL + """,
act AS (SELECT u, count(*) AS n FROM edges GROUP BY u HAVING count(*) >= 5),
ae AS (SELECT e.u, e.p, act.n FROM edges e JOIN act USING (u)),
usim AS (
  SELECT a.u AS user_a_id, b.u AS user_b_id, count(*) AS common_places,
         """ + _JACCARD.format(c="count(*)", na="a.n", nb="b.n") + """ AS jaccard_similarity
  FROM ae a JOIN ae b ON a.p = b.p AND a.u < b.u
  GROUP BY a.u, b.u, a.n, b.n HAVING count(*) >= 3
)"""

USER_SIMILARITY_SQL = STAR_SQL + _USER_SIM + " SELECT * FROM usim"

SIMILARITY_HISTOGRAM_SQL = STAR_SQL + _USER_SIM + """,
v AS (SELECT round(jaccard_similarity * 10000)::BIGINT AS v FROM usim),
st AS (SELECT min(v) AS lo, max(v) AS hi, count(*) AS n FROM v),
b AS (SELECT CASE WHEN st.hi > st.lo THEN least(24, floor((v.v - st.lo) * 25 / (st.hi - st.lo))) ELSE 12 END::INTEGER
             AS bin FROM v, st),
bins AS (SELECT range::INTEGER AS bin FROM range(25), st WHERE st.n > 0)
SELECT bins.bin,
       CASE WHEN st.hi > st.lo THEN st.lo / 10000.0 + bins.bin * (st.hi - st.lo) / 250000.0
            ELSE st.lo / 10000.0 - 0.5 + bins.bin / 25.0 END AS bin_start,
       CASE WHEN st.hi > st.lo THEN st.lo / 10000.0 + bins.bin * (st.hi - st.lo) / 250000.0 + (st.hi - st.lo) / 250000.0
            ELSE st.lo / 10000.0 - 0.5 + bins.bin / 25.0 + 1 / 25.0 END AS bin_end,
       (SELECT count(*) FROM b WHERE b.bin = bins.bin) AS pairs
FROM bins, st"""

_PLACE_SIM = _EDGES_SQL + """,
ps AS (SELECT p, count(*) AS s FROM edges GROUP BY p),
pe AS (SELECT e.u, e.p, ps.s FROM edges e JOIN ps USING (p)),
psim AS (
  SELECT a.p AS place_a_id, b.p AS place_b_id, count(*) AS co_savers,
         """ + _JACCARD.format(c="count(*)", na="a.s", nb="b.s") + """ AS similarity
  FROM pe a JOIN pe b ON a.u = b.u AND a.p < b.p
  GROUP BY a.p, b.p, a.s, b.s HAVING count(*) >= 3
)"""

PLACE_COOCCURRENCE_SQL = STAR_SQL + _PLACE_SIM + " SELECT * FROM psim"

_TOP_PLACES = _EDGES_SQL + """,
tp AS (
  SELECT row_number() OVER (ORDER BY count(*) DESC, e.p)::INTEGER AS rank, e.p AS place_id,
         any_value(d.english_display_name) AS place_name, any_value(d.country_code) AS country_code,
         count(*) AS savers_cnt
  FROM edges e JOIN dim_places d ON d.source_place_id = e.p GROUP BY e.p ORDER BY rank LIMIT 50
)"""

TOP_PLACES_SQL = STAR_SQL + _TOP_PLACES + " SELECT * FROM tp"

_TOP_PAIRS = _PLACE_SIM + """,
tpp AS (
  SELECT row_number() OVER (ORDER BY similarity DESC, place_a_id, place_b_id)::INTEGER AS rank, place_a_id,
         place_b_id, co_savers, similarity, a.english_display_name AS place_a_name,
         b.english_display_name AS place_b_name, a.country_code AS country
  FROM psim JOIN dim_places a ON a.source_place_id = place_a_id JOIN dim_places b ON b.source_place_id = place_b_id
  ORDER BY rank LIMIT 50
)"""

TOP_PLACE_PAIRS_SQL = STAR_SQL + _TOP_PAIRS + " SELECT * FROM tpp"

SIMILARITY_MATRIX_SQL = STAR_SQL + _TOP_PAIRS + """,
nodes AS (SELECT DISTINCT place_a_id AS id, place_a_name AS name FROM tpp
          UNION SELECT place_b_id, place_b_name FROM tpp),
both_ways AS (SELECT place_a_id AS r, place_b_id AS c, similarity FROM tpp
              UNION ALL SELECT place_b_id, place_a_id, similarity FROM tpp)
SELECT x.id AS row_place_id, y.id AS col_place_id, x.name AS row_place_name, y.name AS col_place_name,
       CASE WHEN x.id = y.id THEN 0.0 ELSE coalesce(bw.similarity, 0.0) END AS similarity
FROM nodes x CROSS JOIN nodes y LEFT JOIN both_ways bw ON bw.r = x.id AND bw.c = y.id"""

_TOP_SIM = _TOP_PLACES + """,
te AS (SELECT e.u, e.p, tp.savers_cnt AS s FROM edges e JOIN tp ON tp.place_id = e.p),
tsim AS (
  SELECT a.p AS place_a_id, b.p AS place_b_id, count(*) AS co_savers,
         """ + _JACCARD.format(c="count(*)", na="a.s", nb="b.s") + """ AS similarity
  FROM te a JOIN te b ON a.u = b.u AND a.p < b.p GROUP BY a.p, b.p, a.s, b.s
)"""

TOP_PLACE_SIMILARITY_SQL = STAR_SQL + _TOP_SIM + " SELECT * FROM tsim"

_NODES = """,
nodes AS (
  SELECT place_id, place_name, savers_cnt AS savers, coalesce(country_code, 'UNKNOWN') AS country,
         (dense_rank() OVER (ORDER BY coalesce(country_code, 'UNKNOWN')) - 1)::INTEGER AS country_index
  FROM tp
)"""

NETWORK_NODES_SQL = STAR_SQL + _TOP_PLACES + _NODES + " SELECT * FROM nodes"

NETWORK_EDGES_SQL = STAR_SQL + _TOP_SIM + """
SELECT place_a_id, place_b_id, similarity AS weight FROM tsim WHERE similarity >= 0.30"""

PROMINENT_NODES_SQL = STAR_SQL + _TOP_PLACES + _NODES + """
SELECT place_id, place_name, savers, th AS threshold
FROM nodes, (SELECT quantile_cont(savers, 0.7) AS th FROM nodes) WHERE savers >= th"""

NETWORK_SUMMARY_SQL = STAR_SQL + _TOP_SIM + _NODES + """
SELECT (SELECT count(*) FROM nodes) AS nodes, (SELECT count(*) FROM tsim WHERE similarity >= 0.30) AS edges"""

PLACE_GROUPS_SQL = f"""
WITH RECURSIVE links AS (SELECT place_a_id AS a, place_b_id AS b FROM ({PLACE_COOCCURRENCE_SQL}) WHERE similarity >= 0.3),
both_ways AS (FROM links UNION ALL SELECT b, a FROM links),
reach AS (FROM both_ways UNION SELECT r.a, n.b FROM reach r JOIN both_ways n ON n.a = r.b)
SELECT a AS place_id, min(b) AS group_id, count(*) AS group_size FROM reach GROUP BY 1"""
