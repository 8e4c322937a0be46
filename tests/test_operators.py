"""Generic operators: latest row per key, gap-free numbering, overlap pairs."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict

from pyspark.sql import Window
from pyspark.sql import functions as F

from haunts.operators.dedup import latest_per_key
from haunts.operators.numbering import number_rows


def test_latest_per_key_keeps_whole_latest_row(spark):
    df = spark.createDataFrame(
        [("a", 1, "old"), ("a", 3, "new"), ("a", 2, "mid"), ("b", 5, "only"), ("b", 5, "only"), (None, 1, "n")],
        "k string, updated_at int, v string")
    got = {tuple(r) for r in latest_per_key(df, ["k"]).collect()}
    assert got == {("a", 3, "new"), ("b", 5, "only"), (None, 1, "n")}


def test_number_rows_matches_row_number(spark):
    rnd = random.Random(7)
    data = [(rnd.choice(["x", "y", None, "zz", "é", "😀"]), rnd.randint(0, 50)) for _ in range(500)]
    df = spark.createDataFrame(data, "s string, n int").repartition(7)
    got = number_rows(df, ["s", "n"], num_partitions=5)
    ids = sorted(r.id for r in got.collect())
    assert ids == list(range(1, len(data) + 1))
    want = df.select(F.row_number().over(Window.orderBy(F.col("s").asc_nulls_first(), "n")).alias("id"), "s", "n")
    # Equal (s, n) rows are interchangeable, so compare the multiset of (id, s, n).
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))


def test_number_rows_on_empty_input(spark):
    df = spark.createDataFrame([], "k string")
    assert number_rows(df, ["k"]).count() == 0


def brute_pairs(edges, min_common, min_size):
    sets = defaultdict(set)
    for ent, el in edges:
        sets[ent].add(el)
    keep = {k: v for k, v in sets.items() if len(v) >= max(min_size, min_common)}
    out = set()
    for a, b in itertools.combinations(sorted(keep), 2):
        common = len(keep[a] & keep[b])
        if common >= min_common:
            out.add((a, b, common, len(keep[a]), len(keep[b])))
    return out


def test_skew_safe_join_equals_plain_join(spark):
    from haunts.operators.joins import skew_safe_join

    rnd = random.Random(5)
    # Key 0 holds most left rows; key None never matches; key 7 has no right rows.
    left = [(0 if rnd.random() < 0.6 else rnd.choice([1, 2, 3, 7, None]), i) for i in range(400)]
    right = [(k, f"r{k}-{j}") for k in (0, 1, 2, 3, 9) for j in range(rnd.randint(1, 3))]
    ldf = spark.createDataFrame(left, "k int, v int")
    rdf = spark.createDataFrame(right, "k int, w string")
    for how in ("inner", "left"):
        got = Counter(map(tuple, skew_safe_join(ldf, rdf, "k", how, max_hot_keys=10, salt=4)
                          .select("k", "v", "w").collect()))
        want = Counter(map(tuple, ldf.join(rdf, "k", how).select("k", "v", "w").collect()))
        assert got == want, how
