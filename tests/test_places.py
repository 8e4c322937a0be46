"""Duplicate places and sequences of places."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest

from haunts.plans import duplicates as D
from haunts.plans import sequences
from haunts.plans.star import build_star
from haunts.sources.schemas import SOURCES
from haunts.sources.tables import scan_sources
from tests import fixtures as fx
from tests.conftest import data_dir, sql_rows, write_sources


def places(spark, rows):
    schema = SOURCES["places"].schema
    return spark.createDataFrame([{c: r.get(c) for c in schema.names} for r in rows], schema)


def at(pid, metres, name, zh=None, maps=None):
    """A place so many metres north of one point, where a degree is about 111,195 metres."""
    from decimal import Decimal

    return fx.place(pid, zhtw_display_name=zh, latitude=Decimal(str(25 + metres / 111_195)), longitude=Decimal(121)) | {
        "english_display_name": name, "google_maps_id": maps}


def test_made_up_duplicates_are_found(spark, scratch):
    rows = [at("a", 0, "Blue Door Café"), at("b", 60, "BLUE-DOOR CAFE"), at("c", 120, "Blue Dor Cafe!"),  # a chain: a to c is too far
            at("d", 30, "Red Lantern Inn"), at("e", 160_000, "Blue Door Café"), at("f", 31, "other", "紅燈籠小館"),
            at("g", 32, None, "紅燈籠 小館"), at("h", 5_000, "x1", maps="m"), at("i", 90_000, "y2", maps="m"), at("j", 40, "!?"),
            at("k", 41, "?!", maps=""), at("l", 42, "", maps=""), fx.place("m", name="Blue Door Café")]
    got = {r.place_id: (r.kept_id, r.ids) for r in D.duplicate_places(places(spark, rows)).collect()}
    want = {**{p: ("a", 3) for p in "abc"}, **{p: ("f", 2) for p in "fg"}, **{p: ("h", 2) for p in "hi"}}
    assert got == {r["id"]: want.get(r["id"], (r["id"], 1)) for r in rows}
    links = spark.createDataFrame([("c1", "a"), ("c1", "b"), ("c2", "g"), ("c3", "gone")], "content_id string, place_id string")
    mapping = D.duplicate_places(places(spark, rows))
    assert sorted(map(tuple, D.merge_links(links, mapping).collect())) == [("c1", "a"), ("c2", "f"), ("c3", "gone")]


def test_duplicates_in_a_crowded_block(spark, scratch):
    """300 made-up places within 100 m, a third of them misspelt copies."""
    rng = random.Random(5)
    names = ["".join(rng.choices("abcdefghiklmnoprstuvwz", k=14)) for _ in range(200)]
    copies = [n[:4] + "x" + n[5:] for n in names[:100]]
    rows = [at(f"{i:03}", rng.random() * 90, n) for i, n in enumerate([*names, *copies])]
    got = {r.place_id: r.kept_id for r in D.duplicate_places(places(spark, rows)).collect()}
    assert got == {f"{i:03}": f"{i - 200 if i >= 200 else i:03}" for i in range(300)}


def test_test_tables_hold_the_pairs_that_sql_finds(spark):
    pairs = sql_rows(data_dir("odd"), D.SAME_PLACE_PAIRS_SQL)
    got = {r.place_id: r.kept_id for r in D.merge_duplicate_places_job(spark, data_dir("odd")).collect()}
    assert all(got[a] == got[b] for a, b in pairs)
    assert sum(p != k for p, k in got.items()) <= len(pairs)


def test_sequences_equal_sql(spark):
    d = data_dir("sf0.001")
    got = Counter((tuple(r.place_ids), r.support) for r in sequences.place_sequences_job(spark, d).collect())
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in fx.tables():
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    assert got == Counter((tuple(p), n) for p, n in con.sql(sequences.PLACE_SEQUENCES_SQL).fetchall())


@pytest.mark.parametrize("min_users", [2, 4])
def test_sequences_equal_brute_force(spark, scratch, min_users):
    """Six users save places in made-up orders; one of them saves all, two at the same time."""
    orders = ["abc", "acb", "abdc", "bca", "abcd", "dcba"]
    saves = [fx.save(f"u{i}", f"c{p}", fx.ts(2024, 1, 1 + k - (i == 5 and k == 3))) for i, o in enumerate(orders) for k, p in enumerate(o)]
    d = write_sources(spark, scratch, fx.tables(
        users=[fx.user(f"u{i}") for i in range(6)], contents=[fx.content(f"c{p}") for p in "abcd"], places=[fx.place(p) for p in "abcd"],
        saves=saves + saves[:3], links=[fx.link(f"c{p}", p) for p in "abcd"]))
    when = {}
    for s in saves:
        when[s["user_id"], s["content_id"][1]] = s["created_at"]
    follows = lambda u, seq: all((u, p) in when for p in seq) and all(when[u, a] < when[u, b] for a, b in itertools.pairwise(seq))
    want = {seq: n for k in (2, 3, 4) for seq in itertools.permutations("abcd", k)
            if (n := sum(follows(f"u{i}", seq) for i in range(6))) >= min_users}
    got = sequences.place_sequences(build_star(scan_sources(spark, d)), min_users=min_users).collect()
    assert {tuple(r.place_ids): r.support for r in got} == want and len(got) == len(want)
