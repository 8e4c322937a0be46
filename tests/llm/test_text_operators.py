"""Text operators against brute force, on small made-up rows and on the test tables."""

from __future__ import annotations

import hashlib
import itertools
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from haunts.llm import decontaminate, quality, simhash, substrings
from haunts.operators.components import connected_components
from haunts.session import Workspace
from tests.conftest import data_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def frame(spark, texts, schema="doc_id long, text string"):
    return spark.createDataFrame(list(texts), schema)


@pytest.fixture(scope="module")
def prose():
    """Invented word sequences: copies, near copies, shared passages and odd texts."""
    rng = np.random.default_rng(5)
    words = np.array([f"w{i}" for i in range(400)])
    texts = [" ".join(rng.choice(words, rng.integers(1, 120))) for _ in range(60)]
    passage = " ".join(rng.choice(words, 45))
    for i in range(0, 40, 4):
        cut = texts[i].split()
        texts.append(" ".join([*cut[:20], passage, *cut[20:]]))
        texts.append(texts[i].replace("w1", "W1", 1))
    texts += [texts[3]] * 5 + [None, "", "  \n ", "one", "a b c", "same " * 70, "x y 　 é\tz", "word " * 3000]
    return [(i * 7 % 1009, t) for i, t in enumerate(texts)]


def brute_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(ids, linked):
    label = {i: i for i in ids}

    def find(i):
        while label[i] != i:
            i = label[i]
        return i

    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        label[b] = a
    return {i: find(i) for i in ids}


@pytest.mark.parametrize("tile_rows", [7, 10_000])
def test_simhash_groups_equal_all_pairs(spark, prose, tile_rows):
    got = {r.doc_id: (r.fingerprint, r.component_id)
           for r in simhash.simhash_groups(frame(spark, prose), tile_rows=tile_rows).collect()}
    prints = {i: brute_fingerprint(t) for i, t in prose}
    want = components(prints, [(a, b) for a, b in itertools.combinations(prints, 2)
                               if (prints[a] ^ prints[b]).bit_count() <= 4])
    assert got == {i: (f"{prints[i]:016x}", want[i]) for i in prints}


def test_simhash_of_empty_and_null_rows(spark):
    assert simhash.simhash_groups(frame(spark, [])).count() == 0
    rows = simhash.simhash_groups(frame(spark, [(None, "a b"), (3, "a b"), (3, "a b"), (None, "q r s t u v")])).collect()
    assert sorted((r.doc_id is None, r.component_id or -1) for r in rows) == [(False, 3), (False, 3), (True, -1), (True, 3)]


def test_components_of_a_long_chain_and_a_hub(spark, scratch):
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 540)] + [(7, 7), (160, 9)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), Workspace(spark, "chain"))
    want = components(range(600), links)
    assert {(r.node, r.component) for r in found.collect()} == {(i, c) for i, c in want.items() if i != c}


def brute_contamination(text, items, size=10):
    words = lambda t: re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").encode().lower())
    doc, hit, names = words(text), set(), set()
    for name, item in items:
        item = words(item)
        n = min(size, len(item))
        windows = {tuple(item[i:i + n]) for i in range(len(item) - n + 1)} if item else set()
        for i in range(len(doc) - n + 1 if windows else 0):
            if tuple(doc[i:i + n]) in windows:
                hit |= set(range(i, i + n))
                names.add(str(name))
    return len(doc), len(hit), len(names), hashlib.sha256(",".join(sorted(names)).encode()).hexdigest(), bool(hit)


@pytest.mark.parametrize("words_per_pass", [1_000_000, 40])
def test_contamination_equals_brute_force(spark, prose, words_per_pass, monkeypatch):
    texts = dict(prose)
    items = [(10, texts[21]), (9, "W5, w7!"), (10, texts[21]), (100, " ".join((texts[35] or "").split()[3:30])), (4, None),
             (5, "..."), (6, "É z")]
    monkeypatch.setattr(decontaminate.find_passages, "__defaults__", (10, words_per_pass, "found"))
    got = decontaminate.contamination(frame(spark, prose), frame(spark, items, "item_id long, text string"))
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == {i: brute_contamination(t, items) for i, t in prose}


def test_decontaminate_removes_documents_or_spans(spark):
    docs = frame(spark, [(1, "Keep this. One TWO, three! And that.", "x"), (2, "nothing of it", "y"), (3, None, "z")],
                 "doc_id long, text string, found string")
    items = frame(spark, [(1, "one two three")], "item_id long, text string")
    assert {r.doc_id for r in decontaminate.decontaminate(docs, items).collect()} == {2, 3}
    cut = {r.doc_id: r.text for r in decontaminate.decontaminate(docs, items, spans_only=True).collect()}
    assert cut == {1: "Keep this.  , ! And that.", 2: "nothing of it", 3: None}
    assert decontaminate.decontaminate(docs, items.limit(0)).columns == docs.columns


def brute_repeats(docs, n=20):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in docs}
    first, gone = {}, defaultdict(set)
    for i in sorted(words):
        for s in range(len(words[i]) - n + 1):
            window = tuple(words[i][s:s + n])
            if window in first:
                gone[i] |= set(range(s, s + n))
            else:
                first[window] = s
    return {i: (len(w), len(gone[i]), " ".join(x for k, x in enumerate(w) if k not in gone[i])) for i, w in words.items()}


def test_repeated_passages_equal_brute_force(spark, prose):
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in substrings.remove_repeats(frame(spark, prose)).collect()}
    assert got == brute_repeats(prose)


def test_repeated_passages_of_documents(spark):
    docs = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").select("doc_id", "text")
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in substrings.remove_repeats(docs).collect()}
    assert got == brute_repeats([tuple(r) for r in docs.collect()])


def test_repeats_of_empty_and_null_rows(spark):
    text = " ".join(map(str, range(30)))
    assert substrings.remove_repeats(frame(spark, [])).count() == 0
    rows = substrings.remove_repeats(frame(spark, [(None, text), (2, text), (2, text), (5, text)])).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in rows) == [(0, 0), (2, 0), (2, 0), (5, 30)]


def test_quality_on_held_out_documents(spark):
    folder = data_dir("sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    rows = quality.quality_scores(docs, labels).where("held_out").join(labels, "doc_id").select(
        "doc_id", "score", "predicted", "quality").collect()
    assert all(zlib.crc32(str(r.doc_id).encode()) % 4 == 2 and 0 <= r.score <= 1 for r in rows)
    good, bad = ([r.predicted for r in rows if r.quality == q] for q in (1, 0))
    assert sum(good) / len(good) > 0.97 and 1 - sum(bad) / len(bad) > 0.9


def test_quality_learns_from_whole_texts(spark):
    """Made-up texts that differ only in their first quarter; the rest is the same kind of filling."""
    rng = np.random.default_rng(8)
    words = {k: ["".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 8)) for _ in range(400)] for k in ("good", "poor", "filling")}
    some = lambda kind, n: " ".join(rng.choice(words[kind], n))
    texts = [(i, some(("good", "poor")[i % 2], 300) + " " + some("filling", 900)) for i in range(120)]
    model = quality.fit_quality(frame(spark, texts[:80]), spark.createDataFrame(
        [(i, 1 - i % 2) for i in range(80)], "doc_id long, quality int"), dictionary_bytes=32 * 1024)
    assert all((model.score(t) > 0.5) == (i % 2 == 0) for i, t in texts[80:])


def test_quality_without_labels_or_text(spark):
    docs = frame(spark, [(1, None), (2, ""), (3, "some text")])
    labels = frame(spark, [(1, 1), (9, None)], "doc_id long, quality int")
    assert [r.predicted for r in quality.quality_scores(docs, labels).collect()] == [1, 1, 1]
    assert [r.predicted for r in quality.quality_scores(docs, labels.limit(0)).collect()] == [1, 1, 1]
