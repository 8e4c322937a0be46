"""Repeated runs, resampling and quality rules against brute force, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from haunts.llm import resampling, rules, runs

SCHEMA = "doc_id long, text string, runs string, rank string, kept string"


def frame(spark, texts):
    """Rows whose other columns have the names of results."""
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def prose():
    """Invented texts: ordinary ones, ones that repeat stretches, and odd ones."""
    rng = np.random.default_rng(3)
    words = np.array([f"wort{i}" for i in range(60)] + ["The", "the", "§", "x|y", "ÄÖ", "中文字"])
    texts = []
    for i in range(80):
        text = list(rng.choice(words, rng.integers(1, 90)))
        if i % 3 == 0:
            period = int(rng.integers(1, 9))
            text[5:5] = (text[:period] * 12)[:int(rng.integers(3, 70))]
        texts.append(" ".join(text))
    texts += [texts[3]] * 4 + ["\n".join([texts[5], texts[6], texts[5]]), None, "", " \n\t ", "one", "a " * 30, "a b a b c\x0bd\x85e f",
                               "long " * 20_000, "y" * 70_000 + " z", "#$% " * 40, "WORD " + "LOUD VOICES SAY MORE " * 3]
    return [(i * 13 % 4001, t) for i, t in enumerate(texts)]


def brute_runs(words):
    found = []
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end + q - start
            if length >= max(6, 4 * q) and not any(
                    q % p == 0 and words[start:end + q - p] == words[start + p:end + q] for p in range(1, q)):
                found.append((start, length, q))
            start = max(end, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_of_random_words_equal_brute_force():
    rng = np.random.default_rng(9)
    for _ in range(400):
        words = list(map(int, rng.integers(0, rng.integers(1, 5), 12)))
        while len(words) < rng.integers(1, 100):
            words += (words[-int(rng.integers(1, 12)):] * 9)[:int(rng.integers(1, 60))]
            words += list(map(int, rng.integers(0, 3, rng.integers(0, 5))))
        assert runs.find_runs(np.array(words)) == brute_runs(words)
    with pytest.raises(ValueError, match="four"):
        runs.find_runs(np.arange(9), min_repeats=2)


@pytest.mark.parametrize("at_once", [1, 500, 100_000])
def test_collapsed_texts_equal_brute_force(spark, prose, at_once, monkeypatch):
    monkeypatch.setattr(runs, "WORDS_AT_ONCE", at_once)
    short = [(i, t) for i, t in prose if len(t or "") < 5000]
    got = {r.doc_id: r for r in runs.collapse_runs(frame(spark, short)).collect()}
    for i, text in short:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        found = brute_runs(words)
        gone = {k for s, n, q in found for k in range(s + q, s + n)}
        assert [tuple(r) for r in got[i].runs] == found
        assert got[i].text == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_run_digests(spark, prose):
    rows = runs.run_digests(runs.collapse_runs(frame(spark, [(7, "a b " * 10_000 + "c"), (8, None), (9, "q r s"), (None, "x " * 9)])))
    got = {r.doc_id: tuple(r)[1:] for r in rows.collect()}
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert got == {7: (1, 0, 20_000, 2, 10_000_000, sha("0,20000,2\n"), sha("a b c")), 8: (0, None, None, None, None, sha(""), sha("")),
                   9: (0, None, None, None, None, sha(""), sha("q r s")), None: (1, 0, 9, 1, 9000, sha("0,9,1\n"), sha("x"))}
    assert runs.collapse_runs(frame(spark, [])).count() == 0


def test_crc_matrices_equal_zlib():
    rng = np.random.default_rng(1)
    features = [rng.bytes(int(n)) for n in rng.integers(0, 40, 3000)] + [b"", b"x" * 513, b"x" * 512]
    assert resampling.crc32_of(features).tolist() == [zlib.crc32(f) for f in features]
    assert len(resampling.crc32_of([])) == 0


def brute_resample(docs, target, percent, n=1, buckets=10_000):
    def features(text):
        words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
        return len(words), [zlib.crc32(b" ".join(words[i:i + k])) % buckets for k in range(1, n + 1) for i in range(len(words) - k + 1)]

    found = {i: features(t) for i, t in docs}
    s, t = Counter(b for _, f in found.values() for b in f), Counter(b for x in target for b in features(x)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
    out = {}
    for i, (_, f) in found.items():
        weight, h = sum(map(gain, f)), int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        out[i] = len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
    fit = sorted((i for i in found if found[i][0] >= 20), key=lambda i: (-out[i][2], i))
    rank = {i: r for r, i in enumerate(fit[:percent * len(fit) // 100], 1)}
    return {i: (*v, rank.get(i)) for i, v in out.items()}


@pytest.mark.parametrize(("percent", "max_words", "at_once"), [(10, 1, 200_000), (60, 2, 30)])
def test_resampling_equals_brute_force(spark, prose, percent, max_words, at_once, monkeypatch):
    monkeypatch.setattr(resampling, "WORDS_AT_ONCE", at_once)
    target = [prose[4][1], "wort3 Wort3 the", None]
    got = resampling.resample(frame(spark, prose), frame(spark, list(enumerate(target))), percent, max_words)
    assert {r.doc_id: tuple(r)[1:] for r in got.collect()} == brute_resample(prose, target, percent, max_words)


def test_resampling_of_empty_repeated_and_null_rows(spark):
    text = " ".join(f"w{i}" for i in range(25))
    docs, target = frame(spark, [(5, text), (5, text), (None, text), (6, "few words")]), frame(spark, [(1, "w1 w2")])
    rows = resampling.resample(docs, target, 100).collect()
    assert sorted((r.doc_id or 0, r.rank or 0) for r in rows) == [(0, 3), (5, 1), (5, 2), (6, 0)]
    assert resampling.resample(docs.limit(0), target).count() == 0
    assert resampling.resample(docs, target.limit(0)).where("weight < 0").count() == 4


def brute_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    covered = {k for i, w in enumerate(windows) if times[w] > 1 for k in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)


def test_quality_measures_equal_brute_force(spark, prose):
    got = {r.doc_id: tuple(r)[1:] for r in rules.judge_texts(frame(spark, prose)).collect()}
    for i, text in prose:
        want = brute_measures(text)
        failed = want[0] < 20 or 100 * want[4] > 30 * want[0]
        assert got[i][:6] == (*want, failed)
        assert got[i][6] == (not failed and got[i][7] is None)
    assert rules.judge_texts(frame(spark, [])).count() == 0


def test_order_of_rules_changes_no_verdict(spark, prose):
    measured, all_rules = rules.text_measures(frame(spark, prose)), rules.quality_rules()
    order = rules.cascade_order(measured, all_rules)
    assert sorted(order) == sorted(all_rules)
    either = measured.select(rules.first_failed(all_rules, order).isNull().alias("a"),
                             rules.first_failed(all_rules, order[::-1]).isNull().alias("b"))
    assert either.where("a <> b").count() == 0


def test_rules_that_reject_most_per_second_come_first(spark):
    docs = rules.text_measures(frame(spark, [(i, "some words here") for i in range(200)]))
    slow = F.regexp_replace(F.repeat("text", 20_000), "o", "") == ""
    order = rules.cascade_order(docs, {"slow": slow, "never": F.lit(False), "always": F.col("n_words") == 3})
    assert order[0] == "always"


def test_bad_and_good_prose(spark):
    """The words are made up; only their form matters."""
    rng = np.random.default_rng(2)
    good = " ".join("".join(rng.choice(list("abcdeilnorstu"), rng.integers(2, 9))) + "." * (i % 9 == 8) for i in range(90))
    bad = [good.upper(), good.replace(" ", "*** "), "\n".join("- " + x for x in good.split(".")), good.replace(".", "...\n"),
           " ".join(c for c in good if c != " "), re.sub("[a-m]", "7", good)]
    got = {r.doc_id: r.kept for r in rules.judge_texts(frame(spark, list(enumerate([good, good.title(), *bad])))).collect()}
    assert got == {0: True, 1: True, **{i + 2: False for i in range(len(bad))}}
