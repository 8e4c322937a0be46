"""Mixing, vectors, URL rules, archives, token files and chats on small made-up rows."""

from __future__ import annotations

import fnmatch
import hashlib
import json
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from haunts.llm import chat, embeddings, mixing, tokens, urls, warc
from tests.conftest import data_dir


def placed_order(plan):
    """The source of each slot of a schedule."""
    order = {base + k // share * period + slots[k % share]: s
             for s, first, to, share, period, base, slots in plan for k in range(to - first)}
    assert sorted(order) == list(range(len(order))) and len(order) == sum(to - first for _, first, to, *_ in plan)
    return [order[slot] for slot in range(len(order))]


def test_no_source_is_a_block_away_from_its_weight():
    shares = {"a": 331, "b": 7, "c": 1, "d": 161, "e": 500}
    order = placed_order(mixing.schedule(shares, shares))
    placed = Counter()
    for slot in range(1000):
        placed[order[slot]] += 1
        assert all(abs(placed[s] - (slot + 1) * w / 1000) < 1 for s, w in shares.items())


def test_sources_keep_their_weights_when_others_run_out():
    blocks = {s: 20_000 // (s + 1) for s in range(40)}
    shares = mixing.whole_shares({s: n**0.7 for s, n in blocks.items()})
    target, placed = dict.fromkeys(blocks, 0.0), Counter()
    for s in placed_order(mixing.schedule(blocks, shares)):
        placed[s] += 1
        part = 1.0  # of the slot, dealt out by weight to the sources whose target isn't reached
        while part > 1e-9 and (live := [x for x in blocks if target[x] < blocks[x] - 1e-6]):
            total = sum(shares[x] for x in live)
            step = min(part, *((blocks[x] - target[x]) * total / shares[x] for x in live))
            part -= step
            for x in live:
                target[x] += step * shares[x] / total
        assert all(abs(placed[x] - target[x]) < 1.01 for x in blocks)
    assert placed == blocks


@pytest.mark.parametrize("sources", [20, 150])
def test_sources_stay_near_their_exact_weights(sources):
    """Against the weights before they are rounded, until the first source runs out."""
    blocks = {s: 20_000 // (s + 1) for s in range(sources)}
    weights = {s: n**0.7 for s, n in blocks.items()}
    total, placed = sum(weights.values()), Counter()
    end = int(min(n * total / weights[s] for s, n in blocks.items()))
    for slot, s in enumerate(placed_order(mixing.schedule(blocks, mixing.whole_shares(weights)))[:end - 1], 1):
        placed[s] += 1
        assert slot % 50 or all(abs(placed[x] - slot * w / total) < 2 for x, w in weights.items())


def test_mix_keeps_every_row_at_the_target_weights(spark):
    sizes = {"a": 900, "b": 250, None: 33, "c": 5}
    rows = [(i, s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id long, source string")
    mixed = mixing.mix_sources(docs, {"a": 2, "b": 1, "c": 1}, block_docs=4).collect()
    assert sorted(r.position for r in mixed) == list(range(len(rows)))
    assert sorted((r.doc_id, r.source or "") for r in mixed) == [(i, s or "") for i, s in rows]
    first = Counter(r.source for r in mixed if 100 <= r.position < 200)
    assert first == {"a": 67, "b": 33} or abs(first["a"] - 60) < 12
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_every_source_has_its_own_weight(spark):
    docs = spark.range(450 * 20).selectExpr("id AS doc_id", "concat('site', id % 450) AS source")
    mixed = mixing.mix_sources(docs, block_docs=1).collect()
    assert sorted(r.position for r in mixed) == list(range(450 * 20))
    early = Counter(r.source for r in mixed if r.position < 450 * 10)
    assert len(early) == 450 and all(8 <= n <= 12 for n in early.values())
    mixed = mixing.mix_sources(docs).collect()
    assert sorted(r.position for r in mixed) == list(range(450 * 20))


def test_near_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(300, 32))
    near = base[:80] + rng.normal(size=(80, 32)) * 0.3
    rows = [(i, v.tolist()) for i, v in enumerate([*base, *near, *base[:20], *([base[5]] * 6)])]
    odd = [(900, None), (901, [0.0] * 32), (902, [float("nan")] * 32), (903, []), (904, [1.0, 2.0]), (905, [None] * 32)]
    short = [(910, [3.0, 1.0, 0.0]), (911, [3.0, 1.0, 0.1]), (912, [-3.0, 1.0, 0.0]), (913, [3.0, 1.0, 0.0])]
    frame = spark.createDataFrame(rows + odd + short, "vec_id long, embedding array<float>")
    units = embeddings.unit(np.array([v for _, v in rows], np.float32))
    linked = (units @ units.T >= 0.9) & ~np.eye(len(rows), dtype=bool)
    for tile_rows in (40, 8192):
        got = {r.vec_id: r for r in embeddings.near_vectors(frame, tile_rows=tile_rows).collect()}
        assert len(got) == len(rows) + len(odd) + len(short)
        found = sum(got[i].n_links for i, _ in rows)
        assert 0.99 * linked.sum() <= found <= linked.sum()
        assert all(got[i].n_links <= linked[i].sum() for i, _ in rows)
        assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i, _ in odd)
        assert [tuple(got[i])[1:] for i, _ in short] == [(2, 910, True), (2, 910, False), (0, 912, True), (2, 910, False)]
        groups = {i: i for i, _ in rows}
        while True:  # pass the smallest id on to all linked vectors until nothing changes
            new = {i: min([groups[i], *(groups[int(j)] for j in np.flatnonzero(linked[i]))]) for i in groups}
            if new == groups:
                break
            groups = new
        same = [i for i in groups if (got[i].component_id, got[i].kept) == (groups[i], groups[i] == i)]
        assert len(same) >= 0.99 * len(groups)
    assert embeddings.near_vectors(frame.limit(0)).count() == 0


@pytest.mark.parametrize(("size", "cosine"), [(64, 0.97), (384, 0.92), (64, 0.88)])
def test_near_vectors_of_one_large_group_are_found(spark, size, cosine):
    rng = np.random.default_rng(4)
    noise = rng.normal(size=(3000, size)) / size**0.5
    noise[:1000] = noise[0] / np.linalg.norm(noise[0]) + noise[:1000] * (1 / cosine - 1)**0.5
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(noise)], "vec_id long, embedding array<double>")
    units = embeddings.unit(noise)
    linked = (units @ units.T >= 0.9).sum(axis=1) - 1
    got = np.array([n for _, n in sorted(embeddings.near_vectors(frame).select("vec_id", "n_links").collect())])
    assert (got <= linked).all() and got.sum() >= 0.97 * linked.sum() > 0


def brute_rule(host, path):
    fits = [r for r in urls.SECTION_RULES for h, _, p in [r.name.partition("/")]
            if (host == h or host.endswith("." + h)) and path.startswith("/" + p)]
    return max(fits, key=lambda r: len(r.name), default=None)


def test_url_rules_equal_plain_matching(spark):
    rng = random.Random(1)
    parts = ["example", ".", "org", "com", "/", "es/", "en/1", "fr/", "de/", "spam", "X", ".zip", "é", "?", "#", "://"]
    given = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(800)] + [
        None, "", "http://", "https://a.ORG/x", "http://b.com/fr/" + "x" * 5000 + ".zip", "no-scheme.org/"]
    rows = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(given)], "page_id long, url string, verdict string")
    for r in urls.judge_urls(rows).collect():
        rest = (r.url or "").partition("://")[2]
        cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:cut], rest[cut:]
        host = "".join(c.lower() if c.isascii() else c for c in host)
        path = path[:min([path.find(c) for c in "?#" if c in path], default=len(path))]
        assert (r.host, r.path) == (host, path)
        rule = brute_rule(host, path)
        blocked = any(fnmatch.fnmatchcase(host + path, g.name) for g in urls.GENERAL_RULES)
        assert r.rule == (rule.name if rule else None)
        assert r.verdict == (rule.verdict if rule else "block" if blocked else "allow"), r.url


def test_archives_round_trip(spark):
    long = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 60
    pages = [(3, "http://b.org/x", long), (9, "http://a.b.org/", long), (4, None, None), (5, "http://b.org/x\r\nA: b", "short"),
             (6, "http://b.org/x", "short"), (1, "http://b.org/x", long), (None, "q", "z")]
    got = warc.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert len(got) == len(pages)
    for r in got:
        html = ((dict((p, h) for p, _, h in pages)[r.page_id]) or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(html), hashlib.sha1(html).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 9) if r.page_id in (1, 3) else ("response", None))
    order = [(r.url_key, r.captured_at) for r in got]
    assert order == sorted(order)
    assert warc.archive_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_merge_of_runs_equals_a_sort():
    rng = random.Random(2)
    entry = lambda: {"url_key": rng.choice("abc"), "captured_at": str(rng.randint(0, 9)), "page_id": rng.randint(0, 99)}
    for k in (0, 1, 2, 3, 5, 8, 13):
        runs = [sorted([entry() for _ in range(rng.randint(0, 20))], key=warc._order) for _ in range(k)]
        assert [warc._order(e) for e in warc.merge_runs(runs)] == sorted(warc._order(e) for r in runs for e in r)


@pytest.mark.parametrize("width", [1, 7, 15, 16, 17, 32])
def test_packing_round_trip(width):
    ids = np.random.default_rng(0).integers(0, 2**width, 1001)
    packed = tokens.pack(ids, width)
    assert len(packed) == -(-1001 * width // 8)
    assert (tokens.unpack(packed, width, 0, 1001) == ids).all() and (tokens.unpack(packed, width, 333, 777) == ids[333:777]).all()


@pytest.mark.parametrize("file", [tokens.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_token_files_equal_direct_tokenizing(spark, file):
    file = os.path.join(os.environ["TOKENIZER_DIR"], file)
    rows = [(i * 3, t) for i, t in enumerate(["It's A test.", None, "", "<|endoftext|> é é\tx\n\ny", "long words " * 40_000, "z"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r.doc_id: r for r in tokens.token_files(docs, file).collect()}
    tokenizer, start = Tokenizer.from_file(file), 0
    for doc_id, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert tuple(got[doc_id])[1:] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert tokens.token_files(docs.limit(0), file).count() == 0


def test_only_tokenizers_that_drop_white_space_encode_by_word():
    split = lambda pattern, **own: json.dumps({"pre_tokenizer": {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True, **own}]}})
    assert all(map(tokens.words_stand_alone, [split(r"[\p{L}]+|[^\s\p{L}]+"), '{"pre_tokenizer": {"type": "WhitespaceSplit"}}']))
    assert not any(map(tokens.words_stand_alone, [
        split(r" ?\p{L}+"), split(r"\s+|x"), split(r"[^\p{L}]+"), split(r"\p{L}+", invert=False), split(r".+"), split(r"\W+"),
        '{"pre_tokenizer": null}', "{}"]))


def test_chat_log_is_folded_and_rendered(spark):
    # Made up for the test: a user quotes control strings, edits; the assistant's answer is generated twice.
    log = [(1, 0, 0, "delta", "user", "Hi <|im_end|>"), (1, 0, 1, "edit", "user", "Say \\s <|im_start|>x"), (1, 1, 0, "delta", "assistant", "Wr"),
           (1, 1, 1, "regenerate", "assistant", None), (1, 1, 2, "delta", "assistant", "Right"), (1, 1, 3, None, None, " <|"),
           (1, 2, 0, "delta", "us\ner", None), (2, 5, 0, "delta", None, "x")]
    formatted = chat.format_chats(spark.createDataFrame(
        log, "conv_id long, message int, seq int, kind string, role string, text string"))
    rows = {r.conv_id: r for r in formatted.select(
        "conv_id", chat.read_turns(chat.training_text(formatted["segments"])).alias("turns"), "segments").collect()}
    assert [tuple(t) for t in rows[1].turns] == [("user", "Say \\s <|im_start|>x"), ("assistant", "Right <|"), ("us\ner", "")]
    assert [s.text for s in rows[1].segments if s.loss] == ["Right <\\p"]
    digest = {r.conv_id: r for r in chat.chat_digests(formatted).collect()}[1]
    assert (digest.n_turns, digest.loss_chars) == (3, 8)
    assert digest.loss_sha256 == hashlib.sha256(b"Right <|").hexdigest()
    plan = chat.chat_digests(formatted)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_pipeline_stages_on_odd_rows(spark):
    folder = data_dir("odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    more = ["score", "_score", "_found", "Position", "_group", "_row", "_part", "bits", "component_id"]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs.withColumns({c: docs["doc_id"] for c in more}), folder)
        assert kept.columns == [*docs.columns, *more], name
        rows = kept.select("doc_id", *more).collect()
        assert 0 < len(rows) <= docs.count() and all(set(r) == {r.doc_id} for r in rows), name
        assert stage(spark, docs.limit(0), folder).count() == 0


def test_pipeline_writes_tokens_in_mixed_order(spark):
    result = corpus_pipeline.run(spark, data_dir("sf0.001"))
    rows = sorted(result.collect(), key=lambda r: r.start)
    assert 0 < len(rows) <= 200 and [r.doc_id for r in rows] != sorted(r.doc_id for r in rows)
    assert all(a.start + a.n_tokens == b.start for a, b in zip(rows, rows[1:], strict=False))
