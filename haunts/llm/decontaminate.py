"""Find and remove benchmark passages in training documents.

The benchmark's word windows are broadcast as a hash set; every document is
scanned once, all its windows are looked up together, and each hit is verified
word by word. The set is built from a bounded number of benchmark words. A
larger benchmark is cut into parts of that size, and the documents pass by
each part in turn.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haunts.llm.names import free_name
from haunts.session import Workspace

WINDOW_WORDS = 10
#: Benchmark words that one pass over the documents looks for, at some 200 bytes of a worker's memory each.
WORDS_PER_PASS = 1_000_000

_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_MIX = np.uint64(0x9E3779B97F4A7C15)
_FOUND = "struct<n_words:int,hit:array<int>,items:array<string>>"


def words_of(text: str | None) -> list[bytes]:
    """Words of ASCII letters, digits and all non-ASCII characters, with A-Z lower-cased."""
    return _WORD.findall((text or "").encode("utf-8", "replace").lower())


def _window_hashes(ids: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` ids from each position on."""
    n = max(len(ids) - length + 1, 0)
    out = np.zeros(n, np.uint64)
    for k in range(length if n else 0):
        out = (out ^ ids[k:k + n]) * _MIX
        out ^= out >> np.uint64(29)
    return out


class WindowSet:
    """Every window of some benchmark items: hashes to find it by, and its words to verify it."""

    def __init__(self, items: Sequence[tuple[str | None, str | None]], size: int) -> None:
        self.vocabulary: dict[bytes, int] = {}
        self.windows: dict[int, dict[tuple[int, ...], set[str | None]]] = {}
        for name, text in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text)]
            length = min(size, len(ids))
            for i in range(len(ids) - length + 1 if ids else 0):
                self.windows.setdefault(length, {}).setdefault(tuple(ids[i:i + length]), set()).add(name)
        self.hashes = {length: np.unique(np.concatenate([_window_hashes(np.array(w, np.uint64), length) for w in found]))
                       for length, found in self.windows.items()}

    def scan(self, text: str | None) -> dict:
        """Number of words, positions of words inside a window's occurrence, and the items they belong to."""
        words = words_of(text)
        ids = np.fromiter((self.vocabulary.get(w, 0) for w in words), np.uint64, len(words))
        hit, items = np.zeros(len(words), bool), set()
        for length, hashes in self.hashes.items():
            own = _window_hashes(ids, length)
            at = np.minimum(np.searchsorted(hashes, own), len(hashes) - 1)
            for i in np.flatnonzero(hashes[at] == own).tolist():
                names = self.windows[length].get(tuple(ids[i:i + length].tolist()))
                if names:
                    hit[i:i + length] = True
                    items |= names
        return {"n_words": len(words), "hit": np.flatnonzero(hit).tolist(), "items": list(items - {None})}


def _scanner(spark: SparkSession, items: Sequence[tuple[str | None, str | None]], size: int):
    windows = spark.sparkContext.broadcast(WindowSet(items, size))
    kind = pa.struct([("n_words", pa.int32()), ("hit", pa.list_(pa.int32())), ("items", pa.list_(pa.string()))])

    @F.arrow_udf(_FOUND)
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([windows.value.scan(t.as_py()) for t in texts], kind)

    return scan


def find_passages(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS,
                  words_per_pass: int = WORDS_PER_PASS, into: str = "found") -> DataFrame:
    """Add to each row of ``docs`` what its text shares with the benchmark.

    ``benchmark`` has ``item_id`` and ``text``. A window is ``window_words``
    consecutive words of an item; a shorter item is one window; an item
    without words has none. Column ``into`` (replaced if ``docs`` has it)
    holds n_words, hit (positions of the document's words inside any
    occurrence of a window, ascending) and items (the distinct item_ids found,
    as strings). Null texts have no words. Repeated items count once; an item
    with a null id marks words but isn't listed.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    size = F.coalesce(F.size(F.split("text", r"[^0-9A-Za-z\x80-\x{10FFFF}]+")), F.lit(0))
    passes = max(1, -(-(items.agg(F.sum(size)).first()[0] or 0) // words_per_pass))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    work, more = Workspace(spark, "decontaminate"), free_name(docs, f"{into}_new")
    for k in range(passes):
        scan = _scanner(spark, items.where(part == k).distinct().collect(), window_words)
        if k:
            docs = work.write(docs, f"pass-{k}")
            if k > 1:
                work.drop(f"pass-{k - 1}")
        docs = docs.withColumn(more if k else into, scan(F.col("text").cast("string")))
        if k:
            old, new = F.col(into), F.col(more)
            docs = docs.withColumn(into, F.struct(
                new["n_words"].alias("n_words"),
                F.array_sort(F.array_union(old["hit"], new["hit"])).alias("hit"),
                F.array_union(old["items"], new["items"]).alias("items"))).drop(more)
    return docs


def _without(texts: pa.Array, hits: pa.Array) -> pa.Array:
    """Each text without the words at its ``hits``."""
    out = []
    for text, hit in zip(texts.to_pylist(), hits.to_pylist(), strict=True):
        if hit:
            raw = text.encode("utf-8", "replace")
            spans = [m.span() for m in _WORD.finditer(raw.lower())]
            kept, at = [], 0
            for i in hit:
                kept.append(raw[at:spans[i][0]])
                at = spans[i][1]
            text = b"".join([*kept, raw[at:]]).decode()
        out.append(text)
    return pa.array(out, pa.string())


def decontaminate(docs: DataFrame, benchmark: DataFrame, spans_only: bool = False,
                  window_words: int = WINDOW_WORDS) -> DataFrame:
    """Remove documents that hold a benchmark passage, or with ``spans_only`` just the passage's words.

    The columns of ``docs`` stay as they are, and so does every document that
    shares no window with the benchmark.
    """
    into = free_name(docs, "_found")
    found = find_passages(docs, benchmark, window_words, into=into)
    if spans_only:
        return found.withColumn("text", F.arrow_udf(_without, "string")("text", F.col(into)["hit"])).drop(into)
    return found.where(F.size(F.col(into)["hit"]) == 0).drop(into)


def contamination(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Report per document how much of it is benchmark text.

    Returns doc_id, n_words, n_hit (words inside an occurrence of a benchmark
    window), n_items, items_sha256 (of the item_ids, sorted as strings and
    joined by commas) and contaminated (n_hit > 0).
    """
    found = find_passages(docs.select("doc_id", "text"), benchmark, window_words).select("doc_id", "found.*")
    return found.select(
        "doc_id", F.col("n_words").cast("long"), F.size("hit").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.size("hit") > 0).alias("contaminated"))


def contamination_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark passages in the whole ``documents`` table."""
    return contamination(spark.read.parquet(f"{source_dir}/documents.parquet"),
                         spark.read.parquet(f"{source_dir}/benchmark.parquet"))
