"""Remove passages that documents repeat word for word.

Windows that repeat at one length alone are looked at again at twice that
length. The first length is a quarter of the shortest passage to remove. Of
its windows only some are compared: the one with the smallest hash in each
stretch as long as a passage. Equal passages hold equal windows and so choose
the same one, which means no repeated passage is lost, and most text, whose
chosen windows are unique, is out after the first, cheapest level.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haunts.session import Workspace

#: Words of the shortest passage that is removed. Must be a multiple of 4.
PASSAGE_WORDS = 20


def _join(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hash of two neighbouring stretches of words from the hashes of each."""
    x = a * np.uint64(0x9E3779B97F4A7C15) ^ (b + np.uint64(0x632BE59BD9B4E019))
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word; words are separated by ASCII white space."""
    words = (text or "").encode("utf-8", "replace").split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each position on; built by doubling."""
    if length == 1 or len(words) < length:
        return words if length == 1 else words[:0]
    if length % 2:
        shorter = window_hashes(words, length - 1)
        return _join(shorter[:-1], words[length - 1:])
    half = window_hashes(words, length // 2)
    return _join(half[:-(length // 2)], half[length // 2:])


def chosen_windows(hashes: np.ndarray, stretch: int) -> np.ndarray:
    """Positions of the smallest hash in every ``stretch`` neighbouring windows; the first of equal ones."""
    if len(hashes) < stretch:
        return np.zeros(0, np.int64)
    return np.unique(_first_smallest(hashes, stretch))


def _first_smallest(hashes: np.ndarray, stretch: int) -> np.ndarray:
    """Per stretch the position of its smallest hash."""
    views = np.lib.stride_tricks.sliding_window_view(hashes, stretch)
    return views.argmin(axis=1) + np.arange(len(views))


_PLACES = "hash long, doc_id long, at int"


def _places(hashes: list[np.ndarray], doc_ids: list[np.ndarray], at: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate(hashes).view(np.int64)), pa.array(np.concatenate(doc_ids)),
         pa.array(np.concatenate(at).astype(np.int32))], ["hash", "doc_id", "at"])


def _first_level(passage: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: tuple[list, list, list] = ([], [], [])
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                hashes = window_hashes(word_hashes(text.as_py()), passage // 4)
                at = chosen_windows(hashes, passage - passage // 4 + 1)
                for column, part in zip(found, (hashes[at], np.full(len(at), doc_id), at), strict=True):
                    column.append(part)
            if found[0]:
                yield _places(*found)

    return scan


def _candidates(words: np.ndarray, passage: int, repeated: np.ndarray) -> np.ndarray:
    """Starts of passages whose chosen first-level window is among the ``repeated`` positions."""
    alive = np.zeros(len(words) + 1, bool)
    alive[repeated] = True
    chosen = _first_smallest(window_hashes(words, passage // 4), passage - passage // 4 + 1)
    return np.flatnonzero(alive[chosen])


def _runs(starts: np.ndarray) -> list[np.ndarray]:
    """Neighbouring positions together."""
    return np.split(starts, np.flatnonzero(np.diff(starts) > 1) + 1) if len(starts) else []


def _second_level(passage: int):
    """Stretches of words that are still candidates, with the windows to compare at half a passage."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {"doc_id": [], "start": [], "words": [], "chosen": [], "hashes": []}
            for doc_id, text, repeated in zip(*(c for c in batch.columns), strict=True):
                words = word_hashes(text.as_py())
                for run in _runs(_candidates(words, passage, repeated.values.to_numpy())):
                    part = words[run[0]:run[-1] + passage]
                    half = window_hashes(part, passage // 2)
                    at = chosen_windows(half, passage // 2 + 1)
                    out["doc_id"].append(doc_id.as_py())
                    out["start"].append(int(run[0]))
                    out["words"].append(part.tobytes())
                    out["chosen"].append(at)
                    out["hashes"].append(half[at].view(np.int64))
            yield pa.RecordBatch.from_pydict(out, pa.schema([
                ("doc_id", pa.int64()), ("start", pa.int32()), ("words", pa.binary()),
                ("chosen", pa.list_(pa.int32())), ("hashes", pa.list_(pa.int64()))]))

    return scan


def _last_level(passage: int):
    """Whole passages whose half-length window repeats."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: tuple[list, list, list] = ([], [], [])
            for doc_id, start, words, repeated in zip(*(c for c in batch.columns), strict=True):
                words = np.frombuffer(words.as_py(), np.uint64)
                alive = np.zeros(len(words) + 1, bool)
                alive[repeated.values.to_numpy()] = True
                at = np.flatnonzero(alive[_first_smallest(window_hashes(words, passage // 2), passage // 2 + 1)])
                for column, part in zip(found, (window_hashes(words, passage)[at], np.full(len(at), doc_id.as_py()),
                                                at + start.as_py()), strict=True):
                    column.append(part)
            if found[0]:
                yield _places(*found)

    return scan


def _repeated(places: DataFrame, work: Workspace, table: str) -> DataFrame:
    """Hashes that occur at more than one place, and the first: smallest doc_id, then position."""
    return work.write(places.groupBy("hash").agg(
        F.min(F.struct("doc_id", "at")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), table)


def repeated_passages(docs: DataFrame, work: Workspace, passage: int = PASSAGE_WORDS) -> DataFrame:
    """(doc_id, starts): where each document has a passage that also starts earlier.

    Earlier is in a document with a smaller doc_id, or further up in the same one.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where(
        "doc_id IS NOT NULL")
    places = work.write(docs.mapInArrow(_first_level(passage), _PLACES), "first-level")
    again = _repeated(places, work, "first-repeated")
    alive = work.write(places.join(again, "hash").groupBy("doc_id").agg(F.collect_list("at").alias("repeated")), "alive")
    work.drop("first-level", "first-repeated")
    parts = work.write(docs.join(alive, "doc_id").select("doc_id", "text", "repeated").mapInArrow(
        _second_level(passage), "doc_id long, start int, words binary, chosen array<int>, hashes array<long>"),
        "second-level")
    work.drop("alive")
    halves = parts.select("doc_id", "start", F.explode(F.arrays_zip("chosen", "hashes")).alias("x")).select(
        F.col("x.hashes").alias("hash"), "doc_id", (F.col("start") + F.col("x.chosen")).alias("at"), "start",
        F.col("x.chosen").alias("chosen"))
    again = _repeated(halves, work, "second-repeated")
    alive = work.write(halves.join(again, "hash").groupBy("doc_id", "start").agg(
        F.collect_list("chosen").alias("repeated")), "half-alive")
    whole = work.write(parts.join(alive, ["doc_id", "start"]).select("doc_id", "start", "words", "repeated").mapInArrow(
        _last_level(passage), _PLACES), "last-level")
    work.drop("second-level", "second-repeated", "half-alive")
    again = _repeated(whole, work, "last-repeated")
    later = F.struct("doc_id", "at") > F.col("first")
    found = work.write(whole.join(again, "hash").where(later).groupBy("doc_id").agg(
        F.collect_list("at").alias("starts")), "found")
    work.drop("last-level", "last-repeated")
    return found


def _remover(passage: int):
    kind = "struct<n_words:long,n_removed:long,kept:string>"
    arrow = pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])

    @F.arrow_udf(kind)
    def remove(texts: pa.Array, starts: pa.Array) -> pa.Array:
        out = []
        for text, begin in zip(texts, starts, strict=True):
            words = (text.as_py() or "").encode("utf-8", "replace").split()
            n = len(words)
            if begin.is_valid:
                cover = np.zeros(n + 1, np.int64)
                at = np.unique(begin.values.to_numpy())
                cover[at] += 1
                cover[at + passage] -= 1
                words = [words[i] for i in np.flatnonzero(np.cumsum(cover[:n]) == 0)]
            out.append({"n_words": n, "n_removed": n - len(words), "kept": b" ".join(words).decode()})
        return pa.array(out, arrow)

    return remove


def remove_repeats(docs: DataFrame, passage: int = PASSAGE_WORDS) -> DataFrame:
    """Remove every word inside a passage that also starts earlier in the corpus.

    Returns doc_id, n_words, n_removed and text (the words that stay, joined
    by one space), one row per input row. All passages are judged on the texts
    as given. Null texts have no words. Texts shorter than a passage stay.
    Rows with one doc_id count as one document, so exact repeats of a row
    don't remove each other; rows with a null doc_id neither lose words nor
    cause others to.
    """
    if passage < 4 or passage % 4:
        raise ValueError("the length of a passage must be a multiple of 4")
    found = repeated_passages(docs, Workspace(docs.sparkSession, "substrings"), passage)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    joined = rows.join(found, "doc_id", "left")
    return joined.select("doc_id", _remover(passage)("text", "starts").alias("x")).select(
        "doc_id", "x.n_words", "x.n_removed", F.col("x.kept").alias("text"))


def remove_repeats_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated passages of the whole ``documents`` table: what stays of each document, as a digest."""
    kept = remove_repeats(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
