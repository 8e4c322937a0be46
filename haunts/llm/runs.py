"""Find stretches of a text that repeat the same words over and over, and collapse them.

Words are appended one after another. Whenever two neighbouring blocks of a
power-of-two number of words are complete, a catcher takes them over and watches
what is appended: as soon as the newest words equal its own, the text since then
ends in a square (the same words twice), whose period is the distance. Squares of
one period that follow each other merge into a run. A catcher of 2 * b words is
in charge of periods above b and up to 2 * b only, so each period has catchers of
one size, and a catcher looks no further than its own length ahead. That makes
the work per appended word logarithmic in the length of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run repeats its period at least this often. Catchers rely on 4 or more.
MIN_REPEATS = 4
#: Words of the shortest run.
MIN_WORDS = 6
#: Texts are searched together up to about this many words, as numpy is slow on many short arrays.
WORDS_AT_ONCE = 100_000

_M1, _M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of pairs of neighbouring stretches from the hashes of both."""
    x = (left * _M1) ^ (right + _M2)
    x ^= x >> np.uint64(31)
    x *= _M2
    x ^= x >> np.uint64(29)
    return x


def _same_ahead(words: np.ndarray, at: int, period: int) -> int:
    """How many words from ``at`` on equal the word ``period`` later; looks twice as far each time."""
    end, step, start = len(words) - period, 64, at
    while at < end:
        stop = min(at + step, end)
        differ = words[at:stop] != words[at + period:stop + period]
        first = int(differ.argmax())
        if differ[first]:
            return at + first - start
        at, step = stop, 2 * step
    return at - start


def _catches(hashes: np.ndarray, block: int, size: int) -> Iterator[tuple[int, int]]:
    """(start, distance) of each catcher that sees its words again at a distance above ``size - block``.

    ``hashes`` holds the hash of the ``size`` words from each position on. Only
    the nearest repeat counts: if it is closer, the period belongs to smaller catchers.
    """
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    ahead = np.lib.stride_tricks.sliding_window_view(padded[1:], size)[::block][:len(hashes[::block])]
    again = ahead == hashes[::block, None]
    nearest = again.argmax(axis=1)
    caught = np.flatnonzero(again[np.arange(len(again)), nearest] & (nearest >= size - block if size > 1 else True))
    yield from zip((caught * block).tolist(), (nearest[caught] + 1).tolist(), strict=True)


def find_runs(words: np.ndarray, min_repeats: int = MIN_REPEATS, min_words: int = MIN_WORDS,
              longest: int | None = None) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in a sequence of numbered words, by start and period.

    A run is as long as its period holds, its period is the smallest that fits,
    and it has at least ``min_words`` words and ``min_repeats`` periods. No run
    has more than ``longest`` words, if that is given.
    """
    if min_repeats < 4:
        raise ValueError("catchers find runs of four periods or more only")
    found = set()
    longest = len(words) if longest is None else longest
    hashes, size = words.astype(np.uint64) * _M2 + _M1, 1
    # A run whose period is longer than half a catcher holds three halves of the catcher and one period more.
    while min_repeats * (size // 2 + 1) <= longest:
        seen: dict[int, int] = {}  # period -> end of its newest run
        for start, period in _catches(hashes, max(size // 2, 1), size):
            if start + size + period <= seen.get(period, 0):
                continue  # one more square of a known run
            end = start + period + _same_ahead(words, start, period)
            back = _same_ahead(words[::-1], len(words) - start - period, period)
            seen[period] = end
            length = end - (start - back)
            if length >= max(min_words, min_repeats * period):
                found.add((start - back, length, period))
        hashes = _joined(hashes[:-size], hashes[size:])
        size *= 2
    return sorted(found, key=lambda r: (r[0], r[2]))


def runs_of_texts(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs of each of several texts, given as lists of words."""
    numbers: dict[bytes, int] = {}
    # A number of its own ends each text, so that no run crosses it.
    joined = np.fromiter((n for i, words in enumerate(texts)
                          for n in chain((numbers.setdefault(w, len(numbers)) for w in words), (-1 - i,))), np.int64)
    ends = np.cumsum([len(words) + 1 for words in texts]) - 1
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, length, period in find_runs(joined, longest=max(map(len, texts), default=0)):
        text = int(np.searchsorted(ends, start))
        found[text].append((start - (int(ends[text - 1]) + 1 if text else 0), length, period))
    return found


def _kept(n: int, runs: list[tuple[int, int, int]]) -> np.ndarray:
    """Which of ``n`` words stay: those that repeat no earlier period of a run."""
    cover = np.zeros(n + 1, np.int64)
    for start, length, period in runs:
        cover[start + period] += 1
        cover[start + length] -= 1
    return np.cumsum(cover[:n]) == 0


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_RESULT = pa.struct([("runs", pa.list_(_RUN)), ("text", pa.string())])


def _collapse(texts: pa.Array) -> pa.Array:
    out: list[dict] = []
    waiting: list[list[bytes]] = []
    n_words = 0
    for at, text in enumerate(texts, 1):
        waiting.append((text.as_py() or "").encode("utf-8", "replace").split())
        n_words += len(waiting[-1])
        if n_words >= WORDS_AT_ONCE or at == len(texts):
            for words, runs in zip(waiting, runs_of_texts(waiting), strict=True):
                if runs:
                    words = [words[i] for i in np.flatnonzero(_kept(len(words), runs))]
                out.append({"runs": [{"start": s, "length": n, "period": p} for s, n, p in runs],
                            "text": b" ".join(words).decode()})
            waiting, n_words = [], 0
    return pa.array(out, _RESULT)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """The runs of every document and its text with each run cut down to its first period.

    Returns doc_id, runs (start and length in words, and period; ordered by
    start and period) and text (the words that stay, joined by one space), one
    row per input row whatever its doc_id. Null, empty and blank texts have no
    runs and an empty text. Other columns are left out.
    """
    collapse = F.arrow_udf(_collapse, "struct<runs:array<struct<start:long,length:long,period:long>>,text:string>")
    return docs.select("doc_id", collapse(F.col("text").cast("string")).alias("_")).select("doc_id", "_.runs", "_.text")


def run_digests(collapsed: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and digests of all runs and of the text that stays.

    The longest run is the first by start, then period, among equally long ones;
    its columns are null without runs. ``exponent_milli`` is its length in
    thousandths of its period.
    """
    longest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(r["start"].cast("string"), F.lit(","), r["length"].cast("string"),
                                                   F.lit(","), r["period"].cast("string"), F.lit("\n")))
    return collapsed.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", (-F.col("longest.shorter")).alias("length"),
        "longest.period", F.floor(-1000 * F.col("longest.shorter") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
