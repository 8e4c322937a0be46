"""Text quality from how well good and bad text help to compress a document.

Two zstandard dictionaries hold labelled good and labelled bad text. A text
that resembles one of them compresses better with it. The difference of the
two compressed sizes, as a share of the text's length, is calibrated to the
probability that the text is good.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Labelled documents of each class that the model is fitted on, at most.
FIT_DOCS = 1500
#: Size of each dictionary in bytes.
DICTIONARY_BYTES = 512 * 1024
#: Texts are compressed in pieces of this many bytes, so that the dictionary matters to the end of a long text.
PIECE_BYTES = 2048
#: What a long text gives to a dictionary comes in pieces of about this many bytes from all over it.
SPREAD_BYTES = 160
GOOD_FROM = 0.7


@dataclass(frozen=True)
class QualityModel:
    """The dictionaries' contents and the calibration of the size difference."""

    good: bytes
    bad: bytes
    slope: float
    intercept: float

    def score(self, text: str | None) -> float:
        """Probability that ``text`` is good; null and empty texts get that of a zero difference."""
        return float(1 / (1 + np.exp(-np.clip(self.slope * size_difference(text, self.good, self.bad)
                                              + self.intercept, -30, 30))))


@lru_cache(maxsize=4)
def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    words.precompute_compress(level=3)
    return zstandard.ZstdCompressor(dict_data=words, write_content_size=False)


def size_difference(text: str | None, good: bytes, bad: bytes) -> float:
    """(compressed size with ``bad`` - with ``good``) / size, over the whole text; 0 for an empty text."""
    raw = (text or "").encode("utf-8", "replace")
    if not raw:
        return 0.0
    with_good, with_bad = _compressor(good), _compressor(bad)
    total = 0
    for i in range(0, len(raw), PIECE_BYTES):
        piece = raw[i:i + PIECE_BYTES]
        total += len(with_bad.compress(piece)) - len(with_good.compress(piece))
    return total / len(raw)


def _spread(text: bytes, share: int) -> bytes:
    """``share`` bytes of ``text`` in pieces from its start to its end; all of it if it is no longer."""
    pieces = max(1, share // SPREAD_BYTES)
    if len(text) <= share:
        return text
    size = share // pieces
    starts = [i * (len(text) - size) // max(1, pieces - 1) for i in range(pieces)]
    return b" ".join(text[i:i + size] for i in starts)


def _dictionary(texts: list[str], size: int) -> bytes:
    """Up to ``size`` bytes of all texts together: an even share of each, and what short ones leave for the others."""
    raw, left, out = [t.encode("utf-8", "replace") for t in texts], size, {}
    for n, i in enumerate(sorted(range(len(raw)), key=lambda i: len(raw[i]))):
        out[i] = _spread(raw[i], max(1, left // (len(raw) - n)))
        left = max(0, left - len(out[i]))
    return b"\n".join(out[i] for i in range(len(raw)))[-size:]


def _calibrate(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a logistic regression, lightly regularised so that separable data has a fit."""
    scale = float(x.std()) or 1.0
    design, weights = np.column_stack([x / scale, np.ones(len(x))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (y - p) - 0.01 * weights
        curve = (design * (p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2)
        weights = weights + np.linalg.solve(curve, slope)
    return float(weights[0] / scale), float(weights[1])


def fit_quality(docs: DataFrame, labels: DataFrame, fit_docs: int = FIT_DOCS,
                dictionary_bytes: int = DICTIONARY_BYTES) -> QualityModel:
    """Fit the model on at most ``fit_docs`` labelled documents of each class.

    ``labels`` has doc_id and quality (1 good, 0 bad; others are ignored).
    The sample is chosen by a hash of the id, so it is the same every time.
    Half of it fills the dictionaries and the other half calibrates the
    score, weighted to the share of each class among all labels. Without
    labels of both classes there is nothing to learn and every text scores
    the share of good labels, or 1 without any label.
    """
    labels = labels.select("doc_id", "quality").where("doc_id IS NOT NULL AND quality IN (0, 1)")
    shares = dict(labels.groupBy("quality").count().collect())
    order = F.xxhash64("doc_id")
    chosen = [labels.where(F.col("quality") == q).orderBy(order, "doc_id").limit(fit_docs) for q in (0, 1)]
    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
              .where("text <> ''").select("quality", "text", order.alias("at")).collect())
    sample.sort(key=lambda r: (r["at"], r["text"]))
    texts = {q: [r["text"] for r in sample if r["quality"] == q] for q in (0, 1)}
    if min(map(len, texts.values())) < 2:
        good = shares.get(1, 0) + (0 if shares else 1)
        share = min(max(good / max(1, sum(shares.values())), 1e-9), 1 - 1e-9)
        return QualityModel(b"", b"", 0.0, float(np.log(share / (1 - share))))
    good, bad = (_dictionary(texts[q][::2], dictionary_bytes) for q in (1, 0))
    held = [(size_difference(t, good, bad), q) for q in (0, 1) for t in texts[q][1::2]]
    x, y = np.array([d for d, _ in held]), np.array([q for _, q in held], float)
    slope, intercept = _calibrate(x, y)
    # The sample holds the classes in other shares than the labels do.
    prior = np.log(shares[1] / shares[0]) - np.log(y.sum() / (len(y) - y.sum()))
    return QualityModel(good, bad, slope, intercept + float(prior))


def score_quality(docs: DataFrame, model: QualityModel, into: str = "score") -> DataFrame:
    """Add column ``into``: the probability that the row's whole text is good."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(t.as_py()) for t in texts], pa.float64())

    return docs.withColumn(into, score(F.col("text").cast("string")))


def held_out(doc_id: str = "doc_id") -> F.Column:
    """A fixed quarter of all documents whose labels the model never sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document: doc_id, held_out, score (0 to 1) and predicted (1 from ``GOOD_FROM`` on)."""
    model = fit_quality(docs, labels.where(~held_out()))
    scored = score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def quality_scores_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document of the ``documents`` table, learned from ``labels``."""
    return quality_scores(spark.read.parquet(f"{source_dir}/documents.parquet"),
                          spark.read.parquet(f"{source_dir}/labels.parquet"))
