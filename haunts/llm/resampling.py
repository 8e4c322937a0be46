"""Choose the documents that resemble a target text collection most.

Every word (or short run of words) is hashed into one of a fixed number of
buckets. A bucket that the target fills more than the corpus does speaks for a
document, and the logarithms of these ratios add up to its weight. Documents are
then drawn without replacement in proportion to their weights' exponentials, by
taking the highest sums of weight and a random number fixed by the doc_id.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haunts.llm.decontaminate import words_of
from haunts.operators.numbering import number_rows
from haunts.session import Workspace

BUCKETS = 10_000
#: Features are runs of 1 to this many words.
MAX_WORDS = 1
#: Documents with fewer words are never drawn.
MIN_DRAWN_WORDS = 20
PERCENT = 10
SEED = 2024
#: Features are hashed together up to about this many words.
WORDS_AT_ONCE = 200_000
#: Longer features come one or two at a time, where a matrix has no advantage over zlib.
MATRIX_BYTES = 512


def _crc_table() -> np.ndarray:
    """What each value of a byte does to a CRC-32 (polynomial 0xEDB88320, reflected)."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0xEDB88320), table >> 1).astype(np.uint32)
    return table


_TABLE = _crc_table()


def crc32_of(features: list[bytes]) -> np.ndarray:
    """CRC-32 of each feature: those of one length form a matrix whose columns update all their CRCs together."""
    out = np.empty(len(features), np.uint32)
    lengths = np.fromiter(map(len, features), np.int64, len(features))
    order = np.argsort(lengths, kind="stable")
    sizes, starts = np.unique(lengths[order], return_index=True)
    for size, rows in zip(sizes.tolist(), np.split(order, starts[1:]), strict=True) if len(features) else ():
        group = [features[i] for i in rows.tolist()]
        if size > MATRIX_BYTES:
            out[rows] = [zlib.crc32(f) for f in group]
            continue
        matrix = np.frombuffer(b"".join(group), np.uint8).reshape(len(group), size)
        crc = np.full(len(group), 0xFFFFFFFF, np.uint32)
        for column in np.ascontiguousarray(matrix.T):
            crc = _TABLE[(crc ^ column) & np.uint32(0xFF)] ^ crc >> np.uint32(8)
        out[rows] = ~crc
    return out


def _features(words: list[bytes], max_words: int) -> list[bytes]:
    """All runs of 1 to ``max_words`` consecutive words, joined by a space, repeats included."""
    return words if max_words == 1 else [
        b" ".join(words[i:i + n]) for n in range(1, max_words + 1) for i in range(len(words) - n + 1)]


def _bucket_rows(max_words: int, buckets: int):
    def rows(texts: list[tuple[int | None, str | None]]) -> pa.RecordBatch:
        numbers: dict[bytes, int] = {}
        n_words, places = [], []
        for _, text in texts:
            words = words_of(text)
            n_words.append(len(words))
            places.append([numbers.setdefault(f, len(numbers)) for f in _features(words, max_words)])
        bucket = (crc32_of(list(numbers)) % np.uint32(buckets)).astype("<u2")
        return pa.RecordBatch.from_arrays([
            pa.array([i for i, _ in texts], pa.int64()), pa.array(n_words, pa.int64()),
            pa.array([len(p) for p in places], pa.int64()),
            pa.array([bucket[np.array(p, np.int64)].tobytes() for p in places], pa.binary())],
            ["doc_id", "n_words", "n_features", "buckets"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            waiting: list[tuple[int | None, str | None]] = []
            size = 0
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                waiting.append((doc_id.as_py(), text.as_py()))
                size += len(waiting[-1][1] or "") // 6
                if size >= WORDS_AT_ONCE:
                    yield rows(waiting)
                    waiting, size = [], 0
            if waiting:
                yield rows(waiting)

    return scan


def feature_buckets(texts: DataFrame, id_column: str, max_words: int = MAX_WORDS, buckets: int = BUCKETS) -> DataFrame:
    """doc_id, n_words, n_features and the bucket of every feature (2 bytes each) of each row of ``texts``."""
    if not 0 < buckets <= 65536 or max_words < 1:
        raise ValueError("there must be 1 to 65536 buckets and features of at least one word")
    rows = texts.select(F.col(id_column).cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_bucket_rows(max_words, buckets), "doc_id long, n_words long, n_features long, buckets binary")


def bucket_counts(rows: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Features per bucket. Each task counts its own rows first; one row per bucket reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for held in batch.column(0):
                total += np.bincount(np.frombuffer(held.as_py(), "<u2"), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for bucket, n in rows.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of target to corpus per bucket, each smoothed by one feature a bucket."""
    s_all, t_all, n = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + n) / ((s + 1) * (t_all + n))))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def _luck(seed: int) -> Column:
    """A Gumbel-distributed number in thousandths, fixed by the seed and the doc_id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")).cast("binary"), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((h + F.lit(0.5)) / F.lit(4294967296.0))))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, max_words: int = MAX_WORDS,
             buckets: int = BUCKETS, min_words: int = MIN_DRAWN_WORDS, seed: int = SEED) -> DataFrame:
    """Weigh every document by its likeness to the texts of ``target`` and draw ``percent`` of them.

    ``docs`` has doc_id and text, ``target`` a text column. Returns doc_id,
    n_features, weight, score and rank (from 1 in order of score, then doc_id;
    null if not drawn), one row per input row. Null texts have no features and
    weigh 0. Repeated rows count and are drawn separately, in an open order;
    rows with a null doc_id have no score and come last. An empty target makes
    frequent words weigh less than rare ones.
    """
    work = Workspace(docs.sparkSession, "resampling")
    rows = work.write(feature_buckets(docs, "doc_id", max_words, buckets), "buckets")
    wanted = feature_buckets(target.select(F.lit(0).alias("doc_id"), "text"), "doc_id", max_words, buckets)
    gains = bucket_gains(bucket_counts(rows, buckets), bucket_counts(wanted, buckets))

    def weigh(held: pa.Array) -> pa.Array:
        return pa.array([int(gains[np.frombuffer(b.as_py(), "<u2")].sum()) for b in held], pa.int64())

    scored = rows.select("doc_id", "n_words", "n_features", F.arrow_udf(weigh, "long")("buckets").alias("weight"))
    scored = work.write(scored.withColumn("score", F.col("weight") + _luck(seed)), "scores")
    work.drop("buckets")
    fit = F.col("n_words") >= min_words
    n_drawn = scored.where(fit).count() * percent // 100
    if not n_drawn:
        return scored.select("doc_id", "n_features", "weight", "score", F.lit(None).cast("long").alias("rank"))
    ranked = number_rows(scored.where(fit).withColumn("below", F.coalesce(-F.col("score"), F.lit(2**62))),
                         ["below", "doc_id"], id_col="place", name="ranked", work=work)
    rank = F.when(F.col("place") <= n_drawn, F.col("place")).alias("rank")
    return ranked.select("doc_id", "n_features", "weight", "score", rank).unionByName(
        scored.where(~fit).select("doc_id", "n_features", "weight", "score", F.lit(None).cast("long").alias("rank")))


def resample_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Draw the tenth of the ``documents`` table that resembles the ``benchmark`` texts most."""
    return resample(spark.read.parquet(f"{source_dir}/documents.parquet"),
                    spark.read.parquet(f"{source_dir}/benchmark.parquet"))
