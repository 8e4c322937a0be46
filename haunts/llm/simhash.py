"""Near-duplicate documents by SimHash fingerprints.

A fingerprint's bit is the majority vote of that bit over the hashes of a
document's word shingles, so documents that share most shingles differ in few
bits. Fingerprints are compared exactly: equal ones first become one row, the
rest are cut into tiles of one population count each, and each pair of tiles
is compared whole with exclusive-or and bit counts. Two fingerprints can't be
within the radius if their population counts differ by more, so such tile
pairs are never formed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haunts.llm.components import LocalComponents
from haunts.operators.components import connected_components
from haunts.session import Workspace

SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42
#: Fingerprints in a tile. A comparing task holds two tiles; larger tiles are copied to fewer tasks.
TILE_ROWS = 131_072

_BITS = np.arange(64, dtype=np.uint64)
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of one text; 0 for a text without words, or null.

    A-Z count as lower case; words are separated by ASCII white space. A text
    shorter than a shingle has one shingle: all its words.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(len(words) - shingle_words + 1, 1)
    spans = zip(starts[:n].tolist(), ends[min(shingle_words, len(words)) - 1:].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), np.uint64, n)
    columns = hashes.astype("<u8").view(np.uint8).reshape(n, 8)
    votes = np.concatenate([np.bincount(columns[:, i], minlength=256) @ _BYTE_BITS for i in range(8)])
    return int(np.bitwise_or.reduce((votes * 2 > n).astype(np.uint64) << _BITS))


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, bits) of every row; ``bits`` is the fingerprint as a signed long."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            bits = pa.array(np.array(found, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), bits], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id long, bits long")


def _compare(radius: int):
    def compare(table: pa.Table) -> pa.Table:
        """Links among the fingerprints of one pair of tiles, fewer than one per fingerprint."""
        bits = table["bits"].to_numpy().view(np.uint64)
        node, second = table["node"].to_numpy(), table["second"].to_numpy(zero_copy_only=False)
        left, right = np.flatnonzero(~second), np.flatnonzero(second)
        if not len(right):
            right = left
        groups, other = LocalComponents(len(bits)), bits[right]
        step = max(1, 2**17 // max(len(right), 1))
        for i in range(0, len(left), step):
            near = np.bitwise_count(bits[left[i:i + step], None] ^ other[None, :]) <= radius
            a, b = np.nonzero(near)
            groups.add(left[i + a], right[b])
        a, b = groups.links()
        return pa.table({"a": node[a], "b": node[b]})

    return compare


def near_fingerprints(distinct: DataFrame, radius: int = RADIUS, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``radius`` bits of each other.

    ``distinct`` has one row per fingerprint: ``bits`` and ``node``, the id to
    link by. Tiles hold about ``tile_rows`` fingerprints of one population
    count, chosen by hash; how many tiles each count needs is a table of at
    most 65 rows. Each task links only as many pairs as keep its groups
    connected, so a large group doesn't produce all its pairs.
    """
    distinct = distinct.withColumn("ones", F.bit_count("bits"))
    counts = dict(distinct.groupBy("ones").count().collect())
    tiles = F.array(*[F.lit(-(-counts.get(i, 0) // tile_rows)) for i in range(65)])
    own = F.struct("ones", F.pmod(F.xxhash64("bits"), F.greatest(F.get(tiles, F.col("ones")), F.lit(1)))
                   .cast("int").alias("part"))
    partners = F.flatten(F.transform(
        F.sequence(F.greatest(F.col("ones") - radius, F.lit(0)), F.least(F.col("ones") + radius, F.lit(64))),
        lambda ones: F.transform(
            F.filter(F.sequence(F.lit(0), F.get(tiles, ones)), lambda part: part < F.get(tiles, ones)),
            lambda part: F.struct(ones.alias("ones"), part.alias("part")))))
    pairs = (distinct.withColumn("own", own).withColumn("partner", F.explode(partners))
             .select("bits", "node", F.least("own", "partner").alias("first"),
                     F.greatest("own", "partner").alias("last"), (F.col("own") > F.col("partner")).alias("second")))
    # Comparing takes far longer than reading, so tasks aren't merged by the size of what they read.
    n = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pairs.repartition(n, "first", "last").groupBy("first", "last").applyInArrow(_compare(radius), "a long, b long")


def simhash_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS,
                   tile_rows: int = TILE_ROWS) -> DataFrame:
    """Fingerprint every document and group those linked by near fingerprints.

    Reads ``doc_id`` and ``text`` of ``docs``; other columns are ignored.
    Returns one row per input row: doc_id, fingerprint (16 hex digits),
    component_id (the smallest doc_id reachable over links of at most
    ``radius`` bits, the document's own if it has no link). Null texts and
    texts without words have fingerprint 0 and link like any other. Repeated
    rows stay repeated. Rows with a null doc_id get a fingerprint and the
    component of that fingerprint, null if no other document has it.
    """
    work = Workspace(docs.sparkSession, "simhash")
    prints = work.write(fingerprints(docs, shingle_words), "prints")
    distinct = work.write(prints.groupBy("bits").agg(F.min("doc_id").alias("node")), "distinct")
    links = near_fingerprints(distinct.where("node IS NOT NULL"), radius, tile_rows)
    found = connected_components(links, work)
    classes = work.write(distinct.join(found, "node", "left").select(
        "bits", F.coalesce("component", "node").alias("component_id")), "classes")
    return prints.join(classes, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def simhash_groups_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of near-duplicate documents over the whole ``documents`` table."""
    return simhash_groups(spark.read.parquet(f"{source_dir}/documents.parquet"))
