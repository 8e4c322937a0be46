"""Near-duplicate vectors through a pivot-permutation index.

A few hundred vectors of the table serve as reference points. They lie far
apart, so that a dense group, however large, doesn't supply many of them: its
members would otherwise be told apart by chance alone. Each vector is
described by its nearest reference points in order, and listed under each of
them. Two vectors are compared only where they share a list, only if they have
enough reference points in common, and only in the list of the first they
share, so each pair is verified once. A long list is cut into tiles that are
compared in separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haunts.llm.components import LocalComponents
from haunts.operators.components import connected_components
from haunts.session import Workspace

MIN_COSINE = 0.9
#: Reference points for a small table. With more vectors there are as many as their square root, up to ``SAMPLE``.
PIVOTS = 256
#: Vectors that the reference points are chosen from and tried on: up to twice as many.
SAMPLE = 2048
#: Share of the sample's near pairs that the index must find; with fewer reference points it finds more.
RECALL = 0.98
#: Nearest reference points that describe a vector.
NEAREST = 8
#: Reference points that two vectors must share to be compared. At cosine 0.9 over 99% of pairs do.
SHARED = 2
#: Vectors in a tile of an inverted list. A comparing task holds two tiles.
TILE_ROWS = 8192


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in double precision."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _rows(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """A list column of equally long vectors as a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def describe(vectors: np.ndarray, pivots: np.ndarray, nearest: int) -> np.ndarray:
    """Numbers of the nearest pivots of each vector, nearest first."""
    return np.argsort(-(unit(vectors) @ pivots.T), axis=1, kind="stable")[:, :nearest]


def _masks(described: np.ndarray, pivots: int) -> np.ndarray:
    """Each description as a set: one bit per pivot."""
    out = np.zeros((len(described), -(-pivots // 64)), np.uint64)
    for column in described.T:
        out[np.arange(len(out)), column // 64] |= np.uint64(1) << (column % 64).astype(np.uint64)
    return out


def _found(sample: np.ndarray, points: np.ndarray, nearest: int, shared: int, min_cosine: float) -> float:
    """Share of the near pairs of ``sample`` that have enough of ``points`` in common."""
    masks = _masks(describe(sample, points, min(nearest, len(points))), len(points))
    near, found = 0, 0
    for i in range(0, len(sample), 256):
        a, b = np.nonzero(np.triu(sample[i:i + 256] @ sample.T >= min_cosine, i + 1))
        near += len(a)
        found += (np.bitwise_count(masks[i + a] & masks[b]).sum(axis=1) >= min(shared, len(points))).sum()
    return found / near if near else 1.0


def spread_points(sample: np.ndarray, count: int, nearest: int, shared: int, min_cosine: float) -> np.ndarray:
    """At most ``count`` unit vectors of ``sample``, each the farthest from those before it.

    No two are near each other. Where vectors are so dense that near pairs
    would still be missed, there are fewer, down to one that all share.
    """
    chosen, closest = [0], sample @ sample[0]
    while len(chosen) < count and closest.min() < min_cosine:
        chosen.append(int(closest.argmin()))
        closest = np.maximum(closest, sample @ sample[chosen[-1]])
    while len(chosen) > 1 and _found(sample, sample[chosen], nearest, shared, min_cosine) < RECALL:
        chosen = chosen[:len(chosen) // 2]
    return sample[chosen]


def _compare(size: int, pivots: int, shared: int, min_cosine: float):
    def compare(table: pa.Table) -> pa.Table:
        """Links found in one pair of tiles: per vector their number and another vector of its group."""
        vectors, described = unit(_rows(table["vector"], size)), np.stack(table["pivots"].to_numpy())
        node, copies = table["node"].to_numpy(), table["copies"].to_numpy()
        second = table["second"].to_numpy(zero_copy_only=False)
        masks, pivot = _masks(described, pivots), table["pivot"][0].as_py()
        before = np.zeros(masks.shape[1], np.uint64)  # pivots whose lists have the pair already
        before[:pivot // 64] = ~np.uint64(0)
        before[pivot // 64] = (np.uint64(1) << np.uint64(pivot % 64)) - np.uint64(1)
        left, right = np.flatnonzero(~second), np.flatnonzero(second)
        alone = not len(right)
        right = left if alone else right
        groups, links = LocalComponents(len(node)), np.zeros(len(node), np.int64)
        step = max(1, 2**18 // max(len(right), 1))
        for i in range(0, len(left), step):
            part = left[i:i + step]
            common = masks[part, None] & masks[None, right]
            near = (np.bitwise_count(common).sum(axis=2) >= shared) & ~(common & before).any(axis=2)
            near &= vectors[part] @ vectors[right].T >= min_cosine
            if alone:
                near &= part[:, None] < right
            links[part] += near @ copies[right]
            links[right] += copies[part] @ near
            a, b = np.nonzero(near)
            groups.add(part[a], right[b])
        linked = np.flatnonzero(links)
        return pa.table({"a": node[linked], "b": node[groups.label[linked]], "n": links[linked]})

    return compare


def near_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, pivots: int | None = None, nearest: int = NEAREST,
                 shared: int = SHARED, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Link vectors whose cosine is ``min_cosine`` or more and group what is linked.

    Reads ``vec_id`` and ``embedding``. Returns one row per input row:
    vec_id, n_links (other vectors linked directly), component_id (smallest
    vec_id reachable over links, the vector's own without links) and kept
    (vec_id = component_id). Vectors that are null, empty or zero, or hold a
    null or non-finite component, link with nothing. Vectors of different
    lengths, as of different models, have an index each. Equal vectors are one
    in the index and all count as links. By default there are more reference
    points the more vectors there are, so that lists don't grow with the table.
    """
    spark = vectors.sparkSession
    work = Workspace(spark, "embeddings")
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    fit = ("size(vector) > 0 AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity')) "
           "AND exists(vector, x -> x <> 0)")
    distinct = work.write(rows.where(fit).groupBy("vector").agg(
        F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first(F.size("vector")).alias("size")), "distinct")
    # One row for each length.
    counts = distinct.groupBy("size").agg(F.count(F.lit(1)).alias("n"), F.sum("copies").alias("all")).where("all > 1").collect()
    classes = [_classes(distinct.where(F.col("size") == r["size"]).drop("size"), r["size"], r["n"], min_cosine,
                        pivots or min(SAMPLE, max(PIVOTS, isqrt(r["n"]))), nearest, shared, tile_rows) for r in counts]
    found = reduce(DataFrame.unionByName, classes) if classes else spark.createDataFrame(
        [], "vector array<double>, n_links long, component_id long")
    return rows.join(found, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"))


def _classes(distinct: DataFrame, size: int, count: int, min_cosine: float, pivots: int, nearest: int, shared: int,
             tile_rows: int) -> DataFrame:
    """vector, n_links and component_id of ``count`` different vectors of one ``size``."""
    spark = distinct.sparkSession
    work = Workspace(spark, "vectors")
    some = F.pmod(F.xxhash64("node"), F.lit(max(1, count // SAMPLE))) == 0
    sample = distinct.where(some).select("node", "vector").toArrow().sort_by("node")
    if not len(sample):  # a small table may have no vector with such a hash
        sample = distinct.select("node", "vector").limit(SAMPLE).toArrow().sort_by("node")
    points = spread_points(unit(_rows(sample["vector"], size)), pivots, nearest, shared, min_cosine)
    nearest, shared = min(nearest, len(points)), min(shared, len(points))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = describe(_rows(batch.column("vector"), size), points, nearest).astype(np.int32)
                column = pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * nearest, found.reshape(-1))
                yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, "pivots"])

    described = work.write(distinct.mapInArrow(index, "vector array<double>, node long, copies long, pivots array<int>"),
                           "described")
    counts = dict(described.select(F.explode("pivots").alias("pivot")).groupBy("pivot").count().collect())
    tiles = F.get(F.array(*[F.lit(-(-counts.get(i, 0) // tile_rows)) for i in range(len(points))]), F.col("pivot"))
    tile = F.pmod(F.xxhash64("node"), tiles).cast("int")
    pairs = (described.withColumn("pivot", F.explode("pivots")).withColumn("tile", tile)
             .withColumn("other", F.explode(F.sequence(F.lit(0), tiles - 1)))
             .withColumn("first", F.least("tile", "other")).withColumn("last", F.greatest("tile", "other"))
             .withColumn("second", F.col("tile") > F.col("other")).drop("tile", "other"))
    # Comparing takes far longer than reading, so tasks aren't merged by the size of what they read.
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = work.write(pairs.repartition(n, "pivot", "first", "last").groupBy("pivot", "first", "last").applyInArrow(
        _compare(size, pivots, shared, min_cosine), "a long, b long, n long"), "found")
    groups = connected_components(found.select("a", "b"), work)
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    return work.write(
        distinct.join(links, "node", "left").join(groups, "node", "left").select(
            "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component_id")), "classes")


def near_vectors_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links among all rows of the ``embeddings`` table."""
    return near_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
