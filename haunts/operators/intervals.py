"""Joins and counts of points in time against periods, without comparing every point with every period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haunts.operators.joins import skew_safe_join
from haunts.session import Workspace

DAYS_A_SLICE = 30
_SLICE_MICROS = 86_400_000_000


def points_in_periods(points: DataFrame, periods: DataFrame, key: str, at: str, start: str, end: str,
                      days: int = DAYS_A_SLICE) -> DataFrame:
    """Join every point with the periods of its ``key`` that hold it, both ends included.

    ``at``, ``start`` and ``end`` are timestamps; a NULL end is open, a period
    that ends before it starts holds nothing, and a point without a time is in
    no period. Time is cut into slices of ``days``, periods are split at the
    slices, and points only meet the periods of their own key and slice. Open
    periods reach from the first to the last point. Returns the columns of
    both sides, with ``start`` and ``end``.
    """
    width = _SLICE_MICROS * days
    slice_of = lambda c: F.floor(F.unix_micros(c) / width)
    points = points.where(F.col(at).isNotNull() & F.col(key).isNotNull())
    span = points.agg(F.struct(F.min(at).alias("lo"), F.max(at).alias("hi")).alias("s")).scalar()
    first = slice_of(F.greatest(F.coalesce(F.col(start), span["lo"]), span["lo"]))
    last = slice_of(F.least(F.coalesce(F.col(end), span["hi"]), span["hi"]))
    real = periods.where(F.coalesce(F.col(start) <= F.col(end), F.lit(True)))
    sliced = (real.withColumn("_first", first).withColumn("_last", last).where("_first <= _last")
              .withColumn("_slice", F.explode(F.sequence("_first", "_last"))).drop("_first", "_last"))
    # A key with a large share of the points has its slices salted.
    met = skew_safe_join(points.withColumn("_slice", slice_of(F.col(at))), sliced, [key, "_slice"]).drop("_slice")
    return met.where(F.coalesce(F.col(at) >= F.col(start), F.lit(True)) & F.coalesce(F.col(at) <= F.col(end), F.lit(True)))


def counts_before(points: DataFrame, marks: DataFrame, keys: Sequence[str], at: str, work: Workspace) -> DataFrame:
    """For every distinct mark, how many points of the same keys lie before it: ``keys``, ``at`` and ``n``.

    ``at`` is a whole number on both sides, such as microseconds. Points and
    marks are sorted together once over all tasks. A mark's count is the number
    of points sorted before it, less those of earlier keys, so a key with very
    many points is spread over tasks like any other rows.
    """
    keys = list(keys)
    begins = marks.select(*keys).distinct().select(*keys, F.lit(-2**63).cast("long").alias(at), F.lit(0).cast("long").alias("_n"))
    rows = (points.groupBy(*keys, at).agg(F.count(F.lit(1)).alias("_n"))
            .unionByName(marks.select(*keys, F.col(at).cast("long").alias(at), F.lit(0).cast("long").alias("_n")).distinct())
            .unionByName(begins))
    order: list[Column] = [F.col(c) for c in [*keys, at, "_n"]]  # a mark comes before the points of its own time
    n = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = work.write(rows.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()), "sorted")
    # One row per partition.
    earlier = rows.groupBy("_part").agg(F.sum("_n").alias("_size")).select("_part", F.coalesce(F.sum("_size").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_earlier"))
    so_far = F.sum("_n").over(Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    ranked = rows.withColumn("_so_far", so_far).where("_n = 0").join(F.broadcast(earlier), "_part").select(
        *keys, at, (F.col("_so_far") + F.col("_earlier")).alias("_rank"))
    ranked = work.write(ranked.distinct(), "ranked")
    start = ranked.where(F.col(at) == -2**63).select(*keys, F.col("_rank").alias("_start"))
    return ranked.where(F.col(at) > -2**63).join(start, keys).select(*keys, at, (F.col("_rank") - F.col("_start")).alias("n"))
