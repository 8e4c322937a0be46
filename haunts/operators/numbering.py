"""Gap-free row numbers 1..N for a distributed table.

A global ``row_number()`` without ``PARTITION BY`` runs in a single task, and
``monotonically_increasing_id`` leaves gaps. Instead the rows are
range-partitioned on the sort key and sorted inside each partition, so
partition ``p`` holds only keys below those of ``p + 1``. Each row's number
is its position inside its partition plus the row count of all earlier
partitions. The result equals ``row_number() OVER (ORDER BY keys)`` no
matter where the sampled range boundaries fall, so numbers are repeatable
for the same input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haunts.session import Workspace, materialize


def _sort_col(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).asc_nulls_first()


def number_rows(df: DataFrame, order_by: Sequence[str], id_col: str = "id",
                num_partitions: int | None = None, name: str = "numbered", work: Workspace | None = None) -> DataFrame:
    """Add ``id_col`` = 1-based rank of each row by ``order_by`` (NULLs first).

    Rows equal in every ``order_by`` column get consecutive numbers in an
    open order; callers pass keys that make rows distinct, or whole rows.

    The range-partitioned and locally numbered rows are written to the
    shared work folder before the partition sizes are counted, so the
    sampled boundaries, partition ids and positions are fixed once and
    survive lost executors. Callers that write the result elsewhere pass
    their own ``work`` and drop table ``name`` from it. The offsets table has one row per partition,
    which is what bounds its broadcast.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [_sort_col(c) for c in order_by]
    local = (df.repartitionByRange(n, *keys)
             .sortWithinPartitions(*keys)
             .withColumn("_part", F.spark_partition_id())
             # monotonically_increasing_id = (partition << 33) + position in partition
             .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)))
    local = work.write(local, name) if work else materialize(local, name)
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"))
    numbered = local.join(F.broadcast(offsets), "_part")
    out_id = (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_pos") + F.lit(1)).cast("long").alias(id_col)
    return numbered.select(out_id, *[F.col(c) for c in df.columns])
