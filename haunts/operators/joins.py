"""Equi-joins that stay balanced when one key holds a large share of the rows.

A sort-merge join sends every row of a key to one task. When a single key
(a landmark place, a curation account) holds a third of the left side, that
task does a third of the work. ``skew_safe_join`` finds the keys holding at
least ``1 / max_hot_keys`` of the left rows (so there are at most
``max_hot_keys`` of them, which bounds the broadcast of that list), spreads
the left rows of those keys over ``salt`` sub-keys, and copies the right
rows of those keys once per sub-key. Other keys join as usual. The result
is the same as the plain join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_HOT_KEYS = 1000
SALT = 32


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def task_count(rows: DataFrame, rows_per_task: int) -> int:
    """Tasks to shuffle ``rows`` to so that none holds many more than ``rows_per_task``, however many rows there are."""
    least = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, -(-rows.count() // rows_per_task))


def hot_keys(df: DataFrame, key: str | Sequence[str], max_hot_keys: int = MAX_HOT_KEYS) -> DataFrame:
    """Keys holding at least ``1 / max_hot_keys`` of the rows of ``df``: at most ``max_hot_keys`` rows."""
    keys = _keys(key)
    total = df.agg(F.count(F.lit(1))).scalar()
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    counts = df.where(present).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") * max_hot_keys >= total).select(*keys, F.lit(True).alias("_hot"))


def skew_safe_join(left: DataFrame, right: DataFrame, key: str | Sequence[str], how: str = "inner",
                   max_hot_keys: int = MAX_HOT_KEYS, salt: int = SALT, hot: DataFrame | None = None,
                   partitions: int | None = None) -> DataFrame:
    """``left.join(right, key, how)`` for ``how`` in inner or left, with hot keys salted.

    ``hot`` may pass a list from :func:`hot_keys` computed once for several
    joins of the same left rows. ``partitions`` fixes the number of tasks where
    the join gives many times its input, which adaptive execution can't foresee.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type {how!r}")
    keys = _keys(key)
    hot = F.broadcast(hot if hot is not None else hot_keys(left, keys, max_hot_keys))
    # The partition's number sets exact copies of a row apart and is the same when a task runs again.
    spread = F.pmod(F.xxhash64(F.spark_partition_id(), *[F.col(c) for c in left.columns]), F.lit(salt))
    lhs = (left.join(hot, keys, "left")
           .withColumn("_salt", F.when(F.col("_hot"), spread).otherwise(F.lit(0)).cast("int")).drop("_hot"))
    if partitions:
        lhs = lhs.repartition(partitions, *keys, "_salt")
    copies = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salt - 1))).otherwise(F.array(F.lit(0)))
    rhs = (right.join(hot, keys, "left").withColumn("_salt", F.explode(copies)).drop("_hot"))
    return lhs.join(rhs, keys + ["_salt"], how).drop("_salt")


def flag_listed(rows: DataFrame, ids: DataFrame, key: str, flag: str) -> DataFrame:
    """``rows`` with a boolean ``flag``: whether ``key``, a long, is in column ``id`` of ``ids``.

    The ids are sent to the rows, which stay where they are. Each id takes one
    bit of a word of 64 ids, so gap-free numbers take about half a byte each
    once they are broadcast.
    """
    words = ids.where("id IS NOT NULL").groupBy(F.shiftright("id", 6).alias("_word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(id & 63 AS int))")).alias("_bits"))
    listed = F.getbit("_bits", F.col(key).bitwiseAND(63).cast("int")) == 1
    return (rows.withColumn("_word", F.shiftright(key, 6)).join(F.broadcast(words), "_word", "left")
            .select(*rows.columns, F.coalesce(listed, F.lit(False)).alias(flag)))
