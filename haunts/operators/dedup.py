"""Keep one whole row per key: the latest version."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: str = "updated_at") -> DataFrame:
    """One row per key: the row with the greatest ``order_by``, never a mix.

    Implemented as ``max`` over a struct that starts with ``order_by`` and
    holds every other column, so a tie on ``order_by`` is broken by the
    remaining values and the pick is repeatable. ``max`` is a declarative
    aggregate: each map task first reduces its own rows per key, so a key
    with very many versions is combined before the shuffle instead of being
    gathered into one task.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c != order_by]
    packed = F.struct(*([F.col(order_by)] + [F.col(c) for c in rest])).alias("_latest")
    picked = df.groupBy(*keys).agg(F.max(packed).alias("_latest"))
    return picked.select(*keys, *[F.col("_latest")[c].alias(c) for c in [order_by] + rest]).select(*df.columns)
