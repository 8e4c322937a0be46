"""Schema rules run as Spark jobs.

Parquet copies enforce no keys, foreign keys or CHECK constraints, so each
rule is a plan that returns its violations. A CHECK is violated only when
its condition is FALSE; NULL (unknown) passes, as in SQL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fails(rule: Column) -> Column:
    """TRUE where ``rule`` is FALSE; FALSE where it is TRUE or unknown."""
    return F.coalesce(~rule, F.lit(False))


def null_counts(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """NULL count per column in one pass: ``table_name``, ``column_name``, ``null_count``."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = agg.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("null_count")) for c in columns
    ])).alias("s"))
    return stacked.select(F.lit(table).alias("table_name"), "s.column_name", "s.null_count")


def key_text(cols: Sequence[str]) -> Column:
    """Key columns as one string, values joined by ``|``."""
    return F.concat_ws("|", *[F.col(c).cast("string") for c in cols])


def duplicate_keys(df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """Key values held by two or more rows (NULL keys ignored), with their copy count.

    The count is a partial-then-final aggregate, so a key with very many
    copies is combined inside each map task before the shuffle.
    """
    keyed = df.where(F.lit(True) if not keys else F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in keys)))
    counts = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    return counts.select(F.lit(table).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"),
                         key_text(keys).alias("key_value"), "copies")


def orphan_values(child: DataFrame, child_table: str, child_col: str, parent: DataFrame, parent_table: str,
                  parent_col: str) -> DataFrame:
    """Non-NULL child values missing from the parent, with the child rows carrying each.

    The child is reduced to one row per value before the anti-join, and the
    parent to its distinct ids.
    """
    values = (child.where(F.col(child_col).isNotNull()).groupBy(F.col(child_col).alias("v"))
              .agg(F.count(F.lit(1)).alias("child_rows")))
    ids = parent.select(F.col(parent_col).alias("v")).where(F.col("v").isNotNull()).distinct()
    missing = values.join(ids, "v", "left_anti")
    return missing.select(F.lit(child_table).alias("child_table"), F.lit(child_col).alias("child_column"),
                          F.lit(parent_table).alias("parent_table"),
                          F.col("v").cast("string").alias("missing_value"), "child_rows")


def violating_groups(df: DataFrame, rule: Column, group_cols: Sequence[Column | str]) -> DataFrame:
    """Rows failing ``rule``, counted per distinct ``group_cols`` as ``rows``."""
    return df.where(fails(rule)).groupBy(*group_cols).agg(F.count(F.lit(1)).alias("rows"))


def coordinates_rule(lat: str = "latitude", lon: str = "longitude") -> Column:
    """Both coordinates absent, or both within their ranges (bounds included)."""
    return ((F.col(lat).isNull() & F.col(lon).isNull())
            | (F.col(lat).between(-90, 90) & F.col(lon).between(-180, 180)))


def whole_match(col: str, pattern: str, ignore_case: bool = True) -> Column:
    """``col`` matches ``pattern`` over its whole value.

    Java's ``$`` also matches before a final line break, so a trailing
    ``$`` is replaced by ``\\z``.
    """
    p = pattern[:-1] + r"\z" if pattern.endswith("$") else pattern
    if not p.startswith("^"):
        p = "^" + p
    return F.col(col).rlike(("(?i)" if ignore_case else "") + p)
