"""Bring the fact of a published star up to date by deriving only the rows that changed.

A fact row joins a save to one place and property that its content fans out to.
Both sides are kept with the star as counted rows: saves by user, content and
times, and the fan-out by content, place and property. Newer extracts give the
same two tables again. Their differences, as signed counts, are joined to the
other side:

    changed facts = changed saves x new fan-out + old saves x changed fan-out

which is exactly what a full join of the newer extracts would add and remove.
The result is stored beside the old fact as rows added and ids removed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haunts.operators.joins import skew_safe_join
from haunts.plans.star import SAVE

FANOUT = ["content_id", "place_id", "property_id"]
FACT = ["user_id", "content_id", "place_id", "property_id", "created_at", "updated_at"]


def signed_difference(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """How many rows of each kind were added (``n`` above 0) or removed (below 0); both sides count rows in ``n``."""
    both = new.select(*keys, "n").unionByName(old.select(*keys, (-F.col("n")).alias("n")))
    return both.groupBy(*keys).agg(F.sum("n").alias("n")).where("n <> 0")


def fact_changes(changed_saves: DataFrame, new_fanout: DataFrame, old_saves: DataFrame, changed_fanout: DataFrame) -> DataFrame:
    """Fact rows that changed, with the signed number of equal ones ``n``; the arguments count rows in ``n`` as well."""
    def product(saves: DataFrame, fanout: DataFrame) -> DataFrame:
        # A popular content may hold a large share of the saves.
        rows = skew_safe_join(saves, fanout.withColumnRenamed("n", "times"), "content_id")
        return rows.select(*FACT, (F.col("n") * F.col("times")).alias("n"))

    changed = product(changed_saves, new_fanout).unionByName(product(old_saves, changed_fanout))
    return changed.groupBy(*FACT).agg(F.sum("n").alias("n")).where("n <> 0")


def removed_ids(facts: DataFrame, changes: DataFrame) -> DataFrame:
    """Ids of the stored fact rows that ``changes`` takes away: of equal rows, those with the smallest ids."""
    gone = changes.where("n < 0").select(*[F.col(c).alias(f"_{c}") for c in FACT], (-F.col("n")).alias("_n"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in FACT]
    found = facts.join(gone, same)
    # Equal rows only differ in their ids, and few are equal, so they fit one array.
    ids = found.groupBy(*FACT, "_n").agg(F.array_sort(F.collect_list("id")).alias("ids"))
    return ids.select(F.explode(F.slice("ids", F.lit(1), F.col("_n").cast("int"))).alias("id"))


def added_rows(changes: DataFrame, after: int) -> DataFrame:
    """Fact rows that ``changes`` adds, with unique ids above ``after``."""
    new = changes.where("n > 0").select(*FACT, F.explode(F.array_repeat(F.lit(0), F.col("n").cast("int"))).alias("_copy"))
    return new.select((F.monotonically_increasing_id() + after + 1).alias("id"), *FACT)
