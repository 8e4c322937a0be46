"""Connected components of a large graph, as joins and aggregations.

Alternating large-star and small-star steps: each step points a node's
neighbours at the smallest node it knows, which at least halves long chains
and keeps the number of links from growing. Links and components stay in
distributed tables throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haunts.session import Workspace


def _lowest(links: DataFrame, work: Workspace, table: str) -> DataFrame:
    """The smallest neighbour of every node, written so that the join with it can split a hub's links."""
    return work.write(links.groupBy("a").agg(F.min("b").alias("low")), table)


def connected_components(links: DataFrame, work: Workspace) -> DataFrame:
    """Map each linked node to the smallest node it can reach.

    ``links`` has two long columns, ``a`` and ``b``; direction, repeats and
    self-links don't matter, links with a null end are ignored. Returns
    (node, component), one row per node that has a link to another node and
    isn't itself the smallest of its component.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = work.write(links, "links-0")
    state, step = None, 0
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = _lowest(both, work, f"low-{step}")
        large = work.write(
            both.join(low, "a").where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct(), f"large-{step}")
        low = _lowest(large, work, f"lower-{step}")
        small = large.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = work.write(small.union(low).distinct(), f"links-{step + 1}")
        work.drop(f"links-{step}", f"low-{step}", f"large-{step}", f"lower-{step}")
        now = links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state, step = now, step + 1
