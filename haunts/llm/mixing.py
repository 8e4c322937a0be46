"""Interleave sources so that every stretch of the mix holds them at their target weights.

Documents of a source form blocks. With a target share w of all slots, a
source's k-th block may be placed from slot k / w on and must be placed before
slot (k + 1) / w. Each slot takes the block with the earliest deadline among
those released, which keeps every source less than one block away from its
share at any point of the mix, also after others have run out. Weights are
whole shares of a period, so the order soon repeats after each period: it is
worked out until it does, and each row's place follows from its number within
its source.

Many sources are scheduled in levels: those that run out first are mixed among
themselves, and their mix is one source of the next level, with the sum of
their weights.
"""

from __future__ import annotations

import heapq
from bisect import bisect_right
from collections import deque
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haunts.operators.numbering import number_rows

#: Documents in a block.
BLOCK_DOCS = 16
#: Shares that target weights are rounded to: a weight is a number of slots in so many. The rounding adds up over a long
#: mix: by 5 blocks over a million for 20 sources of very different sizes.
PERIOD = 50_000
#: Sources that are scheduled together; with more there are several levels.
LEVEL_SOURCES = 200
#: Weights follow the number of documents to this power: below 1, small sources get more than their part.
EXPONENT = 0.7

_PLAN = "_node string, _from long, _to long, _share long, _period long, _base long, _slots array<long>, _parent string"


def schedule(blocks: Mapping[str, int], shares: Mapping[str, int]) -> list[tuple]:
    """Where the blocks of each source go, as rows of (source, blocks from, to, share, period, first slot, slots).

    When a source has run out, the others go on at their weights relative to
    each other, so no block is left over. Time is counted in periods: it runs
    faster with fewer sources, and block k of a source is due between k / share
    and (k + 1) / share whoever has run out, so no progress is lost.
    """
    ends = sorted((n / shares[s], s) for s, n in blocks.items() if n)
    period, past = sum(shares[s] for _, s in ends), 0  # shares of the sources whose time isn't over, and how many are over
    at, time = 0.0, 0.0  # slot, not always whole, and time at which the last source's was over
    done, plan = {s: 0 for _, s in ends}, []
    coming, ready = [(0.0, 1 / shares[s], s) for _, s in ends], []
    heapq.heapify(coming)
    slot, start, slots = 0, 0, {}  # the next slot, and what was placed since slot ``start``
    trial = 0  # the slot at which to see whether the order repeats

    def note(times: int = 1) -> None:
        """Put the slots since ``start`` into the plan, to be run through so many times."""
        for s, own in slots.items():
            first = done[s] - len(own)
            done[s] = first + len(own) * times
            plan.append((s, first, done[s], len(own), slot - start, start, own))

    total = sum(blocks.values())
    while slot < total:
        while past < len(ends) - 1 and at + (ends[past][0] - time) * period <= slot + 1:
            at, time = at + (ends[past][0] - time) * period, ends[past][0]
            period -= shares[ends[past][1]]
            past, trial = past + 1, 0
        now = time + (slot - at) / period
        if slot == trial and slot > start and all(len(slots.get(s, ())) == shares[s] for _, s in ends[past:]):
            times = int(ends[past][0] - now - 1e-6)
            note(times + 1)
            slot += times * (slot - start)
            start, slots, trial = slot, {}, 0
            coming, ready = [(done[s] / shares[s], (done[s] + 1) / shares[s], s) for _, s in ends if done[s] < blocks[s]], []
            heapq.heapify(coming)
            continue
        if slot >= trial and ends[past][0] - now > 3:
            note()
            start, slots, trial = slot, {}, slot + period
        while coming and (coming[0][0] < now + 1 / period - 1e-9 or not ready):
            heapq.heappush(ready, heapq.heappop(coming)[1:])
        s = heapq.heappop(ready)[1]
        slots.setdefault(s, []).append(slot - start)
        done[s] += 1
        if done[s] < blocks[s]:
            heapq.heappush(coming, (done[s] / shares[s], (done[s] + 1) / shares[s], s))
        slot += 1
    note()
    return plan


def whole_shares(weights: Mapping[str, float], period: int = PERIOD) -> dict[str, int]:
    """Weights as whole shares of about ``period``, at least one share each."""
    total = sum(weights.values())
    return {s: max(1, round(period * w / total)) for s, w in weights.items()}


def schedule_levels(blocks: Mapping[str, int], weights: Mapping[str, float],
                    width: int = LEVEL_SOURCES) -> tuple[list[tuple], int]:
    """Rows of :func:`schedule` with the mix that each belongs to, and the number of levels.

    At most ``width`` sources or mixes are scheduled together. The mix of all is named "".
    """
    blocks, weights, height = dict(blocks), dict(weights), dict.fromkeys(blocks, 0)
    waiting, plan = deque(sorted(blocks, key=lambda s: (blocks[s] / weights[s], s))), []
    size = (len(waiting) - 2) % (width - 1) + 2  # so that the last level is full
    while waiting:
        last = len(waiting) <= width
        members = [waiting.popleft() for _ in range(len(waiting) if last else size)]
        mix, size = "" if last else f"m{len(height)}", width
        own = {s: weights[s] for s in members}
        shares = own if all(isinstance(w, int) for w in own.values()) else whole_shares(own)
        plan += [(*row, mix) for row in schedule({s: blocks[s] for s in members}, shares)]
        blocks[mix], weights[mix] = sum(blocks[s] for s in members), sum(own.values())
        height[mix] = 1 + max(height[s] for s in members)
        if not last:
            waiting.append(mix)
    return plan, height.get("", 0)


def _last_slots(plan: list[tuple], blocks: Mapping[str, int]) -> dict[str, int]:
    """Slot of each source's last block in the mix of all."""
    rows: dict[str, list[tuple]] = {}
    for row in plan:
        rows.setdefault(row[0], []).append(row)
    out = {}
    for s, n in blocks.items():
        node, k = s, n - 1
        while node:
            _, first, _, share, period, base, slots, parent = rows[node][bisect_right(rows[node], k, key=lambda r: r[1]) - 1]
            node, k = parent, base + (k - first) // share * period + slots[(k - first) % share]
        out[s] = k
    return out


def mix_sources(docs: DataFrame, weights: Mapping[str, int] | None = None, block_docs: int = BLOCK_DOCS,
                source: str = "source", into: str = "position") -> DataFrame:
    """Add column ``into``, from 0 without gaps: each row's place in the mix.

    ``weights`` maps sources to whole shares; without it every source, null
    among them, is weighted by its size to the power ``EXPONENT``. Sources
    that ``weights`` lacks are mixed as one more source, with one share or the
    weight given for ``None``. Every row is kept. A source's documents
    come in an order that is random but the same every time. The last block of
    a source may be short; sources that run out leave the rest to the others.
    Any column that ``docs`` has under the name ``into`` is replaced.
    """
    name = F.col(source).cast("string")
    # A leading letter tells null and the pooled rest from any source's name.
    group = F.coalesce(F.concat(F.lit("s"), name), F.lit("-"))
    if weights is not None:
        known = [s for s in weights if s is not None]
        group = F.when(name.isin(known), group).otherwise(F.lit("-")) if known else F.lit("-")
    # The row travels as one column, so its columns may have any name.
    rows = docs.select(F.struct("*").alias("_row"), group.alias("_group"), F.xxhash64("doc_id", F.lit(7)).alias("_key"),
                       F.col("doc_id").alias("_id"))
    numbered = number_rows(rows, ["_group", "_key", "_id"], "_number", name="mix")
    # One row for each source.
    found = {r["_group"]: (r["first"], r["n"]) for r in numbered.groupBy("_group").agg(
        F.min("_number").alias("first"), F.count(F.lit(1)).alias("n")).collect()}
    own = {g: n**EXPONENT if weights is None else int(weights[g[1:]] if g != "-" else weights.get(None, 1))
           for g, (_, n) in found.items()}
    blocks = {g: -(-n // block_docs) for g, (_, n) in found.items()}
    plan, levels = schedule_levels(blocks, own)
    # Slots whose block is short, in order, and the documents missing up to each.
    short = sorted((slot, -found[g][1] % block_docs) for g, slot in _last_slots(plan, blocks).items())
    at, gaps = np.array([s for s, _ in short], np.int64), np.cumsum([0, *(n for _, n in short)])

    @F.arrow_udf("long")
    def missing(slots: pa.Array) -> pa.Array:
        return pa.array(gaps[np.searchsorted(at, slots.to_numpy(zero_copy_only=False))], pa.int64())

    spark = docs.sparkSession
    first = spark.createDataFrame([(g, f) for g, (f, _) in found.items()], "_group string, _first long")
    table = F.broadcast(spark.createDataFrame(plan, _PLAN))
    number = F.col("_number") - F.col("_first")
    placed = numbered.join(F.broadcast(first), "_group").select(
        "_row", F.col("_group").alias("_at"), F.floor(number / block_docs).alias("_slot"), (number % block_docs).alias("_rest"))
    k = F.col("_slot") - F.col("_from")
    slot = F.col("_base") + F.floor(k / F.col("_share")) * F.col("_period") + F.get("_slots", (k % F.col("_share")).cast("int"))
    for _ in range(levels):  # what is in the mix of all already stays where it is
        here = (F.col("_at") == F.col("_node")) & (F.col("_slot") >= F.col("_from")) & (F.col("_slot") < F.col("_to"))
        placed = placed.join(table, here, "left").select(
            "_row", F.coalesce("_parent", "_at").alias("_at"), F.coalesce(slot, "_slot").alias("_slot"), "_rest")
    position = F.col("_slot") * block_docs + F.col("_rest") - missing("_slot")
    return placed.select(*[F.col("_row")[c].alias(c) for c in docs.columns if c.lower() != into.lower()],
                         position.cast("long").alias(into))


def mix_sources_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The place of every document of the ``documents`` table in a mix of its sources."""
    return mix_sources(spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "source"))
