"""Deal documents out to shards so that growing the set of shards moves little.

Shards are the leaves of a tree of regions and racks, and every node weighs as
much as the shards below it.  A document descends from the root: at each
level every child draws a number from a hash of the document's id, divided
into by the child's weight, and the lowest number wins.  A child's numbers do
not depend on its siblings, so when weights change, documents move only into
nodes that gained weight.  A region is filled before the next one opens;
while the last region is full, one more shard opens a new region and takes
documents into itself only.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketlab.llm.row_ids import free_name

RACKS_PER_REGION = 3
SHARDS_PER_RACK = 4


def _drawn(key: Column, level: str, above: list[Column], weights: list[Column]) -> Column:
    """The number of the child that wins the weighted draw; children of weight 0 never do."""
    draws = []
    for child, weight in enumerate(weights):
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(level), *above, F.lit(child)), 11)
        exponential = -F.log((bits + 1) / F.lit(float(1 << 53)))
        draws.append(F.struct(F.when(weight > 0, exponential / weight).otherwise(F.lit(math.inf)), F.lit(child)))
    return draws[0]["col2"] if len(draws) == 1 else F.least(*draws)["col2"]


def shard_of(key: Column, shards: int) -> Column:
    """The shard, from 0 to ``shards - 1``, of each key; NULL is a key like any other."""
    per_region = RACKS_PER_REGION * SHARDS_PER_RACK
    regions = -(-shards // per_region)
    region = _drawn(key, "region", [], [F.lit(float(min(per_region, shards - i * per_region))) for i in range(regions)])
    left = F.lit(shards) - region * per_region

    def weigh(rest: Column, size: int) -> Column:
        return F.greatest(F.lit(0), F.least(F.lit(size), rest)).cast("double")

    rack = _drawn(key, "rack", [region], [weigh(left - i * SHARDS_PER_RACK, SHARDS_PER_RACK) for i in range(RACKS_PER_REGION)])
    left = left - rack * SHARDS_PER_RACK
    shard = _drawn(key, "shard", [region, rack], [weigh(left - i, 1) for i in range(SHARDS_PER_RACK)])
    return (region * per_region + rack * SHARDS_PER_RACK + shard).cast("int")


def assign_shards(docs: DataFrame, shards: int = 24) -> DataFrame:
    """All rows and columns of ``docs`` with ``shard``, ``slot`` and ``grown_shard`` added (replaced if present).

    ``slot`` numbers the rows of a shard from 0 without gaps.  ``grown_shard``
    is the shard that the row would have with one more shard.  Repeated ids
    share a shard and get slots of their own.

    Slots are numbered in parts of a shard, whose number grows with the root
    of the table's size, so no task sorts a whole shard.
    """
    parts = 1 + math.isqrt(docs.count()) // 8
    part, rows, before, within = (free_name(docs, name) for name in ("part", "rows", "before", "within"))
    drawn = F.pmod(F.xxhash64(F.lit("slot"), "doc_id"), F.lit(parts))
    placed = docs.withColumns({"shard": shard_of(F.col("doc_id"), shards), part: drawn})
    counts = placed.groupBy("shard", part).agg(F.count(F.lit(1)).alias(rows))
    earlier = Window.partitionBy("shard").orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", part, F.coalesce(F.sum(rows).over(earlier), F.lit(0)).alias(before))
    place = F.row_number().over(Window.partitionBy("shard", part).orderBy("doc_id")) - 1
    numbered = placed.withColumn(within, place).join(offsets, ["shard", part])
    slot = (F.col(before) + F.col(within)).cast("long")
    return numbered.withColumns({"slot": slot, "grown_shard": shard_of(F.col("doc_id"), shards + 1)}).drop(part, before, within)
