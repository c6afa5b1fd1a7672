"""Frequent itemsets over any number of baskets.

Baskets are dealt into chunks of bounded size.  A set that is frequent among
all baskets is at least as frequent in some chunk, so the sets frequent within
a chunk are all that can qualify.  Chunks also report sets that are a little
less frequent: nearly all sets that matter are then counted in every chunk at
once, and a second pass counts only those that some chunk left out and that can
still qualify.  How many sets there are depends on the support asked for, not on
the number of baskets, so a pass takes time in proportion to the baskets.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.workspace import materialize

# Baskets times items of a chunk, a byte each while it is searched.
CHUNK_CELLS = 1 << 26
LEAST_CHUNK = 1 << 16

# Share of the support asked for from which a chunk reports a set.
REPORTED_FROM = 0.92

_CODE = np.dtype(np.int32)
_COUNTED = "codes array<int>, freq bigint, size bigint"


def holdings(baskets: pa.Array, names: pa.Array) -> np.ndarray:
    """Whether each of the ``names`` (row) is in each basket (column)."""
    codes = pc.index_in(baskets.flatten(), value_set=names)
    known = codes.is_valid().to_numpy(zero_copy_only=False)
    has = np.zeros((len(names), len(baskets)), dtype=bool)
    has[codes.drop_null().to_numpy(), pc.list_parent_indices(baskets).to_numpy()[known]] = True
    return has


def packed_flags(rows: np.ndarray) -> np.ndarray:
    """Rows of flags as 64-bit words."""
    bits = np.packbits(rows, axis=1)
    return np.ascontiguousarray(np.pad(bits, ((0, 0), (0, -bits.shape[1] % 8)))).view(np.uint64)


def _frequent_sets(has: np.ndarray, least: int) -> pa.RecordBatch:
    """Itemsets in ``least`` baskets and their number of baskets, where ``has[item, basket]`` tells what a basket holds."""
    sets: list[bytes] = []
    counts: list[np.ndarray] = []

    def keep(start: bytes, codes: np.ndarray, count: np.ndarray) -> np.ndarray:
        kept = np.flatnonzero(count >= least)
        sets.extend(start + code.tobytes() for code in codes[kept])
        counts.append(count[kept])
        return kept

    def grow(start: bytes, codes: np.ndarray, rows: np.ndarray) -> None:
        for i in range(len(codes) - 1):
            longer, later = start + codes[i].tobytes(), codes[i + 1 :]
            both = rows[i + 1 :] & rows[i]
            kept = keep(longer, later, np.bitwise_count(both).sum(axis=1, dtype=np.int64))
            if len(kept) > 1:
                grow(longer, later[kept], both[kept])

    items = np.arange(len(has), dtype=_CODE)
    items = items[keep(b"", items, has.sum(axis=1, dtype=np.int64))]
    for i, item in enumerate(items[:-1]):  # only the baskets with the first item matter for the sets that begin with it
        first, later = item.tobytes(), items[i + 1 :]
        rows = packed_flags(has[later][:, np.flatnonzero(has[item])])
        kept = keep(first, later, np.bitwise_count(rows).sum(axis=1, dtype=np.int64))
        grow(first, later[kept], rows[kept])
    offsets = np.cumsum([0, *(len(s) // _CODE.itemsize for s in sets)]).astype(np.int32)
    codes = pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(sets), _CODE)))
    return pa.RecordBatch.from_arrays([codes, pa.array(np.concatenate(counts))], ["codes", "freq"])


def _given_sets(has: np.ndarray, sets: list[list[int]]) -> pa.RecordBatch:
    """The given itemsets and their number of baskets."""
    rows = packed_flags(has)
    freq = [int(np.bitwise_count(np.bitwise_and.reduce(rows[codes])).sum(dtype=np.int64)) for codes in sets]
    return pa.RecordBatch.from_arrays([pa.array(sets, pa.list_(pa.int32())), pa.array(freq, pa.int64())], ["codes", "freq"])


def _flags(names: list[str], items: str) -> Callable[[pa.Table], pa.Table]:
    """Turns a chunk of baskets into one row: their number, and for every item a bit per basket."""

    def pack(chunk: pa.Table) -> pa.Table:
        baskets = chunk.column(items).combine_chunks()
        has = holdings(baskets, pa.array(names, pa.string()))
        return pa.table({"size": [len(baskets)], "bits": [np.packbits(has).tobytes()]})

    return pack


def mine_itemsets(basket_df: DataFrame, total: int, least: int, items: str = "products") -> DataFrame:
    """``(items, freq)`` of every set of items in at least ``least`` of the ``total`` baskets.

    Items are distinct within a basket; sets are returned sorted.  The
    frequent items and the sets to count are brought to the driver.
    """
    single = basket_df.select(F.explode(items).alias("item")).groupBy("item").count().where(F.col("count") >= least)
    # the rarest first: sets are grown within the baskets of their first item, which are then few
    names = [row["item"] for row in sorted(single.collect(), key=lambda row: (row["count"], row["item"]))]
    if not names:
        return basket_df.sparkSession.createDataFrame([], "items array<string>, freq bigint")
    cores = basket_df.sparkSession.sparkContext.defaultParallelism
    chunks = -(-total // max(LEAST_CHUNK, min(CHUNK_CELLS // len(names), -(-total // cores))))
    dealt = basket_df.select(F.pmod(F.xxhash64(*basket_df.columns), F.lit(chunks)).alias("chunk"), items)
    packed = materialize(dealt.groupBy("chunk").applyInArrow(_flags(names, items), "size bigint, bits binary")).repartition(chunks)
    reported = least * REPORTED_FROM if chunks > 1 else least

    def counted(unsure=None) -> DataFrame:
        def count(batches):
            for batch in batches:
                for size, bits in zip(batch["size"].to_pylist(), batch["bits"]):
                    has = np.unpackbits(np.frombuffer(bits.as_buffer(), np.uint8), count=len(names) * size).reshape(len(names), size).view(bool)
                    sets = _given_sets(has, unsure.value) if unsure else _frequent_sets(has, max(1, math.ceil(reported * size / total)))
                    yield sets.append_column("size", pa.array(np.full(len(sets), size)))

        return packed.mapInArrow(count, _COUNTED).groupBy("codes").agg(F.sum("freq").alias("freq"), F.sum("size").alias("size"))

    found = counted()
    if chunks > 1:
        found = materialize(found)
        # a chunk that left a set out has it in fewer baskets than it reports from
        at_most = F.col("freq") + F.lit(reported) * (1 - F.col("size") / total)
        unsure = found.where((F.col("size") < total) & (at_most > least - 0.5)).select("codes").toArrow()["codes"].to_pylist()
        found = found.where(F.col("size") == total)
        if unsure:
            found = found.union(counted(basket_df.sparkSession.sparkContext.broadcast(unsure)))
        found = found.where(F.col("freq") >= least)
    return found.select(F.array_sort(F.transform("codes", lambda code: F.get(F.lit(names), code))).alias("items"), "freq")
