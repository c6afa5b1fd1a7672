"""Joins with a small side, broadcast only behind a proven size bound.

* :func:`join_bounded` -- the side's row count is bounded by construction
  (a row per range of a fixed range count, one per time slot).
* :func:`join_checked` -- the side is cheap to count (a catalogue scan); it
  is counted, up to the bound, before it is broadcast.

Beyond the bound both fall back to Spark's shuffle join, where adaptive
execution splits skewed keys, so a side that outgrows expectations still
joins correctly.  Other joins of aggregates are left to Spark, which
broadcasts them at run time when their measured size is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most rows a side may have to be broadcast without measuring it.
BOUNDED_MAX_ROWS = 1_000_000


def join_bounded(
    big: DataFrame, small: DataFrame, on: str | Sequence[str], max_rows: int, how: str = "inner"
) -> DataFrame:
    """Join with a side known to have at most ``max_rows`` rows, broadcast.

    ``max_rows`` is the caller's bound by construction; above
    :data:`BOUNDED_MAX_ROWS` the side is joined by shuffle instead.
    """
    side = F.broadcast(small) if max_rows <= BOUNDED_MAX_ROWS else small
    return big.join(side, on=on, how=how)


def join_checked(
    big: DataFrame, small: DataFrame, on: str | Sequence[str], max_rows: int, how: str = "inner"
) -> DataFrame:
    """Join with a catalogue-like side, broadcast once a count proves it small.

    Meant for small sides that are cheap to count (a scan of a catalogue):
    the count reads at most ``max_rows + 1`` rows.  A larger side is joined by
    shuffle, where adaptive execution splits skewed keys.
    """
    small_enough = small.limit(max_rows + 1).count() <= max_rows
    return big.join(F.broadcast(small) if small_enough else small, on=on, how=how)
