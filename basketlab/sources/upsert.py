"""Current order lines from landed batches.

A line is identified by ``(order_id, add_to_cart_order)``, and of all lines
with the same key the one that landed last counts.  Batches are appended as
plain Parquet, partitioned by landing period, and the current table is one
aggregation over them.  "Latest landing time wins" does not depend on how
lines are cut into batches or on their order, and a batch that is merged
twice changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.sources.order_lines import ALL_COLUMNS, ORDER_LINES_SCHEMA
from basketlab.workspace import write_partitioned

KEY = ["order_id", "add_to_cart_order"]
PERIOD = "landed"


def latest_per_key(df: DataFrame, key: Sequence[str] = KEY, order_by: str = "received_at") -> DataFrame:
    """One row per key: the row with the greatest ``order_by``.

    ``max_by`` over a struct of the other columns is a plain aggregate, so
    Spark combines within each task before the shuffle; a key that repeats
    very often does not pile up on one reducer.
    """
    others = [c for c in df.columns if c not in key]
    latest = F.max_by(F.struct(*others), F.col(order_by)).alias("row")
    return df.groupBy(*key).agg(latest).select(*key, "row.*")


def merge_lines(batch: DataFrame, path: str, unit: str = "week") -> None:
    """Merge landed lines into the table at ``path``; any number of landing periods at once."""
    period = F.to_date(F.date_trunc(unit, "received_at"))
    write_partitioned(batch.select(*ALL_COLUMNS, period.alias(PERIOD)), path, PERIOD, mode="append")


def current_lines(spark: SparkSession, path: str) -> DataFrame:
    """The line that landed last for every key of the table at ``path``."""
    return latest_per_key(spark.read.schema(ORDER_LINES_SCHEMA).parquet(path)).select(*ALL_COLUMNS)
