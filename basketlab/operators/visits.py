"""What visitors of the shop do, in order: the step before each purchase."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

EVENT = ["event_id", "user_id", "ts", "event_type"]
PURCHASE = "purchase"


def _time_of_day(ts: Column) -> Column:
    """Microseconds since midnight; read off the clock, so no time zone takes part."""
    seconds = F.hour(ts) * 3600 + F.minute(ts) * 60
    return seconds.cast("long") * 1_000_000 + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("long")


def latest_event_before_purchase(events: DataFrame) -> DataFrame:
    """Every purchase with the same visitor's latest other event strictly before it.

    Rows that agree in all of ``EVENT`` are one event.  Among events of the
    same time the greatest id counts, then the last type in binary order.  A
    purchase without visitor or time, or without an earlier event, has NULLs.

    Events are put in order per visitor and day, so a visitor with very many
    events is spread over many tasks.  What happened before a day reaches its
    purchases as one row per day.
    """
    events = events.select(*EVENT).distinct()
    bought = F.col("event_type").eqNullSafe(PURCHASE)
    placed = events.where("user_id IS NOT NULL AND ts IS NOT NULL")
    placed = placed.withColumns({"at": _time_of_day(F.col("ts")), "day": F.to_date("ts")})
    other = F.when(F.col("event_type").isNotNull() & ~bought, F.struct("ts", "event_id", "event_type"))

    by_day = Window.partitionBy("user_id", "day")
    earlier_today = F.max(other).over(by_day.orderBy("at").rangeBetween(Window.unboundedPreceding, -1))
    purchases = placed.select(*EVENT, "day", earlier_today.alias("today")).where(bought)
    days = placed.groupBy("user_id", "day").agg(F.max(other).alias("latest"))
    before = F.max("latest").over(Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
    joined = purchases.join(days.select("user_id", "day", before.alias("before")), ["user_id", "day"])
    prior = F.coalesce("today", "before")

    unplaced = events.where(bought & (F.col("user_id").isNull() | F.col("ts").isNull()))
    found = joined.select("event_id", "user_id", "ts", prior.alias("prior")).unionByName(
        unplaced.select("event_id", "user_id", "ts", F.lit(None).alias("prior"))
    )
    return found.select(
        "event_id", "user_id", "ts",
        F.col("prior.event_id").alias("prior_event_id"), F.col("prior.event_type").alias("prior_event_type"), F.col("prior.ts").alias("prior_ts"),
    )
