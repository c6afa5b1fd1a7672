"""Jobs over the shop's event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlab.operators import visits as V
from basketlab.sources.events import load_events


def latest_event_before_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each visitor did last before every purchase, to credit the step that led to the sale."""
    return V.latest_event_before_purchase(load_events(spark, data_dir))


LATEST_EVENT_BEFORE_PURCHASE_SQL = """
WITH known AS (SELECT DISTINCT event_id, user_id, ts, event_type FROM events),
candidates AS (
  SELECT p.event_id, p.user_id, p.ts, o.event_id AS prior_event_id, o.event_type AS prior_event_type, o.ts AS prior_ts,
         row_number() OVER (PARTITION BY p.event_id, p.user_id, p.ts ORDER BY o.ts DESC NULLS LAST, o.event_id DESC, o.event_type DESC) AS place
  FROM known p LEFT JOIN known o ON o.user_id = p.user_id AND o.ts < p.ts AND o.event_type <> 'purchase'
  WHERE p.event_type = 'purchase')
SELECT * EXCLUDE (place) FROM candidates WHERE place = 1
"""
