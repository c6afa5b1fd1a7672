"""History jobs against the SQL that states their result, and on small made-up lines."""

from __future__ import annotations

from datetime import datetime

import pytest
from basketlab.operators import next_orders as N
from basketlab.sources.order_lines import ORDER_LINES_SCHEMA


def _lines(spark, *rows):
    """Made-up lines: (order, user, position, product, cart place, reordered, landing day and month, gap)."""
    full = [(o, u, n, 1, 9, gap, p, c, 1, "Own", "own name", r, datetime(2026, month, day)) for o, u, n, p, c, r, day, month, gap in rows]
    return spark.createDataFrame(full, ORDER_LINES_SCHEMA)


def test_candidates_count_earlier_orders_only(spark):
    lines = _lines(
        spark,
        (1, 1, 1, 7, 1, 0, 1, 3, None), (1, 1, 1, 7, 1, 0, 1, 3, None), (2, 1, 2, 7, 1, 1, 1, 4, 30.0),
        (2, 1, 2, 8, 2, 0, 1, 4, 30.0), (3, 1, 4, 8, 1, 1, 1, 5, 30.0), (9, 2, 1, 7, 1, 0, 1, 3, None),
    )
    rows = N.purchase_candidates(lines).select("user_id", "target", "product_id", "times_bought", "last_bought", "bought").collect()
    assert set(map(tuple, rows)) == {
        (1, "training", 7, 1, 1, 1), (1, "latest", 7, 2, 2, 0), (1, "latest", 8, 1, 2, 1),
        (1, "next", 7, 2, 2, None), (1, "next", 8, 2, 4, None), (2, "next", 7, 1, 1, None),
    }
    assert len(rows) == 6
    none = N.purchase_candidates(lines.limit(0))
    assert N.next_order_probabilities(none, N.fit_next_orders(none)).count() == 0
