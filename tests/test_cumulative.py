"""Ranged running sums against a brute-force running sum."""

from __future__ import annotations

import math
import random

import pytest

from basketlab.operators.cumulative import prefix_sums


def _brute(rows, descending):
    """Per group, running sums of v over keys in order (NaN sorts above every number)."""
    out = {}
    for g in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == g]
        big = float("inf")
        mine.sort(key=lambda r: (big if math.isnan(r[1]) else r[1]), reverse=descending)
        if descending:
            mine.sort(key=lambda r: (0 if math.isnan(r[1]) else 1))
        total = 0
        for r in mine:
            total += r[2]
            out[(g, r[1] if not math.isnan(r[1]) else "nan")] = total
    return out


@pytest.mark.parametrize("seed,descending,ranges", [(1, False, 4), (2, True, 4), (3, False, 1), (4, True, 7)])
def test_prefix_sums_match_brute_force(spark, seed, descending, ranges):
    rng = random.Random(seed)
    keys = {g: rng.sample(range(1000), 60) for g in ("a", "b")}
    rows = [(g, float(k), rng.randint(0, 9)) for g, ks in keys.items() for k in ks]
    rows.append(("a", float("nan"), 5))
    df = spark.createDataFrame(rows, "g string, k double, v long")
    got = prefix_sums(df, ["k"], ["v"], group_cols=["g"], ranges=ranges, descending=descending, max_groups=2)
    result = {(r.g, r.k if not math.isnan(r.k) else "nan"): r.cum_v for r in got.collect()}
    assert result == _brute(rows, descending)
