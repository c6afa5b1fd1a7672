"""Feature jobs against the SQL that states their result and MLlib's Normalizer."""

from __future__ import annotations

import pytest
from basketlab.plans import features as P
from tests.oracle import assert_matches

CASES = [
    (P.time_slot_index, P.TIME_SLOT_INDEX_SQL),
    (P.time_slot_one_hot, P.TIME_SLOT_ONE_HOT_SQL),
    (P.normalized_features, P.NORMALIZED_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_feature_job_matches_sql(spark, sf001, job, sql):
    assert assert_matches(job(spark, sf001), sql, sf001) > 0


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_feature_job_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert assert_matches(job(spark, odd_dir), sql, odd_dir) > 0
