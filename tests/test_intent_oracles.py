"""Intent-table jobs with a plain SQL statement, checked in DuckDB."""

from __future__ import annotations

import pytest

from table_folders import data_dir
from fourfold.plans import intent
from oracle import assert_matches_sql

CASES = [
    (intent.drop_inactive_users, intent.DROP_INACTIVE_USERS_SQL),
    (intent.prepare_label, intent.PREPARE_LABEL_SQL),
    (intent.tag_visit_profile, intent.TAG_VISIT_PROFILE_SQL),
    (intent.classification_metrics, intent.CLASSIFICATION_METRICS_SQL),
    (intent.intent_clean_job, intent.INTENT_CLEAN_JOB_SQL),
    (intent.intent_drift_report, intent.INTENT_DRIFT_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, scale):
    base = data_dir(scale)
    assert_matches_sql(job(spark, base), sql, base)
