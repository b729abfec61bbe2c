"""Trust-network jobs against their reference SQL."""

from __future__ import annotations

import pytest

from table_folders import data_dir
from fourfold.plans import trust
from oracle import assert_matches_sql

CASES = [
    (trust.graph_vertices, trust.GRAPH_VERTICES_SQL),
    (trust.vertex_count, trust.VERTEX_COUNT_SQL),
    (trust.in_degrees, trust.IN_DEGREES_SQL),
    (trust.out_degrees, trust.OUT_DEGREES_SQL),
    (trust.top_trusted, trust.TOP_TRUSTED_SQL),
    (trust.top_trusted_fraction, trust.TOP_TRUSTED_FRACTION_SQL),
    (trust.in_degree_histogram, trust.IN_DEGREE_HISTOGRAM_SQL),
    (trust.flag_trusted, trust.FLAG_TRUSTED_SQL),
    (trust.trusted_out_degrees, trust.TRUSTED_OUT_DEGREES_SQL),
    (trust.hot_list, trust.HOT_LIST_SQL),
    (trust.in_neighbors, trust.IN_NEIGHBORS_SQL),
    (trust.two_hop_pairs, trust.TWO_HOP_PAIRS_SQL),
    (trust.hop_distances, trust.HOP_DISTANCES_SQL),
    (trust.trust_candidates, trust.TRUST_CANDIDATES_SQL),
    (trust.recommend_trust, trust.RECOMMEND_TRUST_SQL),
    (trust.candidate_path_counts, trust.CANDIDATE_PATH_COUNTS_SQL),
    (trust.mutual_trust_pairs, trust.MUTUAL_TRUST_PAIRS_SQL),
    (trust.recommend_trusted_reviewers, trust.RECOMMEND_TRUSTED_REVIEWERS_SQL),
    (trust.edge_validation_report, trust.EDGE_VALIDATION_REPORT_SQL),
    (trust.trust_paid_reviewers_job, trust.TRUST_PAID_REVIEWERS_JOB_SQL),
    (trust.trust_hot_list_job, trust.TRUST_HOT_LIST_JOB_SQL),
    (trust.trust_recommend_job, trust.TRUST_RECOMMEND_JOB_SQL),
    (trust.hop_distances_k, trust.HOP_DISTANCES_K_SQL),
    (trust.trust_hub_report, trust.TRUST_HUB_REPORT_SQL),
    (trust.trust_clustering, trust.TRUST_CLUSTERING_SQL),
    (trust.paid_reviewer_audit_job, trust.PAID_REVIEWER_AUDIT_SQL),
    (trust.recommendation_holdout_job, trust.RECOMMENDATION_HOLDOUT_SQL),
    (trust.reviewers_with_shared_audience, trust.SHARED_AUDIENCE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, scale):
    base = data_dir(scale)
    assert_matches_sql(job(spark, base), sql, base)
