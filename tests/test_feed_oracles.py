"""Batch feed jobs against their reference SQL."""

from __future__ import annotations

import pytest

from table_folders import data_dir
from fourfold.plans import feed
from oracle import assert_matches_sql

CASES = [
    (feed.feed_archive_job, feed.FEED_ARCHIVE_SQL),
    (feed.product_price_history, feed.PRODUCT_PRICE_HISTORY_SQL),
    (feed.price_index_job, feed.PRICE_INDEX_SQL),
    (feed.parse_product_feed, feed.PARSE_PRODUCT_FEED_SQL),
    (feed.price_band, feed.PRICE_BAND_SQL),
    (feed.feed_validation_report, feed.FEED_VALIDATION_REPORT_SQL),
    (feed.sku_price_range, feed.SKU_PRICE_RANGE_SQL),
    (feed.band_counts, feed.BAND_COUNTS_SQL),
    (feed.feed_landing_latency, feed.FEED_LANDING_LATENCY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, scale):
    base = data_dir(scale)
    assert_matches_sql(job(spark, base), sql, base)
