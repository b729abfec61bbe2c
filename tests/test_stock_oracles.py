"""Stock-series jobs against their reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from fourfold.plans import stock
from oracle import assert_matches_sql

CASES = [
    (stock.drop_zero_close, stock.DROP_ZERO_CLOSE_SQL),
    (stock.daily_returns, stock.DAILY_RETURNS_SQL),
    (stock.sma_forecast, stock.SMA_FORECAST_SQL),
    (stock.sma_forecast_standard, stock.SMA_FORECAST_STANDARD_SQL),
    (stock.forecast_comparison, stock.FORECAST_COMPARISON_SQL),
    (stock.forecast_summary, stock.FORECAST_SUMMARY_SQL),
    (stock.forecast_error_by_year, stock.FORECAST_ERROR_BY_YEAR_SQL),
    (stock.forecast_direction_hit_rate, stock.FORECAST_DIRECTION_HIT_RATE_SQL),
    (stock.forecast_window_sweep, stock.FORECAST_WINDOW_SWEEP_SQL),
    (stock.yearly_return_stats, stock.YEARLY_RETURN_STATS_SQL),
    (stock.quote_validation_report, stock.QUOTE_VALIDATION_REPORT_SQL),
    (stock.quote_gap_report, stock.QUOTE_GAP_REPORT_SQL),
    (stock.quotes_latest_upsert, stock.QUOTES_LATEST_UPSERT_SQL),
    (stock.stock_returns_job, stock.STOCK_RETURNS_JOB_SQL),
    (stock.stock_forecast_job, stock.STOCK_FORECAST_JOB_SQL),
    (stock.quote_delivery_by_day, stock.QUOTE_DELIVERY_BY_DAY_SQL),
    (stock.next_day_forecast_job, stock.NEXT_DAY_FORECAST_SQL),
    (stock.market_beta, stock.MARKET_BETA_SQL),
    (stock.forecast_as_delivered, stock.FORECAST_AS_DELIVERED_SQL),
    (stock.forecast_backtest_job, stock.FORECAST_BACKTEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, scale):
    from table_folders import data_dir
    base = data_dir(scale)
    assert_matches_sql(job(spark, base), sql, base)
