"""Stock-series jobs over the ``stock_quotes`` table.

Each ``*_job``/query function takes a session and the folder holding the
tables and returns a DataFrame.  The ``*_SQL`` constants state the same
results in plain SQL over the raw table; the test suite runs them in DuckDB
and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fourfold.operators import backtest, calendar, series
from fourfold.session import work_dir
from fourfold.sources import prices as price_io
from fourfold.sources.tables import market_calendar, stock_quotes

FORECAST_WINDOW = 7
CHART_YEAR = 2019


def load_returns(spark: SparkSession, base: str) -> DataFrame:
    return series.daily_returns(series.price_series(stock_quotes(spark, base)))


def load_forecast(spark: SparkSession, base: str) -> DataFrame:
    return series.sma_forecast(load_returns(spark, base), FORECAST_WINDOW)


def drop_zero_close(spark: SparkSession, base: str) -> DataFrame:
    """Settled daily closes without zero or missing closes."""
    return series.price_series(stock_quotes(spark, base))


def daily_returns(spark: SparkSession, base: str) -> DataFrame:
    """Daily relative change of the close per symbol."""
    return load_returns(spark, base)


def sma_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Seven-row moving-average forecast: the previous six returns summed, divided by seven."""
    return load_forecast(spark, base)


def sma_forecast_standard(spark: SparkSession, base: str) -> DataFrame:
    """Documented moving-average forecast: mean of the previous seven returns."""
    return series.sma_forecast_standard(load_returns(spark, base), FORECAST_WINDOW)


def forecast_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Chart data of one year: rounded actual and forecast returns."""
    return series.forecast_comparison(load_forecast(spark, base), CHART_YEAR)


def forecast_summary(spark: SparkSession, base: str) -> DataFrame:
    """Chart markers of one year: extremes and means of both series."""
    return series.forecast_summary(series.forecast_comparison(load_forecast(spark, base), CHART_YEAR))


def forecast_error_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Forecast error of the six-over-seven moving average per symbol and year."""
    return series.forecast_error_by_year(load_forecast(spark, base))


def forecast_direction_hit_rate(spark: SparkSession, base: str) -> DataFrame:
    """How often the six-over-seven forecast has the sign of the actual move."""
    return series.forecast_direction_hit_rate(load_forecast(spark, base))


def forecast_window_sweep(spark: SparkSession, base: str) -> DataFrame:
    """Error of the documented forecast for windows 3, 5, 7, 10 and 20."""
    return series.forecast_window_sweep(load_returns(spark, base))


def yearly_return_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per symbol and year statistics of daily returns."""
    return series.yearly_return_stats(load_returns(spark, base))


def quote_validation_report(spark: SparkSession, base: str) -> DataFrame:
    """Per-symbol quality report of the quote deliveries."""
    return series.quote_validation_report(stock_quotes(spark, base))


def quote_gap_report(spark: SparkSession, base: str) -> DataFrame:
    """Market days each symbol misses between its first and last date."""
    return series.quote_gap_report(stock_quotes(spark, base))


def quote_delivery_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Per market day, how many of the listed symbols delivered a quote."""
    return calendar.delivery_by_day(stock_quotes(spark, base), calendar.settle_calendar(market_calendar(spark, base)))


def next_day_forecast_job(spark: SparkSession, base: str) -> DataFrame:
    """Each symbol's expected return on the next market day, for which no price exists yet."""
    return calendar.next_day_forecast(load_returns(spark, base), calendar.settle_calendar(market_calendar(spark, base)),
                                      FORECAST_WINDOW)


def market_beta(spark: SparkSession, base: str) -> DataFrame:
    """How strongly each symbol moves with the whole market."""
    return calendar.market_beta(load_returns(spark, base))


def forecast_as_delivered(spark: SparkSession, base: str) -> DataFrame:
    """Each day's forecast from the quotes delivered by then, beside the one from settled quotes."""
    return backtest.forecast_as_delivered(stock_quotes(spark, base), FORECAST_WINDOW)


def forecast_backtest_job(spark: SparkSession, base: str) -> DataFrame:
    """What holding the stocks that were forecast to rise would have earned, day by day."""
    return backtest.backtest(forecast_as_delivered(spark, base))


def stock_returns_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Settle deliveries, drop unusable closes, compute returns and store them
    partitioned by symbol.  Returns the stored series read back."""
    out = out or work_dir(spark, "stock_returns") + "/returns"
    price_io.write_returns(load_returns(spark, base), out)
    return price_io.read_returns(spark, out)


def stock_forecast_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Read every stored part of the return series, forecast each day with the
    six-over-seven moving average and write one folder per calendar year."""
    root = out or work_dir(spark, "stock_forecast")
    returns = stock_returns_job(spark, base, f"{root}/returns")
    forecast = series.sma_forecast(returns, FORECAST_WINDOW)
    price_io.write_by_year(forecast, f"{root}/forecast")
    return price_io.read_by_year(spark, f"{root}/forecast")


def returns_text_roundtrip(spark: SparkSession, path: str) -> DataFrame:
    """Read a return series stored in the legacy ``(date,value)`` text form."""
    return price_io.read_returns(spark, path, fmt="text")


def returns_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """Daily returns from headerless CSV quotes, one ``symbol=...`` folder per stock."""
    closes = price_io.read_prices_csv(spark, path, symbol_folders=True)
    return series.daily_returns(series.drop_zero_close(closes))


def price_files_forecast(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Returns and forecasts from headerless CSV quotes, one ``symbol=...`` folder per stock.

    The returns are stored under ``out`` and the forecasts beside them, a folder for each
    year.  The first six days of a stock have no forecast."""
    price_io.write_returns(returns_from_csv(spark, path), f"{out}/returns")
    returns = price_io.read_returns(spark, f"{out}/returns")
    price_io.write_by_year(series.sma_forecast(returns, FORECAST_WINDOW), f"{out}/forecast")
    forecasts = price_io.read_by_year(spark, f"{out}/forecast").select("symbol", "trade_date", "forecast")
    return returns.join(forecasts, ["symbol", "trade_date"], "left").select("symbol", "trade_date", "daily_return", "forecast")


# --- Reference SQL (DuckDB) -------------------------------------------------

SETTLED_PRICES_CTE = """
settled AS (
  SELECT symbol, trade_date, close FROM (
    SELECT symbol, trade_date, close,
           row_number() OVER (PARTITION BY symbol, trade_date ORDER BY ingested_at DESC) AS rn
    FROM stock_quotes) t
  WHERE rn = 1
),
prices AS (SELECT symbol, trade_date, close FROM settled WHERE close IS NOT NULL AND close <> 0),
returns AS (
  SELECT symbol, trade_date,
         coalesce((close - lag(close) OVER (PARTITION BY symbol ORDER BY trade_date))
                  / lag(close) OVER (PARTITION BY symbol ORDER BY trade_date), 0.0) AS daily_return,
         row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS rn
  FROM prices
),
forecast AS (
  SELECT symbol, trade_date, actual, forecast FROM (
    SELECT symbol, trade_date, daily_return AS actual, rn,
           sum(daily_return) OVER (PARTITION BY symbol ORDER BY trade_date
                                   ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) / 7.0 AS forecast
    FROM returns) f
  WHERE rn >= 7
),
comparison AS (
  SELECT symbol, trade_date,
         round_even(actual * 1000, 0) / 1000 + 0.0 AS actual,
         round_even(forecast * 1000, 0) / 1000 + 0.0 AS forecast
  FROM forecast WHERE year(trade_date) = 2019
)
"""

DROP_ZERO_CLOSE_SQL = "WITH" + SETTLED_PRICES_CTE + "SELECT symbol, trade_date, close FROM prices"

DAILY_RETURNS_SQL = "WITH" + SETTLED_PRICES_CTE + "SELECT symbol, trade_date, daily_return FROM returns"

SMA_FORECAST_SQL = "WITH" + SETTLED_PRICES_CTE + "SELECT symbol, trade_date, actual, forecast FROM forecast"

SMA_FORECAST_STANDARD_SQL = "WITH" + SETTLED_PRICES_CTE + """
SELECT symbol, trade_date, actual, forecast FROM (
  SELECT symbol, trade_date, daily_return AS actual, rn,
         avg(daily_return) OVER (PARTITION BY symbol ORDER BY trade_date
                                 ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS forecast
  FROM returns) s
WHERE rn > 7
"""

FORECAST_COMPARISON_SQL = "WITH" + SETTLED_PRICES_CTE + "SELECT * FROM comparison"

FORECAST_SUMMARY_SQL = "WITH" + SETTLED_PRICES_CTE + """,
long AS (
  SELECT symbol, trade_date, 'actual' AS series, actual AS value FROM comparison
  UNION ALL
  SELECT symbol, trade_date, 'forecast' AS series, forecast AS value FROM comparison
)
SELECT symbol, series,
       max(value) AS max_value, arg_min(trade_date, (-value, trade_date)) AS max_date,
       min(value) AS min_value, arg_min(trade_date, (value, trade_date)) AS min_date,
       avg(value) AS avg_value
FROM long GROUP BY symbol, series
"""

FORECAST_ERROR_BY_YEAR_SQL = "WITH" + SETTLED_PRICES_CTE + """
SELECT symbol, CAST(year(trade_date) AS INTEGER) AS year, count(*) AS n,
       avg(abs(forecast - actual)) AS mae,
       sqrt(avg((forecast - actual) * (forecast - actual))) AS rmse,
       avg(forecast - actual) AS bias
FROM forecast GROUP BY 1, 2
"""

FORECAST_DIRECTION_HIT_RATE_SQL = "WITH" + SETTLED_PRICES_CTE + """
SELECT symbol, CAST(year(trade_date) AS INTEGER) AS year, count(*) AS n,
       CAST(sum(CASE WHEN sign(forecast) = sign(actual) THEN 1 ELSE 0 END) AS BIGINT) AS hits,
       sum(CASE WHEN sign(forecast) = sign(actual) THEN 1 ELSE 0 END) / count(*) AS hit_rate
FROM forecast GROUP BY 1, 2
"""

FORECAST_WINDOW_SWEEP_SQL = "WITH" + SETTLED_PRICES_CTE + """,
windows AS (SELECT unnest([3, 5, 7, 10, 20]) AS n),
history AS (
  SELECT r.symbol, r.rn, w.n, r.daily_return AS actual,
         (SELECT avg(p.daily_return) FROM returns p
          WHERE p.symbol = r.symbol AND p.rn BETWEEN r.rn - w.n AND r.rn - 1) AS forecast
  FROM returns r, windows w WHERE r.rn > w.n
)
SELECT symbol, CAST(n AS INTEGER) AS window, count(*) AS n_rows, avg(abs(forecast - actual)) AS mae
FROM history GROUP BY symbol, n
"""

YEARLY_RETURN_STATS_SQL = "WITH" + SETTLED_PRICES_CTE + """
SELECT symbol, CAST(year(trade_date) AS INTEGER) AS year, count(*) AS n_days,
       avg(daily_return) AS mean_return, stddev_samp(daily_return) AS std_return,
       min(daily_return) AS min_return, max(daily_return) AS max_return,
       product(1 + daily_return) - 1 AS compound_return
FROM returns GROUP BY 1, 2
"""

QUOTE_VALIDATION_REPORT_SQL = """
WITH versions AS (
  SELECT symbol, trade_date, ingested_at, count(*) AS copies, any_value(close) AS close,
         CASE WHEN CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) > trade_date + INTERVAL 1 DAY
              THEN 1 ELSE 0 END AS late
  FROM stock_quotes GROUP BY symbol, trade_date, ingested_at
),
days AS (
  SELECT symbol, trade_date, sum(copies) AS n_rows, count(*) AS n_versions,
         sum(late) AS n_late,
         (SELECT v2.close FROM versions v2 WHERE v2.symbol = v.symbol AND v2.trade_date = v.trade_date
          ORDER BY v2.ingested_at DESC LIMIT 1) AS close
  FROM versions v GROUP BY symbol, trade_date
)
SELECT symbol, CAST(sum(n_rows) AS BIGINT) AS n_rows,
       CAST(sum(n_rows) - sum(n_versions) AS BIGINT) AS n_repeats,
       count(*) AS n_days,
       count(*) FILTER (WHERE n_versions > 1) AS n_corrected,
       count(*) FILTER (WHERE close = 0) AS n_zero_close,
       count(*) FILTER (WHERE close IS NULL) AS n_null_close,
       CAST(sum(n_late) AS BIGINT) AS n_late,
       min(trade_date) AS first_date, max(trade_date) AS last_date
FROM days GROUP BY symbol
"""

QUOTES_LATEST_UPSERT_SQL = """
SELECT symbol, trade_date, open, high, low, close, volume, ingested_at, n_versions FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY ingested_at DESC) AS rn,
         count(DISTINCT ingested_at) OVER (PARTITION BY symbol, trade_date) AS n_versions
  FROM stock_quotes) t
WHERE rn = 1
"""

STOCK_RETURNS_JOB_SQL = DAILY_RETURNS_SQL

STOCK_FORECAST_JOB_SQL = "WITH" + SETTLED_PRICES_CTE + """
SELECT symbol, trade_date, CAST(year(trade_date) AS INTEGER) AS year, actual, forecast FROM forecast
"""

RETURNS_TEXT_ROUNDTRIP_SQL = DAILY_RETURNS_SQL


def quotes_latest_upsert(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Merge all delivered quotes into the curated one-row-per-day table and
    return it; later deliveries replace earlier ones whatever their order."""
    from fourfold.operators.upsert import upsert_latest
    store = store or work_dir(spark, "quotes_curated")
    current = upsert_latest(spark, stock_quotes(spark, base), store,
                            key=series.KEY, stamp="ingested_at", values=series.QUOTE_VALUES)
    return current_quotes(current)


def current_quotes(current: DataFrame) -> DataFrame:
    """Curated snapshot in report form: ``n_versions`` instead of the stamp set."""
    return current.select(*series.KEY, *series.QUOTE_VALUES, "ingested_at",
                          F.size("versions").cast("long").alias("n_versions"))

QUOTE_GAP_REPORT_SQL = """
WITH calendar AS (
  SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS day_no
  FROM (SELECT DISTINCT trade_date FROM stock_quotes) d
),
spans AS (
  SELECT symbol, min(trade_date) AS first_date, max(trade_date) AS last_date,
         count(DISTINCT trade_date) AS n_days
  FROM stock_quotes GROUP BY symbol
)
SELECT s.symbol, s.first_date, s.last_date,
       (SELECT count(*) FROM calendar c WHERE c.trade_date BETWEEN s.first_date AND s.last_date) AS market_days,
       s.n_days,
       (SELECT count(*) FROM calendar c WHERE c.trade_date BETWEEN s.first_date AND s.last_date) - s.n_days
         AS missing_days
FROM spans s
"""
CALENDAR_CTE = """
calendar AS (SELECT market_date, arg_max(is_open, published_at) AS is_open FROM market_calendar GROUP BY market_date)
"""
QUOTE_DELIVERY_BY_DAY_SQL = "WITH" + CALENDAR_CTE + """,
lives AS (SELECT symbol, min(trade_date) AS a, max(trade_date) AS b FROM stock_quotes GROUP BY symbol),
delivered AS (SELECT trade_date, count(DISTINCT symbol) AS n FROM stock_quotes GROUP BY trade_date),
days AS (
  SELECT market_date AS d FROM calendar WHERE is_open AND market_date BETWEEN (SELECT min(a) FROM lives)
                                                                          AND (SELECT max(b) FROM lives)
  UNION SELECT trade_date FROM delivered
),
counted AS (
  SELECT d AS market_date, coalesce(c.is_open, false) AS is_open,
         (SELECT count(*) FROM lives WHERE d BETWEEN a AND b) AS n_listed, coalesce(q.n, 0) AS n_delivered
  FROM days LEFT JOIN calendar c ON c.market_date = d LEFT JOIN delivered q ON q.trade_date = d
)
SELECT *, CASE WHEN is_open THEN n_listed - n_delivered ELSE 0 END AS n_missing FROM counted
"""
NEXT_DAY_FORECAST_SQL = "WITH" + SETTLED_PRICES_CTE + "," + CALENDAR_CTE + """,
latest AS (
  SELECT symbol, trade_date, daily_return, row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) AS back
  FROM returns
)
SELECT symbol, max(trade_date) AS last_date,
       (SELECT min(market_date) FROM calendar c WHERE c.is_open AND c.market_date > max(l.trade_date)) AS forecast_date,
       sum(daily_return) / 7 AS forecast
FROM latest l WHERE back <= 6 GROUP BY symbol HAVING count(*) = 6
"""
MARKET_BETA_SQL = "WITH" + SETTLED_PRICES_CTE + """,
market AS (SELECT trade_date, avg(daily_return) AS m FROM returns GROUP BY trade_date)
SELECT symbol, count(*) AS n_days, CASE WHEN max(m) > min(m) THEN covar_pop(daily_return, m) / var_pop(m) END AS beta,
       CASE WHEN max(m) > min(m) AND max(daily_return) > min(daily_return) THEN corr(daily_return, m) END AS correlation
FROM returns r JOIN market USING (trade_date) GROUP BY symbol
"""
PRICE_FILES_FORECAST_SQL = "WITH" + SETTLED_PRICES_CTE + """
SELECT r.symbol, r.trade_date, r.daily_return, f.forecast FROM returns r LEFT JOIN forecast f USING (symbol, trade_date)
"""
AS_DELIVERED_CTE = SETTLED_PRICES_CTE + """,
known AS (
  SELECT r.symbol, r.trade_date AS d, q.trade_date, arg_max(coalesce(q.close, 0), q.ingested_at) AS close
  FROM returns r JOIN stock_quotes q ON q.symbol = r.symbol AND q.trade_date < r.trade_date
                                    AND q.ingested_at < CAST(r.trade_date AS TIMESTAMP)
  GROUP BY ALL
),
steps AS (
  SELECT symbol, d, coalesce(close / lag(close) OVER w - 1, 0.0) AS r, row_number() OVER (PARTITION BY symbol, d ORDER BY trade_date DESC) AS back
  FROM known WHERE close <> 0 WINDOW w AS (PARTITION BY symbol, d ORDER BY trade_date)
),
delivered AS (
  SELECT symbol, d AS trade_date, sum(r) / 7 AS forecast FROM steps WHERE back <= 6 GROUP BY symbol, d HAVING count(*) = 6
),
as_delivered AS (
  SELECT symbol, trade_date, r.daily_return AS actual, d.forecast, f.forecast AS settled_forecast
  FROM returns r JOIN delivered d USING (symbol, trade_date) LEFT JOIN forecast f USING (symbol, trade_date)
)
"""
FORECAST_AS_DELIVERED_SQL = "WITH" + AS_DELIVERED_CTE + "SELECT * FROM as_delivered"
FORECAST_BACKTEST_SQL = "WITH" + AS_DELIVERED_CTE + """,
days AS (
  SELECT trade_date, count(*) AS n_stocks, count(*) FILTER (forecast > 1e-12) AS n_held,
         coalesce(avg(actual) FILTER (forecast > 1e-12), 0.0) AS held_return, avg(actual) AS market_return
  FROM as_delivered GROUP BY trade_date
)
SELECT *, product(1 + held_return) OVER (ORDER BY trade_date) AS held_value,
       product(1 + market_return) OVER (ORDER BY trade_date) AS market_value
FROM days
"""
