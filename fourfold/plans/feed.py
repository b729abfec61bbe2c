"""Batch jobs over the landed product feed (``product_feed`` table).

The streaming counterparts live in :mod:`fourfold.streaming.monitor`; both
share the record rules of :mod:`fourfold.operators.feed`.  ``*_SQL`` constants
state the results in DuckDB SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fourfold.operators import feed, prices
from fourfold.session import work_dir
from fourfold.sources.archive import archive_lines, read_archive
from fourfold.sources.tables import product_feed


def parse_product_feed(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Typed records of the valid feed lines; the other lines are written to a
    quarantine table (file_name, line_no, reason, line) under ``out``."""
    out = out or work_dir(spark, "parse_product_feed")
    lines = product_feed(spark, base)
    feed.quarantine(lines).write.parquet(f"{out}/quarantine")
    return feed.valid_records(lines)


def price_band(spark: SparkSession, base: str) -> DataFrame:
    return feed.price_band(feed.valid_records(product_feed(spark, base)))


def feed_validation_report(spark: SparkSession, base: str) -> DataFrame:
    return feed.feed_validation_report(product_feed(spark, base))


def sku_price_range(spark: SparkSession, base: str) -> DataFrame:
    return feed.sku_price_range(feed.valid_records(product_feed(spark, base)))


def approx_price_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return feed.approx_price_quantiles(feed.valid_records(product_feed(spark, base)))


def feed_landing_latency(spark: SparkSession, base: str) -> DataFrame:
    """Crawl-to-landing delay of the valid records of each landed file."""
    return feed.landing_latency(feed.valid_records(product_feed(spark, base), extra=("crawled_at",)))


def product_price_history(spark: SparkSession, base: str) -> DataFrame:
    """What each product cost at any moment: a row for every span with one price."""
    return prices.price_history(feed.valid_records(product_feed(spark, base)))


def price_index_job(spark: SparkSession, base: str) -> DataFrame:
    """How the shop's prices move from day to day."""
    return prices.price_index(feed.valid_records(product_feed(spark, base)))


def feed_archive_job(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Pack the lines of the many landed files into few files per landing day, and read them back."""
    store = store or work_dir(spark, "feed_archive") + "/archive"
    archive_lines(product_feed(spark, base), store)
    return read_archive(spark, store)


def band_counts(spark: SparkSession, base: str) -> DataFrame:
    """Batch band totals over the whole feed (what the monitor converges to)."""
    return feed.band_counts(feed.valid_records(product_feed(spark, base)))


# --- Reference SQL (DuckDB) -------------------------------------------------

_FIELD = r'(?:"((?:[^"]|"")*)"|([^",][^,]*|))'
_THREE = f"^{_FIELD},{_FIELD},{_FIELD}$"

FEED_RECORDS_CTE = f"""
lines AS (
  SELECT file_name, line_no, any_value(line) AS line, any_value(crawled_at) AS crawled_at,
         any_value(landed_at) AS landed_at, count(*) AS copies
  FROM product_feed GROUP BY file_name, line_no
),
texts AS (SELECT *, regexp_replace(line, '^﻿', '') AS text FROM lines),
fields AS (
  SELECT *,
    regexp_matches(text, '{_THREE}') AS is_three,
    len(string_split(regexp_replace(text, '(^|,)"(?:[^"]|"")*"', '\\1', 'g'), ',')) AS n_fields,
    replace(regexp_extract(text, '{_THREE}', 1), '""', '"') || regexp_extract(text, '{_THREE}', 2) AS f1,
    replace(regexp_extract(text, '{_THREE}', 3), '""', '"') || regexp_extract(text, '{_THREE}', 4) AS f2,
    replace(regexp_extract(text, '{_THREE}', 5), '""', '"') || regexp_extract(text, '{_THREE}', 6) AS f3
  FROM texts
),
classified AS (
  SELECT *, CASE
      WHEN text = '' THEN 'empty'
      WHEN n_fields <> 3 OR NOT is_three THEN 'field_count'
      WHEN f1 = 'sku' AND f2 = 'title' AND f3 = 'price' THEN 'header'
      WHEN f1 = '' THEN 'no_sku'
      WHEN NOT regexp_matches(f3, '^[+-]?[0-9]+(\\.[0-9]+)?$') THEN 'bad_price'
      ELSE 'valid' END AS reason
  FROM fields
),
records AS (
  SELECT file_name, line_no, f1 AS sku, f2 AS title, CAST(f3 AS DOUBLE) AS price, landed_at, crawled_at
  FROM classified WHERE reason = 'valid'
),
banded AS (
  SELECT *, CASE WHEN price >= 100 THEN 'at_or_above' ELSE 'below' END AS band FROM records
)
"""

PARSE_PRODUCT_FEED_SQL = "WITH" + FEED_RECORDS_CTE + """
SELECT file_name, line_no, sku, title, price, landed_at FROM records
"""
PRICE_BAND_SQL = "WITH" + FEED_RECORDS_CTE + "SELECT file_name, line_no, sku, price, band FROM banded"
FEED_VALIDATION_REPORT_SQL = "WITH" + FEED_RECORDS_CTE + """,
tagged AS (
  SELECT file_name, reason, 1 AS n FROM classified
  UNION ALL
  SELECT file_name, 'repeat' AS reason, copies - 1 AS n FROM classified WHERE copies > 1
)
SELECT reason, CAST(sum(n) AS BIGINT) AS n_lines, count(DISTINCT file_name) AS n_files
FROM tagged GROUP BY reason
"""
SKU_PRICE_RANGE_SQL = "WITH" + FEED_RECORDS_CTE + """
SELECT sku, count(*) AS n_records, count(DISTINCT price) AS n_prices,
       min(price) AS min_price, max(price) AS max_price
FROM records GROUP BY sku
"""
BAND_COUNTS_SQL = "WITH" + FEED_RECORDS_CTE + "SELECT band, count(*) AS n FROM banded GROUP BY band"
FEED_LANDING_LATENCY_SQL = "WITH" + FEED_RECORDS_CTE + """
SELECT file_name, landed_at, count(*) AS n_records,
       min((epoch_us(landed_at) - epoch_us(crawled_at)) / 1e6) AS min_delay_s,
       avg((epoch_us(landed_at) - epoch_us(crawled_at)) / 1e6) AS mean_delay_s,
       max((epoch_us(landed_at) - epoch_us(crawled_at)) / 1e6) AS max_delay_s
FROM records WHERE crawled_at IS NOT NULL GROUP BY file_name, landed_at
"""
PRODUCT_PRICE_HISTORY_SQL = "WITH" + FEED_RECORDS_CTE + """,
moves AS (
  SELECT *, row_number() OVER w AS place, price IS DISTINCT FROM lag(price) OVER w AS starts
  FROM records WINDOW w AS (PARTITION BY sku ORDER BY landed_at, file_name, line_no)
),
numbered AS (SELECT *, sum(starts::INT) OVER (PARTITION BY sku ORDER BY place) AS span FROM moves),
spans AS (
  SELECT sku, CAST(span AS INTEGER) AS span, any_value(price) AS price, arg_min(landed_at, place) AS valid_from, count(*) AS n_records
  FROM numbered GROUP BY sku, span
)
SELECT sku, span, price, valid_from, lead(valid_from) OVER (PARTITION BY sku ORDER BY span) AS valid_to, n_records FROM spans
"""
PRICE_INDEX_SQL = "WITH" + FEED_RECORDS_CTE + """,
daily AS (
  SELECT sku, CAST(landed_at AS DATE) AS landed_date, arg_max(price, (landed_at, file_name, line_no)) AS price
  FROM records WHERE price > 0 GROUP BY 1, 2
),
moves AS (SELECT *, price / lag(price) OVER (PARTITION BY sku ORDER BY landed_date) AS ratio FROM daily),
days AS (
  SELECT landed_date, count(*) AS n_products, count(ratio) AS n_matched, coalesce(exp(avg(ln(ratio))), 1.0) AS change
  FROM moves GROUP BY landed_date
)
SELECT *, 100 * product(change) OVER (ORDER BY landed_date) AS price_index FROM days
"""
FEED_ARCHIVE_SQL = """
SELECT DISTINCT CAST(landed_at AS DATE) AS landed_date, file_name, line_no, line, crawled_at, landed_at FROM product_feed
"""
