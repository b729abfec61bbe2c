"""Product-feed records: parse landed CSV lines, quarantine bad ones, band
prices and summarise.

Works on batch and streaming DataFrames alike (column expressions only).
Input lines carry ``file_name, line_no, line, crawled_at, landed_at``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fourfold.functions.csv_record import is_decimal, parse_three_fields

THRESHOLD = 100.0
AT_OR_ABOVE = "at_or_above"
BELOW = "below"
LINE_KEY = ("file_name", "line_no")
REASONS = ("empty", "field_count", "header", "no_sku", "bad_price", "valid")


def dedupe_lines(lines: DataFrame) -> DataFrame:
    """Exact repeated rows once.  All columns are keys, so Spark hashes instead of sorting."""
    return lines.distinct()


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``reason`` (first failing rule, or ``valid``) and the parsed
    ``sku``, ``title`` and ``price`` (price only for valid lines)."""
    # A one-row explode keeps the parsed record in one place; filters do not repeat the parsing.
    parsed = lines.select("*", F.explode(F.array(parse_three_fields(F.col("line")))).alias("_p"))
    f1, f2, f3 = F.col("_p.f1"), F.col("_p.f2"), F.col("_p.f3")
    price = f3.try_cast("double")
    finite = price.isNotNull() & ~F.isnan(price) & (F.abs(price) != F.lit(float("inf")))
    reason = (F.when(F.col("_p.text") == "", F.lit("empty"))
              .when(~F.col("_p.is_three"), F.lit("field_count"))
              .when((f1 == "sku") & (f2 == "title") & (f3 == "price"), F.lit("header"))
              .when(f1 == "", F.lit("no_sku"))
              .when(~is_decimal(f3) | ~finite, F.lit("bad_price"))
              .otherwise(F.lit("valid")))
    return (parsed.withColumn("reason", reason)
            .withColumn("sku", F.when(F.col("reason") == "valid", f1))
            .withColumn("title", F.when(F.col("reason") == "valid", f2))
            .withColumn("price", F.when(F.col("reason") == "valid", price))
            .drop("_p"))


def valid_records(lines: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Valid, de-duplicated records ``(file_name, line_no, sku, title,
    price, landed_at, *extra)``."""
    c = classify_lines(dedupe_lines(lines))
    return (c.where(F.col("reason") == "valid")
            .select("file_name", "line_no", "sku", "title", "price", "landed_at", *extra))


def quarantine(lines: DataFrame) -> DataFrame:
    """Lines that are not valid records, with the reason."""
    c = classify_lines(dedupe_lines(lines))
    return c.where(F.col("reason") != "valid").select("file_name", "line_no", "reason", "line")


def band(price: Column, threshold: float = THRESHOLD) -> Column:
    return F.when(price >= F.lit(float(threshold)), F.lit(AT_OR_ABOVE)).otherwise(F.lit(BELOW))


def price_band(records: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    return records.select("file_name", "line_no", "sku", "price",
                          band(F.col("price"), threshold).alias("band"))


def band_counts(records: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    return (records.groupBy(band(F.col("price"), threshold).alias("band"))
            .agg(F.count(F.lit(1)).alias("n")))


def feed_validation_report(lines: DataFrame) -> DataFrame:
    """Lines per reason (plus ``repeat`` for extra copies) and the files
    they come from."""
    per_line = (lines.groupBy(*LINE_KEY)
                .agg(F.count(F.lit(1)).alias("_copies"), F.first("line").alias("line")))
    c = classify_lines(per_line)
    tagged = c.select("file_name", "reason", F.lit(1).cast("long").alias("n")).unionByName(
        c.where(F.col("_copies") > 1)
        .select("file_name", F.lit("repeat").alias("reason"), (F.col("_copies") - 1).alias("n")))
    return (tagged.groupBy("reason")
            .agg(F.sum("n").cast("long").alias("n_lines"),
                 F.count_distinct("file_name").alias("n_files")))


def sku_price_range(records: DataFrame) -> DataFrame:
    """Records, distinct prices and extremes per SKU.  The distinct count is
    planned as a pre-aggregation on (sku, price), so a very frequent SKU is
    folded to its distinct prices before the final shuffle."""
    return (records.groupBy("sku")
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.count_distinct("price").alias("n_prices"),
                 F.min("price").alias("min_price"),
                 F.max("price").alias("max_price")))


def approx_price_quantiles(records: DataFrame, qs=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate price percentiles (rank error at most 1/accuracy of n)."""
    agg = records.agg(F.percentile_approx("price", list(qs), accuracy).alias("v"),
                      F.count(F.lit(1)).alias("n_records"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("price"))
    return (agg.select(F.explode(pairs).alias("p"), "n_records")
            .select(F.col("p.q").alias("q"), F.col("p.price").alias("price"), "n_records"))


def landing_latency(records: DataFrame) -> DataFrame:
    """Per landed file: how long its valid records waited between crawl and
    landing, in seconds (records without a crawl time are left out)."""
    delay = (F.unix_micros("landed_at") - F.unix_micros("crawled_at")) / F.lit(1_000_000.0)
    return (records.where(F.col("crawled_at").isNotNull())
            .groupBy("file_name", "landed_at")
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.min(delay).alias("min_delay_s"),
                 F.avg(delay).alias("mean_delay_s"),
                 F.max(delay).alias("max_delay_s")))
