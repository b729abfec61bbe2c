"""Readers for the seven raw tables the jobs start from.

Each table is one Parquet dataset under a base folder.  Readers select the
columns a job needs, so the scan reads only those (column pruning) and any
filter a job adds is pushed down into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The 30 page-tag columns of the visit tables, in table order.
TAG_COLUMNS = (
    "contest", "project", "news", "notice", "teaching", "job", "case_study", "download",
    "forum", "lecture", "dataset", "toolkit", "paper", "award", "sponsor", "register",
    "faq", "video", "blog", "partner", "recruit", "exam", "textbook", "lab", "meetup",
    "finance", "medical", "retail", "energy", "farming",
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base>/<name>.parquet``."""
    return spark.read.parquet(table_path(base, name))


def trust_edges(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "trust_edges").select("src", "dst")


def stock_quotes(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "stock_quotes")


def market_calendar(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "market_calendar")


def listing_pages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "listing_pages")


def product_feed(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "product_feed")


def user_tag_visits(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "user_tag_visits")


def user_tag_visits_new(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "user_tag_visits_new")
