"""Landed product-feed files: headerless ``sku,title,price`` CSV text.

The writer does its own CSV quoting (a field with a comma, quote or line
break is double-quoted, inner quotes doubled; nothing trimmed) and prints
prices in plain decimal form, so the files read back to the same values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fourfold.functions.csv_record import csv_quote

FEED_SCHEMA = "sku string, title string, price string"


def price_text(price: Column) -> Column:
    """Shortest decimal text of a double; plain notation even where Java
    would print an exponent."""
    text = price.cast("string")
    plain = F.regexp_replace(F.regexp_replace(
        F.format_string("%.17f", price), r"0+$", ""), r"\.$", ".0")
    return F.when(text.rlike("[Ee]"), plain).otherwise(text)


def feed_line(sku: Column, title: Column, price: Column) -> Column:
    return F.concat_ws(",", csv_quote(sku), csv_quote(title), price_text(price))


def write_feed_csv(records: DataFrame, path: str) -> None:
    """Append records as new headerless CSV files to the watched folder."""
    (records.select(feed_line(F.col("sku"), F.col("title"), F.col("price")).alias("value"))
     .write.mode("append").text(path))


def read_feed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read landed CSV files: quoted fields may hold commas, quotes and line
    breaks; the price is cast to double (null when not a number)."""
    raw = (spark.read.schema(FEED_SCHEMA).option("header", False).option("multiLine", True)
           .option("quote", '"').option("escape", '"').option("emptyValue", "")
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .option("encoding", "UTF-8").csv(path))
    return raw.select(F.regexp_replace("sku", "^﻿", "").alias("sku"), "title",
                      F.col("price").try_cast("double").alias("price"))
