"""Feed-line parsing against Python's csv module, and record summaries."""

from __future__ import annotations

import csv
import math
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from table_folders import data_dir
from fourfold.functions.csv_record import parse_three_fields
from fourfold.operators import feed

DECIMAL = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")


def reference_reason(line: str) -> tuple[str, tuple | None]:
    text = line[1:] if line.startswith("﻿") else line
    if text == "":
        return "empty", None
    fields = next(csv.reader([text], strict=False))
    if len(fields) != 3:
        return "field_count", None
    if fields == ["sku", "title", "price"]:
        return "header", None
    if fields[0] == "":
        return "no_sku", None
    if not DECIMAL.fullmatch(fields[2]) or math.isinf(float(fields[2])):
        return "bad_price", None
    return "valid", (fields[0], fields[1], float(fields[2]))


# Made-up lines for the test: quoting, commas, doubled quotes, a line break,
# a byte-order mark, and each kind of invalid line.
ODD_LINES = [
    '1,"a, ""b"", c",100.00', "2,b,99.99", "3,c,250", "4,d,oops", "﻿5,e,60", "", "sku,title,price",
    ",t,5", "6,t", "7,t,8,9", '8,"multi\nline",1', "9,t,-5", "10,t,.5", '11,"q",', '12,"",7', "13, spaced ,8",
]


def test_parse_matches_python_csv_on_made_up_lines(spark):
    df = spark.createDataFrame([("f", i, line) for i, line in enumerate(ODD_LINES)],
                               "file_name string, line_no int, line string")
    got = {r["line_no"]: (r["reason"], (r["sku"], r["title"], r["price"]) if r["reason"] == "valid" else None)
           for r in feed.classify_lines(df).collect()}
    assert got == {i: reference_reason(line) for i, line in enumerate(ODD_LINES)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parse_matches_python_csv_on_feed(spark, scale):
    path = f"{data_dir(scale)}/product_feed.parquet"
    lines = duckdb.sql(f"SELECT DISTINCT file_name, line_no, line FROM '{path}'").fetchall()
    expected = {(f, n): reference_reason(line) for f, n, line in lines}
    df = spark.read.parquet(path)
    got = {}
    for r in feed.classify_lines(feed.dedupe_lines(df)).collect():
        got[(r["file_name"], r["line_no"])] = (
            r["reason"], (r["sku"], r["title"], r["price"]) if r["reason"] == "valid" else None)
    assert got == expected


def test_a_line_is_matched_once(spark):
    assert str(parse_three_fields(F.col("line"))).count("regexp_") == 1


def test_band_threshold(spark):
    df = spark.createDataFrame([("f", 1, "a", 100.0), ("f", 2, "b", 99.999999), ("f", 3, "c", 100.00)],
                               "file_name string, line_no int, sku string, price double")
    assert [r["band"] for r in feed.price_band(df).orderBy("line_no").collect()] == [
        "at_or_above", "below", "at_or_above"]


def test_approx_price_quantiles_rank_bound(spark):
    base = data_dir("sf0.01")
    records = feed.valid_records(spark.read.parquet(f"{base}/product_feed.parquet"))
    prices = sorted(r["price"] for r in records.collect())
    n = len(prices)
    for r in feed.approx_price_quantiles(records).collect():
        assert r["n_records"] == n
        lo = sum(1 for p in prices if p < r["price"])
        hi = sum(1 for p in prices if p <= r["price"])
        assert lo - 0.01 * n <= r["q"] * n <= hi + 0.01 * n
