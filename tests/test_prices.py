"""Products on pages beside products in the feed, and jobs that start from text files."""

from __future__ import annotations

import datetime as dt
import glob

import pytest

from fourfold.operators import backtest, prices
from fourfold.sources.archive import archive_lines, read_archive

T0 = dt.datetime(2020, 5, 1)


def test_reconcile(spark):
    listings = spark.createDataFrame([("a", 5.0, T0, 1, 1), ("a", 6.0, T0, 1, 2), ("b", 7.0, T0, 2, 1)],
                                     "sku string, price double, fetched_at timestamp, page_id long, position int")
    records = spark.createDataFrame([("f", 1, "a", 9.0, T0), ("f", 2, "a", 8.0, T0), ("e", 1, " a", 1.0, T0)],
                                    "file_name string, line_no int, sku string, price double, landed_at timestamp")
    assert {tuple(r) for r in prices.reconcile(listings, records).collect()} == {
        ("a", "both", 2, 2, 6.0, 8.0), ("b", "listing_only", 1, 0, 7.0, None), (" a", "feed_only", 0, 1, None, 1.0)}


def test_forecast_from_late_and_corrected_deliveries(spark):
    """Ten days of one made-up stock: day 3 arrives late and day 5 is corrected after day 8 began."""
    def day(n):
        return dt.date(2020, 5, 1) + dt.timedelta(days=n)

    closes = [10.0, 11.0, 12.0, 13.0, 14.0, 15.0, 16.0, 17.0, 18.0, 19.0]
    arrived = {3: 7.5}
    rows = [("s", day(i), c, T0 + dt.timedelta(days=arrived.get(i, i + 0.7))) for i, c in enumerate(closes)]
    rows.append(("s", day(5), 30.0, T0 + dt.timedelta(days=8.5)))
    quotes = spark.createDataFrame(rows + rows[:3], "symbol string, trade_date date, close double, ingested_at timestamp")
    got = {r["trade_date"]: r["forecast"] for r in backtest.forecast_as_delivered(quotes).collect()}

    def expected(known):
        known = known[-7:]
        return (sum(b / a - 1 for a, b in zip(known, known[1:]))) / 7

    # Day 6 knows five days of six; day 7 knows six, whose first return is 0.
    assert got == {day(7): pytest.approx(expected([10, 11, 12, 14, 15, 16])), day(8): pytest.approx(expected(closes[:8])),
                   day(9): pytest.approx(expected([10, 11, 12, 13, 14, 30, 16, 17, 18]))}


def test_archive_keeps_every_line_once(spark, scratch):
    # Made-up lines: a byte-order mark, blanks, quotes, a line break, an empty text; two days, one line repeated.
    texts = ["\ufeff1,a,5", " 2,b ,7 ", '3,"x ""y"", z",9', "4,a\nb,1", "", "--"]
    rows = [(f"f{i % 4}", i, t, None if i % 2 else T0, T0 + dt.timedelta(hours=9 * (i % 4), microseconds=i)) for i, t in enumerate(texts * 3)]
    schema = "file_name string, line_no int, line string, crawled_at timestamp, landed_at timestamp"
    lines = spark.createDataFrame(rows + rows[:4], schema).repartition(6)
    store = f"{scratch}/archive"
    assert read_archive(spark, store).count() == 0
    for part in (lines.where("file_name < 'f2'"), lines.where("file_name < 'f2'"), lines, lines):
        archive_lines(part, store)
    key = lambda r: (r[1], r[2])
    assert sorted(map(tuple, read_archive(spark, store).collect()), key=key) == sorted([(r[4].date(), *r) for r in rows], key=key)
    assert len(glob.glob(f"{store}/landed_date=*/*.parquet")) <= 2 * 2
