"""File readers: positional quote CSV, tab-separated edge lists, and the
continuously triggered monitor."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from fourfold.operators import series
from fourfold.sources.features import read_feature_table, write_feature_table
from fourfold.sources.prices import read_prices_csv, read_returns, write_returns
from fourfold.streaming.monitor import FEED_LINE_SCHEMA, FeedMonitor, monitor_prices


def write_text(path: str, lines: list[str]) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def test_quote_csv_by_position(spark, scratch):
    # Made-up quote files: date, open, high, low, close, volume; one file per stock.
    write_text(f"{scratch}/q/000009.csv", ["2019-01-02,1,1,1,10.0,5", "2019-01-03,1,1,1,0,5",
                                           "2019-01-04,1,1,1,12.5,5"])
    write_text(f"{scratch}/q/600519.csv", ["2019-01-02,1,1,1,99.999999,5"])
    prices = read_prices_csv(spark, f"{scratch}/q")
    got = sorted((r["symbol"], str(r["trade_date"]), r["close"]) for r in prices.collect())
    assert got[0] == ("000009", "2019-01-02", 10.0) and ("600519", "2019-01-02", 99.999999) in got
    returns = series.daily_returns(series.drop_zero_close(prices)).where("symbol = '000009'")
    assert sorted(r["daily_return"] for r in returns.collect()) == [0.0, 0.25]
    as_float = read_prices_csv(spark, f"{scratch}/q", price_type="float").where("symbol = '600519'")
    assert as_float.first()["close"] == 100.0


def test_monitor_on_a_timer(spark, scratch):
    watch, state = f"{scratch}/watched", f"{scratch}/state"
    t0 = dt.datetime(2020, 11, 1)
    rows = [("a.csv", 1, "1,x,150", t0, t0), ("a.csv", 2, "2,y,5", t0, t0)]
    spark.createDataFrame(rows, FEED_LINE_SCHEMA).write.parquet(f"{watch}/a")
    query = monitor_prices(spark, f"{watch}/*", state, interval="1 second")
    try:
        query.processAllAvailable()
        more = [("b.csv", 1, "3,z,100", t0, t0)]
        spark.createDataFrame(more, FEED_LINE_SCHEMA).write.parquet(f"{watch}/b")
        query.processAllAvailable()
    finally:
        query.stop()
    totals = {r["band"]: r["n"] for r in FeedMonitor(state).band_totals(spark).collect()}
    assert totals == {"at_or_above": 2, "below": 1}


# Made-up symbols with characters that file systems and links encode.
ODD_SYMBOLS = ["000009", "A B:C", "", "a/b", "x+y", "50%", "%41", "é ü", "a=b", "..", "q?", "中", "a#b", "sym.bol"]


@pytest.mark.parametrize("fmt", ["parquet", "text"])
def test_stored_returns_keep_any_symbol(spark, scratch, fmt):
    returns = spark.createDataFrame([(s, dt.date(2020, 1, 2), 0.5) for s in ODD_SYMBOLS],
                                    "symbol string, trade_date date, daily_return double")
    write_returns(returns, f"{scratch}/returns", fmt)
    back = read_returns(spark, f"{scratch}/returns", fmt)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in returns.collect())
    assert back.where("symbol = ''").count() == 1


def test_quote_files_and_folders_of_any_symbol(spark, scratch):
    lines = spark.createDataFrame([("2020-01-02", s) for s in ODD_SYMBOLS], "day string, symbol string")
    lines.selectExpr("day", "1.0 AS a", "1.0 AS b", "1.0 AS c", "2.5 AS close", "symbol").write.partitionBy("symbol").csv(f"{scratch}/q")
    assert sorted(r["symbol"] for r in read_prices_csv(spark, f"{scratch}/q", symbol_folders=True).collect()) == sorted(ODD_SYMBOLS)
    names = ["A B", "x+y", "50%", "%41", "中", "a.b"]
    for name in names:
        write_text(f"{scratch}/files/{name}.csv", ["2020-01-02,1,1,1,2.5,5"])
    assert sorted(r["symbol"] for r in read_prices_csv(spark, f"{scratch}/files").collect()) == sorted(names)


def test_feature_cells_come_back_unchanged(spark, scratch):
    # Made-up cells: line breaks of all kinds, quotes, backslashes, blanks, empty texts and nulls.
    cells = ["3", "3.0", "", " ", None, "a\nb", "a\r\nb", "\r", "\n", 'q"x', "\\", '\\"', "a\\", '"', '""', ",", 'a,b\\"c',
             "#", " 3 ", "\t"]
    table = spark.createDataFrame([(i, c, c) for i, c in enumerate(cells)], "id long, contest string, status string")
    write_feature_table(table, f"{scratch}/features")
    back = read_feature_table(spark, f"{scratch}/features", ("id", "contest", "status")).collect()
    assert sorted((r["id"], r["contest"], r["status"]) for r in back if r["contest"] is not None) == [
        (i, c, c) for i, c in enumerate(cells) if c is not None]
    assert len(back) == len(cells)
