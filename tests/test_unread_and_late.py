"""Inputs that must not be lost: files with old dates, tables that cannot be read, unfinished rounds."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest

from fourfold.operators.graph import weak_components
from fourfold.sources.stored import read_if_stored
from fourfold.streaming.monitor import FEED_LINE_SCHEMA, FeedMonitor, read_feed_stream

ITEM = ('<li><div class="p-price"><strong><i data-price="{sku}">{price}</i></strong></div>'
        '<div class="p-name p-name-type-2"><a><em>x<font>k</font> title</em></a></div>{more}</li>')


def land(spark, folder: str, name: str, price: str, days_ago: int) -> None:
    stamp = dt.datetime(2024, 1, 1)
    spark.createDataFrame([(name, 1, f"{name},title,{price}", stamp, stamp)], FEED_LINE_SCHEMA).coalesce(1).write.mode(
        "append").parquet(folder)
    newest = max(glob.glob(folder + "/*.parquet"), key=os.path.getctime)
    when = dt.datetime.now().timestamp() - days_ago * 86400
    os.utime(newest, (when, when))


def test_old_file_counts_after_restart_and_totals_are_logged(spark, scratch):
    watch, state = scratch + "/watched", scratch + "/state"
    monitor = FeedMonitor(state, outputs=("bands",))

    def run() -> dict:
        monitor.start(read_feed_stream(spark, watch), state + "/checkpoint").awaitTermination()
        return {r["band"]: r["n"] for r in monitor.band_totals(spark).collect()}

    land(spark, watch, "a", "120", 0)
    assert run() == {"at_or_above": 1}
    land(spark, watch, "b", "20", 400)
    assert run() == {"at_or_above": 1, "below": 1}
    log = sorted((r["batch_id"], r["band"], r["n"]) for r in monitor.totals_log(spark).collect())
    assert log == [(0, "at_or_above", 1), (1, "at_or_above", 1), (1, "below", 1)]


def test_only_a_missing_table_is_empty(spark, scratch):
    assert read_if_stored(spark, scratch + "/none", "n long").count() == 0
    os.makedirs(scratch + "/bad")
    with open(scratch + "/bad/part-0.parquet", "w") as damaged:
        damaged.write("deliberately not a Parquet file")
    with pytest.raises(Exception):
        read_if_stored(spark, scratch + "/bad", "n long").count()


def test_running_out_of_rounds_is_an_error(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)], "src long, dst long")
    with pytest.raises(RuntimeError):
        weak_components(chain, max_iter=1)
