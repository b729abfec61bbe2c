"""The price monitor on small landed files: restart, per-file counts,
lateness rule and the SKU table."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from fourfold.streaming.monitor import FEED_LINE_SCHEMA, FeedMonitor, read_feed_stream
from fourfold.streaming.price_drops import ROW_SCHEMA, price_drops, read_price_alerts, start_price_alerts

T0 = dt.datetime(2020, 11, 1, 12, 0, 0)


def land(spark, watch, name, lines, landed, crawled=None):
    rows = [(name, i + 1, line, (crawled[i] if crawled else landed), landed) for i, line in enumerate(lines)]
    (spark.createDataFrame(rows, FEED_LINE_SCHEMA).coalesce(1)
     .write.mode("overwrite").parquet(f"{watch}/{name}"))


def run(spark, monitor, watch, state):
    monitor.start(read_feed_stream(spark, f"{watch}/*", 1), f"{state}/checkpoint").awaitTermination()


def totals(spark, monitor):
    return {r["band"]: r["n"] for r in monitor.band_totals(spark).collect()}


def test_restart_resumes_without_loss_or_double_count(spark, scratch):
    watch, state = f"{scratch}/watched", f"{scratch}/state"
    monitor = FeedMonitor(state, outputs=("bands", "quarantine"))
    land(spark, watch, "a.csv", ['1,"a, ""b"", c",100.00', "2,b,99.99"], T0)
    run(spark, monitor, watch, state)
    assert totals(spark, monitor) == {"at_or_above": 1, "below": 1}
    land(spark, watch, "b.csv", ["3,c,250", "4,d,oops"], T0 + dt.timedelta(hours=1))
    run(spark, monitor, watch, state)
    run(spark, monitor, watch, state)
    assert totals(spark, monitor) == {"at_or_above": 2, "below": 1}
    per_batch = sorted((r["batch_id"], r["band"], r["n"]) for r in monitor.batch_band_counts(spark).collect())
    assert per_batch == [(0, "at_or_above", 1), (0, "below", 1), (1, "at_or_above", 1)]
    bad = monitor.quarantined(spark).collect()
    assert [(r["line"], r["reason"]) for r in bad] == [("4,d,oops", "bad_price")]


def test_file_counts_numbered_in_landing_order(spark, scratch):
    watch, state = f"{scratch}/watched", f"{scratch}/state"
    monitor = FeedMonitor(state, outputs=("files",))
    land(spark, watch, "x.csv", ["1,a,5", "1,a,5", "2,b,500"], T0)
    land(spark, watch, "y.csv", ["sku,title,price"], T0 + dt.timedelta(minutes=1))
    land(spark, watch, "z.csv", ["3,c,7"], T0 + dt.timedelta(minutes=2))
    run(spark, monitor, watch, state)
    got = sorted((r["batch_id"], r["file_name"], r["band"], r["n"]) for r in monitor.file_band_counts(spark).collect())
    assert got == [(0, "x.csv", "at_or_above", 1), (0, "x.csv", "below", 2), (2, "z.csv", "below", 1)]


def test_hourly_counts_drop_late_records(spark, scratch):
    watch, state = f"{scratch}/watched", f"{scratch}/state"
    monitor = FeedMonitor(state, outputs=("hourly",))
    land(spark, watch, "1.csv", ["1,a,5"], T0, [T0 + dt.timedelta(hours=3)])
    # Crawled 2 h before the latest crawl already seen: late, not counted.
    land(spark, watch, "2.csv", ["2,b,5", "3,c,500"], T0 + dt.timedelta(minutes=5),
         [T0 + dt.timedelta(hours=1), T0 + dt.timedelta(hours=2, minutes=30)])
    run(spark, monitor, watch, state)
    got = sorted((r["hour_start"], r["band"], r["n"]) for r in monitor.hourly_counts(spark).collect())
    assert got == [(T0 + dt.timedelta(hours=2), "at_or_above", 1), (T0 + dt.timedelta(hours=3), "below", 1)]


def test_sku_table_upsert_ignores_replayed_files(spark, scratch):
    watch, state = f"{scratch}/watched", f"{scratch}/state"
    monitor = FeedMonitor(state, outputs=("latest",))
    land(spark, watch, "p1.csv", ["7,old title,50", "8,other,10"], T0)
    run(spark, monitor, watch, state)
    land(spark, watch, "p2.csv", ["7,new title,120"], T0 + dt.timedelta(hours=1))
    run(spark, monitor, watch, state)
    # The first file lands again under another path: nothing may change.
    spark.read.parquet(f"{watch}/p1.csv").write.parquet(f"{watch}/p1-again")
    run(spark, monitor, watch, state)
    got = {r["sku"]: (r["title"], r["price"], r["n_records"], r["first_seen"]) for r in monitor.sku_table(spark).collect()}
    assert got == {"7": ("new title", 120.0, 2, T0), "8": ("other", 10.0, 1, T0)}


def test_csv_monitor_resumes_from_checkpoint(spark, scratch):
    from fourfold.streaming.csv_monitor import csv_band_totals, start_csv_band_monitor
    watch, state = f"{scratch}/csv", f"{scratch}/csv-state"

    def land_text(name, lines):
        spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(f"{watch}/{name}")

    # Made-up feed lines: a quoted title with commas and quotes, a bad price.
    land_text("a", ['1,"a, ""b"", c",100.00', "2,b,99.99"])
    start_csv_band_monitor(spark, f"{watch}/*", state).awaitTermination()
    assert {r["band"]: r["n"] for r in csv_band_totals(spark, state).collect()} == {"at_or_above": 1, "below": 1}
    land_text("b", ["3,c,250", "4,d,oops"])
    start_csv_band_monitor(spark, f"{watch}/*", state).awaitTermination()
    start_csv_band_monitor(spark, f"{watch}/*", state).awaitTermination()
    assert {r["band"]: r["n"] for r in csv_band_totals(spark, state).collect()} == {"at_or_above": 2, "below": 1}


def test_a_batch_reads_no_folder_but_the_one_before(spark, scratch):
    """Totals go on when the folders of earlier batches are out of reach."""
    watch, state = f"{scratch}/watched", f"{scratch}/state"
    monitor = FeedMonitor(state, outputs=("bands", "files", "hourly"))
    for i in range(3):
        land(spark, watch, f"{i}.csv", [f"{i},a,{100 * i}"], T0 + dt.timedelta(hours=i))
        if i == 2:
            for name in ("totals", "file_ledger", "crawl_marks"):
                os.rename(f"{state}/{name}/batch_id=0", f"{scratch}/{name}-0")
        run(spark, monitor, watch, state)
    assert totals(spark, monitor) == {"below": 1, "at_or_above": 2}
    assert sorted(r["batch_id"] for r in monitor.file_band_counts(spark).collect()) == [0, 1, 2]
    log = {(r["batch_id"], r["band"]): (r["n"], r["landed_at"]) for r in monitor.totals_log(spark).collect()}
    assert log == {(1, "below"): (1, T0 + dt.timedelta(hours=1)), (1, "at_or_above"): (1, T0 + dt.timedelta(hours=1)),
                   (2, "below"): (1, T0 + dt.timedelta(hours=2)), (2, "at_or_above"): (2, T0 + dt.timedelta(hours=2))}


@pytest.mark.parametrize("files_per_trigger,restarts", [(1, True), (10, False)])
def test_price_drops_do_not_depend_on_triggers_or_restarts(spark, scratch, files_per_trigger, restarts):
    rnd = random.Random(7)
    watch, state = f"{scratch}/watched", f"{scratch}/state"
    last, expected = {}, []
    for i in range(5):
        # Made-up lines: few products, equal prices, a bad line, and a line that is there twice.
        lines = [f"{rnd.choice('ab')},t{i}{j},{rnd.choice([5, 9.5, 20])}" for j in range(6)] + ["a,no price,--"]
        landed = T0 + dt.timedelta(minutes=i)
        rows = [(f"f{i}", j + 1, line, landed, landed) for j, line in enumerate(lines)]
        spark.createDataFrame(rows + rows[:2], FEED_LINE_SCHEMA).coalesce(1).write.parquet(f"{watch}/{i}")
        for j, line in enumerate(lines[:-1]):
            sku, title, price = line.split(",")
            if sku in last and float(price) < last[sku]:
                expected.append((f"f{i}", j + 1, sku, title, last[sku], float(price), landed))
            last[sku] = float(price)
        if restarts or i == 4:
            start_price_alerts(read_feed_stream(spark, f"{watch}/*", files_per_trigger), state).awaitTermination()
    start_price_alerts(read_feed_stream(spark, f"{watch}/*"), state).awaitTermination()
    assert expected and sorted(tuple(r) for r in read_price_alerts(spark, state).collect()) == sorted(expected)


def test_a_file_that_lands_again_gives_no_second_alert(spark, scratch):
    watch, state = f"{scratch}/watched", f"{scratch}/state"
    assert read_price_alerts(spark, state).count() == 0
    land(spark, watch, "1", ["7,x,50", "7,x,40"], T0)
    start_price_alerts(read_feed_stream(spark, f"{watch}/*"), state).awaitTermination()
    spark.read.parquet(f"{watch}/1").write.parquet(f"{watch}/1-again")
    start_price_alerts(read_feed_stream(spark, f"{watch}/*"), state).awaitTermination()
    assert [(r["previous_price"], r["price"]) for r in read_price_alerts(spark, state).collect()] == [(50.0, 40.0)]


def test_price_drops_of_a_batch_without_python_for_each_product(spark):
    t = [T0 + dt.timedelta(hours=h) for h in range(4)]
    last = spark.createDataFrame([("f1", 1, "a", "t", None, 9.0, t[1], True), ("f1", 2, "b", "t", None, 5.0, t[1], True)], ROW_SCHEMA)
    # Made-up records: one of "a" is late, and one of "c" comes twice.
    records = spark.createDataFrame(
        [("a", "late", 1.0, t[0], "f0", 1), ("a", "new", 8.0, t[2], "f2", 1), ("c", "new", 7.0, t[2], "f2", 2),
         ("c", "new", 6.0, t[3], "f3", 1), ("c", "new", 6.0, t[3], "f3", 1)],
        "sku string, title string, price double, landed_at timestamp, file_name string, line_no int")
    found = price_drops(records, last)
    rows = found.collect()
    assert sorted((r["sku"], r["previous_price"], r["price"]) for r in rows if r["previous_price"]) == [("a", 9.0, 8.0), ("c", 7.0, 6.0)]
    assert sorted((r["sku"], r["price"]) for r in rows if r["is_last"]) == [("a", 8.0), ("b", 5.0), ("c", 6.0)]
    assert "Pandas" not in found._jdf.queryExecution().toString()
