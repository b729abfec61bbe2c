"""Price-series operators on the worked example and on odd inputs."""

from __future__ import annotations

import datetime as dt

import pytest

from fourfold.operators import series
from fourfold.sources import prices


def quotes(spark, closes, symbol="000009"):
    rows = []
    for i, (day, close) in enumerate(closes):
        rows.append((symbol, dt.date.fromisoformat(day), close, dt.datetime(2020, 1, 1) + dt.timedelta(hours=i)))
    return spark.createDataFrame(rows, "symbol string, trade_date date, close double, ingested_at timestamp")


EXAMPLE = [("2018-12-20", 100.0), ("2018-12-21", 125.0), ("2018-12-24", 0.0), ("2018-12-25", 100.0),
           ("2018-12-26", 150.0), ("2018-12-27", 75.0), ("2018-12-28", 150.0), ("2018-12-31", 120.0),
           ("2019-01-02", 180.0), ("2019-01-03", 90.0)]


def test_worked_example(spark):
    r = series.daily_returns(series.price_series(quotes(spark, EXAMPLE)))
    got = [round(x["daily_return"], 6) for x in r.orderBy("trade_date").collect()]
    assert got == [0.0, 0.25, -0.2, 0.5, -0.5, 1.0, -0.2, 0.5, -0.5]
    coded = series.sma_forecast(r).orderBy("trade_date").collect()
    assert [round(x["forecast"], 6) for x in coded] == [0.15, 0.121429, 0.157143]
    doc = series.sma_forecast_standard(r).orderBy("trade_date").collect()
    assert [round(x["forecast"], 6) for x in doc] == [0.121429, 0.192857]


def test_latest_delivery_wins_and_repeats_fold(spark):
    rows = [("A", dt.date(2020, 1, 1), 10.0, dt.datetime(2020, 1, 1, 9)),
            ("A", dt.date(2020, 1, 1), 10.0, dt.datetime(2020, 1, 1, 9)),
            ("A", dt.date(2020, 1, 1), 12.0, dt.datetime(2020, 1, 3, 9)),
            ("A", dt.date(2020, 1, 2), None, dt.datetime(2020, 1, 2, 9)),
            ("A", dt.date(2020, 1, 3), 0.0, dt.datetime(2020, 1, 3, 9)),
            ("A", dt.date(2020, 1, 6), -6.0, dt.datetime(2020, 1, 6, 9))]
    df = spark.createDataFrame(rows, "symbol string, trade_date date, close double, ingested_at timestamp")
    got = [(x["trade_date"].day, x["close"]) for x in series.price_series(df).orderBy("trade_date").collect()]
    assert got == [(1, 12.0), (6, -6.0)]
    rep = series.quote_validation_report(df).first()
    assert (rep["n_rows"], rep["n_repeats"], rep["n_days"], rep["n_corrected"]) == (6, 1, 4, 1)
    assert (rep["n_zero_close"], rep["n_null_close"], rep["n_late"]) == (1, 1, 1)


def test_rounding_half_even_and_negative_zero(spark):
    df = spark.createDataFrame([("S", dt.date(2019, 5, 1), 0.0005, -0.0004), ("S", dt.date(2019, 5, 2), 0.0015, 0.5015)],
                               "symbol string, trade_date date, actual double, forecast double")
    got = [(r["actual"], r["forecast"]) for r in series.forecast_comparison(df, 2019).orderBy("trade_date").collect()]
    assert got == [(0.0, 0.0), (0.002, 0.501)]
    assert str(got[0][1]) == "0.0"


def test_text_round_trip_and_bad_line(spark, scratch):
    df = spark.createDataFrame([("000009", dt.date(2019, 1, 2), 0.1 + 0.2), ("000009", dt.date(2019, 1, 3), -1e-7)],
                               "symbol string, trade_date date, daily_return double")
    path = f"{scratch}/text"
    prices.write_returns(df, path, fmt="text")
    back = sorted((r["symbol"], r["trade_date"], r["daily_return"]) for r in prices.read_returns(spark, path, "text").collect())
    assert back == sorted((r[0], r[1], r[2]) for r in df.collect())
    bad = f"{scratch}/bad/symbol=000009"
    spark.createDataFrame([("(2019-01-02,abc)",)], "value string").write.text(bad)
    with pytest.raises(Exception):
        prices.read_returns(spark, f"{scratch}/bad", "text").collect()


def test_curated_upsert_is_idempotent_and_split_invariant(spark, scratch):
    from fourfold.operators.upsert import upsert_latest
    rows = [("A", dt.date(2020, 1, 1), 1.0, 1.0, 1.0, 10.0, 5, dt.datetime(2020, 1, 1, 9)),
            ("A", dt.date(2020, 1, 1), 1.0, 1.0, 1.0, 10.0, 5, dt.datetime(2020, 1, 1, 9)),
            ("A", dt.date(2020, 1, 1), 1.0, 1.0, 1.0, 12.0, 5, dt.datetime(2020, 1, 5, 9)),
            ("B", dt.date(2020, 1, 2), 2.0, 2.0, 2.0, 0.0, 0, dt.datetime(2020, 1, 2, 9))]
    schema = ("symbol string, trade_date date, open double, high double, low double, close double, "
              "volume long, ingested_at timestamp")
    key, values = series.KEY, series.QUOTE_VALUES
    whole = spark.createDataFrame(rows, schema)
    once = upsert_latest(spark, whole, f"{scratch}/once", key, "ingested_at", values)
    twice = upsert_latest(spark, whole, f"{scratch}/once", key, "ingested_at", values)
    # The later correction first, then the older delivery: the correction must stay.
    upsert_latest(spark, spark.createDataFrame(rows[2:], schema), f"{scratch}/split", key, "ingested_at", values)
    split = upsert_latest(spark, spark.createDataFrame(rows[:2], schema), f"{scratch}/split", key, "ingested_at", values)

    def view(df):
        return sorted((r["symbol"], r["close"], len(r["versions"])) for r in df.collect())

    assert view(once) == view(twice) == view(split) == [("A", 12.0, 2), ("B", 0.0, 1)]
