"""Forecast dates, deliveries per day and market betas of small made-up series."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from fourfold.operators import calendar

D0 = dt.date(2020, 3, 2)
ENTRIES = "market_date date, is_open boolean, published_at timestamp"


def day(n):
    return D0 + dt.timedelta(days=n)


def entries(spark, rows):
    return spark.createDataFrame([(day(d), o, dt.datetime(2019, 12, p)) for d, o, p in rows], ENTRIES)


def test_forecast_day_follows_the_latest_entry_of_the_calendar(spark):
    # Day 1 was announced open and then closed; day 3 the other way round, and day 2 is not listed.
    settled = calendar.settle_calendar(entries(spark, [(0, True, 1), (1, True, 1), (1, False, 2), (3, False, 1),
                                                       (3, True, 5), (3, True, 5), (5, True, 1)]))
    returns = spark.createDataFrame(
        [("a", day(-i), float(i)) for i in range(8)] + [("b", day(2 - i), 7.0) for i in range(6)]
        + [("c", day(5 - i), 1.0) for i in range(6)] + [("few", day(-i), 1.0) for i in range(5)],
        "symbol string, trade_date date, daily_return double")
    got = {r["symbol"]: tuple(r)[1:] for r in calendar.next_day_forecast(returns, settled).collect()}
    assert got == {"a": (day(0), day(3), pytest.approx(15 / 7)), "b": (day(2), day(3), pytest.approx(6.0)),
                   "c": (day(5), None, pytest.approx(6 / 7))}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_deliveries_by_day(spark, seed):
    rnd = random.Random(seed)
    open_days = {d for d in range(-5, 40) if rnd.random() < 0.6}
    quotes = [(s, rnd.randint(a, a + 9)) for s in ("x", "y", "", "Z") for a in [rnd.randint(0, 20)] for _ in range(5)]
    lives = {s: ([d for q, d in quotes if q == s]) for s, _ in quotes}
    first, last = min(d for _, d in quotes), max(d for _, d in quotes)
    expected = {}
    for d in range(first, last + 1):
        listed = sum(min(v) <= d <= max(v) for v in lives.values())
        delivered = sum(d in v for v in lives.values())
        if d in open_days or delivered:
            expected[day(d)] = (d in open_days, listed, delivered, listed - delivered if d in open_days else 0)
    table = spark.createDataFrame([(s, day(d)) for s, d in quotes], "symbol string, trade_date date")
    settled = calendar.settle_calendar(entries(spark, [(d, d in open_days, 1) for d in range(-5, 40, 1) if d != 7 or d in open_days]))
    rows = calendar.delivery_by_day(table, settled).collect()
    assert {r["market_date"]: tuple(r)[1:] for r in rows} == expected and len(rows) == len(expected)
    assert calendar.delivery_by_day(table.limit(0), settled).count() == 0


def test_beta(spark):
    own = {"flat": [0.0] * 5, "up": [0.1, 0.2, 0.0, -0.1, 0.3], "down": [0.0, -0.1, 0.1, 0.2, -0.4], "new": [0.0]}
    returns = [(s, day(i), r) for s, rs in own.items() for i, r in enumerate(rs)]
    market = [np.mean([r for _, d, r in returns if d == day(i)]) for i in range(5)]
    got = {r["symbol"]: tuple(r)[1:] for r in
           calendar.market_beta(spark.createDataFrame(returns, "symbol string, trade_date date, daily_return double")).collect()}
    assert got["new"] == (1, None, None)
    assert got["flat"] == (5, pytest.approx(0.0), None)
    for s in ("up", "down"):
        beta = np.cov(own[s], market, ddof=0)[0, 1] / np.var(market)
        assert got[s] == (5, pytest.approx(beta), pytest.approx(np.corrcoef(own[s], market)[0, 1]))
