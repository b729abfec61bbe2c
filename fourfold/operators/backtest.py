"""What forecasts were worth on the day: from the quotes delivered by then, and as a way to choose stocks."""

from __future__ import annotations

from bisect import insort

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fourfold.functions.numeric import utc_date
from fourfold.operators import series

AS_DELIVERED = "symbol string, trade_date date, forecast double"
# Forecasts this close to 0 are sums of returns that cancel out.
NOTHING = 1e-12


def _replay(events: pd.DataFrame, n: int) -> pd.DataFrame:
    """Forecasts of one symbol from its deliveries, taken in the order in which they arrived."""
    closes: dict = {}
    days: list = []
    out = []
    # What is known on a day comes before the question of that day.
    for row in events.sort_values(["known_on", "is_delivery"], ascending=[True, False]).itertuples(index=False):
        if row.is_delivery:
            # A correction may arrive before an older delivery of the same day; the latest stamp holds.
            if row.trade_date not in closes:
                insort(days, row.trade_date)
            if row.ingested >= closes.get(row.trade_date, (row.ingested,))[0]:
                closes[row.trade_date] = row.ingested, row.close
            continue
        recent: list[float] = []
        for day in reversed(days):
            close = closes[day][1]
            if day < row.trade_date and close == close and close != 0:
                recent.append(close)
                if len(recent) == n:
                    break
        returns = [(new - old) / old for new, old in zip(recent, recent[1:])]
        if len(recent) == n - 1:
            returns.append(0.0)
        if len(returns) == n - 1:
            out.append((row.symbol, row.trade_date, sum(reversed(returns)) / n))
    return pd.DataFrame(out, columns=["symbol", "trade_date", "forecast"])


def forecast_as_delivered(quotes: DataFrame, n: int = 7) -> DataFrame:
    """``(symbol, trade_date, actual, forecast, settled_forecast)``: each day's forecast from
    the quotes that had arrived when the day began, beside the one from settled quotes.

    A symbol's deliveries are replayed in one group; it has one for each trading day and a
    few corrections, as repeats are folded before.
    """
    returns = series.daily_returns(series.price_series(quotes))
    settled = series.sma_forecast(returns, n).select("symbol", "trade_date", F.col("forecast").alias("settled_forecast"))
    # A delivery is known from the day after the one it arrived on.
    deliveries = (quotes.where(F.col("symbol").isNotNull() & F.col("trade_date").isNotNull())
                  .groupBy("symbol", "trade_date", F.unix_micros("ingested_at").alias("ingested")).agg(F.first("close").alias("close"))
                  .withColumn("known_on", F.date_add(utc_date(F.timestamp_micros("ingested")), 1)).withColumn("is_delivery", F.lit(True)))
    asked = returns.select("symbol", "trade_date", F.lit(0).cast("long").alias("ingested"), F.lit(None).cast("double").alias("close"),
                           F.col("trade_date").alias("known_on"), F.lit(False).alias("is_delivery"))
    forecasts = deliveries.unionByName(asked).groupBy("symbol").applyInPandas(lambda rows: _replay(rows, n), AS_DELIVERED)
    return (returns.join(forecasts, ["symbol", "trade_date"]).join(settled, ["symbol", "trade_date"], "left")
            .select("symbol", "trade_date", F.col("daily_return").alias("actual"), "forecast", "settled_forecast"))


def backtest(forecasts: DataFrame) -> DataFrame:
    """Per day, what the stocks with a positive forecast earned in equal parts, what all of them
    earned, and what both have made of 1.0 so far.  The running products go over one row a day."""
    held = F.col("forecast") > NOTHING
    days = (forecasts.groupBy("trade_date")
            .agg(F.count(F.lit(1)).alias("n_stocks"), F.count(F.when(held, True)).alias("n_held"),
                 F.coalesce(F.avg(F.when(held, F.col("actual"))), F.lit(0.0)).alias("held_return"),
                 F.avg("actual").alias("market_return")))
    so_far = Window.orderBy("trade_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (days.withColumn("held_value", F.product(F.col("held_return") + 1).over(so_far))
            .withColumn("market_value", F.product(F.col("market_return") + 1).over(so_far)))
