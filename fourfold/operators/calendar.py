"""Quotes against the market's published calendar.

The calendar is published as entries that later ones revise.  It has one settled row
for each day, so it stays small however many symbols are traded: tables of days may
pass through one task here, tables of quotes never do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def settle_calendar(entries: DataFrame) -> DataFrame:
    """``(market_date, is_open)`` as last published for each day."""
    return entries.groupBy("market_date").agg(F.max_by("is_open", "published_at").alias("is_open"))


def next_open_days(days: DataFrame, calendar: DataFrame) -> DataFrame:
    """``(day, next_open)`` for each distinct ``day``: the first open day after it, null
    if the calendar has none.

    Days and calendar are laid out in one order and the next open day is carried
    backwards, so days are matched without comparing them with a range of dates, and a
    day that the calendar does not list gets its answer all the same.
    """
    marks = (days.select("day", F.lit(None).cast("date").alias("opens"))
             .unionAll(calendar.where("is_open").select("market_date", "market_date"))
             .groupBy("day").agg(F.max("opens").alias("opens")))
    later = Window.orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    return marks.select("day", F.min("opens").over(later).alias("next_open"))


def next_day_forecast(returns: DataFrame, calendar: DataFrame, n: int = 7) -> DataFrame:
    """``(symbol, last_date, forecast_date, forecast)``: the return expected on each
    symbol's next market day, from its latest ``n - 1`` returns over ``n``.  Symbols with
    fewer returns have no forecast."""
    series = Window.partitionBy("symbol").orderBy("trade_date")
    recent = F.sum("daily_return").over(series.rowsBetween(-(n - 2), 0))
    latest = (returns.select("symbol", "trade_date", recent.alias("sum"))
              .groupBy("symbol")
              .agg(F.max("trade_date").alias("day"), F.max_by("sum", "trade_date").alias("sum"),
                   F.count(F.lit(1)).alias("rows"))
              .where(F.col("rows") >= n - 1))
    return (latest.join(next_open_days(latest.select("day").distinct(), calendar), "day")
            .select("symbol", F.col("day").alias("last_date"), F.col("next_open").alias("forecast_date"),
                    (F.col("sum") / F.lit(float(n))).alias("forecast")))


def delivery_by_day(quotes: DataFrame, calendar: DataFrame) -> DataFrame:
    """``(market_date, is_open, n_listed, n_delivered, n_missing)`` for every day between
    the first and the last quote that is open or has a quote.

    A symbol is listed from its first to its last quote.  Each symbol adds one at its
    start and takes one away after its end; the running total over the days is the number
    listed, so no symbol is spread over the days of its life.
    """
    delivered = quotes.groupBy("trade_date", "symbol").agg(F.lit(1).alias("one"))
    lives = delivered.groupBy("symbol").agg(F.min("trade_date").alias("start"), F.max("trade_date").alias("end"))

    def mark(day, change=0, quotes_of_day=0, is_open=False):
        return F.struct(day.alias("day"), F.lit(change).alias("change"), F.lit(quotes_of_day).alias("quotes"),
                        F.lit(is_open).alias("is_open"))

    marks = (lives.select(F.explode(F.array(mark(F.col("start"), 1), mark(F.date_add("end", 1), -1))).alias("m"))
             .unionAll(delivered.select(mark(F.col("trade_date"), quotes_of_day=1)))
             .unionAll(calendar.where("is_open").select(mark(F.col("market_date"), is_open=True))))
    days = (marks.groupBy("m.day").agg(F.sum("m.change").alias("change"), F.sum("m.quotes").alias("n_delivered"),
                                       F.max("m.is_open").alias("is_open"))
            .withColumn("n_listed", F.sum("change").over(Window.orderBy("day"))))
    quoted, everywhere = F.when(F.col("n_delivered") > 0, F.col("day")), Window.partitionBy()
    return (days.withColumn("first", F.min(quoted).over(everywhere)).withColumn("last", F.max(quoted).over(everywhere))
            .where(F.col("day").between(F.col("first"), F.col("last")) & (F.col("is_open") | (F.col("n_delivered") > 0)))
            .select(F.col("day").alias("market_date"), "is_open", "n_listed", "n_delivered",
                    F.when(F.col("is_open"), F.col("n_listed") - F.col("n_delivered")).otherwise(F.lit(0).cast("long"))
                    .alias("n_missing")))


def market_beta(returns: DataFrame) -> DataFrame:
    """``(symbol, n_days, beta, correlation)``: how each symbol's returns follow the market's.

    The market's return on a day is the mean over all symbols with a return that day.
    Both figures are null where a series that they divide by never changes.
    """
    market = returns.groupBy("trade_date").agg(F.avg("daily_return").alias("market"))
    own, all_of_it = F.col("daily_return"), F.col("market")
    moves = returns.join(market, "trade_date").groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_days"), F.covar_pop(own, all_of_it).alias("together"),
        F.var_pop(all_of_it).alias("alone"), F.var_pop(own).alias("own"),
        (F.max(all_of_it) > F.min(all_of_it)).alias("market_moves"), (F.max(own) > F.min(own)).alias("moves"))
    return moves.select("symbol", "n_days",
                        F.when(F.col("market_moves"), F.try_divide("together", "alone")).alias("beta"),
                        F.when(F.col("market_moves") & F.col("moves"),
                               F.try_divide("together", F.sqrt(F.col("alone") * F.col("own")))).alias("correlation"))
