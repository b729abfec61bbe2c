"""Daily price series: settling deliveries, returns and moving-average forecasts.

Every series operator works on all symbols at once.  Windows are partitioned
by symbol and ordered by trade date, so each symbol's series is one ordered
run inside one task; returns and forecasts chained on the same window share
one shuffle and one sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fourfold.functions.numeric import round_half_even, sign, utc_date

KEY = ("symbol", "trade_date")
QUOTE_VALUES = ("open", "high", "low", "close", "volume")


def _series_window() -> Window:
    return Window.partitionBy("symbol").orderBy("trade_date")


def settle_closes(quotes: DataFrame) -> DataFrame:
    """One close per (symbol, trade_date): the one delivered last.

    Exact repeats share ``ingested_at`` and ``close``, so they need no separate
    pass; ``max_by`` runs as a partial aggregate before the shuffle, which also
    folds a symbol's repeated deliveries on the map side.
    """
    return (quotes.where(F.col("symbol").isNotNull() & F.col("trade_date").isNotNull())
            .groupBy(*KEY)
            .agg(F.max_by("close", "ingested_at").alias("close")))


def drop_zero_close(closes: DataFrame) -> DataFrame:
    """Keep rows whose close is neither null nor exactly 0 (negatives stay)."""
    return closes.where(F.col("close").isNotNull() & (F.col("close") != F.lit(0.0)))


def price_series(quotes: DataFrame) -> DataFrame:
    """Settled, usable closes: ``(symbol, trade_date, close)``."""
    return drop_zero_close(settle_closes(quotes))


def daily_returns(prices: DataFrame) -> DataFrame:
    """``(close - prev) / prev`` against the previous remaining day of the
    same symbol; the first day of each symbol gets 0.0."""
    prev = F.lag("close").over(_series_window())
    ret = F.coalesce((F.col("close") - prev) / prev, F.lit(0.0))
    return prices.select("symbol", "trade_date", ret.alias("daily_return"))


def sma_forecast(returns: DataFrame, n: int = 7) -> DataFrame:
    """The six-over-seven forecast (for ``n = 7``): the previous ``n - 1``
    returns summed and divided by ``n``; rows 1 .. n-1 of a symbol give
    nothing.  :func:`sma_forecast_standard` is the plain mean of the
    previous ``n``."""
    w = _series_window()
    prev_sum = F.sum("daily_return").over(w.rowsBetween(-(n - 1), -1))
    return (returns
            .select("symbol", "trade_date", F.col("daily_return").alias("actual"),
                    (prev_sum / F.lit(float(n))).alias("forecast"),
                    F.row_number().over(w).alias("_row"))
            .where(F.col("_row") >= n)
            .drop("_row"))


def sma_forecast_standard(returns: DataFrame, n: int = 7) -> DataFrame:
    """Forecast as documented: the mean of the previous ``n`` returns; rows
    1 .. n of a symbol give nothing."""
    w = _series_window()
    return (returns
            .select("symbol", "trade_date", F.col("daily_return").alias("actual"),
                    F.avg("daily_return").over(w.rowsBetween(-n, -1)).alias("forecast"),
                    F.row_number().over(w).alias("_row"))
            .where(F.col("_row") > n)
            .drop("_row"))


def with_year(df: DataFrame, date_col: str = "trade_date") -> DataFrame:
    return df.withColumn("year", F.year(date_col))


def forecast_comparison(forecast: DataFrame, year: int = 2019, digits: int = 3) -> DataFrame:
    """One calendar year of actual and forecast values, rounded half to even."""
    return (forecast
            .where((F.col("trade_date") >= F.make_date(F.lit(year), F.lit(1), F.lit(1)))
                   & (F.col("trade_date") < F.make_date(F.lit(year + 1), F.lit(1), F.lit(1))))
            .select("symbol", "trade_date",
                    round_half_even(F.col("actual"), digits).alias("actual"),
                    round_half_even(F.col("forecast"), digits).alias("forecast")))


def forecast_summary(comparison: DataFrame) -> DataFrame:
    """Highest and lowest point (earliest date on ties) and the mean of each
    series per symbol."""
    long = comparison.unpivot(["symbol", "trade_date"], ["actual", "forecast"], "series", "value")
    return (long.groupBy("symbol", "series")
            .agg(F.max("value").alias("max_value"),
                 F.min_by("trade_date", F.struct(-F.col("value"), F.col("trade_date"))).alias("max_date"),
                 F.min("value").alias("min_value"),
                 F.min_by("trade_date", F.struct(F.col("value"), F.col("trade_date"))).alias("min_date"),
                 F.avg("value").alias("avg_value")))


def forecast_error_by_year(forecast: DataFrame) -> DataFrame:
    """Count, mean absolute error, root mean squared error and bias per symbol
    and year."""
    err = F.col("forecast") - F.col("actual")
    return (with_year(forecast).groupBy("symbol", "year")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.avg(F.abs(err)).alias("mae"),
                 F.sqrt(F.avg(err * err)).alias("rmse"),
                 F.avg(err).alias("bias")))


def forecast_direction_hit_rate(forecast: DataFrame) -> DataFrame:
    """Share of days where the forecast has the sign of the actual move."""
    hit = (sign(F.col("forecast")) == sign(F.col("actual"))).cast("long")
    return (with_year(forecast).groupBy("symbol", "year")
            .agg(F.count(F.lit(1)).alias("n"), F.sum(hit).alias("hits"))
            .withColumn("hit_rate", F.col("hits") / F.col("n")))


def forecast_window_sweep(returns: DataFrame, windows: Sequence[int] = (3, 5, 7, 10, 20)) -> DataFrame:
    """Mean absolute error of the documented mean-of-previous-n forecast for
    several ``n``.  All windows are evaluated in one sorted pass per symbol."""
    w = _series_window()
    cols: list[Column] = [F.col("symbol"), F.col("daily_return"), F.row_number().over(w).alias("_row")]
    for n in windows:
        cols.append(F.avg("daily_return").over(w.rowsBetween(-n, -1)).alias(f"_f{n}"))
    wide = returns.select(*cols)
    errors = F.explode(F.array(*[
        F.when(F.col("_row") > n,
               F.struct(F.lit(n).alias("window"),
                        F.abs(F.col(f"_f{n}") - F.col("daily_return")).alias("err")))
        for n in windows]))
    return (wide.select("symbol", errors.alias("e"))
            .where(F.col("e").isNotNull())
            .groupBy("symbol", F.col("e.window").alias("window"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.avg("e.err").alias("mae")))


def yearly_return_stats(returns: DataFrame) -> DataFrame:
    """Per symbol and year: days, mean, sample deviation, extremes and the
    compound return ``prod(1 + r) - 1``."""
    r = F.col("daily_return")
    return (with_year(returns).groupBy("symbol", "year")
            .agg(F.count(F.lit(1)).alias("n_days"),
                 F.avg(r).alias("mean_return"),
                 F.stddev_samp(r).alias("std_return"),
                 F.min(r).alias("min_return"),
                 F.max(r).alias("max_return"),
                 (F.product(F.lit(1.0) + r) - F.lit(1.0)).alias("compound_return")))


def quote_validation_report(quotes: DataFrame) -> DataFrame:
    """Per-symbol quality of the deliveries.

    Three aggregations on shrinking data: versions (copies folded), days, then
    symbols.  Each runs a partial aggregate before its shuffle, so a symbol with
    many repeated deliveries is folded on the map side.
    """
    late = (utc_date(F.col("ingested_at")) > F.date_add(F.col("trade_date"), 1)).cast("long")
    versions = (quotes.groupBy("symbol", "trade_date", "ingested_at")
                .agg(F.count(F.lit(1)).alias("copies"), F.first("close").alias("close"))
                .withColumn("late", late))
    days = (versions.groupBy("symbol", "trade_date")
            .agg(F.sum("copies").alias("rows"),
                 F.count(F.lit(1)).alias("versions"),
                 F.max_by("close", "ingested_at").alias("close"),
                 F.sum("late").alias("late")))
    return (days.groupBy("symbol")
            .agg(F.sum("rows").alias("n_rows"),
                 (F.sum("rows") - F.sum("versions")).alias("n_repeats"),
                 F.count(F.lit(1)).alias("n_days"),
                 F.count(F.when(F.col("versions") > 1, True)).alias("n_corrected"),
                 F.count(F.when(F.col("close") == 0.0, True)).alias("n_zero_close"),
                 F.count(F.when(F.col("close").isNull(), True)).alias("n_null_close"),
                 F.sum("late").alias("n_late"),
                 F.min("trade_date").alias("first_date"),
                 F.max("trade_date").alias("last_date")))


def quote_gap_report(quotes: DataFrame) -> DataFrame:
    """Per symbol: market days between its first and last trade date, the
    days it has, and the days it misses.

    The market calendar is every date on which any symbol has a row.  It is
    small (at most one row per calendar day), so numbering it with an
    unpartitioned window is cheap, and a day count over a range becomes the
    difference of two day numbers: two equi-joins instead of a range join.
    """
    calendar = (quotes.select("trade_date").distinct()
                .withColumn("day_no", F.row_number().over(Window.orderBy("trade_date"))))
    spans = (quotes.groupBy("symbol")
             .agg(F.min("trade_date").alias("first_date"), F.max("trade_date").alias("last_date"),
                  F.count_distinct("trade_date").alias("n_days")))
    first = calendar.select(F.col("trade_date").alias("first_date"), F.col("day_no").alias("_i0"))
    last = calendar.select(F.col("trade_date").alias("last_date"), F.col("day_no").alias("_i1"))
    market = (F.col("_i1") - F.col("_i0") + 1).cast("long")
    return (spans.join(first, "first_date").join(last, "last_date")
            .select("symbol", "first_date", "last_date", market.alias("market_days"), "n_days",
                    (market - F.col("n_days")).alias("missing_days")))
