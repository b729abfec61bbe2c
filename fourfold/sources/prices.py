"""Price-series sources and sinks: CSV quotes in, return series and per-year
forecasts out.

Stored series are partitioned by symbol or by year, so a later reader that
filters on either prunes whole folders instead of scanning them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The folder name that Spark gives to an empty text.
EMPTY_FOLDER = "__HIVE_DEFAULT_PARTITION__"
RETURNS_SCHEMA = "trade_date date, daily_return double, symbol string"
FORECAST_SCHEMA = "symbol string, trade_date date, actual double, forecast double, year int"


def _decoded(name: Column) -> Column:
    """A file name as it was before its odd characters became ``%`` and two digits."""
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def _folder_symbol() -> Column:
    """The symbol column of a stored series.  No symbol is null there, so one that comes
    back as null was an empty text."""
    return F.coalesce(F.col("symbol"), F.lit("")).alias("symbol")


def read_prices_csv(spark: SparkSession, path: str, date_index: int = 0, close_index: int = 4,
                    price_type: str = "double", symbol_folders: bool = False) -> DataFrame:
    """Headerless CSV quote files, one stock per file: the date and close
    fields are taken by position and the symbol is the file name without its
    extension, or with ``symbol_folders`` the name of its ``symbol=...`` folder.
    ``price_type="float"`` reproduces 32-bit parsing of prices."""
    raw = spark.read.option("header", "false").option("mode", "FAILFAST").csv(path)
    date_col = raw.columns[date_index]
    close_col = raw.columns[close_index]
    if symbol_folders:
        # Spark's own encoding of folder names lies below that of the path.
        folder = _decoded(_decoded(F.regexp_extract(F.col("_metadata.file_path"), r"/symbol=([^/]*)/[^/]*$", 1)))
        symbol = F.when(folder == EMPTY_FOLDER, "").otherwise(folder)
    else:
        symbol = F.regexp_extract(_decoded(F.col("_metadata.file_name")), r"(?s)^(.*?)(\.[^.]*)?$", 1)
    close = F.col(close_col).cast(price_type)
    if price_type != "double":
        close = close.cast("double")
    return raw.select(symbol.alias("symbol"),
                      F.to_date(F.col(date_col)).alias("trade_date"),
                      close.alias("close"))


def write_returns(returns: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Store a return series under one folder per symbol.

    ``fmt="text"`` writes the legacy ``(YYYY-MM-DD,value)`` line form; the
    value is Java's shortest text that parses back to the same double.
    """
    writer_df = returns
    if fmt == "text":
        line = F.concat(F.lit("("), F.date_format("trade_date", "yyyy-MM-dd"), F.lit(","),
                        F.col("daily_return").cast("string"), F.lit(")"))
        (writer_df.select(line.alias("value"), "symbol")
         .write.partitionBy("symbol").text(path))
    else:
        (writer_df.select("trade_date", "daily_return", "symbol")
         .write.partitionBy("symbol").parquet(path))


def read_returns(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Load every stored part of a return series.

    The text form skips lines of at most two characters (blank or stray),
    removes the parentheses and splits at the comma.  A longer line that does
    not parse stops the job with an error instead of being dropped.
    """
    if fmt != "text":
        return (spark.read.schema(RETURNS_SCHEMA).parquet(path)
                .select(_folder_symbol(), "trade_date", "daily_return"))
    lines = spark.read.schema("value string, symbol string").text(path)
    body = F.translate(F.col("value"), "()", "")
    parts = F.split(body, ",", -1)
    date_txt = F.get(parts, 0)
    value_txt = F.get(parts, 1)
    trade_date = F.try_to_date(date_txt, "yyyy-MM-dd")
    value = value_txt.try_cast("double")
    ok = (F.size(parts) == 2) & trade_date.isNotNull() & value.isNotNull()
    checked = F.when(ok, F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("unparseable return line: "), F.col("value"))))
    return (lines.where(F.length("value") > 2)
            .select(_folder_symbol(), trade_date.alias("trade_date"), value.alias("daily_return"),
                    checked.alias("_ok"))
            .where(F.col("_ok"))
            .drop("_ok"))


def write_by_year(forecast: DataFrame, path: str) -> None:
    """Write each calendar year of a forecast to its own folder (any year)."""
    (forecast.withColumn("year", F.year("trade_date"))
     .write.partitionBy("year").parquet(path))


def read_by_year(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.schema(FORECAST_SCHEMA).parquet(path)
            .select("symbol", "trade_date", "year", "actual", "forecast"))
