"""Price-band totals straight from a folder of headerless ``sku,title,price``
CSV files, such as those landed by the listing extraction job.

This is the plain Structured Streaming form of the monitor: the CSV source
with a fixed three-column schema, a filter for valid records, and a stateful
``groupBy("band").count()`` whose state lives in the checkpoint, so a
restarted query resumes where it stopped.  Each trigger that brought data
adds its totals as a new write-once folder; readers take the newest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fourfold.functions.csv_record import is_decimal
from fourfold.operators.feed import band
from fourfold.sources.commit import write_once
from fourfold.sources.feed_files import FEED_SCHEMA
from fourfold.sources.stored import read_last_batch
from fourfold.streaming.monitor import MAX_FILE_AGE


def read_csv_feed_stream(spark: SparkSession, watch_dir: str,
                         files_per_trigger: int | None = None) -> DataFrame:
    """Stream landed CSV files; quoted fields may span lines."""
    reader = (spark.readStream.schema(FEED_SCHEMA).option("header", False).option("multiLine", True)
              .option("quote", '"').option("escape", '"').option("emptyValue", "")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    reader = reader.option("maxFileAge", MAX_FILE_AGE)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.csv(watch_dir)


def valid_csv_records(stream: DataFrame) -> DataFrame:
    """Records with a non-empty SKU and a finite decimal price."""
    sku = F.regexp_replace(F.col("sku"), "^﻿", "")
    price = F.col("price").try_cast("double")
    ok = (F.length(sku) > 0) & F.coalesce(is_decimal(F.col("price")), F.lit(False)) & price.isNotNull()
    return stream.where(ok).select(sku.alias("sku"), "title", price.alias("price"))


def start_csv_band_monitor(spark: SparkSession, watch_dir: str, state_dir: str,
                           trigger: dict | None = None, threshold: float = 100.0) -> StreamingQuery:
    counts = (valid_csv_records(read_csv_feed_stream(spark, watch_dir))
              .groupBy(band(F.col("price"), threshold).alias("band"))
              .agg(F.count(F.lit(1)).alias("n")))
    out = f"{state_dir}/totals"

    def write(batch: DataFrame, batch_id: int) -> None:
        write_once(batch, f"{out}/batch_id={batch_id}")

    return (counts.writeStream.outputMode("complete").foreachBatch(write)
            .option("checkpointLocation", f"{state_dir}/checkpoint")
            .trigger(**(trigger or {"availableNow": True})).start())


def csv_band_totals(spark: SparkSession, state_dir: str) -> DataFrame:
    """Totals as of the newest batch."""
    return read_last_batch(spark, f"{state_dir}/totals", "band string, n long")
