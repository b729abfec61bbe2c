"""Alerts on products that arrive at a lower price than before.

Every micro-batch writes one folder, once, also when it runs again after a failure: its
alerts, and the last record of each product so far, which the next batch reads.  So
neither restarts nor the way files fall into triggers change the alerts.

Records count in the order ``(landed_at, file_name, line_no)``; the watched folder gives
its files in landing order.  A record that turns up after later ones of its product, or a
second time, is passed over: the alerts on the later ones are already out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fourfold.operators import feed
from fourfold.sources.commit import write_once
from fourfold.sources.stored import batch_path, read_batch_before, read_if_stored

ALERT = ["file_name", "line_no", "sku", "title", "previous_price", "price", "landed_at"]
ROW_SCHEMA = ("file_name string, line_no int, sku string, title string, previous_price double, price double, "
              "landed_at timestamp, is_last boolean")
PLACE = ["landed_at", "file_name", "line_no"]


def price_drops(records: DataFrame, last: DataFrame) -> DataFrame:
    """The alerts among new ``records``, and the last record of every product in either table.

    Alerts have a ``previous_price``; last records have ``is_last``.  A row can be both."""
    columns = ["sku", "title", "price", *PLACE]
    rows = (records.select(*columns, F.lit(False).alias("known"))
            .unionAll(last.select(*columns, F.lit(True))))
    in_order = Window.partitionBy("sku").orderBy(*PLACE, "known")
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    place = F.struct(*PLACE)
    reached = F.max(F.when(F.col("known"), place)).over(whole)
    before = F.lag("price").over(in_order)
    return (rows.withColumn("reached", reached)
            .where(F.col("known") | F.col("reached").isNull() | (place > F.col("reached")))
            .withColumn("before", before).withColumn("is_last", F.lead("known").over(in_order).isNull())
            .withColumn("previous_price", F.when(~F.col("known") & (F.col("price") < F.col("before")), F.col("before")))
            .where(F.col("is_last") | F.col("previous_price").isNotNull())
            .select(*ALERT, "is_last"))


def start_price_alerts(lines: DataFrame, state_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Write the alerts of a stream to files under ``state_dir``."""
    path = f"{state_dir}/alerts"

    def process(batch: DataFrame, batch_id: int) -> None:
        records = feed.classify_lines(batch).where(F.col("reason") == "valid")
        last = read_batch_before(batch.sparkSession, path, ROW_SCHEMA, batch_id).where("is_last")
        write_once(price_drops(records, last), batch_path(path, batch_id))

    return (lines.writeStream.foreachBatch(process).option("checkpointLocation", f"{state_dir}/checkpoint")
            .trigger(**(trigger or {"availableNow": True})).start())


def read_price_alerts(spark: SparkSession, state_dir: str) -> DataFrame:
    return read_if_stored(spark, f"{state_dir}/alerts", ROW_SCHEMA).where(F.col("previous_price").isNotNull()).select(*ALERT)
