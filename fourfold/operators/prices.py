"""What products cost over time, from feed records ``(file_name, line_no, sku, title, price, landed_at)``.

A product's records count in the order ``(landed_at, file_name, line_no)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fourfold.functions.numeric import utc_date
from fourfold.operators.graph import store_once
from fourfold.operators.ranking import place_rows

ORDER = ("landed_at", "file_name", "line_no")


def price_history(records: DataFrame) -> DataFrame:
    """``(sku, span, price, valid_from, valid_to, n_records)``: the spans of time in which a
    product's price stayed the same.

    All records are numbered in the order of product and time, and so are those that
    start a span.  A record's neighbour is then found by its number, also for a product
    that a third of all records are about.
    """
    placed = store_once(place_rows(records.select("sku", *ORDER, "price"), F.col("sku"), *map(F.col, ORDER)))
    before = placed.select((F.col("place") + 1).alias("place"), "sku", "price")
    starts = placed.select("sku", "price", "landed_at", F.col("place").alias("first"), "place").join(
        before, ["place", "sku", "price"], "left_anti")
    starts = store_once(place_rows(starts.select("sku", "price", "landed_at", "first"), F.col("first")))
    after = starts.select((F.col("place") - 1).alias("place"), "sku", F.col("landed_at").alias("valid_to"), F.col("first").alias("next"))
    ends = placed.groupBy("sku").agg((F.max("place") + 1).alias("end"))
    firsts = starts.groupBy("sku").agg(F.min("place").alias("start"))
    return (starts.join(after, ["place", "sku"], "left").join(ends.join(firsts, "sku"), "sku")
            .select("sku", (F.col("place") - F.col("start") + 1).cast("int").alias("span"), "price",
                    F.col("landed_at").alias("valid_from"), "valid_to", (F.coalesce("next", "end") - F.col("first")).alias("n_records")))


def price_index(records: DataFrame) -> DataFrame:
    """``(landed_date, n_products, n_matched, change, price_index)``: how prices move from day to
    day, each product compared with itself.  A product has one price a day, its last."""
    daily = (records.where(F.col("price") > 0).groupBy("sku", utc_date(F.col("landed_at")).alias("landed_date"))
             .agg(F.max_by("price", F.struct(*ORDER)).alias("price")))
    moved = F.log(F.col("price") / F.lag("price").over(Window.partitionBy("sku").orderBy("landed_date")))
    days = (daily.withColumn("moved", moved).groupBy("landed_date")
            .agg(F.count(F.lit(1)).alias("n_products"), F.count("moved").alias("n_matched"),
                 F.coalesce(F.avg("moved"), F.lit(0.0)).alias("moved")))
    so_far = F.sum("moved").over(Window.orderBy("landed_date"))
    return days.select("landed_date", "n_products", "n_matched", F.exp("moved").alias("change"),
                       (F.exp(so_far) * 100).alias("price_index"))


def reconcile(listings: DataFrame, records: DataFrame) -> DataFrame:
    """``(sku, status, n_listings, n_records, listing_price, feed_price)``: products on stored
    pages beside products in the feed, each with its latest price there.  ``listings`` hold
    ``sku, price, fetched_at, page_id, position``."""
    def side(rows: DataFrame, order: tuple[str, ...], n: str, price: str) -> DataFrame:
        return rows.groupBy("sku").agg(F.count(F.lit(1)).alias(n), F.max_by("price", F.struct(*order)).alias(price))

    both = (side(listings, ("fetched_at", "page_id", "position"), "n_listings", "listing_price")
            .join(side(records, ORDER, "n_records", "feed_price"), "sku", "full_outer"))
    status = F.when(F.col("n_records").isNull(), "listing_only").when(F.col("n_listings").isNull(), "feed_only").otherwise("both")
    return both.select("sku", status.alias("status"), F.coalesce("n_listings", F.lit(0)).alias("n_listings"),
                       F.coalesce("n_records", F.lit(0)).alias("n_records"), "listing_price", "feed_price")
