"""The SKU table kept by the monitor: latest title and price per SKU,
upserted as feed files land.

Copy-on-write snapshots, one per micro-batch: the batch's records (minus
files already applied, so replaying a file changes nothing) are
pre-aggregated per SKU and merged into the previous snapshot with one full
outer join on ``sku``.  A SKU that appears in a third of all records is
folded to one row per map task by the partial aggregate before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fourfold.sources.commit import is_complete, write_once
from fourfold.sources.stored import read_if_stored

SNAPSHOT_SCHEMA = ("sku string, title string, price double, landed_at timestamp, "
                   "first_seen timestamp, n_records long, "
                   "latest_key struct<landed_at:timestamp,file_name:string,line_no:int>")


def _last_commit(spark: SparkSession, store: str, before: int | None = None) -> int | None:
    commits = read_if_stored(spark, f"{store}/commits", "n long, batch_id long")
    if before is not None:
        commits = commits.where(F.col("batch_id") < before)
    return commits.agg(F.max("batch_id")).first()[0]


def merge_batch(spark: SparkSession, records: DataFrame, store: str, batch_id: int) -> None:
    """Merge one micro-batch of valid records (``sku, title, price,
    landed_at, file_name, line_no``) into the table.  A batch already
    committed is left alone; a re-run after a crash keeps whatever parts its
    earlier attempt completed (the merge is deterministic for a batch)."""
    if is_complete(spark, f"{store}/commits/batch_id={batch_id}"):
        return
    applied = read_if_stored(spark, f"{store}/files", "file_name string, batch_id long")
    fresh = records.join(applied.where(F.col("batch_id") < batch_id).select("file_name"),
                         "file_name", "left_anti")
    key = F.struct("landed_at", "file_name", "line_no")
    incoming = (fresh.groupBy("sku")
                .agg(F.max_by(F.struct("title", "price", "landed_at"), key).alias("latest"),
                     F.max(key).alias("latest_key"),
                     F.min("landed_at").alias("first_seen"),
                     F.count(F.lit(1)).alias("n_records"))
                .select("sku", "latest.title", "latest.price", "latest.landed_at",
                        "first_seen", "n_records", "latest_key"))
    base = _last_commit(spark, store, before=batch_id)
    if base is None:
        merged = incoming
    else:
        old = spark.read.schema(SNAPSHOT_SCHEMA).parquet(f"{store}/snapshot={base}")
        j = old.alias("o").join(incoming.alias("n"), "sku", "full_outer")
        take_new = F.col("o.latest_key").isNull() | (
            F.col("n.latest_key").isNotNull() & (F.col("n.latest_key") > F.col("o.latest_key")))

        def pick(c: str):
            return F.when(take_new, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c)

        merged = j.select(
            "sku", pick("title"), pick("price"), pick("landed_at"),
            F.least(F.col("o.first_seen"), F.col("n.first_seen")).alias("first_seen"),
            (F.coalesce(F.col("o.n_records"), F.lit(0)) + F.coalesce(F.col("n.n_records"), F.lit(0)))
            .alias("n_records"),
            pick("latest_key"))
    write_once(merged, f"{store}/snapshot={batch_id}")
    write_once(records.select("file_name").distinct(), f"{store}/files/batch_id={batch_id}")
    write_once(spark.createDataFrame([(1,)], "n long"), f"{store}/commits/batch_id={batch_id}")


def read_table(spark: SparkSession, store: str) -> DataFrame:
    """The latest committed snapshot (empty before the first merge)."""
    last = _last_commit(spark, store)
    if last is None:
        return spark.createDataFrame([], SNAPSHOT_SCHEMA).drop("latest_key")
    return (spark.read.schema(SNAPSHOT_SCHEMA).parquet(f"{store}/snapshot={last}")
            .select("sku", "title", "price", "landed_at", "first_seen", "n_records"))
