"""Price-band monitor over a watched folder of landed feed files.

The folder receives one file per landed feed file, holding its raw lines
(``file_name, line_no, line, crawled_at, landed_at``).  A Structured
Streaming file source picks new files up in landing (modification-time)
order; a file is never split across micro-batches, so exact repeats (copies
inside one file) are removed inside the batch without any cross-batch state.

Every micro-batch goes through :class:`FeedMonitor.process`, which writes
small per-batch partial results under ``<state>/<output>/batch_id=<n>``.
A batch re-run after a failure keeps any output its earlier attempt
completed (write-once folders), and the stream's checkpoint records which
files each batch took, so totals are exactly-once across restarts.  Whatever runs
on over the batches (totals, numbers of files, latest crawl time) is written by each
batch as it stands, so the next one reads the folder of one batch and no more.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fourfold.functions.numeric import utc_hour_start
from fourfold.operators import feed
from fourfold.sources.commit import write_once
from fourfold.sources.stored import batch_path, read_batch_before, read_if_stored, read_last_batch

FEED_LINE_SCHEMA = ("file_name string, line_no int, line string, "
                    "crawled_at timestamp, landed_at timestamp")
LATE_DELAY_MICROS = 3_600_000_000
# The file source forgets files older than this; a landed file must count whatever its date.
MAX_FILE_AGE = "36500d"
TOTALS_SCHEMA = "band string, n long, landed_at timestamp"
# What each output reads of the parsed lines; only that is held while a batch is handled.
READS = {
    "bands": {"price", "landed_at"},
    "files": {"price", "landed_at", "file_name"},
    "hourly": {"price", "landed_at", "crawled_at"},
    "latest": {"price", "landed_at", "file_name", "line_no", "sku", "title"},
    "quarantine": {"file_name", "line_no", "line"},
}


def read_feed_stream(spark: SparkSession, watch_dir: str,
                     files_per_trigger: int | None = None) -> DataFrame:
    """Stream the watched folder with a fixed schema; oldest files first."""
    reader = spark.readStream.schema(FEED_LINE_SCHEMA).option("latestFirst", False).option("maxFileAge", MAX_FILE_AGE)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(watch_dir)


@dataclass
class FeedMonitor:
    """Per-batch handler.  ``outputs`` chooses what is kept:
    ``bands`` (running totals), ``files`` (counts per landed file),
    ``hourly`` (per crawl hour, late records dropped), ``latest`` (SKU
    table upsert) and ``quarantine`` (rejected lines)."""

    state_dir: str
    outputs: tuple[str, ...] = ("bands", "quarantine")
    threshold: float = feed.THRESHOLD

    def path(self, name: str) -> str:
        return f"{self.state_dir.rstrip('/')}/{name}"

    def _write(self, df: DataFrame, name: str, batch_id: int) -> None:
        write_once(df, batch_path(self.path(name), batch_id))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        held = sorted({"reason", "price"}.union(*(READS[name] for name in self.outputs)))
        lines = feed.classify_lines(feed.dedupe_lines(batch)).select(*held).persist()
        try:
            valid = (lines.where(F.col("reason") == "valid")
                     .withColumn("band", feed.band(F.col("price"), self.threshold)))
            if "quarantine" in self.outputs:
                self._write(lines.where(F.col("reason") != "valid")
                            .select("file_name", "line_no", "reason", "line"), "quarantine", batch_id)
            if "bands" in self.outputs:
                self._bands(spark, lines, valid, batch_id)
            if "files" in self.outputs:
                self._file_counts(spark, lines, valid, batch_id)
            if "hourly" in self.outputs:
                self._hourly(spark, valid, batch_id)
            if "latest" in self.outputs:
                self._latest(spark, valid, batch_id)
        finally:
            lines.unpersist()

    # -- counts of the batch, and totals so far ------------------------------
    def _bands(self, spark: SparkSession, lines: DataFrame, valid: DataFrame, batch_id: int) -> None:
        counts = valid.groupBy("band").agg(F.count(F.lit(1)).alias("n"))
        self._write(counts, "bands", batch_id)
        before = read_batch_before(spark, self.path("totals"), TOTALS_SCHEMA, batch_id).select("band", "n")
        landed = lines.agg(F.max("landed_at").alias("landed_at"))
        self._write(before.union(counts).groupBy("band").agg(F.sum("n").alias("n")).join(F.broadcast(landed)),
                    "totals", batch_id)

    # -- counts per landed file, numbered in landing order -----------------
    def _file_counts(self, spark: SparkSession, lines: DataFrame, valid: DataFrame, batch_id: int) -> None:
        before = read_batch_before(spark, self.path("file_ledger"), "n_files long", batch_id).first()
        offset = before["n_files"] if before else 0
        files = lines.select("file_name", "landed_at").distinct()
        # Files of one micro-batch (bounded by maxFilesPerTrigger) numbered
        # after all files of earlier batches.
        order = Window.orderBy("landed_at", "file_name")
        numbered = files.withColumn("file_seq", F.row_number().over(order) - 1 + F.lit(offset))
        counts = (valid.groupBy("file_name", "band").agg(F.count(F.lit(1)).alias("n"))
                  .join(numbered, "file_name")
                  .select(F.col("file_seq").cast("long"), "file_name", "band", "n"))
        self._write(counts, "file_counts", batch_id)
        self._write(files.agg((F.count(F.lit(1)) + F.lit(offset)).alias("n_files")), "file_ledger", batch_id)

    # -- hourly counts with the landing-order lateness rule -----------------
    def _hourly(self, spark: SparkSession, valid: DataFrame, batch_id: int) -> None:
        mark = read_batch_before(spark, self.path("crawl_marks"), "max_crawled timestamp", batch_id).first()
        prior = mark["max_crawled"] if mark else None
        per_landing = valid.groupBy("landed_at").agg(F.max("crawled_at").alias("m"))
        earlier = Window.orderBy("landed_at").rowsBetween(Window.unboundedPreceding, -1)
        prior_col = F.lit(prior).cast("timestamp")
        marks_now = per_landing.select(
            "landed_at",
            F.greatest(F.max("m").over(earlier), prior_col).alias("w"))
        counted = (valid.where(F.col("crawled_at").isNotNull()).join(marks_now, "landed_at")
                   .where(F.col("w").isNull()
                          | (F.unix_micros("crawled_at") >= F.unix_micros("w") - F.lit(LATE_DELAY_MICROS))))
        hourly = (counted.groupBy(utc_hour_start(F.col("crawled_at")).alias("hour_start"), "band")
                  .agg(F.count(F.lit(1)).alias("n")))
        self._write(hourly, "hourly", batch_id)
        self._write(valid.agg(F.greatest(F.max("crawled_at"), prior_col).alias("max_crawled")), "crawl_marks", batch_id)

    # -- latest price per SKU -----------------------------------------------
    def _latest(self, spark: SparkSession, valid: DataFrame, batch_id: int) -> None:
        from fourfold.streaming.sku_table import merge_batch
        merge_batch(spark, valid, self.path("sku_table"), batch_id)

    def start(self, stream: DataFrame, checkpoint: str, trigger: dict | None = None,
              name: str | None = None) -> StreamingQuery:
        writer = (stream.writeStream.foreachBatch(self.process)
                  .option("checkpointLocation", checkpoint))
        if name:
            writer = writer.queryName(name)
        writer = writer.trigger(**(trigger or {"availableNow": True}))
        return writer.start()

    # -- results ---------------------------------------------------------------
    def band_totals(self, spark: SparkSession) -> DataFrame:
        """Current totals per band: ``(band, n)``."""
        return read_last_batch(spark, self.path("totals"), TOTALS_SCHEMA).select("band", "n")

    def totals_log(self, spark: SparkSession) -> DataFrame:
        """Totals as they stood after each micro-batch: ``(batch_id, band, n, landed_at)``,
        with the landing time of the batch's latest file."""
        log = read_if_stored(spark, self.path("totals"), f"{TOTALS_SCHEMA}, batch_id long")
        return log.select("batch_id", "band", "n", "landed_at")

    def batch_band_counts(self, spark: SparkSession) -> DataFrame:
        """Counts per band within each micro-batch: ``(batch_id, band, n)``."""
        parts = read_if_stored(spark, self.path("bands"), "band string, n long, batch_id long")
        return parts.select("batch_id", "band", "n")

    def file_band_counts(self, spark: SparkSession) -> DataFrame:
        parts = read_if_stored(spark, self.path("file_counts"),
                               "file_seq long, file_name string, band string, n long, batch_id long")
        return parts.select(F.col("file_seq").alias("batch_id"), "file_name", "band", "n")

    def hourly_counts(self, spark: SparkSession) -> DataFrame:
        parts = read_if_stored(spark, self.path("hourly"),
                               "hour_start timestamp, band string, n long, batch_id long")
        return parts.groupBy("hour_start", "band").agg(F.sum("n").cast("long").alias("n"))

    def quarantined(self, spark: SparkSession) -> DataFrame:
        return read_if_stored(spark, self.path("quarantine"),
                              "file_name string, line_no int, reason string, line string, batch_id long")

    def sku_table(self, spark: SparkSession) -> DataFrame:
        from fourfold.streaming.sku_table import read_table
        return read_table(spark, self.path("sku_table"))


def monitor_prices(spark: SparkSession, watch_dir: str, state_dir: str,
                   interval: str = "5 seconds", files_per_trigger: int | None = None) -> StreamingQuery:
    """Run the price-band monitor continuously: new files are counted every
    ``interval`` (only when files arrived) and totals survive restarts."""
    monitor = FeedMonitor(state_dir, outputs=("bands", "quarantine"))
    stream = read_feed_stream(spark, watch_dir, files_per_trigger)
    return monitor.start(stream, f"{state_dir}/checkpoint", {"processingTime": interval})


def approx_distinct_skus_query(spark: SparkSession, watch_dir: str, state_dir: str,
                               rsd: float = 0.007, trigger: dict | None = None) -> StreamingQuery:
    """Streaming HyperLogLog++ estimate of distinct SKUs.  The sketch is
    Spark's own aggregation state (fixed size, kept in the checkpoint); each
    trigger adds the current estimate as a new write-once row, read back by
    :func:`latest_estimate`."""
    records = feed.classify_lines(read_feed_stream(spark, watch_dir)).where(F.col("reason") == "valid")
    estimate = records.agg(F.approx_count_distinct("sku", rsd).cast("long").alias("n_skus_est"))
    out = f"{state_dir}/estimate"

    def write(batch: DataFrame, batch_id: int) -> None:
        write_once(batch, f"{out}/batch_id={batch_id}")

    return (estimate.writeStream.outputMode("complete").foreachBatch(write)
            .option("checkpointLocation", f"{state_dir}/checkpoint")
            .trigger(**(trigger or {"availableNow": True})).start())


def latest_estimate(spark: SparkSession, state_dir: str) -> DataFrame:
    return read_last_batch(spark, f"{state_dir}/estimate", "n_skus_est long")
