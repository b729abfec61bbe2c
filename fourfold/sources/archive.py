"""An archive of landed feed lines: a folder for each landing day, with few files in it.

Lines are kept as they came, valid or not.  A line that is in the archive already is not
added again, so a run can be repeated after a failure, and files may be archived in any
split into runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fourfold.functions.numeric import utc_date
from fourfold.sources.stored import read_if_stored

ARCHIVE_SCHEMA = "file_name string, line_no int, line string, crawled_at timestamp, landed_at timestamp, landed_date date"
LINE = ("landed_date", "file_name", "line_no")


def archive_lines(lines: DataFrame, store: str) -> None:
    """Add ``lines`` that are new to the archive.  Only the folders of their days are read.
    A day with very many lines is written by several tasks."""
    spark = lines.sparkSession
    dated = lines.distinct().withColumn("landed_date", utc_date(F.col("landed_at")))
    known = read_if_stored(spark, store, ARCHIVE_SCHEMA).select(*LINE)
    (dated.join(known, list(LINE), "left_anti").hint("rebalance", "landed_date")
     .write.mode("append").partitionBy("landed_date").parquet(store))


def read_archive(spark: SparkSession, store: str) -> DataFrame:
    return (read_if_stored(spark, store, ARCHIVE_SCHEMA)
            .select("landed_date", "file_name", "line_no", "line", "crawled_at", "landed_at"))
