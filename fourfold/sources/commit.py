"""Write-once outputs: nothing this package writes ever replaces or deletes
an existing path.

Spark's file commit protocol moves a job's files into place only when the
job succeeds and then leaves a ``_SUCCESS`` marker; a failed attempt leaves at
most a hidden ``_temporary`` folder that readers skip.  So a re-run step that
finds the marker knows its output is complete and keeps it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def write_once(df: DataFrame, path: str, fmt: str = "parquet") -> bool:
    """Write ``df`` to ``path`` unless a completed write is already there.
    Returns whether it wrote.  A folder holding only a failed attempt's
    hidden leftovers is written into (append), never cleared."""
    if is_complete(df.sparkSession, path):
        return False
    df.write.mode("append").format(fmt).save(path)
    return True
