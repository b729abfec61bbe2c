"""Reading tables that a job writes in parts and may not have written yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fourfold.sources.commit import is_complete, path_exists


def read_if_stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, empty if nothing was written there yet.
    Any other read error stops the caller, so it never passes for missing data."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def batch_path(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch_id={batch_id}"


def read_batch_before(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame:
    """What the batch before ``batch_id`` wrote under ``path``; nothing before the first one.
    Only that batch's folder is read, however many there are."""
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(batch_path(path, batch_id - 1))


def read_last_batch(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What the newest finished batch wrote under ``path``.  The folders are listed, and one is read."""
    if path_exists(spark, path):
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        names = [f.getPath().getName() for f in
                 folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)]
        ids = sorted((int(n.split("=", 1)[1]) for n in names if n.startswith("batch_id=")), reverse=True)
        for last in ids:
            if is_complete(spark, batch_path(path, last)):
                return spark.read.schema(schema).parquet(batch_path(path, last))
    return spark.createDataFrame([], schema)
