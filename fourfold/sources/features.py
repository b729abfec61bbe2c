"""The visit feature table as CSV with a header: every column text, no index.

Written with whitespace kept, quotes doubled and empty strings quoted, so nulls and
empty texts stay distinct and every value reads back unchanged, line breaks included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fourfold.sources.tables import TAG_COLUMNS

FEATURE_COLUMNS = ("id", *TAG_COLUMNS, "status")
NULL_MARKER = "\u0000null\u0000"


def write_feature_table(df: DataFrame, path: str) -> None:
    (df.select(*[F.col(c).cast("string") for c in df.columns])
     .write.option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("emptyValue", '""').csv(path))


def read_feature_table(spark: SparkSession, path: str, columns=FEATURE_COLUMNS) -> DataFrame:
    """Read a feature CSV with a header; every column is text except ``id``."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    # Unquoted empty fields are nulls; a quoted "" is an empty text.  A
    # sentinel null marker keeps the two apart when parsing.
    raw = (spark.read.schema(schema).option("header", True).option("mode", "FAILFAST")
           .option("multiLine", True).option("escape", '"').option("nullValue", NULL_MARKER).option("emptyValue", "")
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .csv(path))
    return raw.select(F.col("id").cast("bigint").alias("id"), *[c for c in columns if c != "id"])
