"""Numbering the rows of an ordered table without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fourfold.operators.graph import store_once


def place_rows(df: DataFrame, *order: Column) -> DataFrame:
    """``df`` with ``place``: 0 for the first row in the given order, and so on.

    Each task gets one range of the order and numbers its own rows; the sizes of the
    ranges before it, one row per task, give its start.  The order should tell all rows
    apart, as equal ones cannot be split over tasks.
    """
    ranges = store_once(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    sizes = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    own = F.row_number().over(Window.partitionBy("_range").orderBy(*order)) - 1
    return (ranges.withColumn("_own", own).join(F.broadcast(starts), "_range")
            .select(*df.columns, (F.col("_start") + F.col("_own")).alias("place")))


def equal_groups(place: Column, total: Column, groups: int) -> Column:
    """The group, from 1, of each place when ``total`` rows are cut into groups whose sizes
    differ by at most one, larger ones first."""
    size, larger = F.floor(total / F.lit(groups)), total % F.lit(groups)
    in_larger = larger * (size + 1)
    return (F.when(place < in_larger, F.floor(place / (size + 1)))
            .otherwise(larger + F.floor((place - in_larger) / F.greatest(size, F.lit(1)))) + 1).cast("int")
