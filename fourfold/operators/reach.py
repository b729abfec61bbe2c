"""Shortest trust chains from every user to a few chosen ones.

The search runs backwards from all targets at once.  A user's row holds one bit for
each target, so a step handles a user once, whatever number of targets it has just
been found to reach.  Only users with newly reached targets take part in the next step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fourfold.operators.graph import store_once, count_of, distinct_edges
from fourfold.operators.skew import task_share

MAX_TARGETS = 63
STEP_SCHEMA = "id long, bits long, hops int"


def hops_to_targets(edges: DataFrame, targets: Sequence[int], store: str) -> DataFrame:
    """``(id, target, hops)`` for every user from whom edges lead to a target.

    ``hops`` is the length of the shortest chain, of any length; a target has no row
    for itself.  Each step's newly reached targets are written to a folder of their own
    under ``store``, so a lost executor costs no more than the current step.
    """
    if len(targets) > MAX_TARGETS:
        raise ValueError(f"at most {MAX_TARGETS} targets fit in one row")
    spark = edges.sparkSession
    bits = [(int(t), 1 << i, 0) for i, t in enumerate(targets)]

    # Edges lie where their end is looked up; those into a popular user fill several places.
    e = store_once(distinct_edges(edges).where(F.col("src") != F.col("dst")))
    share = task_share(e, count_of(e))
    popular = F.broadcast(store_once(
        e.groupBy("dst").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > share)
        .select("dst", F.ceil(F.col("n") / share).cast("int").alias("places"))))
    place = F.coalesce(F.pmod(F.xxhash64("src"), F.col("places")).cast("int"), F.lit(0))
    incoming = (e.join(popular, "dst", "left").select("dst", place.alias("place"), "src")
                .repartition("dst", "place").persist(StorageLevel.MEMORY_AND_DISK))

    spark.createDataFrame(bits, STEP_SCHEMA).drop("hops").coalesce(1).write.parquet(f"{store}/hops=0")
    hops = 0
    while True:
        steps = spark.read.schema(STEP_SCHEMA).parquet(store)
        latest = steps.where(F.col("hops") == hops)
        if latest.isEmpty():
            break
        places = F.explode(F.sequence(F.lit(0), F.coalesce("places", F.lit(1)) - 1))
        asked = (latest.select(F.col("id").alias("dst"), "bits").join(popular, "dst", "left")
                 .select("dst", places.alias("place"), "bits"))
        reached = steps.groupBy("id").agg(F.bit_or("bits").alias("known"))
        hops += 1
        (incoming.join(asked, ["dst", "place"]).groupBy(F.col("src").alias("id")).agg(F.bit_or("bits").alias("bits"))
         .join(reached, "id", "left")
         .select("id", F.col("bits").bitwiseAND(F.bitwise_not(F.coalesce("known", F.lit(0)))).alias("bits"))
         .where(F.col("bits") != 0).write.parquet(f"{store}/hops={hops}"))
    incoming.unpersist()
    names = F.array(*[F.struct(F.lit(t).alias("target"), F.lit(b).alias("bit")) for t, b, _ in bits]) if bits else (
        F.array().cast("array<struct<target:long,bit:long>>"))
    return (steps.where(F.col("hops") > 0)
            .select("id", "hops", F.explode(F.filter(names, lambda t: F.col("bits").bitwiseAND(t["bit"]) != 0)).alias("t"))
            .select("id", F.col("t.target").cast("long").alias("target"), "hops"))
