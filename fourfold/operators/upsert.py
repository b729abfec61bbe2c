"""Keyed "latest version wins" upserts into a Parquet store.

Plain Parquet has no MERGE, so the store is copy-on-write: every merge writes
a new snapshot folder under a fresh name and then appends one row to the
commit log naming it.  Nothing is ever replaced or deleted; a merge that
fails before its commit row leaves the previous snapshot current.  Each
stored row carries the set of version stamps seen for its key, so merging the
same input again, or the same input split into any batches in any order,
yields the same table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fourfold.sources.stored import read_if_stored

COMMIT_SCHEMA = "snapshot string, seq long"


def _last_commit(spark: SparkSession, store: str) -> tuple[int, str] | None:
    log = read_if_stored(spark, f"{store}/commits", COMMIT_SCHEMA)
    row = log.orderBy(F.desc("seq")).limit(1).collect()
    return (int(row[0]["seq"]), row[0]["snapshot"]) if row else None


def read_current(spark: SparkSession, store: str) -> DataFrame | None:
    """The current snapshot of a store, or None when nothing was merged."""
    last = _last_commit(spark, store)
    if last is None:
        return None
    return spark.read.parquet(f"{store}/snapshots/{last[1]}")


def upsert_latest(spark: SparkSession, batch: DataFrame, store: str, key: Sequence[str],
                  stamp: str, values: Sequence[str]) -> DataFrame:
    """Merge ``batch`` into ``store``: per key keep the row with the greatest
    ``stamp`` and remember every distinct stamp seen (``versions``).

    Both the batch and the stored snapshot are aggregated per key before a
    single full outer join on the key, so the work grows with the batch plus
    one pass over the snapshot, and no key is ever collected beyond its own
    version list.
    """
    key = list(key)
    row = F.struct(*[F.col(c) for c in [stamp, *values]])
    incoming = (batch.groupBy(*key)
                .agg(F.max_by(row, F.col(stamp)).alias("latest"),
                     F.array_sort(F.collect_set(stamp)).alias("versions")))
    last = _last_commit(spark, store)
    if last is None:
        merged = incoming
        next_seq = 0
    else:
        old = spark.read.parquet(f"{store}/snapshots/{last[1]}")
        old = old.select(*key, F.struct(*[F.col(c) for c in [stamp, *values]]).alias("latest"),
                         "versions")
        joined = old.alias("o").join(incoming.alias("n"), on=key, how="full_outer")
        o_latest, n_latest = F.col("o.latest"), F.col("n.latest")
        pick_new = o_latest.isNull() | (n_latest.isNotNull()
                                        & (n_latest[stamp] > o_latest[stamp]))
        merged = joined.select(
            *key,
            F.when(pick_new, n_latest).otherwise(o_latest).alias("latest"),
            F.array_sort(F.array_union(F.coalesce(F.col("o.versions"), F.array()),
                                       F.coalesce(F.col("n.versions"), F.array()))).alias("versions"))
        next_seq = last[0] + 1
    out = merged.select(*key, *[F.col(f"latest.{c}").alias(c) for c in values],
                        F.col(f"latest.{stamp}").alias(stamp), "versions")
    name = uuid.uuid4().hex
    out.write.parquet(f"{store}/snapshots/{name}")
    # The commit: a new row in its own folder; an existing folder for this
    # sequence number means another merge committed first, and the write fails.
    (spark.createDataFrame([(name,)], "snapshot string")
     .coalesce(1).write.parquet(f"{store}/commits/seq={next_seq}"))
    return read_current(spark, store)
