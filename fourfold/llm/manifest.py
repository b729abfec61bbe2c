"""A Merkle manifest of a dataset: one root digest for all rows, and for each row the
proof that ties it to that root.

The rows of a group (a source of documents) ascend by id and form a tree in which 16
consecutive digests, joined as hex text, give the digest above them; the last run of a
level may be shorter.  The tops of all groups, ordered by name, form one more tree with
the root of the dataset.

A superblock is a subtree over up to 4,096 consecutive nodes.  Going up, each superblock
is reduced in one group and only its top is passed on, so a tree of any size takes a few
steps and no group outgrows a superblock.  Coming down, the nodes of a superblock are
cogrouped with the digests that their proofs need from outside it.

Defined results: a null group comes first and an empty text after it; rows without an id
come before the others of their group, and rows that share an id are ordered by digest.
An empty table has no rows and no root.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fourfold.operators.graph import store_once
from fourfold.operators.ranking import place_rows
from fourfold.sources.tables import read_table

FANOUT = 16
HEIGHT = 3
SUPERBLOCK = FANOUT ** HEIGHT
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
PATH = "before array<string>, after array<string>"
NODE = "tree string, size long, at long, digest string"


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values, each with its length in bytes before it and ``-`` for null."""
    def marked(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(marked, values)), 256)


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _levels(digests: list[str], size: int) -> list[list[str]]:
    """The levels of a superblock in a tree that has ``size`` nodes on the lowest of them."""
    levels = [digests]
    while size > 1 and len(levels) <= HEIGHT:
        below = levels[-1]
        levels.append([_digest("".join(below[i:i + FANOUT])) for i in range(0, len(below), FANOUT)])
        size = -(-size // FANOUT)
    return levels


def _siblings(levels: list[list[str]], at: int) -> tuple[list[str], list[str]]:
    """What stands before and after a node, and after it its parents, on the way to the top."""
    before, after = [], []
    for level in levels[:-1]:
        first = at - at % FANOUT
        before.append("".join(level[first:at]))
        after.append("".join(level[at + 1:first + FANOUT]))
        at //= FANOUT
    return before, after


def _top(nodes: pd.DataFrame) -> pd.DataFrame:
    nodes = nodes.sort_values("at")
    size, at = int(nodes["size"].iloc[0]), int(nodes["at"].iloc[0])
    top = _levels(nodes["digest"].tolist(), size)[-1][0]
    return pd.DataFrame({"tree": nodes["tree"].iloc[:1], "size": -(-size // SUPERBLOCK), "at": at // SUPERBLOCK, "digest": top})


def _paths(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """Nodes with the siblings on their way to the root."""
    nodes = nodes.sort_values("at")
    levels = _levels(nodes["digest"].tolist(), int(nodes["size"].iloc[0]))
    above = list(outer["before"].iloc[0]), list(outer["after"].iloc[0])
    own = [_siblings(levels, i) for i in range(len(nodes))]
    return nodes[["tree", "at", "digest"]].assign(before=[b + above[0] for b, _ in own], after=[a + above[1] for _, a in own],
                                                  subroot=outer["subroot"].iloc[0])


def _prove(rows: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """Rows with the digest of their proof, and the root that the found digests lead to."""
    rows = rows.sort_values("at")
    levels = _levels(rows["digest"].tolist(), int(rows["size"].iloc[0]))
    above = list(outer["before"].iloc[0]), list(outer["after"].iloc[0])
    proofs, roots = [], []
    for i, digest in enumerate(rows["found"]):
        before, after = _siblings(levels, i)
        before, after = before + above[0], after + above[1]
        proofs.append(_digest("".join(b + a for b, a in zip(before, after))))
        for b, a in zip(before, after):
            digest = _digest(b + digest + a)
        roots.append(digest)
    return rows[["id", "digest"]].assign(subroot=outer["subroot"].iloc[0], proof=proofs, folded_root=roots)


def _layers(nodes: DataFrame) -> list[DataFrame]:
    """The nodes, the tops of their superblocks, and so on until every tree has one node."""
    layers = [nodes]
    while not layers[-1].where(F.col("size") > 1).isEmpty():
        blocks = layers[-1].select("tree", "size", "at", "digest", _superblock())
        layers.append(store_once(blocks.groupBy("tree", "block").applyInPandas(_top, NODE)))
    return layers


def _superblock() -> Column:
    return F.floor(F.col("at") / SUPERBLOCK).alias("block")


def _meet(nodes: DataFrame, outer: DataFrame, prove, schema: str) -> DataFrame:
    """Nodes by superblock, each with the path of the superblock's top."""
    # Columns of both sides may stem from the same table; an alias makes them different ones.
    outer = outer.select(*[F.col(c).alias(c) for c in outer.columns])
    return (nodes.select("*", _superblock()).groupBy("tree", "block")
            .cogroup(outer.groupBy("tree", "at")).applyInPandas(prove, schema))


def _descend(layers: list[DataFrame], outer: DataFrame) -> DataFrame:
    """The paths of the nodes of the lowest layer."""
    for nodes in reversed(layers):
        outer = store_once(_meet(nodes, outer, _paths, f"tree string, at long, digest string, {PATH}, subroot string"))
    return outer


def prove_rows(rows: DataFrame) -> DataFrame:
    """``(id, digest, subroot, root, proof, folded_root)`` for rows ``(group, id, digest, found)``.

    ``digest`` was taken when the manifest was made and ``found`` belongs to the row as it
    is now.  ``subroot`` is the top of the row's group, ``proof`` the digest of all siblings
    on the row's way to the root, and ``folded_root`` what ``found`` and those siblings
    lead to: the root, if the row is unchanged.
    """
    spark = rows.sparkSession
    # A group's name is never null here, and names keep their order.
    tree = F.coalesce(F.concat(F.lit("="), F.col("group")), F.lit(""))
    leaves = store_once(rows.select(tree.alias("tree"), "id", "digest", "found"))
    placed = store_once(place_rows(leaves, F.col("tree"), F.col("id"), F.col("digest"), F.col("found")))
    trees = placed.groupBy("tree").agg(F.min("place").alias("start"), F.count(F.lit(1)).alias("size"))
    # Ids travel as text, as pandas has no integers beside nulls.
    leaves = store_once(placed.join(trees, "tree").select("tree", "size", (F.col("place") - F.col("start")).alias("at"), "digest",
                                                          F.col("id").cast("string").alias("id"), "found"))
    layers = _layers(leaves)
    tops = store_once(place_rows(layers[-1].select("tree", "digest"), F.col("tree")))
    n = F.lit(tops.count())
    upper = _layers(tops.select(F.lit("").alias("tree"), n.alias("size"), F.col("place").alias("at"), "digest"))
    root = upper[-1].first()
    start = spark.createDataFrame([("", 0, [], [], None)] if root else [], f"tree string, at long, {PATH}, subroot string")
    paths = (_descend(upper, start).select(F.col("at").alias("place"), "before", "after").join(tops, "place")
             .select("tree", F.lit(0).cast("long").alias("at"), "before", "after", F.col("digest").alias("subroot")))
    outer = _descend(layers[1:], paths)
    proved = _meet(leaves, outer, _prove, "id string, digest string, subroot string, proof string, folded_root string")
    return proved.select(F.col("id").cast(rows.schema["id"].dataType).alias("id"), "digest", "subroot",
                         F.lit(root["digest"] if root else None).cast("string").alias("root"), "proof", "folded_root")


def document_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The manifest of the documents, checked against a copy in which every fifth document,
    by a hash of its id, has lost its capitals."""
    docs = read_table(spark, sf_dir, "documents")
    stored = [F.col(c) for c in LEAF_COLUMNS]
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    proved = prove_rows(
        docs.select(F.col("source").alias("group"), F.col("doc_id").alias("id"), row_digest(*stored).alias("digest"),
                    F.when(changed, row_digest(*stored[:-1], lowered)).alias("found"))
        .withColumn("found", F.coalesce("found", "digest")))
    return proved.select(F.col("id").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root",
                         F.col("proof").alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))
