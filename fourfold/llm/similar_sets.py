"""Groups of documents whose word-shingle sets have a high Jaccard similarity.

Every set is a list in one global order, that of its shingles' hashes, cut into
blocks by position.  Two similar sets differ in so few shingles that some block is
the same in both, so the index holds blocks, not shingles, and skips all lists that
differ in size class, block position or content.  In each index list one set leads.
A set linked to it takes over its answers and is not compared with the other sets
linked to it.  Other sets lead in further turns, as long as that settles many more;
those that stay apart from the list's largest group are then compared with all of it
and with one another.
Every link between different sets is found or implied by a chain of links.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fourfold.llm.hashing import mix, word_codes
from fourfold.operators.graph import weak_components
from fourfold.session import work_dir
from fourfold.sources.tables import read_table

SHINGLE = 5
# Similar: 100 * intersection >= 80 * union.  So sizes differ by a quarter at most,
# and at most a ninth of both sizes together are shingles of one set only.
PERCENT = 80
# Smallest set size of each class; similar sets are in the same or neighbouring classes.
CLASSES = np.unique(np.ceil(1.25 ** np.arange(3, 130))).astype(np.int64)
CLASSES[0] = 1
# A short form of each set's parity sketch, and the condition that only sets which may be similar meet.
DIGEST = ("d0", "d1", "d2", "d3")
CLOSE = (f"100 * least(a.n, b.n) >= {PERCENT} * greatest(a.n, b.n) and 9 * ("
         + " + ".join(f"bit_count(a.{d} ^ b.{d})" for d in DIGEST) + ") <= a.n + b.n")
# Up to this many documents are fetched by a broadcast of their ids (16 MB).
BROADCAST_IDS = 1_000_000


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct shingles; a shorter text is one shingle, one without words none."""
    words = word_codes(text, lower=True)
    n = max(len(words) - SHINGLE + 1, 1) if len(words) else 0
    code = np.full(n, len(words) if len(words) < SHINGLE else SHINGLE, np.uint64)
    for k in range(min(len(words), SHINGLE)):
        code = code * np.uint64(0x9E3779B97F4A7C15) + words[k:k + n]
    return np.unique(mix(code))


def set_key(shingles: np.ndarray) -> int | None:
    """One number for a whole set; null for the empty set."""
    if not len(shingles):
        return None
    return int(mix(np.array([mix(shingles).sum() + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def index_blocks(shingles: np.ndarray) -> np.ndarray:
    """Keys of the index lists that hold a set.

    A set is listed for its own class with the next and with the one before.  For
    sets of up to ``largest`` shingles, ``apart`` bounds the differing shingles;
    ``spare`` more blocks than that leave ``spare + 1`` equal blocks.  Empty blocks
    are only listed by sets that have more than ``spare`` of them.
    """
    n, out = len(shingles), []
    own = int(np.searchsorted(CLASSES, n, "right")) - 1
    content = mix(shingles ^ np.uint64(0x5851F42D4C957F2D))
    for family in (own - 1, own):
        largest = int(CLASSES[family + 2]) - 1
        apart = 2 * largest // 9
        spare = int(np.ceil(0.06 * apart + 0.6 * apart ** 0.5)) + 2
        blocks = apart + 1 + spare
        block = ((shingles >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
        starts = np.flatnonzero(np.diff(block, prepend=np.uint64(blocks)))
        base = np.uint64((family + 2) << 40)
        out.append(mix(np.add.reduceat(content, starts) + mix(block[starts] + base)))
        if blocks - len(starts) > spare:
            out.append(mix(mix(np.setdiff1d(np.arange(blocks, dtype=np.uint64), block[starts]) + base)))
    return np.concatenate(out).view(np.int64)


def parity_sketch(shingles: np.ndarray) -> bytes:
    """A bit per hash bucket: whether an odd number of shingles fall in it.  The bits
    in which two sketches differ never exceed the shingles in which the sets differ."""
    bits = 1 << max(8, int(2 * len(shingles) - 1).bit_length())
    odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def digest(sketch: bytes) -> np.ndarray:
    """A sketch folded to 256 bits, with the same bound."""
    return np.bitwise_xor.reduce(np.frombuffer(sketch, np.uint8).reshape(-1, 32), axis=0).view(np.int64)


def may_be_similar(a: bytes, b: bytes, n_a: int, n_b: int) -> bool:
    """False only for sets that are not similar."""
    if 100 * min(n_a, n_b) < PERCENT * max(n_a, n_b):
        return False
    x, y = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
    size = min(len(x), len(y))
    x, y = (np.bitwise_xor.reduce(v.reshape(-1, size), axis=0) for v in (x, y))
    return 9 * int(np.bitwise_count(x ^ y).sum()) <= n_a + n_b


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= PERCENT * (len(a) + len(b) - both)


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(t) for t in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array([set_key(s) for s in sets], pa.int64()),
             batch.column(2)], names=["doc_id", "n_shingles", "node", "row"])


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index entries; of equal sets in a task the first stands for all."""
    seen: set[int] = set()
    for batch in batches:
        for at in range(0, batch.num_rows, 512):
            nodes, found = [], []
            for text in batch.column(0).slice(at, 512).to_pylist():
                shingles = shingle_set(text)
                key = set_key(shingles)
                if key is not None and key not in seen:
                    seen.add(key)
                    found.append(index_blocks(shingles))
                    nodes.append(np.full(len(found[-1]), key))
            if nodes:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), pa.array(np.concatenate(nodes))],
                                                 names=["block", "node"])


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sketches = [parity_sketch(shingle_set(t)) for t in batch.column(2).to_pylist()]
        digests = np.array([digest(s) for s in sketches], np.int64).reshape(-1, len(DIGEST))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sketches, pa.binary()), *map(pa.array, digests.T)],
                                         names=["node", "n", "text", "sketch", *DIGEST])


def _possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b, sketch_a, sketch_b, n_a, n_b = (c.to_pylist() for c in batch.columns)
        keep = [may_be_similar(*x) for x in zip(sketch_a, sketch_b, n_a, n_b)]
        yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(keep, pa.bool_())),
                                          batch.column(1).filter(pa.array(keep, pa.bool_()))], names=["src", "dst"])


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last, shingles = None, None
    for batch in batches:
        keep = []
        for node, a, b in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), batch.column(3).to_pylist()):
            if node != last:
                last, shingles = node, shingle_set(a)
            keep.append(similar(shingles, shingle_set(b)))
        yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(keep, pa.bool_())),
                                          batch.column(1).filter(pa.array(keep, pa.bool_()))], names=["src", "dst"])


def _links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those pairs ``(src, dst)`` of sets that are similar: first by sketch, then exactly."""
    def with_both(rows: DataFrame, *columns: str) -> DataFrame:
        for end in ("dst", "src"):
            rows = rows.join(texts.select(F.col("node").alias(end), *(F.col(c).alias(f"{c}_{end}") for c in columns)), end)
        return rows
    possible = (with_both(pairs, "sketch", "n").select("src", "dst", "sketch_src", "sketch_dst", "n_src", "n_dst")
                .mapInArrow(_possible, "src long, dst long"))
    return (with_both(possible, "text").select("src", "dst", "text_src", "text_dst")
            .mapInArrow(_confirmed, "src long, dst long"))


def similar_documents(docs: DataFrame, path: str) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``.

    Documents are linked when their sets of 5-word shingles are similar, and
    ``component_id`` is the least id reachable by links.  Documents without words
    are linked with nothing.  Repeated rows give repeated results; rows without an
    id take part but name no group; other columns are ignored.  Intermediate
    tables are written under ``path``.
    """
    spark = docs.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    # A row is known by its id and text together, as rows may share an id or have none.
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("doc_id", "text").alias("row"))
    members = stored(rows.mapInArrow(_members, "doc_id long, n_shingles long, node long, row long"), "members")
    in_list = Window.partitionBy("block").orderBy("node")
    lists = stored(rows.select("text").mapInArrow(_listed, "block long, node long")
                   .select("block", "node", F.first("node").over(in_list).alias("lead"))
                   .where("node != lead"), "lists")
    nodes = lists.select("node").union(lists.select("lead")).distinct()
    chosen = stored(members.join(nodes, "node").groupBy("node").agg(
        F.min("row").alias("row"), F.max("n_shingles").alias("n")), "chosen")
    fetch = F.broadcast(chosen) if chosen.count() <= BROADCAST_IDS else chosen
    texts = stored(rows.join(fetch, "row").select("node", "n", "text").dropDuplicates(["node"])
                   .mapInArrow(_sketched, "node long, n long, text string, sketch binary, " + ", ".join(f"{d} long" for d in DIGEST)), "texts")
    seats = stored(lists.select("block", "node").union(lists.select("block", "lead")).distinct(), "seats")
    links = spark.createDataFrame([], "src long, dst long")
    groups, before = spark.createDataFrame([], "node long, component long"), 0
    for turn in count():
        placed = seats.join(groups, "node", "left").select("block", "node", F.coalesce("component", "node").alias("group"))
        largest = (placed.groupBy("block", "group").agg(F.count(F.lit(1)).alias("n"))
                   .groupBy("block").agg(F.max(F.struct("n", "group"))["group"].alias("main")))
        by_turn = Window.partitionBy("block").orderBy(F.col("group") != F.col("main"), F.xxhash64("node", F.lit(turn)), "node")
        led = stored(placed.join(largest, "block").withColumn("lead", F.first("node").over(by_turn)), f"led-{turn}")
        apart = led.where("group != main")
        open_ = apart.count()
        if not open_ or (turn and open_ > 0.7 * before):
            break
        before = open_
        pairs = apart.select(F.col("lead").alias("src"), F.col("node").alias("dst")).distinct()
        links = links.union(stored(_links(pairs, texts), f"links-{turn}"))
        groups = stored(weak_components(links).select(F.col("id").alias("node"), "component"), f"groups-{turn}")
    known = texts.select("node", "n", *DIGEST)
    inside = led.select("node", F.col("group").alias("main")).distinct().join(known, "node")
    apart = apart.join(known, "node")
    among = apart.alias("a").join(apart.alias("b"), F.expr(
        "a.block = b.block and a.node < b.node and a.group != b.group and " + CLOSE))
    across = apart.select("node", "main", "n", *DIGEST).distinct().alias("a").join(
        inside.alias("b"), F.expr("a.main = b.main and " + CLOSE))
    ends = F.col("a.node").alias("src"), F.col("b.node").alias("dst")
    left = among.select(*ends).union(across.select(*ends)).distinct()
    more = stored(_links(left, texts), "more")
    final = weak_components(links.union(more)).select(F.col("id").alias("node"), "component")
    named = stored(members.join(final, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "node").alias("group")), "named")
    least = named.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("least"))
    return named.join(least, "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, path: str) -> DataFrame:
    """``docs`` with the document of the least id from each group of similar ones.
    Of rows that share an id one stays; rows without an id all stay."""
    kept = similar_documents(docs, path).where("doc_id = component_id").select("doc_id").distinct()
    return (docs.where("doc_id is not null").join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
            .unionByName(docs.where("doc_id is null")).select(*docs.columns))


def document_similarity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of similar documents over the whole documents table."""
    return similar_documents(read_table(spark, tables_dir, "documents"), work_dir(spark, "similar-sets"))
