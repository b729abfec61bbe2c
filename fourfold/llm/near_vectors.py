"""Groups of embeddings that point almost the same way.

Iterative quantisation learns a rotation after which the signs of a vector's components
are a balanced binary code.  The code is cut into pieces with a table each, and a vector is
entered under its own piece and under those that differ in its least certain bits.
Vectors that meet in a table are compared by the cosine of the original vectors.

The rotation is fitted on at most ``FIT_ROWS`` vectors; all vectors are entered and
compared.  Whether two vectors meet depends on their angle alone: with the defaults 98 of
100 pairs with a cosine of 0.9 do, and nearly all closer ones.  More tables or entries find
more.  ``TABLE_BITS`` should grow with the number of vectors, by about one bit each time it
doubles, to keep the tables' buckets short.

Equal vectors are entered once.  A crowded bucket is cut into parts that are compared two
by two, so no task holds more than two parts, and what leaves a task are counts and one link
for each vector, not pairs.

Defined results: a vector that is null or zero, or holds null or non-finite components,
links with nothing, and neither do vectors of different lengths.  Rows that share an id
are compared like any others.  A row without an id links with nothing and has no group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fourfold.operators.graph import store_once, weak_components
from fourfold.sources.tables import read_table

MIN_COSINE = 0.9
FIT_ROWS = 20_000
TURNS = 30
TABLES = 4
TABLE_BITS = 12
ENTRIES = 4
PART_ROWS = 2_000
# Vectors compared with a part at once.
PAIR_ROWS = 250


def learn_rotation(sample: np.ndarray, turns: int = TURNS) -> tuple[np.ndarray, np.ndarray]:
    """``(centre, rotation)``: the rotation moves centred vectors close to the corners of a
    cube.  Each turn takes the nearest corners and the best rotation towards them."""
    centre = sample.mean(axis=0)
    moved = sample - centre
    axes = np.linalg.svd(moved.T @ moved)[0]
    start = np.linalg.qr(np.random.default_rng(0).normal(size=axes.shape))[0]
    rotation = axes @ start
    for _ in range(turns):
        left, _, right = np.linalg.svd(moved.T @ np.where(moved @ rotation > 0, 1.0, -1.0))
        rotation = left @ right
    return centre, rotation


def entries(vectors: np.ndarray, centre: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """The buckets of each vector in all tables, numbered through.  The first of a table
    belongs to the code itself, the others to the changes that cost the least certainty."""
    turned = (vectors - centre) @ rotation
    bits = min(TABLE_BITS, turned.shape[1])
    unsure = min(bits, ENTRIES)
    changes = (np.arange(2 ** unsure)[:, None] >> np.arange(unsure)) & 1
    out = []
    for table in range(TABLES):
        piece = turned[:, np.arange(table * bits, (table + 1) * bits) % turned.shape[1]]
        own = (piece > 0) @ (1 << np.arange(bits))
        least = np.argsort(np.abs(piece), axis=1, kind="stable")[:, :unsure]
        cost = np.take_along_axis(piece ** 2, least, axis=1) @ changes.T
        cheapest = np.argsort(cost, axis=1, kind="stable")[:, :ENTRIES]
        flips = ((1 << least) @ changes.T)[np.arange(len(piece))[:, None], cheapest]
        out.append((table << TABLE_BITS) + (own[:, None] ^ flips))
    return np.concatenate(out, axis=1).astype(np.int32)


def _units(column: pa.Array) -> np.ndarray:
    """Vectors of one length, scaled to length 1; not finite where they have no direction."""
    rows = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)
    with np.errstate(invalid="ignore", divide="ignore", over="ignore"):
        rows /= np.abs(rows).max(axis=1, keepdims=True)
        return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    lengths = batch["embedding"].value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        yield int(length), batch.filter(pa.array(lengths == length))


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds a digest that vectors of the same direction share, null where there is none."""
    for batch in batches:
        for length, rows in _by_length(batch):
            units = _units(rows["embedding"]) if length else np.full((len(rows), 1), np.nan)
            digests = [blake2b(u.tobytes(), digest_size=16).digest() if known else None
                       for u, known in zip(units, np.isfinite(units).all(axis=1))]
            yield pa.RecordBatch.from_arrays([rows["vec_id"], rows["embedding"], pa.array(digests, pa.binary())],
                                             ["vec_id", "embedding", "digest"])


def _enter(batches: Iterator[pa.RecordBatch], models: dict[int, tuple]) -> Iterator[pa.RecordBatch]:
    """Adds the vectors' buckets."""
    for batch in batches:
        for length, rows in _by_length(batch):
            buckets = entries(_units(rows["embedding"]), *models[length])
            yield pa.RecordBatch.from_arrays([rows["node"], rows["n"], rows["embedding"], pa.array(list(buckets), pa.list_(pa.int32()))],
                                             ["node", "n", "embedding", "buckets"])


def _met_before(left: np.ndarray, right: np.ndarray, bucket: int) -> np.ndarray:
    """Whether pairs share a bucket with a lower number, where they have been counted."""
    met = np.zeros(len(left), dtype=bool)
    for a in range(left.shape[1]):
        first = a - a % ENTRIES
        for b in range(first, min(first + ENTRIES, right.shape[1])):
            met |= (left[:, a] == right[:, b]) & (left[:, a] < bucket)
    return met


def _compare(rows: pa.Table, min_cosine: float) -> pa.Table:
    """Links between two parts of a bucket, or within one: ``(node, links, other)`` with the
    number of vectors linked here and the smallest node of those joined by the links."""
    bucket, first, second = (rows[c][0].as_py() for c in ("bucket", "first", "second"))
    part, nodes, n = (rows[c].to_numpy() for c in ("part", "node", "n"))
    buckets = rows["buckets"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    lengths = rows["embedding"].combine_chunks().value_lengths().to_numpy()
    links, pairs = np.zeros(len(rows), dtype=np.int64), [np.empty((2, 0), dtype=np.int64)]
    for length in np.unique(lengths):
        own = np.flatnonzero(lengths == length)
        units = _units(rows["embedding"].combine_chunks().take(pa.array(own)))
        a, b = np.flatnonzero(part[own] == first), np.flatnonzero(part[own] == second)
        for at in range(0, len(a), PAIR_ROWS):
            i, j = np.nonzero(units[a[at:at + PAIR_ROWS]] @ units[b].T >= min_cosine)
            i, j = own[a[i + at]], own[b[j]]
            new = i < j if first == second else np.full(len(i), True)
            i, j = i[new], j[new]
            new = ~_met_before(buckets[i], buckets[j], bucket)
            i, j = i[new], j[new]
            links += (np.bincount(i, n[j], len(rows)) + np.bincount(j, n[i], len(rows))).astype(np.int64)
            pairs.append(np.stack([i, j]))
    i, j = np.concatenate(pairs, axis=1)
    least, before = nodes.copy(), None
    while before is None or (least != before).any():
        before = least.copy()
        np.minimum.at(least, i, before[j])
        np.minimum.at(least, j, before[i])
    linked = links > 0
    return pa.table({"node": nodes[linked], "links": links[linked], "other": least[linked]})


def near_vectors(embeddings: DataFrame, min_cosine: float = MIN_COSINE, fit_rows: int = FIT_ROWS) -> DataFrame:
    """``(vec_id, n_links, component_id)`` for each row of ``embeddings (vec_id, embedding)``.

    ``n_links`` counts the other rows whose vector has a cosine of ``min_cosine`` or more,
    and ``component_id`` is the smallest id that such links lead to, the own one included.
    """
    vector = embeddings.schema["embedding"].dataType.simpleString()
    rows = store_once(embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
                      .mapInArrow(_mark, f"vec_id long, embedding {vector}, digest binary"))
    known = rows.where(F.col("digest").isNotNull() & F.col("vec_id").isNotNull())
    classes = store_once(known.groupBy("digest").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("n"),
                                                     F.first("embedding").alias("embedding"))
                         .withColumn("node", F.monotonically_increasing_id()))
    models = {}
    for length in [r[0] for r in classes.select(F.size("embedding")).distinct().collect()]:
        sample = (classes.where(F.size("embedding") == length).select("embedding").orderBy(F.xxhash64("digest"))
                  .limit(fit_rows).toArrow())
        models[length] = learn_rotation(_units(sample["embedding"].combine_chunks()))
    entered = store_once(classes.select("node", "n", "embedding").mapInArrow(
        partial(_enter, models=models), f"node long, n long, embedding {vector}, buckets array<int>"))

    # One row for each bucket with company: at most TABLES * 2 ** TABLE_BITS.
    sizes = entered.select(F.explode("buckets").alias("bucket")).groupBy("bucket").agg(F.count(F.lit(1)).alias("rows"))
    parts = F.broadcast(sizes.where(F.col("rows") > 1)
                        .select("bucket", F.ceil(F.col("rows") / PART_ROWS).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("node", "bucket"), F.col("parts")).cast("int")
    met = (entered.select("*", F.explode("buckets").alias("bucket")).join(parts, "bucket").withColumn("part", part)
           .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
           .select("bucket", F.least("part", "with").alias("first"), F.greatest("part", "with").alias("second"), "part",
                   "node", "n", "embedding", "buckets"))
    links = store_once(met.groupBy("bucket", "first", "second").applyInArrow(
        lambda rows: _compare(rows, min_cosine), "node long, links long, other long"))

    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    groups = store_once(weak_components(links.select(F.col("node").alias("src"), F.col("other").alias("dst")))
                        .select(F.col("id").alias("node"), "component").join(classes.select("node", "id"), "node"))
    least = groups.groupBy("component").agg(F.min("id").alias("least"))
    found = (classes.select("digest", "node", "id", (F.col("n") - 1).alias("copies"))
             .join(counts, "node", "left").join(groups.join(least, "component").select("node", "least"), "node", "left"))
    own = F.when(F.col("vec_id").isNotNull(), F.col("digest"))
    return (rows.select("vec_id", own.alias("digest"))
            .join(found, "digest", "left")
            .select("vec_id", F.coalesce(F.col("copies") + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
                    F.coalesce("least", "id", "vec_id").alias("component_id")))


def document_vector_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each embedding with its links and group; one of each group is kept."""
    return (near_vectors(read_table(spark, sf_dir, "embeddings"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
