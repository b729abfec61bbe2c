"""Mixture-controlled packing of documents into training sequences.

Every source is a queue of tokens.  Windows of one sequence length are filled by
deficit round-robin: a source's allowance grows by its target share with each
window, whole tokens are taken, and the unspent fraction is carried on.  The
number of tokens taken before any window has a closed form, so each document
finds its pieces from its own place in the queue and no task packs in sequence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fourfold.llm.token_files import encode_documents, id_checksum, part_starts, write_token_files
from fourfold.llm.tokens import tokenizer_path
from fourfold.session import work_dir
from fourfold.sources.tables import read_table

SEQUENCE = 4096
MAX_QUEUES = 1000


@dataclass
class Schedule:
    """How many tokens each queue has given before each window.

    ``window`` has the first window of each phase and the end.  In a phase, queues
    up to and including q together give ``rise[q]`` tokens a window on top of their
    ``base``; rounding these running sums carries each queue's fraction on and
    fills every window exactly.  A phase ends when a queue runs out, and the others
    share its part.
    """

    totals: np.ndarray
    window: np.ndarray
    base: np.ndarray
    rise: np.ndarray

    @classmethod
    def plan(cls, totals: list[int], weights: list[float] | None = None, length: int = SEQUENCE) -> Schedule:
        """Schedule for queues of ``totals`` tokens.  A queue's target is its weight's
        share of a window, but at least one token, so every queue is served."""
        size = np.array(totals, np.int64)
        weight = np.array(weights if weights else totals, np.float64)
        given, at = np.zeros(len(size), np.int64), 0
        window, base, rise = [0], [], []
        while (left := given < size).any():
            own = np.where(left, np.maximum(weight, 1e-12), 0)
            share = np.where(left, 1 + own / own.sum() * (length - left.sum()), 0)
            steps = max(int(((size - given)[left] / share[left]).min()), 1)
            total = np.cumsum(share)
            total[np.flatnonzero(left)[-1]:] = length
            base.append(given)
            rise.append(total)
            at += steps
            window.append(at)
            given = np.minimum(size, given + np.diff(np.floor(total * steps).astype(np.int64), prepend=0))
        return cls(size, np.array(window), np.array(base).reshape(-1, len(size)), np.array(rise).reshape(-1, len(size)))

    def before(self, windows: np.ndarray) -> np.ndarray:
        """Tokens of every queue given before each window: one row per window."""
        phase = np.clip(np.searchsorted(self.window, windows, "right") - 1, 0, len(self.base) - 1)
        run = np.floor(self.rise[phase] * (windows - self.window[phase])[:, None]).astype(np.int64)
        given = np.minimum(self.base[phase] + np.diff(run, axis=1, prepend=0), self.totals)
        given[windows >= self.window[-1]] = self.totals
        return given

    def first_window(self, queue: int, token: int) -> int:
        """The window that takes a queue's token."""
        low, high = 0, int(self.window[-1])
        phase = int(np.clip(np.searchsorted(self.base[:, queue], token, "right") - 1, 0, len(self.base) - 1))
        rate = self.rise[phase, queue] - (self.rise[phase, queue - 1] if queue else 0)
        if rate > 0:
            guess = int(self.window[phase] + (token - self.base[phase, queue]) / rate)
            near = np.clip(np.arange(guess - 2, guess + 4), 0, high)
            given = self.before(near)[:, queue]
            if given[0] <= token < given[-1]:
                return int(near[np.searchsorted(given, token, "right") - 1])
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if self.before(np.array([middle]))[0, queue] <= token else (low, middle)
        return low

    def pieces(self, queue: int, start: int, n: int, length: int = SEQUENCE) -> np.ndarray:
        """Rows ``(start in the document, length, sequence, offset)`` of a document
        that holds tokens ``start`` to ``start + n`` of its queue."""
        a, b = self.first_window(queue, start), self.first_window(queue, start + n - 1)
        given = self.before(np.arange(a, b + 2))
        own = given[:, queue]
        place = given[:-1].sum(axis=1) + (given[1:, :queue] - given[:-1, :queue]).sum(axis=1)
        low = np.maximum(own[:-1], start)
        size = np.minimum(own[1:], start + n) - low
        place = place + low - own[:-1]
        whole = int(self.totals.sum()) // length * length
        out: list[list[int]] = []
        for at, p, k in zip((low - start).tolist(), place.tolist(), size.tolist()):
            while k > 0:
                sequence, offset, room = self._seat(p, whole, length)
                take = min(k, room)
                if out and out[-1][2] == sequence and out[-1][3] + out[-1][1] == offset:
                    out[-1][1] += take
                else:
                    out.append([at, take, sequence, offset])
                at, p, k = at + take, p + take, k - take
        return np.array(out, np.int64)

    def _seat(self, place: int, whole: int, length: int) -> tuple[int, int, int]:
        """Sequence, offset and room left at a place of the packed stream.  What
        remains after the last full sequence is cut into powers of two, which
        need no padding."""
        if place < whole:
            return place // length, place % length, length - place % length
        rest, offset, sequence = int(self.totals.sum()) - whole, place - whole, whole // length
        while rest:
            power = 1 << (rest.bit_length() - 1)
            if offset < power:
                return sequence, offset, power - offset
            rest, offset, sequence = rest - power, offset - power, sequence + 1
        raise ValueError("place past the end of the stream")


def seat_documents(schedule: Schedule, queues: np.ndarray, starts: np.ndarray,
                   lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of many documents, and the number of the document each belongs to.

    Documents that follow one another in their queue are seated together and then
    parted at their borders.
    """
    found, owners = [np.empty((0, 4), np.int64)], [np.empty(0, np.int64)]
    order = np.lexsort((starts, queues))
    q, at, n = queues[order], starts[order], lengths[order]
    breaks = np.flatnonzero((q[1:] != q[:-1]) | (at[1:] != at[:-1] + n[:-1])) + 1
    for run in np.split(np.arange(len(order)), breaks) if len(order) else []:
        borders = at[run] - at[run[0]]
        joint = schedule.pieces(int(q[run[0]]), int(at[run[0]]), int(n[run].sum()))
        cut = np.union1d(joint[:, 0], borders)
        piece = np.searchsorted(joint[:, 0], cut, "right") - 1
        doc = np.searchsorted(borders, cut, "right") - 1
        size = np.diff(cut, append=int(n[run].sum()))
        found.append(np.column_stack((cut - borders[doc], size, joint[piece, 2], joint[piece, 3] + cut - joint[piece, 0])))
        owners.append(order[run[doc]])
    return np.concatenate(found), np.concatenate(owners)


def pack(docs: DataFrame, tokenizer: str, path: str, weights: dict[str, float] | None = None) -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset, source``.

    ``weights`` are target token proportions by source, by default the sources'
    shares of all tokens, so that every window has the mixture of the corpus.  A
    source that runs out leaves its part to the others.  The MAX_QUEUES largest
    sources have queues of their own.  All others share one, in which they take turns
    by their proportions.  Encoded ids are written to ``path`` once.  A null text counts as empty and holds the end id
    alone; documents without a source form a source; repeated rows are packed
    separately; other columns are ignored.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    rows = docs.select(F.coalesce(F.col("source").cast("string"), F.lit("")).alias("queue"),
                       F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    write_token_files(encode_documents(rows, tokenizer), path)
    files = spark.read.parquet(path)
    top = (files.groupBy("queue").agg(F.sum("n_tokens").alias("n"))
           .orderBy(F.desc("n"), "queue").limit(MAX_QUEUES).collect())
    if not top:
        return spark.createDataFrame([], PIECES)
    named = {r["queue"]: i for i, r in enumerate(top)}
    totals = [r["n"] for r in top]
    shared = len(totals)
    share = None if weights is None else [weights.get(r["queue"], 0.0) for r in top]
    placed = files.join(part_starts(files), ["queue", "part"]).withColumn("start", F.col("base") + F.col("part_start"))
    if shared == MAX_QUEUES:
        own = F.broadcast(spark.createDataFrame([(q,) for q in named], "queue string"))
        small = placed.join(own, "queue", "left_anti")
        turns, total, weight = _take_turns(small, weights, path + "-shared")
        if total:
            placed = (placed.join(own, "queue", "left_semi").select("queue", "doc_id", "start", "ids")
                      .union(small.join(turns, ["queue", "start"]).select("queue", "doc_id", "turn", "ids")))
            totals.append(total)
            if share is not None:
                share.append(weight)
    schedule = Schedule.plan(totals, share)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            values, cuts = lists.values.to_numpy(), lists.offsets.to_numpy()
            queues = np.array([named.get(q, shared) for q in batch.column(0).to_pylist()], np.int64)
            piece, owner = seat_documents(schedule, queues, batch.column(2).to_numpy(), np.diff(cuts))
            first = cuts[owner] + piece[:, 0]
            sums = [id_checksum(values[a:b]) for a, b in zip(first.tolist(), (first + piece[:, 1]).tolist())]
            rows = pa.array(owner)
            yield pa.RecordBatch.from_arrays(
                [batch.column(1).take(rows), pa.array(piece[:, 0]), pa.array(piece[:, 1]), pa.array(sums, pa.int64()),
                 pa.array(np.diff(cuts)[owner].astype(np.int64)), pa.array(piece[:, 2]), pa.array(piece[:, 3]),
                 batch.column(0).take(rows)],
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "source"])

    return placed.select("queue", "doc_id", "start", "ids").mapInArrow(place, PIECES)


PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, source string")


def _take_turns(small: DataFrame, weights: dict[str, float] | None, path: str) -> tuple[DataFrame, int, float]:
    """Places ``(queue, start, turn)`` of the documents of ``small`` in one shared queue,
    with all its tokens and the sum of its sources' weights.

    A document's turn comes when its source, served in proportion to its weight or
    else to its size, has given all tokens before it.  So every stretch of the shared
    queue holds its sources' proportions, to within a document of each.
    """
    spark = small.sparkSession
    rates = small.groupBy("queue").agg(F.sum("n_tokens").cast("double").alias("rate"))
    if weights is not None:
        given = spark.createDataFrame([(q, float(w)) for q, w in weights.items()], "queue string, weight double")
        rates = rates.join(given, "queue", "left").select("queue", F.coalesce("weight", F.lit(0.0)).alias("rate"))
    order = ["due", "queue", "start"]
    due = F.when(F.col("rate") > 0, F.col("start") / F.col("rate")).otherwise(float("inf"))
    (small.select("queue", "start", "n_tokens").join(rates, "queue").select("queue", "start", "n_tokens", due.alias("due"))
     .repartitionByRange(*order).withColumn("range", F.spark_partition_id()).write.parquet(path))
    held = spark.read.parquet(path)
    ranges = held.groupBy("range").agg(F.sum("n_tokens").alias("n"))
    # One row for each range, that is, for each task.
    first = ranges.select("range", F.coalesce(F.sum("n").over(
        Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("first"))
    inside = F.sum("n_tokens").over(Window.partitionBy("range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
    turns = (held.withColumn("inside", F.coalesce(inside, F.lit(0))).join(F.broadcast(first), "range")
             .select("queue", "start", (F.col("first") + F.col("inside")).alias("turn")))
    return turns, ranges.agg(F.sum("n")).first()[0] or 0, rates.agg(F.sum("rate")).first()[0] or 0.0


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Pack the whole documents table with the corpus's own source mixture."""
    return pack(read_table(spark, tables_dir, "documents"), tokenizer or tokenizer_path("word_bpe_49k.json"),
                work_dir(spark, "packing") + "/ids")
