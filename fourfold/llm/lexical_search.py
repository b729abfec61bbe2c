"""The best documents for each of a set of queries, by the words they share.

Documents are searched in segments.  A segment's index holds, for each query word, its
documents by falling impact.  A query reads the lists of its words from the top, some
entries of each at a time, and never looks a document up.  What it has read of a document
is the least that the document can score; the last impact read in each list it has not
been seen in tells how much more it can score at most.  Reading ends when the best
documents are certain, ties included, and their scores are complete.  The worst score
among the best so far is carried from segment to segment, so later segments end sooner.

Words are runs of ASCII letters and digits and of all other characters beyond ASCII;
only A to Z are lower-cased.  Scores are whole numbers, so they do not depend on the order of
reading.

Defined results: a text that is null or has no words is no document and no query.  Equal
scores go by ascending id, rows without an id last; rows that share an id are documents of
their own, and so are queries.  Queries are held by every task, so their texts may have
``MAX_QUERY_BYTES`` together; more of them are refused, not cut.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fourfold.operators.graph import store_once
from fourfold.sources.tables import read_table

BEST = 20
SEGMENT_ROWS = 20_000
# Entries read of each list in the first turn; every turn reads four times as many as the one before.
FIRST_READ = 64
MAX_QUERY_BYTES = 50_000_000
NO_ID = np.iinfo(np.int64).max
# Every byte as it is in a word; a blank where it ends one.
IN_WORDS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words(text: str) -> list[bytes]:
    return text.encode().translate(IN_WORDS).split()


def _count(batches: Iterator[pa.RecordBatch], numbers: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Documents with their number of words, and the query words among them with their counts."""
    for batch in batches:
        lengths, found, times = [], [], []
        for text in batch["text"].to_pylist():
            own = words(text or "")
            counts = Counter(filter(None, map(numbers.get, own)))
            lengths.append(len(own))
            found.append(list(counts))
            times.append(list(counts.values()))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(lengths, pa.int64()), pa.array(found, pa.list_(pa.int32())),
                                          pa.array(times, pa.list_(pa.int64()))], ["doc_id", "n", "words", "times"])


class Segment:
    """Impact-sorted lists of one run of documents."""

    def __init__(self, rows: pa.Table, n_docs: int, n_words: int):
        lists = rows["words"].combine_chunks()
        owner = np.repeat(np.arange(len(rows)), lists.value_lengths().to_numpy())
        times = rows["times"].combine_chunks().flatten().to_numpy()
        length = 75 + 25 * rows["n"].to_numpy() * n_docs // n_words
        impact = 1_000_000_000 * times // (1000 * times + 12 * length[owner])
        word = lists.flatten().to_numpy()
        order = np.lexsort((-impact, word))
        self.ids = rows["doc_id"].fill_null(NO_ID).to_numpy()
        self.owner, self.impact = owner[order], impact[order]
        self.names, self.starts = np.unique(word[order], return_index=True)
        self.ends = np.append(self.starts[1:], len(order))

    def best(self, query: dict[int, int], k: int, worst: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of the ``k`` best that reach ``worst``, by sequential reads."""
        at = np.searchsorted(self.names, list(query))
        lists = [(self.starts[i], self.ends[i], weight) for i, (name, weight) in zip(at, query.items())
                 if i < len(self.names) and self.names[i] == name and weight]
        low = np.zeros(len(self.ids), dtype=np.int64)
        unseen = np.ones((len(lists), len(self.ids)), dtype=bool)
        rest = np.array([self.impact[start] * weight for start, _, weight in lists], dtype=np.int64)
        read, more = 0, FIRST_READ
        while rest.any():
            for row, (start, end, weight) in enumerate(lists):
                here = slice(min(start + read, end), min(start + read + more, end))
                low[self.owner[here]] += self.impact[here] * weight
                unseen[row, self.owner[here]] = False
                rest[row] = self.impact[here.stop] * weight if here.stop < end else 0
            read, more = read + more, more * 4
            if len(low) > k:
                worst = max(worst, int(np.partition(low, -k)[-k]))
            # A document never met can score the sum of what is left in all lists.
            if rest.sum() >= worst:
                continue
            possible = np.flatnonzero(low + rest.sum() >= worst)
            high = low[possible] + rest @ unseen[:, possible]
            if (high == low[possible])[high >= worst].all():
                break
        found = np.flatnonzero(low >= max(worst, 1))
        found = found[np.lexsort((self.ids[found], -low[found]))[:k]]
        return self.ids[found], low[found]


def _search(batches: Iterator[pa.RecordBatch], queries: list[dict[int, int]], k: int, n_docs: int,
            n_words: int) -> Iterator[pa.RecordBatch]:
    """Each query's best documents among those of a task."""
    best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in queries]
    waiting: list[pa.RecordBatch] = []

    def search() -> None:
        segment = Segment(pa.Table.from_batches(waiting), n_docs, n_words)
        waiting.clear()
        for i, query in enumerate(queries):
            ids, scores = best[i]
            new_ids, new_scores = segment.best(query, k, int(scores[-1]) if len(scores) == k else 0)
            ids, scores = np.append(ids, new_ids), np.append(scores, new_scores)
            order = np.lexsort((ids, -scores))[:k]
            best[i] = ids[order], scores[order]

    for batch in batches:
        waiting.append(batch)
        if sum(map(len, waiting)) >= SEGMENT_ROWS:
            search()
    if waiting:
        search()
    for i, (ids, scores) in enumerate(best):
        if len(ids):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), i)), pa.array(ids, mask=ids == NO_ID), pa.array(scores)],
                                             ["query", "doc_id", "score"])


def ranked_search(docs: DataFrame, queries: DataFrame, k: int = BEST) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` best of ``docs (doc_id, text)`` for each of
    ``queries (item_id, text)``, fewer where fewer share a word with it that counts."""
    spark = docs.sparkSession
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > MAX_QUERY_BYTES:
        raise ValueError(f"queries have {size} bytes; search for at most {MAX_QUERY_BYTES} at a time")
    items = [(row["item_id"], Counter(words(row["text"] or ""))) for row in queries.select("item_id", "text").collect()]
    numbers = {word: i for i, word in enumerate(sorted(set().union(*(own for _, own in items))), 1)}

    counted = store_once(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        partial(_count, numbers=numbers), "doc_id long, n long, words array<int>, times array<long>"))
    totals = counted.agg(F.count(F.when(F.col("n") > 0, True)).alias("docs"), F.sum("n").alias("words")).first()
    n_docs = totals["docs"]
    holding = {row["word"]: row["count"] for row in counted.select(F.explode("words").alias("word")).groupBy("word").count().collect()}
    weight = {word: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for word, n in holding.items()}
    weighted = [{numbers[word]: times * weight.get(numbers[word], 0) for word, times in own.items()} for _, own in items]

    found = counted.where(F.size("words") > 0).mapInArrow(
        partial(_search, queries=weighted, k=k, n_docs=n_docs, n_words=totals["words"] or 1), "query long, doc_id long, score long")
    # The first ranking is spread over tasks, as each task sends k documents for every query.
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    spread = found.withColumn("part", F.pmod(F.xxhash64("doc_id", "score"), F.lit(16)))
    for keys in (["query", "part"], ["query"]):
        spread = spread.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= k)
    names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(items)], f"query long, item_id {queries.schema['item_id'].dataType.simpleString()}")
    return spread.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 documents closest to each benchmark item."""
    return ranked_search(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
