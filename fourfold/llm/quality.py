"""A quality classifier: naive Bayes features in a linear support vector machine.

Texts become sets of n-gram indicators: five-grams of character classes, words,
word pairs and immediate repetitions.  Each indicator is scaled by the log-count
ratio of the classes, counted over all labelled training rows or a large sample of
each class.  A linear model with hinge loss is then fitted by dual coordinate
descent on a bounded sample, and its margins are turned into probabilities that
follow the classes' shares of all labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fourfold.llm.hashing import word_codes
from fourfold.sources.tables import read_table

CLASS_GRAM = 5
CLASS_FEATURES = 8 ** CLASS_GRAM
WORD_FEATURES = 1 << 16
N_FEATURES = CLASS_FEATURES + WORD_FEATURES + 8
# The linear model is fitted on at most this many labelled rows of each class.
SAMPLE_PER_CLASS = 3000
# About this many labelled rows of each class, or all, give the log-count ratios.  Their ids are broadcast (about 16 MB).
COUNTED_PER_CLASS = 200_000
THRESHOLD = 0.3


def _byte_kinds() -> np.ndarray:
    """Character class of every byte."""
    kind = np.full(256, 6, np.int64)
    kind[[9, 10, 11, 12, 13]] = 1
    kind[32] = 0
    kind[np.frombuffer(b"0123456789", np.uint8)] = 2
    kind[np.arange(65, 91)] = 3
    kind[np.arange(97, 123)] = 4
    kind[128:] = 4
    kind[np.frombuffer(b".,;:!?'\"()-", np.uint8)] = 5
    kind[np.frombuffer(b"|<>{}[]=_\\/", np.uint8)] = 7
    return kind


_KIND = _byte_kinds()


def features(text: str | None) -> np.ndarray:
    """Sorted numbers of the n-grams in a text; null and empty texts have none."""
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    present = np.zeros(N_FEATURES, bool)
    kind = _KIND[raw]
    if len(raw) >= CLASS_GRAM:
        n = len(raw) - CLASS_GRAM + 1
        gram = kind[:n].copy()
        for k in range(1, CLASS_GRAM):
            gram <<= 3
            gram |= kind[k:n + k]
        present[gram] = True
    words = word_codes(text)
    if len(words):
        pairs = words[1:] * np.uint64(31) + words[:-1]
        for grams in (words, pairs):
            present[CLASS_FEATURES + ((grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.int64)] = True
        again = words[1:] == words[:-1]
        for k in range(8):
            if not again.any():
                break
            present[CLASS_FEATURES + WORD_FEATURES + k] = True
            again = again[1:] & again[:-1]
    return np.flatnonzero(present).astype(np.int32)


@dataclass
class QualityModel:
    """Weights of the indicators, and the slope and offset that map margins to probabilities."""

    ratio: np.ndarray
    weight: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def margin(self, found: np.ndarray) -> float:
        ratio = self.ratio[found]
        return float(self.weight[found] @ ratio / max(np.sqrt(ratio @ ratio), 1e-9)) + float(self.weight[-1])

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(features(text)) + self.offset, -500, 500))))


def fit_hinge(rows: list[np.ndarray], labels: np.ndarray, ratio: np.ndarray, cost: float = 1.0,
              rounds: int = 12, seed: int = 7) -> np.ndarray:
    """Weights of a linear hinge-loss model by dual coordinate descent.  Rows are
    scaled to unit length; the last weight is the constant's."""
    weight, sign = np.zeros(len(ratio) + 1), np.where(labels > 0, 1.0, -1.0)
    values = [ratio[r] / max(np.sqrt(ratio[r] @ ratio[r]), 1e-9) for r in rows]
    share = {s: cost * len(rows) / (2 * max((sign == s).sum(), 1)) for s in (1.0, -1.0)}
    dual, order = np.zeros(len(rows)), np.random.default_rng(seed)
    for _ in range(rounds):
        for i in order.permutation(len(rows)):
            r, x, y = rows[i], values[i], sign[i]
            slack = y * (weight[r] @ x + weight[-1]) - 1
            new = min(max(dual[i] - slack / 2, 0.0), share[y])
            if new != dual[i]:
                step = (new - dual[i]) * y
                weight[r] += step * x
                weight[-1] += step
                dual[i] = new
    return weight


def calibrate(margins: np.ndarray, labels: np.ndarray, importance: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through the margins, by Newton's method."""
    slope, offset = 1.0, 0.0
    target = np.where(labels > 0, 0.99, 0.01)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(slope * margins + offset, -30, 30)))
        error, spread = importance * (p - target), importance * p * (1 - p)
        g = np.array([error @ margins + 1e-3 * slope, error.sum()])
        h = np.array([[spread @ margins ** 2 + 1e-3, spread @ margins], [spread @ margins, spread.sum() + 1e-6]])
        change = np.linalg.solve(h, g)
        slope, offset = slope - float(np.clip(change[0], -5, 5)), offset - float(np.clip(change[1], -5, 5))
    return slope, offset


def log_count_ratio(positive: np.ndarray, negative: np.ndarray) -> np.ndarray:
    """Log ratio of an indicator's smoothed share in each class."""
    p, q = positive + 1.0, negative + 1.0
    return np.log(p / p.sum()) - np.log(q / q.sum())


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of each class that have each indicator, summed in the task."""
    seen, rows = np.zeros((2, N_FEATURES), np.int64), np.zeros(2, np.int64)
    for batch in batches:
        for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            seen[label, features(text)] += 1
            rows[label] += 1
    held = np.flatnonzero(seen.any(axis=0))
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.append(held, -1), pa.int32()), pa.array(np.append(seen[0, held], rows[0])),
         pa.array(np.append(seen[1, held], rows[1]))], names=["feature", "low", "high"])


def _encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [batch.column(1), pa.array([features(t).tobytes() for t in batch.column(0).to_pylist()], pa.binary()), batch.column(2)],
            names=["label", "found", "place"])


def train_quality(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS,
                  counted_per_class: int = COUNTED_PER_CLASS) -> QualityModel:
    """Fit the classifier on ``labels`` (``doc_id, quality``).

    Log-count ratios cover about ``counted_per_class`` labelled rows of each class,
    chosen by a hash of their ids, or all if there are fewer; so no text is shuffled
    to meet its label.  The linear model sees the
    ``per_class`` rows of each class whose ids have the lowest hashes.  Labels
    without an id or value are ignored; without any, every score is 0.5.  Rows of
    ``docs`` that share an id share its label; only ``doc_id`` and ``text`` are read.
    """
    marked = (labels.where("doc_id is not null and quality is not null")
              .select(F.col("doc_id").alias("_id"), (F.col("quality") > 0).cast("int").alias("label")).dropDuplicates(["_id"]))
    rows_of = {r["label"]: r["count"] for r in marked.groupBy("label").count().collect()}
    bounds = [F.lit(int(min(1.0, counted_per_class / max(rows_of.get(c, 0), 1)) * 1_000_000)) for c in (0, 1)]
    counted = marked.where(F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < F.when(F.col("label") == 0, bounds[0]).otherwise(bounds[1]))
    docs = docs.select("doc_id", "text")
    held = docs.join(F.broadcast(counted), docs["doc_id"] == counted["_id"]).select("text", "label")
    counts = np.zeros((2, N_FEATURES + 1))
    for row in (held.mapInArrow(_counts, "feature int, low long, high long")
                .groupBy("feature").agg(F.sum("low").alias("low"), F.sum("high").alias("high")).toArrow().to_batches()):
        counts[0, row.column(0).to_numpy()] = row.column(1).to_numpy()
        counts[1, row.column(0).to_numpy()] = row.column(2).to_numpy()
    ratio = log_count_ratio(counts[1, :-1], counts[0, :-1])
    if not counts[:, -1].all():
        return QualityModel(ratio, np.zeros(N_FEATURES + 1), offset=0.0)
    chosen = marked.where("label = 0").orderBy(F.xxhash64("_id"), "_id").limit(per_class).union(
        marked.where("label = 1").orderBy(F.xxhash64("_id"), "_id").limit(per_class))
    # One order for any layout of the table.
    sample = (docs.join(F.broadcast(chosen), docs["doc_id"] == chosen["_id"]).select("text", "label", F.xxhash64("_id"))
              .mapInArrow(_encoded, "label int, found binary, place long").toArrow()
              .sort_by([("place", "ascending"), ("found", "ascending")]))
    truth = sample.column("label").to_numpy()
    rows = [np.frombuffer(x, np.int32) for x in sample.column("found").to_pylist()]
    fold = np.arange(len(rows)) % 4
    importance = np.array([rows_of[0], rows_of[1]])[truth] / np.bincount(truth, minlength=2)[truth]
    first = QualityModel(ratio, fit_hinge([r for r, f in zip(rows, fold) if f], truth[fold > 0], ratio))
    unseen = fold == 0
    margins = np.array([first.margin(r) for r, u in zip(rows, unseen) if u])
    slope, offset = calibrate(margins, truth[unseen], importance[unseen] / importance.mean())
    return QualityModel(ratio, fit_hinge(rows, truth, ratio), slope, offset)


def score_quality(docs: DataFrame, model: QualityModel, name: str = "score") -> DataFrame:
    """``docs`` with the probability of good quality in a new column ``name``.  Only the text is
    used; null and empty texts get the score of a text without n-grams."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([sent.value.score(t) for t in batch.column("text").to_pylist()], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*batch.schema.names, name])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(score, f"{fields}, `{name}` double")


HELD_OUT = "crc32(cast(doc_id as string)) % 5 = 0"


def training_labels(labels: DataFrame) -> DataFrame:
    """Labels outside the held-out fifth."""
    return labels.where(f"not ({HELD_OUT})")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of the whole documents table; a fifth of the ids is held out of training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train_quality(docs, training_labels(read_table(spark, tables_dir, "labels")))
    return score_quality(docs, model).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.expr(f"coalesce({HELD_OUT}, false)").alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
