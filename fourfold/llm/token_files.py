"""Token ids in Parquet files that can be read in part.

Each row holds one document: its id, its position and the list of its token ids.
Ids are dictionary-encoded, counts and positions delta-encoded; row groups are of
a set size and pages carry an index, so readers fetch the ids of a few documents,
or the counts of all, without the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fourfold.llm.tokens import shared_encoder, tokenizer_path
from fourfold.session import work_dir
from fourfold.sources.tables import read_table

ROW_GROUP_BYTES = 32 * 1024 * 1024
PAGE_BYTES = 256 * 1024
END_ID = 2


def encode_documents(docs: DataFrame, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """``(queue, doc_id, part, part_start, n_tokens, ids)`` of rows ``(queue, doc_id, text)``.

    ``part`` numbers the task and ``part_start`` counts the tokens of the same
    queue before the document in that task; with the totals of the parts they
    give every document's place without moving any ids.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, seen = shared_encoder(tokenizer), TaskContext.get().partitionId(), {}
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                ids = [np.append(x, np.uint32(end_id)) for x in encoder.encode(rows.column(2).to_pylist())]
                starts = []
                for queue, own in zip(rows.column(0).to_pylist(), ids):
                    starts.append(seen.get(queue, 0))
                    seen[queue] = starts[-1] + len(own)
                lengths = np.array([len(x) for x in ids], np.int32)
                offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), rows.column(1), pa.array([part] * rows.num_rows, pa.int32()),
                     pa.array(starts, pa.int64()), pa.array(lengths),
                     pa.ListArray.from_arrays(offsets, np.concatenate(ids).view(np.int32))],
                    names=["queue", "doc_id", "part", "part_start", "n_tokens", "ids"])

    return docs.mapInArrow(
        encode, "queue string, doc_id long, part int, part_start long, n_tokens int, ids array<int>")


def write_token_files(encoded: DataFrame, path: str) -> None:
    """Write encoded documents; fails if ``path`` exists."""
    (encoded.write
     .option("parquet.writer.version", "v2")
     .option("parquet.enable.dictionary", "true")
     .option("parquet.block.size", ROW_GROUP_BYTES)
     .option("parquet.page.size", PAGE_BYTES)
     .option("compression", "zstd")
     .parquet(path))


def part_starts(files: DataFrame) -> DataFrame:
    """``(queue, part, base)``: tokens of the queue in all earlier parts.  Only counts are read."""
    before = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return (files.groupBy("queue", "part").agg(F.sum("n_tokens").alias("_n"))
            .select("queue", "part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("base")))


def id_checksum(ids: np.ndarray) -> int:
    """crc32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))


def read_checksums(files: DataFrame) -> DataFrame:
    """``(queue, doc_id, part, part_start, n_tokens, ids_crc32)`` of stored documents."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(5)
            values, cuts = lists.values.to_numpy(), lists.offsets.to_numpy()
            sums = [id_checksum(values[a:b]) for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sums, pa.int64())],
                names=["queue", "doc_id", "part", "part_start", "n_tokens", "ids_crc32"])

    return files.select("queue", "doc_id", "part", "part_start", "n_tokens", "ids").mapInArrow(
        check, "queue string, doc_id long, part int, part_start long, n_tokens int, ids_crc32 long")


def documents_as_token_files(docs: DataFrame, tokenizer: str, path: str) -> DataFrame:
    """Write the documents in ascending id order to ``path`` and return the files' rows.

    A null text counts as empty and holds the end id alone; documents without an
    id come first; repeated rows are each written.  Other columns are ignored.
    """
    ordered = (docs.select(F.lit("all").alias("queue"), F.col("doc_id").cast("long").alias("doc_id"),
                           F.coalesce(F.col("text"), F.lit("")).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    write_token_files(encode_documents(ordered, tokenizer), path)
    return docs.sparkSession.read.parquet(path)


def document_token_files(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the whole documents table as token files; place and checksum of each document as read back."""
    files = documents_as_token_files(read_table(spark, tables_dir, "documents"),
                                     tokenizer or tokenizer_path("byte_bpe_50k.json"),
                                     work_dir(spark, "token-files") + "/ids")
    return (read_checksums(files).join(part_starts(files), ["queue", "part"])
            .select("doc_id", (F.col("base") + F.col("part_start")).alias("start"),
                    F.col("n_tokens").cast("long").alias("n_tokens"), "ids_crc32"))
