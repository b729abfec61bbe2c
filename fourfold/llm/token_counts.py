"""Token counts of the sections of a document.

A document is encoded once as a whole, so counts add up to what training will
see.  The character span of each token is then matched with the sections'
spans; both are sorted, so the interval join is a binary search per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fourfold.llm.tokens import shared_encoder, tokenizer_path
from fourfold.sources.tables import read_table


def line_lengths(text: Column) -> Column:
    """Lengths of the lines of ``text`` in characters, each with the line break that ends it.
    Nothing ends the last line, so the lengths add up to that of the text."""
    lines = F.split(text, "\n", -1)
    return F.transform(lines, lambda line, i: F.length(line) + (i < F.size(lines) - 1).cast("int"))


def token_shares(starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens per section, and those of them that also reach into another section.

    ``bounds`` has the start of each section and the end of the last.  A token
    belongs to the section that holds most of its characters; of equal parts, to
    the earlier one.  A token without characters belongs where it stands.
    """
    n = len(bounds) - 1
    last = np.maximum(ends - 1, starts)
    first_at = np.clip(np.searchsorted(bounds, starts, "right") - 1, 0, n - 1)
    last_at = np.clip(np.searchsorted(bounds, last, "right") - 1, 0, n - 1)
    crossing = np.flatnonzero(first_at != last_at)
    owner = first_at.copy()
    for i in crossing:
        own = range(first_at[i], last_at[i] + 1)
        held = [min(ends[i], bounds[s + 1]) - max(starts[i], bounds[s]) for s in own]
        owner[i] = own[int(np.argmax(held))]
    return np.bincount(owner, minlength=n), np.bincount(owner[crossing], minlength=n)


def section_token_counts(docs: DataFrame, tokenizer: str, lengths: Column | None = None) -> DataFrame:
    """One row per document and section with the tokens allocated to it.

    ``lengths`` gives each section's length in characters, in order; without it
    every line is a section.  ``n_tokens`` of a document's sections add up to the
    tokens of its whole text, ``n_crossing`` counts tokens that also reach into a
    neighbour.  Characters past the last section belong to it.  A null or empty
    text has one section without tokens; repeated rows give repeated results.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"),
                       (line_lengths(text) if lengths is None else lengths).cast("array<int>").alias("lengths"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer, spans=True)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                out: list[list] = [[], [], [], [], [], []]
                spans = encoder.encode(part.column(1).to_pylist())
                for doc, span, sizes in zip(part.column(0).to_pylist(), spans, part.column(2).to_pylist()):
                    bounds = np.concatenate(([0], np.cumsum(sizes or [0]))).astype(np.int64)
                    n = len(bounds) - 1
                    own, crossing = token_shares(span[:, 0], span[:, 1], bounds)
                    for column, values in zip(out, ([doc] * n, range(n), bounds[:-1], bounds[1:], own, crossing)):
                        column.extend(values)
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(out, kinds)],
                    names=["doc_id", "section", "start", "end", "n_tokens", "n_crossing"])

    return rows.mapInArrow(count, "doc_id long, section int, start long, end long, n_tokens long, n_crossing long")


def line_token_counts(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts of every line of the documents table."""
    return section_token_counts(read_table(spark, tables_dir, "documents"),
                                tokenizer or tokenizer_path("byte_bpe_50k.json"))
