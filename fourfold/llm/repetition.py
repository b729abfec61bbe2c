"""Quality rules on repetition inside a document.

A document is rejected when too many of its word characters stand in repeated
word n-grams or repeated lines.  Every n-gram length is measured with one
rolling hash over the whole text, vectorised in numpy; documents are scored
where they are read, so nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fourfold.sources.tables import read_table

# Largest share of word characters allowed inside repeated n-grams of each length.
MAX_NGRAM_SHARE = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
MAX_LINE_SHARE = 0.20
SYMBOLS = b"#*$%&|<>"
WINDOW = 8
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_SYMBOL_TABLE = np.isin(np.arange(256), np.frombuffer(SYMBOLS, np.uint8))


def _codes(n: int) -> np.ndarray:
    """A well-mixed 64-bit code for each word number below ``n``."""
    x = (np.arange(1, n + 1, dtype=np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _repeats(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur twice or more, and which of them equal an earlier one."""
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    same = ordered[1:] == ordered[:-1]
    later, any_ = np.zeros(len(values), bool), np.zeros(len(values), bool)
    later[order[1:]] = same
    any_[order[1:]] = same
    any_[order[:-1]] |= same
    return any_, later


def _covered(starts: np.ndarray, width: int, n: int) -> np.ndarray:
    """Words that lie in one of the windows of ``width`` words whose flag is set."""
    edge = np.zeros(n + 1, np.int32)
    edge[:len(starts)] += starts
    edge[width:width + len(starts)] -= starts
    return np.cumsum(edge[:n]) > 0


def measure(text: str | None) -> dict[str, float]:
    """Counts and repetition shares of one text (null: no words)."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    n = len(words)
    raw = np.frombuffer(data, np.uint8)
    lines = [line for line in data.split(b"\n") if line.strip(b" \t\n\r\x0b\x0c")]
    out = {"n_words": n, "n_symbols": int(_SYMBOL_TABLE[raw].sum()),
           "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": 0}
    out |= {f"dup_{w}gram_share": 0.0 for w in MAX_NGRAM_SHARE} | {"dup_line_share": 0.0}
    if not n:
        return out | {"word_chars": 0}
    lengths = np.fromiter(map(len, words), np.int64, n)
    if len(text) != len(data):
        space = np.zeros(256, bool)
        space[[9, 10, 11, 12, 13, 32]] = True
        gap = space[raw]
        first = np.flatnonzero(~gap & np.concatenate(([True], gap[:-1])))
        follow = np.concatenate(([0], np.cumsum((raw & 0xC0) == 0x80)))
        lengths = lengths - (follow[first + lengths] - follow[first])
    total = int(lengths.sum())
    out["word_chars"] = total
    if out["n_dup_lines"]:
        seen: set[bytes] = set()
        again = 0
        for line in lines:
            if line in seen:
                again += sum(len(w.decode("utf-8", "surrogatepass")) for w in line.split())
            seen.add(line)
        out["dup_line_share"] = again / total
    number: dict[bytes, int] = {}
    ids = np.fromiter([number.setdefault(w, len(number)) for w in words], np.int64, n)
    code = _codes(len(number))[ids]
    rolling, width = code, 1
    for want in sorted(MAX_NGRAM_SHARE):
        if want > n:
            break
        while width < want:
            rolling = rolling[:-1] * _BASE + code[width:]
            width += 1
        if len(number) == n:
            continue
        any_, later = _repeats(rolling)
        if later.any():
            out[f"dup_{want}gram_share"] = float(lengths[_covered(later, want, n)].sum() / total)
        if want == WINDOW and any_.any():
            out["n_repeat_words"] = int(_covered(any_, want, n).sum())
    return out


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SHARES = tuple(f"dup_{w}gram_share" for w in MAX_NGRAM_SHARE) + ("dup_line_share",)


def _measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [measure(t) for t in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0)]
            + [pa.array([f[c] for f in found], pa.int64()) for c in COUNTS]
            + [pa.array([f[c] for f in found], pa.float64()) for c in SHARES],
            names=["doc_id", *COUNTS, *SHARES])


def repetition_rules(docs: DataFrame) -> DataFrame:
    """One row per document: counts, repetition shares and the verdict.

    ``base_failed`` marks documents of under 20 words or with over 30 % of their
    words in repeated 8-word windows.  ``kept`` is false for those and for
    documents over a limit of MAX_NGRAM_SHARE or MAX_LINE_SHARE.  A share counts
    characters from the second occurrence on.  Null and empty texts have no words
    and fail; repeated rows give repeated results; other columns are ignored.
    """
    schema = ", ".join(["doc_id long", *(f"{c} long" for c in COUNTS), *(f"{c} double" for c in SHARES)])
    found = docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(_measure_batches, schema)
    over = " or ".join([f"dup_{w}gram_share > {limit}" for w, limit in MAX_NGRAM_SHARE.items()]
                       + [f"dup_line_share > {MAX_LINE_SHARE}"])
    return (found
            .selectExpr("*", "n_words < 20 or 100 * n_repeat_words > 30 * n_words as base_failed")
            .selectExpr("doc_id", *COUNTS, "base_failed", f"not base_failed and not ({over}) as kept", *SHARES))


def document_repetition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition rules over the whole documents table."""
    return repetition_rules(read_table(spark, tables_dir, "documents"))
