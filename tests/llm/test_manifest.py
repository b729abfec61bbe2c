"""The manifest's roots and proofs against a plain tree built in one place."""

from __future__ import annotations

import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from fourfold.llm import manifest


def digest(text):
    return sha256(text.encode()).hexdigest()


def climb(level, paths):
    """The top of a tree; adds to each node's path the (place in the run, run) of its way up."""
    owners = [[i] for i in range(len(level))]
    while len(level) > 1:
        runs = [range(i, min(i + 16, len(level))) for i in range(0, len(level), 16)]
        for run in runs:
            for j, node in enumerate(run):
                for leaf in owners[node]:
                    paths[leaf].append((j, [level[k] for k in run]))
        owners = [[leaf for node in run for leaf in owners[node]] for run in runs]
        level = [digest("".join(level[k] for k in run)) for run in runs]
    return level[0]


def expected_rows(rows):
    groups = {}
    for group, key, leaf, found in rows:
        groups.setdefault(group, []).append((key is not None, key or 0, leaf, found))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    paths = {g: [[] for _ in groups[g]] for g in names}
    subroots = [climb([leaf for _, _, leaf, _ in sorted(groups[g])], paths[g]) for g in names]
    upper = [[] for _ in names]
    root = climb(subroots, upper)
    for g, subroot, above in zip(names, subroots, upper):
        for (known, key, leaf, found), path in zip(sorted(groups[g]), paths[g]):
            siblings, folded = "", found
            for j, run in path + above:
                siblings += "".join(run[:j] + run[j + 1:])
                folded = digest("".join(run[:j] + [folded] + run[j + 1:]))
            yield key if known else None, leaf, subroot, root, digest(siblings), folded


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 16, "b": 17}, {None: 3, "": 1, "a": 300, "é": 2, "z": 40},
                                   {"hot": 4500, "b": 4096} | {f"s{i}": 1 + i % 3 for i in range(20)}])
def test_proofs_equal_those_of_a_plain_tree(spark, sizes):
    rows = [(g, i * 7 - 9, digest(f"{g}{i}"), digest(f"{g}{i}" + "x" * (i % 5 == 0))) for g, n in sizes.items() for i in range(n)]
    got = manifest.prove_rows(spark.createDataFrame(rows, "group string, id long, digest string, found string").repartition(5))
    assert sorted(map(tuple, got.collect())) == sorted(expected_rows(rows))


def test_missing_and_repeated_ids(spark):
    big = 2**60 + 1
    rows = [("a", k, digest(str(i)), digest(str(i))) for i, k in enumerate([None, None, big, big, 5])]
    rows.append(rows[-1])
    got = manifest.prove_rows(spark.createDataFrame(rows, "group string, id long, digest string, found string")).collect()
    key = lambda r: (r[0] or 0, r[1])
    assert sorted(map(tuple, got), key=key) == sorted(expected_rows(rows), key=key)
    assert all(r["folded_root"] == r["root"] for r in got)


def test_no_rows_have_no_manifest(spark):
    assert manifest.prove_rows(spark.createDataFrame([], "group string, id long, digest string, found string")).count() == 0


def test_row_digest_tells_nulls_and_borders_apart(spark):
    rows = [(1, None, "é"), (1, "-", "é"), (1, "", "é"), (1, "a1:", "b"), (1, "a", "1:b")]
    table = spark.createDataFrame(rows, "a int, b string, c string")
    got = [r[0] for r in table.select(manifest.row_digest(*map(F.col, "abc"))).collect()]
    assert got[0] == digest("1:1-2:é") and got[1] == digest("1:11:-2:é") and len(set(got)) == 5


def test_documents_that_changed_are_not_verified(spark, scratch):
    docs = [(i, t, "en", "web", 1) for i, t in enumerate(["Capital", "small", None, ""] * 10)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").selectExpr(
        "*", "1 AS digest", "2 AS tree").write.parquet(f"{scratch}/documents.parquet")
    got = {r["doc_id"]: r["verified"] for r in manifest.document_manifest(spark, scratch).collect()}
    assert got == {i: not (zlib.crc32(str(i).encode()) % 5 == 0 and t == "Capital") for i, t, *_ in docs}
