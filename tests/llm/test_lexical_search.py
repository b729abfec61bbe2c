"""Ranked search against a score computed for every document and query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from fourfold.llm import lexical_search as ls

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def best(docs, queries, k=20):
    own = [(i, Counter(WORD.findall((t or "").translate(CAPITALS)))) for i, t in docs]
    n_docs = sum(bool(c) for _, c in own)
    n_words = sum(sum(c.values()) for _, c in own)
    holding = Counter(w for _, c in own for w in c)
    for item, text in queries:
        scores = []
        for i, counts in own:
            m = 75 + 25 * sum(counts.values()) * n_docs // max(n_words, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[w] + 1)))
                        * (1_000_000_000 * counts[w] // (1000 * counts[w] + 12 * m))
                        for w in WORD.findall((text or "").translate(CAPITALS)) if counts[w])
            if score > 0:
                scores.append((-score, i is None, i or 0))
        for rank, (score, missing, i) in enumerate(sorted(scores)[:k], 1):
            yield item, rank, None if missing else i, -score


def made_corpus(seed, n):
    """Few common and many rare made-up words, so that scores tie and lists differ in length."""
    rnd = random.Random(seed)
    pool = ["the", "The", "of", "É", "é", "naïve", "x1"] * 6 + [f"w{i}" for i in range(60)]
    docs = [(i, rnd.choice([" ", ", ", "\n"]).join(rnd.choices(pool, k=rnd.randint(0, 30)))) for i in range(n)]
    docs += [(n + i, docs[i][1]) for i in range(0, n, 7)]
    return docs, [(i, " ".join(rnd.choices(pool, k=rnd.randint(1, 12)))) for i in range(12)]


@pytest.mark.parametrize("seed", [1, 2])
def test_search_equals_scores_of_all_documents(spark, seed):
    docs, queries = made_corpus(seed, 300)
    docs += [(None, docs[0][1]), (5, docs[0][1]), (7000, None), (7001, "..."), (7002, "the " * 5000)]
    queries += [(3, queries[3][1]), (90, None), (91, ""), (92, "unheard"), (None, "w1 w2")]
    got = ls.ranked_search(spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, n int").repartition(5),
                           spark.createDataFrame(queries, "item_id long, text string"))
    key = lambda r: tuple((v is None, v or 0) for v in r)
    assert sorted(map(tuple, got.collect()), key=key) == sorted(best(docs, queries), key=key)


@pytest.mark.parametrize("segment_rows,first_read", [(1, 1), (50, 1), (50, 7), (10_000, 2)])
def test_scores_do_not_depend_on_segments_and_reads(monkeypatch, segment_rows, first_read):
    monkeypatch.setattr(ls, "SEGMENT_ROWS", segment_rows)
    monkeypatch.setattr(ls, "FIRST_READ", first_read)
    docs, queries = made_corpus(3, 400)
    own = [Counter(ls.words(t)) for _, t in queries]
    numbers = {w: i for i, w in enumerate(set().union(*own), 1)}
    batches = pa.table({"doc_id": [d[0] for d in docs], "text": [d[1] for d in docs]}).to_batches(max_chunksize=40)
    counted = list(ls._count(iter(batches), numbers))
    n_docs = sum(n > 0 for b in counted for n in b["n"].to_pylist())
    n_words = sum(n for b in counted for n in b["n"].to_pylist())
    holding = Counter(w for b in counted for ws in b["words"].to_pylist() for w in ws)
    weighted = [{numbers[w]: t * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[numbers[w]] + 1))) for w, t in q.items()}
                for q in own]
    rows = [r for b in ls._search(iter(counted), weighted, 5, n_docs, n_words) for r in b.to_pylist()]
    assert [(r["query"], r["doc_id"], r["score"]) for r in rows] == [(q, d, s) for q, _, d, s in best(docs, queries, 5)]


def test_nothing_to_search(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ls.ranked_search(docs.limit(0), queries).count() == 0
    assert ls.ranked_search(docs, queries.limit(0)).count() == 0
