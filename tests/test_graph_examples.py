"""Trust-graph operators on small hand-built graphs, against brute force."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from fourfold.operators import graph

EXAMPLE = [(1, 2), (1, 2), (1, 3), (2, 3), (2, 4), (3, 1), (3, 4), (4, 4), (4, 5), (6, 1)]


def edges_df(spark, pairs):
    return spark.createDataFrame(pairs, "src long, dst long")


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_example_degrees_and_cuts(spark):
    e = edges_df(spark, EXAMPLE + [(None, 7), (8, None)])
    assert graph.vertex_count(e).first()[0] == 6
    assert rows(graph.in_degrees(e), "id", "in_degree") == [(1, 2), (2, 2), (3, 2), (4, 3), (5, 1)]
    assert [r["id"] for r in graph.top_k(graph.in_degrees(e), "in_degree", 3).collect()] == [4, 3, 2]
    trusted = graph.top_trusted_fraction(e, 0.75)
    assert sorted(r["id"] for r in trusted.collect()) == [1, 2, 3, 4, 5]
    active = graph.trusted_out_degrees(e, trusted)
    assert rows(active, "id", "out_degree") == [(1, 3), (2, 2), (3, 2), (4, 2)]
    assert sorted(r["id"] for r in graph.hot_list(e, 0.75, 0.5).collect()) == [1, 4]
    assert graph.hot_list(e).count() == 0


def test_example_recommendations(spark):
    e = edges_df(spark, EXAMPLE)
    recs = {r["id"]: list(r["recommended"]) for r in graph.recommend_trust(e).collect()}
    assert recs == {1: [4], 2: [1, 5], 3: [2, 5], 6: [2, 3]}


def brute_candidates(pairs):
    es = {(a, b) for a, b in pairs if a is not None and b is not None}
    out = defaultdict(set)
    for a, b in es:
        for b2, c in es:
            if b == b2 and c != a and (a, c) not in es:
                out[(a, c)].add(b)
    return out


@pytest.mark.parametrize("seed,hot", [(1, None), (2, 3), (3, 1)])
def test_candidates_match_brute_force(spark, seed, hot):
    rnd = random.Random(seed)
    pairs = [(rnd.randint(1, 25), rnd.randint(1, 25)) for _ in range(120)]
    pairs += [(1, 1), (None, 3)]  # a self-loop and a row with a missing end
    pairs += [(i, 99) for i in range(1, 26)] + [(99, 5), (99, 6)]  # a hub trusted by everyone
    e = edges_df(spark, pairs)
    expected = brute_candidates(pairs)
    assert rows(graph.trust_candidates(e, hot), "src", "dst") == sorted(expected)
    got = {(r["src"], r["dst"]): r["n_paths"] for r in graph.candidate_path_counts(e, hot).collect()}
    assert got == {k: len(v) for k, v in expected.items()}
    recs = {r["id"]: list(r["recommended"]) for r in graph.recommend_trust(e, 4, hot).collect()}
    by_src = defaultdict(list)
    for a, c in sorted(expected):
        by_src[a].append(c)
    assert recs == {a: cs[:4] for a, cs in by_src.items()}


def test_exact_top_selection_path_matches_sort(spark):
    rnd = random.Random(7)
    # Ids of every size, below zero too.
    scores = [((i * 7919 % 10007 - 5000) << (i % 4 * 16), rnd.choice([1, 1, 1, 2, 2, 3, 5])) for i in range(1, 400)]
    scores = list(dict(scores).items())
    df = spark.createDataFrame(scores, "id long, in_degree long")
    expected = sorted(scores, key=lambda r: (-r[1], -r[0]))
    for k in (1, 37, 150, len(scores), 500):
        got = graph.exact_top(df, "in_degree", k)
        assert rows(got, "id", "in_degree") == sorted(expected[:k])


def test_pagerank_matches_dense_solution(spark):
    rnd = random.Random(11)
    pairs = [(rnd.randint(1, 40), rnd.randint(1, 40)) for _ in range(150)] + [(41, 41), (42, 1)]
    e = edges_df(spark, pairs)
    ranks = {r["id"]: r["rank"] for r in graph.pagerank(e, tol=1e-9).collect()}
    ids = sorted({x for p in pairs for x in p})
    idx = {v: i for i, v in enumerate(ids)}
    n, d = len(ids), 0.85
    es = {(a, b) for a, b in pairs if a != b}
    out = defaultdict(int)
    for a, _ in es:
        out[a] += 1
    m = np.zeros((n, n))
    for a, b in es:
        m[idx[b], idx[a]] = 1.0 / out[a]
    dangling = np.array([1.0 if out[v] == 0 else 0.0 for v in ids])
    # rank = (1-d)/N + d * (M rank + (dangling . rank) / N): solve the linear system.
    a_mat = np.eye(n) - d * (m + np.outer(np.ones(n), dangling) / n)
    solution = np.linalg.solve(a_mat, np.full(n, (1 - d) / n))
    assert abs(sum(ranks.values()) - 1.0) < 1e-6
    for v in ids:
        assert ranks[v] == pytest.approx(solution[idx[v]], rel=1e-4)


def test_weak_components_match_union_find(spark):
    rnd = random.Random(5)
    pairs = [(rnd.randint(1, 60), rnd.randint(1, 60)) for _ in range(45)]
    pairs += [(100 + i, 101 + i) for i in range(20)]  # a long chain
    e = edges_df(spark, pairs)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for v in {x for p in pairs for x in p}:
        members[find(v)].append(v)
    expected = {v: min(vs) for vs in members.values() for v in vs}
    got = {r["id"]: r["component"] for r in graph.weak_components(e).collect()}
    assert got == expected


@pytest.mark.parametrize("hot", [None, 2])
def test_hop_distances_k_matches_bfs(spark, hot):
    rnd = random.Random(9)
    pairs = [(rnd.randint(1, 30), rnd.randint(1, 30)) for _ in range(60)] + [(i, 40) for i in range(1, 20)] + [(40, 3)]
    e = edges_df(spark, pairs)
    adj = defaultdict(set)
    for a, b in pairs:
        if a != b:
            adj[a].add(b)
    expected = {}
    for s in {p[0] for p in pairs}:
        frontier, seen = {s}, {s}
        for h in (1, 2, 3):
            frontier = {y for x in frontier for y in adj[x]} - seen
            seen |= frontier
            for y in frontier:
                expected[(s, y)] = h
    got = {(r["src"], r["dst"]): r["hops"] for r in graph.hop_distances_k(e, 3, hot).collect()}
    assert got == expected


def test_approximate_counts_within_bounds(spark):
    rnd = random.Random(3)
    pairs = [(rnd.randint(1, 20000), rnd.randint(1, 20000)) for _ in range(30000)]
    e = edges_df(spark, pairs)
    exact = graph.vertex_count(e).first()[0]
    est = graph.approx_vertex_count(e).first()[0]
    assert abs(est - exact) <= 0.02 * exact
    degrees = sorted(r["in_degree"] for r in graph.in_degrees(e).collect())
    n = len(degrees)
    for r in graph.approx_in_degree_quantiles(e).collect():
        assert r["n_users"] == n
        lo = sum(1 for d in degrees if d < r["value"])
        hi = sum(1 for d in degrees if d <= r["value"])
        assert lo - 0.01 * n <= r["q"] * n <= hi + 0.01 * n


def test_trusted_reviewers_same_with_every_key_split(spark):
    rnd = random.Random(21)
    pairs = [(rnd.randint(1, 30), rnd.randint(1, 30)) for _ in range(150)] + [(i, 50) for i in range(1, 30)]
    e = edges_df(spark, pairs)
    plain = rows(graph.recommend_trusted_reviewers(e, 0.2, 3), "id", "rank", "recommended", "in_degree")
    split = rows(graph.recommend_trusted_reviewers(e, 0.2, 3, task_share=1), "id", "rank", "recommended", "in_degree")
    assert plain == split and plain
