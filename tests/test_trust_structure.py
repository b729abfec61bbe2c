"""Clustering, distances to chosen users, hidden edges and split joins, against brute force."""

from __future__ import annotations

import random
from collections import defaultdict, deque
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from fourfold.operators import clustering, graph, holdout, reach


def edges_df(spark, pairs):
    return spark.createDataFrame(pairs, "src long, dst long")


def some_edges(seed, users=40, n=220):
    rnd = random.Random(seed)
    pairs = [(rnd.randint(-users // 2, users // 2), rnd.randint(-users // 2, users // 2)) for _ in range(n)]
    hub = 10**12
    pairs += [(u, hub) for u in range(-15, 16)] + [(hub, u) for u in range(-10, 5)]
    return pairs + pairs[:20] + [(None, 1), (2, None), (777, 777)]


@pytest.mark.parametrize("seed", [1, 2])
def test_clustering(spark, seed):
    pairs = some_edges(seed)
    near = defaultdict(set)
    users = set()
    for a, b in pairs:
        if a is None or b is None:
            continue
        users |= {a, b}
        if a != b:
            near[a].add(b)
            near[b].add(a)
    expected = {}
    for u in users:
        n = len(near[u])
        closed = sum(y in near[x] for x, y in combinations(near[u], 2))
        expected[u] = (n, closed, pytest.approx(2 * closed / (n * (n - 1)) if n > 1 else 0.0))
    got = {r["id"]: tuple(r)[1:] for r in clustering.trust_clustering(edges_df(spark, pairs)).collect()}
    assert got == expected
    turned = clustering.trust_clustering(edges_df(spark, [(b, a) for a, b in pairs]))
    assert {r["id"]: tuple(r)[1:] for r in turned.collect()} == got


def test_clustering_of_nobody_and_of_a_lone_self_loop(spark):
    assert clustering.trust_clustering(edges_df(spark, [])).count() == 0
    assert [tuple(r) for r in clustering.trust_clustering(edges_df(spark, [(5, 5)])).collect()] == [(5, 0, 0, 0.0)]


def test_hops_to_targets(spark, scratch):
    # A chain longer than any usual number of rounds hangs on random edges.
    pairs = some_edges(3, n=60) + [(1000 + i, 1001 + i) for i in range(12)] + [(1012, 3)]
    into = defaultdict(set)
    for a, b in pairs:
        if a is not None and b is not None:
            into[b].add(a)
    targets = [10**12, 3, 1005, 424242]
    expected = {}
    for t in targets:
        far, queue = {t: 0}, deque([t])
        while queue:
            b = queue.popleft()
            for a in into[b] - far.keys():
                far[a] = far[b] + 1
                queue.append(a)
        expected |= {(a, t): h for a, h in far.items() if a != t}
    got = reach.hops_to_targets(edges_df(spark, pairs), targets, f"{scratch}/steps").collect()
    assert len(got) == len(expected) and {(r["id"], r["target"]): r["hops"] for r in got} == expected


def test_hops_without_edges_or_targets(spark, scratch):
    assert reach.hops_to_targets(edges_df(spark, []), [1], f"{scratch}/a").count() == 0
    assert reach.hops_to_targets(edges_df(spark, [(1, 2)]), [], f"{scratch}/b").count() == 0


def test_hidden_edges_of_a_small_graph(spark):
    # 1 -> 4 and 2 -> 3 are hidden (their ids add up to 5); 1 -> 2 -> 4 leads to the first.
    rows = holdout.recommendation_holdout(edges_df(spark, [(1, 4), (1, 2), (2, 4), (2, 3), (2, 4), (1, 1)]), 10).collect()
    assert {r["ranking"] for r in rows} == {"smallest_id", "most_paths", "most_trusted"}
    assert {tuple(r)[1:] for r in rows} == {(2, 2, 1, 1, 1.0, 0.5)}


def test_hidden_edges_of_an_empty_graph(spark):
    rows = holdout.recommendation_holdout(edges_df(spark, [])).collect()
    assert len(rows) == 3 and {tuple(r)[1:] for r in rows} == {(0, 0, 0, 0, 0.0, 0.0)}


def test_pairs_are_counted_in_tasks_of_bounded_size(spark, monkeypatch):
    """30 users who trust one user, who trusts 30 others: 900 walks, in lists of 7 at most."""
    monkeypatch.setattr(graph, "PAIRS_PER_TASK", 10)
    monkeypatch.setattr(graph, "LIST_LENGTH", 7)
    e = spark.createDataFrame([(i, 100) for i in range(30)] + [(100, 200 + i) for i in range(30)], "src long, dst long")
    assert {len(r["ends"]) for r in graph.trust_lists(e).where("src = 100").collect()} == {7, 2}
    pairs = graph.two_hop_pairs(e)
    assert pairs.rdd.getNumPartitions() >= 90
    assert {(r["src"], r["dst"]) for r in pairs.collect()} == {(i, 200 + j) for i in range(30) for j in range(30)}


def test_components_settle_in_few_rounds(spark):
    """A star, a long chain and a user who only trusts itself."""
    star, chain = [(i, 900) for i in range(300)], [(i, i + 1) for i in range(1000, 1600)]
    e = spark.createDataFrame([*star, *chain, (5000, 5000)], "src long, dst long")
    got = {r["id"]: r["component"] for r in graph.weak_components(e, max_iter=30).collect()}
    assert got == {**{i: 0 for i in [*range(300), 900]}, **{i: 1000 for i in range(1000, 1601)}, 5000: 5000}


def test_recommendations_from_the_beginnings_of_lists(spark, monkeypatch):
    # User 1 knows most of whom 2 trusts, so the beginning of that list decides nothing; user 400 knows 2 alone.
    pairs = [(1, i) for i in range(2, 300)] + [(2, i) for i in range(3, 330)] + [(400, 2), (3, 500), (3, 1), (5, 5)]
    lengths, extend = [], graph.extend_pairs

    def recorded(first, lists, *args, **kwargs):
        lengths.append(lists.agg(F.max(F.size("ends"))).first()[0])
        return extend(first, lists, *args, **kwargs)

    monkeypatch.setattr(graph, "extend_pairs", recorded)
    got = {r["id"]: r["recommended"] for r in graph.recommend_trust(spark.createDataFrame(pairs, "src long, dst long"), 10).collect()}
    assert got == {1: list(range(300, 310)), 2: [1, 500], 3: [2, *range(4, 13)], 400: list(range(3, 13))}
    # All walks move with short lists; whole lists go to users who are still open.
    assert lengths[0] <= 10 + graph.SPARE
