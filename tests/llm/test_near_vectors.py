"""Near vectors against all pairs compared in one place."""

from __future__ import annotations

import math

import numpy as np
import pytest

from fourfold.llm import near_vectors as nv


def groups(rows):
    """Links and smallest linked id of each row, by comparing all pairs."""
    units = []
    for _, v in rows:
        ok = v and all(x is not None and math.isfinite(x) for x in v) and any(v)
        scaled = np.array(v, dtype=float) / max(map(abs, v)) if ok else None
        units.append(scaled / np.linalg.norm(scaled) if ok else None)
    links = [[j for j, b in enumerate(units) if i != j and a is not None and b is not None and len(a) == len(b) and a @ b >= 0.9]
             for i, a in enumerate(units)]
    least = [r[0] for r in rows]
    for _ in rows:
        least = [min([least[i], *(least[j] for j in near)]) for i, near in enumerate(links)]
    return [(rows[i][0], len(near), least[i]) for i, near in enumerate(links)]


def near(rng, vector, cosine):
    other = rng.normal(size=len(vector))
    other -= other @ vector * vector
    return cosine * vector + math.sqrt(1 - cosine ** 2) * other / np.linalg.norm(other)


def made_vectors(seed, copies):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(60, 64))
    centres /= np.linalg.norm(centres, axis=1)[:, None]
    vectors = list(centres) + [near(rng, c, rng.choice([0.88, 0.92, 0.97, 0.995])) for c in centres for _ in range(4)]
    vectors += [near(rng, centres[0], 0.98) for _ in range(copies)] + [3 * centres[1]] * 5
    return [(int(i) * 3, v.tolist()) for i, v in zip(rng.permutation(len(vectors)), vectors)]


@pytest.mark.parametrize("part_rows", [2000, 40])
def test_links_and_groups(spark, monkeypatch, part_rows):
    monkeypatch.setattr(nv, "PART_ROWS", part_rows)
    rows = made_vectors(5, 150)
    expected = {r[0]: r[1:] for r in groups(rows)}
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in
           nv.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)).collect()}
    assert got.keys() == expected.keys()
    assert all(got[k][0] <= expected[k][0] for k in got)
    assert sum(g[0] for g in got.values()) >= 0.97 * sum(e[0] for e in expected.values())
    assert sum(got[k][1] == expected[k][1] for k in got) >= 0.97 * len(got)


def test_recall_at_the_threshold():
    rng = np.random.default_rng(1)
    a = rng.normal(size=(3000, 64))
    a /= np.linalg.norm(a, axis=1)[:, None]
    model = nv.learn_rotation(a)
    for cosine, least in ((0.9, 0.95), (0.95, 0.99)):
        b = np.stack([near(rng, v, cosine) for v in a])
        left, right = nv.entries(a, *model), nv.entries(b, *model)
        assert (left[:, :, None] == right[:, None, :]).any(axis=(1, 2)).mean() >= least


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (2, [1.0, 0.0]), (3, None), (4, []), (5, [0.0, 0.0]), (6, [nan, 1.0]), (7, [inf, 1.0]),
            (8, [None, 1.0]), (9, [1.0, 0.0, 0.0]), (10, [0.0, 1.0]), (11, [1e-300, 0.0]), (12, [1e300, 1e299])]
    table = spark.createDataFrame([(k, v, 0) for k, v in rows], "vec_id long, embedding array<double>, node int")
    assert sorted(map(tuple, nv.near_vectors(table).collect())) == sorted(groups(rows))
    nobody = spark.createDataFrame([(None, [1.0, 0.0]), (3, [1.0, 0.0])], "vec_id long, embedding array<double>")
    assert {tuple(r) for r in nv.near_vectors(nobody).collect()} == {(None, 0, None), (3, 0, 3)}
    assert nv.near_vectors(table.limit(0)).count() == 0
