"""Numbering and equal groups of ordered rows, model lift and drift, and changes of listings, against brute force."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from fourfold.operators import intent
from fourfold.operators.ranking import equal_groups, place_rows


@pytest.mark.parametrize("n", [0, 1, 7, 10, 2503])
def test_places_and_groups_of_ordered_rows(spark, n):
    rnd = random.Random(n)
    scores = [(i, rnd.choice([0.5, rnd.random()])) for i in range(n)]
    df = spark.createDataFrame(scores, "id long, score double").repartition(5)
    placed = place_rows(df, F.desc("score"), F.col("id"))
    got = placed.withColumn("g", equal_groups(F.col("place"), F.lit(n), 10)).orderBy("place").collect()
    assert [(r["id"], r["score"]) for r in got] == sorted(scores, key=lambda s: (-s[1], s[0]))
    assert [r["place"] for r in got] == list(range(n))
    sizes = [n // 10 + (g < n % 10) for g in range(10)]
    assert [r["g"] for r in got] == [g + 1 for g, size in enumerate(sizes) for _ in range(size)]


def test_lift(spark):
    # 20 of 100 users are interested; the 10 best scores hold 8 of them.
    rows = [(i, int(i < 8 or 50 <= i < 62), 1 - i / 100) for i in range(100)]
    got = {r["decile"]: r for r in intent.lift_report(spark.createDataFrame(rows, "id long, label int, score double")).collect()}
    assert len(got) == 10 and got[1]["n_interested"] == 8 and got[1]["lift"] == pytest.approx(4.0)
    assert (got[1]["max_score"], got[1]["min_score"]) == (1.0, pytest.approx(0.91)) and got[2]["lift"] == 0.0
    few = intent.lift_report(spark.createDataFrame([(1, 0, 0.5), (2, 0, 0.5)], "id long, label int, score double")).collect()
    assert sorted((r["decile"], r["n_users"], r["lift"]) for r in few) == [(1, 1, 0.0), (2, 1, 0.0)]


def test_drift(spark):
    schema = "a string, b string"
    old = spark.createDataFrame([("0", None), ("0", "1"), ("3", "1"), ("3.0", "1")], schema)
    new = spark.createDataFrame([("0", "2"), ("9", None)], schema)
    got = {r["tag"]: tuple(r)[1:] for r in intent.drift_report(old, new, ("a", "b")).collect()}
    assert got == {"a": (pytest.approx(0.5), 1), "b": (pytest.approx(0.75), 1)}
    assert {tuple(r) for r in intent.drift_report(old.limit(0), new, ("a", "b")).collect()} == {("a", None, 2), ("b", None, 1)}
    assert {tuple(r) for r in intent.drift_report(old, new.limit(0), ("a", "b")).collect()} == {("a", None, 0), ("b", None, 0)}


def page(items):
    blocks = "".join(f'<li><div class="p-price"><strong><i data-price="{sku}">{price}</i></strong></div>'
                     f'<div class="p-name p-name-type-2"><a><em>x<font>y</font>title</em></a></div></li>' for sku, price in items)
    return f'<div id="J_goodsList"><ul>{blocks}</ul></div>'
