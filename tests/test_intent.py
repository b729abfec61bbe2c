"""Intent model: feature hashing against MurmurHash3, split laws, metrics,
model quality, tuning laws and save/load."""

from __future__ import annotations

import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from table_folders import data_dir
from fourfold.operators import intent
from fourfold.sources.tables import TAG_COLUMNS


def murmur3_x86_32(data: bytes, seed: int = 42) -> int:
    c1, c2, mask = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF
    h = seed & mask
    n = len(data) // 4 * 4
    for i in range(0, n, 4):
        k = int.from_bytes(data[i:i + 4], "little")
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        k = (k * c2) & mask
        h ^= k
        h = ((h << 13) | (h >> 19)) & mask
        h = (h * 5 + 0xE6546B64) & mask
    k = 0
    tail = data[n:]
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        k = (k * c2) & mask
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & mask
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & mask
    h ^= h >> 16
    return h - (1 << 32) if h >= (1 << 31) else h


def labelled(spark, scale="sf0.01"):
    return intent.labelled_users(spark.read.parquet(f"{data_dir(scale)}/user_tag_visits.parquet"))


def test_hash_features_match_murmur3(spark):
    df = intent.prepare_label(intent.drop_inactive_users(
        spark.read.parquet(f"{data_dir('odd')}/user_tag_visits.parquet")))
    expected = {}
    for src in df.collect():
        slots = {}
        for c in TAG_COLUMNS:
            if src[c] is not None:
                idx = murmur3_x86_32(f"{c}={src[c]}".encode()) % 262144
                slots[idx] = slots.get(idx, 0.0) + 1.0
        entry = (tuple(sorted(slots)), tuple(slots[i] for i in sorted(slots)))
        assert sum(entry[1]) == sum(src[c] is not None for c in TAG_COLUMNS)
        expected.setdefault(src["id"], []).append(entry)
    got = {}
    for r in intent.hash_features(df).collect():
        got.setdefault(r["id"], []).append((tuple(r["indices"]), tuple(r["values"])))
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in expected.items()}


def test_split_laws(spark):
    ids = spark.range(20000).select(F.col("id"), F.lit(1).alias("label"))
    a = intent.with_split(ids, seed=42)
    b = intent.with_split(ids.repartition(7), seed=42)
    share = a.where("part = 'test'").count() / 20000
    assert abs(share - 0.2) <= 0.01
    assert a.join(b, "id").where(a.part != b.part).count() == 0
    assert intent.with_split(ids, seed=7).join(a, "id").where("true").count() == 20000


def test_metrics_worked_example(spark):
    # 3 true positives, 1 false negative, 2 false positives, 4 true negatives.
    pairs = [(1, 1)] * 3 + [(1, 0)] + [(0, 1)] * 2 + [(0, 0)] * 4
    df = spark.createDataFrame(pairs, "label int, prediction int")
    got = {r["label"]: r for r in intent.classification_metrics(df).collect()}
    assert got[1]["accuracy"] == pytest.approx(0.7) and got[0]["accuracy"] == pytest.approx(0.7)
    assert (got[1]["precision"], got[1]["recall"]) == pytest.approx((0.6, 0.75))
    assert got[1]["f1"] == pytest.approx(0.666667, abs=1e-6)
    assert (got[0]["precision"], got[0]["recall"], got[0]["f1"]) == pytest.approx((0.8, 0.666667, 0.727273), abs=1e-6)
    none = intent.classification_metrics(spark.createDataFrame([(0, 0)], "label int, prediction int"))
    assert {r["label"]: r["precision"] for r in none.collect()} == {1: 0.0, 0: 1.0}


def test_holdout_beats_majority_and_is_consistent(spark):
    split = intent.with_split(labelled(spark))
    model = intent.train_classifier(split.where("part = 'train'"))
    test = split.where("part = 'test'")
    pred = intent.predict(model, test, keep=("id", "label", *TAG_COLUMNS)).toPandas()
    accuracy = (pred["label"] == pred["prediction"]).mean()
    majority = pred["label"].value_counts(normalize=True).max()
    assert accuracy >= majority
    assert (pred.groupby(list(TAG_COLUMNS), dropna=False)["prediction"].nunique() == 1).all()


def test_tuning_laws(spark):
    df = labelled(spark, "sf0.001")
    cv = intent.tune_classifier(df, num_features=1024, parallelism=4)
    scores = intent.grid_scores(cv)
    assert len(scores) == 9
    assert all(0.0 <= s <= 1.0 for _, _, s in scores)
    reg, it = intent.best_params(cv)
    best = max(scores, key=lambda x: x[2])
    assert (reg, it) in {(r, m) for r, m, s in scores if s == best[2]}
    assert reg in (0.1, 0.2, 0.3) and it in (60, 80, 100)
    # The pipeline of the best setting hashes the tags itself and equals one fitted as a whole.
    tuned = intent.tuned_pipeline(cv, num_features=1024)
    whole = Pipeline(stages=[intent.hasher(num_features=1024), intent.regression(it, reg)]).fit(df)
    scores = {r["id"]: r["score"] for r in intent.score(whole, df).collect()}
    assert {r["id"]: r["score"] for r in intent.score(tuned, df).collect()} == pytest.approx(scores, abs=1e-6)


def test_save_load_keeps_predictions(spark, scratch):
    df = labelled(spark, "sf0.001")
    model = intent.train_classifier(df, num_features=1024)
    loaded = intent.save_model(model, f"{scratch}/model")
    before = {r["id"]: r["prediction"] for r in intent.predict(model, df).collect()}
    after = {r["id"]: r["prediction"] for r in intent.predict(loaded, df).collect()}
    assert before == after
    with pytest.raises(Exception):
        intent.save_model(model, f"{scratch}/model")


def test_model_quality_matches_all_pairs(spark):
    rows = [(i, m, (i * 7 + i // 3) % 2, int(i * k % 5 > 2), float(i * k % 5)) for m, k in (("a", 3), ("b", 1), ("same", 0))
            for i in range(31)] + [(1, "ones", 1, 1, 0.5), (2, "ones", 1, 0, 0.2)]
    scored = spark.createDataFrame(rows, "id long, model string, label int, prediction int, score double")
    got = {r["model"]: r for r in intent.model_quality(scored, ("a", "b", "same", "ones", "none")).collect()}
    for name in ("a", "b", "same", "ones"):
        own = [r[2:] for r in rows if r[1] == name]
        f1 = 0.0
        for c in (0, 1):
            hit, said, is_ = (sum(x) for x in zip(*[(y == p == c, p == c, y == c) for y, p, _ in own]))
            f1 += is_ * (2 * hit / (said + is_) if said + is_ else 0.0) / len(own)
        pairs = [(a > b) + (a == b) / 2 for y, _, a in own if y == 1 for z, _, b in own if z == 0]
        assert got[name]["n_test"] == len(own)
        assert got[name]["accuracy"] == pytest.approx(sum(y == p for y, p, _ in own) / len(own))
        assert got[name]["weighted_f1"] == pytest.approx(f1)
        assert got[name]["auc"] == (pytest.approx(sum(pairs) / len(pairs)) if pairs else None)
    assert tuple(got["none"]) == ("none", 0, 0.0, 0.0, None)


def test_compared_models(spark):
    users = intent.with_split(labelled(spark))
    train, test = users.where("part = 'train'"), users.where("part = 'test'")
    names = ("logistic", "naive_bayes", "majority")
    got = {r["model"]: r for r in intent.model_quality(intent.compare_models(train, test), names).collect()}
    assert {r["n_test"] for r in got.values()} == {test.count()}
    assert got["majority"]["auc"] == 0.5
    assert min(got[m]["auc"] for m in names[:2]) > 0.5
    one_label = intent.compare_models(train.where("label = 1"), test)
    assert {tuple(r) for r in one_label.select("prediction", "score").distinct().collect()} == {(1, 1.0)}
    assert intent.compare_models(train.limit(0), test).where("prediction != 0").count() == 0
