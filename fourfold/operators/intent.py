"""User-intent classification: clean visit counts, hash tag values as
categories, fit and tune a logistic regression, evaluate and score.

Features stay text end to end: each tag cell is hashed as the category
``name=value`` (so ``3`` and ``3.0`` differ and ``0`` counts), both when
training and when scoring.  Splits and folds come from a seeded hash of the
user id, so they are repeatable and independent of row order and of how the
data is partitioned.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel, ParamGridBuilder
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fourfold.functions.csv_record import is_decimal
from fourfold.operators.ranking import equal_groups, place_rows
from fourfold.sources.tables import TAG_COLUMNS

NUM_FEATURES = 262_144
SEED = 42
FOLD_COL = "fold"
MAX_ITER_GRID = (60, 80, 100)
REG_PARAM_GRID = (0.1, 0.2, 0.3)


def tag_count(c: Column) -> Column:
    """A visit-count cell as a number: trimmed text; null, empty or
    unreadable text counts 0."""
    return F.coalesce(F.when(is_decimal(F.trim(c)), F.trim(c).try_cast("double")), F.lit(0.0))


def visit_total(tags: Sequence[str] = TAG_COLUMNS) -> Column:
    total = F.lit(0.0)
    for c in tags:
        total = total + tag_count(F.col(c))
    return total


def drop_inactive_users(visits: DataFrame, tags: Sequence[str] = TAG_COLUMNS) -> DataFrame:
    """Exact repeats once; drop rows whose tag counts sum to 0.  Every row is
    tested and columns are returned unchanged."""
    return visits.distinct().where(visit_total(tags) != F.lit(0.0))


def prepare_label(clean: DataFrame, source: str = "status") -> DataFrame:
    """Replace the text status with an integer ``label`` (null if unreadable)."""
    cols = [c for c in clean.columns if c != source]
    return clean.select(*cols, F.trim(F.col(source)).try_cast("int").alias("label"))


def labelled_users(visits: DataFrame) -> DataFrame:
    return prepare_label(drop_inactive_users(visits)).where(F.col("label").isNotNull())


def _unit_hash(seed: int) -> Column:
    """A repeatable uniform number in [0, 1) from the seed and the user id."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(1_000_000)) / F.lit(1_000_000.0)


def with_split(df: DataFrame, seed: int = SEED, test_fraction: float = 0.2) -> DataFrame:
    return df.withColumn("part", F.when(_unit_hash(seed) < F.lit(test_fraction), F.lit("test"))
                         .otherwise(F.lit("train")))


def with_folds(df: DataFrame, folds: int = 3, seed: int = SEED) -> DataFrame:
    return df.withColumn(FOLD_COL, F.pmod(F.xxhash64(F.lit(seed + 1), F.col("id")), F.lit(folds)).cast("int"))


def hasher(tags: Sequence[str] = TAG_COLUMNS, num_features: int = NUM_FEATURES) -> FeatureHasher:
    return FeatureHasher(inputCols=list(tags), outputCol="features", numFeatures=num_features)


def hash_features(df: DataFrame, tags: Sequence[str] = TAG_COLUMNS,
                  num_features: int = NUM_FEATURES) -> DataFrame:
    """``id, label, indices, values`` of the hashed sparse vector.  The
    vector's sparse parts are read through its JSON form, on the JVM."""
    vec = hasher(tags, num_features).transform(df.select("id", "label", *[F.col(c).cast("string") for c in tags]))
    parts = F.from_json(F.to_json(F.struct("features")),
                        "features struct<type:tinyint,size:int,indices:array<int>,values:array<double>>")
    return (vec.select("id", "label", parts.alias("_v"))
            .select("id", "label", F.col("_v.features.indices").alias("indices"),
                    F.col("_v.features.values").alias("values")))


def regression(max_iter: int = 100, reg_param: float = 0.0) -> LogisticRegression:
    return LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter,
                              regParam=reg_param, elasticNetParam=0.0, fitIntercept=True, threshold=0.5,
                              aggregationDepth=3)


def as_text_features(df: DataFrame, tags: Sequence[str] = TAG_COLUMNS) -> DataFrame:
    """Cast tag columns to text, so numbers are hashed as categories."""
    others = [c for c in df.columns if c not in tags]
    return df.select(*others, *[F.col(c).cast("string").alias(c) for c in tags])


ROWS_PER_FIT_PARTITION = 200_000


def fit_layout(df: DataFrame, rows_per_partition: int = ROWS_PER_FIT_PARTITION) -> DataFrame:
    """Lay training rows out in few, full partitions.  Every optimizer step
    sums one dense gradient of ``num_features`` doubles per partition, so
    hundreds of tiny partitions (a shuffle's default) multiply the cost of
    each step; the partition count follows the row count alone."""
    return df.repartition(max(1, math.ceil(df.count() / rows_per_partition)))


def train_classifier(train: DataFrame, tags: Sequence[str] = TAG_COLUMNS,
                     num_features: int = NUM_FEATURES) -> PipelineModel:
    pipeline = Pipeline(stages=[hasher(tags, num_features), regression()])
    data = fit_layout(as_text_features(train, tags).select("label", *tags)).cache()
    try:
        return pipeline.fit(data)
    finally:
        data.unpersist()


def predict(model: PipelineModel, df: DataFrame, keep: Sequence[str] = ("id",),
            tags: Sequence[str] = TAG_COLUMNS) -> DataFrame:
    scored = model.transform(as_text_features(df, tags))
    return scored.select(*keep, F.col("prediction").cast("int").alias("prediction"))


def score(model: PipelineModel, df: DataFrame, keep: Sequence[str] = ("id",),
          tags: Sequence[str] = TAG_COLUMNS) -> DataFrame:
    """``keep`` and ``score``, the model's probability of label 1."""
    scored = model.transform(as_text_features(df, tags))
    return scored.select(*keep, F.coalesce(F.get(vector_to_array("probability"), 1), F.lit(0.0)).alias("score"))


def lift_report(scored: DataFrame, groups: int = 10) -> DataFrame:
    """``(decile, n_users, n_interested, min_score, max_score, lift)`` for equal groups of
    ``scored`` rows ``(id, label, score)``, highest scores first.

    ``lift`` compares a group's share of label 1 with that of all rows; it is 0 if no row
    has label 1.
    """
    placed = place_rows(scored.select("score", "id", "label"), F.desc("score"), F.col("id"), F.col("label"))
    total = placed.agg(F.count(F.lit(1)).alias("_rows"), F.count(F.when(F.col("label") == 1, True)).alias("_interested"))
    share = F.col("n_interested") / F.col("n_users")
    return (placed.join(F.broadcast(total))
            .groupBy(equal_groups(F.col("place"), F.col("_rows"), groups).alias("decile"), "_rows", "_interested")
            .agg(F.count(F.lit(1)).alias("n_users"), F.count(F.when(F.col("label") == 1, True)).alias("n_interested"),
                 F.min("score").alias("min_score"), F.max("score").alias("max_score"))
            .withColumn("lift", F.when(F.col("_interested") > 0, share / (F.col("_interested") / F.col("_rows"))).otherwise(0.0))
            .drop("_rows", "_interested"))


def drift_report(trained_on: DataFrame, to_score: DataFrame, tags: Sequence[str] = TAG_COLUMNS) -> DataFrame:
    """``(tag, distance, n_unseen)``: how far the values of each tag differ between two tables.

    ``distance`` is half the sum of the differences between the shares of each value: 0 for
    equal shares, 1 for no value in common, null if a table has no rows.  Values are exact
    texts, and null is one of them.  ``n_unseen`` counts rows to score whose text no
    training row has.
    """
    def values(df: DataFrame, old: int) -> DataFrame:
        cells = F.explode(F.array(*[F.struct(F.lit(t).alias("tag"), F.col(t).cast("string").alias("value")) for t in tags]))
        return df.select(cells.alias("c")).select("c.tag", "c.value", F.lit(old).alias("old"), F.lit(1 - old).alias("new"))

    counts = (values(trained_on, 1).unionAll(values(to_score, 0)).groupBy("tag", "value")
              .agg(F.sum("old").alias("old"), F.sum("new").alias("new")))
    # Every row has one cell for each tag, so the counts of a tag add up to the rows.
    of_tag = Window.partitionBy("tag")
    differ = F.abs(F.try_divide("old", F.sum("old").over(of_tag)) - F.try_divide("new", F.sum("new").over(of_tag)))
    unseen = F.when((F.col("old") == 0) & F.col("value").isNotNull(), F.col("new")).otherwise(0)
    found = (counts.select("tag", differ.alias("differ"), unseen.alias("unseen")).groupBy("tag")
             .agg((F.sum("differ") / 2).alias("distance"), F.sum("unseen").alias("n_unseen")))
    names = trained_on.sparkSession.createDataFrame([(t,) for t in tags], "tag string")
    return names.join(found, "tag", "left").select("tag", "distance", F.coalesce("n_unseen", F.lit(0)).alias("n_unseen"))


def classification_metrics(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Accuracy and per-class precision, recall and F1 for classes 1 and 0;
    every zero denominator gives 0.  One aggregation, then two rows."""
    y, p = F.col(label), F.col(prediction)
    counts = pred.agg(F.count(F.lit(1)).alias("n"),
                      F.count(F.when(y == p, True)).alias("correct"),
                      *[F.count(F.when((y == c) & (p == c), True)).alias(f"tp{c}") for c in (0, 1)],
                      *[F.count(F.when(p == c, True)).alias(f"pp{c}") for c in (0, 1)],
                      *[F.count(F.when(y == c, True)).alias(f"lp{c}") for c in (0, 1)])

    def ratio(a: Column, b: Column) -> Column:
        return F.when(b == 0, F.lit(0.0)).otherwise(a.cast("double") / b)

    rows = []
    for c in (1, 0):
        prec = ratio(F.col(f"tp{c}"), F.col(f"pp{c}"))
        rec = ratio(F.col(f"tp{c}"), F.col(f"lp{c}"))
        f1 = F.when((prec + rec) == 0, F.lit(0.0)).otherwise(F.lit(2.0) * prec * rec / (prec + rec))
        rows.append(F.struct(F.lit(c).alias("label"), ratio(F.col("correct"), F.col("n")).alias("accuracy"),
                             prec.alias("precision"), rec.alias("recall"), f1.alias("f1")))
    return counts.select(F.explode(F.array(*rows)).alias("m")).select("m.*")


def compare_models(train: DataFrame, test: DataFrame, tags: Sequence[str] = TAG_COLUMNS,
                   num_features: int = NUM_FEATURES) -> DataFrame:
    """``(id, model, label, prediction, score)``: every test row as three models see it.

    ``logistic`` and ``naive_bayes`` are fitted on the hashed tags of the training rows;
    ``majority`` gives everybody the more frequent label, 0 on a tie, and the same score.
    If the training rows have one label only, or there are none, all three do that.
    """
    hashing = hasher(tags, num_features)
    data = fit_layout(hashing.transform(as_text_features(train, tags).select("label", *tags)).select("label", "features")).cache()
    try:
        n_of = {r["label"]: r["count"] for r in data.groupBy("label").count().collect()}
        models = {}
        if len(n_of) > 1:
            bayes = NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=1.0)
            models = {"logistic": regression().fit(data), "naive_bayes": bayes.fit(data)}
    finally:
        data.unpersist()
    majority = int(n_of.get(1, 0) > n_of.get(0, 0))
    rows = hashing.transform(as_text_features(test, tags))
    answers = []
    for name in ("logistic", "naive_bayes", "majority"):
        prediction, score_ = F.lit(majority), F.lit(float(majority))
        if name in models:
            model = models[name].setPredictionCol(f"{name}_label").setProbabilityCol(name).setRawPredictionCol(f"{name}_raw")
            rows = model.transform(rows)
            prediction, score_ = F.col(f"{name}_label").cast("int"), F.get(vector_to_array(name), 1)
        answers.append(F.struct(F.lit(name).alias("model"), prediction.alias("prediction"), score_.alias("score")))
    return (rows.select("id", "label", F.explode(F.array(*answers)).alias("a"))
            .select("id", "a.model", "label", "a.prediction", "a.score"))


def model_quality(scored: DataFrame, models: Sequence[str]) -> DataFrame:
    """``(model, n_test, accuracy, weighted_f1, auc)``, one row for each of ``models``.

    ``auc`` is the share of pairs of a row with label 1 and one with label 0 in which the
    first has the higher score, equal ones counting half; it is null without such pairs.
    Rows are numbered by score, so rows of equal scores have one mean place, and the
    places of label 1 give the share without building any pair.
    """
    def counted(condition: Column) -> Column:
        return F.count(F.when(condition, True))

    y, p = F.col("label"), F.col("prediction")
    placed = place_rows(scored, F.col("model"), F.col("score"), F.col("id"), y, p)
    ties = placed.groupBy("model", "score").agg(
        F.count(F.lit(1)).alias("n"), F.min("place").alias("first"), ((F.min("place") + F.max("place")) / 2).alias("mean"),
        *[counted(y == c).alias(f"is{c}") for c in (0, 1)], *[counted(p == c).alias(f"said{c}") for c in (0, 1)],
        *[counted((y == c) & (p == c)).alias(f"hit{c}") for c in (0, 1)])
    sums = ties.groupBy("model").agg(
        F.sum("n").alias("n_test"), F.min("first").alias("first"), F.sum(F.col("mean") * F.col("is1")).alias("places"),
        *[F.sum(f"{part}{c}").alias(f"{part}{c}") for part in ("is", "said", "hit") for c in (0, 1)])

    def f1(c: int) -> Column:
        return F.coalesce(F.try_divide(2 * F.col(f"hit{c}"), F.col(f"is{c}") + F.col(f"said{c}")), F.lit(0.0))

    ones, zeros = F.col("is1").cast("double"), F.col("is0").cast("double")
    below = F.col("places") - ones * F.col("first") - ones * (ones - 1) / 2
    found = sums.select("model", "n_test", ((F.col("hit0") + F.col("hit1")) / F.col("n_test")).alias("accuracy"),
                        ((f1(0) * zeros + f1(1) * ones) / F.col("n_test")).alias("weighted_f1"),
                        F.try_divide(below, ones * zeros).alias("auc"))
    names = scored.sparkSession.createDataFrame([(m,) for m in models], "model string")
    return names.join(found, "model", "left").na.fill(0, ["n_test", "accuracy", "weighted_f1"])


def tune_classifier(df: DataFrame, tags: Sequence[str] = TAG_COLUMNS, num_features: int = NUM_FEATURES,
                    max_iters: Sequence[int] = MAX_ITER_GRID, reg_params: Sequence[float] = REG_PARAM_GRID,
                    folds: int = 3, seed: int = SEED, parallelism: int = 3) -> CrossValidatorModel:
    """Cross-validate the L2 grid with folds from a seeded hash of the id,
    ranked by weighted F1; the best setting is refitted on all rows.

    The tags are hashed once, before all fits; :func:`tuned_pipeline` puts the hashing in
    front of the fitted model again."""
    lr = regression()
    grid = (ParamGridBuilder().addGrid(lr.maxIter, list(max_iters))
            .addGrid(lr.regParam, list(reg_params)).build())
    cv = CrossValidator(estimator=lr, estimatorParamMaps=grid,
                        evaluator=MulticlassClassificationEvaluator(metricName="f1"),
                        numFolds=folds, foldCol=FOLD_COL, parallelism=parallelism, seed=seed)
    users = with_folds(as_text_features(df, tags), folds, seed)
    data = fit_layout(hasher(tags, num_features).transform(users).select("label", FOLD_COL, "features")).cache()
    try:
        return cv.fit(data)
    finally:
        data.unpersist()


def tuned_pipeline(cv_model: CrossValidatorModel, tags: Sequence[str] = TAG_COLUMNS,
                   num_features: int = NUM_FEATURES) -> PipelineModel:
    """The best model of a search, from tag columns to predictions."""
    return PipelineModel([hasher(tags, num_features), cv_model.bestModel])


def grid_scores(cv_model: CrossValidatorModel) -> list[tuple[float, int, float]]:
    """(reg_param, max_iter, mean weighted F1) for every grid point."""
    out = []
    est = cv_model.getEstimator()
    for params, metric in zip(cv_model.getEstimatorParamMaps(), cv_model.avgMetrics):
        out.append((float(params[est.regParam]), int(params[est.maxIter]), float(metric)))
    return out


def best_params(cv_model: CrossValidatorModel) -> tuple[float, int]:
    lr = cv_model.bestModel
    return float(lr.getRegParam()), int(lr.getMaxIter())


def save_model(model: PipelineModel, path: str, overwrite: bool = False) -> PipelineModel:
    """Save a fitted pipeline (an existing path is an error unless
    ``overwrite``) and load it back."""
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)
    return PipelineModel.load(path)
