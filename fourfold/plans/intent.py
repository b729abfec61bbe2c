"""Intent-model jobs over ``user_tag_visits`` and ``user_tag_visits_new``:
clean, evaluate on a hold-out split, tune by cross-validation, save and score.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fourfold.operators import intent
from fourfold.session import work_dir
from fourfold.sources.tables import TAG_COLUMNS, user_tag_visits, user_tag_visits_new

RULE_TAGS = ("teaching", "lecture", "textbook")


def drop_inactive_users(spark: SparkSession, base: str) -> DataFrame:
    return intent.drop_inactive_users(user_tag_visits(spark, base))


def prepare_label(spark: SparkSession, base: str) -> DataFrame:
    return intent.prepare_label(intent.drop_inactive_users(user_tag_visits(spark, base)))


def _labelled(spark: SparkSession, base: str) -> DataFrame:
    return intent.labelled_users(user_tag_visits(spark, base))


def tag_visit_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per tag and label: users, share with a visit, mean visits.  One pass:
    the 30 tag columns are unpivoted to rows and aggregated together."""
    long = _labelled(spark, base).unpivot(["label"], list(TAG_COLUMNS), "tag", "value")
    n = intent.tag_count(F.col("value"))
    return (long.groupBy("tag", "label")
            .agg(F.count(F.lit(1)).alias("n_users"),
                 F.avg(F.when(n > 0, 1.0).otherwise(0.0)).alias("share_visited"),
                 F.avg(n).alias("mean_visits")))


def train_test_split(spark: SparkSession, base: str) -> DataFrame:
    return intent.with_split(_labelled(spark, base)).select("id", "label", "part")


def hash_features(spark: SparkSession, base: str) -> DataFrame:
    return intent.hash_features(prepare_label(spark, base))


def classification_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Metrics of a fixed rule (teaching + lecture + textbook visits >= 2)."""
    df = _labelled(spark, base)
    total = sum((intent.tag_count(F.col(c)) for c in RULE_TAGS), F.lit(0.0))
    pred = df.select("label", F.when(total >= 2, 1).otherwise(0).alias("prediction"))
    return intent.classification_metrics(pred)


def _holdout(spark: SparkSession, base: str) -> tuple[PipelineModel, DataFrame]:
    """A model fitted on the training part, and the rows held out."""
    split = intent.with_split(_labelled(spark, base))
    return intent.train_classifier(split.where(F.col("part") == "train")), split.where(F.col("part") == "test")


def predict_holdout(spark: SparkSession, base: str) -> DataFrame:
    return intent.predict(*_holdout(spark, base), keep=("id", "label"))


def intent_holdout_eval_job(spark: SparkSession, base: str) -> DataFrame:
    """80/20 split by id hash, fit on 80, metrics per class on 20."""
    return intent.classification_metrics(predict_holdout(spark, base))


def intent_lift_report(spark: SparkSession, base: str) -> DataFrame:
    """Interested users per tenth of the hold-out, from the highest to the lowest score."""
    return intent.lift_report(intent.score(*_holdout(spark, base), keep=("id", "label")))


def intent_model_comparison_job(spark: SparkSession, base: str) -> DataFrame:
    """Logistic regression, naive Bayes and the majority label, compared on the hold-out."""
    split = intent.with_split(_labelled(spark, base))
    scored = intent.compare_models(split.where(F.col("part") == "train"), split.where(F.col("part") == "test"))
    return intent.model_quality(scored, ("logistic", "naive_bayes", "majority"))


def intent_drift_report(spark: SparkSession, base: str) -> DataFrame:
    """How far the users to be scored differ from those the model is trained on, tag by tag."""
    return intent.drift_report(_labelled(spark, base), user_tag_visits_new(spark, base).distinct())


def tune_classifier(spark: SparkSession, base: str) -> DataFrame:
    cv = intent.tune_classifier(_labelled(spark, base))
    return _grid_frame(spark, cv)


def _grid_frame(spark: SparkSession, cv) -> DataFrame:
    rows = intent.grid_scores(cv)
    best = max(range(len(rows)), key=lambda i: rows[i][2])
    data = [(r, m, s, i == best) for i, (r, m, s) in enumerate(rows)]
    return spark.createDataFrame(data, "reg_param double, max_iter int, mean_weighted_f1 double, is_best boolean")


def best_params(spark: SparkSession, base: str) -> DataFrame:
    reg, it = intent.best_params(intent.tune_classifier(_labelled(spark, base)))
    return spark.createDataFrame([(reg, it)], "reg_param double, max_iter int")


def intent_clean_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Drop inactive users and store the cleaned table as CSV with a header;
    returns the stored table read back."""
    from fourfold.sources.features import read_feature_table, write_feature_table
    out = out or work_dir(spark, "intent_clean") + "/clean"
    write_feature_table(intent.drop_inactive_users(user_tag_visits(spark, base)), out)
    return read_feature_table(spark, out)


def intent_tune_job(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """Tune on the cleaned table, save the best pipeline (never over an
    existing path) and report its settings and score."""
    model_path = model_path or work_dir(spark, "intent_tune") + "/model"
    cv = intent.tune_classifier(_labelled(spark, base))
    intent.save_model(intent.tuned_pipeline(cv), model_path)
    reg, it = intent.best_params(cv)
    score = max(s for _, _, s in intent.grid_scores(cv))
    return spark.createDataFrame([(reg, it, score)], "reg_param double, max_iter int, mean_weighted_f1 double")


def score_new_users(spark: SparkSession, base: str, model_path: str) -> DataFrame:
    """Load a saved pipeline and predict every distinct new-user row."""
    model = PipelineModel.load(model_path)
    return intent.predict(model, user_tag_visits_new(spark, base).distinct())


def intent_score_job(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """Score new users with the tuned model saved by :func:`intent_tune_job`
    (run first when no saved model is given)."""
    if model_path is None:
        model_path = work_dir(spark, "intent_score") + "/model"
        intent_tune_job(spark, base, model_path)
    return score_new_users(spark, base, model_path)


def score_users(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """Fit on all labelled users, save, load back and score the new users."""
    model_path = model_path or work_dir(spark, "score_users") + "/model"
    intent.save_model(intent.train_classifier(_labelled(spark, base)), model_path)
    return score_new_users(spark, base, model_path)


# --- Reference SQL (DuckDB) -------------------------------------------------

def _count_sql(c: str) -> str:
    return f"coalesce(TRY_CAST(trim({c}) AS DOUBLE), 0)"


_TOTAL = " + ".join(_count_sql(c) for c in TAG_COLUMNS)
_TAGS = ", ".join(TAG_COLUMNS)

CLEAN_CTE = f"""
clean AS (SELECT DISTINCT * FROM user_tag_visits),
active AS (SELECT * FROM clean WHERE ({_TOTAL}) <> 0),
labelled AS (SELECT id, {_TAGS}, TRY_CAST(trim(status) AS INTEGER) AS label FROM active)
"""

DROP_INACTIVE_USERS_SQL = "WITH" + CLEAN_CTE + "SELECT * FROM active"
INTENT_CLEAN_JOB_SQL = DROP_INACTIVE_USERS_SQL
PREPARE_LABEL_SQL = "WITH" + CLEAN_CTE + "SELECT * FROM labelled"
TAG_VISIT_PROFILE_SQL = "WITH" + CLEAN_CTE + ", long AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS tag, label, {_count_sql(c)} AS v FROM labelled WHERE label IS NOT NULL"
    for c in TAG_COLUMNS) + """)
SELECT tag, label, count(*) AS n_users, avg(CASE WHEN v > 0 THEN 1.0 ELSE 0.0 END) AS share_visited,
       avg(v) AS mean_visits
FROM long GROUP BY tag, label
"""
CLASSIFICATION_METRICS_SQL = "WITH" + CLEAN_CTE + f""",
pred AS (
  SELECT label, CASE WHEN {' + '.join(_count_sql(c) for c in RULE_TAGS)} >= 2 THEN 1 ELSE 0 END AS prediction
  FROM labelled WHERE label IS NOT NULL
),
c AS (SELECT unnest([1, 0]) AS cls),
m AS (
  SELECT c.cls,
         (SELECT count(*) FROM pred WHERE label = prediction) * 1.0 / (SELECT count(*) FROM pred) AS accuracy,
         (SELECT count(*) FROM pred WHERE label = c.cls AND prediction = c.cls) AS tp,
         (SELECT count(*) FROM pred WHERE prediction = c.cls) AS pp,
         (SELECT count(*) FROM pred WHERE label = c.cls) AS lp
  FROM c
),
r AS (
  SELECT cls, accuracy,
         CASE WHEN pp = 0 THEN 0.0 ELSE tp * 1.0 / pp END AS precision,
         CASE WHEN lp = 0 THEN 0.0 ELSE tp * 1.0 / lp END AS recall
  FROM m
)
SELECT CAST(cls AS INTEGER) AS label, accuracy, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM r
"""
INTENT_DRIFT_REPORT_SQL = "WITH" + CLEAN_CTE + ", cells AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS tag, {c} AS value, 1 AS old, 0 AS new FROM labelled WHERE label IS NOT NULL UNION ALL "
    f"SELECT '{c}', {c}, 0, 1 FROM (SELECT DISTINCT * FROM user_tag_visits_new)" for c in TAG_COLUMNS) + """),
counts AS (SELECT tag, value, sum(old) AS old, sum(new) AS new FROM cells GROUP BY tag, value),
rows AS (SELECT sum(old) AS old, sum(new) AS new FROM counts WHERE tag = 'contest')
SELECT tag, sum(abs(c.old / r.old - c.new / r.new)) / 2 AS distance,
       CAST(sum(CASE WHEN c.old = 0 AND value IS NOT NULL THEN c.new ELSE 0 END) AS BIGINT) AS n_unseen
FROM counts c CROSS JOIN rows r GROUP BY tag
"""
