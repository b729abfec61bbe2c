"""How well trust recommendations foretell edges that were hidden from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fourfold.operators.graph import candidates, distinct_edges, extend_pairs, store_once, store_packed, trust_lists

FOLDS = 5


def recommendation_holdout(edges: DataFrame, k: int = 10, task_share: int | None = None) -> DataFrame:
    """Precision and recall of three rankings of the same candidates, one row each.

    An edge is hidden when the ids of its ends, modulo 5, add up to a multiple of 5.
    Candidates of a user are those trusted by somebody whom it trusts, over known
    edges.  Each user keeps ``k`` of them: the smallest ids, those with most chains
    leading to them, or the most trusted.  Only users with a hidden edge are scored,
    so walks are built for no others.
    """
    fold = F.pmod("src", F.lit(FOLDS)) + F.pmod("dst", F.lit(FOLDS))
    e = store_packed(distinct_edges(edges).where(F.col("src") != F.col("dst"))
                     .withColumn("hidden", fold.isin(0, FOLDS)))
    hidden, known = e.where("hidden").select("src", "dst"), e.where(~F.col("hidden")).select("src", "dst")
    users = store_once(hidden.groupBy("src").agg(F.count(F.lit(1)).alias("n")))

    first = known.join(users, "src", "left_semi").select("src", F.col("dst").alias("mid"))
    trusted = known.groupBy("dst").agg(F.count(F.lit(1)).cast("int").alias("trusted"))
    lists = store_packed(trust_lists(known.join(trusted, "dst"), "trusted"))
    paths = candidates(extend_pairs(first, lists, lists, "trusted", task_share=task_share))

    # Every ranking takes the greatest pairs of a score and an id; inverted bits order ids downwards.
    def rank_by(name, score, last):
        return F.struct(F.lit(name).alias("ranking"), score.cast("long").alias("score"), last.alias("last"))

    rankings = F.array(rank_by("smallest_id", F.lit(0), F.bitwise_not("dst")),
                       rank_by("most_paths", F.col("n_paths"), F.col("dst")),
                       rank_by("most_trusted", F.col("trusted"), F.col("dst")))
    best = Window.partitionBy("src", "ranking").orderBy(F.desc("score"), F.desc("last"))
    kept = (paths.select("src", "dst", F.explode(rankings).alias("r")).select("src", "dst", "r.*")
            .withColumn("place", F.row_number().over(best)).where(F.col("place") <= k))
    hits = (kept.join(hidden.withColumn("hit", F.lit(1)), ["src", "dst"], "left").groupBy("ranking")
            .agg(F.count(F.lit(1)).alias("n_recommended"), F.count("hit").alias("n_hits")))

    def share(part: str, whole: str):
        return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0)

    names = F.explode(F.array(F.lit("smallest_id"), F.lit("most_paths"), F.lit("most_trusted")))
    return (users.agg(F.count(F.lit(1)).alias("n_users"), F.coalesce(F.sum("n"), F.lit(0)).alias("n_hidden"))
            .select(names.alias("ranking"), "n_users", "n_hidden").join(hits, "ranking", "left")
            .na.fill(0, ["n_recommended", "n_hits"])
            .select("*", share("n_hits", "n_recommended").alias("precision"), share("n_hits", "n_hidden").alias("recall")))
