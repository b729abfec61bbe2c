"""How much of a reviewer's score is worth paying for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fourfold.operators.graph import clean_edges, store_once, top_k, with_rank


def reviewer_audit(edges: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` users with the highest scores and the ``k`` with the most trusters, with what
    their scores are made of.

    ``n_repeats``, ``n_self`` and ``n_trusters`` add up to ``in_degree``.  ``n_mutual`` trusters are
    trusted back, and ``n_single`` trust nobody else.  ``clean_rank`` is the rank without
    repeats and self-trust.  At most ``2 * k`` users are looked at closely, so their ids are
    broadcast.
    """
    pairs = store_once(clean_edges(edges).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("rows")))
    own = F.col("src") == F.col("dst")
    scores = store_once(pairs.groupBy(F.col("dst").alias("id")).agg(
        F.sum("rows").alias("in_degree"), F.coalesce(F.sum(F.when(own, F.col("rows"))), F.lit(0)).alias("n_self"),
        F.count(F.when(~own, True)).alias("n_trusters")))

    def ranked(score: str, name: str) -> DataFrame:
        return with_rank(top_k(scores.where(F.col(score) > 0), score, k), score).select("id", F.col("rank").alias(name))

    chosen = store_once(ranked("in_degree", "paid_rank").join(ranked("n_trusters", "clean_rank"), "id", "full_outer"))
    # Trusters of the chosen users, with the number of others each of them trusts.
    others = pairs.where(~own)
    trusters = others.join(F.broadcast(chosen.select(F.col("id").alias("dst"))), "dst").select("src", "dst")
    trusted = others.groupBy("src").agg(F.count(F.lit(1)).alias("n_trusted"))
    back = (others.join(F.broadcast(chosen.select(F.col("id").alias("src"))), "src")
            .select(F.col("dst").alias("src"), F.col("src").alias("dst"), F.lit(True).alias("back")))
    kinds = (trusters.join(trusted, "src").join(back, ["src", "dst"], "left").groupBy(F.col("dst").alias("id"))
             .agg(F.count("back").alias("n_mutual"), F.count(F.when(F.col("n_trusted") == 1, True)).alias("n_single")))
    return (scores.join(F.broadcast(chosen), "id").join(kinds, "id", "left")
            .select("id", "paid_rank", "clean_rank", "in_degree", "n_trusters",
                    (F.col("in_degree") - F.col("n_self") - F.col("n_trusters")).alias("n_repeats"), "n_self",
                    F.coalesce("n_mutual", F.lit(0)).alias("n_mutual"), F.coalesce("n_single", F.lit(0)).alias("n_single")))
