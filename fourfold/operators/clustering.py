"""How tightly knit the circle around each user is.

A triangle is found from its least connected member.  Every pair of neighbours
points from the one with fewer neighbours to the one with more (ids settle ties),
so nobody points at more than ``sqrt(2 * pairs)`` others, however many people trust
a hub, and the lists built here stay that short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fourfold.operators.graph import store_once, graph_vertices, neighbor_pairs


def pointed_pairs(pairs: DataFrame) -> DataFrame:
    """Neighbour pairs ``(a, b)`` as ``(low, high, degree)``: from the member with fewer
    neighbours to the other, with the number of neighbours of the latter."""
    degrees = store_once(pairs.select(F.explode(F.array("a", "b")).alias("id"))
                           .groupBy("id").agg(F.count(F.lit(1)).alias("degree")))

    def end(name: str) -> DataFrame:
        return degrees.select(F.col("id").alias(name), F.struct("degree", F.col("id")).alias(f"{name}_end"))

    ends = (pairs.join(end("a"), "a").join(end("b"), "b")
            .select(F.least("a_end", "b_end").alias("low"), F.greatest("a_end", "b_end").alias("high")))
    return ends.select(F.col("low.id").alias("low"), F.col("high.id").alias("high"), F.col("high.degree").alias("degree"))


def trust_clustering(edges: DataFrame) -> DataFrame:
    """``(id, n_neighbors, n_triangles, clustering)`` for every user.

    Neighbours are users joined by an edge in either direction.  ``n_triangles``
    counts the pairs of a user's neighbours that are neighbours themselves, and
    ``clustering`` is their share of all such pairs (0 with fewer than two neighbours).
    """
    pairs = store_once(neighbor_pairs(edges))
    lists = store_once(pointed_pairs(pairs).groupBy("low")
                         .agg(F.array_sort(F.collect_list(F.struct("degree", F.col("high").alias("id")))).alias("list"))
                         .select("low", F.col("list.id").alias("list")))
    # A triangle's third member comes after the second in the first one's list.
    wedges = (lists.where(F.size("list") > 1)
              .select("low", "list", F.posexplode("list").alias("place", "middle"))
              .where(F.col("place") < F.size("list") - 1)
              .select("low", "middle", F.expr("slice(list, place + 2, size(list))").alias("after")))
    closed = (wedges.join(lists.select(F.col("low").alias("middle"), "list"), "middle")
              .select("low", "middle", F.array_intersect("after", "list").alias("third"))
              .where(F.size("third") > 0))

    def count(who, neighbours, triangles):
        return F.struct(who.alias("id"), neighbours.cast("long").alias("n"), triangles.cast("long").alias("t"))

    none, one = F.lit(0), F.lit(1)
    n = F.size("third")
    corners = closed.select(F.explode(F.concat(
        F.array(count(F.col("low"), none, n), count(F.col("middle"), none, n)),
        F.transform("third", lambda who: count(who, none, one)))).alias("c"))
    neighbours = pairs.select(F.explode(F.array(count(F.col("a"), one, none), count(F.col("b"), one, none))).alias("c"))
    everyone = graph_vertices(edges).select(count(F.col("id"), none, none).alias("c"))
    possible = F.col("n_neighbors") * (F.col("n_neighbors") - 1)
    return (everyone.unionAll(neighbours).unionAll(corners).groupBy("c.id")
            .agg(F.sum("c.n").alias("n_neighbors"), F.sum("c.t").alias("n_triangles"))
            .withColumn("clustering", F.when(possible > 0, F.lit(2.0) * F.col("n_triangles") / possible).otherwise(0.0)))
