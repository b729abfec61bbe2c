"""Trust-network operators on an edge DataFrame ``(src, dst)``.

An edge ``src -> dst`` means *src trusts dst*; users exist only as edge ends.
Rows with a null end are ignored everywhere.  Degree counts keep repeated
rows and self-loops; neighbourhood operators work on distinct edges.

Scale notes:

* degree counts are ``groupBy().count()`` with a map-side partial aggregate,
  so a user who is the target of a third of all rows still ends up as one
  pre-summed row per map task;
* two-hop walks join the edge list with itself on the middle user.  A user with
  many incoming or outgoing edges, or both, is dealt over several tasks by the
  walks that lead through it (other joins rely on adaptive execution, which
  splits skewed partitions against the small side).  The walks move to their first
  user in lists, and tasks are as many as the pairs need;
* top-fraction cuts never run a huge ``limit`` in one task: the cut is placed
  on the small degree histogram and ties at the boundary degree are resolved
  by an exact distributed selection on ids (:func:`nth_largest_id`).
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fourfold.functions.numeric import half_up_count_value
from fourfold.operators.skew import key_sizes, split_join

# Users in one list of those whom a user trusts.
LIST_LENGTH = 256
# Users known already that the beginning of a list may hold beside the wanted number of new ones.
SPARE = 6
# Pairs that one task unpacks and counts in memory.
PAIRS_PER_TASK = 2_000_000


def clean_edges(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).select("src", "dst")


def distinct_edges(edges: DataFrame) -> DataFrame:
    return clean_edges(edges).distinct()


def graph_vertices(edges: DataFrame) -> DataFrame:
    """Every id that ends a (non-null) edge."""
    e = clean_edges(edges)
    return (e.select(F.col("src").alias("id"))
            .union(e.select(F.col("dst").alias("id")))
            .distinct())


def vertex_count(edges: DataFrame) -> DataFrame:
    return graph_vertices(edges).agg(F.count(F.lit(1)).alias("n_vertices"))


def in_degrees(edges: DataFrame) -> DataFrame:
    return (clean_edges(edges).groupBy(F.col("dst").alias("id"))
            .agg(F.count(F.lit(1)).alias("in_degree")))


def out_degrees(edges: DataFrame) -> DataFrame:
    return (clean_edges(edges).groupBy(F.col("src").alias("id"))
            .agg(F.count(F.lit(1)).alias("out_degree")))


def _rank_order(score: str, id_col: str = "id") -> list[Column]:
    # Larger score first; on ties the larger id wins.
    return [F.desc(score), F.desc(id_col)]


def top_k(scores: DataFrame, score: str, k: int, id_col: str = "id") -> DataFrame:
    """The first ``k`` rows by score descending, then id descending, for short
    reports of a fixed length; :func:`top_fraction` takes lists that grow."""
    return scores.orderBy(*_rank_order(score, id_col)).limit(k)


def score_histogram(scores: DataFrame, score: str) -> DataFrame:
    """Users per score value and users at or above it.

    The running total is a window without a partition key, so it runs in one
    task, but the table is small: distinct degree values ``d`` of a graph with
    ``E`` edges satisfy ``1 + 2 + ... + d_max_distinct <= E``, so there are at
    most ``sqrt(2E)`` rows.
    """
    w = Window.orderBy(F.desc(score)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (scores.groupBy(score).agg(F.count(F.lit(1)).alias("n_users"))
            .withColumn("n_at_least", F.sum("n_users").over(w)))


def exact_top(scores: DataFrame, score: str, k: int, id_col: str = "id") -> DataFrame:
    """Exact top ``k`` by (score desc, id desc) without a global sort; ids are distinct.

    The histogram gives the boundary score ``d``: every row scoring above
    ``d`` is kept by a plain filter, and the remaining places go to the largest
    ids among rows scoring exactly ``d``.  ``scores`` is read several times, so
    it should be stored.
    """
    if k <= 0:
        return scores.limit(0)
    boundary = (score_histogram(scores, score)
                .where(F.col("n_at_least") >= k)
                .orderBy(F.desc(score)).limit(1).collect())
    if not boundary:
        return scores
    d, n_users, n_at_least = boundary[0][score], boundary[0]["n_users"], boundary[0]["n_at_least"]
    tied = F.col(score) == F.lit(d)
    least = nth_largest_id(scores.where(tied), id_col, k - (n_at_least - n_users))
    return scores.where((F.col(score) > F.lit(d)) | (tied & (F.col(id_col) >= F.lit(least))))


def nth_largest_id(df: DataFrame, id_col: str, n: int) -> int:
    """The ``n``-th largest of at least ``n`` distinct 64-bit ids.

    It is found 16 bits at a time: each step counts the rows by their next bits
    and continues with the value that holds the wanted id, so no step sorts or
    gathers more than 65,536 counts.
    """
    found = None
    for shift in (48, 32, 16, 0):
        rows = df if found is None else df.where(F.shiftright(id_col, shift + 16) == F.lit(found))
        counts = rows.groupBy(F.shiftright(id_col, shift).alias("bits")).agg(F.count(F.lit(1)).alias("rows"))
        running = F.sum("rows").over(Window.orderBy(F.desc("bits")))
        place = (counts.withColumn("running", running).where(F.col("running") >= n)
                 .orderBy("running").first())
        found, n = place["bits"], n - (place["running"] - place["rows"])
    return found


def fraction_size(n: int, fraction: float) -> int:
    return half_up_count_value(n, fraction)


def top_fraction(scores: DataFrame, score: str, base_count: int, fraction: float,
                 id_col: str = "id") -> DataFrame:
    """Top ``floor(base_count * fraction + 0.5)`` rows by score, id."""
    return exact_top(scores, score, fraction_size(base_count, fraction), id_col)


def count_of(df: DataFrame) -> int:
    return int(df.agg(F.count(F.lit(1))).first()[0])


def top_trusted_fraction(edges: DataFrame, fraction: float = 0.03) -> DataFrame:
    """Trusted users: the top ``fraction`` of all users by in-degree.

    One pass over the edges gives every user's in-degree, 0 for users nobody
    trusts; the cut then reads only that stored table."""
    ends = F.explode(F.array(F.struct(F.col("dst").alias("id"), F.lit(1).alias("n")),
                             F.struct(F.col("src").alias("id"), F.lit(0).alias("n"))))
    users = store_once(clean_edges(edges).select(ends.alias("end")).groupBy("end.id")
                         .agg(F.sum("end.n").alias("in_degree")))
    return top_fraction(users.where(F.col("in_degree") > 0), "in_degree", count_of(users), fraction)


def flag_trusted(edges: DataFrame, trusted: DataFrame) -> DataFrame:
    marks = trusted.select("id", F.lit(True).alias("_t"))
    return (graph_vertices(edges).join(marks, "id", "left")
            .select("id", F.coalesce(F.col("_t"), F.lit(False)).alias("is_trusted")))


def trusted_out_degrees(edges: DataFrame, trusted: DataFrame) -> DataFrame:
    """Out-degree (to anyone) of trusted users that have an outgoing edge."""
    return out_degrees(edges).join(trusted.select("id"), "id", "left_semi")


def hot_list(edges: DataFrame, trust: float = 0.03, activity: float = 0.05) -> DataFrame:
    """The most active ``activity`` share of trusted users with out-edges.

    The trusted set and their out-degrees (both a few percent of the users)
    are materialized once, so counting them and cutting them do not re-run
    the degree aggregations over the whole edge list.
    """
    trusted = store_once(top_trusted_fraction(edges, trust))
    active = store_once(trusted_out_degrees(edges, trusted))
    return top_fraction(active, "out_degree", count_of(active), activity)


def with_rank(top: DataFrame, score: str, id_col: str = "id") -> DataFrame:
    """Number the rows of an already cut top list 1..k (for reports).  The
    list is bounded by its cut, so a single ordered window is fine."""
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*_rank_order(score, id_col))))


def in_neighbors(edges: DataFrame) -> DataFrame:
    """Sorted distinct trusters of every user; empty when there are none."""
    lists = (distinct_edges(edges).groupBy(F.col("dst").alias("id"))
             .agg(F.sort_array(F.collect_list("src")).alias("_by")))
    return (graph_vertices(edges).join(lists, "id", "left")
            .select("id", F.coalesce(F.col("_by"), F.array().cast("array<bigint>")).alias("trusted_by")))


def stored_edges(edges: DataFrame) -> DataFrame:
    """The distinct edges, stored once for the steps that read them repeatedly."""
    return store_packed(distinct_edges(edges))


def two_hop_walks(e: DataFrame, task_share: int | None = None) -> DataFrame:
    """Every walk ``src -> mid -> dst`` over distinct edges ``e``.

    The join key is the middle user; one through whom many walks lead is split,
    see :func:`fourfold.operators.skew.split_join`.
    """
    first = e.select("src", F.col("dst").alias("mid"))
    second = e.select(F.col("src").alias("mid"), "dst")
    return split_join(first, second, "mid", "src", "dst", task_share).select("src", "mid", "dst")


def trust_lists(e: DataFrame, *scores: str) -> DataFrame:
    """``(src, part, ends)``: whom each user trusts, in sorted lists of at most LIST_LENGTH
    users.  Each column of ``scores`` becomes a list in the same order."""
    place = F.row_number().over(Window.partitionBy("src").orderBy("dst"))
    return (e.withColumn("part", F.floor((place - 1) / LIST_LENGTH).cast("int")).groupBy("src", "part")
            .agg(F.collect_list("dst").alias("ends"), *[F.collect_list(c).alias(c) for c in scores]))


def extend_pairs(first: DataFrame, lists: DataFrame, known: DataFrame, *scores: str,
                 task_share: int | None = None) -> DataFrame:
    """``(src, dst, n_paths, is_known, place)`` for the pairs that ``known`` lists, or that a
    pair ``(src, mid)`` of ``first`` and an entry of mid's ``lists`` join.

    ``n_paths`` counts the latter, and ``place`` is the last place, from 0, of such an entry
    in its list.  Pairs move to the task of their first user in lists,
    which are unpacked and counted there; no pair is moved by itself.  A task unpacks about
    PAIRS_PER_TASK of them, however many there are.
    """
    second = lists.withColumnRenamed("src", "mid")
    sizes = store_packed(key_sizes(first, second, "mid", F.size("ends")))
    total = sizes.agg(F.sum(F.col("_left").cast("double") * F.col("_right"))).first()[0] or 0
    tasks = max(int(first.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")), math.ceil(total / PAIRS_PER_TASK))
    columns = ["src", "ends", *scores]
    moved = (split_join(first, second, "mid", "src", "part", task_share, sizes).select(*columns, F.lit(1).alias("walk"))
             .unionAll(known.select(*columns, F.lit(0)))
             .repartition(tasks, "src").select("src", *scores, "walk", F.posexplode("ends").alias("at", "dst")))
    return (moved.select("src", "dst", "walk", "at", *[F.col(c)[F.col("at")].alias(c) for c in scores]).groupBy("src", "dst")
            .agg(F.sum("walk").alias("n_paths"), (F.min("walk") == 0).alias("is_known"),
                 F.max(F.when(F.col("walk") == 1, F.col("at"))).alias("place"), *[F.max(c).alias(c) for c in scores]))


def two_step_pairs(edges: DataFrame, task_share: int | None = None) -> DataFrame:
    """``(src, dst, n_paths, is_known)`` for every pair joined by an edge or a walk of two
    edges: the number of middle users, and whether there is an edge."""
    e = stored_edges(edges)
    lists = store_packed(trust_lists(e))
    return extend_pairs(e.select("src", F.col("dst").alias("mid")), lists, lists, task_share=task_share)


def _is_candidate() -> Column:
    return (F.col("n_paths") > 0) & ~F.col("is_known") & (F.col("src") != F.col("dst"))


def candidates(pairs: DataFrame) -> DataFrame:
    """Those of :func:`extend_pairs` whose first user neither is nor knows the second."""
    return pairs.where(_is_candidate())


def two_hop_pairs(edges: DataFrame, task_share: int | None = None) -> DataFrame:
    return two_step_pairs(edges, task_share).where(F.col("n_paths") > 0).select("src", "dst")


def hop_distances(edges: DataFrame) -> DataFrame:
    return two_step_pairs(edges).select("src", "dst", F.when(F.col("is_known"), 1).otherwise(2).alias("hops"))


def trust_candidates(edges: DataFrame, task_share: int | None = None) -> DataFrame:
    """Pairs at directed distance exactly two (not self, not already trusted)."""
    return candidates(two_step_pairs(edges, task_share)).select("src", "dst")


def candidate_path_counts(edges: DataFrame, task_share: int | None = None) -> DataFrame:
    """Distinct intermediaries per candidate pair.  Edges are distinct, so
    each walk has its own middle user and a row count is a distinct count."""
    return candidates(two_step_pairs(edges, task_share)).select("src", "dst", "n_paths")


def recommend_trust(edges: DataFrame, k: int = 10, task_share: int | None = None) -> DataFrame:
    """The ``k`` smallest candidate ids per user, ascending.

    Walks first end in the beginnings of the sorted lists.  What follows in a list can only
    matter to a user with fewer than ``k`` candidates up to the place where the list was cut.
    Those few users then get the whole lists.  A user's candidates lie in one task already,
    so ranking them moves nothing."""
    e = stored_edges(edges)
    lists = store_packed(trust_lists(e))
    first = e.select("src", F.col("dst").alias("mid"))
    length = min(k + SPARE, LIST_LENGTH)
    starts = lists.where("part = 0").withColumn("ends", F.slice("ends", 1, length))
    pairs = extend_pairs(first, starts, lists, task_share=task_share)
    so_far = Window.partitionBy("src").orderBy("dst").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    kept, short = F.col("is_new") & (F.col("n_new") <= k), (F.col("place") == length - 1) & (F.col("n_new") < k)
    found = store_packed(
        pairs.withColumn("is_new", _is_candidate()).withColumn("n_new", F.count_if("is_new").over(so_far)).where(kept | short)
        .groupBy("src").agg(F.sort_array(F.collect_list(F.when(kept, F.col("dst")))).alias("recommended"),
                            F.coalesce(F.max(short), F.lit(False)).alias("open")))
    open_ = store_packed(found.where("open").select("src"))
    again = extend_pairs(store_packed(first.join(open_, "src", "left_semi")), lists, lists.join(open_, "src", "left_semi"),
                         task_share=task_share)
    rest = (candidates(again).withColumn("n_new", F.row_number().over(Window.partitionBy("src").orderBy("dst")))
            .where(F.col("n_new") <= k).groupBy("src").agg(F.sort_array(F.collect_list("dst")).alias("recommended")))
    return (found.where("not open").select("src", "recommended").unionAll(rest)
            .withColumnRenamed("src", "id"))


def recommend_trusted_reviewers(edges: DataFrame, fraction: float = 0.03, k: int = 10,
                                task_share: int | None = None) -> DataFrame:
    """Per user, up to ``k`` distance-two candidates from the trusted set,
    most trusted first (in-degree desc, id desc).

    Only edges to trusted users can end such a walk, so the others are left out
    before the walks are built."""
    e = stored_edges(edges)
    trusted = top_trusted_fraction(edges, fraction).select(F.col("id").alias("dst"), "in_degree")
    w = Window.partitionBy("src").orderBy(F.desc("in_degree"), F.desc("dst"))
    lists = store_packed(trust_lists(e.join(trusted, "dst"), "in_degree"))
    pairs = extend_pairs(e.select("src", F.col("dst").alias("mid")), lists, lists, "in_degree", task_share=task_share)
    return (candidates(pairs)
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select(F.col("src").alias("id"), "rank", F.col("dst").alias("recommended"), "in_degree"))


def neighbor_pairs(edges: DataFrame) -> DataFrame:
    """Unordered pairs ``(a, b)`` of different users with an edge either way."""
    e = clean_edges(edges).where(F.col("src") != F.col("dst"))
    return e.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()


def mutual_trust_pairs(edges: DataFrame) -> DataFrame:
    """Unordered pairs of different users with edges both ways: each distinct
    edge votes for its unordered pair; two votes mean both directions."""
    e = distinct_edges(edges).where(F.col("src") != F.col("dst"))
    return (e.select(F.least("src", "dst").alias("user_a"), F.greatest("src", "dst").alias("user_b"))
            .groupBy("user_a", "user_b").agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") == 2).select("user_a", "user_b"))


def edge_validation_report(edges: DataFrame) -> DataFrame:
    """One-row quality summary of a raw edge list."""
    per_pair = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    null_end = F.col("src").isNull() | F.col("dst").isNull()
    stats = per_pair.agg(
        F.sum("n").alias("n_rows"),
        F.coalesce(F.sum(F.when(null_end, F.col("n"))), F.lit(0)).alias("n_null_end"),
        F.coalesce(F.sum(F.when(~null_end & (F.col("src") == F.col("dst")), F.col("n"))),
                   F.lit(0)).alias("n_self_loops"),
        F.coalesce(F.sum(F.when(~null_end, F.col("n") - 1)), F.lit(0)).alias("n_repeats"),
        F.count(F.when(~null_end, True)).alias("n_edges"))
    n_users = graph_vertices(edges).agg(F.count(F.lit(1)))
    return stats.select(F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
                        F.col("n_null_end").cast("long"), F.col("n_self_loops").cast("long"),
                        F.col("n_repeats").cast("long"), F.col("n_edges").cast("long"),
                        n_users.scalar().cast("long").alias("n_users"))


def approx_vertex_count(edges: DataFrame, rsd: float = 0.007) -> DataFrame:
    """HyperLogLog++ estimate of the user count (relative std. error ``rsd``)."""
    e = clean_edges(edges)
    ends = F.explode(F.array("src", "dst"))
    return (e.select(ends.alias("id"))
            .agg(F.approx_count_distinct("id", rsd).cast("long").alias("n_vertices_est")))


def approx_in_degree_quantiles(edges: DataFrame, qs=(0.5, 0.9, 0.99, 0.999),
                               accuracy: int = 10_000) -> DataFrame:
    """Approximate in-degree percentiles (rank error at most 1/accuracy)."""
    agg = in_degrees(edges).agg(F.percentile_approx("in_degree", list(qs), accuracy).alias("v"),
                                F.count(F.lit(1)).alias("n_users"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("value"))
    return (agg.select(F.explode(pairs).alias("p"), "n_users")
            .select(F.col("p.q").alias("q"), F.col("p.value").cast("long").alias("value"), "n_users"))


def store_once(df: DataFrame) -> DataFrame:
    """Cut the lineage of an iteration's result by writing it to the session's
    shared checkpoint folder (reliable, survives the loss of an executor)."""
    from fourfold.session import checkpoint_root
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def store_packed(df: DataFrame) -> DataFrame:
    """``df`` stored as Parquet under the shared checkpoint folder: several times smaller
    than :func:`store_once` leaves it, for tables as large as the edges."""
    from fourfold.session import work_dir
    path = work_dir(df.sparkSession, "packed") + "/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


CHECKPOINT_EVERY = 4


class _Rounds:
    """Keeps the state of an iterative job: each round's result is persisted
    (memory, spilling to disk) and every ``CHECKPOINT_EVERY`` rounds written
    to the checkpoint folder, so a lost executor recomputes at most a few
    rounds and the plan never grows with the number of rounds."""

    def __init__(self) -> None:
        self.round = 0
        self.held: list[DataFrame] = []

    def keep(self, df: DataFrame) -> DataFrame:
        from pyspark import StorageLevel
        self.round += 1
        if self.round % CHECKPOINT_EVERY == 0:
            out = store_once(df)
        else:
            out = df.persist(StorageLevel.MEMORY_AND_DISK)
        self.held.append(out)
        if len(self.held) > 3:
            self.held.pop(0).unpersist()
        return out

    def release(self) -> None:
        for df in self.held[:-1]:
            df.unpersist()


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-5,
             max_iter: int = 200) -> DataFrame:
    """PageRank over distinct non-loop edges; dangling users spread their rank
    evenly over all users, so ranks always sum to 1.

    Each iteration is one join of the (pre-weighted) edge list with the rank
    table and one ``groupBy(dst).sum`` with a partial aggregate, which folds a
    hugely trusted user's incoming contributions on the map side.  The edge
    list is laid out by ``src`` once, so a round shuffles only the ranks.  The loop
    stops once no rank moves by more than ``tol`` relative to its value; the
    remaining error is then below ``tol * d / (1 - d)``.
    """
    vertices = graph_vertices(edges)
    e = distinct_edges(edges).where(F.col("src") != F.col("dst"))
    out = e.groupBy("src").agg(F.count(F.lit(1)).alias("_out"))
    # The weighted edge list is laid out by src once and kept (memory, spilling
    # to disk): every round joins it on src, so only the rank table moves.
    from pyspark import StorageLevel
    weighted = (e.join(out, "src").select("src", "dst", (F.lit(1.0) / F.col("_out")).alias("w"))
                .repartition("src").persist(StorageLevel.MEMORY_AND_DISK))
    flags = store_once(vertices.join(out.select(F.col("src").alias("id"), F.lit(False).alias("_has_out")),
                                       "id", "left")
                         .select("id", F.col("_has_out").isNull().alias("dangling")))
    counts = flags.agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("dangling"), True)).alias("d")).first()
    n = int(counts["n"])
    if n == 0:
        return vertices.select("id", F.lit(0.0).alias("rank"))
    ranks = flags.select("id", F.lit(1.0 / n).alias("rank"), "dangling")
    dangling = counts["d"] / n
    base = (1.0 - damping) / n
    rounds = _Rounds()
    for _ in range(max_iter):
        contrib = (weighted.join(ranks.select(F.col("id").alias("src"), "rank"), "src")
                   .groupBy(F.col("dst").alias("id"))
                   .agg(F.sum(F.col("rank") * F.col("w")).alias("_c")))
        new = rounds.keep(
            ranks.join(contrib, "id", "left")
            .select("id", (F.lit(base) + F.lit(damping) * (F.coalesce(F.col("_c"), F.lit(0.0))
                                                          + F.lit(dangling / n))).alias("rank"),
                    "dangling", F.col("rank").alias("_old")))
        stats = new.agg(F.max(F.abs(F.col("rank") - F.col("_old")) / F.col("_old")).alias("delta"),
                        F.coalesce(F.sum(F.when(F.col("dangling"), F.col("rank"))), F.lit(0.0)).alias("d")
                        ).first()
        ranks, dangling = new.drop("_old"), stats["d"]
        if stats["delta"] < tol:
            break
    else:
        raise RuntimeError(f"ranks still change by more than {tol} after {max_iter} rounds")
    rounds.release()
    result = store_once(ranks.select("id", "rank"))
    weighted.unpersist()
    return result


def weak_components(edges: DataFrame, max_iter: int = 1000) -> DataFrame:
    """Weakly connected components labelled by their smallest user id.

    Each round contracts the graph: every user joins the one of itself and its
    neighbours that comes first in an order of hashes, and the edges move along.
    Repeated edges and those within a joined group go.  The order is new in each round,
    so the users left shrink by a constant share on average, also in long chains, and
    all rounds together move a few times the edges.  Following the
    joins backwards then leads every user to its component.
    """
    links, joins = store_packed(neighbor_pairs(edges)), []
    while not links.isEmpty():
        if len(joins) == max_iter:
            raise RuntimeError(f"components are still apart after {max_iter} rounds")
        turn = F.lit(len(joins))
        ends = F.explode(F.array(F.struct(F.col("a").alias("id"), F.col("b").alias("other")),
                                 F.struct(F.col("b").alias("id"), F.col("a").alias("other"))))
        order = F.xxhash64("other", turn)
        joined = store_packed(links.select(ends.alias("e")).select("e.*").groupBy("id")
                            .agg(F.min(order).alias("least"), F.min_by("other", order).alias("first"))
                            .select("id", F.when(F.col("least") < F.xxhash64("id", turn), F.col("first"))
                                    .otherwise(F.col("id")).alias("into")))
        joins.append(joined)
        links = store_packed(neighbor_pairs(links.join(joined.select(F.col("id").alias("a"), F.col("into").alias("src")), "a")
                                          .join(joined.select(F.col("id").alias("b"), F.col("into").alias("dst")), "b")))
    groups = links.select(F.col("a").alias("id"), F.col("b").alias("group"))
    for joined in reversed(joins):
        groups = (joined.join(groups.select(F.col("id").alias("into"), "group"), "into", "left")
                  .select("id", F.coalesce("group", "into").alias("group")))
    groups = store_packed(groups)
    least = groups.groupBy("group").agg(F.min("id").alias("component"))
    alone = clean_edges(edges).where(F.col("src") == F.col("dst")).select(F.col("src").alias("id")).distinct()
    return (groups.join(least, "group").select("id", "component")
            .union(alone.join(groups, "id", "left_anti").select("id", F.col("id").alias("component"))))


def hop_distances_k(edges: DataFrame, k: int = 3, task_share: int | None = None) -> DataFrame:
    """Shortest directed distance for every pair within ``k`` steps.

    Breadth-first by frontier: the pairs first reached at step ``h`` are
    extended by one edge, and pairs reached before are left out where the new ones
    are counted.  Self pairs are never reported.  Each step's pairs are stored in lists.
    """
    e = stored_edges(edges.where(F.col("src") != F.col("dst")))
    lists = store_packed(trust_lists(e))
    steps = [lists]
    for _ in range(2, k + 1):
        first = steps[-1].select("src", F.explode("ends").alias("mid"))
        pairs = extend_pairs(first, lists, reduce(DataFrame.unionAll, steps), task_share=task_share)
        steps.append(store_packed(trust_lists(candidates(pairs).select("src", "dst"))))
    return reduce(DataFrame.unionAll, (step.select("src", F.explode("ends").alias("dst"), F.lit(h).alias("hops"))
                                       for h, step in enumerate(steps, 1)))


def hub_report(edges: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Users who are the target of at least ``min_share`` of all (non-null)
    edge rows: their in- and out-degree (rows), share of rows, and the
    two-hop walks they route (distinct in-neighbours x distinct
    out-neighbours), which sizes the skew of every join on the middle user.
    The hub list is small by construction (at most ``1 / min_share`` users),
    so the joins that add the other figures are cheap."""
    e = clean_edges(edges)
    total = count_of(e)
    ind = in_degrees(edges)
    hubs = ind.where(F.col("in_degree") >= F.lit(min_share * total))
    de = distinct_edges(edges)
    fan_in = de.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("_in"))
    fan_out = de.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("_out"))
    return (hubs.join(out_degrees(edges), "id", "left")
            .join(fan_in, "id", "left").join(fan_out, "id", "left")
            .select("id", "in_degree",
                    F.coalesce(F.col("out_degree"), F.lit(0)).cast("long").alias("out_degree"),
                    (F.col("in_degree") / F.lit(float(total))).alias("in_share"),
                    (F.coalesce(F.col("_in"), F.lit(0)) * F.coalesce(F.col("_out"), F.lit(0)))
                    .cast("long").alias("walks_through")))
