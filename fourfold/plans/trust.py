"""Trust-network jobs over the ``trust_edges`` table.

Query functions take a session and the tables folder; the three ``*_job``
functions also write their ordered report file.  ``*_SQL`` constants state
the results in SQL for DuckDB, which the tests use as an oracle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fourfold.operators import audience, audit, clustering, graph, holdout, reach
from fourfold.session import work_dir
from fourfold.sources.reports import read_edge_lines, read_edges, read_report, write_report
from fourfold.sources.tables import trust_edges

TOP_K = 50
TRUST_SHARE = 0.03
HOT_SHARE = 0.05
RECOMMENDATIONS = 10


def graph_vertices(spark: SparkSession, base: str) -> DataFrame:
    """Every user that ends an edge."""
    return graph.graph_vertices(trust_edges(spark, base))


def vertex_count(spark: SparkSession, base: str) -> DataFrame:
    """Number of users, including those nobody trusts."""
    return graph.vertex_count(trust_edges(spark, base))


def in_degrees(spark: SparkSession, base: str) -> DataFrame:
    """Trust score: incoming trust statements per user."""
    return graph.in_degrees(trust_edges(spark, base))


def out_degrees(spark: SparkSession, base: str) -> DataFrame:
    """Activity: outgoing trust statements per user."""
    return graph.out_degrees(trust_edges(spark, base))


def top_trusted(spark: SparkSession, base: str) -> DataFrame:
    """The 50 most trusted users; the larger id wins a tie."""
    return graph.top_k(graph.in_degrees(trust_edges(spark, base)), "in_degree", TOP_K)


def top_trusted_from_text(spark: SparkSession, path: str) -> DataFrame:
    """The 50 most trusted users of a tab-separated edge list."""
    return graph.top_k(graph.in_degrees(read_edges(spark, path)), "in_degree", TOP_K)


def top_trusted_fraction(spark: SparkSession, base: str) -> DataFrame:
    """Trusted users: top 3% of all users by in-degree."""
    return graph.top_trusted_fraction(trust_edges(spark, base), TRUST_SHARE)


def in_degree_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Users per in-degree value and users at or above it."""
    return graph.score_histogram(graph.in_degrees(trust_edges(spark, base)), "in_degree")


def flag_trusted(spark: SparkSession, base: str) -> DataFrame:
    """Every user marked inside or outside the trusted 3%."""
    edges = trust_edges(spark, base)
    return graph.flag_trusted(edges, graph.top_trusted_fraction(edges, TRUST_SHARE))


def trusted_out_degrees(spark: SparkSession, base: str) -> DataFrame:
    """Out-degree of trusted users that trust anyone."""
    edges = trust_edges(spark, base)
    return graph.trusted_out_degrees(edges, graph.top_trusted_fraction(edges, TRUST_SHARE))


def hot_list(spark: SparkSession, base: str) -> DataFrame:
    """Most active 5% of trusted users with out-edges (ids only)."""
    return graph.hot_list(trust_edges(spark, base), TRUST_SHARE, HOT_SHARE).select("id")


def in_neighbors(spark: SparkSession, base: str) -> DataFrame:
    return graph.in_neighbors(trust_edges(spark, base))


def two_hop_pairs(spark: SparkSession, base: str) -> DataFrame:
    return graph.two_hop_pairs(trust_edges(spark, base))


def hop_distances(spark: SparkSession, base: str) -> DataFrame:
    return graph.hop_distances(trust_edges(spark, base))


def trust_candidates(spark: SparkSession, base: str) -> DataFrame:
    return graph.trust_candidates(trust_edges(spark, base))


def recommend_trust(spark: SparkSession, base: str) -> DataFrame:
    return graph.recommend_trust(trust_edges(spark, base), RECOMMENDATIONS)


def candidate_path_counts(spark: SparkSession, base: str) -> DataFrame:
    return graph.candidate_path_counts(trust_edges(spark, base))


def mutual_trust_pairs(spark: SparkSession, base: str) -> DataFrame:
    return graph.mutual_trust_pairs(trust_edges(spark, base))


def recommend_trusted_reviewers(spark: SparkSession, base: str) -> DataFrame:
    return graph.recommend_trusted_reviewers(trust_edges(spark, base), TRUST_SHARE, RECOMMENDATIONS)


def edge_validation_report(spark: SparkSession, base: str) -> DataFrame:
    return graph.edge_validation_report(trust_edges(spark, base))


def approx_vertex_count(spark: SparkSession, base: str) -> DataFrame:
    return graph.approx_vertex_count(trust_edges(spark, base))


def approx_in_degree_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return graph.approx_in_degree_quantiles(trust_edges(spark, base))


def trust_pagerank(spark: SparkSession, base: str) -> DataFrame:
    return graph.pagerank(trust_edges(spark, base))


def trust_weak_components(spark: SparkSession, base: str) -> DataFrame:
    return graph.weak_components(trust_edges(spark, base))


def hop_distances_k(spark: SparkSession, base: str) -> DataFrame:
    return graph.hop_distances_k(trust_edges(spark, base), 3)


def trust_hub_report(spark: SparkSession, base: str) -> DataFrame:
    """Users targeted by at least 0.2% of all trust rows, with the two-hop
    walks they route: the skew every middle-user join has to split."""
    return graph.hub_report(trust_edges(spark, base), 0.002)


def trust_clustering(spark: SparkSession, base: str) -> DataFrame:
    """How many of each user's neighbours are neighbours of each other, to spot rings."""
    return clustering.trust_clustering(trust_edges(spark, base))


def hops_to_paid_reviewers(spark: SparkSession, base: str) -> DataFrame:
    """Trust steps from each user to each of the 50 most trusted reviewers it can reach."""
    edges = trust_edges(spark, base)
    top = [row["id"] for row in graph.top_k(graph.in_degrees(edges), "in_degree", TOP_K).collect()]
    return (reach.hops_to_targets(edges, top, work_dir(spark, "hops_to_paid_reviewers"))
            .withColumnRenamed("target", "reviewer"))


def recommendation_holdout_job(spark: SparkSession, base: str) -> DataFrame:
    """How many hidden trust edges three rankings of recommendations find."""
    return holdout.recommendation_holdout(trust_edges(spark, base), RECOMMENDATIONS)


def paid_reviewer_audit_job(spark: SparkSession, base: str) -> DataFrame:
    """How much of a top score rests on repeats, self-trust or exchanged trust."""
    return audit.reviewer_audit(trust_edges(spark, base), TOP_K)


def reviewer_reach_job(spark: SparkSession, base: str) -> DataFrame:
    """50 reviewers who together reach many users, and whether each is among the 50 most trusted."""
    paid = top_trusted(spark, base).select("id", F.lit(True).alias("_paid"))
    return (audience.choose_by_reach(trust_edges(spark, base), TOP_K).join(paid, "id", "left")
            .select("rank", "id", "n_trusters", "n_new", "n_reached", F.coalesce("_paid", F.lit(False)).alias("is_paid")))


def reviewers_with_shared_audience(spark: SparkSession, base: str) -> DataFrame:
    """For each reviewer, up to ten others who are trusted by much the same users."""
    return audience.shared_audience(trust_edges(spark, base), RECOMMENDATIONS)


def trust_network(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Everything about each user from a tab-separated edge list: degrees, paid, trusted and
    hot-list status, and recommendations.

    Lines that are not edges are counted.  The count, the edges and the reports of paid
    users, hot list and recommendations are written under ``out``."""
    lines = read_edge_lines(spark, path)
    _skipped_rows(lines).write.option("header", True).csv(f"{out}/skipped")
    graph.clean_edges(lines).write.parquet(f"{out}/edges")
    edges = spark.read.parquet(f"{out}/edges")
    degree = F.struct(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o"))
    users = graph.store_once(
        edges.select(F.explode(F.array(degree, F.struct(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")))).alias("e"))
        .groupBy("e.id").agg(F.sum("e.i").alias("in_degree"), F.sum("e.o").alias("out_degree")))
    scored = users.where(F.col("in_degree") > 0)
    paid = graph.top_k(scored, "in_degree", TOP_K)
    trusted = graph.store_once(graph.top_fraction(scored, "in_degree", graph.count_of(users), TRUST_SHARE))
    active = trusted.where(F.col("out_degree") > 0)
    hot = graph.store_once(graph.top_fraction(active, "out_degree", graph.count_of(active), HOT_SHARE))
    recommended = graph.store_packed(graph.recommend_trust(edges, RECOMMENDATIONS))
    write_report(graph.with_rank(paid, "in_degree").select("rank", "id", "in_degree"), f"{out}/paid", ["rank"])
    write_report(graph.with_rank(hot, "out_degree").select("rank", "id", "out_degree"), f"{out}/hot", ["rank"])
    write_report(recommended.select("id", F.array_join(F.col("recommended").cast("array<string>"), " ").alias("recommended")),
                 f"{out}/recommended", ["id"], files=None)

    marks = (paid.select("id", F.lit("paid").alias("mark")).unionAll(trusted.select("id", F.lit("trusted")))
             .unionAll(hot.select("id", F.lit("hot"))).groupBy("id").agg(F.collect_set("mark").alias("marks")))
    has = [F.coalesce(F.array_contains("marks", m), F.lit(False)).alias(f"is_{m}") for m in ("paid", "trusted", "hot")]
    return (users.join(marks, "id", "left").join(recommended, "id", "left")
            .select("id", "in_degree", "out_degree", *has,
                    F.coalesce("recommended", F.array().cast("array<bigint>")).alias("recommended")))


def _skipped_rows(edges: DataFrame) -> DataFrame:
    return edges.agg(F.count(F.when(F.col("src").isNull() | F.col("dst").isNull(), True))
                     .alias("n_skipped"))


def trust_paid_reviewers_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Rank users by incoming trust and write the 50 most trusted as one
    report file ordered by rank; the count of skipped null-end rows is stored
    beside it."""
    out = out or work_dir(spark, "trust_paid_reviewers")
    edges = trust_edges(spark, base)
    _skipped_rows(edges).write.option("header", True).csv(f"{out}/skipped")
    top = graph.with_rank(graph.top_k(graph.in_degrees(edges), "in_degree", TOP_K), "in_degree")
    write_report(top.select("rank", "id", "in_degree"), f"{out}/report", ["rank"])
    return read_report(spark, f"{out}/report", "rank int, id bigint, in_degree bigint")


def trust_hot_list_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Trusted users are the top 3% by in-degree; write the top 5% of those
    with out-edges, by out-degree, as one report file ordered by rank."""
    out = out or work_dir(spark, "trust_hot_list")
    hot = graph.with_rank(graph.hot_list(trust_edges(spark, base), TRUST_SHARE, HOT_SHARE), "out_degree")
    write_report(hot.select("rank", "id", "out_degree"), f"{out}/report", ["rank"])
    return read_report(spark, f"{out}/report", "rank int, id bigint, out_degree bigint")


def trust_recommend_job(spark: SparkSession, base: str, out: str | None = None,
                        files: int = 1) -> DataFrame:
    """Up to ten recommendations per user, written as a report ordered by id
    (ids joined by spaces in the file, an array in the returned table)."""
    out = out or work_dir(spark, "trust_recommend")
    recs = graph.recommend_trust(trust_edges(spark, base), RECOMMENDATIONS)
    text = recs.select("id", F.array_join(F.col("recommended").cast("array<string>"), " ").alias("recommended"))
    write_report(text, f"{out}/report", ["id"], files=files)
    back = read_report(spark, f"{out}/report", "id bigint, recommended string")
    return back.select("id", F.split("recommended", " ").cast("array<bigint>").alias("recommended"))


# --- Reference SQL (DuckDB) -------------------------------------------------

EDGES_CTE = """
edges AS (SELECT src, dst FROM trust_edges WHERE src IS NOT NULL AND dst IS NOT NULL),
de AS (SELECT DISTINCT src, dst FROM edges),
v AS (SELECT src AS id FROM edges UNION SELECT dst AS id FROM edges),
ind AS (SELECT dst AS id, count(*) AS in_degree FROM edges GROUP BY dst),
outd AS (SELECT src AS id, count(*) AS out_degree FROM edges GROUP BY src),
trusted AS (
  SELECT id, in_degree FROM (
    SELECT id, in_degree, row_number() OVER (ORDER BY in_degree DESC, id DESC) AS rn FROM ind) r
  WHERE rn <= (SELECT floor(count(*) * 0.03 + 0.5) FROM v)
),
active AS (SELECT o.id, o.out_degree FROM outd o JOIN trusted t ON o.id = t.id),
hot AS (
  SELECT id, out_degree, rn AS rank FROM (
    SELECT id, out_degree, row_number() OVER (ORDER BY out_degree DESC, id DESC) AS rn FROM active) r
  WHERE rn <= (SELECT floor(count(*) * 0.05 + 0.5) FROM active)
),
walks AS (SELECT a.src, a.dst AS mid, b.dst FROM de a JOIN de b ON a.dst = b.src),
cand AS (
  SELECT DISTINCT w.src, w.dst FROM walks w
  WHERE w.src <> w.dst AND NOT EXISTS (SELECT 1 FROM de WHERE de.src = w.src AND de.dst = w.dst)
)
"""

GRAPH_VERTICES_SQL = "WITH" + EDGES_CTE + "SELECT id FROM v"
VERTEX_COUNT_SQL = "WITH" + EDGES_CTE + "SELECT count(*) AS n_vertices FROM v"
IN_DEGREES_SQL = "WITH" + EDGES_CTE + "SELECT id, in_degree FROM ind"
OUT_DEGREES_SQL = "WITH" + EDGES_CTE + "SELECT id, out_degree FROM outd"
TOP_TRUSTED_SQL = "WITH" + EDGES_CTE + "SELECT id, in_degree FROM ind ORDER BY in_degree DESC, id DESC LIMIT 50"
TOP_TRUSTED_FRACTION_SQL = "WITH" + EDGES_CTE + "SELECT id, in_degree FROM trusted"
IN_DEGREE_HISTOGRAM_SQL = "WITH" + EDGES_CTE + """
SELECT in_degree, count(*) AS n_users,
       CAST(sum(count(*)) OVER (ORDER BY in_degree DESC) AS BIGINT) AS n_at_least
FROM ind GROUP BY in_degree
"""
FLAG_TRUSTED_SQL = "WITH" + EDGES_CTE + """
SELECT v.id, t.id IS NOT NULL AS is_trusted FROM v LEFT JOIN trusted t ON v.id = t.id
"""
TRUSTED_OUT_DEGREES_SQL = "WITH" + EDGES_CTE + "SELECT id, out_degree FROM active"
HOT_LIST_SQL = "WITH" + EDGES_CTE + "SELECT id FROM hot"
IN_NEIGHBORS_SQL = "WITH" + EDGES_CTE + """
SELECT v.id, coalesce(l.by, CAST([] AS BIGINT[])) AS trusted_by
FROM v LEFT JOIN (SELECT dst, list_sort(list(src)) AS by FROM de GROUP BY dst) l ON v.id = l.dst
"""
TWO_HOP_PAIRS_SQL = "WITH" + EDGES_CTE + "SELECT DISTINCT src, dst FROM walks"
HOP_DISTANCES_SQL = "WITH" + EDGES_CTE + """
SELECT src, dst, CAST(min(hops) AS INTEGER) AS hops FROM (
  SELECT src, dst, 1 AS hops FROM de UNION ALL SELECT src, dst, 2 AS hops FROM walks) h
GROUP BY src, dst
"""
TRUST_CANDIDATES_SQL = "WITH" + EDGES_CTE + "SELECT src, dst FROM cand"
RECOMMEND_TRUST_SQL = "WITH" + EDGES_CTE + """
SELECT src AS id, list_sort(list(dst)) AS recommended FROM (
  SELECT src, dst, row_number() OVER (PARTITION BY src ORDER BY dst) AS rn FROM cand) r
WHERE rn <= 10 GROUP BY src
"""
CANDIDATE_PATH_COUNTS_SQL = "WITH" + EDGES_CTE + """
SELECT w.src, w.dst, count(DISTINCT w.mid) AS n_paths FROM walks w JOIN cand c
  ON w.src = c.src AND w.dst = c.dst GROUP BY w.src, w.dst
"""
MUTUAL_TRUST_PAIRS_SQL = "WITH" + EDGES_CTE + """
SELECT a.src AS user_a, a.dst AS user_b FROM de a JOIN de b ON a.src = b.dst AND a.dst = b.src
WHERE a.src < a.dst
"""
RECOMMEND_TRUSTED_REVIEWERS_SQL = "WITH" + EDGES_CTE + """
SELECT id, CAST(rank AS INTEGER) AS rank, recommended, in_degree FROM (
  SELECT c.src AS id, c.dst AS recommended, t.in_degree,
         row_number() OVER (PARTITION BY c.src ORDER BY t.in_degree DESC, c.dst DESC) AS rank
  FROM cand c JOIN trusted t ON c.dst = t.id) r
WHERE rank <= 10
"""
EDGE_VALIDATION_REPORT_SQL = "WITH" + EDGES_CTE + """
SELECT (SELECT count(*) FROM trust_edges) AS n_rows,
       (SELECT count(*) FROM trust_edges WHERE src IS NULL OR dst IS NULL) AS n_null_end,
       (SELECT count(*) FROM edges WHERE src = dst) AS n_self_loops,
       (SELECT count(*) FROM edges) - (SELECT count(*) FROM de) AS n_repeats,
       (SELECT count(*) FROM de) AS n_edges,
       (SELECT count(*) FROM v) AS n_users
"""
TRUST_PAID_REVIEWERS_JOB_SQL = "WITH" + EDGES_CTE + """
SELECT CAST(row_number() OVER (ORDER BY in_degree DESC, id DESC) AS INTEGER) AS rank, id, in_degree
FROM ind ORDER BY in_degree DESC, id DESC LIMIT 50
"""
TRUST_HOT_LIST_JOB_SQL = "WITH" + EDGES_CTE + "SELECT CAST(rank AS INTEGER) AS rank, id, out_degree FROM hot"
TRUST_RECOMMEND_JOB_SQL = RECOMMEND_TRUST_SQL
HOP_DISTANCES_K_SQL = "WITH" + EDGES_CTE + """,
e AS (SELECT src, dst FROM de WHERE src <> dst),
p1 AS (SELECT src, dst FROM e),
p2 AS (SELECT DISTINCT a.src, b.dst FROM e a JOIN e b ON a.dst = b.src),
p3 AS (SELECT DISTINCT a.src, c.dst FROM e a JOIN e b ON a.dst = b.src JOIN e c ON b.dst = c.src),
allp AS (SELECT src, dst, 1 AS h FROM p1 UNION ALL SELECT src, dst, 2 FROM p2 UNION ALL SELECT src, dst, 3 FROM p3)
SELECT src, dst, CAST(min(h) AS INTEGER) AS hops FROM allp WHERE src <> dst GROUP BY src, dst
"""
TRUST_HUB_REPORT_SQL = "WITH" + EDGES_CTE + """,
total AS (SELECT count(*) AS n FROM edges),
fan_in AS (SELECT dst AS id, count(*) AS c FROM de GROUP BY dst),
fan_out AS (SELECT src AS id, count(*) AS c FROM de GROUP BY src)
SELECT i.id, i.in_degree, coalesce(o.out_degree, 0) AS out_degree,
       i.in_degree / (SELECT n FROM total) AS in_share,
       coalesce(fi.c, 0) * coalesce(fo.c, 0) AS walks_through
FROM ind i
LEFT JOIN outd o ON o.id = i.id
LEFT JOIN fan_in fi ON fi.id = i.id
LEFT JOIN fan_out fo ON fo.id = i.id
WHERE i.in_degree >= 0.002 * (SELECT n FROM total)
"""
TRUST_CLUSTERING_SQL = "WITH" + EDGES_CTE + """,
nb AS (SELECT src AS a, dst AS b FROM de WHERE src <> dst UNION SELECT dst, src FROM de WHERE src <> dst),
sizes AS (SELECT a AS id, count(*) AS n FROM nb GROUP BY a),
closed AS (
  SELECT x.a AS id, count(*) AS n FROM nb x JOIN nb y ON x.a = y.a AND x.b < y.b
  WHERE EXISTS (SELECT 1 FROM nb z WHERE z.a = x.b AND z.b = y.b) GROUP BY x.a
)
SELECT v.id, coalesce(s.n, 0) AS n_neighbors, coalesce(c.n, 0) AS n_triangles,
       CASE WHEN s.n > 1 THEN 2.0 * coalesce(c.n, 0) / (s.n * (s.n - 1)) ELSE 0.0 END::DOUBLE AS clustering
FROM v LEFT JOIN sizes s ON s.id = v.id LEFT JOIN closed c ON c.id = v.id
"""
SHARED_AUDIENCE_SQL = "WITH" + EDGES_CTE + """,
aud AS (SELECT src, dst FROM de WHERE src <> dst),
sizes AS (SELECT dst, count(*) AS n FROM aud GROUP BY dst),
pairs AS (
  SELECT a.dst AS id, b.dst AS other, count(*) AS n_shared
  FROM aud a JOIN aud b ON a.src = b.src AND a.dst <> b.dst GROUP BY a.dst, b.dst HAVING count(*) > 1
),
alike AS (
  SELECT id, other, n_shared, n_shared::DOUBLE / (x.n + y.n - n_shared) AS similarity
  FROM pairs JOIN sizes x ON x.dst = id JOIN sizes y ON y.dst = other
)
SELECT id, CAST(rank AS INTEGER) AS rank, other, n_shared, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY similarity DESC, other DESC) AS rank FROM alike) r
WHERE rank <= 10
"""
RECOMMENDATION_HOLDOUT_SQL = """
WITH e AS (
  SELECT DISTINCT src, dst, (((src % 5) + 5) % 5 + ((dst % 5) + 5) % 5) IN (0, 5) AS hidden
  FROM trust_edges WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
),
known AS (SELECT src, dst FROM e WHERE NOT hidden),
hidden AS (SELECT src, dst FROM e WHERE hidden),
cand AS (
  SELECT a.src, b.dst, count(*) AS paths FROM known a JOIN known b ON a.dst = b.src
  WHERE a.src <> b.dst AND a.src IN (SELECT src FROM hidden)
    AND NOT EXISTS (SELECT 1 FROM known k WHERE k.src = a.src AND k.dst = b.dst)
  GROUP BY a.src, b.dst
),
scored AS (SELECT c.*, (SELECT count(*) FROM known k WHERE k.dst = c.dst) AS trusted FROM cand c),
ranked AS (
  SELECT 'smallest_id' AS ranking, src, dst, row_number() OVER (PARTITION BY src ORDER BY dst) AS r FROM scored
  UNION ALL
  SELECT 'most_paths', src, dst, row_number() OVER (PARTITION BY src ORDER BY paths DESC, dst DESC) FROM scored
  UNION ALL
  SELECT 'most_trusted', src, dst, row_number() OVER (PARTITION BY src ORDER BY trusted DESC, dst DESC) FROM scored
),
found AS (
  SELECT r.ranking, count(*) AS n, count(h.src) AS hits
  FROM ranked r LEFT JOIN hidden h ON h.src = r.src AND h.dst = r.dst WHERE r <= 10 GROUP BY r.ranking
),
totals AS (SELECT count(DISTINCT src) AS users, count(*) AS n FROM hidden)
SELECT x.ranking, t.users AS n_users, t.n AS n_hidden, coalesce(f.n, 0) AS n_recommended, coalesce(f.hits, 0) AS n_hits,
       CASE WHEN f.n > 0 THEN f.hits / f.n ELSE 0.0 END::DOUBLE AS precision,
       CASE WHEN t.n > 0 THEN coalesce(f.hits, 0) / t.n ELSE 0.0 END::DOUBLE AS recall
FROM (SELECT unnest(['smallest_id', 'most_paths', 'most_trusted']) AS ranking) x
CROSS JOIN totals t LEFT JOIN found f ON f.ranking = x.ranking
"""
TRUST_NETWORK_SQL = "WITH" + EDGES_CTE + """,
recs AS (
  SELECT src AS id, list(dst ORDER BY dst) AS recommended
  FROM (SELECT *, row_number() OVER (PARTITION BY src ORDER BY dst) AS r FROM cand) WHERE r <= 10 GROUP BY src
)
SELECT v.id, coalesce(i.in_degree, 0) AS in_degree, coalesce(o.out_degree, 0) AS out_degree,
       v.id IN (SELECT id FROM ind ORDER BY in_degree DESC, id DESC LIMIT 50) AS is_paid,
       v.id IN (SELECT id FROM trusted) AS is_trusted, v.id IN (SELECT id FROM hot) AS is_hot,
       coalesce(r.recommended, []) AS recommended
FROM v LEFT JOIN ind i ON i.id = v.id LEFT JOIN outd o ON o.id = v.id LEFT JOIN recs r ON r.id = v.id
"""
PAID_REVIEWER_AUDIT_SQL = "WITH" + EDGES_CTE + """,
paid AS (SELECT id, row_number() OVER (ORDER BY in_degree DESC, id DESC) AS r FROM ind),
others AS (SELECT src, dst FROM de WHERE src <> dst),
n AS (SELECT dst AS id, count(*) AS n FROM others GROUP BY dst),
clean AS (SELECT id, row_number() OVER (ORDER BY n DESC, id DESC) AS r FROM n)
SELECT i.id, CAST(CASE WHEN p.r <= 50 THEN p.r END AS INTEGER) AS paid_rank, CAST(CASE WHEN c.r <= 50 THEN c.r END AS INTEGER) AS clean_rank,
       i.in_degree, coalesce(n.n, 0) AS n_trusters, i.in_degree - coalesce(n.n, 0) - s.n AS n_repeats, s.n AS n_self,
       (SELECT count(*) FROM others a JOIN others b ON a.src = b.dst AND a.dst = b.src WHERE a.dst = i.id) AS n_mutual,
       (SELECT count(*) FROM others a WHERE a.dst = i.id AND (SELECT count(*) FROM others b WHERE b.src = a.src) = 1) AS n_single
FROM ind i JOIN paid p ON p.id = i.id LEFT JOIN clean c ON c.id = i.id LEFT JOIN n ON n.id = i.id
CROSS JOIN LATERAL (SELECT count(*) AS n FROM trust_edges t WHERE t.src = i.id AND t.dst = i.id) s
WHERE p.r <= 50 OR c.r <= 50
"""
