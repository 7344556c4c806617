"""Friend-graph jobs over the raw friend-list lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plexus.operators import communities
from plexus.operators import graph as G
from plexus.session import work_path
from plexus.sinks.reports import land_table, quarantined
from plexus.sources import friends as src
from plexus.sources.tables import read_raw

TOP_PAIRS = 10
TOP_FRIENDS = 3


def friend_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw(spark, tables_dir, "friend_lines")


def listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.friend_edges(friend_lines(spark, tables_dir))


def load_friend_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land one cleaned, merged friend set per user with at least one friend.

    The table and the rejected lines are written to the shared work folder.
    """
    lines = friend_lines(spark, tables_dir)
    return land_table(src.friend_sets(src.friend_edges(lines)), src.line_rejects(lines), work_path(spark, "friend-sets"))


def friend_line_rejects(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Write the lines without exactly one tab (after trailing tabs) to quarantine, as given."""
    return quarantined(src.line_rejects(friend_lines(spark, tables_dir)), quarantine_path or work_path(spark, "friend-rejects"))


def friend_graph_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """lines, rejected, users, friendships and one-sided listings, in one row."""
    lines = friend_lines(spark, tables_dir)
    edges = src.friend_edges(lines)
    counts = src.check_lines(lines).agg(
        F.count(F.lit(1)).alias("lines"), F.count(F.when(~F.col("valid"), 1)).alias("rejected"))
    users = edges.select("user_id").distinct().agg(F.count(F.lit(1))).scalar()
    friendships = G.friendships(edges).agg(F.count(F.lit(1))).scalar()
    one_sided = G.one_sided(edges).agg(F.count(F.lit(1))).scalar()
    return counts.select(F.col("lines").cast("bigint"), F.col("rejected").cast("bigint"),
                         users.cast("bigint").alias("users"),
                         friendships.cast("bigint").alias("friendships"),
                         one_sided.cast("bigint").alias("one_sided"))


def mutual_friend_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.mutual_counts(listings(spark, tables_dir))


def top_friend_pairs(spark: SparkSession, tables_dir: str, k: int = TOP_PAIRS) -> DataFrame:
    """The k friendships sharing the most friends, ranked."""
    return G.top_pairs(mutual_friend_counts(spark, tables_dir), k)


def mutual_friends(spark: SparkSession, tables_dir: str, u: str | None = None,
                   v: str | None = None) -> DataFrame:
    """Common friends of users u and v; by default the top-ranked friendship."""
    edges = listings(spark, tables_dir)
    if u is None or v is None:
        top = G.top_pairs(G.mutual_counts(edges), 1).first()
        if top is None:
            return G.mutual_friends(edges, "", "")
        u, v = top.user_a, top.user_b
    return G.mutual_friends(edges, u, v)


def mutual_friend_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.mutual_lists(listings(spark, tables_dir))


def user_core_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How deeply each user is embedded in the friend graph."""
    return communities.core_numbers(G.friendships(listings(spark, tables_dir)))


def friend_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The community of every user with a friendship."""
    return communities.communities(G.friendships(listings(spark, tables_dir)))


def one_sided_friendships(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.one_sided(listings(spark, tables_dir))


def triangle_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.triangle_total(G.friendships(listings(spark, tables_dir)))


def top_friends_per_user(spark: SparkSession, tables_dir: str, k: int = TOP_FRIENDS) -> DataFrame:
    return G.top_friends_per_user(mutual_friend_counts(spark, tables_dir), k)


def friend_recommendations(spark: SparkSession, tables_dir: str, k: int = TOP_PAIRS) -> DataFrame:
    """Per user, up to k non-friends ranked by friends in common."""
    return G.recommendations(G.friendships(listings(spark, tables_dir)), k)


def connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.connected_components(G.friendships(listings(spark, tables_dir)))


def local_clustering_coefficient(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.local_clustering(G.friendships(listings(spark, tables_dir)))


def friend_degree_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.degree_distribution(G.friendships(listings(spark, tables_dir)))


def mutual_count_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.mutual_count_distribution(mutual_friend_counts(spark, tables_dir))


def user_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How influential each user is, by who lists them and how influential those are."""
    return G.influence(listings(spark, tables_dir))


def degrees_of_separation(spark: SparkSession, tables_dir: str, source: str | None = None) -> DataFrame:
    """How many friendships away everyone is from ``source``, by default the most connected user."""
    fr = G.friendships(listings(spark, tables_dir))
    if source is None:
        source = G.most_connected(fr) or ""
    return G.distances(fr, source, work_path(spark, "distances"))


def campaign_seeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 users through whom a message reaches the most people, without telling anyone twice."""
    return G.campaign_seeds(G.friendships(listings(spark, tables_dir)), k=10)


# Equivalent SQL (DuckDB) over the input tables, stating what the jobs above
# return by a different route: plain edge self-joins instead of probing.
FRIEND_LISTINGS_CTE = r"""
body AS (SELECT regexp_replace(line, '\t+$', '') AS b FROM friend_lines),
valid AS (SELECT split_part(b, chr(9), 1) AS user_id, split_part(b, chr(9), 2) AS rest
          FROM body WHERE length(b) - length(replace(b, chr(9), '')) = 1),
edges AS (SELECT DISTINCT user_id, f AS friend_id
          FROM valid, unnest(string_split(rest, ',')) AS t(f)
          WHERE f <> '' AND f <> user_id),
fr AS (SELECT a.user_id AS user_a, a.friend_id AS user_b FROM edges a
       JOIN edges b ON a.user_id = b.friend_id AND a.friend_id = b.user_id
       WHERE a.user_id < a.friend_id),
counts AS (SELECT f.user_a, f.user_b, count(e2.friend_id) AS mutual_count
           FROM fr f LEFT JOIN edges e1 ON e1.user_id = f.user_a
           LEFT JOIN edges e2 ON e2.user_id = f.user_b AND e2.friend_id = e1.friend_id
           GROUP BY f.user_a, f.user_b),
both_dirs AS (SELECT user_a AS user_id, user_b AS friend_id FROM fr
              UNION ALL SELECT user_b, user_a FROM fr),
tri AS (SELECT f1.user_a AS x, f1.user_b AS y, f2.user_b AS z FROM fr f1
        JOIN fr f2 ON f2.user_a = f1.user_a AND f1.user_b < f2.user_b
        JOIN fr f3 ON f3.user_a = f1.user_b AND f3.user_b = f2.user_b)
"""

LOAD_FRIEND_LISTS_SQL = "WITH " + FRIEND_LISTINGS_CTE + """
SELECT user_id, list_sort(list(friend_id)) AS friends FROM edges GROUP BY user_id"""

FRIEND_LINE_REJECTS_SQL = r"""
SELECT line FROM friend_lines
WHERE length(regexp_replace(line, '\t+$', ''))
      - length(replace(regexp_replace(line, '\t+$', ''), chr(9), '')) <> 1"""

FRIEND_GRAPH_PROFILE_SQL = "WITH " + FRIEND_LISTINGS_CTE + """
SELECT (SELECT count(*) FROM friend_lines) AS lines,
       (SELECT count(*) FROM friend_lines) - (SELECT count(*) FROM body
         WHERE length(b) - length(replace(b, chr(9), '')) = 1) AS rejected,
       (SELECT count(DISTINCT user_id) FROM edges) AS users,
       (SELECT count(*) FROM fr) AS friendships,
       (SELECT count(*) FROM edges e WHERE NOT EXISTS (SELECT 1 FROM edges r
          WHERE r.user_id = e.friend_id AND r.friend_id = e.user_id)) AS one_sided"""

MUTUAL_FRIEND_COUNTS_SQL = "WITH " + FRIEND_LISTINGS_CTE + "SELECT * FROM counts"

TOP_FRIEND_PAIRS_SQL = "WITH " + FRIEND_LISTINGS_CTE + """
SELECT * FROM (SELECT row_number() OVER (ORDER BY mutual_count DESC, user_a, user_b) AS rank,
                      user_a, user_b, mutual_count FROM counts) WHERE rank <= 10"""

MUTUAL_FRIEND_LISTS_SQL = "WITH " + FRIEND_LISTINGS_CTE + """
SELECT f.user_a, f.user_b,
       coalesce(list_sort(list(e2.friend_id) FILTER (WHERE e2.friend_id IS NOT NULL)), []) AS mutual
FROM fr f LEFT JOIN edges e1 ON e1.user_id = f.user_a
LEFT JOIN edges e2 ON e2.user_id = f.user_b AND e2.friend_id = e1.friend_id
GROUP BY f.user_a, f.user_b"""

MUTUAL_FRIENDS_SQL = "WITH " + FRIEND_LISTINGS_CTE + """,
top AS (SELECT user_a, user_b FROM counts ORDER BY mutual_count DESC, user_a, user_b LIMIT 1)
SELECT t.user_a, t.user_b,
       coalesce((SELECT list_sort(list(e1.friend_id)) FROM edges e1 JOIN edges e2
                 ON e1.friend_id = e2.friend_id
                 WHERE e1.user_id = t.user_a AND e2.user_id = t.user_b), []) AS mutual
FROM top t"""

ONE_SIDED_FRIENDSHIPS_SQL = "WITH " + FRIEND_LISTINGS_CTE + """
SELECT user_id AS lister, friend_id AS listed FROM edges e
WHERE NOT EXISTS (SELECT 1 FROM edges r WHERE r.user_id = e.friend_id AND r.friend_id = e.user_id)"""

TRIANGLE_COUNT_SQL = "WITH " + FRIEND_LISTINGS_CTE + "SELECT count(*) AS triangles FROM tri"

TOP_FRIENDS_PER_USER_SQL = "WITH " + FRIEND_LISTINGS_CTE + """,
seen AS (SELECT user_a AS user_id, user_b AS friend_id, mutual_count FROM counts
         UNION ALL SELECT user_b, user_a, mutual_count FROM counts)
SELECT * FROM (SELECT user_id, row_number() OVER (PARTITION BY user_id
                      ORDER BY mutual_count DESC, friend_id) AS rank, friend_id, mutual_count
               FROM seen) WHERE rank <= 3"""

CONNECTED_COMPONENTS_SQL = "WITH RECURSIVE " + FRIEND_LISTINGS_CTE + """,
reach(user_id, component) AS (
    SELECT DISTINCT user_id, user_id FROM both_dirs
    UNION
    SELECT d.friend_id, r.component FROM reach r JOIN both_dirs d ON d.user_id = r.user_id),
labels AS (SELECT user_id, min(component) AS component FROM reach GROUP BY user_id)
SELECT user_id, component, count(*) OVER (PARTITION BY component) AS size FROM labels"""

LOCAL_CLUSTERING_COEFFICIENT_SQL = "WITH " + FRIEND_LISTINGS_CTE + """,
deg AS (SELECT user_id, count(*) AS degree FROM both_dirs GROUP BY user_id),
per AS (SELECT u AS user_id, count(*) AS triangles
        FROM (SELECT x AS u FROM tri UNION ALL SELECT y FROM tri UNION ALL SELECT z FROM tri)
        GROUP BY u)
SELECT d.user_id, d.degree, coalesce(p.triangles, 0) AS triangles,
       CASE WHEN d.degree > 1 THEN 2.0 * coalesce(p.triangles, 0) / (d.degree * (d.degree - 1)) END
           AS coefficient
FROM deg d LEFT JOIN per p ON p.user_id = d.user_id"""

FRIEND_DEGREE_DISTRIBUTION_SQL = "WITH " + FRIEND_LISTINGS_CTE + """
SELECT degree, count(*) AS users
FROM (SELECT user_id, count(*) AS degree FROM both_dirs GROUP BY user_id) GROUP BY degree"""

MUTUAL_COUNT_DISTRIBUTION_SQL = "WITH " + FRIEND_LISTINGS_CTE + """
SELECT mutual_count, count(*) AS friendships FROM counts GROUP BY mutual_count"""

FRIEND_RECOMMENDATIONS_SQL = "WITH " + FRIEND_LISTINGS_CTE + """,
shared AS (SELECT a.user_id AS u, b.user_id AS c, count(*) AS shared FROM both_dirs a
           JOIN both_dirs b ON a.friend_id = b.friend_id AND a.user_id <> b.user_id
           WHERE NOT EXISTS (SELECT 1 FROM both_dirs f WHERE f.user_id = a.user_id
                             AND f.friend_id = b.user_id)
           GROUP BY 1, 2)
SELECT * FROM (SELECT u AS user_id, row_number() OVER (PARTITION BY u ORDER BY shared DESC, c) AS rank,
                      c AS candidate, shared FROM shared) WHERE rank <= 10"""

DEGREES_OF_SEPARATION_SQL = "WITH RECURSIVE " + FRIEND_LISTINGS_CTE + """,
source AS (SELECT user_id FROM both_dirs GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1),
near(user_id, distance) AS (
    SELECT user_id, 0 FROM source
    UNION
    SELECT d.friend_id, n.distance + 1 FROM near n JOIN both_dirs d ON d.user_id = n.user_id
    WHERE n.distance < 30)
SELECT user_id, min(distance) AS distance FROM near GROUP BY user_id"""
