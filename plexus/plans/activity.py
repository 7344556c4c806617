"""Jobs that look for patterns in the post feed: places, sittings, hashtags and deletions.

The two stream jobs run to the end of the feed here; for a live job use the
``start_*`` functions of ``plexus.streaming.feed_jobs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plexus.operators import activity, places, retractions
from plexus.operators import feed as FD
from plexus.plans import posts
from plexus.session import work_path
from plexus.sources.files import exists
from plexus.sources.lookups import read_lookups
from plexus.sources.tables import read_feed_stream, read_table
from plexus.streaming import feed_jobs

SESSION_PARTS = "screen_name STRING, day DATE, started TIMESTAMP, ended TIMESTAMP, posts BIGINT, score BIGINT"
HASHTAG_HOURS = "hour TIMESTAMP, hashtag STRING, posts BIGINT"


def _landed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


def suggest_place_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The known place that each unresolved location probably means."""
    names = posts.gazetteer_resolution(spark, tables_dir)
    return places.suggest_names(FD.unresolved_places(posts.posts(spark, tables_dir), names), names)


def sentiment_hot_spots(spark: SparkSession, tables_dir: str, radius_km: float = 1000.0) -> DataFrame:
    """How negative the documents within ``radius_km`` of each point are."""
    return places.hot_spots(posts.documents(spark, tables_dir), radius_km)


def retracted_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every deleted post as it stood when it was deleted."""
    return retractions.retracted_posts(read_table(spark, tables_dir, "post_revisions"), read_lookups(spark, tables_dir))


def account_sessions(spark: SparkSession, tables_dir: str, gap_seconds: int = feed_jobs.SESSION_GAP_SECONDS) -> DataFrame:
    """Each account's posts in sittings, from the feed as a stream."""
    base = work_path(spark, "account-sessions")
    feed_jobs.start_account_sessions(read_feed_stream(spark, tables_dir), read_lookups(spark, tables_dir), f"{base}/parts",
                                     f"{base}/checkpoint", gap_seconds, run_to_end=True).awaitTermination()
    return activity.sessions(_landed(spark, f"{base}/parts", SESSION_PARTS), gap_seconds)


def trending_hashtags(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per hour, the hashtags used more than in the day before, from the feed as a stream."""
    base = work_path(spark, "trending-hashtags")
    feed_jobs.start_hashtag_hours(read_feed_stream(spark, tables_dir), f"{base}/hours", f"{base}/checkpoint",
                                  run_to_end=True).awaitTermination()
    return activity.trending(_landed(spark, f"{base}/hours", HASHTAG_HOURS), k)


def hashtag_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts per hashtag and day, week or month; writes the daily summaries and reads nothing else."""
    path = work_path(spark, "hashtag-days")
    summaries = activity.daily_reach(posts.posts(spark, tables_dir))
    summaries.write.parquet(path)
    return activity.reach(spark.read.schema(summaries.schema).parquet(path))


# Equivalent SQL (DuckDB) over the input tables.
_FEED = "WITH " + posts.FEED_CTE
_TAGS = _FEED + """
, tags AS (SELECT DISTINCT post_id, lower(t) AS hashtag FROM (SELECT post_id, unnest(tokens) AS t FROM texts)
           WHERE starts_with(t, '#') AND length(t) >= 2)"""

SENTIMENT_HOT_SPOTS_SQL = _FEED + """
, points AS (SELECT location[2] AS lat, location[1] AS lon, count(*) AS n, count(*) FILTER (WHERE sentiment = 'negative') AS bad
             FROM docs GROUP BY 1, 2),
share AS (SELECT sum(bad) / sum(n) AS p FROM points),
around AS (SELECT a.lat, a.lon, CAST(sum(b.n) AS BIGINT) AS posts, CAST(sum(b.bad) AS BIGINT) AS negative FROM points a JOIN points b
           ON 2 * 6371 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ** 2 + cos(radians(a.lat)) * cos(radians(b.lat))
                                             * sin(radians(b.lon - a.lon) / 2) ** 2))) <= 1000
           GROUP BY a.lat, a.lon)
SELECT lat, lon, posts, negative,
       CASE WHEN p > 0 AND p < 1 THEN round((negative - posts * p) / sqrt(posts * p * (1 - p)), 6) END AS score
FROM around, share"""

ACCOUNT_SESSIONS_SQL = _FEED + """
, timed AS (SELECT p.screen_name, p.created_at, l.compound,
                   p.created_at - lag(p.created_at) OVER (PARTITION BY p.screen_name ORDER BY p.created_at) AS gap
            FROM posts p JOIN labelled l ON l.post_id = p.post_id
            WHERE p.screen_name IS NOT NULL AND p.created_at IS NOT NULL),
numbered AS (SELECT *, count(*) FILTER (WHERE gap > INTERVAL 30 MINUTES)
                       OVER (PARTITION BY screen_name ORDER BY created_at) AS nth FROM timed)
SELECT screen_name, min(created_at) AS started, max(created_at) AS ended, count(*) AS posts,
       CASE sign(sum(CAST(compound AS DECIMAL(18, 4)))) WHEN 1 THEN 'positive' WHEN -1 THEN 'negative' ELSE 'neutral' END AS sentiment
FROM numbered GROUP BY screen_name, nth"""

TRENDING_HASHTAGS_SQL = _TAGS + """
, used AS (SELECT date_trunc('hour', p.created_at) AS hour, t.hashtag, count(*) AS posts
           FROM posts p JOIN tags t ON t.post_id = p.post_id WHERE p.created_at IS NOT NULL GROUP BY 1, 2),
means AS (SELECT u.hour, u.hashtag, u.posts, coalesce(sum(o.posts), 0) / 24 AS past_mean
          FROM used u LEFT JOIN used o ON o.hashtag = u.hashtag AND o.hour < u.hour AND o.hour >= u.hour - INTERVAL 24 HOURS
          GROUP BY 1, 2, 3),
scored AS (SELECT *, round((posts - past_mean) / sqrt(past_mean + 1), 6) AS score FROM means)
SELECT * FROM (SELECT hour, row_number() OVER (PARTITION BY hour ORDER BY score DESC, posts DESC, hashtag) AS rank,
                      hashtag, posts, past_mean, score
               FROM scored WHERE score > 0 AND hour >= (SELECT date_trunc('hour', min(created_at)) + INTERVAL 24 HOURS FROM posts))
WHERE rank <= 10"""

#: With the exact number of accounts, which the job estimates.
HASHTAG_REACH_SQL = _TAGS + """
, days AS (SELECT t.hashtag, CAST(p.created_at AS DATE) AS day, p.screen_name FROM posts p JOIN tags t ON t.post_id = p.post_id
           WHERE p.created_at IS NOT NULL AND p.screen_name IS NOT NULL),
units AS (SELECT *, 'day' AS unit, day AS first_day FROM days UNION ALL SELECT *, 'week', date_trunc('week', day) FROM days
          UNION ALL SELECT *, 'month', date_trunc('month', day) FROM days)
SELECT hashtag, unit, CAST(first_day AS DATE) AS first_day, count(*) AS posts, count(DISTINCT screen_name) AS posters
FROM units GROUP BY 1, 2, 3"""
