"""Post-feed jobs run as batch queries over the whole feed table.

The sentiment documents here equal what the streaming job lands, however
the feed is split into micro-batches: each post is decoded from its first
delivery and the keep/score decisions depend only on the post itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plexus.functions import text as _T
from plexus.operators import accounts
from plexus.operators import feed as FD
from plexus.operators import posts as P
from plexus.session import work_path
from plexus.sinks.reports import quarantined
from plexus.sources import feed as feed_source
from plexus.sources.lookups import read_lookups
from plexus.sources.tables import read_raw, read_table

HASHTAG = P.DEFAULT_HASHTAG


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw(spark, tables_dir, "post_feed")


def posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per post_id, from its first delivery."""
    return feed_source.decode_posts(feed(spark, tables_dir))


def feed_rejects(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Write the messages that are neither a usable post nor a known notice to quarantine."""
    return quarantined(feed_source.feed_rejects(feed(spark, tables_dir)), quarantine_path or work_path(spark, "feed-rejects"))


def feed_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FD.redeliveries(feed_source.post_deliveries(feed(spark, tables_dir)))


def _texts(spark: SparkSession, tables_dir: str, strip_emoticons: bool = False) -> DataFrame:
    lookups = read_lookups(spark, tables_dir)
    return P.with_text(posts(spark, tables_dir), lookups.stop_words, strip_emoticons)


def post_text_processing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _texts(spark, tables_dir).select("post_id", "tweet", "clean", "tokens", "processed")


def strip_emoticons_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _texts(spark, tables_dir, strip_emoticons=True).select("post_id", "clean", "processed")


def gazetteer_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.resolve_gazetteer(read_table(spark, tables_dir, "gazetteer"))


def gazetteer_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.gazetteer_conflicts(read_table(spark, tables_dir, "gazetteer"))


def geocode_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    located = P.geocode(posts(spark, tables_dir), gazetteer_resolution(spark, tables_dir))
    return located.select("post_id", "place", "place_key", "lat", "lon")


def score_post_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    lookups = read_lookups(spark, tables_dir)
    texts = P.with_text(posts(spark, tables_dir), lookups.stop_words)
    return P.score(texts, lookups).select("post_id", "processed", "compound", "sentiment")


def mentioned_account_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account that posts mention: how many do, split by their sentiment."""
    lookups = read_lookups(spark, tables_dir)
    return accounts.mention_sentiment(P.score(P.with_text(posts(spark, tables_dir), lookups.stop_words), lookups))


def account_posting_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much, how repetitively and how steadily each account posts."""
    return accounts.posting_profile(posts(spark, tables_dir).withColumn("tweet", _T.normalize(F.col("text"))))


def kept_posts(spark: SparkSession, tables_dir: str, hashtag: str = HASHTAG) -> DataFrame:
    """Located posts on the hashtag with their text, place and score."""
    return P.kept_posts(posts(spark, tables_dir), read_lookups(spark, tables_dir), hashtag)


def documents(spark: SparkSession, tables_dir: str, hashtag: str = HASHTAG) -> DataFrame:
    return P.to_documents(kept_posts(spark, tables_dir, hashtag))


def sentiment_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.sentiment_table(documents(spark, tables_dir))


def post_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.post_map(documents(spark, tables_dir))


def negative_post_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.post_map(documents(spark, tables_dir), "negative")


def positive_post_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.post_map(documents(spark, tables_dir), "positive")


def post_map_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.post_map_grid(documents(spark, tables_dir))


def place_sentiment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.place_sentiment_summary(kept_posts(spark, tables_dir))


def hourly_sentiment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.hourly_sentiment_counts(kept_posts(spark, tables_dir))


def approx_distinct_posters_by_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    located = P.geocode(posts(spark, tables_dir), gazetteer_resolution(spark, tables_dir))
    return P.approx_distinct_posters(located)


def feed_message_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FD.message_profile(feed(spark, tables_dir))


def feed_delivery_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FD.delivery_lag(posts(spark, tables_dir))


def hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FD.hashtag_counts(_texts(spark, tables_dir))


def top_posters(spark: SparkSession, tables_dir: str, hashtag: str = HASHTAG, k: int = 20) -> DataFrame:
    return FD.top_posters(_texts(spark, tables_dir), hashtag, k)


def unresolved_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FD.unresolved_places(posts(spark, tables_dir), gazetteer_resolution(spark, tables_dir))


def feed_posts_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts, located posts and posts on the tag per day of delivery and language."""
    return FD.posts_by_language(_texts(spark, tables_dir), gazetteer_resolution(spark, tables_dir),
                                HASHTAG)


def top_unscored_words(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    return FD.top_unscored_words(_texts(spark, tables_dir), read_table(spark, tables_dir, "lexicon"),
                                 read_table(spark, tables_dir, "word_lists"), k)


def _sql_text(pattern: str) -> str:
    """A regular expression as a SQL string literal."""
    return "'" + pattern.replace("'", "''") + "'"


# Equivalent SQL (DuckDB) over the input tables. Words are scored
# relationally (one row per word, self-joined to its three predecessors)
# rather than with array functions.
_STOP = "(SELECT word FROM word_lists WHERE list_name = 'stop' AND word IS NOT NULL)"


def _feed_cte(strip_emoticons: bool = False) -> str:
    clean = ("regexp_replace(regexp_replace(tweet, " + _sql_text(_T.MENTION) + ", '', 'g'), "
             + _sql_text(_T.URL) + ", '', 'g')")
    if strip_emoticons:
        emoticon = "(" + "|".join([_T.EMOTICON_EYES_FIRST, _T.EMOTICON_MOUTH_FIRST,
                                   _T.EMOTICON_HEART]) + ")"
        clean = ("array_to_string(list_transform(string_split(" + clean + ", ' '), lambda p: "
                 "CASE WHEN regexp_full_match(p, " + _sql_text(emoticon) + ") THEN '' ELSE p END), ' ')")
    return f"""
raw AS (SELECT feed_offset, received_at, payload,
               CASE WHEN json_valid(payload) THEN payload END AS j FROM post_feed),
kinds AS (SELECT *, CASE
            WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.text') = 'VARCHAR'
                 AND json_type(j, '$.user') = 'OBJECT' THEN 'post'
            WHEN json_type(j) = 'OBJECT' AND json_exists(j, '$.limit') THEN 'limit'
            WHEN json_type(j) = 'OBJECT' AND json_exists(j, '$.delete') THEN 'delete'
            ELSE 'reject' END AS kind FROM raw),
deliveries AS (
    SELECT coalesce(json_extract_string(j, '$.id_str'), 'sha256:' || sha256(payload)) AS post_id,
           feed_offset, timezone('UTC', received_at) AS received_at,
           CASE WHEN regexp_matches(json_extract_string(j, '$.created_at'), '^[A-Z][a-z]{{2}} ')
                THEN timezone('UTC', try_strptime(substr(json_extract_string(j, '$.created_at'), 5),
                                                  '%b %d %H:%M:%S %z %Y')) END AS created_at,
           json_extract_string(j, '$.user.screen_name') AS screen_name,
           json_extract_string(j, '$.user.location') AS place,
           json_extract_string(j, '$.text') AS text, json_extract_string(j, '$.lang') AS lang
    FROM kinds WHERE kind = 'post'),
posts AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY post_id
                                                                  ORDER BY feed_offset) AS rn
                                     FROM deliveries) WHERE rn = 1),
tweets AS (SELECT post_id, trim(regexp_replace(regexp_replace(text, {_sql_text(_T.NON_ASCII)}, '', 'g'),
                                               {_sql_text(_T.SPACE_RUN)}, ' ', 'g')) AS tweet
           FROM posts),
cleaned AS (SELECT post_id, tweet, {clean} AS clean FROM tweets),
tokenized AS (SELECT post_id, tweet, clean,
                     regexp_extract_all(clean, {_sql_text(_T.TOKEN)}) AS tokens FROM cleaned),
token_rows AS (SELECT post_id, lower(unnest(tokens)) AS t, generate_subscripts(tokens, 1) AS i
               FROM tokenized),
kept_tokens AS (SELECT post_id, string_agg(t, ' ' ORDER BY i) AS processed FROM token_rows
                WHERE length(t) >= 3 AND NOT regexp_full_match(t, '[0-9]+') AND t NOT IN {_STOP}
                GROUP BY post_id),
texts AS (SELECT k.post_id, k.tweet, k.clean, k.tokens, coalesce(p.processed, '') AS processed
          FROM tokenized k LEFT JOIN kept_tokens p ON p.post_id = k.post_id),
words AS (SELECT post_id, unnest(ws) AS w, generate_subscripts(ws, 1) AS i
          FROM (SELECT post_id, string_split(processed, ' ') AS ws FROM texts)),
flagged AS (SELECT w.*, w.w IN (SELECT word FROM word_lists WHERE list_name = 'booster') AS booster,
                   w.w IN (SELECT word FROM word_lists WHERE list_name = 'negator') AS negator
            FROM words w),
contexts AS (SELECT x.post_id, x.i, x.w,
                    sum(CASE WHEN p.booster THEN CASE x.i - p.i WHEN 1 THEN 0.293 WHEN 2 THEN 0.27835
                                                     ELSE 0.2637 END ELSE 0 END) AS push,
                    coalesce(bool_or(p.negator), false) AS negated
             FROM words x LEFT JOIN flagged p ON p.post_id = x.post_id AND p.i BETWEEN x.i - 3 AND x.i - 1
             GROUP BY x.post_id, x.i, x.w),
adjusted AS (SELECT c.post_id,
                    CASE WHEN l.valence IS NULL OR l.valence = 0 THEN 0
                         ELSE (CASE WHEN l.valence > 0 THEN l.valence + c.push ELSE l.valence - c.push END)
                              * CASE WHEN c.negated THEN -0.74 ELSE 1 END END AS a
             FROM contexts c LEFT JOIN lexicon l ON l.token = c.w),
sums AS (SELECT post_id, CAST(sum(a) AS DOUBLE) AS s FROM adjusted GROUP BY post_id),
scores AS (SELECT post_id, round(s / sqrt(s * s + 15), 4) AS compound FROM sums),
labelled AS (SELECT t.*, s.compound,
                    CASE WHEN s.compound > 0 THEN 'positive' WHEN s.compound < 0 THEN 'negative'
                         ELSE 'neutral' END AS sentiment
             FROM texts t JOIN scores s ON s.post_id = t.post_id),
resolved AS (SELECT place_key, priority, lat, lon FROM (
                 SELECT lower(trim(place)) AS place_key, priority, lat, lon,
                        row_number() OVER (PARTITION BY lower(trim(place)) ORDER BY priority, lat, lon) AS rn
                 FROM gazetteer) WHERE rn = 1),
located AS (SELECT p.post_id, p.place, r.place_key, r.lat, r.lon, p.created_at, p.screen_name
            FROM posts p JOIN resolved r ON r.place_key = lower(trim(p.place))
            WHERE p.place IS NOT NULL AND lower(trim(p.place)) <> ''),
kept AS (SELECT l.*, g.place_key, g.lat, g.lon, g.created_at FROM labelled l
         JOIN located g ON g.post_id = l.post_id
         WHERE contains(l.processed, '#transitnow')),
docs AS (SELECT post_id, tweet, sentiment, [lon, lat] AS location FROM kept)
"""


FEED_CTE = _feed_cte()


def _q(body: str, strip_emoticons: bool = False) -> str:
    return "WITH " + _feed_cte(strip_emoticons) + body


FEED_REJECTS_SQL = _q("SELECT feed_offset, payload FROM kinds WHERE kind = 'reject'")
FEED_REDELIVERIES_SQL = _q("""
SELECT post_id, count(*) AS deliveries, min(feed_offset) AS first_offset, max(feed_offset) AS last_offset
FROM deliveries GROUP BY post_id HAVING count(*) >= 2""")
POST_TEXT_PROCESSING_SQL = _q("SELECT post_id, tweet, clean, tokens, processed FROM texts")
STRIP_EMOTICONS_TEXT_SQL = _q("SELECT post_id, clean, processed FROM texts", strip_emoticons=True)
GAZETTEER_RESOLUTION_SQL = _q("SELECT * FROM resolved")
GAZETTEER_CONFLICTS_SQL = """
WITH g AS (SELECT lower(trim(place)) AS place_key, priority, lat, lon FROM gazetteer),
best AS (SELECT place_key, min(priority) AS priority FROM g GROUP BY place_key)
SELECT g.place_key, g.priority, count(*) AS candidates, count(DISTINCT (g.lat, g.lon)) AS points
FROM g JOIN best b ON b.place_key = g.place_key AND b.priority = g.priority
GROUP BY g.place_key, g.priority HAVING count(*) >= 2"""
GEOCODE_POSTS_SQL = _q("SELECT post_id, place, place_key, lat, lon FROM located")
SCORE_POST_SENTIMENT_SQL = _q("SELECT post_id, processed, compound, sentiment FROM labelled")
SENTIMENT_TABLE_SQL = _q("SELECT tweet, sentiment, count(*) AS n FROM docs GROUP BY tweet, sentiment")
POST_MAP_SQL = _q("SELECT location[2] AS lat, location[1] AS lon, count(*) AS n FROM docs GROUP BY 1, 2")
NEGATIVE_POST_MAP_SQL = _q("""
SELECT location[2] AS lat, location[1] AS lon, count(*) AS n FROM docs
WHERE sentiment = 'negative' GROUP BY 1, 2""")
POSITIVE_POST_MAP_SQL = _q("""
SELECT location[2] AS lat, location[1] AS lon, count(*) AS n FROM docs
WHERE sentiment = 'positive' GROUP BY 1, 2""")
POST_MAP_GRID_SQL = _q("""
SELECT floor(location[2] / 5.0) * 5.0 AS cell_lat, floor(location[1] / 5.0) * 5.0 AS cell_lon,
       count(*) AS n, count(*) FILTER (WHERE sentiment = 'positive') AS positive,
       count(*) FILTER (WHERE sentiment = 'negative') AS negative,
       count(*) FILTER (WHERE sentiment = 'neutral') AS neutral
FROM docs GROUP BY 1, 2""")
PLACE_SENTIMENT_SUMMARY_SQL = _q("""
SELECT place_key, count(*) AS posts, count(*) FILTER (WHERE sentiment = 'positive') AS positive,
       count(*) FILTER (WHERE sentiment = 'negative') AS negative,
       count(*) FILTER (WHERE sentiment = 'neutral') AS neutral, avg(compound) AS mean_compound
FROM kept GROUP BY place_key""")
HOURLY_SENTIMENT_COUNTS_SQL = _q("""
SELECT date_trunc('hour', created_at) AS hour, sentiment, count(*) AS n FROM kept
WHERE created_at IS NOT NULL GROUP BY 1, 2""")
FEED_MESSAGE_PROFILE_SQL = _q("""
, firsts AS (SELECT post_id, min(feed_offset) AS first_offset FROM deliveries GROUP BY post_id),
marked AS (SELECT k.feed_offset, k.received_at, k.kind,
                  k.kind = 'post' AND k.feed_offset > f.first_offset AS redelivery
           FROM kinds k LEFT JOIN deliveries d ON d.feed_offset = k.feed_offset
           LEFT JOIN firsts f ON f.post_id = d.post_id)
SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, count(*) AS messages,
       count(*) FILTER (WHERE kind = 'post') AS posts, count(*) FILTER (WHERE kind = 'limit') AS limits,
       count(*) FILTER (WHERE kind = 'delete') AS deletions,
       count(*) FILTER (WHERE kind = 'reject') AS rejects,
       count(*) FILTER (WHERE redelivery) AS redeliveries
FROM marked GROUP BY 1""")
FEED_DELIVERY_LAG_SQL = _q("""
, lags AS (SELECT CAST(created_at AS DATE) AS day,
                  (epoch_us(received_at) - epoch_us(created_at)) / 1e6 AS lag
           FROM posts WHERE created_at IS NOT NULL)
SELECT day, count(*) AS posts, count(*) FILTER (WHERE lag > 60) AS late_posts, max(lag) AS max_lag,
       median(lag) AS median_lag FROM lags GROUP BY day""")
HASHTAG_COUNTS_SQL = _q("""
SELECT t AS hashtag, count(DISTINCT post_id) AS posts
FROM (SELECT post_id, lower(unnest(tokens)) AS t FROM texts)
WHERE starts_with(t, '#') AND length(t) >= 2 GROUP BY t""")
TOP_POSTERS_SQL = _q("""
SELECT * FROM (SELECT row_number() OVER (ORDER BY count(DISTINCT t.post_id) DESC, p.screen_name) AS rank,
                      p.screen_name, count(DISTINCT t.post_id) AS posts
               FROM texts t JOIN posts p ON p.post_id = t.post_id
               WHERE contains(t.processed, '#transitnow') AND p.screen_name IS NOT NULL
               GROUP BY p.screen_name) WHERE rank <= 20""")
UNRESOLVED_PLACES_SQL = _q("""
SELECT lower(trim(place)) AS place_key, count(DISTINCT post_id) AS posts FROM posts
WHERE place IS NOT NULL AND lower(trim(place)) <> ''
  AND lower(trim(place)) NOT IN (SELECT place_key FROM resolved) GROUP BY 1""")
TOP_UNSCORED_WORDS_SQL = _q("""
, known AS (SELECT token AS word FROM lexicon UNION
            SELECT word FROM word_lists WHERE list_name IN ('negator', 'booster'))
SELECT * FROM (SELECT row_number() OVER (ORDER BY count(*) DESC, w) AS rank, w AS word,
                      count(*) AS occurrences
               FROM words WHERE w <> '' AND w NOT IN (SELECT word FROM known WHERE word IS NOT NULL)
               GROUP BY w) WHERE rank <= 50""")
FEED_POSTS_BY_LANGUAGE_SQL = _q("""
SELECT CAST(p.received_at AS DATE) AS day, p.lang, count(*) AS posts,
       count(*) FILTER (WHERE r.place_key IS NOT NULL AND lower(trim(p.place)) <> '') AS located,
       count(*) FILTER (WHERE contains(t.processed, '#transitnow')) AS on_topic
FROM posts p JOIN texts t ON t.post_id = p.post_id
LEFT JOIN resolved r ON r.place_key = lower(trim(p.place))
GROUP BY 1, 2""")
MENTIONED_ACCOUNT_SENTIMENT_SQL = _q(r"""
, mentions AS (SELECT DISTINCT l.post_id, l.sentiment,
                      lower(unnest(regexp_extract_all(' ' || replace(t.tweet, '@', ' @@'),
                                                      '[^A-Za-z0-9_] @@([A-Za-z0-9_]+)|^ +@@([A-Za-z0-9_]+)', 0))) AS found
               FROM labelled l JOIN texts t ON t.post_id = l.post_id),
named AS (SELECT DISTINCT post_id, sentiment, regexp_extract(found, '@@([a-z0-9_]+)', 1) AS account FROM mentions)
SELECT account, count(*) AS posts, count(*) FILTER (WHERE sentiment = 'positive') AS positive,
       count(*) FILTER (WHERE sentiment = 'negative') AS negative,
       count(*) FILTER (WHERE sentiment = 'neutral') AS neutral
FROM named GROUP BY account""")
ACCOUNT_POSTING_PROFILE_SQL = _q("""
, named AS (SELECT p.screen_name, p.created_at, t.tweet, p.post_id FROM posts p JOIN texts t ON t.post_id = p.post_id
            WHERE p.screen_name IS NOT NULL),
gaps AS (SELECT screen_name, epoch(created_at) - lag(epoch(created_at)) OVER (
                    PARTITION BY screen_name ORDER BY created_at) AS gap
         FROM named WHERE created_at IS NOT NULL),
medians AS (SELECT screen_name, median(gap) AS median_gap FROM gaps GROUP BY screen_name)
SELECT n.screen_name, count(*) AS posts, count(DISTINCT tweet) AS distinct_tweets,
       count(DISTINCT date_trunc('hour', created_at)) AS active_hours, any_value(m.median_gap) AS median_gap
FROM named n LEFT JOIN medians m ON m.screen_name = n.screen_name GROUP BY n.screen_name""")
