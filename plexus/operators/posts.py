"""Post operators: text, places, sentiment, documents and dashboard views.

Every function takes and returns a DataFrame and works the same on a batch
table or inside a micro-batch of the streaming jobs.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plexus.functions import sentiment as S
from plexus.functions import text as T
from plexus.functions.columns import with_computed
from plexus.sources.lookups import Lookups

DEFAULT_HASHTAG = "#transitnow"
GRID_CELL_DEGREES = 5.0
POSTERS_RELATIVE_SD = 0.01


def with_text(posts: DataFrame, stop_words: Iterable[str], strip_emoticons: bool = False) -> DataFrame:
    """Add ``tweet, clean, tokens, processed`` from ``text``."""
    out = (posts
           .withColumn("tweet", T.normalize(F.col("text")))
           .withColumn("clean", T.scrub(F.col("tweet"), strip_emoticons))
           .withColumn("tokens", T.tokenize(F.col("clean"))))
    return with_computed(out, processed=T.processed_text(T.filter_tokens(F.col("tokens"), stop_words)))


def on_topic(df: DataFrame, hashtag: str = DEFAULT_HASHTAG) -> DataFrame:
    """Posts whose processed text contains the lowercased tag as a substring."""
    return df.where(T.contains_hashtag(F.col("processed"), hashtag))


def place_key(place):
    """Lowercased place with surrounding spaces removed (tabs kept)."""
    return F.lower(F.trim(place))


def resolve_gazetteer(gazetteer: DataFrame) -> DataFrame:
    """One ``place_key, priority, lat, lon`` per key: best priority, then lat, lon."""
    best = F.min(F.struct("priority", "lat", "lon"))
    return (gazetteer.groupBy(place_key(F.col("place")).alias("place_key"))
            .agg(best.alias("b"))
            .select("place_key", "b.priority", "b.lat", "b.lon"))


def gazetteer_conflicts(gazetteer: DataFrame) -> DataFrame:
    """Keys whose best priority is shared by two or more rows."""
    g = gazetteer.withColumn("place_key", place_key(F.col("place")))
    best = g.groupBy("place_key").agg(F.min("priority").alias("priority"))
    top = g.join(best, ["place_key", "priority"])
    out = top.groupBy("place_key", "priority").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.count_distinct("lat", "lon").alias("points"))
    return out.where(F.col("candidates") >= 2).select(
        "place_key", F.col("priority").cast("int"), F.col("candidates").cast("bigint"),
        F.col("points").cast("bigint"))


def geocode(posts: DataFrame, resolved: DataFrame) -> DataFrame:
    """Posts whose place names a known key, with ``place_key, lat, lon`` added.

    The resolved gazetteer is a small dimension; Spark broadcasts it when
    its measured size is under the broadcast threshold.
    """
    keyed = (posts.where(F.col("place").isNotNull())
             .withColumn("place_key", place_key(F.col("place")))
             .where(F.col("place_key") != ""))
    return keyed.join(resolved.select("place_key", "lat", "lon"), "place_key")


def score(df: DataFrame, lookups: Lookups, key: str = "post_id") -> DataFrame:
    """Add ``compound`` and ``sentiment`` from ``processed``; ``key`` is unique in ``df``.

    Every word meets the lexicon in a join, whatever the lexicon's size, and the
    scores add up per ``key``. The row itself travels with its first word, so
    its text is processed once and needs no join back; words without a valence
    are dropped before the sum.
    """
    rest = [c for c in df.columns if c != key]
    words = S.word_contexts(S.split_words(F.coalesce("processed", F.lit(""))),
                            lookups.negators, lookups.boosters, F.struct(*rest))
    lexicon = (lookups.lexicon.where(F.col("token").isNotNull())
               .select(F.col("token").alias("word"), S.valence_units(F.col("valence")).alias("v")))
    scored = (df.select(key, F.inline(words)).join(lexicon, "word", "left")
              .where(F.col("row").isNotNull() | F.col("v").isNotNull())
              .groupBy(key).agg(F.first("row", ignorenulls=True).alias("row"),
                                F.sum(S.word_score(F.col("v"), F.col("push"), F.col("negated"))).alias("s"))
              .withColumn("compound", S.compound(F.col("s"))))
    return scored.select(*[key if c == key else F.col("row")[c].alias(c) for c in df.columns],
                         "compound", S.label(F.col("compound")).alias("sentiment"))


def kept_posts(posts: DataFrame, lookups: Lookups, hashtag: str = DEFAULT_HASHTAG) -> DataFrame:
    """Posts on the hashtag that are located, with text, place and score."""
    t = on_topic(with_text(posts, lookups.stop_words), hashtag)
    return score(geocode(t, resolve_gazetteer(lookups.gazetteer)), lookups)


def to_documents(kept: DataFrame, timestamp=None, extra: Sequence[str] = ()) -> DataFrame:
    """The sentiment document: location is ``[lon, lat]``, longitude first.

    ``timestamp`` defaults to the processing time of the query (of the
    micro-batch, in a stream); ``extra`` columns of ``kept`` ride along.
    """
    ts = F.current_timestamp() if timestamp is None else timestamp
    return kept.select("post_id", "tweet", "sentiment",
                       F.array(F.col("lon"), F.col("lat")).alias("location"),
                       ts.alias("timestamp"), *extra)


def sentiment_table(docs: DataFrame) -> DataFrame:
    return (docs.groupBy("tweet", "sentiment").agg(F.count(F.lit(1)).alias("n"))
            .select("tweet", "sentiment", F.col("n").cast("bigint")))


def post_map(docs: DataFrame, sentiment: str | None = None) -> DataFrame:
    """Documents per exact point, optionally of one sentiment only.

    The sentiment is tested inside the count rather than as a filter, so the
    test never gets pushed below the scoring into a second evaluation of it.
    """
    counted = F.lit(1) if sentiment is None else F.when(F.col("sentiment") == sentiment, 1)
    out = (docs.groupBy(F.col("location")[1].alias("lat"), F.col("location")[0].alias("lon"))
           .agg(F.count(counted).cast("bigint").alias("n")))
    return out if sentiment is None else out.where(F.col("n") > 0)


def post_map_grid(docs: DataFrame, cell: float = GRID_CELL_DEGREES) -> DataFrame:
    """Documents per grid cell, split by sentiment."""
    lat, lon = F.col("location")[1], F.col("location")[0]
    c = F.lit(float(cell))
    counted = docs.groupBy((F.floor(lat / c) * c).cast("double").alias("cell_lat"),
                           (F.floor(lon / c) * c).cast("double").alias("cell_lon"))
    return counted.agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        *[F.count(F.when(F.col("sentiment") == s, 1)).cast("bigint").alias(s)
          for s in ("positive", "negative", "neutral")])


def place_sentiment_summary(kept: DataFrame) -> DataFrame:
    return kept.groupBy("place_key").agg(
        F.count(F.lit(1)).cast("bigint").alias("posts"),
        *[F.count(F.when(F.col("sentiment") == s, 1)).cast("bigint").alias(s)
          for s in ("positive", "negative", "neutral")],
        F.avg("compound").cast("double").alias("mean_compound"))


def hourly_sentiment_counts(kept: DataFrame) -> DataFrame:
    """Documents per creation hour (event time) and sentiment."""
    return (kept.where(F.col("created_at").isNotNull())
            .groupBy(F.date_trunc("hour", F.col("created_at")).alias("hour"), "sentiment")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n")))


def approx_distinct_posters(located: DataFrame, rsd: float = POSTERS_RELATIVE_SD) -> DataFrame:
    """Located posts and an HyperLogLog++ estimate of distinct accounts per place."""
    return located.groupBy("place_key").agg(
        F.count(F.lit(1)).cast("bigint").alias("posts"),
        F.approx_count_distinct("screen_name", rsd).cast("bigint").alias("posters"))
