"""When accounts post and which hashtags rise, from partial results that can be merged.

A stream lands one small summary of each micro-batch. The functions here make
the summaries and merge them, in whatever order the posts arrived.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plexus.functions import text as T

SCORE_UNITS = 10_000  # compound scores have four decimals
PAST_HOURS = 24
#: Registers of a sketch, as a power of two; the standard error is about 0.8 %.
SKETCH_SIZE = 14


def hashtags(text: Column) -> Column:
    """The distinct lowercased hashtags of a raw text."""
    tokens = T.tokenize(T.scrub(T.normalize(text)))
    return F.array_distinct(F.transform(F.filter(tokens, lambda t: t.startswith("#") & (F.length(t) >= 2)), F.lower))


def _joined(parts: DataFrame, gap_seconds: int, *keys: str) -> DataFrame:
    """``parts`` with those of a key at most ``gap_seconds`` apart made one."""
    order = Window.partitionBy(*keys).orderBy("started")
    reached = F.max("ended").over(order.rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.coalesce(F.unix_micros("started") - F.unix_micros(reached) > gap_seconds * 1_000_000, F.lit(True))
    return (parts.withColumn("fresh", fresh.cast("int"))
            .withColumn("nth", F.sum("fresh").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*keys, "nth").agg(F.min("started").alias("started"), F.max("ended").alias("ended"),
                                       F.sum("posts").alias("posts"), F.sum("score").alias("score")).drop("nth"))


def session_parts(scored: DataFrame, gap_seconds: int) -> DataFrame:
    """``screen_name, day, started, ended, posts, score``: sittings within a day of creation.

    ``scored`` has one row a post with its ``compound``. Posts without an account
    or a time are left out.
    """
    posts = (scored.where(F.col("screen_name").isNotNull() & F.col("created_at").isNotNull())
             .select("screen_name", F.to_date("created_at").alias("day"), F.col("created_at").alias("started"),
                     F.col("created_at").alias("ended"), F.lit(1).cast("bigint").alias("posts"),
                     F.round(F.col("compound") * SCORE_UNITS).cast("bigint").alias("score")))
    return _joined(posts, gap_seconds, "screen_name", "day")


def sessions(parts: DataFrame, gap_seconds: int) -> DataFrame:
    """``screen_name, started, ended, posts, sentiment``: each account's sittings.

    Parts are joined day by day first, so that no task puts all posts of an
    account that never rests in order. The sentiment is that of all posts of the
    sitting together.
    """
    days = _joined(parts, gap_seconds, "screen_name", "day")
    whole = _joined(days, gap_seconds, "screen_name")
    mood = F.when(F.col("score") > 0, "positive").when(F.col("score") < 0, "negative").otherwise("neutral")
    return whole.select("screen_name", "started", "ended", "posts", mood.alias("sentiment"))


def hourly_hashtags(posts: DataFrame) -> DataFrame:
    """``hour, hashtag, posts``: how many of these posts use a hashtag, by hour of creation.

    A null hashtag counts all posts of the hour. Posts without a time are left out.
    """
    tags = F.concat(F.array(F.lit(None).cast("string")), hashtags(F.col("text")))
    return (posts.where(F.col("created_at").isNotNull())
            .select(F.date_trunc("hour", "created_at").alias("hour"), F.explode(tags).alias("hashtag"))
            .groupBy("hour", "hashtag").agg(F.count(F.lit(1)).alias("posts")))


def trending(counts: DataFrame, k: int = 10) -> DataFrame:
    """``hour, rank, hashtag, posts, past_mean, score``: per hour, the k hashtags that rose most.

    ``counts`` are those of :func:`hourly_hashtags`, in any number of parts. The
    score compares an hour with the mean of the 24 before it; the first 24 hours
    of all posts have no past and no rows.
    """
    counts = (counts.groupBy("hour", "hashtag").agg(F.sum("posts").alias("posts"))
              .withColumn("at", F.floor(F.unix_seconds("hour") / 3600)))
    start = counts.agg(F.min("at")).first()[0] or 0
    past = Window.partitionBy("hashtag").orderBy("at").rangeBetween(-PAST_HOURS, -1)
    mean = F.coalesce(F.sum("posts").over(past), F.lit(0)) / F.lit(float(PAST_HOURS))
    score = F.round((F.col("posts") - F.col("past_mean")) / F.sqrt(F.col("past_mean") + 1), 6)
    order = Window.partitionBy("hour").orderBy(F.desc("score"), F.desc("posts"), "hashtag")
    return (counts.where(F.col("hashtag").isNotNull())
            .withColumn("past_mean", mean).withColumn("score", score)
            .where((F.col("at") >= start + PAST_HOURS) & (F.col("score") > 0))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("hour", F.col("rank").cast("bigint").alias("rank"), "hashtag", "posts", "past_mean", "score"))


def daily_reach(posts: DataFrame) -> DataFrame:
    """``hashtag, day, posts, posters``: a summary of who uses each hashtag on a day.

    ``posters`` is a sketch of the distinct accounts. Summaries of other posts of
    the same day can be added later.
    """
    return (posts.where(F.col("created_at").isNotNull() & F.col("screen_name").isNotNull())
            .select(F.explode(hashtags(F.col("text"))).alias("hashtag"), F.to_date("created_at").alias("day"), "screen_name")
            .groupBy("hashtag", "day").agg(F.count(F.lit(1)).alias("posts"),
                                           F.hll_sketch_agg("screen_name", SKETCH_SIZE).alias("posters")))


def reach(summaries: DataFrame) -> DataFrame:
    """``hashtag, unit, first_day, posts, posters`` per day, week and month, from daily summaries."""
    units = F.array(*[F.struct(F.lit(unit).alias("unit"), F.trunc("day", unit).alias("first_day")) if unit != "day"
                      else F.struct(F.lit(unit).alias("unit"), F.col("day").alias("first_day")) for unit in ("day", "week", "month")])
    return (summaries.select("hashtag", "posts", "posters", F.inline(units)).groupBy("hashtag", "unit", "first_day")
            .agg(F.sum("posts").alias("posts"), F.hll_sketch_estimate(F.hll_union_agg("posters")).alias("posters")))
