"""Accounts of the post feed: how they post, and how others talk about them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plexus.operators.stats import min_max_median

#: An @ that follows no letter, digit or underscore, and the name after it.
MENTION = r"(?<![A-Za-z0-9_])@([A-Za-z0-9_]+)"


def mention_sentiment(scored: DataFrame) -> DataFrame:
    """Per mentioned account: posts that mention it, split by sentiment.

    ``scored`` has one row a post with ``tweet`` and ``sentiment``. Accounts
    are lowercased, and a post counts once for each account it mentions.
    """
    names = F.transform(F.regexp_extract_all("tweet", F.lit(MENTION), 1), F.lower)
    mentions = scored.select("sentiment", F.explode(F.array_distinct(names)).alias("account"))
    return mentions.groupBy("account").agg(
        F.count(F.lit(1)).alias("posts"),
        *[F.count(F.when(F.col("sentiment") == s, 1)).alias(s) for s in ("positive", "negative", "neutral")])


def posting_gaps(posts: DataFrame) -> DataFrame:
    """``screen_name, gap, n``: seconds from a post to the account's next, and how often.

    An account's posts are put in order day by day, and then its days, so that
    no task sorts all posts of an account that never rests.
    """
    moments = (posts.where(F.col("created_at").isNotNull())
               .groupBy("screen_name", F.to_date("created_at").alias("day"), F.unix_seconds("created_at").alias("at"))
               .agg(F.count(F.lit(1)).alias("n")))
    in_day = Window.partitionBy("screen_name", "day").orderBy("at")
    days = moments.groupBy("screen_name", "day").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    by_day = Window.partitionBy("screen_name").orderBy("day")
    one = F.lit(1).cast("bigint").alias("n")
    return (moments.select("screen_name", (F.col("at") - F.lag("at").over(in_day)).alias("gap"), one)
            .union(days.select("screen_name", (F.col("first") - F.lag("last").over(by_day)).alias("gap"), one))
            .where(F.col("gap").isNotNull())
            .union(moments.where(F.col("n") > 1)
                   .select("screen_name", F.lit(0).cast("bigint").alias("gap"), (F.col("n") - 1).alias("n"))))


def posting_profile(texts: DataFrame) -> DataFrame:
    """Per account: posts, distinct texts, hours with a post, and the median gap between posts.

    ``texts`` has one row a post with ``screen_name, tweet, created_at``; posts
    without an account are left out, and those without a time count only as
    posts and texts.
    """
    named = texts.where(F.col("screen_name").isNotNull())
    counts = named.groupBy("screen_name").agg(
        F.count(F.lit(1)).alias("posts"), F.count_distinct("tweet").alias("distinct_tweets"),
        F.count_distinct(F.date_trunc("hour", "created_at")).alias("active_hours"))
    medians = min_max_median(posting_gaps(named), "gap", ["screen_name"], count="n")
    return (counts.join(medians, "screen_name", "left")
            .select("screen_name", "posts", "distinct_tweets", "active_hours", F.col("median").alias("median_gap")))
