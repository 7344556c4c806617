"""Deleted posts: what they said when they were deleted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plexus.operators import posts as P
from plexus.sources import feed as feed_source
from plexus.sources.lookups import Lookups


def retracted_posts(feed: DataFrame, lookups: Lookups) -> DataFrame:
    """``post_id, deleted_at, revision, tweet, sentiment, lifetime`` of every post that a notice names.

    The first notice counts. A post is shown in its highest revision that had
    arrived by then, and of several deliveries of it in the first; what comes
    after the notice changes nothing. ``lifetime`` is in seconds. Where no
    version had arrived, only ``post_id`` and ``deleted_at`` are known.
    """
    messages = feed_source.classify(feed)
    notices = (messages.where(F.col("deleted_id").isNotNull()).groupBy(F.col("deleted_id").alias("post_id"))
               .agg(F.min(F.struct("feed_offset", "received_at")).alias("notice")))
    version = F.struct("revision", "text", "created_at")
    newest = F.struct((-F.col("revision")).alias("newest"), "feed_offset")
    shown = (messages.where(F.col("id_str").isNotNull())
             .select(F.col("id_str").alias("post_id"), "feed_offset", "revision", "text", "created_at").join(notices, "post_id")
             .where(F.col("feed_offset") < F.col("notice.feed_offset"))
             .groupBy("post_id").agg(F.min_by(version, newest).alias("shown")))
    posts = notices.join(shown, "post_id", "left").select("post_id", F.col("notice.received_at").alias("deleted_at"), "shown.*")
    scored = P.score(P.with_text(posts, lookups.stop_words), lookups)
    lifetime = (F.unix_micros("deleted_at") - F.unix_micros("created_at")) / F.lit(1e6)
    return scored.select("post_id", "deleted_at", "revision", "tweet", F.when(F.col("revision").isNotNull(), F.col("sentiment"))
                         .alias("sentiment"), lifetime.alias("lifetime"))
