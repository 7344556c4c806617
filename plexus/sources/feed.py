"""The raw post feed: JSON messages into posts, notices and rejects.

Each payload is parsed once into a VARIANT and classified:

* ``post``: a JSON object whose ``text`` is a string and ``user`` an object
  (JSON null counts as missing);
* ``limit``: otherwise, an object with a key ``limit`` (rate notice);
* ``delete``: otherwise, an object with a key ``delete`` (deletion notice);
* ``reject``: everything else, including invalid or truncated JSON.

The classification is a pure projection, so it runs unchanged on a batch
table or on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plexus.functions.columns import with_computed

POST, LIMIT, DELETE, REJECT = "post", "limit", "delete", "reject"

# created_at looks like 'Mon Mar 02 14:03:11 +0000 2026'; the weekday name is
# checked for shape and skipped, the rest is parsed.
CREATED_AT_SHAPE = r"^[A-Z][a-z]{2} "
CREATED_AT_FORMAT = "MMM dd HH:mm:ss Z yyyy"

POST_COLUMNS = ["post_id", "feed_offset", "received_at", "created_at", "screen_name",
                "place", "text", "lang"]


def _variant_type(v: str, path: str) -> Column:
    """SQL type name of the JSON value at ``path`` (VOID for JSON null)."""
    return F.expr(f"schema_of_variant(try_variant_get({v}, '{path}', 'variant'))")


def _has_key(v: str, path: str) -> Column:
    return F.expr(f"try_variant_get({v}, '{path}', 'variant') IS NOT NULL")


def _string_at(v: str, path: str) -> Column:
    return F.expr(f"try_variant_get({v}, '{path}', 'string')")


def parse_created_at(text: Column) -> Column:
    """Parse the feed's created_at text as UTC; null when missing or unparseable."""
    return F.when(text.rlike(CREATED_AT_SHAPE),
                  F.try_to_timestamp(F.substring(text, 5, 200), F.lit(CREATED_AT_FORMAT)))


def classify(feed: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Add ``kind`` and, for posts, the typed post fields.

    ``post_id`` is the post's ``id_str``; a post without one gets a stable
    id derived from its payload, so redeliveries share it. ``revision`` counts
    the edits of a post and is 0 where it is missing.
    """
    v = "__v"
    parsed = with_computed(feed, **{v: F.expr(f"try_parse_json({payload_col})")})
    is_object = parsed[v].isNotNull() & F.col(payload_col).rlike(r"^[ \t\n\r]*\{")
    is_post = (is_object & (_variant_type(v, "$.text") == "STRING")
               & F.coalesce(_variant_type(v, "$.user").startswith("OBJECT"), F.lit(False)))
    kind = (F.when(is_post, F.lit(POST))
            .when(is_object & _has_key(v, "$.limit"), F.lit(LIMIT))
            .when(is_object & _has_key(v, "$.delete"), F.lit(DELETE))
            .otherwise(F.lit(REJECT)))
    post = F.col("kind") == POST
    derived_id = F.concat(F.lit("sha256:"), F.sha2(F.col(payload_col), 256))
    deleted_id = F.when(is_object & (_variant_type(v, "$.delete.status.id_str") == "STRING"),
                        _string_at(v, "$.delete.status.id_str"))
    return (with_computed(parsed, kind=kind)
            .withColumn("post_id", F.when(post, F.coalesce(_string_at(v, "$.id_str"), derived_id)))
            .withColumn("id_str", F.when(post, _string_at(v, "$.id_str")))
            .withColumn("revision", F.when(post, F.coalesce(
                F.expr(f"try_variant_get({v}, '$.revision', 'bigint')"), F.lit(0).cast("bigint"))))
            .withColumn("created_at", F.when(post, parse_created_at(_string_at(v, "$.created_at"))))
            .withColumn("screen_name", F.when(post, _string_at(v, "$.user.screen_name")))
            .withColumn("place", F.when(post, _string_at(v, "$.user.location")))
            .withColumn("text", F.when(post, _string_at(v, "$.text")))
            .withColumn("lang", F.when(post, _string_at(v, "$.lang")))
            .withColumn("deleted_id", deleted_id)
            .drop(v))


def post_deliveries(feed: DataFrame) -> DataFrame:
    """Every message that is a post, redeliveries included."""
    return classify(feed).where(F.col("kind") == POST).select(*POST_COLUMNS)


def first_deliveries(deliveries: DataFrame) -> DataFrame:
    """One row per post_id: its delivery with the smallest feed_offset.

    Posts are sorted once, after the shuffle, and carry only the columns that
    are read later.
    """
    order = Window.partitionBy("post_id").orderBy("feed_offset")
    return (deliveries.withColumn("__delivery", F.row_number().over(order))
            .where(F.col("__delivery") == 1).drop("__delivery"))


def decode_posts(feed: DataFrame) -> DataFrame:
    """The posts table of a whole feed: one typed row per post_id."""
    return first_deliveries(post_deliveries(feed)).select(*POST_COLUMNS)


def feed_rejects(feed: DataFrame) -> DataFrame:
    """Messages that are neither a usable post nor a known notice."""
    return classify(feed).where(F.col("kind") == REJECT).select("feed_offset", "payload")


def deleted_ids(feed: DataFrame) -> DataFrame:
    """Distinct post ids named by deletion notices (``delete.status.id_str``)."""
    return (classify(feed).where(F.col("deleted_id").isNotNull())
            .select(F.col("deleted_id").alias("post_id")).distinct())
