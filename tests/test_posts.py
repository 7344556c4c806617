"""Post text, places and sentiment on hand-worked posts."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from plexus.operators import posts as P
from plexus.sources import feed as feed_source
from plexus.sources.lookups import Lookups

STOP = "this and not all the but very".split()
LEXICON = {"good": "1.9", "great": "3.1", "love": "3.0", ":-)": "1.3", "bad": "-2.5",
           "awful": "-2.0", "hate": "-3.0"}

# text, processed, compound, sentiment
TEXT_CASES = [
    ("RT @u1 This is GREAT :-) #Topic https://example.com/P?id=1", "great :-) #topic", 0.7506, "positive"),
    ("a really bad idea #topic", "really bad idea #topic", -0.5849, "negative"),
    ("not good at all #topic", "good #topic", 0.4404, "positive"),
    ("never good #topic", "never good #topic", -0.3412, "negative"),
    ("never good, so awful! #topic", "never good awful #topic", 0.0191, "positive"),
    ("love and hate #topic", "love hate #topic", 0.0, "neutral"),
    ("café opens in 2024 #topic", "caf opens #topic", 0.0, "neutral"),
    ("rated 3.5, good good #Topical", "rated 3.5 good good #topical", 0.7003, "positive"),
    ("see http://example.com/a#topic", "see #topic", 0.0, "neutral"),
]


@pytest.fixture
def lookups(spark):
    gaz = spark.createDataFrame([(" Paris ", 1, 48.9, 2.35), ("paris", 2, 0.0, 0.0),
                                 ("Lyon", 1, 45.7, 4.8), ("lyon", 1, 45.0, 4.0)],
                                "place string, priority int, lat double, lon double")
    lex = spark.createDataFrame([(k, Decimal(v)) for k, v in LEXICON.items()],
                                "token string, valence decimal(6,3)")
    words = spark.createDataFrame([("stop", w) for w in STOP] + [("negator", "never"),
                                                                  ("booster", "really")],
                                  "list_name string, word string")
    return Lookups(gazetteer=gaz, lexicon=lex, word_lists=words)


def posts(spark, texts, place="paris"):
    return spark.createDataFrame([(str(i), t, place) for i, t in enumerate(texts)],
                                 "post_id string, text string, place string")


def test_processed_text_and_scores(spark, lookups):
    df = P.score(P.with_text(posts(spark, [c[0] for c in TEXT_CASES]), lookups.stop_words), lookups)
    got = {r.post_id: (r.processed, r.compound, r.sentiment) for r in df.collect()}
    for i, (_, processed, compound, sentiment) in enumerate(TEXT_CASES):
        assert got[str(i)] == (processed, compound, sentiment)


def test_a_large_lexicon_changes_no_score(spark, lookups):
    texts = P.with_text(posts(spark, [c[0] for c in TEXT_CASES]), lookups.stop_words)
    more = spark.range(10_000).select(F.concat(F.lit("unusedword"), "id").alias("token"),
                                      F.lit(Decimal("1.5")).cast("decimal(6,3)").alias("valence"))
    large = Lookups(lookups.gazetteer, lookups.lexicon.select("token", "valence").union(more), lookups.word_lists)
    assert (sorted((r.post_id, r.compound) for r in P.score(texts, large).collect())
            == sorted((r.post_id, r.compound) for r in P.score(texts, lookups).collect()))


def test_worked_example_negation_reaches_both_words(spark, lookups):
    lex = spark.createDataFrame([("good", Decimal("1.8")), ("awful", Decimal("-2.1"))],
                                "token string, valence decimal(6,3)")
    lk = Lookups(lookups.gazetteer, lex, lookups.word_lists)
    df = spark.createDataFrame([("1", "never good awful")], "post_id string, processed string")
    s = 0.222
    assert P.score(df, lk).first().compound == round(s / (s * s + 15) ** 0.5, 4)


def test_emoticon_stripping_only_takes_standalone_pieces(spark, lookups):
    df = P.with_text(posts(spark, [":) good (: x:) :-( <3 ok http://a.b/c :/"]), lookups.stop_words,
                     strip_emoticons=True)
    assert df.first().clean == " good  x:)   ok  "


def test_gazetteer_best_candidate_and_geocode(spark, lookups):
    resolved = {r.place_key: (r.priority, r.lat, r.lon)
                for r in P.resolve_gazetteer(lookups.gazetteer).collect()}
    assert resolved == {"paris": (1, 48.9, 2.35), "lyon": (1, 45.0, 4.0)}
    conflicts = P.gazetteer_conflicts(lookups.gazetteer).collect()
    assert [(r.place_key, r.candidates, r.points) for r in conflicts] == [("lyon", 2, 2)]
    df = spark.createDataFrame([("1", "  PARIS "), ("2", "   "), ("3", None), ("4", "paris, lyon"),
                                ("5", "")], "post_id string, place string")
    got = P.geocode(df, P.resolve_gazetteer(lookups.gazetteer)).collect()
    assert [(r.post_id, r.place_key, r.lat) for r in got] == [("1", "paris", 48.9)]


def test_documents_and_views(spark, lookups):
    kept = P.kept_posts(posts(spark, [c[0] for c in TEXT_CASES]), lookups, "#topic")
    docs = P.to_documents(kept, F.lit(None).cast("timestamp"))
    # the "#other" style posts are absent; all cases above mention #topic
    assert docs.count() == len(TEXT_CASES)
    assert docs.first().location == [2.35, 48.9]
    grid = P.post_map_grid(docs).first()
    assert (grid.cell_lat, grid.cell_lon, grid.n) == (45.0, 0.0, len(TEXT_CASES))
    assert grid.n == grid.positive + grid.negative + grid.neutral
    neg = P.post_map(docs, "negative").first()
    assert (neg.lat, neg.lon, neg.n) == (48.9, 2.35, 2)


def test_feed_classification(spark):
    # made-up feed messages: a post, notices, broken and incomplete payloads
    msgs = ['{"id_str": "1", "text": "hi", "user": {"screen_name": "a", "location": "x"}}',
            '{"text": "no id", "user": {}}', '{"limit": {"track": 1}}',
            '{"delete": {"status": {"id_str": "1"}}}', '{"text": null, "user": {}}',
            '{"text": "x", "user": "bob"}', '{"text": "trunc', '[1, 2]',
            '{"id_str": "1", "text": "hi", "user": {"screen_name": "a", "location": "x"}}']
    feed = spark.createDataFrame([(i, None, m) for i, m in enumerate(msgs)],
                                 "feed_offset bigint, received_at timestamp, payload string")
    kinds = [r.kind for r in feed_source.classify(feed).orderBy("feed_offset").collect()]
    assert kinds == ["post", "post", "limit", "delete", "reject", "reject", "reject", "reject", "post"]
    posts_ = {r.post_id: r.feed_offset for r in feed_source.decode_posts(feed).collect()}
    assert posts_["1"] == 0 and len(posts_) == 2
    assert [r.post_id for r in feed_source.deleted_ids(feed).collect()] == ["1"]
