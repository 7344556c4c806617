"""Place suggestions, sittings, rising hashtags, reach and deleted posts, against plain computations."""

from __future__ import annotations

import datetime as dt
import json
import random

from plexus.operators import activity, places
from plexus.plans import activity as jobs
from plexus.plans import posts
from plexus.sources.tables import read_table
from tests.compare import assert_same, duck, duck_rows, spark_rows
from tests.conftest import data_dir


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain_suggestion(place: str, names: list[str]):
    pieces = [place] + ([p.strip(" ") for p in place.split(",")] if "," in place else [])
    fits = [(edits(p, n), turn, n) for turn, p in enumerate(pieces) if p for n in names
            if edits(p, n) <= (2 if len(p) >= 6 else 1 if len(p) >= 3 else 0)]
    return min(fits, default=None)


def test_suggestions_equal_a_comparison_with_every_name(spark):
    draw = random.Random(2)

    def word(most):
        return "".join(draw.choice("abé日") for _ in range(draw.randrange(most)))

    names = sorted({word(9) for _ in range(60)} | {"new abbey on the river", "ab", ""})
    unknown = {word(12) + draw.choice(["", "", ",", ", "]) + word(8) for _ in range(250)} | {
        "new abbey on the rivers", "new abey on te river", "nw aby on the river", "x,, ab ,"}
    unknown = sorted(unknown - set(names) - {""})
    found = places.suggest_names(spark.createDataFrame([(u, i) for i, u in enumerate(unknown)], "place_key STRING, posts BIGINT"),
                                 spark.createDataFrame([(n,) for n in names], "place_key STRING"))
    expected = [(u, i, plain_suggestion(u, names)) for i, u in enumerate(unknown)]
    expected = [(u, best[2], best[0], i) for u, i, best in expected if best]
    assert len(expected) > 50
    assert_same(spark_rows(found), expected)


def test_suggestions_for_the_feed(spark):
    folder = data_dir("odd")
    names = [r.place_key for r in posts.gazetteer_resolution(spark, folder).collect()]
    unresolved = posts.unresolved_places(spark, folder).collect()
    expected = [(r.place_key, r.posts, plain_suggestion(r.place_key, names)) for r in unresolved]
    assert_same(spark_rows(jobs.suggest_place_names(spark, folder)), [(p, b[2], b[0], n) for p, n, b in expected if b])


def test_hot_spots_reach_across_the_date_line_and_a_pole(spark):
    docs = [([179.9, 0.0], "negative"), ([-179.9, 0.0], "positive"), ([0.0, 89.0], "negative"), ([180.0, 89.0], "negative"),
            ([0.0, 0.0], "neutral")]
    found = places.hot_spots(spark.createDataFrame(docs, "location ARRAY<DOUBLE>, sentiment STRING"), 300)
    assert {(r.lat, r.lon): (r.posts, r.negative) for r in found.collect()} == {
        (0.0, 179.9): (2, 1), (0.0, -179.9): (2, 1), (89.0, 0.0): (2, 2), (89.0, 180.0): (2, 2), (0.0, 0.0): (1, 0)}
    calm = places.hot_spots(spark.createDataFrame(docs[1:2], "location ARRAY<DOUBLE>, sentiment STRING"))
    assert calm.first().score is None
    assert places.hot_spots(spark.createDataFrame([], "location ARRAY<DOUBLE>, sentiment STRING")).count() == 0


def test_late_posts_join_sittings_of_earlier_batches(spark):
    def scored(*minutes):
        rows = [("ann", dt.datetime(2026, 3, 2, 23, 0) + dt.timedelta(minutes=m), 0.1 if m else -0.3) for m in minutes]
        return activity.session_parts(spark.createDataFrame(rows, "screen_name STRING, created_at TIMESTAMP, compound DOUBLE"), 1800)

    early = scored(0, 60, 120)
    assert activity.sessions(early, 1800).count() == 3
    late = activity.sessions(early.union(scored(30, 90)), 1800).collect()
    assert [(r.posts, r.sentiment, (r.ended - r.started).seconds) for r in late] == [(5, "positive", 7200)]


def test_empty_feeds_give_empty_results(spark):
    assert activity.trending(spark.createDataFrame([], jobs.HASHTAG_HOURS)).count() == 0
    assert activity.sessions(spark.createDataFrame([], jobs.SESSION_PARTS), 1800).count() == 0
    names = spark.createDataFrame([], "place_key STRING, posts BIGINT")
    assert places.suggest_names(names, names).count() == 0


def test_reach_is_within_five_percent(spark):
    found = {tuple(r)[:4]: r.posters for r in jobs.hashtag_reach(spark, data_dir("sf0.01")).collect()}
    exact = {r[:4]: r[4] for r in duck_rows(duck(data_dir("sf0.01")), jobs.HASHTAG_REACH_SQL)}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_deleted_posts_are_shown_as_they_stood(spark):
    folder = data_dir("odd")
    versions, notices = {}, {}
    for row in read_table(spark, folder, "post_revisions").orderBy("feed_offset").collect():
        try:
            message = json.loads(row.payload)
        except ValueError:
            continue
        if not isinstance(message, dict):
            continue
        if isinstance(message.get("text"), str) and isinstance(message.get("user"), dict):
            if message.get("id_str"):
                versions.setdefault(message["id_str"], []).append((message.get("revision") or 0, row.feed_offset, message))
        elif "delete" in message:
            notices.setdefault(message["delete"]["status"]["id_str"], row)
    found = {r.post_id: r for r in jobs.retracted_posts(spark, folder).collect()}
    assert found.keys() == notices.keys() and len(found) > 5
    for post_id, notice in notices.items():
        before = [v for v in versions.get(post_id, []) if v[1] < notice.feed_offset]
        row = found[post_id]
        assert row.deleted_at == notice.received_at
        if not before:
            assert (row.revision, row.tweet, row.sentiment, row.lifetime) == (None,) * 4
            continue
        revision, _, message = max(before, key=lambda v: (v[0], -v[1]))
        ascii_text = "".join(c for c in message["text"] if c < "\x80")
        assert row.revision == revision and row.tweet.split() == ascii_text.split()
        assert row.sentiment in ("positive", "negative", "neutral")
        if message.get("created_at"):
            created = dt.datetime.strptime(message["created_at"], "%a %b %d %H:%M:%S %z %Y").replace(tzinfo=None)
            assert abs(row.lifetime - (notice.received_at - created).total_seconds()) < 1e-6
        else:
            assert row.lifetime is None
