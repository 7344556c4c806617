"""Friend-graph operators on small hand-made graphs and against brute force."""

from __future__ import annotations

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from plexus.operators import graph as G
from plexus.sinks.reports import report_lines
from plexus.sources import friends as src

TAB = "\t"

# A small well-formed graph: users 3 and 9 share friends but are not friends,
# 12 lists nobody.
G1 = ["1\t2,3,9,10", "2\t1,3,9", "3\t1,2", "9\t1,2,10", "10\t1,9,11", "11\t10", "12\t"]

# Dirty lines: repeated id, self-listing, one-sided edge, empty id, a user
# split over two lines, a trailing tab and two malformed lines.
G3 = ["1\t2,2,1,3,4,", "2\t1", "2\t3", "3\t1,,2\t", "4\t3", "junk", "5\t1\t2"]


def lines(spark, rows):
    return spark.createDataFrame([(r,) for r in rows], "line string")


def test_top_pairs_and_report_of_g1(spark):
    edges = src.friend_edges(lines(spark, G1))
    top = G.top_pairs(G.mutual_counts(edges), 10)
    got = [(r.user_a, r.user_b, r.mutual_count) for r in top.orderBy("rank").collect()]
    assert got == [("1", "2", 2), ("1", "9", 2), ("1", "10", 1), ("1", "3", 1),
                   ("10", "9", 1), ("2", "3", 1), ("2", "9", 1), ("10", "11", 0)]
    report = [r.value for r in report_lines(top, "pair_counts", ["rank"]).collect()]
    assert report[0] == "1\t2\t2" and report[-1] == "10\t11\t0"


def test_mutual_lists_of_g1(spark):
    edges = src.friend_edges(lines(spark, G1))
    got = {(r.user_a, r.user_b): r.mutual for r in G.mutual_lists(edges).collect()}
    assert got[("1", "9")] == ["10", "2"]
    assert got[("10", "11")] == []
    assert ("3", "9") not in got


def test_mutual_friends_is_symmetric_and_needs_friendship(spark):
    edges = src.friend_edges(lines(spark, G1))
    a = G.mutual_friends(edges, "9", "1").collect()
    b = G.mutual_friends(edges, "1", "9").collect()
    assert a == b and a[0].mutual == ["10", "2"]
    assert G.mutual_friends(edges, "3", "9").count() == 0
    assert G.mutual_friends(edges, "1", "1").count() == 0
    line = report_lines(G.mutual_friends(edges, "10", "11"), "mutual_friends").first().value
    assert line == "10\t11\tThey have no mutual/common friends!"


def test_complete_graph_ties_break_by_pair(spark):
    rows = [f"{u}\t" + ",".join(str(v) for v in range(1, 7) if v != u) for u in range(1, 7)]
    top = G.top_pairs(G.mutual_counts(src.friend_edges(lines(spark, rows))), 10)
    got = top.orderBy("rank").collect()
    assert all(r.mutual_count == 4 for r in got)
    assert (got[9].user_a, got[9].user_b) == ("3", "4")


def test_dirty_lines(spark):
    df = lines(spark, G3)
    edges = src.friend_edges(df)
    got = sorted((r.user_a, r.user_b, r.mutual_count) for r in G.mutual_counts(edges).collect())
    assert got == [("1", "2", 1), ("1", "3", 1), ("2", "3", 1)]
    assert sorted(r.line for r in src.line_rejects(df).collect()) == ["5\t1\t2", "junk"]
    sets = {r.user_id: r.friends for r in src.friend_sets(edges).collect()}
    assert sets["1"] == ["2", "3", "4"] and sets["2"] == ["1", "3"]


def _random_graph(seed: int, n: int = 30, p: float = 0.25):
    rng = random.Random(seed)
    listed = {str(u): set() for u in range(n)}
    for u, v in itertools.combinations(range(n), 2):
        if rng.random() < p:
            listed[str(u)].add(str(v))
            if rng.random() < 0.9:
                listed[str(v)].add(str(u))
    for u in list(listed)[:3]:
        listed[u].add("x" + u)
    return listed


def _brute(listed):
    fr = {(a, b) for a in listed for b in listed[a]
          if b in listed and a in listed[b] and a < b}
    counts = {(a, b): len(listed[a] & listed[b]) for a, b in fr}
    nbr = {}
    for a, b in fr:
        nbr.setdefault(a, set()).add(b)
        nbr.setdefault(b, set()).add(a)
    tri = sum(1 for a, b, c in itertools.combinations(sorted(nbr), 3)
              if b in nbr[a] and c in nbr[a] and c in nbr[b])
    return fr, counts, nbr, tri


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_graph_operators_match_brute_force(spark, seed):
    listed = _random_graph(seed)
    rows = [f"{u}\t{','.join(sorted(v))}" for u, v in listed.items()]
    edges = src.friend_edges(lines(spark, rows)).cache()
    fr, counts, nbr, tri = _brute(listed)
    got = {(r.user_a, r.user_b): r.mutual_count for r in G.mutual_counts(edges).collect()}
    assert got == counts
    friendships = G.friendships(edges)
    assert G.triangle_total(friendships).first().triangles == tri
    local = {r.user_id: r for r in G.local_clustering(friendships).collect()}
    assert sum(r.triangles for r in local.values()) == 3 * tri
    assert {u: r.degree for u, r in local.items()} == {u: len(v) for u, v in nbr.items()}
    comps = {r.user_id: (r.component, r.size) for r in G.connected_components(friendships).collect()}
    # union-find over the friendships gives the expected labelling
    parent = {u: u for u in nbr}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in fr:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for u in nbr:
        groups.setdefault(find(u), []).append(u)
    want = {u: (min(g), len(g)) for g in groups.values() for u in g}
    assert comps == want
    one = {(r.lister, r.listed) for r in G.one_sided(edges).collect()}
    assert one == {(a, b) for a in listed for b in listed[a]
                   if b not in listed or a not in listed[b]}
    edges.unpersist()


def test_top_friends_per_user_sees_both_sides(spark):
    edges = src.friend_edges(lines(spark, G1))
    got = G.top_friends_per_user(G.mutual_counts(edges), 3).where(F.col("user_id") == "9").collect()
    assert [(r.rank, r.friend_id, r.mutual_count) for r in got] == [(1, "1", 2), (2, "10", 1), (3, "2", 1)]


def _brute_recommendations(listed, k=10):
    fr, _, nbr, _ = _brute(listed)
    out = {}
    for u in nbr:
        shared = {}
        for w in nbr[u]:
            for c in nbr[w]:
                if c != u and c not in nbr[u]:
                    shared[c] = shared.get(c, 0) + 1
        best = sorted(shared.items(), key=lambda t: (-t[1], t[0]))[:k]
        out.update({(u, i + 1): (c, s) for i, (c, s) in enumerate(best)})
    return out


@pytest.mark.parametrize("seed,heavy", [(1, 1000), (2, 6), (3, 4), (4, 2)])
def test_recommendations_match_brute_force(spark, seed, heavy):
    # a random graph plus two hubs that most users list and are listed by
    listed = _random_graph(seed, n=40, p=0.12)
    for hub in ("h1", "h2"):
        listed[hub] = set()
        for u in list(listed)[: 30 if hub == "h1" else 18]:
            if u != hub:
                listed[hub].add(u)
                listed[u].add(hub)
    rows = [f"{u}\t{','.join(sorted(v))}" for u, v in listed.items()]
    edges = src.friend_edges(lines(spark, rows))
    got = {(r.user_id, r.rank): (r.candidate, r.shared)
           for r in G.recommendations(G.friendships(edges), 10, heavy).collect()}
    assert got == _brute_recommendations(listed)


@pytest.mark.parametrize("long_list", [0, 6, 1000])
def test_common_friends_are_the_same_for_short_and_long_lists(spark, long_list):
    draw = random.Random(7)
    listed = {str(u): {str(draw.randrange(30)) for _ in range(draw.randrange(1, 15))} - {str(u)} for u in range(30)}
    listed |= {"lone": {"ly"}, "ly": {"lone"}}
    edges = spark.createDataFrame([(u, f) for u in listed for f in listed[u]], "user_id STRING, friend_id STRING")
    got = {(r.user_a, r.user_b): r.mutual for r in G.mutual_lists(edges, long_list=long_list).collect()}
    assert got == {(u, v): sorted(listed[u] & listed[v]) for u in listed for v in listed[u] if u < v and u in listed.get(v, ())}


@pytest.mark.parametrize("heavy", [2, 1000])
def test_recommendations_pair_up_users_once(spark, heavy):
    fr = spark.createDataFrame([("a", "b"), ("b", "c"), ("b", "d"), ("d", "e")], "user_a STRING, user_b STRING")
    found = G.recommendations(fr, 10, heavy)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert 0 < len(re.findall(r"keys=\[u#\d+L?, c#\d+L?\]", plan)) <= 2  # one count, in two steps at most
    assert {(r.user_id, r.candidate, r.shared) for r in found.collect()} == {
        (u, c, 1) for u, c in ["ac", "ad", "ca", "cd", "da", "dc", "be", "eb"]}


def test_influence_solves_its_equation(spark):
    # made-up listings: c lists nobody, d is listed by nobody
    listed = {"a": ["b", "c"], "b": ["c"], "d": ["a", "b", "c"]}
    edges = spark.createDataFrame([(u, f) for u in listed for f in listed[u]], "user_id STRING, friend_id STRING")
    got = {r.user_id: r.influence for r in G.influence(edges).collect()}
    assert sum(got.values()) == pytest.approx(1)
    for user in "abcd":
        parts = sum(got[u] / len(fs) for u, fs in listed.items() if user in fs) + got["c"] / 4
        assert got[user] == pytest.approx(0.15 / 4 + 0.85 * parts, rel=1e-7)
    assert G.influence(edges.limit(0)).count() == 0


def test_influence_in_a_star_takes_few_passes_that_leave_the_lists_in_place(spark, monkeypatch):
    plans, store = [], G.cut_lineage

    def seen(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return store(df)

    monkeypatch.setattr(G, "cut_lineage", seen)
    edges = spark.createDataFrame([p for i in range(9) for p in (("hub", f"u{i}"), (f"u{i}", "hub"))], "user_id STRING, friend_id STRING")
    got = {r.user_id: r.influence for r in G.influence(edges).collect()}
    # hub = 0.015 + 0.85 * 9 * u and u = 0.015 + 0.85 * hub / 9
    hub = (0.015 + 0.85 * 9 * 0.015) / (1 - 0.85 ** 2)
    assert got == {"hub": pytest.approx(hub, rel=1e-7)} | {f"u{i}": pytest.approx((1 - hub) / 9, rel=1e-7) for i in range(9)}
    passes = [plan for plan in plans if "InMemoryTableScan" in plan]
    assert 0 < len(passes) < 70  # plain passes alone take about 130


def test_distances_along_a_chain_and_from_a_stranger(spark, tmp_out):
    chain = spark.createDataFrame([(f"u{i}", f"u{i + 1}") for i in range(5)] + [("x", "y")], "user_a STRING, user_b STRING")
    got = {r.user_id: r.distance for r in G.distances(chain, "u1", f"{tmp_out}/near").collect()}
    assert got == {"u0": 1, "u1": 0, "u2": 1, "u3": 2, "u4": 3, "u5": 4}
    assert G.distances(chain, "nobody", f"{tmp_out}/none").count() == 0


def _brute_seeds(listed, k):
    """The greedy choice over plain sets."""
    reach = {u: {u} | {v for v in friends if u in listed.get(v, ())} for u, friends in listed.items()}
    reach = {u: r for u, r in reach.items() if len(r) > 1}
    found, told = [], set()
    while len(found) < k and any(r - told for r in reach.values()):
        user = min(reach, key=lambda u: (-len(reach[u] - told), u))
        gained = len(reach[user] - told)
        told |= reach[user]
        found.append((len(found) + 1, user, gained, len(told)))
    return found


@pytest.mark.parametrize("seed, n, p", [(1, 30, 0.25), (2, 60, 0.05), (3, 80, 0.15)])
def test_campaign_seeds_match_brute_force(spark, seed, n, p):
    draw = random.Random(seed)
    listed = {str(u): set() for u in range(n)}
    for u, v in itertools.combinations(listed, 2):
        if draw.random() < p:
            listed[u].add(v)
            if draw.random() < 0.8:  # some listings are not returned
                listed[v].add(u)
    rows = [f"{u}\t{','.join(sorted(friends))}" for u, friends in listed.items()]
    fr = G.friendships(src.friend_edges(lines(spark, rows + rows[:5])))
    for k in (3, 50):
        assert [tuple(r) for r in G.campaign_seeds(fr, k).orderBy("rank").collect()] == _brute_seeds(listed, k)


def test_campaign_seeds_of_a_graph_without_friendships(spark):
    fr = G.friendships(src.friend_edges(lines(spark, ["1\t2", "3\t"])))
    assert G.campaign_seeds(fr).collect() == []
