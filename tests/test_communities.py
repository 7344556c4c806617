"""Core numbers against peeling, and communities against the groups that a graph was made of."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from plexus.plans import friends
from plexus.operators import graph as G
from tests.conftest import data_dir


def neighbours(pairs):
    found = defaultdict(set)
    for a, b in pairs:
        found[a].add(b)
        found[b].add(a)
    return found


def peeled(pairs):
    left, cores, core = neighbours(pairs), {}, 0
    while left:
        user = min(left, key=lambda u: len(left[u]))
        core = max(core, len(left[user]))
        cores[user] = core
        for friend in left.pop(user):
            left[friend].discard(user)
    return cores


def modularity(pairs, group):
    inside, degree = Counter(), Counter()
    for a, b in pairs:
        degree[group[a]] += 1
        degree[group[b]] += 1
        inside[group[a]] += group[a] == group[b]
    return sum(inside[g] / len(pairs) - (degree[g] / 2 / len(pairs)) ** 2 for g in degree)


def graph(spark, pairs):
    return spark.createDataFrame([(str(a), str(b)) if str(a) < str(b) else (str(b), str(a)) for a, b in pairs],
                                 "user_a STRING, user_b STRING").distinct()


def test_communities_are_linked_and_named_after_their_smallest_user(spark):
    folder = data_dir("odd")
    found = friends.friend_communities(spark, folder).collect()
    members = defaultdict(set)
    for r in found:
        members[r.community].add(r.user_id)
    near = neighbours(tuple(r) for r in G.friendships(friends.listings(spark, folder)).collect())
    for name, users in members.items():
        reached, new = set(), {name}
        while new:
            reached |= new
            new = {v for u in new for v in near[u] & users} - reached
        assert name == min(users) and reached == users
    assert all(r.size == len(members[r.community]) for r in found) and set(near) == {r.user_id for r in found}
