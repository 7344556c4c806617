"""Friendship-graph operators over the long-form listing table.

Input is the distinct directed listing table ``(user_id, friend_id)`` of
:func:`plexus.sources.friends.friend_edges`. A friendship is an unordered
pair whose users list each other; it is written ``(user_a, user_b)`` with
``user_a < user_b`` in code-point order.

Skew: popular accounts are listed by a large share of all users. No operator
here carries a whole friend list on every edge or pairs up all friends of
one user. Common friends are found by probing from the endpoint with the
shorter list, and triangles by orienting every friendship from the lower to
the higher (degree, id) endpoint, so no task works on more than
``O(m ** 1.5)`` candidates in total (Chiba and Nishizeki; Suri and
Vassilvitskii, WWW 2011).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plexus.operators import components
from plexus.session import cut_lineage


def _pairs(edges: DataFrame) -> DataFrame:
    """Listings grouped by unordered pair: how many directions, and by whom."""
    lo = F.least("user_id", "friend_id")
    hi = F.greatest("user_id", "friend_id")
    return (edges.groupBy(lo.alias("user_a"), hi.alias("user_b"))
            .agg(F.count(F.lit(1)).alias("directions"), F.min("user_id").alias("lister")))


def friendships(edges: DataFrame) -> DataFrame:
    """Unordered pairs of distinct users who each list the other."""
    return _pairs(edges).where(F.col("directions") == 2).select("user_a", "user_b")


def one_sided(edges: DataFrame) -> DataFrame:
    """Listings the other user does not return, including unknown ids."""
    p = _pairs(edges).where(F.col("directions") == 1)
    listed = F.when(F.col("lister") == F.col("user_a"), F.col("user_b")).otherwise(F.col("user_a"))
    return p.select(F.col("lister"), listed.alias("listed"))


def both_directions(fr: DataFrame) -> DataFrame:
    """Each friendship seen from both users: ``(user_id, friend_id)``."""
    return (fr.select(F.col("user_a").alias("user_id"), F.col("user_b").alias("friend_id"))
            .unionByName(fr.select(F.col("user_b").alias("user_id"),
                                   F.col("user_a").alias("friend_id"))))


def degrees(fr: DataFrame) -> DataFrame:
    """``user_id, degree``: friendships per user, for users with at least one."""
    return both_directions(fr).groupBy("user_id").agg(F.count(F.lit(1)).alias("degree"))


#: Longer friend lists are probed id by id; shorter ones are compared whole.
LONG_LIST = 1000


def common_ids(edges: DataFrame, fr: DataFrame, long_list: int = LONG_LIST) -> DataFrame:
    """``user_a, user_b, common``: the ids that both users of a friendship list, in any order.

    For each friendship, the shorter list is sent as one array to the user with
    the longer list. If that one has up to ``long_list`` ids, the two are
    compared there. Otherwise the sent ids are probed one by one against the
    listings by an equi-join on the (user, id) pair, so a popular user's list is
    never repeated for each friend. What is sent is the sum of the shorter list
    lengths.
    """
    lists = edges.groupBy("user_id").agg(F.collect_list("friend_id").alias("ids"))
    sizes = edges.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    sa = sizes.select(F.col("user_id").alias("user_a"), F.col("n").alias("n_a"))
    sb = sizes.select(F.col("user_id").alias("user_b"), F.col("n").alias("n_b"))
    a_is_short = F.col("n_a") <= F.col("n_b")
    ways = (fr.join(sa, "user_a").join(sb, "user_b")
            .select(F.when(a_is_short, F.col("user_a")).otherwise(F.col("user_b")).alias("probe_from"),
                    F.when(a_is_short, F.col("user_b")).otherwise(F.col("user_a")).alias("probe_in"),
                    (F.greatest("n_a", "n_b") > long_list).alias("long")))
    sent = ways.join(lists.withColumnRenamed("user_id", "probe_from"), "probe_from")
    pair = [F.least("probe_from", "probe_in").alias("user_a"), F.greatest("probe_from", "probe_in").alias("user_b")]
    compared = (sent.where(~F.col("long"))
                .join(lists.where(F.size("ids") <= long_list)
                      .select(F.col("user_id").alias("probe_in"), F.col("ids").alias("known")), "probe_in")
                .select(*pair, F.array_intersect("ids", "known").alias("common")))
    known = (edges.join(sizes.where(F.col("n") > long_list), "user_id", "left_semi")
             .select(F.col("user_id").alias("probe_in"), F.col("friend_id").alias("common")))
    probed = (sent.where("long").select("probe_from", "probe_in", F.explode("ids").alias("common"))
              .join(known, ["probe_in", "common"], "left_semi").select(*pair, "common")
              .unionByName(ways.where("long").select(*pair, F.lit(None).cast("string").alias("common")))
              .groupBy("user_a", "user_b").agg(F.collect_list("common").alias("common")))  # leaves out the null
    return compared.unionByName(probed)


def mutual_counts(edges: DataFrame, fr: DataFrame | None = None) -> DataFrame:
    """``user_a, user_b, mutual_count`` for every friendship, zeros included."""
    fr = friendships(edges) if fr is None else fr
    return common_ids(edges, fr).select("user_a", "user_b", F.size("common").cast("bigint").alias("mutual_count"))


def mutual_lists(edges: DataFrame, fr: DataFrame | None = None, long_list: int = LONG_LIST) -> DataFrame:
    """``user_a, user_b, mutual``: the common ids of every friendship, sorted."""
    fr = friendships(edges) if fr is None else fr
    return common_ids(edges, fr, long_list).select("user_a", "user_b", F.array_sort("common").alias("mutual"))


def mutual_friends(edges: DataFrame, u: str, v: str) -> DataFrame:
    """The common ids of two given users, if they are friends; else no row.

    The listing table is filtered to the two users before anything else, so
    only their listings are read past the scan.
    """
    a, b = sorted([u, v])
    schema_row = edges.where(F.lit(False)).select(
        F.lit(a).alias("user_a"), F.lit(b).alias("user_b"),
        F.array().cast("array<string>").alias("mutual"))
    if a == b:
        return schema_row
    per_id = (edges.where(F.col("user_id").isin(a, b))
              .groupBy("friend_id").agg(F.count(F.lit(1)).alias("listers")))
    result = per_id.agg(
        F.array_sort(F.collect_list(F.when(F.col("listers") == 2, F.col("friend_id")))).alias("mutual"),
        F.max(F.col("friend_id") == b).alias("a_lists_b"),
        F.max(F.col("friend_id") == a).alias("b_lists_a"))
    return (result.where(F.col("a_lists_b") & F.col("b_lists_a"))
            .select(F.lit(a).alias("user_a"), F.lit(b).alias("user_b"), "mutual"))


def top_pairs(counts: DataFrame, k: int = 10) -> DataFrame:
    """The k friendships with most common friends, ties by pair, ranked 1..k.

    Ordering plus limit plans as a two-level top-k: each task keeps its best
    k, and only those reach the final merge.
    """
    top = counts.orderBy(F.desc("mutual_count"), "user_a", "user_b").limit(k)
    w = Window.orderBy(F.desc("mutual_count"), "user_a", "user_b")
    return top.select(F.row_number().over(w).cast("bigint").alias("rank"),
                      "user_a", "user_b", "mutual_count")


def top_friends_per_user(counts: DataFrame, k: int = 3) -> DataFrame:
    """Per user, the k friendships with most common friends (ties by friend id).

    The rank filter lets Spark cut each user's rows to k before the shuffle
    (window group limit), so a popular user's friendships never meet in one
    task.
    """
    both = (counts.select(F.col("user_a").alias("user_id"), F.col("user_b").alias("friend_id"),
                          "mutual_count")
            .unionByName(counts.select(F.col("user_b").alias("user_id"),
                                       F.col("user_a").alias("friend_id"), "mutual_count")))
    w = Window.partitionBy("user_id").orderBy(F.desc("mutual_count"), "friend_id")
    return (both.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("user_id", F.col("rank").cast("bigint").alias("rank"), "friend_id",
                    "mutual_count"))


def _oriented(fr: DataFrame) -> DataFrame:
    """Each friendship as ``(x, y)`` pointing from lower to higher (degree, id)."""
    deg = degrees(fr)
    da = deg.select(F.col("user_id").alias("user_a"), F.col("degree").alias("d_a"))
    db = deg.select(F.col("user_id").alias("user_b"), F.col("degree").alias("d_b"))
    f = fr.join(da, "user_a").join(db, "user_b")
    a_low = F.col("d_a") <= F.col("d_b")
    return f.select(F.when(a_low, F.col("user_a")).otherwise(F.col("user_b")).alias("x"),
                    F.when(a_low, F.col("user_b")).otherwise(F.col("user_a")).alias("y"))


def triangles(fr: DataFrame) -> DataFrame:
    """``x, y, z``: every triangle of friendships exactly once.

    Paths x -> y -> z along the orientation are closed by a semi-join on the
    (x, z) pair. A popular user has few higher-ranked friends, so the paths
    through it stay few.
    """
    o = _oriented(fr)
    first = o.select("x", F.col("y").alias("mid"))
    second = o.select(F.col("x").alias("mid"), F.col("y").alias("z"))
    paths = first.join(second, "mid").select("x", F.col("mid").alias("y"), "z")
    closing = o.select("x", F.col("y").alias("z"))
    return paths.join(closing, ["x", "z"], "left_semi").select("x", "y", "z")


def triangle_total(fr: DataFrame) -> DataFrame:
    return triangles(fr).agg(F.count(F.lit(1)).cast("bigint").alias("triangles"))


def local_clustering(fr: DataFrame) -> DataFrame:
    """``user_id, degree, triangles, coefficient`` per user with a friendship."""
    t = triangles(fr)
    per_user = (t.select(F.explode(F.array("x", "y", "z")).alias("user_id"))
                .groupBy("user_id").agg(F.count(F.lit(1)).alias("triangles")))
    d = degrees(fr)
    tri = F.coalesce("triangles", F.lit(0)).cast("bigint")
    coef = F.when(F.col("degree") > 1,
                  2.0 * tri / (F.col("degree") * (F.col("degree") - 1)))
    return (d.join(per_user, "user_id", "left")
            .select("user_id", F.col("degree").cast("bigint").alias("degree"),
                    tri.alias("triangles"), coef.cast("double").alias("coefficient")))


def degree_distribution(fr: DataFrame) -> DataFrame:
    return (degrees(fr).groupBy("degree").agg(F.count(F.lit(1)).alias("users"))
            .select(F.col("degree").cast("bigint"), F.col("users").cast("bigint")))


def mutual_count_distribution(counts: DataFrame) -> DataFrame:
    return (counts.groupBy("mutual_count").agg(F.count(F.lit(1)).alias("friendships"))
            .select(F.col("mutual_count").cast("bigint"), F.col("friendships").cast("bigint")))


def connected_components(fr: DataFrame) -> DataFrame:
    """``user_id, component, size``: component = smallest id in code-point order."""
    labels = components.connected_components(fr.select("user_a", "user_b"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return (labels.join(sizes, "component")
            .select(F.col("node").alias("user_id"), "component",
                    F.col("size").cast("bigint").alias("size")))


def numbered(users: DataFrame) -> DataFrame:
    """``user_id, node``: each of the distinct users with a number, in the order of their ids.

    Jobs with many passes shuffle the numbers, which are smaller than the ids.
    """
    return cut_lineage(users.select("user_id").orderBy("user_id").withColumn("node", F.monotonically_increasing_id()))


def in_numbers(fr: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The :func:`numbered` users of the friendships, and these as ``node, near`` from both users."""
    fr = cut_lineage(fr)
    names = numbered(fr.select(F.col("user_a").alias("user_id")).union(fr.select("user_b")).distinct())
    known = (fr.join(names.withColumnsRenamed({"user_id": "user_a", "node": "a"}), "user_a")
             .join(names.withColumnsRenamed({"user_id": "user_b", "node": "b"}), "user_b"))
    return names, cut_lineage(known.select(F.col("a").alias("node"), F.col("b").alias("near"))
                              .union(known.select("b", "a")))


#: Plain passes after which :func:`influence` judges how fast they settle.
PLAIN_PASSES = 9


def influence(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8) -> DataFrame:
    """``user_id, influence`` of every user who lists someone or is listed.

    Users pass on the share ``damping`` of their influence, in equal parts to
    those they list, or to everyone if they list nobody; the rest is spread over
    all users. Passes run until no user moves by more than ``tolerance`` of the
    average influence. What is not passed along a listing goes to all users
    alike, so it is one number a pass.

    The lists stay dealt by user for all passes; only the users' influence and
    the sums passed on are shuffled. After a few plain passes, users move
    further than a pass tells them to, by as much as suits the speed at which
    the passes settle (the second-order method of Golub and Varga, 1961). That
    saves passes where most listings are returned. If it settles more slowly
    than plain passes are sure to, these are taken up again.
    """
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edges = cut_lineage(edges)
    names = numbered(edges.select("user_id").union(edges.select("friend_id")).distinct())
    n = names.count()
    if not n:
        return names.select("user_id", F.lit(0.0).alias("influence"))
    lists = (edges.join(names.withColumnsRenamed({"user_id": "friend_id", "node": "near"}), "friend_id")
             .join(names, "user_id").select("node", "near").repartition(parts, "node")
             .groupBy("node").agg(F.collect_list("near").alias("near")).persist())
    users = names.select("node", F.lit(1 / n).alias("before"), F.lit(1 / n).alias("now"))
    steps, stride = [], 1.0
    while True:
        passed = (lists.join(users.select("node", "now").hint("merge"), "node")
                  .select(F.explode("near").alias("node"), (damping * F.col("now") / F.size("near")).alias("passed"))
                  .groupBy("node").agg(F.sum("passed").alias("passed")))
        state = cut_lineage(users.join(passed, "node", "left")
                            .select("node", "before", "now", F.coalesce("passed", F.lit(0.0)).alias("passed")))
        told = F.col("passed") + (1 - state.agg(F.sum("passed")).first()[0]) / n
        step, longest = state.agg(F.sum(F.abs(told - F.col("now"))), F.max(F.abs(told - F.col("now")))).first()
        if longest * n <= tolerance:
            lists.unpersist()
            return names.join(state.select("node", told.alias("influence")), "node").select("user_id", "influence")
        steps.append(step)
        if len(steps) == PLAIN_PASSES + 1:
            speed = min(damping, (steps[-1] / steps[-3]) ** 0.5)
            stride = 2 / (1 + (1 - speed ** 2) ** 0.5)
        elif len(steps) > PLAIN_PASSES + 5 and steps[-1] > damping ** 4 * steps[-5]:
            stride = 1.0
        users = state.select("node", F.col("now").alias("before"),
                             (stride * told + (1 - stride) * F.col("before")).alias("now"))


def distances(fr: DataFrame, source: str, path: str) -> DataFrame:
    """``user_id, distance``: friendships between ``source`` and everyone it reaches.

    Every distance is one pass and one folder of the table in ``path``, which
    must be new. Friends of the users at one distance are no nearer than one
    step less, so a pass looks at the last two folders only.
    """
    spark = fr.sparkSession
    links = cut_lineage(both_directions(fr))

    def at(distance: int) -> DataFrame:
        return spark.read.schema("user_id STRING").parquet(f"{path}/distance={distance}")

    found = links.where(F.col("user_id") == source).select("user_id").distinct()
    distance = 0
    while True:
        found.write.parquet(f"{path}/distance={distance}")
        if not at(distance).limit(1).count():
            return spark.read.schema("user_id STRING, distance BIGINT").parquet(path)
        near = links.join(at(distance), "user_id").select(F.col("friend_id").alias("user_id")).distinct()
        for known in range(max(distance - 1, 0), distance + 1):
            near = near.join(at(known), "user_id", "left_anti")
        found, distance = near, distance + 1


def most_connected(fr: DataFrame) -> str | None:
    """The user with the most friendships, the smallest id among equals."""
    top = degrees(fr).orderBy(F.desc("degree"), "user_id").first()
    return top.user_id if top else None


HEAVY_DEGREE = 1000


#: Candidates known through hubs are sent in lists of so many.
LISTED_TOGETHER = 64
#: Pairs of users with a common friend that one task counts, about.
PAIRS_A_PART = 4_000_000


def recommendations(fr: DataFrame, k: int = 10, heavy_degree: int = HEAVY_DEGREE) -> DataFrame:
    """``user_id, rank, candidate, shared``: per user, the k best non-friends.

    ``shared(u, c)`` counts the users w with u-w and w-c friendships; a
    candidate has ``shared >= 1`` and is neither u nor a friend of u. Ranked
    by shared descending, then candidate id.

    Exact without pairing up all friends of a popular user. Users with up to
    ``heavy_degree`` friends send their whole friend list to each friend, where
    the ids are counted; that is the only time the pairs are made, and only the
    lists are shuffled. The friends of more popular users (hubs) are grouped by
    the set of hubs they know. All users of a set rank the others by common hubs
    alike, so there is one such ranking a set (:func:`_known_through_hubs`). Of
    it, a user gets as many as their friends, themselves and k: whoever comes
    later has k better candidates before them, since friends in common that are
    no hubs only add to a score.
    """
    names, links = in_numbers(fr)
    degree = links.groupBy("node").agg(F.count(F.lit(1)).alias("degree"))
    hubs = cut_lineage(degree.where(F.col("degree") > heavy_degree).select("node"))
    known = (links.join(hubs.withColumnRenamed("node", "near"), "near")
             .groupBy("node").agg(F.array_sort(F.collect_list("near")).alias("hubs")))
    sets = cut_lineage(known.select("hubs").distinct().withColumn("set", F.monotonically_increasing_id() + 1))
    member = cut_lineage(known.join(sets, "hubs").join(degree, "node")
                         .select("node", "set", (F.col("degree") + 1 + k).alias("need")))
    hub = sets.select("set", F.explode("hubs").alias("hub"))
    common = cut_lineage(hub.join(hub.withColumnRenamed("set", "c_set"), "hub")
                         .groupBy("set", "c_set").agg(F.count(F.lit(1)).alias("common")))

    tagged = (links.join(member.select(F.col("node").alias("near"), "set"), "near", "left")
              .select("node", "near", F.coalesce("set", F.lit(0)).alias("set")))
    lists = cut_lineage(tagged.join(hubs, "node", "left_anti").groupBy("node")
                        .agg(F.collect_list(F.struct("near", "set")).alias("list"))
                        .select("node", F.col("list.near").alias("c"), F.col("list.set").alias("c_set")))
    none = F.lit(0).cast("bigint")
    sent = (lists.select(F.explode(F.arrays_zip("c", "c_set")).alias("to"), "c", "c_set")
            .select(F.col("to.c").alias("u"), F.col("to.c_set").alias("set"), "c", "c_set",
                    F.lit(1).alias("light"), F.lit(False).alias("friend"))
            .union(lists.select("node", none, "c", "c_set", F.lit(0), F.lit(True)))
            .union(links.join(hubs, "node").select("node", none, F.array("near"), F.array(none), F.lit(0), F.lit(True)))
            .union(_known_through_hubs(member, common).select("node", "set", "c", "c_set", F.lit(0), F.lit(False))))
    pairs = lists.agg(F.sum(F.size("c").cast("bigint") * F.size("c"))).first()[0] or 0
    parts = max(int(fr.sparkSession.conf.get("spark.sql.shuffle.partitions")), pairs // PAIRS_A_PART)
    scored = (sent.repartition(parts, "u")
              .select("u", "set", "light", "friend", F.explode(F.arrays_zip("c", "c_set")).alias("to"))
              .select("u", "set", "light", "friend", "to.c", "to.c_set").where(F.col("u") != F.col("c"))
              .groupBy("u", "c").agg(F.sum("light").alias("light"), F.max("friend").alias("friend"),
                                     F.max("set").alias("set"), F.max("c_set").alias("c_set"))
              .where(~F.col("friend")).join(common, ["set", "c_set"], "left")
              .select("u", "c", (F.col("light") + F.coalesce("common", none)).alias("shared")))
    best = Window.partitionBy("u").orderBy(F.desc("shared"), "c")
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .join(names.withColumnRenamed("node", "u"), "u")
            .join(names.withColumnsRenamed({"user_id": "candidate", "node": "c"}), "c")
            .select("user_id", F.col("rank").cast("bigint").alias("rank"), "candidate", "shared"))


def _known_through_hubs(member: DataFrame, common: DataFrame) -> DataFrame:
    """``node, set, c, c_set``: for each user, lists of those who know most of the same hubs.

    ``member`` has the users who know hubs, the set of these and how many others
    they ``need``; ``common`` has the number of hubs that two sets share. The
    others are in the order of common hubs and id, and no set is ranked deeper
    than one of its users needs.
    """
    needs = member.groupBy("set").agg(F.max("need").alias("need"))
    in_set = Window.partitionBy("c_set").orderBy("c")
    others = (member.select(F.col("node").alias("c"), F.col("set").alias("c_set"))
              .withColumn("place", F.row_number().over(in_set)))
    order = Window.partitionBy("set").orderBy(F.desc("common"), "c")
    ranked = (common.join(needs, "set").join(others, "c_set").where(F.col("place") <= F.col("need"))
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= F.col("need")))
    lists = (ranked.groupBy("set", F.floor((F.col("place") - 1) / LISTED_TOGETHER).alias("part"))
             .agg(F.collect_list(F.struct("c", "c_set")).alias("list"))
             .select("set", "part", F.col("list.c").alias("c"), F.col("list.c_set").alias("c_set")))
    last = F.floor((F.col("need") - 1) / LISTED_TOGETHER)
    return (member.select("node", "set", F.explode(F.sequence(F.lit(0).cast("bigint"), last)).alias("part"))
            .join(lists, ["set", "part"]))


def campaign_seeds(fr: DataFrame, k: int = 10) -> DataFrame:
    """``rank, user_id, gained, reached``: up to ``k`` users through whom a message reaches most people.

    A user reaches themselves and their friends. Users are chosen one after
    another, each time the one who reaches the most people not reached before;
    ties go to the smaller id. The choice ends early when nobody new is left.

    Only the chosen ids come to the driver. Each turn reads the friendships once
    and counts them by user before they are shuffled, so a popular user costs
    no more than others.
    """
    spark, both = fr.sparkSession, both_directions(fr)
    reach = cut_lineage(both.unionByName(both.select("user_id", F.col("user_id").alias("friend_id")).distinct()))
    chosen, reached = [], 0
    while len(chosen) < k:
        new = reach
        if chosen:
            told = reach.where(F.col("user_id").isin([c[1] for c in chosen])).select("friend_id").distinct()
            new = reach.join(told, "friend_id", "left_anti")
        best = (new.groupBy("user_id").agg(F.count(F.lit(1)).alias("gained"))
                .orderBy(F.desc("gained"), "user_id").first())
        if best is None:
            break
        reached += best.gained
        chosen.append((len(chosen) + 1, best.user_id, best.gained, reached))
    return spark.createDataFrame(chosen, "rank BIGINT, user_id STRING, gained BIGINT, reached BIGINT")
