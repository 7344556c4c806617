"""The approximate queries stay within their stated error bounds on real tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from plexus.operators import posts as P
from plexus.plans import numbers, posts
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_approx_distinct_posters_within_five_percent(spark, folder):
    d = data_dir(folder)
    got = {r.place_key: (r.posts, r.posters)
           for r in posts.approx_distinct_posters_by_place(spark, d).collect()}
    located = P.geocode(posts.posts(spark, d), posts.gazetteer_resolution(spark, d))
    exact = {r.place_key: (r.posts, r.posters) for r in located.groupBy("place_key").agg(
        F.count(F.lit(1)).alias("posts"), F.count_distinct("screen_name").alias("posters")).collect()}
    assert set(got) == set(exact)
    for key, (n, est) in got.items():
        want_n, want = exact[key]
        assert n == want_n
        assert (est == 0) == (want == 0)
        assert abs(est - want) <= 0.05 * want


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_approx_quantiles_rank_error_on_batches(spark, folder):
    d = data_dir(folder)
    values = numbers.load_numbers(spark, d)
    by_batch = {}
    for r in values.collect():
        by_batch.setdefault(r.batch, []).append(r.value)
    for r in numbers.approx_quantiles_by_batch(spark, d).collect():
        xs = by_batch[r.batch]
        n = len(xs)
        assert r.n == n and r.p25 <= r.p50 <= r.p75 <= r.p99
        for q, x in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.99, r.p99)):
            assert x in xs
            assert sum(v < x for v in xs) <= q * n + 0.01 * n
            assert sum(v <= x for v in xs) >= q * n - 0.01 * n
