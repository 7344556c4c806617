"""Summary statistics: hand-worked cases, brute force and sharding laws."""

from __future__ import annotations

import random
import statistics

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plexus.operators import stats
from plexus.sources import numbers as src

CASES = [  # values, mean, variance, minimum, maximum, median
    ([2, 4, 4, 4, 5, 5, 7, 9], 5, 4, 2, 9, 4.5),
    ([-3, 10, 1], 2.6667, 29.5556, -3, 10, 1),
    ([7], 7, 0, 7, 7, 7),
    ([1000000001, 1000000002, 1000000003], 1000000002, 0.6667, 1000000001, 1000000003, 1000000002),
    ([2147483646, 2147483647], 2147483646.5, 0.25, 2147483646, 2147483647, 2147483646.5),
]


def values(spark, xs, batch="b"):
    return spark.createDataFrame([(batch, float(x)) for x in xs], "batch string, value double")


@pytest.mark.parametrize("xs,mean,var,lo,hi,med", CASES)
def test_hand_worked_cases(spark, xs, mean, var, lo, hi, med):
    df = values(spark, xs)
    mv = stats.mean_variance(df).first()
    assert round(mv.mean, 4) == mean and round(mv.variance, 4) == var
    mm = stats.min_max_median(df).first()
    assert (mm.minimum, mm.maximum, mm.median) == (lo, hi, med)


def test_empty_input_gives_no_row(spark):
    df = values(spark, [])
    assert stats.mean_variance(df).count() == 0
    assert stats.min_max_median(df).count() == 0
    assert stats.min_max_median(df, by=["batch"]).count() == 0


def test_number_lines_parse_and_reject(spark):
    # made-up lines covering each accepted and rejected form
    rows = [("b", x) for x in [" 7 ", "\t+7", "-0", "4.12e+01", ".5", "5.", "1E3",
                                "", "   ", "abc", "12,5", "--3", "1.2.3", "NULL", "7 8", "١٢"]]
    df = spark.createDataFrame(rows, "batch string, line string")
    got = sorted(r.value for r in src.number_values(df).collect())
    assert got == sorted([7.0, 7.0, -0.0, 41.2, 0.5, 5.0, 1000.0])
    assert src.number_rejects(df).count() == 9
    with pytest.raises(Exception):
        src.number_values(df, on_error="fail").collect()


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(-50, 50), min_size=1, max_size=60), st.integers(0, 3))
def test_exact_median_matches_brute_force(spark, xs, extra_groups):
    rows = [("g0", float(x)) for x in xs]
    rng = random.Random(len(xs))
    for g in range(extra_groups):
        rows += [(f"g{g + 1}", float(rng.randint(-5, 5))) for _ in range(rng.randint(1, 9))]
    df = spark.createDataFrame(rows, "batch string, value double")
    got = {r.batch: (r.minimum, r.maximum, r.median)
           for r in stats.min_max_median(df, by=["batch"]).collect()}
    want = {}
    for b in {r[0] for r in rows}:
        vs = [v for k, v in rows if k == b]
        want[b] = (min(vs), max(vs), statistics.median(vs))
    assert got == want


def test_exact_median_with_a_hot_value(spark):
    # a third of all rows share one value, the rest are spread out
    xs = [42.0] * 3000 + [float(i) for i in range(6001)]
    df = spark.createDataFrame([(x,) for x in xs], "value double")
    assert stats.min_max_median(df).first().median == statistics.median(xs)


def test_merge_moments_over_any_grouping_equals_direct(spark):
    rng = random.Random(7)
    xs = [rng.gauss(1e9, 3) for _ in range(500)]
    rows = [(f"s{rng.randint(0, 9)}", x) for x in xs]
    df = spark.createDataFrame(rows, "batch string, value double")
    direct = stats.mean_variance(df).first()
    merged = stats.merge_moments(stats.mean_variance(df, by=["batch"])).first()
    assert merged.n == 500
    assert merged.mean == pytest.approx(direct.mean, rel=1e-12)
    # values near 1e9 with a spread of 3: doubles leave about 1e-9 relative
    # error in any order of combination
    assert merged.variance == pytest.approx(direct.variance, rel=1e-7)
    assert merged.variance == pytest.approx(statistics.pvariance(xs), rel=1e-6)


def test_approx_quantiles_stay_within_rank_error(spark):
    rng = random.Random(3)
    xs = [float(rng.randint(0, 2000)) for _ in range(20000)] + [5.0] * 7000
    df = spark.createDataFrame([("b", x) for x in xs], "batch string, value double")
    row = stats.approx_quantiles(df, by=["batch"]).first()
    n = len(xs)
    assert row.n == n
    assert row.p25 <= row.p50 <= row.p75 <= row.p99
    present = set(xs)
    for q, x in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75), (0.99, row.p99)):
        assert x in present
        below = sum(1 for v in xs if v < x)
        upto = sum(1 for v in xs if v <= x)
        assert below <= q * n + 0.01 * n and upto >= q * n - 0.01 * n


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_exact_median_of_groups_over_many_ranges(spark, seed):
    rng = random.Random(seed)
    rows = [("spread", float(rng.randint(-10**6, 10**6))) for _ in range(20001)]
    rows += [("hot", 7.0)] * 8000 + [("hot", float(rng.randint(0, 50))) for _ in range(12000)]
    rows += [("halves", float(rng.randint(0, 3)) / 2) for _ in range(5000)]
    df = spark.createDataFrame(rows, "batch string, value double")
    got = {r.batch: r.median for r in stats.min_max_median(df, by=["batch"]).collect()}
    for b in ("spread", "hot", "halves"):
        assert got[b] == statistics.median([v for k, v in rows if k == b])
    overall = stats.min_max_median(df).first().median
    assert overall == statistics.median([v for _, v in rows])


def test_exact_median_for_every_group_size(spark):
    rng = random.Random(5)
    rows = [(str(size), float(rng.randint(-40, 40))) for size in range(1, 301) for _ in range(size)]
    df = spark.createDataFrame(rows, "batch string, value double")
    got = {r.batch: r.median for r in stats.min_max_median(df, by=["batch"]).collect()}
    groups = {}
    for batch, x in rows:
        groups.setdefault(batch, []).append(x)
    assert got == {batch: statistics.median(xs) for batch, xs in groups.items()}


def test_drift_of_apart_equal_and_lone_groups(spark):
    def drift(rows):
        df = spark.createDataFrame(rows, "batch string, value double")
        return {r.batch: (r.n, r.drift) for r in stats.group_drift(df).collect()}

    assert drift([("a", 1.0), ("a", 2.0), ("b", 5.0)]) == {"a": (2, 1.0), "b": (1, 1.0)}
    assert drift([("a", -0.0), ("b", 0.0), ("b", 0.0)]) == {"a": (1, 0.0), "b": (2, 0.0)}
    assert drift([("a", 1.0)]) == {"a": (1, None)}
