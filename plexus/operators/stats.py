"""Summary statistics over a numeric column, overall or per group.

All of them aggregate with partial (map-side) aggregation, so a group that
holds most rows never sends its raw values through one task. Empty input or
a group with no non-null value gives no row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plexus.session import cut_lineage

QUANTILE_ACCURACY = 1_000


class GroupValues:
    """Group-level values (one row per group) to attach to the rows of each group.

    Grouped: attached by an equi-join on the keys. Ungrouped: the single row
    is read once as one scalar subquery shared by every attachment, so no
    join is planned and the summary is computed once.
    """

    def __init__(self, per_group: DataFrame, keys: Sequence[str]):
        self.per_group = per_group
        self.keys = list(keys)
        self._scalar = None
        if not self.keys:
            values = [c for c in per_group.columns]
            self._scalar = per_group.select(F.struct(*values).alias("s")).scalar()

    def attach(self, rows: DataFrame, cols: Sequence[str]) -> DataFrame:
        if self.keys:
            return rows.join(self.per_group.select(*self.keys, *cols), self.keys)
        return rows.select("*", *[self._scalar[c].alias(c) for c in cols])


def mean_variance(df: DataFrame, value: str = "value", by: Sequence[str] = ()) -> DataFrame:
    """``by..., n, mean, variance`` with the population variance.

    Spark merges partial variances with the pairwise (Chan) update, so large
    values close together keep their spread.
    """
    out = df.groupBy(*by).agg(F.count(value).alias("n"), F.avg(value).alias("mean"),
                              F.var_pop(value).alias("variance"))
    return out.where(F.col("n") > 0).select(*by, F.col("n").cast("bigint"), "mean", "variance")


def merge_moments(summaries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Combine ``n, mean, variance`` summaries into ``by..., n, mean, variance``.

    Two passes over the summaries only: the overall mean first, then the
    within-summary variances plus the spread of the summary means around it.
    """
    s = summaries.where(F.col("n") > 0)
    totals = s.groupBy(*by).agg(F.sum("n").alias("total"),
                                (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("grand"))
    spread = F.col("n") * (F.col("variance") + F.pow(F.col("mean") - F.col("grand"), 2))
    out = (GroupValues(totals, by).attach(s, ["total", "grand"]).groupBy(*by)
           .agg(F.first("total").alias("n"), F.first("grand").alias("mean"),
                (F.sum(spread) / F.first("total")).alias("variance")))
    return out.where(F.col("n").isNotNull()).select(
        *by, F.col("n").cast("bigint"), "mean", "variance")


def running_counts(df: DataFrame, value: str = "value", by: Sequence[str] = (),
                   count: str | None = None) -> DataFrame:
    """``by..., v, n, upto, total, lowest, highest`` for every distinct value of a group.

    ``n`` rows have the value ``v``, ``upto`` have it or a smaller one, and
    ``total`` are in the group. ``count`` names a column that says how often a
    row counts. Nulls are left out.

    Distinct values are counted before they are shuffled, then dealt by range.
    Each range adds up on its own, from what the ranges before it hold, so a
    group of any size is spread over many tasks and the input is read once.
    """
    keys = list(by)
    times = F.count(F.lit(1)) if count is None else F.sum(count)
    counted = (df.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("v"))
               .agg(times.alias("n")))
    ranges = cut_lineage(counted.repartitionByRange(*keys, "v").withColumn("part", F.spark_partition_id()))
    group = Window.partitionBy(*keys)
    earlier = group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row in front of each range, with what came before it and the group's figures.
    heads = (ranges.groupBy(*keys, "part")
             .agg(F.sum("n").alias("rows"), F.min("v").alias("low"), F.max("v").alias("high"))
             .select(*keys, "part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("n"),
                     F.sum("rows").over(group).alias("total"), F.min("low").over(group).alias("lowest"),
                     F.max("high").over(group).alias("highest")))
    inside = Window.partitionBy(*keys, "part").orderBy(F.col("v").asc_nulls_first())
    return (heads.unionByName(ranges, allowMissingColumns=True)
            .select(*keys, "v", "n", F.sum("n").over(inside).alias("upto"),
                    *[F.max(c).over(inside).alias(c) for c in ("total", "lowest", "highest")])
            .where(F.col("v").isNotNull()))


def min_max_median(df: DataFrame, value: str = "value", by: Sequence[str] = (),
                   count: str | None = None) -> DataFrame:
    """``by..., minimum, maximum, median``; the median is exact.

    For an even count the median is the mean of the two middle values.
    ``count`` names a column that says how often a row counts.
    """
    first, second = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1
    middle = running_counts(df, value, by, count).where(
        (F.col("upto") >= first) & (F.col("upto") - F.col("n") < second))
    return (middle.groupBy(*by, "lowest", "highest").agg(((F.min("v") + F.max("v")) / 2).alias("median"))
            .select(*by, F.col("lowest").cast("double").alias("minimum"),
                    F.col("highest").cast("double").alias("maximum"), F.col("median").cast("double")))


def group_drift(df: DataFrame, value: str = "value", by: str = "batch") -> DataFrame:
    """``by, n, drift``: how differently each group's values are distributed from all others'.

    ``drift`` is the largest difference between the share of the group's values
    and the share of all other groups' values that are at most x, over all x
    (the two-sample Kolmogorov-Smirnov statistic); null where there is no other
    group. The difference peaks at one of the group's own values or right
    before one, so only these are compared.
    """
    own = running_counts(df, value, [by])
    every = running_counts(own, "v", count="n").select(
        "v", F.col("n").alias("all_n"), F.col("upto").alias("all_upto"), F.col("total").alias("all_total"))

    def gap(upto: Column, all_upto: Column) -> Column:
        return F.abs(upto / F.col("total")
                     - F.try_divide(all_upto - upto, F.col("all_total") - F.col("total")))

    at = gap(F.col("upto"), F.col("all_upto"))
    before = gap(F.col("upto") - F.col("n"), F.col("all_upto") - F.col("all_n"))
    return (own.join(every, "v").groupBy(by)
            .agg(F.max("total").cast("bigint").alias("n"), F.max(F.greatest(at, before)).alias("drift")))


def approx_quantiles(df: DataFrame, value: str = "value", by: Sequence[str] = (),
                     probs: Sequence[float] = (0.25, 0.5, 0.75, 0.99),
                     names: Sequence[str] = ("p25", "p50", "p75", "p99"),
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """``by..., n, quantiles``: values of the data within a rank error of 1/accuracy."""
    q = F.percentile_approx(value, list(probs), accuracy)
    out = (df.groupBy(*by).agg(F.count(value).alias("n"), q.alias("q"))
           .where(F.col("n") > 0))
    return out.select(*by, F.col("n").cast("bigint"),
                      *[F.col("q")[i].cast("double").alias(nm) for i, nm in enumerate(names)])
