"""Number-file jobs: load, quarantine and summarize the number lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plexus.operators import stats
from plexus.session import work_path
from plexus.sinks.reports import land_table, quarantined
from plexus.sources import numbers as src
from plexus.sources.tables import read_raw


def number_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw(spark, tables_dir, "number_lines")


def values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``batch, value`` for every valid line, repeats kept."""
    return src.number_values(number_lines(spark, tables_dir))


def load_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the table of valid values, and the invalid lines beside it, in the shared work folder."""
    lines = number_lines(spark, tables_dir)
    return land_table(src.number_values(lines), src.number_rejects(lines), work_path(spark, "numbers"))


def number_line_rejects(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Write the lines that are not a number to quarantine."""
    return quarantined(src.number_rejects(number_lines(spark, tables_dir)), quarantine_path or work_path(spark, "number-rejects"))


def number_mean_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.mean_variance(values(spark, tables_dir)).select("mean", "variance")


def number_min_max_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.min_max_median(values(spark, tables_dir))


def mean_variance_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.mean_variance(values(spark, tables_dir), by=["batch"])


def min_max_median_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.min_max_median(values(spark, tables_dir), by=["batch"])


def batch_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-batch ``batch, n, mean, variance`` summaries of the valid values."""
    return stats.mean_variance(values(spark, tables_dir), by=["batch"])


def merge_moments(spark: SparkSession, tables_dir: str, summaries_path: str | None = None) -> DataFrame:
    """Store the per-batch summaries, then merge them without the raw numbers."""
    path = summaries_path or work_path(spark, "batch-summaries")
    batch_summaries(spark, tables_dir).write.mode("errorifexists").parquet(path)
    return stats.merge_moments(spark.read.parquet(path))


def approx_quantiles_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.approx_quantiles(values(spark, tables_dir), by=["batch"])


def number_batch_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: lines, valid, invalid and distinct values (-0.0 equals 0.0)."""
    checked = src.check_lines(number_lines(spark, tables_dir))
    return checked.groupBy("batch").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count(F.when(F.col("valid"), 1)).cast("bigint").alias("valid"),
        F.count(F.when(~F.col("valid"), 1)).cast("bigint").alias("invalid"),
        F.count_distinct(F.col("value") + F.lit(0.0)).cast("bigint").alias("distinct_values"))


def number_batch_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How differently each batch's numbers are distributed from all other batches'."""
    return stats.group_drift(values(spark, tables_dir))


# Equivalent SQL (DuckDB) over the input tables: the exact median comes from
# DuckDB's own median, not from buckets.
NUMBER_VALUES_CTE = r"""
parsed AS (SELECT batch, line, trim(line, ' ' || chr(9)) AS t FROM number_lines),
checked AS (SELECT batch, line,
                   coalesce(regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'),
                            false) AS valid, t FROM parsed),
vals AS (SELECT batch, CAST(t AS DOUBLE) AS value FROM checked WHERE valid)
"""

LOAD_NUMBERS_SQL = "WITH " + NUMBER_VALUES_CTE + "SELECT batch, value FROM vals"

NUMBER_LINE_REJECTS_SQL = "WITH " + NUMBER_VALUES_CTE + "SELECT batch, line FROM checked WHERE NOT valid"

NUMBER_MEAN_VARIANCE_SQL = "WITH " + NUMBER_VALUES_CTE + """
SELECT avg(value) AS mean, var_pop(value) AS variance FROM vals HAVING count(value) > 0"""

NUMBER_MIN_MAX_MEDIAN_SQL = "WITH " + NUMBER_VALUES_CTE + """
SELECT min(value) AS minimum, max(value) AS maximum, median(value) AS median FROM vals
HAVING count(value) > 0"""

MEAN_VARIANCE_BY_BATCH_SQL = "WITH " + NUMBER_VALUES_CTE + """
SELECT batch, count(value) AS n, avg(value) AS mean, var_pop(value) AS variance
FROM vals GROUP BY batch"""

MIN_MAX_MEDIAN_BY_BATCH_SQL = "WITH " + NUMBER_VALUES_CTE + """
SELECT batch, min(value) AS minimum, max(value) AS maximum, median(value) AS median
FROM vals GROUP BY batch"""

MERGE_MOMENTS_SQL = "WITH " + NUMBER_VALUES_CTE + """
SELECT count(value) AS n, avg(value) AS mean, var_pop(value) AS variance FROM vals
HAVING count(value) > 0"""

NUMBER_BATCH_PROFILE_SQL = "WITH " + NUMBER_VALUES_CTE + """
SELECT batch, count(*) AS lines, count(*) FILTER (WHERE valid) AS valid,
       count(*) FILTER (WHERE NOT valid) AS invalid,
       count(DISTINCT CASE WHEN valid THEN CAST(t AS DOUBLE) + 0.0 END) AS distinct_values
FROM checked GROUP BY batch"""

NUMBER_BATCH_DRIFT_SQL = "WITH " + NUMBER_VALUES_CTE + """,
points AS (SELECT DISTINCT value AS x FROM vals),
sizes AS (SELECT batch, count(*) AS n, (SELECT count(*) FROM vals) - count(*) AS others FROM vals GROUP BY batch),
own AS (SELECT s.batch, p.x, s.n, s.others, count(v.value) AS upto
        FROM sizes s CROSS JOIN points p LEFT JOIN vals v ON v.batch = s.batch AND v.value <= p.x
        GROUP BY ALL)
SELECT batch, n, max(abs(upto / n - (every - upto) / nullif(others, 0))) AS drift
FROM (SELECT *, sum(upto) OVER (PARTITION BY x) AS every FROM own) GROUP BY batch, n"""
