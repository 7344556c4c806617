"""Line reports, parsed tables and quarantine folders of the batch jobs.

Each is written once to a new folder: writing fails if the folder exists, so
a rerun never mixes two results.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

LOG = logging.getLogger(__name__)
NO_MUTUAL_FRIENDS = "They have no mutual/common friends!"


def pair_count_line(df: DataFrame) -> Column:
    return F.concat_ws("\t", "user_a", "user_b", F.col("mutual_count").cast("string"))


def mutual_friends_line(df: DataFrame) -> Column:
    ids = F.when(F.size("mutual") > 0, F.array_join("mutual", ",")).otherwise(F.lit(NO_MUTUAL_FRIENDS))
    return F.concat_ws("\t", "user_a", "user_b", ids)


def mean_variance_line(df: DataFrame) -> Column:
    return F.concat(F.lit("Mean = "), F.col("mean").cast("string"),
                    F.lit("\t\tVariance = "), F.col("variance").cast("string"))


def min_max_median_line(df: DataFrame) -> Column:
    return F.concat(F.lit("Minimum = "), F.col("minimum").cast("string"),
                    F.lit("\tMaximum = "), F.col("maximum").cast("string"),
                    F.lit("\tMedian = "), F.col("median").cast("string"))


def partial_product_line(df: DataFrame) -> Column:
    return F.concat_ws(",", F.col("row_id").cast("string"), F.col("col_id").cast("string"),
                       F.col("product").cast("string"))


def matrix_cell_line(df: DataFrame) -> Column:
    return F.concat(F.col("row_id").cast("string"), F.lit(","), F.col("col_id").cast("string"),
                    F.lit("\t"), F.col("value").cast("string"))


LAYOUTS = {
    "pair_counts": pair_count_line,
    "mutual_friends": mutual_friends_line,
    "mean_variance": mean_variance_line,
    "min_max_median": min_max_median_line,
    "partial_products": partial_product_line,
    "matrix": matrix_cell_line,
}


def report_lines(df: DataFrame, layout: str, order_by: list | None = None) -> DataFrame:
    """The report as one ``value`` line per row, in ``order_by`` order if given."""
    lines = df.select(*(order_by or []), LAYOUTS[layout](df).alias("value"))
    if order_by:
        lines = lines.orderBy(*order_by)
    return lines.select("value")


def write_report(df: DataFrame, path: str, layout: str, order_by: list | None = None,
                 single_file: bool = False) -> None:
    """Write the report to a new folder; fails if ``path`` exists.

    ``single_file`` is for short ranked reports (a top-k), whose order is
    part of the result; large reports keep their partitioning.
    """
    lines = report_lines(df, layout, order_by)
    if single_file:
        lines = lines.coalesce(1)
    lines.write.mode("errorifexists").text(path)


def write_quarantine(rejects: DataFrame, path: str) -> int:
    """Write rejected input rows, unchanged, to a new folder; returns their number."""
    seen = Observation("rejects")
    rejects.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
    return seen.get["rows"]


def quarantined(rejects: DataFrame, path: str) -> DataFrame:
    """Write rejected input rows to a new folder, and return them as written."""
    write_quarantine(rejects, path)
    return rejects.sparkSession.read.schema(rejects.schema).parquet(path)


def land_table(rows: DataFrame, rejects: DataFrame, folder: str) -> DataFrame:
    """Write a parsed table to ``folder/rows`` and what it leaves out to ``folder/rejects``.

    Reports the number of rejected lines in the log, and returns the table as
    written.
    """
    rows.write.mode("errorifexists").parquet(f"{folder}/rows")
    rejected = write_quarantine(rejects, f"{folder}/rejects")
    LOG.info("%s: %d lines rejected", folder, rejected)
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")
