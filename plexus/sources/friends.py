"""Friend-list files: ``user<TAB>f1,f2,...`` lines into a cleaned graph.

A line is valid when, after its trailing tabs are removed, it holds exactly
one tab. The user id is the text before the tab, unchanged; friend ids are
the non-empty comma-separated pieces after it, kept exactly as written, so
ids are always compared as strings ('10' sorts before '9'). The graph is
kept in long form, one row per (user_id, friend_id), which spreads popular
users over many tasks instead of one huge array per user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ON_ERROR = ("drop", "fail")


def check_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``valid``, ``user_id`` and ``pieces`` (raw friend ids) to each line."""
    body = F.rtrim(F.col(line_col), F.lit("\t"))
    tabs = F.length(body) - F.length(F.replace(body, F.lit("\t"), F.lit("")))
    valid = F.coalesce(tabs == 1, F.lit(False))
    return (lines
            .withColumn("valid", valid)
            .withColumn("user_id", F.when(valid, F.substring_index(body, "\t", 1)))
            .withColumn("pieces", F.when(valid, F.split(F.substring_index(body, "\t", -1), ",", -1))))


def line_rejects(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The rejected lines, exactly as given, one row per rejected input row."""
    return check_lines(lines, line_col).where(~F.col("valid")).select(F.col(line_col).alias("line"))


def friend_edges(lines: DataFrame, on_error: str = "drop", line_col: str = "line") -> DataFrame:
    """Distinct directed listings ``(user_id, friend_id)`` of the valid lines.

    ``on_error="drop"`` leaves invalid lines out (see :func:`line_rejects`);
    ``on_error="fail"`` stops the job at the first invalid line.

    Repeated lines, split lists and repeated ids collapse; empty ids and
    self-listings go. Deduplication shuffles by the pair, which no single
    user can skew.
    """
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}")
    checked = check_lines(lines, line_col)
    if on_error == "fail":
        invalid = F.raise_error(F.concat(F.lit("invalid friend line: "), F.coalesce(F.col(line_col), F.lit("NULL"))))
        checked = (checked.withColumn("user_id", F.when(F.col("valid"), F.col("user_id")).otherwise(invalid.cast("string")))
                   .withColumn("pieces", F.coalesce("pieces", F.array(F.col("user_id")))))
    else:
        checked = checked.where(F.col("valid"))
    edges = checked.select("user_id", F.explode("pieces").alias("friend_id"))
    return (edges.where((F.col("friend_id") != "") & (F.col("friend_id") != F.col("user_id")))
            .dropDuplicates(["user_id", "friend_id"]))


def friend_sets(edges: DataFrame) -> DataFrame:
    """One row per user with a friend: the distinct ids in code-point order."""
    return (edges.groupBy("user_id")
            .agg(F.array_sort(F.collect_list("friend_id")).alias("friends")))
