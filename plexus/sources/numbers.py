"""Number files: one number per line, tagged with the upload batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plexus.functions.numbers import is_number, strip_blanks, to_double

ON_ERROR = ("drop", "fail")


def check_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``valid`` and ``value`` (null when invalid) to each number line."""
    text = strip_blanks(F.col(line_col))
    return lines.withColumn("valid", is_number(text)).withColumn("value", to_double(text))


def number_values(lines: DataFrame, on_error: str = "drop", batch_col: str = "batch",
                  line_col: str = "line") -> DataFrame:
    """``batch, value`` for every valid line, repeats kept.

    ``on_error="drop"`` leaves invalid lines out (see :func:`number_rejects`);
    ``on_error="fail"`` stops the job at the first invalid line.
    """
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}")
    checked = check_lines(lines, line_col)
    if on_error == "fail":
        value = F.when(F.col("valid"), F.col("value")).otherwise(
            F.raise_error(F.concat(F.lit("invalid number line: "),
                                   F.coalesce(F.col(line_col), F.lit("NULL")))).cast("double"))
        return checked.select(F.col(batch_col).alias("batch"), value.alias("value"))
    return checked.where("valid").select(F.col(batch_col).alias("batch"), "value")


def number_rejects(lines: DataFrame, batch_col: str = "batch", line_col: str = "line") -> DataFrame:
    """Invalid lines with their batch, byte for byte."""
    return (check_lines(lines, line_col).where(~F.col("valid"))
            .select(F.col(batch_col).alias("batch"), F.col(line_col).alias("line")))
