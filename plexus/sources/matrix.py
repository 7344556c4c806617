"""Sparse-matrix coordinate lines: ``tag, row, col, value``.

Fields are split on commas and stripped of spaces and tabs; fields after the
fourth are ignored. Row and column are integers (leading zeros allowed), the
value any decimal number. Any tag is kept here; the product picks A and B.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plexus.functions.numbers import strip_blanks, to_bigint, to_double

ON_ERROR = ("drop", "fail")


def check_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``valid`` and the typed ``tag, row_id, col_id, value`` to each line."""
    fields = F.transform(F.split(F.col(line_col), ",", -1), strip_blanks)

    def field(i: int):
        return F.try_element_at(fields, F.lit(i + 1))

    row_id, col_id, value = to_bigint(field(1)), to_bigint(field(2)), to_double(field(3))
    valid = F.coalesce((F.size(fields) >= 4) & row_id.isNotNull() & col_id.isNotNull()
                       & value.isNotNull(), F.lit(False))
    return lines.select(
        "*", valid.alias("valid"), field(0).alias("tag"), row_id.alias("row_id"),
        col_id.alias("col_id"), value.alias("value"))


def matrix_entries(lines: DataFrame, on_error: str = "drop", line_col: str = "line") -> DataFrame:
    """``tag, row_id, col_id, value`` per valid line, repeats and zeros kept."""
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}")
    checked = check_lines(lines, line_col)
    cols = ["tag", "row_id", "col_id", "value"]
    if on_error == "fail":
        guard = F.when(F.col("valid"), F.col("tag")).otherwise(
            F.raise_error(F.concat(F.lit("invalid matrix line: "),
                                   F.coalesce(F.col(line_col), F.lit("NULL")))).cast("string"))
        return checked.select(guard.alias("tag"), *cols[1:])
    return checked.where("valid").select(*cols)


def matrix_rejects(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines that cannot be read as tag, row, column and value, as given."""
    return check_lines(lines, line_col).where(~F.col("valid")).select(F.col(line_col).alias("line"))
