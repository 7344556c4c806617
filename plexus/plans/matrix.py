"""Sparse-matrix jobs over tagged coordinate lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plexus.operators import matrix as M
from plexus.session import work_path
from plexus.sinks.reports import land_table, quarantined
from plexus.sources import matrix as src
from plexus.sources.tables import read_raw


def matrix_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw(spark, tables_dir, "matrix_lines")


def entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed entry of every valid line."""
    return src.matrix_entries(matrix_lines(spark, tables_dir))


def load_matrix_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the table of typed entries, and the invalid lines beside it, in the shared work folder."""
    lines = matrix_lines(spark, tables_dir)
    return land_table(src.matrix_entries(lines), src.matrix_rejects(lines), work_path(spark, "matrix-entries"))


def matrix_line_rejects(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Write the lines that are no matrix entry to quarantine."""
    return quarantined(src.matrix_rejects(matrix_lines(spark, tables_dir)), quarantine_path or work_path(spark, "matrix-rejects"))


def sparse_matrix_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.matrix_product(entries(spark, tables_dir))


def partial_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.partial_products(entries(spark, tables_dir))


def matrix_operand_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.operand_stats(entries(spark, tables_dir))


# Equivalent SQL (DuckDB) over the input tables.
MATRIX_ENTRIES_CTE = r"""
split AS (SELECT line, list_transform(string_split(line, ','), lambda x: trim(x, ' ' || chr(9))) AS p
          FROM matrix_lines),
checked AS (SELECT line, p[1] AS tag, TRY_CAST(p[2] AS BIGINT) AS row_id,
                   TRY_CAST(p[3] AS BIGINT) AS col_id, TRY_CAST(p[4] AS DOUBLE) AS value,
                   coalesce(len(p) >= 4
                            AND regexp_full_match(p[2], '[+-]?[0-9]+')
                            AND regexp_full_match(p[3], '[+-]?[0-9]+')
                            AND regexp_full_match(p[4],
                                '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) AS ok
            FROM split),
entries AS (SELECT tag, row_id, col_id, value FROM checked
            WHERE ok AND row_id IS NOT NULL AND col_id IS NOT NULL),
a AS (SELECT row_id, col_id, value FROM entries WHERE tag = 'A' AND value <> 0),
b AS (SELECT row_id, col_id, value FROM entries WHERE tag = 'B' AND value <> 0)
"""

LOAD_MATRIX_ENTRIES_SQL = "WITH " + MATRIX_ENTRIES_CTE + "SELECT * FROM entries"

MATRIX_LINE_REJECTS_SQL = "WITH " + MATRIX_ENTRIES_CTE + """
SELECT line FROM checked WHERE NOT (ok AND row_id IS NOT NULL AND col_id IS NOT NULL)"""

SPARSE_MATRIX_PRODUCT_SQL = "WITH " + MATRIX_ENTRIES_CTE + """
SELECT a.row_id, b.col_id, sum(a.value * b.value) AS value
FROM a JOIN b ON a.col_id = b.row_id GROUP BY a.row_id, b.col_id"""

PARTIAL_PRODUCTS_SQL = "WITH " + MATRIX_ENTRIES_CTE + """
SELECT a.row_id, b.col_id, a.value * b.value AS product FROM a JOIN b ON a.col_id = b.row_id"""

MATRIX_OPERAND_STATS_SQL = "WITH " + MATRIX_ENTRIES_CTE + """
SELECT tag, count(*) FILTER (WHERE value <> 0) AS entries, count(*) FILTER (WHERE value = 0) AS zeros,
       count(DISTINCT row_id) FILTER (WHERE value <> 0) AS rows,
       count(DISTINCT col_id) FILTER (WHERE value <> 0) AS cols,
       max(row_id) FILTER (WHERE value <> 0) AS max_row, max(col_id) FILTER (WHERE value <> 0) AS max_col
FROM entries WHERE tag IN ('A', 'B') GROUP BY tag HAVING count(*) FILTER (WHERE value <> 0) > 0"""
