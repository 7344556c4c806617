"""Sparse matrix product over coordinate entries ``tag, row_id, col_id, value``.

A is the entries tagged exactly ``A``, B those tagged exactly ``B``; zero
values and other tags are ignored, repeated coordinates add up, and shapes
are never checked. Cell (i, k) of A x B sums a.value * b.value over all
pairs with a.col_id = b.row_id.

Skew: an inner index j yields |A_j| x |B_j| products, all of them needed.
The entries of A and of B at one index are each dealt into blocks of about
``block`` entries, as many as their number asks for, and every pair of blocks
is multiplied on its own. So no task multiplies a whole hot index, whichever
operand makes it hot. Partial aggregation then sums products per cell inside
each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 1000


def operands(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nonzero entries of A and of B."""
    nonzero = entries.where(F.col("value") != 0)
    return (nonzero.where(F.col("tag") == "A").select("row_id", "col_id", "value"),
            nonzero.where(F.col("tag") == "B").select("row_id", "col_id", "value"))


def partial_products(entries: DataFrame, block: int = BLOCK) -> DataFrame:
    """``row_id, col_id, product``: one row per (A entry, B entry) on the inner index."""
    a, b = operands(entries)
    a = a.select(F.col("col_id").alias("inner"), F.col("row_id").alias("i"), F.col("value").alias("a_value"))
    b = b.select(F.col("row_id").alias("inner"), F.col("col_id").alias("k"), F.col("value").alias("b_value"))

    def blocks(side: DataFrame, name: str) -> DataFrame:
        return side.groupBy("inner").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias(name))

    split = blocks(a, "a_blocks").join(blocks(b, "b_blocks"), "inner")

    def own(blocks: str, *columns: str) -> Column:
        return F.pmod(F.xxhash64(*columns), F.col(blocks)).cast("int")

    def each(blocks: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))

    a = a.join(split, "inner").select("inner", "i", "a_value", own("a_blocks", "i").alias("a_block"),
                                      each("b_blocks").alias("b_block"))
    b = b.join(split, "inner").select("inner", "k", "b_value", own("b_blocks", "k").alias("b_block"),
                                      each("a_blocks").alias("a_block"))
    return (a.join(b, ["inner", "a_block", "b_block"])
            .select(F.col("i").alias("row_id"), F.col("k").alias("col_id"),
                    (F.col("a_value") * F.col("b_value")).alias("product")))


def matrix_product(entries: DataFrame, block: int = BLOCK) -> DataFrame:
    """``row_id, col_id, value``: every cell with at least one product, zero sums kept."""
    return (partial_products(entries, block)
            .groupBy("row_id", "col_id").agg(F.sum("product").alias("value")))


def operand_stats(entries: DataFrame) -> DataFrame:
    """Per operand A and B: entry counts, zeros, distinct rows/cols, largest indices."""
    e = entries.where(F.col("tag").isin("A", "B"))
    nz = F.col("value") != 0
    out = e.groupBy("tag").agg(
        F.count(F.when(nz, 1)).alias("entries"),
        F.count(F.when(~nz, 1)).alias("zeros"),
        F.count_distinct(F.when(nz, F.col("row_id"))).alias("rows"),
        F.count_distinct(F.when(nz, F.col("col_id"))).alias("cols"),
        F.max(F.when(nz, F.col("row_id"))).alias("max_row"),
        F.max(F.when(nz, F.col("col_id"))).alias("max_col"))
    return out.where(F.col("entries") > 0).select(
        "tag", *[F.col(c).cast("bigint").alias(c)
                 for c in ("entries", "zeros", "rows", "cols", "max_row", "max_col")])
