"""Sparse matrix product: the hand-worked case, dirty lines and NumPy."""

from __future__ import annotations

import random

import numpy as np
import pytest

from plexus.operators import matrix as M
from plexus.sources import matrix as src

M1 = ["A, 0, 0, 1", "A, 0, 1, 2", "A, 1, 0, 0", "A, 1, 1, 3",
      "B, 0, 0, 4", "B, 0, 1, -2", "B, 1, 0, 5", "B, 1, 1, 1", "C, 0, 0, 9"]


def lines(spark, rows):
    return spark.createDataFrame([(r,) for r in rows], "line string")


def product(spark, rows, **kw):
    entries = src.matrix_entries(lines(spark, rows))
    return {(r.row_id, r.col_id): r.value for r in M.matrix_product(entries, **kw).collect()}


def test_hand_worked_product_keeps_cancelled_cell(spark):
    assert product(spark, M1) == {(0, 0): 14.0, (0, 1): 0.0, (1, 0): 15.0, (1, 1): 3.0}


def test_repeats_add_up_and_unmatched_entries_change_nothing(spark):
    got = product(spark, M1 + ["A, 1, 1, 3", "A, 5, 7, 1"])
    assert got == {(0, 0): 14.0, (0, 1): 0.0, (1, 0): 30.0, (1, 1): 6.0}


def test_line_checks(spark):
    # made-up lines: padding, tabs, leading zeros, a fifth field, bad forms
    rows = ["A , 01 , 2 , 3", "B,\t2,\t3,\t-4.5", "a,1,1,1", "A,1,2,3,extra", "A, 0, 0",
            "A,x,1,1", "", "A,1,1,1e2"]
    df = lines(spark, rows)
    got = sorted(tuple(r) for r in src.matrix_entries(df).collect())
    assert got == sorted([("A", 1, 2, 3.0), ("B", 2, 3, -4.5), ("a", 1, 1, 1.0),
                          ("A", 1, 2, 3.0), ("A", 1, 1, 100.0)])
    assert sorted(r.line for r in src.matrix_rejects(df).collect()) == sorted(["A, 0, 0", "A,x,1,1", ""])
    with pytest.raises(Exception):
        src.matrix_entries(df, on_error="fail").collect()


@pytest.mark.parametrize("block", [1000, 3, 1])
def test_product_equals_numpy_whatever_the_block(spark, block):
    rng = random.Random(11)
    a = np.zeros((12, 9))
    b = np.zeros((9, 7))
    rows = []
    for _ in range(60):
        i, j, v = rng.randrange(12), rng.randrange(9), rng.randint(-3, 3)
        a[i, j] += v
        rows.append(f"A,{i},{j},{v}")
    for j in range(3):  # dense, hot inner indices
        for i in range(12):
            a[i, j] += 1
            rows.append(f"A,{i},{j},1")
    for _ in range(40):
        j, k, v = rng.randrange(9), rng.randrange(7), rng.randint(-3, 3)
        b[j, k] += v
        rows.append(f"B,{j},{k},{v}")
    got = product(spark, rows, block=block)
    want = a @ b
    for (i, k), v in got.items():
        assert v == want[i, k]
    nonzero = {(i, k) for i in range(12) for k in range(7) if want[i, k] != 0}
    assert nonzero <= set(got)
    partial = M.partial_products(src.matrix_entries(lines(spark, rows)), block)
    assert partial.where("product = 0").count() == 0


def test_an_index_hot_in_either_operand_is_spread(spark):
    rows = [("A", i, 0, 1.0) for i in range(3)] + [("B", 0, k, 1.0) for k in range(4000)]
    rows += [("A", i, 1, 1.0) for i in range(60)] + [("B", 1, k, 1.0) for k in range(60)]
    entries = spark.createDataFrame(rows, "tag STRING, row_id BIGINT, col_id BIGINT, value DOUBLE")
    products = M.partial_products(entries, block=20)
    assert products.count() == 3 * 4000 + 60 * 60
    assert products.distinct().count() == products.select("row_id", "col_id").distinct().count()
