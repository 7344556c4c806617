"""Adding expensive columns that later filters read as values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add ``columns``, evaluated once per row even when later filtered on.

    Catalyst pushes a filter below the projection that defines the columns it
    tests, substituting their definitions. For an expensive column (JSON
    parsing, the text pipeline) that evaluates it twice: once in the filter,
    once in the projection. Columns produced by a generator are never
    substituted, so a one-row ``inline`` makes the filter read the value.
    """
    struct = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", F.inline(F.array(struct)))
