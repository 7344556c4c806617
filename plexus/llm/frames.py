"""Small DataFrame helpers that the corpus steps share."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plexus.session import work_path


def read(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """The named columns of the table ``name`` in ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet").select(*columns)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df``, written once to the shared work folder and read from there.

    Used where several later steps need a result that is costly to compute.
    """
    path = work_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, name: str) -> str:
    """``name``, or ``name`` with underscores until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """A hash of a document's id and text, for joins back to the documents.

    Ids can be null or repeated; rows alike in id and text share their key and
    are treated alike.
    """
    return F.xxhash64(F.col(doc_id), F.col(text), F.col(text).isNull())


def map_rows(df: DataFrame, schema: str, make: Callable[[], Callable[[dict], Iterable[dict] | dict]],
             rows: int = 1000) -> DataFrame:
    """``mapInArrow`` over slices of ``rows`` rows as dictionaries of Python lists.

    ``make()`` runs once per task and returns the function for the slices,
    which returns columns of the result. Slices bound the memory for Python
    objects, whatever the size of Arrow's batches.
    """
    def run(batches):
        work = make()
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                out = work(batch.slice(start, rows).to_pydict())
                yield pa.RecordBatch.from_pydict(out, schema=arrow)

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    arrow = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(run, schema)


def matrices(column: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of the lists: the rows that have it, and their values as a matrix.

    Neither the lists nor their values are null.
    """
    values, lengths = column.flatten().to_numpy(), column.value_lengths().to_numpy()
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, values[starts[rows, None] + np.arange(length)]


def join_counted(rows: DataFrame, groups: DataFrame, key: str, copies: str) -> DataFrame:
    """``rows`` with the columns of their group in ``groups``, which has one row for each ``key``.

    ``copies`` says how many rows a group has. Groups of more than a thousandth
    of all rows are fewer than a thousand, so they are broadcast, and no task
    gets all rows of a common key. The other groups meet their rows in a shuffle.
    """
    common = (groups.agg(F.sum(copies)).first()[0] or 0) // 1000
    found = rows.join(F.broadcast(groups.where(F.col(copies) > common)), key, "left")
    rest = found.where(F.col(copies).isNull()).select(*rows.columns)
    return (found.where(F.col(copies).isNotNull())
            .unionByName(rest.join(groups.where(F.col(copies) <= common), key)))
