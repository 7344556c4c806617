"""Reading the input tables of a folder: one Parquet table per name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plexus.sources.files import is_dir

# The raw input tables the jobs read, with the columns each job needs.
FEED_SCHEMA = "feed_offset BIGINT, received_at TIMESTAMP, payload STRING"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` (a file or folder ``name.parquet``)."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a raw input table, one row a line or message as received."""
    return read_table(spark, tables_dir, name)


def read_feed_stream(spark: SparkSession, tables_dir: str,
                     max_files_per_trigger: int | None = None, name: str = "post_feed") -> DataFrame:
    """Open the feed table ``name`` of ``tables_dir`` as a stream of its Parquet files.

    The feed may be one file, such as ``post_feed.parquet``, or a folder of that name
    that producers keep adding files to; both are read with a fixed schema.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(tables_dir, name)
    if is_dir(spark, path):
        return reader.parquet(path)
    return (reader.option("pathGlobFilter", f"{name}.parquet")
            .parquet(tables_dir.rstrip("/")))
