"""Command-line batch jobs: raw text in, a table or a line report out.

    python -m plexus.plans.jobs load-friend-lists INPUT OUTPUT
    python -m plexus.plans.jobs load-numbers INPUT OUTPUT
    python -m plexus.plans.jobs load-matrix-entries INPUT OUTPUT
    python -m plexus.plans.jobs top-friend-pairs INPUT SCRATCH OUTPUT
    python -m plexus.plans.jobs mutual-friends INPUT OUTPUT USER1 USER2
    python -m plexus.plans.jobs mutual-friend-counts INPUT OUTPUT
    python -m plexus.plans.jobs mutual-friend-lists INPUT OUTPUT
    python -m plexus.plans.jobs mean-variance INPUT OUTPUT
    python -m plexus.plans.jobs min-max-median INPUT OUTPUT
    python -m plexus.plans.jobs sparse-matrix-product INPUT SCRATCH OUTPUT
    python -m plexus.plans.jobs partial-products INPUT OUTPUT

INPUT is a folder or file of text lines, or a Parquet table (a path ending
in ``.parquet``) with a ``line`` column (and ``batch`` for numbers). Invalid
lines go to a quarantine folder: ``SCRATCH/rejects``, or ``OUTPUT.rejects``
for jobs without a scratch folder. ``--on-error fail`` stops at the first
invalid line instead. The load jobs write Parquet tables, the others line
reports. All folders written must be new: if one exists, the job fails before
it writes anything. Any failure exits with status 1.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plexus.operators import graph as G
from plexus.operators import matrix as M
from plexus.operators import stats
from plexus.session import build_session
from plexus.sinks.reports import write_quarantine, write_report
from plexus.sources import friends as friend_src
from plexus.sources import matrix as matrix_src
from plexus.sources import numbers as number_src
from plexus.sources.files import exists

STAGED = "staged"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``line`` (and ``batch``) rows of a text input or a Parquet table.

    For text input the batch of a number line is the name of its file.
    """
    if path.rstrip("/").endswith(".parquet"):
        df = spark.read.parquet(path)
        return df if "batch" in df.columns else df.withColumn("batch", F.lit(None).cast("string"))
    df = spark.read.text(path).select(F.col("value").alias("line"), F.col("_metadata.file_name").alias("batch"))
    return df


def quarantine_path(args: argparse.Namespace) -> str:
    return f"{args.scratch}/rejects" if "scratch" in args else f"{args.output}.rejects"


def check_new(spark: SparkSession, args: argparse.Namespace) -> None:
    """Raise FileExistsError if a folder that the job writes is there already."""
    staged = [f"{args.scratch}/{STAGED}"] if "scratch" in args else []
    for path in [args.output, quarantine_path(args), *staged]:
        if exists(spark, path):
            raise FileExistsError(path)


def _parsed(spark: SparkSession, args: argparse.Namespace, source: Callable[..., DataFrame],
            rejects: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``source`` makes of the valid lines; the others go to quarantine."""
    lines = read_lines(spark, args.input)
    if args.on_error == "drop":
        path = quarantine_path(args)
        print(f"{write_quarantine(rejects(lines), path)} invalid lines in {path}")
    return source(lines, on_error=args.on_error)


def _edges(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return _parsed(spark, args, friend_src.friend_edges, friend_src.line_rejects)


def _values(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return _parsed(spark, args, number_src.number_values, number_src.number_rejects)


def _entries(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return _parsed(spark, args, matrix_src.matrix_entries, matrix_src.matrix_rejects)


def load_friend_lists(spark, args) -> None:
    friend_src.friend_sets(_edges(spark, args)).write.parquet(args.output)


def load_numbers(spark, args) -> None:
    _values(spark, args).write.parquet(args.output)


def load_matrix_entries(spark, args) -> None:
    _entries(spark, args).write.parquet(args.output)


def top_friend_pairs(spark, args) -> None:
    counts_path = f"{args.scratch}/{STAGED}"
    G.mutual_counts(_edges(spark, args)).write.parquet(counts_path)
    top = G.top_pairs(spark.read.parquet(counts_path), args.k)
    write_report(top, args.output, "pair_counts", order_by=["rank"], single_file=True)


def mutual_friends(spark, args) -> None:
    write_report(G.mutual_friends(_edges(spark, args), args.user1, args.user2), args.output, "mutual_friends",
                 single_file=True)


def mutual_friend_counts(spark, args) -> None:
    write_report(G.mutual_counts(_edges(spark, args)), args.output, "pair_counts")


def mutual_friend_lists(spark, args) -> None:
    write_report(G.mutual_lists(_edges(spark, args)), args.output, "mutual_friends")


def mean_variance(spark, args) -> None:
    write_report(stats.mean_variance(_values(spark, args)), args.output, "mean_variance", single_file=True)


def min_max_median(spark, args) -> None:
    write_report(stats.min_max_median(_values(spark, args)), args.output, "min_max_median", single_file=True)


def sparse_matrix_product(spark, args) -> None:
    entries_path = f"{args.scratch}/{STAGED}"
    _entries(spark, args).write.parquet(entries_path)
    write_report(M.matrix_product(spark.read.parquet(entries_path)), args.output, "matrix")


def partial_products(spark, args) -> None:
    write_report(M.partial_products(_entries(spark, args)), args.output, "partial_products")


JOBS = {
    "load-friend-lists": (load_friend_lists, ["input", "output"]),
    "load-numbers": (load_numbers, ["input", "output"]),
    "load-matrix-entries": (load_matrix_entries, ["input", "output"]),
    "top-friend-pairs": (top_friend_pairs, ["input", "scratch", "output"]),
    "mutual-friends": (mutual_friends, ["input", "output", "user1", "user2"]),
    "mutual-friend-counts": (mutual_friend_counts, ["input", "output"]),
    "mutual-friend-lists": (mutual_friend_lists, ["input", "output"]),
    "mean-variance": (mean_variance, ["input", "output"]),
    "min-max-median": (min_max_median, ["input", "output"]),
    "sparse-matrix-product": (sparse_matrix_product, ["input", "scratch", "output"]),
    "partial-products": (partial_products, ["input", "output"]),
}


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m plexus.plans.jobs", description=__doc__,
                                formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = p.add_subparsers(dest="job", required=True)
    for name, (_, positional) in JOBS.items():
        s = sub.add_parser(name)
        for arg in positional:
            s.add_argument(arg)
        s.add_argument("--on-error", choices=["drop", "fail"], default="drop")
        s.add_argument("--k", type=int, default=10)
        s.add_argument("--master", default=None, help="Spark master; default: from spark-submit")
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = parser().parse_args(argv)
    try:
        session = spark or build_session(f"plexus-{args.job}", master=args.master)
        check_new(session, args)
        JOBS[args.job][0](session, args)
    except Exception as exc:
        print(f"{args.job} failed: {type(exc).__name__}: {exc}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
