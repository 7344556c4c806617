"""Exact top-k search by inner product, with branch and bound over dimensions.

Vectors are kept in blocks in vertical layout, a row for each dimension. The
scores of a query grow by a few dimensions at a time. The Cauchy-Schwarz
inequality bounds what the remaining dimensions can still add or take away, so
candidates whose best case is below the k-th best worst case are dropped, and
only the surviving columns are read on.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plexus.llm.frames import map_rows

BLOCK_VECTORS = 2048
BLOCK_QUERIES = 512
STEP = 16


def remaining_mass(vectors: np.ndarray) -> np.ndarray:
    """For every STEP dimensions, the norm of each column from there on."""
    squares = np.add.reduceat(vectors ** 2, np.arange(0, len(vectors), STEP), axis=0)
    return np.sqrt(np.cumsum(squares[::-1], axis=0)[::-1])


def best_columns(query: np.ndarray, query_mass: np.ndarray, vectors: np.ndarray, mass: np.ndarray,
                 allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Columns that may be among the k best of ``allowed``, and their scores."""
    alive, block = allowed, vectors[:, allowed]
    scores = np.zeros(len(alive))
    for step, first in enumerate(range(0, len(query), STEP)):
        if first and len(alive) > k:
            # The bounds are rounded; the margin keeps every true winner.
            open_ended = query_mass[step] * mass[step, alive] * (1 + 1e-9) + 1e-6
            least = np.partition(scores - open_ended, -k)[-k]
            good = np.flatnonzero(scores + open_ended >= least)
            if len(good) < 0.8 * len(alive):
                alive, scores, block = alive[good], scores[good], block[:, good]
        scores = scores + query[first:first + STEP] @ block[first:first + STEP]
    return alive, scores


def _blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Vectors packed ``rows`` to a block: their ids, and their values by dimension."""
    def make():
        def pack(rows: dict) -> dict:
            out = {"size": [], "ids": [], "block": []}
            sizes = np.array([len(v) for v in rows["vector"]])
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                out["size"].append(int(size))
                out["ids"].append([rows["vec_id"][i] for i in own])
                out["block"].append(np.array([rows["vector"][i] for i in own], "<f8").T.tobytes())
            return out
        return pack

    return map_rows(vectors, "size INT, ids ARRAY<BIGINT>, block BINARY", make, rows)


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k vectors with the largest product.

    Both sides hold ``vec_id`` and a ``vector`` of whole numbers, as doubles;
    products up to 2^53 are exact. Null vectors and vectors with null or
    non-finite values take no part, and vectors only meet vectors of their own
    length. A query meets every row but those of its own id; ties go to the
    smaller id. Repeated rows count once for each row, and repeated queries
    once in all.

    Every block of queries meets every block of vectors, in as many parts as
    the vectors need; only k rows of each meeting are ranked in the end.
    """
    sound = F.expr("vector IS NOT NULL AND vec_id IS NOT NULL AND size(vector) > 0 AND "
                   "forall(vector, x -> x IS NOT NULL AND abs(x) < double('Infinity'))")
    queries = queries.where(sound).select("vec_id", "vector").dropDuplicates()
    vectors = vectors.where(sound).select("vec_id", "vector")
    parts = max(1, math.ceil(vectors.count() / BLOCK_VECTORS))
    held = _blocks(vectors, BLOCK_VECTORS).withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(parts)))
    asked = _blocks(queries, BLOCK_QUERIES).select(
        "size", F.col("ids").alias("query_ids"), F.col("block").alias("query_block"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(parts - 1).cast("bigint"))).alias("part"))

    def make():
        def search(pairs: dict) -> dict:
            out = {"query_id": [], "vec_id": [], "score": []}
            for size, ids, block, query_ids, query_block in zip(*(pairs[c] for c in (
                    "size", "ids", "block", "query_ids", "query_block"))):
                ids, columns = np.array(ids), np.frombuffer(block).reshape(size, -1)
                asked = np.frombuffer(query_block).reshape(size, -1)
                mass, asked_mass = remaining_mass(columns), remaining_mass(asked)
                for i, query_id in enumerate(query_ids):
                    found, scores = best_columns(asked[:, i], asked_mass[:, i], columns, mass,
                                                 np.flatnonzero(ids != query_id), k)
                    best = np.lexsort((ids[found], -scores))[:k]
                    out["query_id"] += [query_id] * len(best)
                    out["vec_id"] += ids[found[best]].tolist()
                    out["score"] += scores[best].astype(np.int64).tolist()
            return out
        return search

    # Little data means much work here, so the meetings are spread over all tasks.
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    meetings = held.repartition(tasks, "part", "size").join(asked.repartition(tasks, "part", "size"), ["part", "size"])
    near = map_rows(meetings, "query_id BIGINT, vec_id BIGINT, score BIGINT", make, rows=1)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
