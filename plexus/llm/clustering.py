"""Centroid clustering with a progressive search over Walsh-Hadamard coefficients.

The Walsh-Hadamard transform only adds and subtracts, so whole numbers stay
whole, and it multiplies every squared distance by the number of dimensions.
The nearest centroid is found coarse to fine: squared differences of a few
coefficients at a time add up to a growing lower bound of the distance, and
centroids whose bound exceeds the whole distance to the most promising one are
dropped. Those that remain are compared over all coefficients, so every result
is exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plexus.llm.frames import matrices, stored

#: Larger components would take the squared differences out of 64-bit range.
LARGEST_COMPONENT = 1 << 22


def _butterfly(rows: np.ndarray) -> np.ndarray:
    """The transform of every row, in the order in which sums and differences come."""
    step = 1
    while step < rows.shape[1]:
        pairs = rows.reshape(len(rows), -1, 2, step)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(rows.shape)
        step *= 2
    return rows


def coarse_first(size: int) -> np.ndarray:
    """The order of the coefficients by how often their pattern changes its sign."""
    patterns = _butterfly(np.eye(size, dtype=np.int64))
    return np.argsort((patterns[1:] != patterns[:-1]).sum(axis=0))


def transform(rows: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard coefficients of every row, coarse to fine."""
    return _butterfly(rows)[:, coarse_first(rows.shape[1])]


def restore(coefficients: np.ndarray) -> np.ndarray:
    """The rows that have these coefficients."""
    size = coefficients.shape[1]
    return _butterfly(coefficients[:, np.argsort(coarse_first(size))]) // size


def nearest(rows: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of every row, the first among equals, and its squared distance.

    Takes coefficients; distances are those of the vectors behind them.
    """
    size = rows.shape[1]
    start = min(4, size)
    apart = np.square(rows[:, None, :start] - centroids[None, :, :start]).sum(axis=2)
    most = np.square(rows - centroids[apart.argmin(axis=1)]).sum(axis=1)
    row, cluster = np.nonzero(apart <= most[:, None])
    total = apart[row, cluster]
    while start < size:
        stop = min(4 * start, size)
        total = total + np.square(rows[row, start:stop] - centroids[cluster, start:stop]).sum(axis=1)
        left = total <= most[row]
        row, cluster, total, start = row[left], cluster[left], total[left], stop
    order = np.lexsort((cluster, total, row))
    first = order[np.unique(row[order], return_index=True)[1]]
    return cluster[first], total[first] // size


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The k vectors whose seeded id has the smallest SHA-256, in that order."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.where(F.col("vec_id").isNotNull()).select(order.alias("order"), "vector").orderBy("order", "vector").limit(k)
    return np.array([r.vector for r in rows.collect()], np.int64)


def moved(coefficients: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids, each at the componentwise floor of the mean of its vectors.

    Every task adds up the coefficients of its own rows, so Spark shuffles one
    row for each cluster, coefficient and task. Empty clusters stay.
    """
    k, size = centroids.shape
    known = transform(centroids)

    def run(batches):
        sums = np.zeros((k, size + 1), np.int64)
        for batch in batches:
            for _, rows in matrices(batch["coefficients"]):
                np.add.at(sums, nearest(rows, known)[0], np.pad(rows, ((0, 0), (0, 1)), constant_values=1))
        yield pa.RecordBatch.from_pydict({"place": np.arange(sums.size), "total": sums.ravel()})

    cells = (coefficients.select("coefficients").mapInArrow(run, "place BIGINT, total BIGINT")
             .groupBy("place").agg(F.sum("total").alias("total")).collect())
    sums = np.zeros(k * (size + 1), np.int64)
    for cell in cells:
        sums[cell.place] = cell.total
    sums = sums.reshape(k, size + 1)
    full = sums[:, -1] > 0
    centroids = centroids.copy()
    centroids[full] = restore(sums[full, :-1]) // sums[full, -1:]
    return centroids


def clusters(vectors: DataFrame, size: int = 64, k: int = 16, rounds: int = 3, seed: int = 1) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid`` of every vector.

    Takes ``vec_id`` and ``vector``, whole numbers; other columns are ignored.
    ``size`` is a power of two. Vectors that are null, have another length or
    hold nulls or values beyond 2^22 take no part. Clusters start at ``k``
    vectors chosen by ``seed``, or at all if there are fewer, and move
    ``rounds`` times. Equal distances go to the smaller cluster number.
    ``distance`` is squared and exact; the inertias are its sum over the cluster
    and over all rows. Repeated rows count once each, and rows without an id
    are clustered but start no cluster.
    """
    sound = F.expr(f"size(vector) = {size} AND forall(vector, x -> x IS NOT NULL AND abs(x) <= {LARGEST_COMPONENT})")
    vectors = vectors.where(F.col("vector").isNotNull() & sound).select("vec_id", "vector")

    def change(batches):
        for batch in batches:
            for rows, values in matrices(batch["vector"]):
                yield pa.RecordBatch.from_arrays([batch["vec_id"].take(pa.array(rows)), pa.array(list(transform(values)))],
                                                 ["vec_id", "coefficients"])

    coefficients = stored(vectors.mapInArrow(change, "vec_id BIGINT, coefficients ARRAY<BIGINT>"), "coefficients")
    centroids = first_centroids(vectors, k, seed)
    if not len(centroids):
        return coefficients.select("vec_id", *[F.lit(0).cast(t).alias(c) for c, t in (
            ("cluster", "int"), ("distance", "bigint"), ("cluster_inertia", "bigint"), ("inertia", "bigint"))],
            F.col("coefficients").alias("centroid")).limit(0)
    for _ in range(rounds):
        centroids = moved(coefficients, centroids)
    known = transform(centroids)

    def assign(batches):
        for batch in batches:
            for rows, values in matrices(batch["coefficients"]):
                cluster, distance = nearest(values, known)
                yield pa.RecordBatch.from_arrays([batch["vec_id"].take(pa.array(rows)), pa.array(cluster.astype(np.int32)),
                                                  pa.array(distance)], ["vec_id", "cluster", "distance"])

    found = stored(coefficients.mapInArrow(assign, "vec_id BIGINT, cluster INT, distance BIGINT"), "clusters")
    inertias = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    described = vectors.sparkSession.createDataFrame(
        [(c, i, sum(inertias.values()), centroids[c].tolist()) for c, i in inertias.items()],
        "cluster INT, cluster_inertia BIGINT, inertia BIGINT, centroid ARRAY<BIGINT>")
    return found.join(F.broadcast(described), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
