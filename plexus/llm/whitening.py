"""Whitening of vectors, computed on distinct vectors with their multiplicity.

Equal vectors are grouped first. Each distinct vector enters the covariance
once, as a row of a weighted matrix product, and is whitened once; the result
is joined back to the rows that have it. Sums and deviations are exact whole
numbers; vectors are centred before they are multiplied.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plexus.llm.frames import join_counted, matrices, stored

#: Directions with less than this share of the largest variance are rounding errors.
LEAST_VARIANCE = 1e-12
LARGEST_LONG = float(2 ** 63 - 1024)


@dataclass(frozen=True)
class Centre:
    """How many vectors of one length there are, and their sum in each dimension."""

    n: int
    sums: np.ndarray

    def apart(self, rows: np.ndarray) -> np.ndarray:
        """``n`` times the distance of each value from the mean; exact for whole numbers."""
        return self.n * rows - self.sums


@dataclass(frozen=True)
class Whitener:
    """The strongest components of vectors of one length, as columns."""

    centre: Centre
    variances: np.ndarray
    components: np.ndarray
    explained: np.ndarray

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        return (self.centre.apart(rows) / self.centre.n) @ self.components / np.sqrt(self.variances)


def centres(groups: DataFrame, column: str) -> dict[int, Centre]:
    """The centre of the vectors in ``column`` for each length, by their ``weight``."""
    kind = groups.schema[column].dataType.elementType.simpleString()

    def run(batches):
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            weight = batch["weight"].to_numpy()
            for rows, values in matrices(batch[column]):
                sums = np.append(weight[rows] @ values, weight[rows].sum())
                found[values.shape[1]] = found.get(values.shape[1], 0) + sums
        for length, sums in found.items():
            yield pa.RecordBatch.from_pydict({"length": np.full(len(sums), length), "place": np.arange(len(sums)), "total": sums})

    cells = (groups.select(column, "weight").mapInArrow(run, f"length BIGINT, place BIGINT, total {kind}")
             .groupBy("length", "place").agg(F.sum("total").alias("total")).toPandas().sort_values("place"))
    return {length: Centre(int(own["total"].iloc[-1]), own["total"].to_numpy()[:-1]) for length, own in cells.groupby("length")}


def covariances(groups: DataFrame, column: str, about: dict[int, Centre]) -> dict[int, np.ndarray]:
    """The covariance matrix of the vectors in ``column`` for each length.

    Every task adds up its own matrix products, and the cells of these are
    added up by Spark; the driver gets one matrix.
    """
    def run(batches):
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            weight = batch["weight"].to_numpy()
            for rows, values in matrices(batch[column]):
                length = values.shape[1]
                centred = about[length].apart(values) / about[length].n
                found[length] = found.get(length, 0) + (centred * weight[rows, None]).T @ centred
        for length, product in found.items():
            yield pa.RecordBatch.from_pydict({"length": np.full(product.size, length), "place": np.arange(product.size),
                                              "total": product.ravel()})

    cells = (groups.select(column, "weight").mapInArrow(run, "length BIGINT, place BIGINT, total DOUBLE")
             .groupBy("length", "place").agg(F.sum("total").alias("total")).toPandas().sort_values("place"))
    return {length: own["total"].to_numpy().reshape(length, length) / about[length].n for length, own in cells.groupby("length")}


def fit(groups: DataFrame, components: int) -> dict[int, Whitener]:
    """A whitener for each length of the vectors in ``groups``."""
    about = centres(groups, "vector")
    found = {}
    for length, covariance in covariances(groups, "vector", about).items():
        variances, directions = np.linalg.eigh(covariance)
        strongest = [i for i in range(length)[::-1][:components] if variances[i] > LEAST_VARIANCE * variances[-1]]
        found[length] = Whitener(about[length], variances[strongest], directions[:, strongest],
                                 variances[strongest] / max(np.trace(covariance), np.finfo(float).tiny))
    return found


def whiten(vectors: DataFrame, components: int = 8, by_copies: bool = True) -> DataFrame:
    """The ``components`` strongest components of every vector, with unit variance.

    Takes ``vec_id`` and ``vector``, whole numbers; other columns are ignored.
    Returns a row for each row whose vector is neither null nor empty and has no
    null value: ``vec_id, n, deviation, whitened, explained, identity_error``.

    The covariance is that of all rows, or with ``by_copies=False`` of the
    distinct vectors; ``n`` is their number. ``whitened`` and ``explained`` (the
    share of the whole variance) have a value for each component, strongest
    first. There are fewer where the vectors vary in fewer directions, and none
    if all are equal. ``deviation`` is the exact sum over all dimensions of the
    squared distance from the mean, times ``n`` squared, and null where a BIGINT
    can't hold it. ``identity_error`` is the largest difference between the
    covariance of the whitened vectors and the identity matrix. Vectors of
    different lengths have nothing to do with each other.
    """
    sound = F.expr("vector IS NOT NULL AND size(vector) > 0 AND forall(vector, x -> x IS NOT NULL)")
    rows = vectors.where(sound).select("vec_id", "vector")
    groups = rows.groupBy("vector").agg(F.count(F.lit(1)).alias("copies"))
    groups = stored(groups.withColumn("weight", F.col("copies") if by_copies else F.lit(1).cast("bigint")), "distinct-vectors")
    whiteners = fit(groups, components)

    def run(batches):
        for batch in batches:
            for at, values in matrices(batch["vector"]):
                whitener = whiteners[values.shape[1]]
                apart = whitener.centre.apart(values)
                fits = np.square(apart.astype(float)).sum(axis=1) < LARGEST_LONG
                yield pa.RecordBatch.from_arrays([
                    *(batch[c].take(pa.array(at)) for c in ("vector", "copies", "weight")),
                    pa.array(np.full(len(at), whitener.centre.n)),
                    pa.array(np.square(apart).sum(axis=1), mask=~fits),
                    pa.array(list(whitener(values)), pa.list_(pa.float64())),
                    pa.array([whitener.explained] * len(at), pa.list_(pa.float64()))],
                    ["vector", "copies", "weight", "n", "deviation", "whitened", "explained"])

    done = stored(groups.mapInArrow(run, "vector ARRAY<BIGINT>, copies BIGINT, weight BIGINT, n BIGINT, deviation BIGINT, "
                                         "whitened ARRAY<DOUBLE>, explained ARRAY<DOUBLE>"), "whitened-vectors")
    errors = []
    for length, whitener in whiteners.items():
        own = done.where((F.size("vector") == length) & (F.size("whitened") > 0))
        for size, covariance in covariances(own, "whitened", centres(own, "whitened")).items():
            errors.append((length, float(np.abs(covariance - np.eye(size)).max())))
    error = F.lit(None).cast("double")
    for length, value in errors:
        error = F.when(F.size("vector") == length, F.lit(value)).otherwise(error)
    return (join_counted(rows, done.withColumn("identity_error", error), "vector", "copies")
            .select("vec_id", "n", "deviation", "whitened", "explained", "identity_error"))
