"""Whitening of vectors: a linear map after which the components are
uncorrelated and each has variance 1.

Equal vectors are grouped first.  Each distinct one enters the covariance once,
weighted with the number of its rows or with 1, is whitened once, and is joined
back to its rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstate.llm.staging import written
from airstate.llm.vectors import all_finite, join_groups, matrix, usual_length

#: Rows multiplied at once.
BLOCK = 8192
#: Share of the largest eigenvalue below which a direction has no variance.
NO_VARIANCE = 1e-12


@dataclass
class Moments:
    """Weight, sum and covariance (divisor: weight) of vectors."""

    weight: int
    sums: list[int] | list[float]
    covariance: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return np.array([total / max(self.weight, 1) for total in self.sums])


@dataclass
class Whitening:
    """What the fit learnt: the moments of the vectors, and their principal
    components, as rows in order of falling eigenvalue."""

    moments: Moments
    components: np.ndarray
    eigenvalues: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The share of the total variance that lies along each component."""
        return self.eigenvalues / np.trace(self.moments.covariance)


def _summed(distinct: DataFrame, cells, kind: str) -> list:
    """The sum of the arrays that ``cells(vectors, weights)`` gives for blocks of
    rows of ``distinct(vector, weight)``, one value per cell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for begin in range(0, len(batch), BLOCK):
                part = batch.slice(begin, BLOCK)
                found = cells(matrix(part.column(0)), part.column(1).to_numpy())
                total = found if total is None else total + found
        if total is not None:
            columns = [pa.array(np.arange(len(total))), pa.array(total)]
            yield pa.RecordBatch.from_arrays(columns, ["cell", "value"])

    tables = distinct.select("vector", "weight").mapInArrow(run, f"cell long, value {kind}")
    return [row.value for row in tables.groupBy("cell").agg(F.sum("value").alias("value")).orderBy("cell").collect()]


def weighted_moments(distinct: DataFrame) -> Moments:
    """Moments of ``distinct(vector, weight)``; sums of whole numbers are exact.
    Vectors are centred before they are multiplied."""
    whole = dict(distinct.dtypes)["vector"] == "array<bigint>"
    sums = _summed(distinct, lambda x, w: np.append(w @ x, w.sum()), "long" if whole else "double")
    if not sums:
        return Moments(0, [], np.zeros((0, 0)))
    weight, sums = int(sums[-1]), sums[:-1]
    mean = Moments(weight, sums, np.zeros(0)).mean

    def products(x: np.ndarray, w: np.ndarray) -> np.ndarray:
        centred = x - mean
        return (centred.T @ (centred * w[:, None])).ravel()

    cells = _summed(distinct, products, "double")
    return Moments(weight, sums, np.array(cells).reshape(len(mean), len(mean)) / weight)


def fit(distinct: DataFrame) -> Whitening:
    """Learn from ``distinct(vector, weight)``.  Directions without variance are
    left out: nothing can give them variance 1."""
    moments = weighted_moments(distinct)
    values, vectors = np.linalg.eigh(moments.covariance)
    falling = np.argsort(-values, kind="stable")
    kept = falling[values[falling] > NO_VARIANCE * max(values.max(initial=0), 0)]
    return Whitening(moments, np.ascontiguousarray(vectors[:, kept].T), values[kept])


def whiten(vectors: DataFrame, column: str, components: int, weights: str = "rows") -> tuple[DataFrame, Whitening, Moments]:
    """``vectors`` with ``whitened``: the first ``components`` components of each
    row's vector; also the fit, and the moments of the whitened vectors.

    A distinct vector weighs as many as its ``rows``, or ``one``.  Arrays that
    are null or empty, hold null or non-finite numbers, or have another length
    than most take no part, and their rows are left out.  Repeated rows and ids
    stay as they are.
    """
    vectors = vectors.drop("whitened").where(all_finite(f"`{column}`"))
    vectors = vectors.where(F.size(column) == usual_length(vectors, column))
    groups = vectors.groupBy(F.col(column).alias("vector")).agg(F.count("*").alias("n_rows"))
    groups = groups.withColumn("weight", F.col("n_rows") if weights == "rows" else F.lit(1).cast("long"))
    groups = written(groups, "whitening")
    model = fit(groups)
    mean = model.moments.mean
    scaled = (model.components / np.sqrt(model.eigenvalues)[:, None])[:components]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (matrix(batch.column("vector")) - mean) @ scaled.T if len(batch) else np.zeros((0, 1))
            ends = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * found.shape[1])
            arrays = pa.ListArray.from_arrays(ends, pa.array(found.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, arrays], [*batch.schema.names, "whitened"])

    kind = dict(groups.dtypes)["vector"]
    groups = written(groups.mapInArrow(run, f"vector {kind}, n_rows long, weight long, whitened array<double>"), "whitening")
    check = weighted_moments(groups.select(F.col("whitened").alias("vector"), "weight"))
    rows = vectors.select(F.struct(*[F.col(f"`{c}`") for c in vectors.columns]).alias("row"), F.col(column).alias("vector"))
    joined = join_groups(rows, groups.select("vector", "n_rows", "whitened"), ["vector"], "n_rows")
    return joined.select("row.*", "whitened"), model, check
