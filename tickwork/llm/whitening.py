"""Whiten embeddings: centre them and turn them so that their leading components are uncorrelated with variance 1.

Sums and the covariance are added up where the vectors lie. Each task sends one small matrix,
whose rows are added by Spark, so the driver only gets a matrix of the dimensions' size. Its
leading eigenvectors come from ``eigen``, and every vector is projected onto them in place.

Vectors are whole numbers, so that sums are exact and do not depend on the order of rows.
Null vectors have no part in this. Where vectors differ in length, only those of the
commonest length (the longest, if equally common) are fitted and returned. Without any vector,
or without variance, there are no components. Repeated rows count as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwork.llm.eigen import leading_eigenvectors


def stacked(column: pa.ListArray) -> np.ndarray:
    """The vectors of a batch, all of one length, as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def exact_sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """How many vectors of the commonest length there are, and the sum of each dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, list] = {}
        for batch in batches:
            lengths = np.diff(batch.column(0).offsets.to_numpy())
            for size in np.unique(lengths):
                rows = stacked(batch.column(0).filter(pa.array(lengths == size)))
                count, sums = totals.get(size, (0, 0))
                totals[size] = [count + len(rows), sums + rows.sum(axis=0)]
        columns = [[int(size) for size in totals], [t[0] for t in totals.values()], [t[1] for t in totals.values()]]
        kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64())]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["size", "n", "sums"])

    parts = vectors.select("vector").mapInArrow(add, "size int, n long, sums array<long>").where("size > 0")
    cells = parts.select("size", "n", F.posexplode("sums").alias("dimension", "value"))
    sums = cells.groupBy("size", "dimension").agg(F.sum("n").alias("n"), F.sum("value").alias("value"))
    commonest = sums.orderBy(F.desc("n"), F.desc("size")).first()
    if commonest is None:
        return 0, np.zeros(0, np.int64)
    rows = sums.where(F.col("size") == commonest["size"]).collect()
    return commonest["n"], np.array([row["value"] for row in sorted(rows, key=lambda row: row["dimension"])], np.int64)


def covariance(vectors: DataFrame, centre: np.ndarray, axes: np.ndarray | None = None) -> np.ndarray:
    """The covariance of the vectors, or of their projections onto ``axes``; centred before anything is multiplied."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = 0.0, 0
        for batch in batches:
            rows = stacked(batch.column(0)) - centre
            rows = rows if axes is None else rows @ axes
            total, n = total + rows.T @ rows, n + len(rows)
        if n:
            columns = [pa.array(range(len(total)), pa.int32()), pa.array([n] * len(total)), pa.array(list(total), pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["row", "n", "values"])

    def add(parts: pa.Table) -> pa.Table:
        mean = stacked(parts["values"].combine_chunks()).sum(axis=0) / parts["n"].to_numpy().sum()
        return pa.table([parts["row"][:1], pa.array([mean], pa.list_(pa.float64()))], names=["row", "values"])

    parts = vectors.select("vector").mapInArrow(multiply, "row int, n long, values array<double>")
    rows = parts.groupBy("row").applyInArrow(add, "row int, values array<double>").collect()
    return np.array([row["values"] for row in sorted(rows)])


@dataclass(frozen=True)
class Whitening:
    """What is needed to whiten vectors: their number and sums, and the leading components with their variances."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    components: np.ndarray

    @property
    def centre(self) -> np.ndarray:
        return self.sums / max(1, self.n)

    @property
    def axes(self) -> np.ndarray:
        return self.components / np.sqrt(self.variances)


def of_length(vectors: DataFrame, size: int) -> DataFrame:
    return vectors.where(F.size("vector") == size) if size else vectors.limit(0)


def fit(vectors: DataFrame, most: int = 8) -> Whitening:
    """Learn up to ``most`` components from the column ``vector`` of whole numbers."""
    vectors = vectors.where(F.col("vector").isNotNull())
    n, sums = exact_sums(vectors)
    if not n:
        return Whitening(0, sums, np.zeros(0), np.zeros(0), np.zeros((0, 0)))
    spread = covariance(of_length(vectors, len(sums)), sums / n)
    variances, components = leading_eigenvectors((spread + spread.T) / 2, most)
    return Whitening(n, sums, variances, variances / max(np.trace(spread), np.finfo(float).tiny), components)


def identity_error(vectors: DataFrame, whitening: Whitening) -> float:
    """The largest difference between the whitened vectors' measured covariance and the identity matrix."""
    if not len(whitening.variances):
        return 0.0
    spread = covariance(of_length(vectors, len(whitening.sums)), whitening.centre, whitening.axes)
    return float(np.abs(spread - np.eye(len(spread))).max())


def whiten(vectors: DataFrame, whitening: Whitening) -> DataFrame:
    """``vec_id``, the ``whitened`` vector and its ``deviation`` from the mean, for every vector of the fitted length.

    ``deviation`` is the exact sum of squares of ``n * vector - sums``, null where that exceeds a long.
    """
    n, sums, centre, axes = whitening.n, whitening.sums, whitening.centre, whitening.axes

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = stacked(batch.column(1))
            centred = rows - centre
            # Whole numbers wrap around, so a sum that fits a long is right even if a step did not.
            apart = ((n * rows - sums) ** 2).sum(axis=1)
            too_large = (centred**2).sum(axis=1) * float(n) ** 2 >= 2.0**63
            columns = [pa.array(list(centred @ axes), pa.list_(pa.float64())), pa.array(apart, mask=too_large)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["vec_id", "whitened", "deviation"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return of_length(vectors, len(sums)).select("vec_id", "vector").mapInArrow(
        project, f"vec_id {kind}, whitened array<double>, deviation long"
    )
