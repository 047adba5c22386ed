"""PCA whitening of embeddings: uncorrelated principal components with unit variance.

Executors sum the vectors, and then the outer products of the centred vectors, into matrices whose
size depends only on the dimension. :mod:`qdwh` computes the eigendecomposition of the covariance.
The components are broadcast, so whitening a table takes a single pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewarden.llm.arrays import from_list_array, to_list_array
from stagewarden.llm.qdwh import EPSILON, eigenpairs
from stagewarden.llm.tasks import ship_package

# Caps the covariance matrix, which every task and the driver hold in memory, at 128 MB.
MAX_DIMENSIONS = 4096

_MATRIX_ROW_SCHEMA = "row long, entries array<double>"


def is_valid_vector(vector: Column | str) -> Column:
    """Check that a vector is non-empty and has no null or non-finite elements."""
    all_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return F.coalesce(all_finite & (F.size(vector) > 0), F.lit(False))


def _to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    return from_list_array(vectors)[0].reshape(len(vectors), dim)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _sum_over_batches(
    vectors: DataFrame, dim: int, func: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum the matrices that ``func`` returns for each batch, reducing their rows in parallel."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = func(np.empty((0, dim)))
        for batch in batches:
            total += func(_to_matrix(batch[0], dim))
        yield pa.record_batch(
            {"row": np.arange(len(total)), "entries": _to_list_array(total)}
        )

    def merge_row_sums(
        key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            _to_matrix(batch["entries"], dim).sum(axis=0, keepdims=True)
            for batch in batches
        )
        yield pa.record_batch(
            {"row": [key[0].as_py()], "entries": _to_list_array(total)}
        )

    ship_package()
    partial_sums = vectors.mapInArrow(sum_partition, _MATRIX_ROW_SCHEMA)
    rows = (
        partial_sums.groupBy("row")
        .applyInArrow(merge_row_sums, _MATRIX_ROW_SCHEMA)
        .toArrow()
    )
    return _to_matrix(rows.sort_by("row")["entries"], dim)


@dataclass(frozen=True)
class Moments:
    """Moments of ``count`` vectors. The mean is ``centre + residue``, beyond double precision."""

    count: int
    centre: np.ndarray
    residue: np.ndarray
    covariance: np.ndarray


def moments(df: DataFrame, vector: Column | str) -> Moments:
    """Compute the moments of all valid vectors of the most common length (the longest on a tie).

    Vectors are centred before they are multiplied, so a mean far from 0 causes no precision loss.
    The covariance is the population covariance (divided by ``count``). ``df`` is read three times.
    """
    vector = F.col(vector) if isinstance(vector, str) else vector
    vectors = df.select(vector.cast("array<double>").alias("vector")).where(
        is_valid_vector("vector")
    )
    dim_counts = vectors.groupBy(F.size("vector").alias("width")).count()
    dim, count = dim_counts.orderBy(F.desc("count"), F.desc("width")).first() or (0, 0)
    if dim > MAX_DIMENSIONS:
        raise ValueError(f"Vectors may have {MAX_DIMENSIONS} dimensions, not {dim}.")
    if not count:
        return Moments(0, np.zeros(0), np.zeros(0), np.zeros((0, 0)))
    vectors = vectors.where(F.size("vector") == dim)
    centre = (
        _sum_over_batches(vectors, dim, lambda batch: batch.sum(axis=0, keepdims=True))[
            0
        ]
        / count
    )

    def compute_centred_sums(batch: np.ndarray) -> np.ndarray:
        centred = batch - centre
        return np.vstack([centred.sum(axis=0), centred.T @ centred])

    means = _sum_over_batches(vectors, dim, compute_centred_sums) / count
    return Moments(count, centre, means[0], means[1:] - np.outer(means[0], means[0]))


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening model: top ``components`` as columns, with descending ``variances``."""

    moments: Moments
    components: np.ndarray
    variances: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.moments.covariance.trace()

    def whitened(self, vector: Column | str) -> Column:
        """Project a vector onto the components, scaling each coordinate to unit variance.

        Returns null if the vector is invalid or does not have the fitted dimension.
        """
        ship_package()
        dim = len(self.components)
        whitening_matrix = self.components / np.sqrt(self.variances)
        params = self.moments.centre, self.moments.residue, whitening_matrix
        broadcast_params = SparkSession.active().sparkContext.broadcast(params)

        def project(vectors: pa.Array) -> pa.Array:
            centre, residual, matrix = broadcast_params.value
            not_null = vectors.is_valid().to_numpy(zero_copy_only=False)
            projected = (
                _to_matrix(vectors.drop_null(), dim) - centre - residual
            ) @ matrix
            return _to_list_array(projected).take(
                pa.array(np.cumsum(not_null) - 1, mask=~not_null)
            )

        vector = F.col(vector) if isinstance(vector, str) else vector
        valid_vector = F.when(is_valid_vector(vector) & (F.size(vector) == dim), vector)
        return F.arrow_udf(project, "array<double>")(valid_vector.cast("array<double>"))


def fit_whitening(
    df: DataFrame, vector: Column | str, n_components: int | None = None
) -> Whitening:
    """Fit up to ``n_components`` principal components from the :func:`moments` of all rows.

    Vectors are skipped if they are null or empty, have a null or non-finite element, or are not of
    the most common length. Duplicate rows count each time, and other columns are ignored.
    Zero-variance directions cannot be whitened and are dropped, so few or identical vectors give
    fewer components, and empty input gives none. Components of equal variance form an arbitrary
    orthonormal basis of their eigenspace.
    """
    stats = moments(df, vector)
    variances, eigenvectors = eigenpairs(stats.covariance)
    tolerance = 10 * len(variances) * EPSILON * variances.max(initial=0)
    top_indices = np.flatnonzero(variances > tolerance)[:n_components]
    return Whitening(stats, eigenvectors[:, top_indices], variances[top_indices])


def identity_error(df: DataFrame, whitened: Column | str) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity."""
    covariance = moments(df, whitened).covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))
