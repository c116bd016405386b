"""PCA and truncated SVD, computed from a d x d matrix aggregated in one pass."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortwise.functions.arrays import column, columns_to_matrix
from cohortwise.functions.sql import to_sql_literal
from cohortwise.operators.points import sum_over_partitions

# A component whose variance is below this fraction of the largest is treated as rounding error.
_EPSILON = 1e-12


@dataclass(frozen=True)
class Projection:
    """A linear map: subtract ``origin``, then take the dot product with each of the ``axes``.

    ``shares`` are the explained variance ratios or, if uncentred, the fractions of the total sum of squares.
    """

    origin: list[float]
    axes: list[list[float]]
    shares: list[float]

    def expressions(self, inputs: Sequence[str]) -> list[str]:
        """Return one SQL expression per axis."""
        centred = [
            f"({name} - {to_sql_literal(offset)})"
            for name, offset in zip(inputs, self.origin, strict=True)
        ]
        return [
            " + ".join(
                f"{term} * {to_sql_literal(loading)}"
                for term, loading in zip(centred, axis, strict=True)
            )
            + " + 0D"
            for axis in self.axes
        ]


def fit_pca(points: DataFrame, dims: Sequence[str], n_components: int) -> Projection:
    """Fit the top ``n_components`` centred, unit-length principal components; any beyond d are zero."""
    mean, variances, axes = _compute_principal_axes(points, dims)
    padding = max(0, n_components - len(dims))
    axes = np.pad(axes, ((0, padding), (0, 0)))
    ratios = np.pad(_explained_variance_ratios(variances), (0, padding))
    return Projection(
        mean.tolist(), axes[:n_components].tolist(), ratios[:n_components].tolist()
    )


def fit_whitening(
    points: DataFrame, dims: Sequence[str], n_components: float
) -> Projection:
    """Fit principal components scaled to unit sample variance.

    An ``n_components`` below 1 selects the fewest components whose cumulative explained variance ratio exceeds it;
    a whole number selects that many. Data with zero variance gets a single all-zero axis.
    """
    mean, variances, axes = _compute_principal_axes(points, dims)
    ratios = _explained_variance_ratios(variances)
    n_axes = (
        int(n_components)
        if n_components >= 1
        else int(np.searchsorted(np.cumsum(ratios), n_components, side="right")) + 1
    )
    n_axes = min(n_axes, np.count_nonzero(variances))
    if n_axes == 0:
        return Projection(mean.tolist(), [[0.0] * len(dims)], [0.0])
    scaled_axes = axes[:n_axes] / np.sqrt(variances[:n_axes, None])
    return Projection(mean.tolist(), scaled_axes.tolist(), ratios[:n_axes].tolist())


def fit_truncated_svd(
    points: DataFrame, dims: Sequence[str], n_components: int
) -> Projection:
    """Fit up to ``n_components`` right singular vectors of the uncentred data; those beyond its rank are zero."""
    origin = np.zeros(len(dims))
    eigenvalues, axes = _eigendecompose(_compute_moments(points, dims, origin)[1:, 1:])
    axes[eigenvalues == 0] = 0.0
    return Projection(
        origin.tolist(),
        axes[:n_components].tolist(),
        _explained_variance_ratios(eigenvalues)[:n_components].tolist(),
    )


def _compute_moments(
    points: DataFrame, dims: Sequence[str], origin: np.ndarray
) -> np.ndarray:
    """Sum the weighted outer products of (1, x - origin): the count, sums and cross-products in one matrix."""

    def sum_outer_products(tables: Iterable[pa.Table]) -> Iterator[np.ndarray]:
        for table in tables:
            augmented = np.column_stack(
                [np.ones(table.num_rows), columns_to_matrix(table, dims) - origin]
            )
            yield ((augmented.T * column(table, "weight")) @ augmented).ravel()

    size = len(dims) + 1
    return sum_over_partitions(points, size * size, sum_outer_products).reshape(
        size, size
    )


def _compute_principal_axes(
    points: DataFrame, dims: Sequence[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the mean, variances and axes. Moments are taken about one of the points to avoid cancellation."""
    first_row = points.first()
    if first_row is None:
        return np.zeros(len(dims)), np.zeros(len(dims)), np.eye(len(dims))
    origin = np.array([first_row[dim] for dim in dims])
    moments = _compute_moments(points, dims, origin)
    count, sums = moments[0, 0], moments[0, 1:]
    covariance = (moments[1:, 1:] - np.outer(sums, sums) / count) / max(count - 1, 1)
    return origin + sums / count, *_eigendecompose(covariance)


def _eigendecompose(symmetric_matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return eigenvalues, largest first, and eigenvectors as rows whose first largest-magnitude entry is positive."""
    values, vectors = np.linalg.eigh(symmetric_matrix)
    values, axes = values[::-1], vectors.T[::-1]
    magnitudes = np.abs(axes)
    max_indices = (
        magnitudes >= magnitudes.max(axis=1, keepdims=True) * (1 - 1e-9)
    ).argmax(axis=1)
    signs = np.sign(axes[np.arange(len(axes)), max_indices])
    return (
        np.where(values > max(values[0], 0.0) * _EPSILON, values, 0.0),
        axes * signs[:, None],
    )


def _explained_variance_ratios(variances: np.ndarray) -> np.ndarray:
    return variances / variances.sum() if variances.any() else variances
