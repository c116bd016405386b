"""NumPy helpers for the Arrow batches that tasks work on."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

# Tasks hold at most this many rows, and this many cells of a distance matrix, at a time.
CHUNK_ROWS = 200_000
MATRIX_CELLS = 1 << 16

# Up to this many centres, plain differences are as fast as a matrix product and break ties exactly.
_SMALL_CENTRE_COUNT = 32

# A squared distance below this fraction of that to the origin has under nine reliable digits in a matrix product.
_PRECISION_TOLERANCE = 1e-7

# A patch of a large distance matrix is this tall, so that its narrow factor stays in the processor's nearest cache.
BLOCK_ROWS = 1 << 10


def column(table: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    """Return one column as an array."""
    return table.column(name).to_numpy(zero_copy_only=False)


def columns_to_matrix(
    table: pa.Table | pa.RecordBatch, names: Sequence[str]
) -> np.ndarray:
    """Return several columns as a matrix with one row per table row."""
    return np.array([column(table, name) for name in names]).T


def matrix_to_columns(
    names: Sequence[str], values: np.ndarray
) -> dict[str, np.ndarray]:
    """Split a matrix into named columns; the inverse of :func:`matrix`."""
    return dict(zip(names, values.T, strict=True))


def chunks(
    batches: Iterable[pa.RecordBatch], rows: int = CHUNK_ROWS
) -> Iterator[pa.Table]:
    """Gather a partition's batches into non-empty tables of about ``rows`` rows."""
    held, count = [], 0
    for batch in batches:
        held.append(batch)
        count += batch.num_rows
        if count >= rows:
            yield pa.Table.from_batches(held)
            held, count = [], 0
    if count:
        yield pa.Table.from_batches(held)


def iter_row_slices(
    rows: int, width: int, cells: int = MATRIX_CELLS
) -> Iterator[slice]:
    """Cut the rows of a ``rows`` by ``width`` matrix into slices that stay in the processor's cache."""
    step = max(4, cells // max(width, 1))
    return (slice(start, start + step) for start in range(0, rows, step))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.arange(lengths.sum()) + np.repeat(
        starts + lengths - np.cumsum(lengths), lengths
    )


def groups(keys: np.ndarray) -> Iterator[tuple[object, np.ndarray]]:
    """Yield each distinct key with the positions at which it occurs."""
    order = np.argsort(keys, kind="stable")
    distinct, starts = np.unique(keys[order], return_index=True)
    return zip(distinct.tolist(), np.split(order, starts[1:]))


def argmin_by_group(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the position of the smallest value of each distinct key, in key order."""
    order = np.lexsort((values, keys))
    return order[np.unique(keys[order], return_index=True)[1]]


def sum_by_label(labels: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    """Sum the rows of a matrix by label, for the labels 0 to ``count`` - 1."""
    return np.array([np.bincount(labels, part, count) for part in values.T]).T


def aggregate_histogram(
    cells: np.ndarray, counts: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct cells of a histogram in order, with their sums; a dense array serves if it is small."""
    if len(cells) == 0:
        return cells, counts
    if size < 16 * len(cells):
        sums = np.bincount(cells, counts)
        filled = np.flatnonzero(sums > 0)
        return filled, sums.take(filled)
    filled, place = numbered(cells)
    return filled, np.bincount(place, counts)


def numbered(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values among at least one non-negative integer, and each one's place among those.

    If there is room, each integer carries its position in its last bits, since a plain sort is much the fastest.
    """
    bits = len(cells).bit_length()
    if int(cells.max()).bit_length() + bits > 63:
        return np.unique(cells, return_inverse=True)
    packed = np.sort(cells.astype(np.int64, copy=False) << bits | np.arange(len(cells)))
    values = packed >> bits
    place = np.empty(len(cells), np.int64)
    is_first = np.append(True, values[1:] != values[:-1])
    place[packed & ((1 << bits) - 1)] = np.cumsum(is_first) - 1
    return values[is_first], place


def iter_squared_distances(
    left: np.ndarray, right: np.ndarray, origin: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield squared distances from slices of ``left`` to all of ``right``, by one matrix product each.

    The product loses precision far from ``origin``, so that should lie amid the points of interest.
    """
    first, second = _build_distance_factors(left, right, origin)
    for rows in iter_row_slices(len(left), len(right)):
        squares = first[rows] @ second
        yield rows, np.abs(squares, out=squares)


def iter_distance_blocks(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Yield the rows, columns and values of each patch of a distance matrix. The next patch overwrites the values.

    Pairs too close for a matrix product are measured by plain differences, so equal points are exactly 0 apart.
    Few patches have such pairs if both sides are sorted along an axis.
    """
    if len(left) == 0 or len(right) == 0:
        return
    origin = np.median(right, axis=0)
    buffer = np.empty(MATRIX_CELLS)
    (first, second), blur = _build_distance_factors(
        left, right, origin
    ), _PRECISION_TOLERANCE * np.square(right - origin).sum(axis=1)
    parts = [
        (part, second[:, part].copy(), blur[part].max())
        for part in iter_row_slices(len(right), BLOCK_ROWS)
    ]
    for rows in iter_row_slices(len(left), MATRIX_CELLS // BLOCK_ROWS):
        strip = first[rows].copy()
        for part, factor, widest_blur in parts:
            squares = np.matmul(
                strip,
                factor,
                out=buffer[: len(strip) * factor.shape[1]].reshape(len(strip), -1),
            )
            if not squares.min() >= widest_blur:
                down, across = np.divmod(
                    np.flatnonzero(squares < blur[part]), factor.shape[1]
                )
                squares[down, across] = np.square(
                    left[rows][down] - right[part][across]
                ).sum(axis=1)
            yield rows, part, np.sqrt(squares, out=squares)


def _build_distance_factors(
    left: np.ndarray, right: np.ndarray, origin: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the two matrices whose product holds the squared distances from ``left`` to ``right``, up to rounding."""
    first = np.ones((len(origin) + 2, len(left)))
    second = np.ones((len(origin) + 2, len(right)))
    for factor, points, slot in ((first, left, 0), (second, right, 1)):
        np.subtract(points.T, origin[:, None], out=factor[2:])
        np.einsum("ij,ij->j", factor[2:], factor[2:], out=factor[slot])
    first[2:] *= -2
    return first.T, second


def has_precision_loss(
    squares: np.ndarray, points: np.ndarray, origin: np.ndarray
) -> np.ndarray:
    """Mark the points so far from the origin that :func:`pairwise_squares` cannot resolve their given squares."""
    return (squares > 0) & (
        squares < _PRECISION_TOLERANCE * np.square(points - origin).sum(axis=1)
    )


def nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centre, the first on ties, and its squared distance to it."""
    if len(centres) <= _SMALL_CENTRE_COUNT:
        return _find_nearest_by_differences(points, centres)
    labels = np.zeros(len(points), dtype=np.int64)
    origin = np.median(centres, axis=0)
    for rows, squares in iter_squared_distances(points, centres, origin):
        labels[rows] = squares.argmin(axis=1)
    least = np.square(points - centres[labels]).sum(axis=1)
    blurred = has_precision_loss(least, points, origin)
    labels[blurred], least[blurred] = _find_nearest_by_differences(
        points[blurred], centres
    )
    return labels, least


def _find_nearest_by_differences(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    labels = np.zeros(len(points), dtype=np.int64)
    least = np.full(len(points), np.inf)
    for rows in iter_row_slices(*points.shape, cells=MATRIX_CELLS // 2):
        coordinates = np.ascontiguousarray(points[rows].T)
        for label, centre in enumerate(centres):
            offsets = coordinates - centre[:, None]
            squares = np.square(offsets, out=offsets).sum(axis=0)
            np.copyto(labels[rows], label, where=squares < least[rows])
            np.minimum(least[rows], squares, out=least[rows])
    return labels, least
