"""Task-local t-SNE forces: attraction along neighbour graph edges and repulsion from a density grid."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from cohortwise.functions.arrays import iter_row_slices
from cohortwise.functions.spatial import find_nearest_neighbours

# This spacing resolves the Student-t kernel. The grid gets coarser once it hits the limit on nodes per side.
_GRID_SPACING = 0.7
_MAX_GRID_NODES = 2048

# Up to this many nodes per side, a block convolves the whole grid at each step. Larger grids use _PATCH_SIZE patches.
WHOLE_GRID_NODES = 512
_PATCH_SIZE = 24

_MOMENTUM = 0.85
_MAX_STEP_SIZE = 2.0
_EDGE_BATCH_SIZE = 1 << 14

# Maps the positions of the moving points to the gradient of the embedding's potential at those positions.
RepulsionField = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Grid:
    """A ``nodes`` by ``nodes`` grid spanning ``-reach`` to ``reach`` along each axis."""

    reach: float
    nodes: int

    @classmethod
    def around(cls, extent: float) -> "Grid":
        """Create a grid covering an embedding within ``extent`` of the origin, with padding for it to grow."""
        half_width = 1.15 * extent + 5
        return cls(
            half_width,
            min(32 * math.ceil(2 * half_width / _GRID_SPACING / 32), _MAX_GRID_NODES),
        )

    @property
    def spacing(self) -> float:
        """The distance between neighbouring nodes."""
        return 2 * self.reach / (self.nodes - 1)

    def density(self, positions: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Accumulate point weights onto the grid nodes by bilinear interpolation."""
        nodes, coeffs = self._nearby(positions)
        return np.bincount(nodes.ravel(), (coeffs * weight).ravel(), self.nodes**2)

    def potential(self, density: np.ndarray) -> np.ndarray:
        """Convolve a density with the Student-t kernel."""
        spectrum = np.fft.rfft2(
            density.reshape(self.nodes, self.nodes), (2 * self.nodes, 2 * self.nodes)
        )
        return np.fft.irfft2(spectrum * self._kernel)[: self.nodes, : self.nodes]

    def slopes(self, potential: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Interpolate the gradient of a potential at the given positions."""
        nodes, coeffs = self._nearby(positions)
        return np.array(
            [
                (gradient.take(nodes) * coeffs).sum(axis=0)
                for gradient in np.gradient(potential, self.spacing)
            ]
        )

    def whole_field(
        self, others: np.ndarray | float, weight: np.ndarray
    ) -> RepulsionField:
        """Build a full-grid repulsion field for weighted moving points, given the fixed density of all ``others``."""
        return lambda positions: self.slopes(
            self.potential(others + self.density(positions, weight)), positions
        )

    def patched_field(
        self, potential: np.ndarray, start: np.ndarray, weight: np.ndarray
    ) -> RepulsionField:
        """Build a patch-based repulsion field, given the global ``potential`` with the weighted points at ``start``.

        Only the near field of each point's kernel moves with it; the smooth far field stays at its start position.
        Each step thus convolves only the patches containing moving points, at a cost independent of embedding size.
        """
        patches_per_side = -(-self.nodes // _PATCH_SIZE) + 1
        margin = _PATCH_SIZE // 2
        width = patches_per_side * _PATCH_SIZE
        offsets = np.fft.fftfreq(2 * _PATCH_SIZE, 1 / (2 * _PATCH_SIZE * self.spacing))
        sq_dists = offsets[:, None] ** 2 + offsets**2
        sq_cutoff = (margin * self.spacing) ** 2
        near_kernel = np.square(
            np.maximum(sq_cutoff - sq_dists, 0) / (1 + sq_cutoff)
        ) / (1 + sq_dists)

        # Shift all potentials by the margin, so that each patch's potential covers exactly 2x2 patches.
        kernel_fft = np.fft.rfft2(np.roll(near_kernel, margin, axis=(0, 1))).astype(
            np.complex64
        )
        near_field = np.zeros((width, width), np.float32)
        patches = near_field.reshape(
            patches_per_side, _PATCH_SIZE, patches_per_side, _PATCH_SIZE
        )

        def add_near_field(
            positions: np.ndarray,
        ) -> tuple[np.ndarray, np.ndarray, list[tuple]]:
            """Add points to ``near_field``; return their node indices in it, coefficients and the updated patches."""
            nodes, coeffs = self._nearby(positions)
            row, column = np.divmod(nodes, self.nodes)
            patch = row // _PATCH_SIZE * patches_per_side + column // _PATCH_SIZE
            is_occupied = np.bincount(patch.ravel()) > 0
            cells = (
                (np.cumsum(is_occupied) - 1)[patch] * _PATCH_SIZE + row % _PATCH_SIZE
            ) * _PATCH_SIZE + column % _PATCH_SIZE
            density = np.bincount(
                cells.ravel(),
                (coeffs * weight).ravel(),
                is_occupied.sum() * _PATCH_SIZE**2,
            )
            spectra = np.fft.rfft2(
                density.astype(np.float32).reshape(-1, _PATCH_SIZE, _PATCH_SIZE),
                near_kernel.shape,
            )
            quadrants = np.fft.irfft2(spectra * kernel_fft).reshape(
                -1, 2, _PATCH_SIZE, 2, _PATCH_SIZE
            )
            (top, left), updated_patches = (
                np.divmod(np.flatnonzero(is_occupied), patches_per_side),
                [],
            )
            for row_offset, col_offset in np.ndindex(2, 2):
                updated_patches.append(
                    (top + row_offset, slice(None), left + col_offset)
                )
                patches[updated_patches[-1]] += quadrants[:, row_offset, :, col_offset]
            return (row + margin) * width + column + margin, coeffs, updated_patches

        add_near_field(start)
        fixed_field = (
            np.pad(
                potential,
                (margin, width - margin - self.nodes),
                "reflect",
                reflect_type="odd",
            )
            - near_field
        )
        near_field.fill(0)

        def compute_gradient(positions: np.ndarray) -> np.ndarray:
            nodes, coeffs, updated_patches = add_near_field(positions)
            stencil = nodes + np.array([width, 1, -width, -1])[:, None, None]
            potentials = fixed_field.take(stencil) + near_field.take(stencil)
            for patch_idx in updated_patches:
                patches[patch_idx] = 0
            return ((potentials[:2] - potentials[2:]) * coeffs).sum(axis=1) / (
                2 * self.spacing
            )

        return compute_gradient

    def own_potential(self, positions: np.ndarray, weight: np.ndarray) -> float:
        """Return the self-interaction term of the weighted points, which :meth:`similarity` subtracts."""
        _, coeffs = self._nearby(positions)
        sq_offsets = np.array([[0, 1, 1, 2], [1, 0, 2, 1], [1, 2, 0, 1], [2, 1, 1, 0]])
        return ((1 / (1 + sq_offsets * self.spacing**2) @ coeffs) * coeffs).sum(
            axis=0
        ) @ np.square(weight, dtype=float)

    def similarity(self, density: np.ndarray, self_interaction: float) -> float:
        """Return the total similarity to customers at other points, averaged over all customers."""
        return max(
            (density @ self.potential(density).ravel() - self_interaction)
            / density.sum(),
            1.0,
        )

    @cached_property
    def _kernel(self) -> np.ndarray:
        offsets = np.fft.fftfreq(2 * self.nodes, 1 / (2 * self.nodes * self.spacing))
        return np.fft.rfft2(1 / (1 + offsets[:, None] ** 2 + offsets**2)).real

    def _nearby(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the four nodes around each position and their bilinear interpolation coefficients."""
        (u, v), (row, column) = np.modf(
            np.clip((positions.T + self.reach) / self.spacing, 0, self.nodes - 1.001)
        )
        nodes = (row * self.nodes + column).astype(np.int64) + np.array(
            [0, 1, self.nodes, self.nodes + 1]
        )[:, None]
        return nodes, np.array([(1 - u) * (1 - v), (1 - u) * v, u * (1 - v), u * v])


def compute_affinities(
    points: np.ndarray, weight: np.ndarray, n_queries: int, perplexity: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the neighbours of the first ``n_queries`` points and their Gaussian affinities at the given perplexity.

    Affinities are normalised over the nearest ``3 * perplexity`` customers, including duplicates of the point itself.
    """
    k = min(int(3 * perplexity), len(points) - 1)
    neighbours = np.empty((n_queries, k + 1), dtype=np.int32)
    sq_dists = np.empty((n_queries, k + 1))
    for rows, indices, dists in find_nearest_neighbours(
        points[:n_queries], points, k + 1
    ):
        neighbours[rows], sq_dists[rows] = indices, np.square(dists)
    customer_counts = np.diff(
        np.minimum(np.cumsum(weight[neighbours], axis=1) - 1, k), axis=1, prepend=0
    ).astype(np.float32)
    sq_dists = (
        sq_dists - np.where(customer_counts[:, :1] > 0, 0, sq_dists[:, 1:2])
    ) * (customer_counts > 0)
    sq_dists = (
        sq_dists / np.maximum(sq_dists.max(axis=1, keepdims=True), np.finfo(float).tiny)
    ).astype(np.float32)
    log_precision = np.full((n_queries, 1), 4, dtype=np.float32)
    for iteration in range(12):
        exponents = np.minimum(sq_dists * np.exp(log_precision), 30)
        affinity = customer_counts * np.exp(-exponents)
        total = affinity.sum(axis=1, keepdims=True)
        entropy = (
            np.log(total) + (affinity * exponents).sum(axis=1, keepdims=True) / total
        )
        log_precision += (
            np.where(entropy > np.log(min(perplexity, max(k / 3, 1))), 8, -8)
            / 2**iteration
        )
    return neighbours[:, 1:], (affinity / total)[:, 1:]


def run_gradient_descent(
    positions: np.ndarray,
    weight: np.ndarray,
    neighbours: np.ndarray,
    affinity: np.ndarray,
    repulsion_field: RepulsionField,
    similarity: float,
    steps: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Optimise the first ``len(neighbours)`` points; return their positions and the cost of their edges.

    The remaining points stay fixed. Each edge attracts both endpoints with half its weight. An edge to a
    fixed point gets its full weight, to account for the reverse edge that is only visible to the other block.
    """
    n_moving = len(neighbours)
    targets = neighbours.astype(np.intp)
    cost = np.zeros(len(neighbours))
    coords = positions.T.astype(np.float32)
    velocity = np.zeros((2, n_moving))
    mass = weight[:n_moving]
    edge_weights = (
        np.where(neighbours < n_moving, affinity / 2, affinity) * mass[:, None]
    ).astype(np.float32)

    def iter_edge_batches() -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield each batch's rows, edge offsets as complex numbers, and 1 plus the squared edge lengths."""
        complex_coords = coords[0] + 1j * coords[1]
        for rows in iter_row_slices(*neighbours.shape, cells=_EDGE_BATCH_SIZE):
            offsets = complex_coords[:n_moving][rows, None] - complex_coords.take(
                targets[rows]
            )
            yield rows, offsets, 1 + np.square(offsets.real) + np.square(offsets.imag)

    incoming_weights = np.bincount(
        targets.ravel(), edge_weights.ravel(), len(positions)
    )[:n_moving]
    learning_rate = 2 / np.maximum(
        (edge_weights.sum(axis=1) + incoming_weights) / mass, 0.5
    )
    for step in range(steps):
        forces = np.zeros(len(positions), np.complex64)
        for rows, offsets, inverse_kernel in iter_edge_batches():
            offsets *= edge_weights[rows] / inverse_kernel
            np.add.at(forces, targets[rows].ravel(), offsets.ravel())
            forces[:n_moving][rows] -= offsets.sum(axis=1)
            if step == steps - 1:
                cost[rows] = (affinity[rows] * np.log(inverse_kernel)).sum(
                    axis=1, dtype=float
                )
        attraction = np.array([forces.real[:n_moving], forces.imag[:n_moving]]) / mass
        repulsion = repulsion_field(coords[:, :n_moving].T) / (-2 * similarity)
        velocity = np.clip(
            _MOMENTUM * velocity + learning_rate * (attraction + repulsion),
            -_MAX_STEP_SIZE,
            _MAX_STEP_SIZE,
        )
        coords[:, :n_moving] += velocity
    return coords[:, :n_moving].T.astype(float), cost
