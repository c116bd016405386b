"""Test patch-based repulsive forces on a block of a large t-SNE embedding against full-grid convolution."""

import numpy as np

from cohortwise.columns import get_dimension_columns
from cohortwise.functions import layout
from cohortwise.functions.layout import Grid
from cohortwise.operators import tsne
from cohortwise.operators.points import deduplicate_points
from tests import brute_force
from tests.tables import make_blobs, to_pandas, make_vector_table


def test_step_convolves_only_patches_around_moving_points(monkeypatch):
    rng = np.random.default_rng(0)
    grid = Grid.around(300)
    start = rng.uniform(20, 60, (1500, 2))
    background_density = grid.density(rng.uniform(-99, 99, (30_000, 2)), 1.0)
    weight = rng.integers(1, 4, 1500)
    moved = start + rng.normal(0, 1, start.shape)
    expected = list(map(grid.whole_field(background_density, weight), (start, moved)))
    field = grid.patched_field(
        grid.potential(background_density + grid.density(start, weight)), start, weight
    )

    fft_sizes, original_irfft2 = [], np.fft.irfft2
    monkeypatch.setattr(
        np.fft,
        "irfft2",
        lambda spectra: fft_sizes.append(spectra.size) or original_irfft2(spectra),
    )
    assert np.linalg.norm(field(moved) - expected[1]) < 0.05 * np.linalg.norm(
        expected[1]
    )
    np.testing.assert_allclose(field(start), expected[0], atol=1e-5)
    assert max(fft_sizes) < grid.nodes**2 / 20


def test_patch_based_embedding_preserves_neighbour_recall(spark, monkeypatch):
    dims, recalls = list(get_dimension_columns(4)), []
    points = deduplicate_points(
        make_vector_table(spark, make_blobs([900, 700, 500], width=4)[0]), dims
    )
    for nodes in (layout.WHOLE_GRID_NODES, 0):
        monkeypatch.setattr(layout, "WHOLE_GRID_NODES", nodes)
        embedding = to_pandas(tsne.embed(points, dims))
        recalls.append(
            brute_force.neighbour_recall(
                embedding[dims].to_numpy(), embedding[list(tsne.AXES)].to_numpy(), 15
            )
        )
    assert recalls[1] > recalls[0] - 0.02 > 0.5
