"""t-SNE over all customers, using block-wise gradient descent.

Attraction acts between nearest neighbours, so a block needs only its halo, and its neighbour graph is built once.
Repulsion acts between all points, but smoothly, so a density grid of the whole embedding is enough (Linderman
et al., 2019). In each epoch, every block updates its own points while the rest of the embedding is held fixed; then
the halos and the grid, which is sized to the embedding, are refreshed. The embedding is initialised from a layout of
a few landmarks, which replaces t-SNE's slow early phase. A large grid is convolved once per epoch, and each block
only corrects it around its own points.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cohortwise.functions import layout
from cohortwise.functions.arrays import column, columns_to_matrix, matrix_to_columns
from cohortwise.functions.layout import (
    RepulsionField,
    Grid,
    compute_affinities,
    run_gradient_descent,
)
from cohortwise.functions.spatial import find_nearest_neighbours
from cohortwise.operators.neighbours import find_halo_points, partition_into_blocks
from cohortwise.operators.points import sum_over_partitions
from cohortwise.operators.sampling import sample_exact
from cohortwise.runtime import (
    checkpoint,
    run_concurrently,
    trigger_context_cleanup,
    stage,
)

AXES = ("tsne_x", "tsne_y")

_EPOCH_STEPS = 40

# The initial radius gives each point roughly the area it will need, and is at least _MIN_RADIUS.
_RADIUS_PER_SQRT_POINT = 0.5
_MIN_RADIUS = 30.0


def embed(
    points: DataFrame,
    dims: Sequence[str],
    perplexity: float = 30,
    max_steps: int = 1000,
    tolerance: float = 0.04,
    n_landmarks: int = 1000,
) -> DataFrame:
    """Compute ``tsne_x`` and ``tsne_y`` for a materialised DataFrame of distinct, weighted points.

    Gradient descent stops when an epoch reduces the KL divergence by less than ``tolerance``.
    """
    n_neighbours = int(3 * perplexity)
    blocks = partition_into_blocks(points.select(*dims, "weight"), dims, n_neighbours)
    landmarks = columns_to_matrix(
        sample_exact(points.select(*dims), n_landmarks, dims, seed=0).toArrow(), dims
    )
    if len(landmarks) < 2:
        return points.selectExpr(*dims, *(f"0D AS {axis}" for axis in AXES))
    radius = max(_MIN_RADIUS, _RADIUS_PER_SQRT_POINT * math.sqrt(points.count()))
    halo, landmark_positions = run_concurrently(
        points.sparkSession,
        lambda: checkpoint(find_halo_points(blocks, n_neighbours)),
        lambda: radius * _embed_landmarks(landmarks),
    )
    sort_keys = [("is_halo", "ascending"), *((dim, "ascending") for dim in dims)]

    def build_embedding_table(
        table: pa.Table, positions: np.ndarray, costs: np.ndarray
    ) -> pa.Table:
        base_columns = {name: table[name] for name in ("block", "weight", *dims)}
        return pa.table(
            base_columns | matrix_to_columns(AXES, positions) | {"cost": costs}
        )

    def initialise_block(table: pa.Table, halo_table: pa.Table) -> pa.Table:
        table = table.sort_by(sort_keys[1:])
        halo_table = halo_table.sort_by(sort_keys[1:])
        vectors = columns_to_matrix(table, dims)
        weight = np.append(column(table, "weight"), column(halo_table, "weight"))
        neighbour_indices, affinity = compute_affinities(
            np.vstack([vectors, columns_to_matrix(halo_table, dims)]),
            weight,
            len(table),
            perplexity,
        )
        positions = np.random.default_rng(0).normal(0, 0.1, (len(table), 2))
        for rows, nearest, _ in find_nearest_neighbours(vectors, landmarks, 1):
            positions[rows] += landmark_positions[nearest[:, 0]]
        table = build_embedding_table(table, positions, np.full(len(table), np.inf))
        for name, values in (("links", neighbour_indices), ("affinity", affinity)):
            table = table.append_column(name, [[row.tobytes() for row in values]])
        return table

    def optimise_block(
        build_field: Callable[..., RepulsionField],
        similarity: float,
        graph: pa.Table,
        embedding: pa.Table,
    ) -> pa.Table:
        graph, embedding = graph.sort_by(sort_keys[1:]), embedding.sort_by(sort_keys)
        neighbour_indices, affinity = (
            np.frombuffer(b"".join(graph[name].to_pylist()), dtype).reshape(
                len(graph), -1
            )
            for name, dtype in (("links", np.int32), ("affinity", np.float32))
        )
        positions = columns_to_matrix(embedding, AXES)
        weight = column(embedding, "weight")
        block_rows = slice(len(graph))
        field = build_field(positions[block_rows], weight[block_rows])
        positions_and_costs = run_gradient_descent(
            positions,
            weight,
            neighbour_indices,
            affinity,
            field,
            similarity,
            _EPOCH_STEPS,
        )
        return build_embedding_table(embedding[block_rows], *positions_and_costs)

    schema = f"block int, weight bigint, {blocks.coordinates}, tsne_x double, tsne_y double, cost double"
    initial_df = stage(
        blocks.meet(halo, initialise_block, f"{schema}, links binary, affinity binary")
    )
    blocks = blocks.narrowed(initial_df.select("block", *dims, "links", "affinity"))
    previous_cost, embedding = math.inf, initial_df.drop("links", "affinity")
    for _ in range(0, max_steps, _EPOCH_STEPS):
        grid, density, similarity, cost = _compute_embedding_stats(embedding)
        if previous_cost - cost < tolerance:
            break
        halo_embedding = halo.join(
            embedding.drop("block", "weight"), list(dims)
        ).selectExpr("*", "true AS is_halo")
        embedding_with_halo = embedding.selectExpr("*", "false AS is_halo").unionByName(
            halo_embedding
        )
        with _broadcast_field(points.sparkSession, grid, density) as build_field:
            previous_cost, embedding = cost, stage(
                blocks.meet(
                    embedding_with_halo,
                    partial(optimise_block, build_field, similarity),
                    schema,
                )
            )

        # Every epoch shuffles the whole neighbour graph, and the shuffle files would otherwise accumulate.
        trigger_context_cleanup(points.sparkSession)
    return embedding.select(*dims, *AXES)


@contextmanager
def _broadcast_field(
    spark: SparkSession, grid: Grid, density: np.ndarray
) -> Iterator[Callable[..., RepulsionField]]:
    """Broadcast the grid's density or potential for one epoch.

    Yields a function that builds a block's repulsion field from its positions and weights.
    """
    is_small_grid = grid.nodes <= layout.WHOLE_GRID_NODES
    grid_broadcast = spark.sparkContext.broadcast(
        density if is_small_grid else replace(grid).potential(density)
    )

    def build_field(
        initial_positions: np.ndarray, weight: np.ndarray
    ) -> RepulsionField:
        if is_small_grid:
            return grid.whole_field(
                grid_broadcast.value - grid.density(initial_positions, weight), weight
            )
        return grid.patched_field(grid_broadcast.value, initial_positions, weight)

    try:
        yield build_field
    finally:
        grid_broadcast.destroy()


def _compute_embedding_stats(
    embedding: DataFrame,
) -> tuple[Grid, np.ndarray, float, float]:
    """Return a grid covering the embedding, its density, the mean similarity and the KL divergence up to a constant."""
    agg_exprs = (
        "max(greatest(abs(tsne_x), abs(tsne_y)))",
        "sum(weight * cost) / sum(weight)",
    )
    extent, cost = embedding.selectExpr(*agg_exprs).first()
    grid = Grid.around(extent)

    def iter_densities(tables: Iterable[pa.Table]) -> Iterator[np.ndarray]:
        for table in tables:
            positions_and_weights = columns_to_matrix(table, AXES), column(
                table, "weight"
            )
            yield np.append(
                grid.density(*positions_and_weights),
                grid.own_potential(*positions_and_weights),
            )

    sums = sum_over_partitions(embedding, grid.nodes**2 + 1, iter_densities)

    # Convolve on a copy of the grid so that its kernel is not serialised with the tasks.
    similarity = replace(grid).similarity(sums[:-1], sums[-1])
    return grid, sums[:-1], similarity, cost + math.log(similarity)


def _embed_landmarks(landmarks: np.ndarray) -> np.ndarray:
    """Run t-SNE on the landmarks alone, with PCA initialisation, and scale the result to [-1, 1]."""
    ranks = np.argsort(np.argsort(landmarks, axis=0), axis=0) * (
        np.ptp(landmarks, axis=0) > 0
    )
    components = np.linalg.svd(
        np.pad(ranks - ranks.mean(axis=0), ((0, 0), (0, 1))), full_matrices=False
    )[0][:, :2]
    positions = 100 * components
    weight = np.ones(len(landmarks))
    neighbour_indices, affinity = compute_affinities(
        landmarks, weight, len(landmarks), perplexity=10
    )
    for exaggeration in (4,) * 6 + (1,) * 14:
        grid = Grid.around(np.abs(positions).max())
        similarity = grid.similarity(
            grid.density(positions, weight), grid.own_potential(positions, weight)
        )
        field = grid.whole_field(0.0, weight)
        positions, _ = run_gradient_descent(
            positions,
            weight,
            neighbour_indices,
            exaggeration * affinity,
            field,
            similarity,
            steps=10,
        )
    positions = positions - (positions.min(axis=0) + positions.max(axis=0)) / 2
    return positions / max(np.abs(positions).max(), 1e-9)
