"""Distances from rows to centres that are kept in a DataFrame, because there may be one per density peak.

The centres are partitioned into spatial blocks. Each row searches the block of its assigned centre first, then only
the blocks that a distance bound cannot prune. Within a block, the same bound prunes tiles of centres.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cohortwise.functions.arrays import column, columns_to_matrix
from cohortwise.functions.spatial import (
    ScaledBoxes,
    Tiles,
    find_candidates_in_radius,
    find_nearest_in_radius,
    find_nearest_with_other_label,
    pad_radius,
)
from cohortwise.functions.sql import to_sql_literal, quote_identifier
from cohortwise.operators.joins import with_cluster_stats
from cohortwise.operators.neighbours import Blocks, partition_into_blocks
from cohortwise.operators.search import with_all_search_results, with_best_search_result
from cohortwise.runtime import stage

# Bound on the total probability of a row's pruned centres, relative to its largest probability: below rounding error.
_NEGLIGIBLE_ODDS = 2.0**-53


@dataclass(frozen=True)
class StoredCentres:
    """A materialised DataFrame of ``count`` centres, with ``cluster`` and the coordinate columns ``dims``."""

    rows: DataFrame
    dims: Sequence[str]
    count: int

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per centre with its ``cluster`` and coordinates."""
        return self.rows

    def with_distances(self, members: DataFrame) -> DataFrame:
        """Add the same columns as :func:`~cohortwise.operators.scoring.with_center_distances`."""
        dims = self.dims

        def search_block(block: pa.Table, queries: pa.Table) -> dict[str, np.ndarray]:
            block = block.sort_by("cluster")
            points_and_labels = (
                columns_to_matrix(queries, dims),
                column(queries, "cluster"),
            )
            clusters = column(block, "cluster")
            nearest, distances = find_nearest_with_other_label(
                *points_and_labels,
                column(queries, "_reach"),
                columns_to_matrix(block, dims),
                clusters,
            )
            return {
                "distance": pad_radius(distances),
                "length": distances,
                "cluster": clusters[nearest],
            }

        joined_df = stage(
            with_cluster_stats(
                members,
                self._blocks.points,
                block="block",
                _own=f"struct({', '.join(dims)})",
            )
        )
        schema = "distance double, length double, cluster int"
        distances_df = with_best_search_result(
            self._blocks, joined_df.filter("block IS NOT NULL"), search_block, schema
        ).selectExpr(
            *map(quote_identifier, members.columns),
            f"sqrt({' + '.join(f'pow({dim} - _own.{dim}, 2D)' for dim in dims)}) AS dist_assigned",
            "if(best.length < double('inf'), best.cluster, NULL) AS nearest_other_cluster",
            "nullif(best.length, double('inf')) AS dist_nearest_other",
            "dist_nearest_other - dist_assigned AS gap_euclid",
        )
        return distances_df.unionByName(
            joined_df.filter("block IS NULL").drop("block", "_own"),
            allowMissingColumns=True,
        )

    @cached_property
    def _blocks(self) -> Blocks:
        return partition_into_blocks(self.rows, self.dims, neighbours=1)


def with_soft_assignment_odds(
    distances_df: DataFrame,
    centres: DataFrame,
    dims: Sequence[str],
    variances: Sequence[str],
    temperature: float,
) -> DataFrame:
    """Compute soft-assignment odds exp(-m^2 / 2T), where m is the Mahalanobis distance under a centre's ``variances``.

    Adds m^2 to the assigned centre (``_to_own``) and to the nearest other centre (``_to_other``), the most likely
    cluster (``_likeliest``), and the sum of all odds relative to that cluster's (``_odds``). A centre whose m^2
    exceeds that of any other by ``pruning_margin`` is negligible, and a bounding box with its centres' largest
    variances gives a lower bound on their m^2.
    """
    scale_cols = [f"_scale_{dim}" for dim in dims]
    scale_exprs = (
        f"1 / {variance} AS {scale}" for variance, scale in zip(variances, scale_cols)
    )
    centres = centres.selectExpr("int(cluster) AS cluster", *dims, *scale_exprs)
    pruning_margin = 2 * temperature * math.log(centres.count() / _NEGLIGIBLE_ODDS)
    blocks = partition_into_blocks(centres, dims, neighbours=1)

    def search_block(block: pa.Table, queries: pa.Table) -> dict[str, np.ndarray]:
        block = block.sort_by("cluster")
        points = columns_to_matrix(queries, dims)
        positions = columns_to_matrix(block, dims)
        inv_variances = columns_to_matrix(block, scale_cols)

        def compute_sq_distances(
            rows: np.ndarray, candidates: np.ndarray
        ) -> np.ndarray:
            terms = zip(
                points[rows].T[:, :, None],
                positions[candidates].T,
                inv_variances[candidates].T,
            )
            return sum(
                np.square(values - centre) * inv_variance
                for values, centre, inv_variance in terms
            )

        tiles = Tiles(positions)
        odds = np.zeros(len(points))
        boxes = tiles.outlines(np.hstack([positions, inv_variances]), ScaledBoxes)
        radius = column(queries, "_reach")
        nearest, _ = find_nearest_in_radius(
            points,
            radius,
            tiles,
            boxes,
            lambda rows, candidates: np.sqrt(compute_sq_distances(rows, candidates)),
        )
        min_sq_distances = sum(
            (np.square(points - positions[nearest]) * inv_variances[nearest]).T
        )
        radius = np.where(
            nearest < 0,
            -1,
            np.minimum(radius, pad_radius(np.sqrt(min_sq_distances + pruning_margin))),
        )
        for rows, candidates in find_candidates_in_radius(points, radius, tiles, boxes):
            odds[rows] += np.exp(
                np.minimum(
                    min_sq_distances[rows, None]
                    - compute_sq_distances(rows, candidates),
                    0,
                )
                / (2 * temperature)
            ).sum(axis=1)
        return {
            "distance": radius,
            "least": min_sq_distances,
            "cluster": column(block, "cluster")[nearest],
            "odds": odds,
        }

    def sq_distance_sql(centre_col: str) -> str:
        return " + ".join(
            f"pow({dim} - {centre_col}.{dim}, 2D) * {centre_col}.{scale}"
            for dim, scale in zip(dims, scale_cols)
        )

    centre_struct = f"struct({', '.join([*dims, *scale_cols])})"
    joined_df = with_cluster_stats(
        distances_df, blocks.points, block="block", _own=centre_struct
    )
    joined_df = with_cluster_stats(
        joined_df, blocks.points, "nearest_other_cluster", _other=centre_struct
    ).selectExpr(
        "* EXCEPT (_own, _other)",
        f"{sq_distance_sql('_own')} AS _to_own",
        f"{sq_distance_sql('_other')} AS _to_other",
    )
    directory = blocks.layout.directory(
        blocks.points.select("block", *dims, *scale_cols), ScaledBoxes
    )
    relative_odds_sql = f"part.odds * exp((_best.least - part.least) * {to_sql_literal(0.5 / temperature)})"
    return (
        with_all_search_results(
            blocks,
            joined_df,
            search_block,
            "distance double, least double, cluster int, odds double",
            directory,
        )
        .selectExpr(
            "*",
            "array_min(transform(answers, part -> struct(part.least, part.cluster))) AS _best",
        )
        .selectExpr(
            "*",
            f"aggregate(answers, 0D, (total, part) -> total + {relative_odds_sql}) AS _odds",
        )
        .selectExpr("* EXCEPT (answers, _best)", "_best.cluster AS _likeliest")
    )
