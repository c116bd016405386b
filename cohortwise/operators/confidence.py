"""Confidence metrics for each customer's cluster assignment.

Raw distances favour compact clusters, so they are calibrated with per-cluster statistics: a radius, a
variance per dimension and a confidence threshold. Each statistic is aggregated over the members and
kept as a DataFrame with one row per centre, which is broadcast when small enough.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cohortwise.functions.arrays import columns_to_matrix
from cohortwise.functions.distances import argmin_expr, squared_distances_expr
from cohortwise.functions.sql import to_sql_literal, quote_identifier
from cohortwise.operators.joins import with_cluster_stats
from cohortwise.operators.quantiles import quantiles
from cohortwise.operators.scoring import AnyCentres, Centres, can_inline_centres
from cohortwise.operators.stored_centres import with_soft_assignment_odds
from cohortwise.runtime import materialise

# Added to radii and variances to avoid division by zero for clusters of identical customers.
EPSILON = 1e-6

# A member is marginal below its cluster's 20th percentile of confidence or below this silhouette score.
CONFIDENCE_PERCENTILE = 0.2
SILHOUETTE_FLOOR = 0.10
_DEFAULT_THRESHOLD = 0.5

_MAX_UNROLLED_CENTRES = 32


def get_variance_columns(centres: AnyCentres) -> list[str]:
    """Return the variance column name for each dimension: var1, var2 and so on."""
    return [f"var{index}" for index in range(1, len(centres.dims) + 1)]


def compute_cluster_dispersion(members: DataFrame, centres: AnyCentres) -> DataFrame:
    """Return each centre's coordinates, ``n_members`` and per-dimension sample variances plus ``EPSILON``.

    Clusters with fewer than two members fall back to the overall variances.
    """
    variance_cols = get_variance_columns(centres)
    variance_exprs = (
        expr(f"var_samp({dim}) + {to_sql_literal(EPSILON)} AS {name}")
        for dim, name in zip(centres.dims, variance_cols)
    )
    stats = materialise(
        members.rollup("cluster").agg(expr("count(*) AS n_members"), *variance_exprs)
    )
    return _join_centre_stats(
        centres.table(members.sparkSession),
        stats,
        _get_overall_stats(stats, EPSILON) | {"n_members": 0},
    )


def compute_cluster_radii(distances: DataFrame, centres: AnyCentres) -> DataFrame:
    """Compute each cluster's ``radius``, the median ``dist_assigned``. Empty clusters use the overall median."""
    rollup_rows = distances.selectExpr(
        "explode(array(cluster, NULL)) AS cluster", "dist_assigned"
    )
    radii = materialise(
        quantiles(rollup_rows, {"radius": ("dist_assigned", 0.5)}, by=["cluster"])
    )
    return _join_centre_stats(
        centres.table(distances.sparkSession).select("cluster"),
        radii,
        _get_overall_stats(radii, 0.0),
    )


def compute_confidence_thresholds(
    assignments: DataFrame,
    centres: AnyCentres,
    percentile: float = CONFIDENCE_PERCENTILE,
) -> DataFrame:
    """Compute each cluster's low-confidence ``threshold`` as a percentile of its members' confidence."""
    thresholds = quantiles(
        assignments, {"threshold": ("confidence_prob", percentile)}, by=["cluster"]
    )
    clusters = centres.table(assignments.sparkSession).select("cluster")
    return _join_centre_stats(clusters, thresholds, {"threshold": _DEFAULT_THRESHOLD})


def with_radius_margins(distances: DataFrame, radii: DataFrame) -> DataFrame:
    """Add both distances normalised by cluster radius, and ``margin_r`` (nearest other minus assigned)."""
    with_assigned_radius = with_cluster_stats(distances, radii, _own="radius")
    return with_cluster_stats(
        with_assigned_radius, radii, "nearest_other_cluster", _other="radius"
    ).selectExpr(
        *map(quote_identifier, distances.columns),
        f"dist_assigned / (_own + {to_sql_literal(EPSILON)}) AS rnd_assigned",
        f"dist_nearest_other / (_other + {to_sql_literal(EPSILON)}) AS rnd_nearest_other",
        "rnd_nearest_other - rnd_assigned AS margin_r",
    )


def with_soft_assignment(
    distances: DataFrame,
    centres: AnyCentres,
    dispersion: DataFrame,
    temperature: float = 1.0,
) -> DataFrame:
    """Add diagonal Mahalanobis distances m and the highest probability from a softmax of -m^2 / 2T over all centres.

    Adds ``mahalanobis_first`` (assigned centre), ``mahalanobis_second`` (nearest other centre),
    ``gap_mahal``, ``confidence_prob`` and its cluster, ``alt_label_from_prob``. Confidence is rounded to six
    decimals so that near-certain members tie rather than fall below a threshold due to floating-point error.
    """
    if can_inline_centres(centres):
        with_odds = _with_unrolled_odds(distances, centres, dispersion, temperature)
    else:
        with_odds = with_soft_assignment_odds(
            distances,
            dispersion,
            centres.dims,
            get_variance_columns(centres),
            temperature,
        )
    return with_odds.selectExpr(
        *map(quote_identifier, distances.columns),
        "sqrt(_to_own) AS mahalanobis_first",
        "sqrt(_to_other) AS mahalanobis_second",
        "mahalanobis_second - mahalanobis_first AS gap_mahal",
        "floor(1e6 / _odds + 0.5D) / 1e6 AS confidence_prob",
        "_likeliest AS alt_label_from_prob",
    )


def with_marginal_flag(
    diagnostics: DataFrame,
    thresholds: DataFrame,
    silhouette_floor: float = SILHOUETTE_FLOOR,
) -> DataFrame:
    """Add ``is_marginal``: low confidence for the cluster, a low silhouette score or a negative margin."""
    marginal_condition = f"confidence_prob < _threshold OR silhouette_score < {to_sql_literal(silhouette_floor)} OR margin_r < 0"
    with_threshold = with_cluster_stats(diagnostics, thresholds, _threshold="threshold")
    return with_threshold.selectExpr(
        *map(quote_identifier, diagnostics.columns),
        f"coalesce({marginal_condition}, false) AS is_marginal",
    )


def _with_unrolled_odds(
    distances: DataFrame, centres: Centres, dispersion: DataFrame, temperature: float
) -> DataFrame:
    """Add the same columns as :func:`with_soft_assignment_odds` by inlining a small set of centres in a projection."""
    variances = columns_to_matrix(
        dispersion.toArrow().sort_by("cluster"), get_variance_columns(centres)
    )

    def relative_odds_expr(squared_distance: str) -> str:
        return (
            f"exp((_least - {squared_distance}) * {to_sql_literal(0.5 / temperature)})"
        )

    if centres.count <= _MAX_UNROLLED_CENTRES:
        odds_sum_expr = " + ".join(
            relative_odds_expr(f"_weighted[{index}]") for index in range(centres.count)
        )
    else:
        odds_sum_expr = f"aggregate(_weighted, 0D, (total, square) -> total + {relative_odds_expr('square')})"
    return (
        distances.selectExpr(
            "*",
            f"{squared_distances_expr(centres.dims, centres.positions, variances)} AS _weighted",
        )
        .selectExpr("*", "array_min(_weighted) AS _least")
        .selectExpr(
            "*",
            f"element_at(_weighted, {centres.position_of('cluster')}) AS _to_own",
            f"element_at(_weighted, {centres.position_of('nearest_other_cluster')}) AS _to_other",
            f"{centres.cluster_at(argmin_expr('_weighted'))} AS _likeliest",
            f"{odds_sum_expr} AS _odds",
        )
    )


def _get_overall_stats(stats: DataFrame, default: float) -> dict[str, float]:
    """Return the overall statistics from the grand-total row, where ``cluster`` is null."""
    row = stats.filter("cluster IS NULL").first()
    return {
        name: default if not row or row[name] is None else row[name]
        for name in stats.columns[1:]
    }


def _join_centre_stats(
    centres: DataFrame, stats: DataFrame, fallbacks: Mapping[str, float]
) -> DataFrame:
    return materialise(centres.join(stats, "cluster", "left").fillna(dict(fallbacks)))
