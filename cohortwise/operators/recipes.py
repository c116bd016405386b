"""Feature recipes that transform raw customer columns into feature vectors for clustering.

Fitting runs a few aggregations over all features at once. A fitted recipe is plain data, and
applying it is a projection over constants, so it works on both streaming and batch DataFrames.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import count, pairwise

from pyspark.sql import DataFrame

from cohortwise.columns import FEATURES, get_dimension_columns
from cohortwise.functions.sql import (
    finite_or_null,
    to_sql_literal,
    quote_identifier,
    without_codegen,
)
from cohortwise.operators.linear import Projection, fit_truncated_svd, fit_whitening
from cohortwise.operators.points import (
    repartition_and_checkpoint,
    count_duplicates,
    deduplicate_points,
    checkpoint_unit_weight_points,
)
from cohortwise.operators.quantiles import (
    order_statistics,
    bracketing_ranks_sql,
    unpivot_values,
)
from cohortwise.runtime import run_concurrently, create_local_dataframe
from cohortwise.settings import check_choices

# Edges closer than the minimum width are merged; a value within the tolerance below an edge counts as on it.
_MIN_BIN_WIDTH = 1e-8
_EDGE_TOLERANCE = 1e-9

_QUARTILES = (0.25, 0.5, 0.75)


def _log1p_sql(expression: str) -> str:
    return f"log1p(greatest({expression}, 0D))"


@dataclass(frozen=True)
class Feature:
    """A column with missing-value imputation and an optional log transform, ln(1 + max(x, 0))."""

    name: str
    fill_value: float
    take_log: bool

    @property
    def prepared(self) -> str:
        """SQL expression for the imputed and optionally log-transformed value."""
        imputed_sql = f"coalesce({finite_or_null(quote_identifier(self.name))}, {to_sql_literal(self.fill_value)})"
        return _log1p_sql(imputed_sql) if self.take_log else imputed_sql


@dataclass(frozen=True)
class ScaledFeature(Feature):
    """A prepared feature that is centred and scaled. A scale of 0 is treated as 1."""

    center_value: float = 0.0
    scale_value: float = 1.0

    @property
    def scaled(self) -> str:
        """SQL expression for the centred and scaled value."""
        return f"({self.prepared} - {to_sql_literal(self.center_value)}) / {to_sql_literal(self.scale_value or 1.0)}"


@dataclass(frozen=True)
class BinnedFeature(Feature):
    """A prepared feature that is binned at ``edges``; ``bin_sizes`` counts the training rows in each bin."""

    edges: list[float]
    bin_sizes: list[int]

    def bin_of(self, prepared_sql: str) -> str:
        """Return SQL for a prepared value's bin index. Only inner edges are used, so the outer bins are open-ended."""
        return " + ".join(
            [
                "0",
                *(
                    f"int({prepared_sql} + {_EDGE_TOLERANCE}D >= {to_sql_literal(e)})"
                    for e in self.edges[1:-1]
                ),
            ]
        )


@dataclass(frozen=True)
class ContinuousRecipe:
    """Impute, log-transform and scale features, then optionally whiten them."""

    features: list[ScaledFeature]
    projection: Projection | None = None

    @property
    def dims(self) -> tuple[str, ...]:
        """The column names of the feature vector."""
        return get_dimension_columns(
            len(self.projection.axes if self.projection else self.features)
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the feature vector columns."""
        scaled_exprs = [feature.scaled for feature in self.features]
        if self.projection is None:
            return _with_columns(df, self.dims, scaled_exprs)
        input_columns = [f"_{dim}" for dim in get_dimension_columns(len(scaled_exprs))]
        df = _with_columns(df, input_columns, scaled_exprs)
        return _with_columns(
            df,
            self.dims,
            self.projection.expressions(input_columns),
            drop=input_columns,
        )

    def points(self, df: DataFrame, distinct: bool = False) -> DataFrame:
        """Checkpoint the feature vectors as weighted points; deduplicating them costs a shuffle."""
        return (deduplicate_points if distinct else checkpoint_unit_weight_points)(
            self.apply(df), self.dims
        )


@dataclass(frozen=True)
class BinnedRecipe:
    """Impute, log-transform and bin features, one-hot encode bins seen in training, then optionally apply SVD."""

    features: list[BinnedFeature]
    projection: Projection | None = None

    @property
    def indicators(self) -> list[list[int | None]]:
        """The one-hot index of each bin of each feature; None for bins that were empty in training."""
        indices = count()
        return [
            [next(indices) if size else None for size in feature.bin_sizes]
            for feature in self.features
        ]

    @property
    def width(self) -> int:
        """The number of one-hot indicators."""
        return sum(size > 0 for feature in self.features for size in feature.bin_sizes)

    @property
    def hot_columns(self) -> list[str]:
        """The column names of the sparse vector, one per feature."""
        return [f"hot{position}" for position in range(1, len(self.features) + 1)]

    @property
    def dims(self) -> tuple[str, ...]:
        """The column names of the feature vector."""
        return get_dimension_columns(
            len(self.projection.axes) if self.projection else self.width
        )

    def with_bins(self, df: DataFrame, names: Sequence[str]) -> DataFrame:
        """Add each feature's 0-based bin index."""
        prepared_df = _with_columns(
            df, names, [feature.prepared for feature in self.features]
        )
        return _with_columns(
            prepared_df,
            names,
            [feature.bin_of(name) for feature, name in zip(self.features, names)],
        )

    def with_indicators(self, df: DataFrame) -> DataFrame:
        """Add the sparse vector: each feature's active one-hot index, or null for a bin unseen in training."""
        hot_columns = self.hot_columns
        index_exprs = [
            f"int({to_sql_literal(indices)}[{name}])"
            for indices, name in zip(self.indicators, hot_columns)
        ]
        return _with_columns(self.with_bins(df, hot_columns), hot_columns, index_exprs)

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the dense feature vector columns."""
        return self._densify(self.with_indicators(df))

    def points(self, df: DataFrame, distinct: bool = True) -> DataFrame:
        """Checkpoint the feature vectors as weighted points. Cardinality is low, so they are always deduplicated."""
        return repartition_and_checkpoint(
            self._densify(count_duplicates(self.with_indicators(df), self.hot_columns))
        )

    def _densify(self, sparse_df: DataFrame) -> DataFrame:
        hot_columns = self.hot_columns
        if self.projection:
            axes = map(to_sql_literal, self.projection.axes)
            exprs = [
                " + ".join(f"coalesce({axis}[{name}], 0D)" for name in hot_columns)
                for axis in axes
            ]
        else:
            exprs = [
                f"if({name} = {index}, 1D, 0D)"
                for indices, name in zip(self.indicators, hot_columns)
                for index in indices
                if index is not None
            ]
        return _with_columns(
            sparse_df,
            self.dims,
            [*map(without_codegen, exprs[:1]), *exprs[1:]],
            drop=hot_columns,
        )


Recipe = ContinuousRecipe | BinnedRecipe


def fit_continuous_recipe(
    df: DataFrame,
    features: Sequence[str] = FEATURES,
    log_columns: Sequence[str] = (),
    scaler: str = "robust",
    whiten: float | None = None,
) -> ContinuousRecipe:
    """Fit median imputation and a scaler on all rows.

    'robust' scales by median and interquartile range, 'standard' by mean and population standard deviation,
    and 'none' disables scaling. ``whiten`` is the fraction of variance, or number of components, to keep.
    """
    check_choices("scaler", scaler)
    base_features, quartiles = _fit_imputation_and_quantiles(
        df, features, log_columns, _QUARTILES if scaler == "robust" else ()
    )
    if scaler == "robust":
        scaler_params = [(median, upper - lower) for lower, median, upper in quartiles]
    elif scaler == "standard":
        scaler_params = _compute_means_and_stddevs(df, base_features)
    else:
        scaler_params = [(0.0, 1.0)] * len(base_features)
    recipe = ContinuousRecipe(
        [
            ScaledFeature(
                **vars(feature), center_value=center or 0.0, scale_value=scale or 1.0
            )
            for feature, (center, scale) in zip(
                base_features, scaler_params, strict=True
            )
        ]
    )
    if whiten is None:
        return recipe
    points = recipe.apply(df).selectExpr(*recipe.dims, "1L AS weight")
    return replace(recipe, projection=fit_whitening(points, recipe.dims, whiten))


def fit_binned_recipe(
    df: DataFrame,
    features: Sequence[str] = FEATURES,
    log_columns: Sequence[str] = (),
    bins: int = 7,
    components: int | None = None,
) -> BinnedRecipe:
    """Fit median imputation and up to ``bins`` equal-frequency bins per feature on all rows; ties yield fewer bins.

    If ``components`` is set, truncated SVD reduces the one-hot vector to at most that many dimensions.
    """
    base_features, candidate_edges = _fit_imputation_and_quantiles(
        df, features, log_columns, [step / bins for step in range(bins + 1)]
    )
    initial_recipe = BinnedRecipe(
        [
            BinnedFeature(
                **vars(feature), edges=_deduplicate_bin_edges(edges), bin_sizes=[]
            )
            for feature, edges in zip(base_features, candidate_edges)
        ]
    )
    names = initial_recipe.hot_columns
    bins_df = initial_recipe.with_bins(df, names).selectExpr(
        f"posexplode(array({', '.join(names)})) AS (slot, bin)"
    )
    bin_counts = {
        (row.slot, row.bin): row.weight
        for row in count_duplicates(bins_df, ["slot", "bin"]).collect()
    }
    recipe = BinnedRecipe(
        [
            replace(
                feature,
                bin_sizes=[
                    bin_counts.get((slot, bin_idx), 0)
                    for bin_idx in range(len(feature.edges) - 1)
                ],
            )
            for slot, feature in enumerate(initial_recipe.features)
        ]
    )
    if components is None or not bin_counts:
        return recipe
    return replace(
        recipe, projection=fit_truncated_svd(recipe.points(df), recipe.dims, components)
    )


def approximate_robust_statistics(
    df: DataFrame,
    features: Sequence[str] = FEATURES,
    log_columns: Sequence[str] = (),
    relative_error: float = 0.00025,
) -> DataFrame:
    """Estimate the robust recipe's parameters from quantile sketches.

    The result has one row per feature, with the columns of a saved feature table and the quartiles.
    """
    names = get_dimension_columns(len(features))
    raw_df = _with_columns(
        df, names, [finite_or_null(quote_identifier(name)) for name in features]
    )
    medians, counts = run_concurrently(
        df.sparkSession,
        lambda: [
            median or [0.0]
            for median in raw_df.approxQuantile(names, [0.5], relative_error)
        ],
        lambda: raw_df.selectExpr(*(f"count({name})" for name in names)).first(),
    )
    base_features = [
        Feature(name, median, name in log_columns)
        for name, [median] in zip(features, medians)
    ]
    prepared_df = _with_columns(
        df, names, [feature.prepared for feature in base_features]
    )
    rows = []
    for feature, n_present, quartiles in zip(
        base_features,
        counts,
        prepared_df.approxQuantile(names, _QUARTILES, relative_error),
    ):
        lower, median, upper = quartiles or (0.0, 0.0, 0.0)
        scale = upper - lower or 1.0
        rows.append(
            (
                feature.name,
                n_present,
                feature.take_log,
                feature.fill_value,
                lower,
                median,
                upper,
                scale,
            )
        )
    return create_local_dataframe(
        df.sparkSession,
        rows,
        "feature string, n_present bigint, take_log boolean, fill_value double, "
        "p25 double, center_value double, p75 double, scale_value double",
    )


def _fit_imputation_and_quantiles(
    df: DataFrame,
    names: Sequence[str],
    log_columns: Sequence[str],
    probabilities: Sequence[float],
) -> tuple[list[Feature], list[list[float]]]:
    """Return the features with their median fill values, and the quantiles of their prepared values.

    Imputation inserts copies of the median in the middle of the sorted column, and the log transform is
    monotonic, so one order statistics query on the raw values yields both the median and the quantiles.
    """
    ranks_sql = bracketing_ranks_sql([0.5], "n_values")
    if probabilities:
        to_raw_rank_sql = "r -> if(2 * r < n_values, r, r - (n_rows - n_values))"
        ranks_sql = f"concat({ranks_sql}, transform({bracketing_ranks_sql(probabilities, 'n_rows')}, {to_raw_rank_sql}))"
    order_stats = order_statistics(
        unpivot_values(df, names), ["slot"], ranks_sql
    ).collect()
    features, quantile_bounds = [], []
    for slot, name in enumerate(names):
        column = _ImputedColumn([row for row in order_stats if row.slot == slot])
        features.append(Feature(name, column.median, name in log_columns))
        quantile_bounds += [
            (name in log_columns, *column.around(probability))
            for probability in probabilities
        ]

    # Compute the logs in Spark, as for the data rows, so that a value equal to a quantile matches it bit for bit.
    lower, upper = (
        f"if(take_log, {_log1p_sql(bound)}, {bound})" for bound in ("lower", "upper")
    )
    bounds_df = create_local_dataframe(
        df.sparkSession,
        quantile_bounds,
        "take_log boolean, lower double, upper double, fraction double",
    )
    quantile_rows = iter(
        bounds_df.selectExpr(f"{lower} + ({upper} - {lower}) * fraction").collect()
    )
    return features, [[next(quantile_rows)[0] for _ in probabilities] for _ in names]


class _ImputedColumn:
    """A sorted, median-imputed column, represented by a few order statistics of its raw values."""

    def __init__(self, order_stats: Sequence) -> None:
        self._raw = {rank: row.value for row in order_stats for rank in row.ranks}
        self._n_rows, self._n_values = (
            (order_stats[0].n_rows, order_stats[0].n_values) if order_stats else (1, 0)
        )
        median_ranks = ((self._n_values - 1) // 2, self._n_values // 2)
        self.median = (
            sum(self._raw[rank] / 2 for rank in median_ranks) if self._n_values else 0.0
        )

    def around(self, probability: float) -> tuple[float, float, float]:
        """Return the two values that bracket a quantile and the interpolation fraction."""
        position = probability * (self._n_rows - 1)
        return (
            self._at(math.floor(position)),
            self._at(math.ceil(position)),
            position % 1,
        )

    def _at(self, rank: int) -> float:
        if 2 * rank < self._n_values:
            return self._raw[rank]
        rank -= self._n_rows - self._n_values
        return self.median if 2 * rank < self._n_values else self._raw[rank]


def _compute_means_and_stddevs(
    df: DataFrame, features: Sequence[Feature]
) -> list[tuple[float, float]]:
    """Return the mean and population standard deviation of each prepared feature.

    A constant feature gets a scale of 1 and is centred on its exact value to avoid rounding error in the mean.
    """
    names = get_dimension_columns(len(features))
    prepared_df = _with_columns(df, names, [feature.prepared for feature in features])
    agg_exprs = (
        f"if(min({x}) = max({x}), array(min({x}), 1D), array(avg({x}), stddev_pop({x})))"
        for x in names
    )
    return list(prepared_df.selectExpr(*agg_exprs).first())


def _deduplicate_bin_edges(candidates: Sequence[float]) -> list[float]:
    edges = [
        candidates[0],
        *(
            edge
            for previous, edge in pairwise(candidates)
            if edge - previous > _MIN_BIN_WIDTH
        ),
    ]
    return edges if len(edges) > 1 else edges * 2


def _with_columns(
    df: DataFrame, names: Sequence[str], exprs: Sequence[str], drop: Sequence[str] = ()
) -> DataFrame:
    passthrough_columns = [
        quote_identifier(name)
        for name in df.columns
        if name not in names and name not in drop
    ]
    return df.selectExpr(
        *passthrough_columns,
        *(f"{expr} AS {name}" for name, expr in zip(names, exprs, strict=True)),
    )
