"""Feature preprocessing queries, with recipes fitted on the full export."""

from pyspark.sql import DataFrame, SparkSession

from cohortwise.columns import (
    CUSTOMER_ID,
    FEATURES,
    LIFETIME_VALUE_COLUMNS,
    MONETARY_FEATURES,
)
from cohortwise.functions.sql import finite_or_null, to_sql_literal
from cohortwise.operators.recipes import (
    Recipe,
    approximate_robust_statistics,
    fit_binned_recipe,
    fit_continuous_recipe,
)
from cohortwise.runtime import create_local_dataframe
from cohortwise.sources.book import DataCatalog
from cohortwise.sources.models import load_recipe, save_recipe
from cohortwise.sources.output import OutputFolder


def unscaled_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute medians, log-transform both lifetime value columns and count imputed features per customer."""
    export = DataCatalog(spark, sf_dir).export
    recipe = fit_continuous_recipe(
        export, log_columns=LIFETIME_VALUE_COLUMNS, scaler="none"
    )
    missing_count_expr = " + ".join(
        f"int({finite_or_null(name)} IS NULL)" for name in FEATURES
    )
    return recipe.apply(export).selectExpr(
        CUSTOMER_ID, *recipe.dims, f"{missing_count_expr} AS n_filled"
    )


def robust_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the preferred recipe: median imputation, log-transformed monetary features and median/IQR scaling."""
    export = DataCatalog(spark, sf_dir).export
    recipe = _save_and_reload_recipe(
        spark, fit_continuous_recipe(export, log_columns=MONETARY_FEATURES)
    )
    return recipe.apply(export).select(CUSTOMER_ID, *recipe.dims)


def standard_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute medians, log-transform both lifetime value columns and scale features to zero mean and unit variance."""
    export = DataCatalog(spark, sf_dir).export
    recipe = _save_and_reload_recipe(
        spark,
        fit_continuous_recipe(
            export, log_columns=LIFETIME_VALUE_COLUMNS, scaler="standard"
        ),
    )
    return recipe.apply(export).select(CUSTOMER_ID, *recipe.dims)


def recipe_statistics_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the robust recipe's imputation values, quartiles and scales from quantile sketches."""
    return approximate_robust_statistics(
        DataCatalog(spark, sf_dir).export, log_columns=MONETARY_FEATURES
    )


def quantile_bins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Discretise each feature into up to seven quantile bins and return their edges and sizes."""
    recipe = fit_binned_recipe(
        DataCatalog(spark, sf_dir).export, log_columns=LIFETIME_VALUE_COLUMNS
    )
    rows = [
        (
            feature.name,
            bin_index,
            feature.edges[bin_index],
            feature.edges[bin_index + 1],
            size,
        )
        for feature in recipe.features
        for bin_index, size in enumerate(feature.bin_sizes)
    ]
    return create_local_dataframe(
        spark,
        rows,
        "feature string, bin int, lower_edge double, upper_edge double, n_customers bigint",
    )


def one_hot_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One-hot encode each customer's quantile bins, returning the six non-zero indices and the vector size."""
    export = DataCatalog(spark, sf_dir).export
    recipe = fit_binned_recipe(export, log_columns=LIFETIME_VALUE_COLUMNS)
    return recipe.with_indicators(export).selectExpr(
        CUSTOMER_ID, *recipe.hot_columns, f"{recipe.width} AS width"
    )


def binned_recipe_apply(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit the bins on the export, save them, and apply the reloaded recipe to every customer update."""
    catalog = DataCatalog(spark, sf_dir)
    recipe = _save_and_reload_recipe(
        spark, fit_binned_recipe(catalog.export, log_columns=LIFETIME_VALUE_COLUMNS)
    )
    return (
        recipe.with_indicators(catalog.updates)
        .select("update_id", CUSTOMER_ID, *recipe.hot_columns)
        .distinct()
    )


def svd_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reduce five one-hot bins per feature to 18 SVD components; one row per customer and component."""
    export = DataCatalog(spark, sf_dir).export
    return _unpivot_component_scores(
        export, fit_binned_recipe(export, bins=5, components=18)
    )


def whitened_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whiten the robust-scaled features, retaining 95% of the variance; one row per customer and component."""
    export = DataCatalog(spark, sf_dir).export
    recipe = fit_continuous_recipe(export, log_columns=MONETARY_FEATURES, whiten=0.95)
    variance_share_expr = f"element_at({to_sql_literal(recipe.projection.shares)}, component) AS variance_share"
    return (
        _unpivot_component_scores(export, recipe)
        .selectExpr("*", variance_share_expr)
        .filter("variance_share > 0")
    )


def _save_and_reload_recipe(spark: SparkSession, recipe: Recipe) -> Recipe:
    """Save a recipe for downstream jobs and return the reloaded copy."""
    folder = OutputFolder.scratch(spark, "recipe")
    save_recipe(folder, recipe)
    return load_recipe(folder)


def _unpivot_component_scores(export: DataFrame, recipe: Recipe) -> DataFrame:
    scores = recipe.apply(export).selectExpr(
        CUSTOMER_ID, f"posexplode(array({', '.join(recipe.dims)})) AS (axis, score)"
    )
    return scores.selectExpr(
        CUSTOMER_ID, "axis + 1 AS component", "double(score) AS score"
    )
