"""Save and load fitted recipes and models.

Recipes are stored as JSON, which is compact, readable, lossless and avoids pickled code.
Centres and the points of a density or Ward model can grow with the dataset, so they are stored alongside as Parquet.
"""

from collections.abc import Sequence
from dataclasses import asdict

import numpy as np
from pyspark.sql import DataFrame

from cohortwise.columns import FEATURES, get_dimension_columns
from cohortwise.operators.density.model import DensityModel
from cohortwise.operators.labelled_points import LabelledPoints
from cohortwise.operators.linear import Projection
from cohortwise.operators.recipes import (
    BinnedFeature,
    BinnedRecipe,
    ContinuousRecipe,
    Recipe,
    ScaledFeature,
)
from cohortwise.operators.scoring import Centres, Landmarks, Model, centres_of
from cohortwise.runtime import collect_bounded
from cohortwise.sources.output import OutputFolder

RECIPE_FILE = "recipe.json"
MODEL_FILE = "model.json"
CENTRES_TABLE = "model_centres.parquet"
POINTS_TABLE = "model_points.parquet"


class IncompleteModelError(ValueError):
    """A saved model is missing a feature or has fewer than two centres."""


def save_recipe(folder: OutputFolder, recipe: Recipe) -> None:
    """Save a fitted recipe without a model."""
    folder.write_json(RECIPE_FILE, _serialize_recipe(recipe))


def load_recipe(folder: OutputFolder) -> Recipe:
    """Load a recipe saved by :func:`save_recipe`."""
    return _deserialize_recipe(folder.read_json(RECIPE_FILE))


def save_model(folder: OutputFolder, model: Model) -> None:
    """Save a model's recipe (including feature names), centres and cluster assignment rule."""
    metadata = _serialize_recipe(model.recipe)
    centres_df = model.centres.table(folder.spark)
    folder.write_parquet(
        CENTRES_TABLE, centres_df.coalesce(1) if centres_df.isLocal() else centres_df
    )
    if isinstance(model.rule, Landmarks):
        metadata |= {
            "landmarks": model.rule.positions.tolist(),
            "landmark_clusters": model.rule.clusters.tolist(),
        }
    elif model.rule:
        folder.write_parquet(POINTS_TABLE, model.rule.points)
        metadata["points"] = model.rule.points.schema.toNullable().toDDL()
    if isinstance(model.rule, DensityModel):
        metadata["min_samples"] = model.rule.min_samples
    folder.write_json(MODEL_FILE, metadata)


def load_model(folder: OutputFolder) -> Model:
    """Load a model saved by :func:`save_model`."""
    metadata = folder.read_json(MODEL_FILE)
    rule = None
    recipe = _deserialize_recipe(metadata)
    if "landmarks" in metadata:
        rule = Landmarks(
            np.array(metadata["landmarks"]), np.array(metadata["landmark_clusters"])
        )
    elif "points" in metadata:
        rule_args = folder.read_parquet(POINTS_TABLE, metadata["points"]), recipe.dims
        rule = (
            DensityModel(*rule_args, metadata["min_samples"])
            if "min_samples" in metadata
            else LabelledPoints(*rule_args)
        )
    centres_df = folder.read_parquet(
        CENTRES_TABLE,
        ", ".join(["cluster int", *(f"{dim} double" for dim in recipe.dims)]),
    )

    # K-means centres are safe to collect: they fit in memory during training, and scoring needs them in memory too.
    return Model(
        recipe,
        (
            centres_of(centres_df, recipe.dims)
            if rule
            else Centres.of(centres_df.toArrow(), recipe.dims)
        ),
        rule,
    )


def parse_recipe_table(
    df: DataFrame, features: Sequence[str] = FEATURES
) -> ContinuousRecipe:
    """Build a recipe from rows of feature, fill_value, take_log, center_value and scale_value."""
    params_df = df.select(
        "feature", "fill_value", "take_log", "center_value", "scale_value"
    )
    params_by_feature = {
        row.pop("feature"): row
        for row in collect_bounded(params_df, "model features").to_pylist()
    }
    if missing_features := [name for name in features if name not in params_by_feature]:
        raise IncompleteModelError(f"The model lacks the features {missing_features}")
    return ContinuousRecipe(
        [ScaledFeature(name, **params_by_feature[name]) for name in features]
    )


def parse_centres_table(df: DataFrame, n_dims: int = len(FEATURES)) -> Centres:
    """Build centres from rows of cluster and the coordinates x1, x2, etc."""
    centres_table = collect_bounded(df, "model centres")
    if centres_table.num_rows < 2:
        raise IncompleteModelError(
            f"The model has {centres_table.num_rows} centres; it needs at least two"
        )
    return Centres.of(centres_table, get_dimension_columns(n_dims))


def _serialize_recipe(recipe: Recipe) -> dict:
    return {
        "recipe": "discretised" if isinstance(recipe, BinnedRecipe) else "continuous",
        **asdict(recipe),
    }


def _deserialize_recipe(metadata: dict) -> Recipe:
    projection = (
        Projection(**metadata["projection"]) if metadata["projection"] else None
    )
    if metadata["recipe"] == "discretised":
        return BinnedRecipe(
            [BinnedFeature(**feature) for feature in metadata["features"]], projection
        )
    return ContinuousRecipe(
        [ScaledFeature(**feature) for feature in metadata["features"]], projection
    )
