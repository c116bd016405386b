"""Explain clusters with a surrogate model: a random forest that predicts them from the unwhitened features.

Its test-set accuracy shows how separable the clusters are, and its feature importances and
Shapley values show which features separate them.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from cohortwise.operators.agreement import classification_report
from cohortwise.operators.forest import Forest, fit_forest
from cohortwise.operators.recipes import ContinuousRecipe
from cohortwise.operators.rows import drop_noise
from cohortwise.operators.sampling import sample_exact, stratified_split
from cohortwise.operators.shapley import mean_absolute_attributions
from cohortwise.runtime import run_concurrently, spread, stage
from cohortwise.settings import Settings
from cohortwise.sources.output import OutputFolder


@dataclass(frozen=True)
class Surrogate:
    """A fitted forest, its feature names, and the members with their feature vectors and train/test ``split``."""

    forest: Forest
    features: Sequence[str]
    members: DataFrame

    @property
    def held_out(self) -> DataFrame:
        """The members in the test split."""
        return self.members.filter("split = 'test'")

    def importances(self) -> list[dict]:
        """Rank the features by their share of the forest's impurity decrease."""
        return self._ranked(self.forest.importances, "importance", "importance_rank")

    def attribution_summary(self) -> list[dict]:
        """Rank the features by their mean absolute Shapley value on the test set."""
        n_test, means = mean_absolute_attributions(self.forest, self.held_out)
        return [
            row | {"n_test": n_test}
            for row in self._ranked(means, "mean_abs_attribution", "attribution_rank")
        ]

    def document(self, output: OutputFolder, attributions: bool = True) -> dict:
        """Return the explanation as a JSON-serialisable dict, and write the per-cluster scores to ``output``."""
        builders = {
            "classification_report": lambda: self._report(output),
            "feature_importances": self.importances,
        }
        if attributions:
            builders["attribution_summary"] = self.attribution_summary
        return dict(
            zip(
                builders,
                run_concurrently(self.members.sparkSession, *builders.values()),
            )
        )

    def _report(self, output: OutputFolder) -> list[dict]:
        """Write the classification report for the test set, and return its three summary rows."""
        predictions = self.forest.with_prediction(spread(self.held_out))
        report = classification_report(predictions, "cluster", "predicted_cluster")
        summary = report.filter("try_cast(label AS int) IS NULL")
        write_report = partial(
            output.write_json_lines, "classification_report.json", report
        )
        return (
            run_concurrently(output.spark, summary.toArrow, write_report)[0]
            .sort_by("label")
            .to_pylist()
        )

    def _ranked(
        self, values: Sequence[float], value_key: str, rank_key: str
    ) -> list[dict]:
        ordered = sorted(
            zip(self.features, map(float, values)), key=lambda pair: (-pair[1], pair[0])
        )
        return [
            {"feature": name, value_key: value, rank_key: rank}
            for rank, (name, value) in enumerate(ordered, 1)
        ]


def train_surrogate(
    members: DataFrame,
    keys: Sequence[str],
    recipe: ContinuousRecipe,
    settings: Settings,
) -> Surrogate:
    """Train the forest on a cluster-stratified training split of the materialised members, excluding noise."""
    vectors = recipe.apply(drop_noise(members)).select(*keys, "cluster", *recipe.dims)
    split_df = stratified_split(
        vectors, keys, settings.test_size, settings.random_state
    )
    train_df = split_df.filter("split = 'train'")
    if settings.explain_sample_size:
        train_df = stage(
            sample_exact(
                train_df, settings.explain_sample_size, keys, settings.random_state + 1
            )
        )
    max_depth = math.inf if settings.forest_full_depth else settings.forest_depth
    forest = fit_forest(
        train_df, recipe.dims, settings.forest_trees, max_depth, settings.random_state
    )
    return Surrogate(forest, [feature.name for feature in recipe.features], split_df)
