"""Fit a preprocessing recipe and clustering models from the settings."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cohortwise.operators.dendrogram import ward_cuts
from cohortwise.operators.density import fit_density
from cohortwise.operators.density.model import DensityModel
from cohortwise.operators.joins import join_skewed
from cohortwise.operators.kmeans import KMeansFit, Trial, fit_minibatch
from cohortwise.operators.labelled_points import LabelledPoints
from cohortwise.operators.points import repartition_and_checkpoint
from cohortwise.operators.quality import (
    KMeansCandidate,
    QualityMetrics,
    select_best_candidate,
    score_centres,
    score_clusters,
    search_k,
)
from cohortwise.operators.recipes import (
    Recipe,
    fit_binned_recipe,
    fit_continuous_recipe,
)
from cohortwise.operators.rows import drop_noise
from cohortwise.operators.sampling import sample_exact
from cohortwise.operators.scoring import (
    AnyCentres,
    Centres,
    Landmarks,
    centres_of,
    with_nearest_centre,
)
from cohortwise.operators.ward import fit_ward
from cohortwise.runtime import checkpoint, run_concurrently, materialise
from cohortwise.settings import Settings

DENSITY_ALGORITHMS = ("auto", "hdbscan")


@dataclass(frozen=True)
class Clustering:
    """A fitted clustering. ``label`` adds a ``cluster`` column to the feature vectors of the training rows.

    Density and Ward clusterings have a ``rule`` for assigning new rows, and use the cluster means as centres.
    """

    algorithm: str
    centres: AnyCentres
    quality: QualityMetrics
    label: Callable[[DataFrame], DataFrame]
    search: Sequence[KMeansCandidate] = ()
    rule: Landmarks | LabelledPoints | None = None


def fit_recipe(df: DataFrame, settings: Settings) -> Recipe:
    """Fit the preprocessing recipe specified in the settings."""
    if settings.recipe == "discretised":
        return fit_binned_recipe(
            df,
            settings.features,
            settings.log1p,
            settings.n_bins,
            settings.svd_components,
        )
    pca_variance = settings.pca_variance if settings.pca_whiten else None
    return fit_continuous_recipe(
        df, settings.features, settings.log1p, settings.scaler, pca_variance
    )


@dataclass(frozen=True)
class ClusterFitter:
    """Clusters one DataFrame using one recipe, caching the results that several algorithms share."""

    rows: DataFrame
    keys: Sequence[str]
    recipe: Recipe
    settings: Settings

    def fit(self, algorithm: str) -> Clustering:
        """Fit the given algorithm. All except density clustering select k from a search over k-means fits."""
        if algorithm in DENSITY_ALGORITHMS:
            return self._density or self._kmeans
        if algorithm == "kmeans":
            return self._kmeans
        return {"mbkmeans": self._minibatch, "agglomerative": self._ward}[algorithm]()

    @cached_property
    def _points(self) -> DataFrame:
        return self.recipe.points(self.rows)

    def _search(
        self, points: DataFrame, k_values: Sequence[int]
    ) -> list[KMeansCandidate]:
        trials = [
            Trial(
                k, self.settings.random_state, tolerance=self.settings.kmeans_tolerance
            )
            for k in k_values
        ]
        return search_k(points, self.recipe.dims, trials, self.settings.kmeans_n_init)

    @cached_property
    def _candidates(self) -> list[KMeansCandidate]:
        """The scored k-means fits used to select k; empty if only one value of k is configured."""
        settings = self.settings
        if len(settings.k_values) == 1:
            return []
        if settings.kselect_sample_size:
            sample = sample_exact(
                self.rows,
                settings.kselect_sample_size,
                self.keys,
                settings.random_state,
            )
            return self._search(self.recipe.points(sample), settings.k_values)
        return self._search(self._points, settings.k_values)

    @property
    def _k(self) -> int:
        if not self._candidates:
            return self.settings.k_min
        return select_best_candidate(self._candidates, self.settings.k_select).trial.k

    @cached_property
    def _kmeans(self) -> Clustering:
        if self._candidates and not self.settings.kselect_sample_size:
            best = select_best_candidate(self._candidates, self.settings.k_select)
        else:
            [best] = self._search(self._points, [self._k])
        return self._around_centres("kmeans", best.fit, best.quality)

    def _minibatch(self) -> Clustering:
        settings, dims = self.settings, self.recipe.dims
        trial = Trial(self._k, settings.random_state)
        fit = fit_minibatch(
            self._points, dims, trial, settings.mbk_batch_size, settings.mbk_max_iter
        )
        return self._around_centres(
            "mbkmeans", fit, *score_centres(self._points, dims, [fit.centres])
        )

    def _ward(self) -> Clustering:
        dims = self.recipe.dims
        if not self.settings.ward_resolution:
            points = ward_cuts(
                self.recipe.points(self.rows, distinct=True), dims, {"cluster": self._k}
            )
            rule = LabelledPoints(repartition_and_checkpoint(points), dims)
            return replace(
                self._around_points("agglomerative", rule, self._k),
                search=self._candidates,
            )
        tree = fit_ward(self._points, dims, self.settings.ward_resolution)
        rule = Landmarks(tree.landmarks, tree.cut(self._k))
        clustering = self._around_means(
            "agglomerative", checkpoint(rule.label(self._points)), self._k, rule.label
        )
        return replace(clustering, search=self._candidates, rule=rule)

    @cached_property
    def _density(self) -> Clustering | None:
        settings, dims = self.settings, self.recipe.dims
        min_samples = settings.hdbscan_min_samples or settings.hdbscan_min_cluster_size
        points = self.recipe.points(self.rows, distinct=True)
        fit = fit_density(points, dims, settings.hdbscan_min_cluster_size, min_samples)
        if fit.n_clusters < 2:
            return None
        return self._around_points(
            "hdbscan", DensityModel(fit.points, dims, min_samples), fit.n_clusters
        )

    def _around_points(
        self, algorithm: str, rule: LabelledPoints, n_clusters: int
    ) -> Clustering:
        assign_labels = partial(
            join_skewed,
            lookup=rule.points.select(*rule.dims, "cluster"),
            on=rule.dims,
            sizes=rule.points,
        )
        return replace(
            self._around_means(algorithm, rule.points, n_clusters, assign_labels),
            rule=rule,
        )

    def _around_centres(
        self, algorithm: str, fit: KMeansFit, quality: QualityMetrics
    ) -> Clustering:
        centres = Centres.numbered(fit.occupied().centres)
        return Clustering(
            algorithm,
            centres,
            quality,
            partial(with_nearest_centre, centres=centres),
            self._candidates,
        )

    def _around_means(
        self,
        algorithm: str,
        labelled_df: DataFrame,
        n_clusters: int,
        assign_labels: Callable,
    ) -> Clustering:
        dims = self.recipe.dims
        mean_exprs = (
            expr(f"sum({dim} * weight) / sum(weight) AS {dim}") for dim in dims
        )
        centres, quality = run_concurrently(
            labelled_df.sparkSession,
            lambda: centres_of(
                materialise(
                    drop_noise(labelled_df).groupBy("cluster").agg(*mean_exprs)
                ),
                dims,
            ),
            lambda: score_clusters(labelled_df, dims, n_clusters),
        )
        return Clustering(algorithm, centres, quality, assign_labels)
