"""Parameter sweep: cluster one export with several recipes and algorithms, and rank the results."""

from collections.abc import Sequence
from dataclasses import asdict, replace
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from cohortwise.plans.clustering import ClusterFitter, fit_recipe
from cohortwise.plans.segmentation import select_rows
from cohortwise.runtime import run_concurrently, create_local_dataframe
from cohortwise.settings import Settings, check_choices
from cohortwise.sources.output import OutputFolder, to_single_sorted_partition
from cohortwise.sources.tables import read_export

RECIPES = ("continuous", "discretised")
ALGORITHMS = ("auto", "kmeans", "hdbscan")

_SCHEMA = """
    run_id int, recipe string, algorithm string, algorithm_used string,
    n_clusters int, silhouette double, calinski_harabasz double, davies_bouldin double
"""
_RANK = "row_number() OVER (ORDER BY silhouette DESC NULLS LAST, calinski_harabasz DESC NULLS LAST, run_id)"


def run_sweep(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    settings: Settings,
    recipes: Sequence[str] = RECIPES,
    algorithms: Sequence[str] = ALGORITHMS,
) -> DataFrame:
    """Score every recipe with every algorithm, and write the runs ranked by silhouette, then Calinski-Harabasz.

    Each recipe is fitted once, and its algorithms reuse the k search and density-based clustering results.
    """
    check_choices("recipe", *recipes)
    check_choices("algorithm", *algorithms)
    df, settings = select_rows(read_export(spark, input_path), settings)

    def run_recipe(recipe: str) -> list[dict]:
        fitter = ClusterFitter(
            df,
            [settings.id_col],
            fit_recipe(df, replace(settings, recipe=recipe)),
            settings,
        )
        return [
            {
                "recipe": recipe,
                "algorithm": name,
                "algorithm_used": clustering.algorithm,
                **asdict(clustering.quality),
            }
            for name, clustering in zip(algorithms, map(fitter.fit, algorithms))
        ]

    results = chain(
        *run_concurrently(spark, *(partial(run_recipe, recipe) for recipe in recipes))
    )
    runs = create_local_dataframe(
        spark,
        ({"run_id": run_id, **result} for run_id, result in enumerate(results)),
        _SCHEMA,
    )
    ranked = runs.selectExpr("*", f"{_RANK} AS leaderboard_rank")
    OutputFolder(spark, output_path).write_csv(
        "sweep_summary.csv", to_single_sorted_partition(ranked, "leaderboard_rank")
    )
    return ranked
