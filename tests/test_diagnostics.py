"""Tests that silhouette- and PCA-based diagnostics match a reference computation."""

import numpy as np
import pandas as pd
import pytest

from cohortwise.columns import FEATURES
from cohortwise.operators import confidence, review
from cohortwise.operators.distributions import compute_histograms
from cohortwise.operators.scoring import (
    Centres,
    with_center_distances,
    with_nearest_centre,
)
from cohortwise.plans.diagnostics import Diagnostics, run_diagnostics
from cohortwise.queries import diagnostics
from cohortwise.queries.diagnostics_sql import DIAGNOSTICS_CTES
from cohortwise.runtime import create_local_dataframe
from cohortwise.sources.models import IncompleteModelError
from cohortwise.sources.runs import SavedRun
from tests import brute_force
from tests.tables import (
    DIMS,
    assert_same_rows,
    to_pandas,
    make_vector_table,
    read_output_csv,
)

# Every cluster in the test dataset fits in its summary, so estimated silhouettes are accurate to this tolerance.
TOLERANCE = 1e-7


@pytest.fixture(scope="module")
def expected(sql) -> pd.DataFrame:
    pdf = sql(f"WITH {DIAGNOSTICS_CTES} FROM diagnosed ORDER BY customer_id").replace(
        [np.inf, -np.inf], np.nan
    )
    vectors = pdf[DIMS].to_numpy()
    pdf["silhouette_score"] = brute_force.silhouettes(
        vectors, pdf["cluster"].to_numpy()
    )[:, 2]
    pdf["is_marginal"] = pdf.eval(
        "confidence_prob < p20_confidence or silhouette_score < 0.1 or margin_r < 0"
    )
    centred = vectors - vectors.mean(axis=0)
    _, singular_values, components = np.linalg.svd(centred, full_matrices=False)
    pdf[["pca_x", "pca_y"]] = (
        centred @ brute_force.normalize_axis_signs(components)[:2].T
    )
    pdf[["share_x", "share_y"]] = (singular_values**2 / np.sum(singular_values**2))[:2]
    return pdf


def test_job_writes_dashboard_outputs(book, output, expected):
    result = run_diagnostics(book.export, book.run(), output)
    assert_same_rows(result, expected[result.columns], TOLERANCE)
    assert (
        sorted(read_output_csv(output, "customer_diagnostics.csv")["customer_id"])
        == expected["customer_id"].tolist()
    )
    assert (
        read_output_csv(output, "cluster_centers.csv")["cluster"].tolist()
        == book.model().centres.clusters
    )
    assert (
        read_output_csv(output, "cluster_metadata.csv")["cluster_display"][0]
        == "C0 - Steady renewers"
    )
    marginal = read_output_csv(output, "marginal_customers.csv")
    assert marginal["review_rank"].tolist() == list(
        range(1, expected["is_marginal"].sum() + 1)
    )
    assert marginal["silhouette_score"].is_monotonic_increasing and set(
        result.columns
    ) < set(marginal)
    assert output.read_json("summary.json")["marginal_count"] == len(marginal)


def test_dashboard_includes_tsne_coordinates_when_enabled(book, output, expected):
    run_diagnostics(book.export, book.run(), output, with_tsne=True)
    customers = read_output_csv(output, "customer_diagnostics.csv")
    centres = read_output_csv(output, "cluster_centers.csv")
    means = (
        customers.groupby("cluster")[["tsne_x", "tsne_y"]]
        .mean()
        .reindex(centres["cluster"])
    )
    assert customers["tsne_x"].count() == len(expected)
    np.testing.assert_allclose(centres[["center_tsne_x", "center_tsne_y"]], means)


def test_job_raises_on_missing_model_or_feature_column(book, output):
    with pytest.raises(IncompleteModelError):
        run_diagnostics(book.export, SavedRun(book.assignments()), output)
    with pytest.raises(ValueError, match="total_score"):
        run_diagnostics(book.export.drop("total_score"), book.run(), output)


def test_pca_map_matches_reference(spark, book_dir, expected):
    result = diagnostics.pca_map(spark, book_dir)
    assert_same_rows(result, expected[result.columns])


def test_centres_table_includes_empty_clusters(spark, book, book_dir, expected):
    result = diagnostics.cluster_centers_table(spark, book_dir)
    aggregations = {"pca_x": "mean", "pca_y": "mean", "x1": "size"} | dict.fromkeys(
        FEATURES, "mean"
    )
    expected_centres = expected.groupby("cluster").agg(aggregations)
    expected_centres = (
        expected_centres.reindex(book.model().centres.clusters)
        .reset_index()
        .set_axis(result.columns, axis=1)
    )
    assert expected_centres["customer_count"].isna().any()
    assert_same_rows(result, expected_centres)


def test_marginal_customers_are_ranked_by_silhouette(spark, book_dir, expected):
    result = to_pandas(
        diagnostics.marginal_customers(spark, book_dir),
        "silhouette_score",
        "customer_id",
    )
    assert result.pop("review_rank").tolist() == list(range(1, len(result) + 1))
    marginal = expected.assign(is_high_value=expected["actual_cltv"] > 500_000).query(
        "is_marginal"
    )
    assert_same_rows(result, marginal[result.columns], TOLERANCE)


def test_cluster_metadata_matches_reference(spark, book_dir, expected):
    expected_metadata = expected.groupby("cluster", as_index=False).agg(
        customer_count=("x1", "size"),
        mean_cltv=("actual_cltv", "mean"),
        median_cltv=("actual_cltv", "median"),
        std_cltv=("actual_cltv", "std"),
        mean_silhouette=("silhouette_score", "mean"),
        p20_confidence=("p20_confidence", "first"),
        median_rnd=("rnd_assigned", "median"),
        marginal_count=("is_marginal", "sum"),
        marginal_pct=("is_marginal", lambda flags: 100 * flags.mean()),
    )
    result = to_pandas(diagnostics.cluster_metadata(spark, book_dir))
    assert_same_rows(result[expected_metadata.columns], expected_metadata, TOLERANCE)
    display_names = result.set_index("cluster")["cluster_display"]
    assert display_names[[5, 6, 7, 11]].tolist() == [
        "C5 - Débutants",
        "C6",
        "C7",
        "C11",
    ]


def test_summary_matches_reference(spark, book_dir, expected):
    mean = expected.mean(numeric_only=True)
    median = expected.median(numeric_only=True)
    expected_metrics = [
        *(len(expected), 12, mean.dist_assigned, median.dist_assigned),
        *mean[
            [
                "dist_nearest_other",
                "rnd_assigned",
                "margin_r",
                "gap_euclid",
                "confidence_prob",
            ]
        ],
        *(
            median.confidence_prob,
            mean.mahalanobis_first,
            mean.gap_mahal,
            mean.silhouette_score,
        ),
        *(
            expected["is_marginal"].sum(),
            100 * mean.is_marginal,
            100 * (mean.share_x + mean.share_y),
        ),
    ]
    assert list(
        diagnostics.diagnostics_summary(spark, book_dir).first()
    ) == pytest.approx(expected_metrics)


def test_fit_bands_match_reference(spark, book_dir, expected):
    def assign_bands(
        values: pd.Series, thresholds: list[float], labels: str
    ) -> np.ndarray:
        return np.array(labels.split(), dtype=object)[np.digitize(values, thresholds)]

    ratio = expected["dist_nearest_other"] / expected["dist_assigned"]
    score = expected["silhouette_score"]
    expected_bands = expected.assign(
        confidence_ratio=ratio,
        distance_band=assign_bands(
            expected["dist_assigned"], [1, 2, 3], "core normal peripheral outlier"
        ),
        ratio_band=assign_bands(ratio, [1.5, 2, 3], "very_low low moderate high"),
        silhouette_band=assign_bands(
            score, [0, 0.3, 0.5, 0.7], "misclassified poor fair good excellent"
        ),
        is_marginal_fixed=(ratio < 1.5) | (score < 0.2),
    )
    result = diagnostics.fit_bands(spark, book_dir)
    assert_same_rows(result, expected_bands[result.columns], TOLERANCE)


def test_slice_kpis_distinguish_null_keys_from_subtotals(spark, book_dir, expected):
    result = to_pandas(diagnostics.slice_kpis(spark, book_dir))
    assert set(result["sliced_by"]) == {"all", "c", "s", "p", "cs", "cp", "sp", "csp"}
    for grouping_set, actual in result.groupby("sliced_by"):
        keys = (
            []
            if grouping_set == "all"
            else [review.SLICE_DIMENSIONS[code] for code in grouping_set]
        )
        expected_kpis = (
            expected.assign(sliced_by=grouping_set)
            .groupby(["sliced_by", *keys], dropna=False, as_index=False)
            .agg(
                n_customers=("x1", "size"),
                avg_distance=("dist_assigned", "mean"),
                avg_margin=("margin_r", "mean"),
                avg_confidence=("confidence_prob", "mean"),
                avg_silhouette=("silhouette_score", "mean"),
                marginal_pct=("is_marginal", lambda flags: 100 * flags.mean()),
            )
        )
        rating = np.digitize(expected_kpis["avg_silhouette"], [0.1, 0.3, 0.5])
        expected_kpis["quality"] = np.array(["Poor", "Fair", "Good", "Excellent"])[
            rating
        ]
        assert_same_rows(
            actual[expected_kpis.columns].fillna("null"),
            expected_kpis.fillna("null"),
            TOLERANCE,
        )


def test_single_nonempty_cluster_has_null_silhouette_and_no_marginal_flag(book):
    run = SavedRun(book.assignments().where("cluster = 11"), book.model())
    member = Diagnostics(book.export, run).flagged().first()
    assert (member.silhouette_score, member.is_marginal, member.confidence_prob) == (
        None,
        False,
        0.5,
    )


def test_loop_based_scoring_of_large_model_matches_reference(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(50, 6)) * np.geomspace(1, 1e6, 50)[:, None]
    positions = rng.normal(size=(120, 6))
    variances = rng.uniform(0.5, 2, (120, 6))
    centres = Centres(list(range(100, 220)), positions)
    scored_df = with_nearest_centre(make_vector_table(spark, points), centres)
    variance_columns = dict(zip(confidence.get_variance_columns(centres), variances.T))
    dispersion_df = make_vector_table(
        spark, positions, cluster=centres.clusters, **variance_columns
    )
    result = to_pandas(
        confidence.with_soft_assignment(scored_df, centres, dispersion_df)
    )
    assert (result["cluster"] - 100).tolist() == brute_force.nearest_centre(
        points, positions
    ).tolist()
    squared_distances = (np.square(points[:, None] - positions) / variances).sum(axis=2)
    odds = np.exp(
        (squared_distances.min(axis=1, keepdims=True) - squared_distances) / 2
    )
    np.testing.assert_allclose(
        result["confidence_prob"], 1 / odds.sum(axis=1), atol=5e-7
    )


def test_member_at_centre_has_null_ratio_and_high_confidence(spark):
    member_df = make_vector_table(
        spark, np.zeros((1, 1)), cluster=[0], silhouette_score=[0.3]
    )
    result = review.with_fit_bands(
        with_center_distances(member_df, Centres.numbered(np.array([[0.0], [2.0]])))
    ).first()
    assert result[-5:] == (None, "core", "high", "fair", False)


def test_detail_text_has_two_decimals_and_no_negative_zero(spark):
    schema = "client_name string, cluster int, dist_assigned double, confidence_prob double, margin_r double"
    matches_df = review.find_customers(
        create_local_dataframe(
            spark, [("LE CAFÉ 100%", 3, 1234.5, 0.125, -0.004)], schema
        ),
        "é 100%",
    )
    expected_lines = [
        "Customer: LE CAFÉ 100%",
        "Cluster: 3",
        "Distance: 1234.50",
        "Confidence: 0.13",
        "Margin: 0.00",
    ]
    assert matches_df.first().detail == "\n".join(expected_lines)


def test_histogram_of_constant_column_fills_only_first_bin(spark):
    counts = to_pandas(
        compute_histograms(spark.range(7).selectExpr("2.5D AS flat"), ["flat"], bins=3),
        "bin",
    )
    assert counts["n_customers"].tolist() == [7, 0, 0] and set(
        counts["upper_edge"]
    ) == {2.5}
