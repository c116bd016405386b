"""Edge case tests with hand-computed expected values, on DataFrames with several uneven partitions."""

from functools import reduce

import numpy as np
import pytest
from pyspark.sql import DataFrame

from cohortwise.operators import agreement, comparison
from cohortwise.operators.distributions import feature_correlations
from cohortwise.operators.quality import QualityTargets
from cohortwise.operators.recipes import fit_continuous_recipe
from cohortwise.plans import reports
from cohortwise.plans.evaluation import transfer_cluster_names
from cohortwise.runtime import create_local_dataframe
from tests.tables import read_output_csv

ASSIGNMENTS_SCHEMA = "customer_id bigint, run_name string, cluster int"


@pytest.fixture(scope="module")
def constants(spark) -> DataFrame:
    """Build four partitions whose merged means leave floating-point error in each constant column's variance."""
    bounds = [0, 357, 833, 1261, 3001]
    ids_df = reduce(
        DataFrame.union,
        (
            spark.range(start, stop, numPartitions=1)
            for start, stop in zip(bounds, bounds[1:])
        ),
    )
    return ids_df.selectExpr(
        "0 AS cluster",
        "'A' AS customer_segment",
        "7.3D AS tenure",
        "1000D AS worth",
        "if(id % 10 = 0, NULL, double(id)) AS rising",
        "if(id % 10 = 0, double(id), 0.1D) AS flat_beside_rising",
        "array(0.1D, 0.2D, -0.1D, -0.2D, 0D)[int(if(id = 0, 4, id % 4))] AS balanced",
    )


def test_constant_features_are_scaled_to_zero(constants):
    recipe = fit_continuous_recipe(
        constants, ["tenure", "worth"], log_columns=["worth"], scaler="standard"
    )
    assert recipe.apply(constants).select(*recipe.dims).distinct().collect() == [(0, 0)]
    assert [feature.scale_value for feature in recipe.features] == [1, 1]


def test_correlation_is_null_when_feature_is_constant_over_non_null_pairs(constants):
    rows = feature_correlations(
        constants, ["tenure", "rising", "flat_beside_rising"]
    ).collect()
    non_null = {
        (row.feature_a, row.feature_b): row.correlation
        for row in rows
        if row.correlation is not None
    }
    assert len(rows) == 9 and non_null == {
        ("rising", "rising"): 1,
        ("flat_beside_rising", "flat_beside_rising"): 1,
    }


def test_variation_is_zero_for_constant_and_zero_mean_features(constants):
    rows = comparison.group_homogeneity(
        constants, ["tenure", "balanced"], ["A"]
    ).collect()
    assert [row.variation for row in rows] == [0] * 4


def test_only_flows_above_five_hundred_are_stacked(spark):
    flows = [
        ("A", 0, 501),
        ("A", 1, 500),
        ("A", 2, 999),
        ("B", 0, 1499),
        ("B", 2, 501),
        ("UNRATED", 2, 500),
    ]
    members_df = create_local_dataframe(
        spark, flows, "customer_segment string, cluster int, n int"
    )
    members_df = members_df.selectExpr(
        "customer_segment", "cluster", "explode(sequence(1, n))"
    ).repartition(5)
    result_df = comparison.major_flows(comparison.count_by_segment(members_df)).orderBy(
        "customer_segment", "cluster"
    )
    offsets = result_df.select(
        "segment_start", "segment_end", "cluster_start", "cluster_end"
    ).collect()
    expected = [
        [0, 501, 0, 501],
        [np.nan] * 4,
        [501, 1500, 0, 999],
        [0, 1499, 501, 2000],
        [1499, 2000, 999, 1500],
    ]
    np.testing.assert_allclose(
        np.array(offsets, dtype=float), np.array(expected) / 2000
    )


@pytest.mark.parametrize("listed", [2, comparison.MAX_SEGMENTS])
def test_crosstab_zero_fills_and_keeps_layout_regardless_of_segment_limit(
    spark, output, monkeypatch, listed
):
    monkeypatch.setattr(comparison, "MAX_SEGMENTS", listed)
    special_chars = 'z, "y"\n'
    rows = [
        (10, "x"),
        (10, "x"),
        (10, "X"),
        (10, special_chars),
        (2, special_chars),
        (2, None),
        (3, None),
    ]
    composition_df = reports.crosstab(
        create_local_dataframe(spark, rows, "cluster int, customer_segment string"),
        output,
    )
    assert sorted(composition_df.collect()) == [
        *((2, "X", 0, 0), (2, "x", 0, 0), (2, special_chars, 1, 100)),
        *((10, "X", 1, 25), (10, "x", 2, 50), (10, special_chars, 1, 25)),
    ]
    wide_pdf = read_output_csv(output, "segment_crosstab.csv")
    assert [list(wide_pdf), *wide_pdf.to_numpy().tolist()] == [
        ["cluster", "X", "x", special_chars],
        [2, 0, 0, 1],
        [10, 1, 2, 1],
    ]


def test_crosstab_zero_fills_with_over_ten_thousand_segments(spark, output):
    members_df = spark.range(10_500).selectExpr(
        "int(id % 9) AS cluster", "string(id) AS customer_segment"
    )
    assert reports.crosstab(members_df, output).count() == 94_500
    assert read_output_csv(output, "segment_crosstab.csv").shape == (9, 10_501)


def test_compares_only_pairs_with_shared_customers_across_hundreds_of_runs(spark):
    rows = [
        (key, f"run{run:03}", key % 2 + run)
        for run in range(300)
        for key in range(4 * run, 4 * run + 8)
    ]
    result_df = agreement.compare_runs(
        create_local_dataframe(spark, rows, ASSIGNMENTS_SCHEMA),
        "customer_id",
        "run_name",
    )
    assert sorted(result_df.collect()) == [
        (f"run{run:03}", f"run{run + 1:03}", 4, 1, 1) for run in range(299)
    ]


def test_cluster_names_transfer_only_to_mutual_best_matches(spark, output):
    main_clusters = [0, 0, 0, 0, 1, 1, 2, 2, -1, -1]
    new_clusters = [7, 7, 8, -1, 5, 5, 5, 5, 7, 9, 6]
    rows = [
        (key, run, cluster)
        for run, clusters in (("main", main_clusters), ("new", new_clusters))
        for key, cluster in enumerate(clusters)
    ]
    names_df = create_local_dataframe(
        spark, [(0, "Loyal"), (2, "Lapsed")], "cluster int, cluster_label string"
    )
    assert sorted(
        transfer_cluster_names(
            create_local_dataframe(spark, rows, ASSIGNMENTS_SCHEMA),
            "main",
            names_df,
            output,
        ).collect()
    ) == [
        ("new", 5, 1, 2, 2 / 4, True, None),
        ("new", 6, None, 0, 0, False, None),
        ("new", 7, 0, 2, 2 / 5, True, "Loyal"),
        ("new", 8, 0, 1, 1 / 4, False, None),
        ("new", 9, None, 0, 0, False, None),
    ]
    assert spark.read.parquet(output.path_of("cluster_names.parquet")).collect() == [
        ("new", 7, "Loyal")
    ]


@pytest.mark.parametrize(
    ("figures", "met"),
    [
        ((6, 0.35, 0.899), True),
        ((10, 0.45, 0.1), True),
        ((5, 0.451, 0.9), False),
        ((11, None, None), False),
    ],
)
def test_target_ranges_are_inclusive_and_max_share_is_exclusive(figures, met):
    assert [check["met"] for check in QualityTargets().checks(*figures).values()] == [
        met
    ] * 3
