"""Test queries on datasets large enough to hit limits, trigger approximations and form density clusters."""

import numpy as np
import pandas as pd
import pytest
from cohortwise.operators import neighbours, search
from cohortwise.queries import diagnostics, exports
from cohortwise.queries.exports_sql import DRY_RUN_ROWS
from tests import brute_force
from tests.tables import (
    assert_same_rows,
    load_member_vectors,
    make_sql_runner,
    to_pandas,
)


def test_approximate_silhouettes_of_large_clusters_are_within_tolerance(
    spark, data_dir
):
    dataset_dir = str(data_dir / "sf0.01")
    vectors, clusters = load_member_vectors(make_sql_runner(dataset_dir))
    estimates = to_pandas(diagnostics.fit_bands(spark, dataset_dir))["silhouette_score"]
    errors = np.abs(
        estimates - brute_force.silhouettes(np.asfortranarray(vectors), clusters)[:, 2]
    )
    assert 1e-6 < errors.max() < 0.005


@pytest.mark.filterwarnings("ignore::cohortwise.operators.rows.SkippedSettingWarning")
def test_dry_run_applies_row_limit_before_filters(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.1")
    result = to_pandas(exports.dry_run_rows(spark, dataset_dir))
    export = pd.read_parquet(f"{dataset_dir}/customer_export.parquet")
    assert (
        0 < len(result) <= 5000
        and result["customer_id"].isin(export["customer_id"].nsmallest(5000)).all()
    )
    assert_same_rows(result, make_sql_runner(dataset_dir)(DRY_RUN_ROWS))
