"""Test helpers for converting and comparing tables across Spark, DuckDB, NumPy and files."""

import json
from collections.abc import Callable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from cohortwise.columns import FEATURES, get_dimension_columns
from cohortwise.queries.shared_sql import MEMBER_VECTORS_CTES
from cohortwise.sources.book import SCHEMAS
from cohortwise.sources.output import OutputFolder

DIMS = list(get_dimension_columns(6))


def make_sql_runner(dataset_dir: str) -> Callable[[str], pd.DataFrame]:
    """Return a function that runs DuckDB SQL against a dataset's Parquet tables."""
    connection = duckdb.connect()
    for table in ("customer_export", *SCHEMAS):
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{dataset_dir}/{table}.parquet'"
        )

    def run_query(query: str) -> pd.DataFrame:
        result = connection.sql(query)
        return pd.DataFrame(result.fetchall(), columns=list(result.columns))

    return run_query


def to_pandas(df: DataFrame, *sort_columns: str) -> pd.DataFrame:
    pdf = pd.DataFrame(df.toArrow().to_pylist(), columns=df.columns)
    return pdf.sort_values(list(sort_columns or df.columns[:1]), ignore_index=True)


def assert_same_rows(
    actual: DataFrame | pd.DataFrame, expected: pd.DataFrame, tolerance: float = 1e-9
) -> None:
    """Assert that columns and rows match, ignoring row order. The tolerance applies only to floats."""
    actual = to_pandas(actual) if isinstance(actual, DataFrame) else actual
    assert list(actual.columns) == list(expected.columns)
    sort_columns = [
        name
        for name in actual
        if actual[name].dtype != float or (actual[name].dropna() % 1 == 0).all()
    ]
    actual, expected = (
        pdf.sort_values(sort_columns, ignore_index=True) for pdf in (actual, expected)
    )
    pd.testing.assert_frame_equal(
        actual, expected, check_dtype=False, rtol=tolerance, atol=tolerance
    )


def assert_scalable(df: DataFrame) -> None:
    """Assert that the plan has no cross joins, row-at-a-time Python UDFs or aggregates that buffer a whole group."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    for operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
        "percentile(",
        "median(",
        "mode(",
    ):
        assert operator not in plan


def make_vector_table(
    spark: SparkSession, points: np.ndarray, **columns: Sequence
) -> DataFrame:
    """Create a DataFrame with a zero-based ``customer_id``, the coordinates and any extra columns."""
    coordinates = dict(
        zip(get_dimension_columns(points.shape[1]), points.T.astype(float))
    )
    return spark.createDataFrame(
        pd.DataFrame({"customer_id": range(len(points)), **coordinates, **columns})
    )


def make_blobs(
    sizes: Sequence[int], width: int = 6, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return well-separated Gaussian clusters and their labels."""
    rng = np.random.default_rng(seed)
    labels = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    return (
        rng.normal(0, 12, (len(sizes), width))[labels]
        + rng.normal(size=(len(labels), width)),
        labels,
    )


def build_robust_scaled_vectors(
    customers: pd.DataFrame, log_features: Sequence[str]
) -> np.ndarray:
    """Return feature vectors scaled by median and IQR, ordered by customer ID."""
    values = customers.sort_values("customer_id")[list(FEATURES)].astype(float)
    values = values.where(np.isfinite(values))
    values = values.fillna(values.median())
    values[list(log_features)] = np.log1p(values[list(log_features)].clip(lower=0))
    q1, median, q3 = values.quantile([0.25, 0.5, 0.75]).to_numpy()
    return (values.to_numpy() - median) / np.where(q3 > q1, q3 - q1, 1)


def load_member_vectors(
    sql: Callable[[str], pd.DataFrame],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the active run's member vectors and saved cluster assignments, ordered by customer ID."""
    members = sql(f"WITH {MEMBER_VECTORS_CTES} FROM vectors ORDER BY customer_id")
    return members[DIMS].to_numpy(), members["cluster"].to_numpy()


def read_output_csv(output: OutputFolder, name: str) -> pd.DataFrame:
    """Read a CSV output table without Spark, in part-file order."""
    parts = sorted(Path(output.path_of(name)).glob("*.csv"))
    return pd.concat(
        [pd.read_csv(part, keep_default_na=False, na_values=[""]) for part in parts],
        ignore_index=True,
    )


def read_classification_report(output: OutputFolder) -> dict[str, dict]:
    """Read a saved classification report without Spark and return its rows keyed by label."""
    parts = Path(output.path_of("classification_report.json")).glob("*.json")
    return {
        row["label"]: row
        for part in parts
        for row in map(json.loads, part.read_text().splitlines())
    }
