"""Test large-table code paths on small inputs by lowering the size thresholds."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import asc, desc

from cohortwise import runtime
from cohortwise.functions.arrays import column, columns_to_matrix
from cohortwise.operators import joins, points, quantiles, ranking, rows, summary
from tests.tables import (
    DIMS,
    assert_same_rows,
    make_blobs,
    to_pandas,
    make_vector_table,
)


@pytest.fixture
def many_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def skewed() -> pd.DataFrame:
    """Skewed data in which about a third of the rows share a hot key and some have a null key."""
    rng = np.random.default_rng(1)
    keys = np.where(
        rng.random(900) < 1 / 3, "hot", rng.choice(["a", "b", "c", None], 900)
    )
    return pd.DataFrame(
        {"id": rng.permutation(900), "key": keys, "state": rng.integers(0, 3, 900)}
    )


@pytest.mark.parametrize("broadcast_rows", [runtime.BROADCAST_ROWS, 2])
def test_multi_pass_quantiles_are_exact(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(quantiles, "VALUE_BY_VALUE_ROWS", 3)
    monkeypatch.setattr(runtime, "BROADCAST_ROWS", broadcast_rows)
    rng = np.random.default_rng(0)
    groups = {
        "narrow": np.append(1 + rng.random(500) * 1e-12, 1.01),
        "wide": rng.standard_cauchy(501) * 10.0 ** rng.integers(-300, 300, 501),
        "tied": np.append(np.zeros(300), rng.normal(size=200)),
        "gappy": np.array([np.nan, np.inf, 4.0, -np.inf, 1.0]),
        "empty": np.array([np.nan]),
        None: np.array([1.0, 2.0, 3.0, 10.0]),
    }
    df = spark.createDataFrame(
        [(g, float(v)) for g, values in groups.items() for v in values],
        "g string, v double",
    )
    probabilities = {"low": 0.0, "p20": 0.2, "middle": 0.5, "p99": 0.99, "high": 1.0}
    result = quantiles.quantiles(
        df, {name: ("v", p) for name, p in probabilities.items()}, by=["g"]
    ).collect()
    assert len(result) == len(groups)
    for group, *values in result:
        finite_values = groups[group][np.isfinite(groups[group])]
        if len(finite_values):
            np.testing.assert_allclose(
                values,
                np.quantile(finite_values, list(probabilities.values())),
                rtol=1e-15,
            )
        else:
            assert values == [None] * len(probabilities)


def test_quantiles_of_empty_table_are_null(spark):
    assert quantiles.quantiles(spark.range(0), {"median": ("id", 0.5)}).collect() == [
        (None,)
    ]


@pytest.mark.parametrize("broadcast_rows", [runtime.BROADCAST_ROWS, 2])
def test_row_numbers_are_consecutive_across_partitions(
    spark, monkeypatch, many_partitions, skewed, broadcast_rows
):
    monkeypatch.setattr(runtime, "BROADCAST_ROWS", broadcast_rows)
    numbered_df = ranking.with_row_number(
        spark.createDataFrame(skewed), "n", [desc("state"), "id"], by=["key"]
    )
    ordered = skewed.sort_values(["state", "id"], ascending=[False, True])
    assert_same_rows(
        numbered_df,
        ordered.assign(n=ordered.groupby("key", dropna=False).cumcount() + 1),
    )


def test_lag_crosses_range_boundaries(spark, monkeypatch, many_partitions, skewed):
    monkeypatch.setattr(ranking, "STRETCH_ROWS", 37)
    ordered = skewed.dropna().sort_values("id")
    previous = ordered.groupby("key")["state"].shift()
    result = ranking.with_lag(
        spark.createDataFrame(skewed.dropna()), "state", ["id"], ["key"]
    )
    assert_same_rows(result, ordered.assign(previous=previous))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_matches_regular_join(spark, monkeypatch, skewed, how):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 200)
    lookup = pd.DataFrame({"key": ["hot", "a", "unused"], "label": [1, 2, 3]})
    joined_df = joins.join_skewed(
        spark.createDataFrame(skewed), spark.createDataFrame(lookup), ["key"], how=how
    )
    assert_same_rows(
        joined_df.select("id", "key", "state", "label"), skewed.merge(lookup, how=how)
    )


def test_running_sums_cross_range_boundaries(spark, monkeypatch, skewed):
    monkeypatch.setattr(ranking, "STRETCH_ROWS", 37)
    ordered = skewed.dropna().sort_values("id")
    result = ranking.with_running_sums(
        spark.createDataFrame(skewed.dropna()), {"total": "state"}, ["id"], ["key"]
    )
    assert_same_rows(
        result, ordered.assign(total=ordered.groupby("key")["state"].cumsum())
    )


def test_top_per_group_applies_limit_before_shuffle(spark, skewed, capsys):
    ranking.top_per_group(
        spark.createDataFrame(skewed), 3, "place", [asc("id")], ["key"]
    ).explain()
    assert "row_number(), 3, Partial" in capsys.readouterr().out


def test_limit_above_top_k_threshold_returns_first_rows(spark, monkeypatch, skewed):
    monkeypatch.setattr(rows, "TOP_K_ROWS", 10)
    first_rows = to_pandas(
        rows.take_first_rows(spark.createDataFrame(skewed), 25, ["id"])
    )
    assert first_rows["id"].tolist() == first_rows["row_no"].tolist() == list(range(25))


def test_summary_preserves_exact_moments_across_merges(spark, monkeypatch):
    monkeypatch.setattr(summary, "FAN_IN", 3)
    vectors, labels = make_blobs([900, 300, 1])
    df = runtime.checkpoint(
        make_vector_table(spark, vectors, cluster=labels, weight=2).repartition(10)
    )

    def label_batch(batch):
        yield "", summary.Cells.of(
            columns_to_matrix(batch, DIMS),
            column(batch, "weight"),
            column(batch, "cluster"),
        )

    cells = summary.collect_cluster_summaries(df, DIMS, label_batch, limit=16)[""]
    assert np.bincount(cells.cluster).tolist() == [16, 16, 1]
    merged = summary.reduce_cells(cells, 1)
    assert merged.weight.tolist() == [1800, 600, 2]
    np.testing.assert_allclose(
        merged.mean, [vectors[labels == c].mean(axis=0) for c in range(3)]
    )
    np.testing.assert_allclose(
        merged.spread, [vectors[labels == c].var(axis=0).sum() for c in range(3)]
    )


def test_partial_sums_merge_via_shuffle(spark, monkeypatch):
    monkeypatch.setattr(points, "DIRECT_SUM_VALUES", 1)

    def count_and_sum(batches):
        return (
            np.array([batch.num_rows, column(batch, "id").sum()]) for batch in batches
        )

    assert points.sum_over_partitions(
        spark.range(0, 100, numPartitions=5), 2, count_and_sum
    ).tolist() == [100, 4950]


def test_materialise_computes_once_when_input_and_result_are_large(spark, monkeypatch):
    monkeypatch.setattr(runtime, "BROADCAST_ROWS", 10)
    monkeypatch.setattr(runtime, "CHEAP_INPUT_BYTES", 100)
    rows_processed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_processed.add(len(batch))
            yield batch

    df = runtime.materialise(
        spark.range(50, numPartitions=2).mapInArrow(count_rows, "id bigint")
    )
    assert df.count() == rows_processed.value == 50


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(runtime.TooLargeError, match="More than 9 things"):
        runtime.collect_bounded(spark.range(10), "things", limit=9)
