"""Tests for source mixing: targets match a reference implementation, and pivotal rounding is unbiased with bounded error."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from cohortwise.llm import mixing
from cohortwise.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix
from cohortwise.runtime import create_local_dataframe
from tests.llm.corpus import sort_rows, table, with_edge_case_rows

SCHEMA = "doc_id bigint, text string, source string"
SOURCES = [
    "web",
    "web",
    "web",
    "web",
    "Books",
    "books",
    "",
    None,
    "é",
    "\U0001f600",
    "～",
]


def reference_targets(
    sizes: dict, weights: dict, budget: float, max_copies: int
) -> dict:
    targets, remaining_budget, uncapped = {}, budget * sum(sizes.values()), set(sizes)
    while True:
        shares = {
            source: remaining_budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        if not (
            capped := {
                source
                for source in uncapped
                if shares[source] > max_copies * sizes[source]
            }
        ):
            return targets | shares
        targets |= {source: max_copies * sizes[source] for source in capped}
        remaining_budget, uncapped = (
            remaining_budget - sum(map(targets.get, capped)),
            uncapped - capped,
        )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = np.random.default_rng(0)
    texts = [*("w " * size for size in rng.geometric(0.03, 900)), "w " * 30_000]
    rows = [
        (*row, SOURCES[rng.integers(len(SOURCES)) * (n < 900)])
        for n, row in enumerate(with_edge_case_rows(texts))
    ]
    return [*rows, *[(7, "the very same row", "copies")] * 5000, (8, " ", "blank")]


def test_each_source_is_within_one_document_of_target_size(spark, rows, monkeypatch):
    monkeypatch.setattr(mixing, "FAN_IN", 9)
    for name in ("toArrow", "toPandas", "mapInArrow", "mapInPandas", "rdd"):
        monkeypatch.setattr(DataFrame, name, None)
    documents = table(spark, rows, SCHEMA)
    plan = plan_mix(documents, assign_cyclic_weights(documents, (3, 1, 2))).selectExpr(
        "key.doc_id", "* EXCEPT (key)"
    )
    actual = pd.DataFrame(plan.collect(), columns=plan.columns, dtype=object)

    document_sizes = [
        (doc_id, len((text or "").encode().split()), source)
        for doc_id, text, source in rows
    ]
    sizes = Counter()
    for _, size, source in document_sizes:
        sizes[source] += size
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_targets(
        sizes,
        {source: (3, 1, 2)[n % 3] for n, source in enumerate(sorted_sources)},
        1.5,
        2,
    )
    assert (
        1
        < sum(target == 2 * sizes[source] for source, target in targets.items())
        < len(sizes) - 1
    )
    assert sort_rows(
        (row.doc_id, row.size, row.source_size, round(row.target, 4))
        for row in actual.itertuples()
    ) == sort_rows(
        (doc_id, size, sizes[source], round(float(targets[source]), 4))
        for doc_id, size, source in document_sizes
    )
    for _, group in actual.groupby("source_id"):
        target, rate = group["target"].iloc[0], group["target"].iloc[0] / max(
            group["source_size"].iloc[0], 1
        )
        assert (
            abs((group["copies"] * group["size"]).sum() - target) <= group["size"].max()
        )
        assert set(group["copies"][group["size"] > 0]) <= {
            np.floor(rate),
            np.ceil(rate),
        }
        assert not group["copies"][group["size"] == 0].any()


def test_sampling_rate_is_independent_of_document_size(spark, monkeypatch):
    monkeypatch.setattr(mixing, "FAN_IN", 3)
    documents = spark.range(5 * 4000).selectExpr(
        "id AS doc_id",
        "repeat('w ', array(1, 2, 5, 9, 40)[int(id % 5)]) AS text",
        "string(id DIV 5) AS source",
    )
    plan = plan_mix(documents, assign_cyclic_weights(documents, [1]), budget=1.3)
    assert dict(plan.groupBy("size").avg("copies").collect()) == pytest.approx(
        dict.fromkeys([1, 2, 5, 9, 40], 1.3), abs=4 * (0.3 * 0.7 / 4000) ** 0.5
    )


def test_sampling_depends_on_seed_not_row_order_or_partitioning(spark, rows):
    weights = create_local_dataframe(
        spark,
        [(source, 1.0) for source in {*SOURCES, "copies"}],
        "source string, weight double",
    )

    def collect_plan(documents, seed: int) -> list[tuple]:
        return sort_rows(plan_mix(documents, weights, budget=0.4, seed=seed).collect())

    baseline = collect_plan(table(spark, rows, SCHEMA), 0)
    assert (
        baseline
        == collect_plan(table(spark, rows[::-1], SCHEMA).repartition(7), 0)
        != collect_plan(table(spark, rows, SCHEMA), 1)
    )


def test_mix_repeats_whole_rows_and_excludes_unweighted_sources(spark):
    rows = [
        (1, "a b", "rare"),
        (1, "a b", "rare"),
        (2, "c", None),
        (3, "d", "unlisted"),
        (4, "e", "zero"),
    ]
    weights = [
        ("rare", 1.0),
        (None, 5.0),
        ("zero", 0.0),
        ("unused", 9.0),
        ("unlisted", None),
    ]
    documents = table(spark, rows, SCHEMA)
    mixed = mix_sources(
        documents,
        create_local_dataframe(spark, weights, "source string, weight double"),
        budget=9,
        max_copies=3,
    )
    assert mixed.dtypes == documents.dtypes
    assert sort_rows(mixed.select("doc_id", "text", "source").collect()) == sort_rows(
        rows[:3] * 3
    )
