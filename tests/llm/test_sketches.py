"""Tests for sign sketches and their use in pruning embedding search candidates."""

from collections import Counter

import numpy as np
import pytest

from cohortwise.llm import embeddings
from cohortwise.llm.embeddings import find_embedding_duplicates
from cohortwise.llm.sketches import SKETCH_BITS, SignSketches
from tests.llm.corpus import table
from tests.llm.test_duplicates import classes_of, rotate_vectors


def test_are_close_applies_hamming_distance_threshold():
    rng = np.random.default_rng(0)
    sketches = SignSketches(most_differing=100, seed=0)
    codes = sketches.of(rotate_vectors(rng.standard_normal((60, 3)), 1.0, rng))
    int_codes = [int.from_bytes(code) for code in codes.to_pylist()]
    expected = [
        [(left ^ right).bit_count() <= 100 for right in int_codes[7:]]
        for left in int_codes[:40]
    ]
    assert sketches.are_close(codes[:40], codes[7:]).tolist() == expected
    assert {len(code) for code in codes.to_pylist()} == {SKETCH_BITS // 8}


@pytest.mark.parametrize("miss", [0.1, 1e-5])
def test_sketches_bound_false_negative_rate_and_reject_unrelated_vectors(miss):
    rng = np.random.default_rng(1)
    unit_vectors = rotate_vectors(rng.standard_normal((2000, 64)), 1.0, rng)
    sketches = SignSketches.sized_for(0.93, miss, seed=0)
    is_close = sketches.are_close(
        sketches.of(unit_vectors), sketches.of(rotate_vectors(unit_vectors, 0.93, rng))
    )
    assert 1 - is_close.diagonal().mean() <= miss
    assert is_close.sum() == is_close.trace()
    assert sketches.of(unit_vectors[7:8])[0] == sketches.of(unit_vectors)[7]


@pytest.mark.parametrize("part_vectors", [512, 4])
def test_only_vectors_with_a_neighbour_are_fetched(spark, monkeypatch, part_vectors):
    """Use singletons, pairs and a 300-vector chain. With four vectors per partition, only the chain is split by bucket."""
    monkeypatch.setattr(embeddings, "PART_VECTORS", part_vectors)
    rng = np.random.default_rng(2)
    unit_vectors = list(rotate_vectors(rng.standard_normal((1001, 64)), 1.0, rng))
    for _ in range(299):
        unit_vectors.extend(rotate_vectors(unit_vectors[-1][None], 0.97, rng))
    unit_vectors = np.vstack(
        [*unit_vectors, rotate_vectors(np.array(unit_vectors[:50]), 0.935, rng)]
    )
    fetched_nodes = []
    original_tiled = embeddings.tiled

    def tiled_spy(df, spread_by):
        tiles = original_tiled(df, spread_by)
        if "vector" in df.columns:
            fetched_nodes.extend(row.node for row in tiles.select("node").collect())
        return tiles

    monkeypatch.setattr(embeddings, "tiled", tiled_spy)
    rows = [(vec_id, vector.tolist(), 0) for vec_id, vector in enumerate(unit_vectors)]
    actual = find_embedding_duplicates(
        table(spark, rows, "vec_id bigint, embedding array<double>, label int")
    )
    adjacency = unit_vectors @ unit_vectors.T >= 0.93
    component_ids = map(
        min, classes_of(len(unit_vectors), np.argwhere(np.triu(adjacency, 1)).tolist())
    )
    assert sorted(actual.drop("kept").collect()) == list(
        zip(range(len(unit_vectors)), adjacency.sum(axis=1) - 1, component_ids)
    )
    fetch_histogram = Counter(Counter(fetched_nodes).values())
    assert fetch_histogram.total() == 400 and fetch_histogram[1] == (
        400 if part_vectors == 512 else 100
    )
