"""Test that the Jaccard join's bitmap filter keeps every match and prunes dissimilar pairs before fetching sets."""

import random

import numpy as np
import pytest

from cohortwise.llm import jaccard, skew
from cohortwise.llm.jaccard import JaccardJoin, shingles
from cohortwise.llm.jaccard.bitmaps import bitmap, hamming_distance_expr
from cohortwise.runtime import create_local_dataframe
from tests.llm.corpus import generate_text, table


def test_hamming_bound_counts_bits_with_odd_difference_parity(spark):
    rng = random.Random(0)
    pool = [rng.randrange(-(2**63), 2**63) for _ in range(1200)]
    sets = [
        set(rng.sample(pool[: size + 30], size))
        for size in (0, 1, 40, 63, 64, 65, 127, 128, 500, 520, 1100)
    ]
    pairs = [(left, right) for left in sets for right in sets]
    bitmaps = [
        [bitmap(np.array(list(shingle_set), np.int64)).tolist() for shingle_set in pair]
        for pair in pairs
    ]
    bounds_df = create_local_dataframe(
        spark, bitmaps, "x array<bigint>, y array<bigint>"
    ).selectExpr(hamming_distance_expr("x", "y"))
    for (left, right), bitmap_pair, (bound,) in zip(
        pairs, bitmaps, bounds_df.collect(), strict=True
    ):
        odd_parity_bits = set()
        for shingle in left ^ right:
            odd_parity_bits ^= {shingle % (64 * min(map(len, bitmap_pair)))}
        assert bound == len(odd_parity_bits) <= len(left ^ right)


@pytest.mark.parametrize("cells", [shingles.FREQUENCY_CELLS, 512])
def test_prunes_candidates_that_only_share_paragraphs(spark, monkeypatch, cells):
    """Use synthetic pages of six paragraphs from a pool of 200, with default and undersized frequency tables."""
    monkeypatch.setattr(shingles, "FREQUENCY_CELLS", cells)
    rng = random.Random(1)
    paragraphs = [generate_text(seed, 40) for seed in range(200)]
    rows = [(doc_id, " ".join(rng.sample(paragraphs, 6))) for doc_id in range(2000)]
    rows += [(doc_id + 2000, f"{text} more") for doc_id, text in rows[::100]]
    counts = []
    original_filter = jaccard.plausible_families

    def filter_spy(candidates_df, *args):
        filtered_df = original_filter(candidates_df, *args)
        counts.extend([candidates_df.count(), filtered_df.count()])
        return filtered_df

    monkeypatch.setattr(jaccard, "plausible_families", filter_spy)
    components_df = JaccardJoin(table(spark, rows), 3, 0.9).classes()
    assert dict(components_df.select("doc_id", "component_id").collect()) == {
        doc_id: doc_id % 2000 for doc_id, _ in rows
    }
    assert counts[0] > 5 * len(rows) and counts[1] <= 40


def test_join_endpoints_attaches_both_values_for_skewed_node(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 4)
    edges = [
        *((50, node) for node in range(51, 90)),
        *((node, 50) for node in range(30)),
        (1, 2),
    ]
    edges_df = create_local_dataframe(spark, edges, "a bigint, b bigint")
    joined_df = skew.join_endpoints(
        edges_df,
        skew.compute_degrees(edges_df, "node").selectExpr("*", "-node AS value"),
        "node",
    )
    assert sorted(joined_df.select("a", "b", "first", "second").collect()) == sorted(
        (a, b, -a, -b) for a, b in edges
    )
