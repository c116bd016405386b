"""Test the Jaccard join, embedding search and connected components against brute-force pairwise comparison."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortwise import runtime
from cohortwise.llm import embeddings, skew
from cohortwise.llm.batches import lengths_to_offsets, rebatch_by_group
from cohortwise.llm.components import find_connected_components, find_local_components
from cohortwise.llm.embeddings import StableHashes, find_embedding_duplicates
from cohortwise.llm.jaccard import JaccardJoin, answers, index, shingles
from cohortwise.llm.jaccard.answers import compute_distances_from_deltas
from cohortwise.llm.jaccard.index import probe_posting_lists
from cohortwise.runtime import create_local_dataframe
from tests.llm.corpus import (
    sort_rows,
    apply_random_edits,
    generate_text,
    table,
    with_edge_case_rows,
)


def classes_of(n_nodes: int, edges: list[tuple[int, int]]) -> list[set[int]]:
    """Return the connected component of each node in ``range(n_nodes)``."""
    components = [{node} for node in range(n_nodes)]
    for left, right in edges:
        merged = components[left] | components[right]
        for node in merged:
            components[node] = merged
    return components


def get_min_id(rows: list[tuple], indices: set[int]) -> int | None:
    return min((rows[i][0] for i in indices if rows[i][0] is not None), default=None)


def build_shingles(text: str | None, n_words: int) -> frozenset:
    words = tuple((text or "").encode().lower().split())
    return frozenset(
        words[start : start + n_words]
        for start in range(max(len(words) - n_words, 0) + bool(words))
    )


def make_near_duplicates() -> list[tuple]:
    """Build rows with tight and loose clusters, an edit chain, threshold pairs, shared text and tiny vocabularies."""
    rng = random.Random(0)
    chain = [generate_text(1, 120)]
    passage = generate_text(2, 60)
    for seed in range(25):
        chain.append(apply_random_edits(chain[-1], seed, 1))
    texts = [
        *chain,
        *(
            apply_random_edits(generate_text(3, 150), seed, seed % 6)
            for seed in range(70)
        ),
        *(
            apply_random_edits(
                generate_text(10 + seed // 3, 20 + 9 * (seed // 3)), seed, seed % 3
            )
            for seed in range(45)
        ),
        *(
            generate_text(4, n_words, line_words=99)
            for n_words in (11, 12, 14, 20, 22, 24)
        ),
        *(f"{passage} {generate_text(100 + seed, seed)}" for seed in range(30)),
        *(" ".join(rng.choices("aAb", k=rng.randint(1, 25))) for _ in range(60)),
        *[generate_text(5, 30)] * 20,
        *(
            generate_text(6, 20_000),
            apply_random_edits(generate_text(6, 20_000), 0, 50),
            "É",
            "é",
            "",
            None,
        ),
    ]
    rng.shuffle(texts)
    return [*with_edge_case_rows(texts), (None, chain[3])]


@pytest.mark.parametrize(
    ("n_words", "threshold", "tiny_limits"), [(3, 0.9, False), (5, 0.8, True)]
)
def test_jaccard_join_matches_brute_force(
    spark, monkeypatch, n_words, threshold, tiny_limits
):
    monkeypatch.setattr(answers, "BLOCK_MEMBERS", 5)
    if tiny_limits:
        monkeypatch.setattr(index, "LIST_ENTRIES", 3)
        monkeypatch.setattr(skew, "ROWS_PER_SALT", 4)
        monkeypatch.setattr(runtime, "BROADCAST_ROWS", 0)
    rows = make_near_duplicates()
    sets = [build_shingles(text, n_words) for _, text in rows]
    min_similarity = Fraction(str(threshold))

    def is_similar(left, right):
        return left and len(left & right) >= min_similarity * (
            len(left) + len(right) - len(left & right)
        )

    edges = [
        (i, j)
        for i, j in combinations(range(len(rows)), 2)
        if is_similar(sets[i], sets[j])
    ]
    components = classes_of(len(rows), edges)
    degrees = Counter(node for edge in edges for node in edge)
    join = JaccardJoin(table(spark, rows), n_words, threshold)
    if tiny_limits:
        deduplicated = join.survivors().collect()
        canonical_ids = [
            get_min_id(rows, component) for component in set(map(frozenset, components))
        ]
        assert Counter(row.doc_id for row in deduplicated) == Counter(canonical_ids)
        assert {(row.doc_id, row.text) for row in deduplicated} <= set(
            rows
        ) and deduplicated[0].key == "extra"
        assert sort_rows(join.link_counts().collect()) == sort_rows(
            (doc_id, degrees[i]) for i, (doc_id, _) in enumerate(rows)
        )
    else:
        expected = [
            (row[0], len(s), get_min_id(rows, nodes), len(nodes))
            for row, s, nodes in zip(rows, sets, components)
        ]
        assert sort_rows(join.classes().drop("key", "kept").collect()) == sort_rows(
            expected
        )
        overlaps = [
            (len(a & b), len(a | b))
            for a, b in combinations(set(sets), 2)
            if is_similar(a, b)
        ]
        assert (9, 10) in overlaps and sort_rows(
            join.pairs().select("n_shared", "n_union").collect()
        ) == sort_rows(overlaps)
        member_counts = Counter(row.set_id for row in join.membership().collect())
        assert sorted(member_counts.values()) == sorted(Counter(sets).values())


def test_frequencies_of_every_integer_width_sum_across_partitions(spark):
    texts = [
        *(generate_text(seed, 50) for seed in range(20)),
        *["often " * 200] * 5,
        *["always " * 40_000] * 3,
    ]
    texts = [word for text in texts for word in text.split()]
    buckets = (
        np.concatenate(shingles.compute_shingle_sets(pa.array(texts), 1))
        % shingles.FREQUENCY_CELLS
    )
    counts = shingles._frequencies(
        create_local_dataframe(spark, zip(texts), "text string").repartition(5), 1
    )
    assert counts.max() >= 2**16 and np.array_equal(
        counts, np.bincount(buckets, minlength=len(counts))
    )


def test_templated_page_comparisons_are_linear_and_span_partitions(spark, monkeypatch):
    """Each synthetic page has 184 shared words and 16 of its own. Only one page in 100 has a near-duplicate."""
    monkeypatch.setattr(answers, "BLOCK_MEMBERS", 20)
    rows = [
        (seed, f"{generate_text(9999, 184)} {generate_text(seed, 16, 'fi')}")
        for seed in range(2000)
    ]
    rows += [(seed + 2000, f"{text} more") for seed, text in rows[::100]]
    tile_dfs, original_tiles = [], answers._tiles

    def tiles_spy(*args, **kwargs):
        tile_dfs.append(original_tiles(*args, **kwargs))
        return tile_dfs[-1]

    monkeypatch.setattr(answers, "_tiles", tiles_spy)
    components_df = JaccardJoin(table(spark, rows), 3, 0.9).classes()
    assert dict(components_df.select("doc_id", "component_id").collect()) == {
        doc_id: doc_id % 2000 for doc_id, _ in rows
    }
    partition_ids, pair_counts = zip(
        *tile_dfs[0]
        .selectExpr("spark_partition_id()", "size(left) * size(right)")
        .collect()
    )
    assert sum(pair_counts) < 60 * len(rows) and len(set(partition_ids)) > 1


@given(
    st.lists(
        st.lists(st.tuples(st.integers(1, 6), st.integers(0, 8)), min_size=1),
        min_size=1,
    )
)
@settings(deadline=None)
def test_posting_list_skipping_keeps_all_pairs_within_size_bounds(posting_lists):
    entries = [
        (n, *entry)
        for n, postings in enumerate(posting_lists)
        for entry in sorted(postings, key=lambda e: (e[0], -e[1]))
    ]
    list_ids, sizes, max_sizes = np.array(entries).T
    actual = [
        pair
        for batch in probe_posting_lists(
            lengths_to_offsets(list(map(len, posting_lists))), sizes, max_sizes
        )
        for pair in zip(*batch)
    ]
    pairs = [
        (i, j)
        for i, j in combinations(range(len(entries)), 2)
        if list_ids[i] == list_ids[j]
    ]
    assert actual == [
        (i, j)
        for i, j in pairs
        if sizes[i] <= max_sizes[j] and sizes[j] <= max_sizes[i]
    ]


SHINGLES = st.sets(st.integers(-6, 6))


@given(
    SHINGLES, SHINGLES, st.lists(SHINGLES, min_size=1), st.lists(SHINGLES, min_size=1)
)
@settings(deadline=None)
def test_distances_from_deltas_match_direct_computation(
    left_leader, right_leader, left, right
):
    def compute_deltas(members, leader):
        return pa.array(
            [list(member ^ leader) for member in members], pa.list_(pa.int64())
        )

    leader_delta = np.array(list(left_leader ^ right_leader), np.int64)
    actual = compute_distances_from_deltas(
        compute_deltas(left, left_leader),
        compute_deltas(right, right_leader),
        leader_delta,
    )
    assert actual.tolist() == [[len(x ^ y) for y in right] for x in left]


def test_rebatch_merges_groups_that_span_batches():
    batches = [
        pa.record_batch({"k": pa.array(keys, pa.int64())})
        for keys in ([1, 1, 2], [], [2], [2, 3, 4], [4])
    ]
    groups = [
        batch["k"][i:j].to_pylist()
        for batch, offsets in rebatch_by_group(batches, ["k"])
        for i, j in pairwise(offsets)
    ]
    assert groups == [[1, 1], [2, 2, 2], [3], [4, 4]]


def test_connected_components_of_path_star_and_random_edges(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 4)
    rng = random.Random(0)
    path = rng.sample(range(20), 20)
    random_edges = [(rng.randrange(60, 100), rng.randrange(60, 100)) for _ in range(25)]
    edges = [
        *zip(path, path[1:]),
        *((59, node) for node in range(20, 59)),
        *random_edges,
        (5, 5),
        (59, 20),
    ]
    expected = [min(component) for component in classes_of(100, edges)]
    assert find_local_components(*np.array(edges).T, 100).tolist() == expected
    roots_df = find_connected_components(
        create_local_dataframe(spark, edges, "a bigint, b bigint")
    )
    assert sorted(roots_df.collect()) == [
        (node, root) for node, root in enumerate(expected) if node != root
    ]


def rotate_vectors(
    vectors: np.ndarray, cosines: np.ndarray | float, rng: np.random.Generator
) -> np.ndarray:
    """Return randomly rotated unit vectors with the given cosine similarities to the input vectors."""
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.standard_normal(units.shape)
    orthogonal -= units * (orthogonal * units).sum(axis=1, keepdims=True)
    return cosines * units + np.sqrt(1 - cosines**2) * orthogonal / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    )


def test_lsh_meets_target_recall_and_separates_unrelated_vectors():
    rng = np.random.default_rng(0)
    unit_vectors = rotate_vectors(rng.standard_normal((3000, 64)), 1.0, rng)
    hashes = StableHashes.sized_for(10**6, 0.93, 0.99, seed=0)
    buckets = hashes.buckets(unit_vectors)
    assert (buckets == hashes.buckets(rotate_vectors(unit_vectors, 0.93, rng))).any(
        axis=1
    ).mean() > 0.98
    assert (buckets[1:] == buckets[:-1]).mean() < 2 * embeddings.PART_VECTORS / 10**6
    assert np.array_equal(hashes.buckets(unit_vectors[7:8]), buckets[7:8])


def test_embedding_duplicates_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "PART_VECTORS", 16)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 8)
    monkeypatch.setattr(runtime, "BROADCAST_ROWS", 0)
    rng = np.random.default_rng(1)
    base = rng.standard_normal((80, 24))
    cluster = rotate_vectors(
        np.tile(base[0], (90, 1)), rng.uniform(0.92, 1, (90, 1)), rng
    )
    vectors = [
        *base,
        *rotate_vectors(base, rng.uniform(0.92, 0.94, (80, 1)), rng),
        *cluster,
        *[base[1]] * 30,
        1e30 * base[2],
    ]
    rows = [
        (i, np.float32(vector).tolist(), int(i % 80 > 70 and i > 80))
        for i, vector in enumerate(vectors)
    ]
    invalid = [None, [], [0.0] * 24, [1.0, None], [1.0, math.nan], [1.0, math.inf]]
    rows += [
        (1000 + i, vector, 0)
        for i, vector in enumerate([*invalid * 2, [1.0, 0.0], [2.0, -0.0], [1.0, -0.0]])
    ]
    rows += [
        rows[3],
        (None, rows[4][1], 0),
        (None, None, None),
        (-1, rows[5][1], None),
        (-2, rows[5][1], None),
    ]

    def cosine_similarity(left, right):
        a, b = (np.array(row[1] or [], dtype=float) for row in (left, right))
        comparable = (
            left[2] is not None
            and left[2] == right[2]
            and len(a) == len(b)
            and np.isfinite([a, b]).all()
        )
        return (
            a @ b / np.linalg.norm(a) / np.linalg.norm(b)
            if comparable and a.any() and b.any()
            else 0
        )

    edges = [
        (i, j)
        for i, j in combinations(range(len(rows)), 2)
        if cosine_similarity(rows[i], rows[j]) >= 0.93
    ]
    degrees = Counter(node for edge in edges for node in edge)
    canonical_ids = [
        get_min_id(rows, component) for component in classes_of(len(rows), edges)
    ]
    actual = find_embedding_duplicates(
        table(spark, rows, "vec_id bigint, embedding array<float>, label int")
    ).collect()
    assert sort_rows(actual) == sort_rows(
        (row[0], degrees[i], canonical_ids[i], row[0] == canonical_ids[i])
        for i, row in enumerate(rows)
    )
