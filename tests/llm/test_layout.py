"""Tests for length bucketing and sharding against brute-force and sequential reference implementations."""

import heapq
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortwise.llm import skew
from cohortwise.llm.packing import find_optimal_buckets, pack_by_length, pack_documents
from cohortwise.llm.sharding import assign_shards, allocate_groups, write_shards
from cohortwise.llm.vocabularies import PIECE_MODEL, get_tokenizer_path
from tests.llm.corpus import sort_rows, generate_text, table, with_edge_case_rows


def assign_shards_sequentially(sizes: list[int], n_shards: int) -> list[int]:
    """Assign each size to the least-loaded shard and return the shard IDs. Expects sizes in descending order."""
    heap = [(0, shard) for shard in range(n_shards)]
    shards = []
    for size in sizes:
        load, shard = heapq.heappop(heap)
        heapq.heappush(heap, (load + size, shard))
        shards.append(shard)
    return shards


@given(
    st.dictionaries(st.integers(0, 60), st.integers(1, 20), min_size=1, max_size=9),
    st.integers(1, 5),
)
@settings(deadline=None)
def test_bucket_boundaries_minimize_padding(histogram, n_buckets):
    lengths, counts = np.array(sorted(histogram.items())).T

    def padded_size(bounds):
        return sum(
            count * min(bound for bound in bounds if bound >= length)
            for length, count in histogram.items()
        )

    buckets = find_optimal_buckets(lengths, counts, n_buckets)
    candidates = (
        inner_bounds
        for size in range(n_buckets)
        for inner_bounds in combinations(lengths[:-1], size)
    )
    assert len(buckets) <= n_buckets
    assert padded_size([lengths[bucket][-1] for bucket in buckets]) == min(
        padded_size([*inner_bounds, lengths[-1]]) for inner_bounds in candidates
    )


def test_batches_cover_all_tokens_and_fill_token_budget(spark):
    rows = [
        *enumerate(np.random.default_rng(0).geometric(0.03, 300).tolist()),
        (0, 5),
        (0, 5),
        (None, 128),
        (-1, None),
    ]
    lengths = table(spark, rows, "doc_id bigint, length bigint").selectExpr(
        "doc_id", "length AS n_tokens", "row"
    )
    packed = pack_by_length(
        lengths, max_length=64, n_buckets=4, token_budget=200
    ).toPandas()

    expected = [
        (start, min((n or 0) - start, 64))
        for _, n in rows
        for start in range(0, n or 1, 64)
    ]
    assert sort_rows(
        packed[["token_start", "n_tokens"]].to_numpy().tolist()
    ) == sort_rows(expected)
    bounds = np.sort(packed.padded_length.unique())
    assert (
        len(bounds) == 4
        and (
            bounds[np.searchsorted(bounds, packed.n_tokens)] == packed.padded_length
        ).all()
    )
    assert sorted(packed.batch_id.unique()) == list(range(packed.batch_id.nunique()))
    assert packed.groupby("batch_id").bucket.nunique().max() == 1
    for padded_length, bucket in packed.groupby("padded_length"):
        *full_batches, last_batch = bucket.groupby("batch_id").slot.agg(sorted)
        assert all(slots == list(range(200 // padded_length)) for slots in full_batches)
        assert last_batch == list(range(200 // padded_length))[: len(last_batch)]

    repacked = pack_by_length(
        lengths.repartition(5), max_length=64, n_buckets=4, token_budget=200
    ).toPandas()
    assert repacked.equals(packed)


def test_null_text_is_packed_as_single_eos_token(spark):
    packed = pack_documents(
        table(spark, [(1, None), (2, "a b c")]),
        get_tokenizer_path(PIECE_MODEL),
        max_length=3,
    )
    assert sorted(packed.select("doc_id", "token_start", "n_tokens").collect()) == [
        (1, 0, 1),
        (2, 0, 3),
        (2, 3, 1),
    ]


@given(
    st.dictionaries(st.integers(1, 5000), st.integers(1, 300), max_size=8),
    st.integers(1, 6),
)
@settings(deadline=None)
def test_histogram_allocation_matches_sequential_assignment(histogram, n_shards):
    sizes, counts = (
        np.array(sorted(histogram.items(), reverse=True), dtype=int).reshape(-1, 2).T
    )
    group_sizes = np.repeat(sizes, counts).tolist()
    expected_counts = Counter(
        zip(group_sizes, assign_shards_sequentially(group_sizes, n_shards))
    )
    assert list(allocate_groups(sizes, counts, n_shards)) == [
        [expected_counts[size, s] for s in range(n_shards)] for size in sizes
    ]


def test_duplicate_texts_share_a_shard_and_loads_match_reference(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 10)
    rows = with_edge_case_rows(
        [
            *(generate_text(seed, seed % 40) for seed in range(150)),
            *["hot"] * 100,
            *map(str, range(99)),
        ]
    )
    assignments = assign_shards(table(spark, rows), n_shards=4).collect()

    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert sort_rows(row[:3] for row in assignments) == sort_rows(
        (doc_id, len(text_bytes) + 1, zlib.crc32(text_bytes))
        for doc_id, text_bytes in encoded_rows
    )
    assert len({(row.text_crc32, row.shard) for row in assignments}) == len(
        {text_bytes for _, text_bytes in encoded_rows}
    )
    group_sizes = sorted(
        (
            (len(text_bytes) + 1) * n
            for text_bytes, n in Counter(
                text_bytes for _, text_bytes in encoded_rows
            ).items()
        ),
        reverse=True,
    )
    for shard, load in enumerate(
        np.bincount(assign_shards_sequentially(group_sizes, 4), group_sizes)
    ):
        shard_rows = [row for row in assignments if row.shard == shard]
        assert sum(row.size for row in shard_rows) == load and sorted(
            row.slot for row in shard_rows
        ) == list(range(len(shard_rows)))

    write_shards(table(spark, rows), str(tmp_path / "shards"), n_shards=4)
    written = spark.read.parquet(str(tmp_path / "shards")).select(
        "document.doc_id", "shard"
    )
    assert sort_rows(written.collect()) == sort_rows(
        (row.doc_id, row.shard) for row in assignments
    )
