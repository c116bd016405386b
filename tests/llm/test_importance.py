"""Test importance resampling against zlib and a pure-Python reference implementation."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from cohortwise.llm.batches import lengths_to_offsets
from cohortwise.llm.checksums import crc32
from cohortwise.llm.importance import (
    HashedFeatures,
    sample_by_weight,
    compute_importance_weights,
    resample,
)
from cohortwise.runtime import create_local_dataframe
from tests.llm.corpus import sort_rows, generate_text, table, with_edge_case_rows


def gumbel_noise(doc_id: int | None) -> int:
    digest = hashlib.sha256(
        b"2024" if doc_id is None else f"2024:{doc_id}".encode()
    ).hexdigest()
    return math.floor(-1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32)))


def reference_importance_sample(
    rows: list[tuple], targets: list, features: HashedFeatures, percent: int
) -> list[tuple]:
    def tokenize(text: str | None) -> list[bytes]:
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    def hash_ngrams(text: str | None) -> list[int]:
        words = tokenize(text)
        lengths = range(1, features.longest_run + 1)
        ngrams = (
            words[start : start + length]
            for length in lengths
            for start in range(len(words) - length + 1)
        )
        return [zlib.crc32(b" ".join(ngram)) % features.n_buckets for ngram in ngrams]

    source = Counter(bucket for _, text in rows for bucket in hash_ngrams(text))
    target = Counter(bucket for text in targets for bucket in hash_ngrams(text))
    source_total = source.total() + features.n_buckets
    target_total = target.total() + features.n_buckets
    scored = []
    for doc_id, text in rows:
        ratios = [
            (target[b] + 1) * source_total / ((source[b] + 1) * target_total)
            for b in hash_ngrams(text)
        ]
        weight = sum(math.floor(1000 * math.log(ratio)) for ratio in ratios) // max(
            len(ratios), 1
        )
        scored.append(
            [
                doc_id,
                len(tokenize(text)),
                len(ratios),
                weight,
                weight + gumbel_noise(doc_id),
                None,
            ]
        )
    eligible = sorted(
        (row for row in scored if row[1] >= 20),
        key=lambda row: (-row[4], row[0] is None, row[0]),
    )
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], 1):
        row[5] = rank
    return sort_rows(scored)


@given(st.lists(st.binary(max_size=300), max_size=20))
@example([b"", bytes(64), bytes(range(128)), b"\xff" * 65, bytes(range(251)) * 4001])
@settings(deadline=None, database=None)
def test_matrix_crc32_matches_zlib(byte_strings):
    checksums = crc32(
        np.frombuffer(b"".join(byte_strings), np.uint8),
        lengths_to_offsets(list(map(len, byte_strings))),
    )
    assert checksums.tolist() == list(map(zlib.crc32, byte_strings))


@pytest.mark.parametrize(
    ("features", "percent"), [(HashedFeatures(), 29), (HashedFeatures(3, 97), 100)]
)
def test_weights_and_ranks_match_reference(spark, features, percent):
    texts = [
        generate_text(seed, 15 + seed % 40, ("en", "de", "fi")[seed % 3])
        for seed in range(110)
    ]
    rows = [
        *with_edge_case_rows([*texts, generate_text(0, 300_000), "字" * 200_000]),
        (None, texts[30]),
        (30, texts[30]),
    ]
    targets = [
        None,
        "",
        "Ünï-CODE_x9@[`{",
        *(generate_text(seed, 50, "fi") for seed in range(500, 520)),
    ]
    weights_df = compute_importance_weights(
        table(spark, rows), table(spark, zip(targets), "text string"), features
    )
    ranked_df = sample_by_weight(weights_df, percent / 100).selectExpr(
        "key.doc_id", "* EXCEPT (key)"
    )
    assert sort_rows(ranked_df.collect()) == reference_importance_sample(
        rows, targets, features, percent
    )


def test_ties_at_cutoff_resolve_to_smaller_id(spark):
    rows = [
        ({"doc_id": doc_id, "text_hash": 0}, 20, -gumbel_noise(doc_id))
        for doc_id in (None, *range(9, 0, -1))
    ]
    weights_df = create_local_dataframe(
        spark,
        rows,
        "key struct<doc_id: bigint, text_hash: bigint>, n_words bigint, weight bigint",
    )
    ranks = dict(
        sample_by_weight(weights_df.repartition(4), 0.39)
        .select("key.doc_id", "rank")
        .collect()
    )
    assert ranks == dict.fromkeys([None, *range(4, 10)]) | {1: 1, 2: 2, 3: 3}


def test_resample_favours_target_distribution_and_preserves_rows(spark):
    rows = [
        (seed, generate_text(seed, 60, "fi" if seed % 4 == 0 else "en"))
        for seed in range(400)
    ]
    documents_df = table(spark, rows)
    target_df = table(
        spark,
        [(generate_text(seed, 2000, "fi"),) for seed in range(1000, 1040)],
        "text string",
    )
    sample_df = resample(
        documents_df, target_df, HashedFeatures(n_buckets=200_000), share=0.1
    )
    sampled_rows = sample_df.select("doc_id", "text").collect()
    assert (
        sample_df.dtypes == documents_df.dtypes
        and len(sampled_rows) == 40
        and set(sampled_rows) <= set(rows)
    )
    assert sum(doc_id % 4 == 0 for doc_id, _ in sampled_rows) >= 20


def test_short_texts_are_not_sampled_and_empty_target_is_uniform(spark):
    rows = [(1, None), (2, "..."), (3, "one two")]
    weights_df = compute_importance_weights(
        table(spark, rows), table(spark, [], "text string"), HashedFeatures(3)
    )
    ranked_df = sample_by_weight(weights_df, 1.0).selectExpr(
        "key.doc_id", "* EXCEPT (key)"
    )
    assert sort_rows(ranked_df.collect()) == reference_importance_sample(
        rows, [], HashedFeatures(3), 100
    )
